"""Profiling and data-quality jobs, each returning a result table instead of a printout or chart.

Statistics are computed with one aggregation per table wherever possible: the columns are laid out
side by side in a single ``agg`` (or unpivoted into ``(column_name, value)`` rows and grouped), so a
table is scanned once no matter how many columns are profiled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from placelens.operators.quantiles import exact_quantiles


def _value(c: str, dtype) -> Column:
    """Column as double with NaN mapped to NULL (NaN is a value in Spark, missing in data audits)."""
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col) if isinstance(dtype, (DoubleType, FloatType)) else col


def _non_null(c: str, dtype) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.count_if(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    return F.count(F.col(c))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def long_values(df: DataFrame, cols: list[str], by: list[str] | None = None, names: dict[str, Column] | None = None) -> DataFrame:
    """Unpivot ``cols`` (or named expressions) into (``*by``, column_name, value double) rows."""
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = [F.struct(F.lit(c).alias("column_name"), _value(c, types[c]).alias("value")) for c in cols]
    for name, expr in (names or {}).items():
        entries.append(F.struct(F.lit(name).alias("column_name"), expr.cast("double").alias("value")))
    return df.select(*(by or []), F.inline(F.array(*entries)))


def column_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, Spark type, rows, non-null (NaN counts as null), nulls."""
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[_non_null(f.name, f.dataType).alias(f"_c{i}") for i, f in enumerate(fields)])
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(
            agg.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "position", "data_type", "rows", "non_null", (F.col("rows") - F.col("non_null")).alias("nulls")
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column (NULL/NaN ignored)."""
    long = long_values(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    stats = moments.join(exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75]), "column_name")
    names = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name")) for c in cols]))
    all_cols = df.sparkSession.range(1).select(names)
    return all_cols.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct non-NULL values per column, values compared exactly as stored."""
    agg = df.agg(*[F.count_distinct(c).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_values")) for c in cols])))


def distinct_counts_approx(df: DataFrame, cols: list[str], lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimates of distinct non-NULL values per column (exact for small counts).

    The sketches are mergeable, so per-partition or per-day sketches can be combined later.
    """
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).alias(c) for c in cols])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_estimate")) for c in cols]))
    )


def completeness_by_group(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Long form per group and column: total rows, non-null values, nulls."""
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)]
    return agg.select(by, F.col("_total").alias("total"), F.inline(F.array(*entries))).select(
        by, "feature", "total", "non_null", (F.col("total") - F.col("non_null")).alias("nulls")
    )


def completeness_matrix(by_group: DataFrame, by: str) -> DataFrame:
    """(feature, metric) rows with a map from each non-NULL group to the metric's value."""
    metrics = F.array(
        F.struct(F.lit("total").alias("metric"), F.col("total").alias("v")),
        F.struct(F.lit("non_null").alias("metric"), F.col("non_null").alias("v")),
        F.struct(F.lit("null").alias("metric"), F.col("nulls").alias("v")),
    )
    long = by_group.where(F.col(by).isNotNull()).select(by, "feature", F.inline(metrics))
    return long.groupBy("feature", "metric").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(by), F.col("v")))).alias(f"by_{by}")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is still a group)."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def iqr_outliers(df: DataFrame, cols: list[str], by: list[str] | None = None, k: float = 1.5, names: dict[str, Column] | None = None) -> DataFrame:
    """Exact interpolated quartiles, k*IQR fences and the count and share of values beyond them.

    ``rows`` counts every row of the group, NULLs included. Quartiles come from one grouped
    aggregation; the fences (one row per group and column) are joined back for the count.
    """
    by = by or []
    keys = [*by, "column_name"]
    long = long_values(df, cols, by, names)
    rows = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    quart = _null_safe_join(rows, exact_quantiles(long, keys, [0.25, 0.75]), keys, "left")
    fences = quart.select(
        *keys,
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
        "rows",
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"lower_fence": F.col("q1") - k * F.col("iqr"), "upper_fence": F.col("q3") + k * F.col("iqr")}
    )
    # One row per group and column: broadcast, so that the values aren't dealt out by a few hot keys.
    flagged = _null_safe_join(long, F.broadcast(fences.select(*keys, "lower_fence", "upper_fence")), keys)
    counts = flagged.groupBy(*keys).agg(
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("outliers")
    )
    out = _null_safe_join(fences, counts, keys, "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)))
    return out.select(
        *keys, "q1", "q3", "iqr", "lower_fence", "upper_fence", "outliers", "rows",
        (100.0 * F.col("outliers") / F.col("rows")).alias("outlier_pct"),
    )


def iqr_outliers_approx(df: DataFrame, col: str, by: str, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from ``percentile_approx`` (actual values, rank error at most 1/accuracy of the rows)."""
    q = df.groupBy(by).agg(
        F.percentile_approx(F.col(col).cast("double"), [0.25, 0.75], accuracy).alias("q"),
        F.count(F.lit(1)).alias("rows"),
    ).select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"), "rows")
    fences = q.withColumns(
        {"lo": F.col("q1") - k * (F.col("q3") - F.col("q1")), "hi": F.col("q3") + k * (F.col("q3") - F.col("q1"))}
    )
    v = F.col(col).cast("double")
    counts = df.join(F.broadcast(fences.select(by, "lo", "hi")), by).groupBy(by).agg(
        F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("outliers")
    )
    return q.join(counts, by).select(by, F.lit(col).alias("column_name"), "q1", "q3", "outliers", "rows")


def box_stats(df: DataFrame, series: dict[str, Column], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and the count beyond, per series."""
    entries = [F.struct(F.lit(n).alias("series"), e.cast("double").alias("value")) for n, e in series.items()]
    long = df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["series"], [0.25, 0.5, 0.75]).select(
        "series", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).withColumns({"lo": F.col("q1") - k * (F.col("q3") - F.col("q1")), "hi": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    v = F.col("value")
    inside = (v >= F.col("lo")) & (v <= F.col("hi"))
    w = long.join(F.broadcast(q.select("series", "lo", "hi")), "series").groupBy("series").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("beyond"),
    )
    return q.join(w, "series").select("series", "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond")


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``v`` among ``bins`` equal-width bins over [lo, hi]; left-closed, last bin closed.

    The first guess from ``(v - lo) / width`` is corrected against the bin edges themselves, so a
    value on an edge lands in the bin whose reported lower edge it equals.
    """
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((v - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower_of(b):
        return lo + (b - 1) * w

    fixed = F.when(v < lower_of(guess), guess - 1).when((guess < bins) & (v >= lower_of(guess + 1)), guess + 1).otherwise(guess)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's min and max; empty bins included.

    The bounds are scalar subqueries (one small aggregate, computed once), so no join is needed to
    bring them to the rows.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo = vals.select(F.min("v")).scalar()
    hi = vals.select(F.max("v")).scalar()
    counts = vals.groupBy(equal_width_bin(F.col("v"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    w = (hi - lo) / bins
    grid = vals.sparkSession.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (lo + (F.col("id") - 1) * w).alias("lower"),
        F.when(F.col("id") == bins, hi).otherwise(lo + F.col("id") * w).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def fixed_edge_histogram(values: DataFrame, col: str, edges: list[int]) -> DataFrame:
    """Counts over ``[e0,e1), ..., [e_last, inf)``; empty bins included."""
    edge_arr = F.array(*[F.lit(e) for e in edges])
    v = F.col(col)
    idx = F.size(F.filter(edge_arr, lambda e: e <= v))
    counts = values.where(v >= edges[0]).groupBy(idx.alias("i")).agg(F.count(F.lit(1)).alias("count"))
    bins = F.array(
        *[
            F.struct(F.lit(i + 1).alias("i"), F.lit(e).cast("bigint").alias("lower"), (F.lit(edges[i + 1]) if i + 1 < len(edges) else F.lit(None)).cast("bigint").alias("upper"))
            for i, e in enumerate(edges)
        ]
    )
    grid = values.sparkSession.range(1).select(F.inline(bins))
    return grid.join(counts, "i", "left").select("lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE (Scott's bandwidth) on an evenly spaced grid from min to max.

    Values are first reduced to (value, multiplicity); each distinct value then contributes to every
    grid point through a generated array, and contributions are summed per point. The work is
    points x distinct values, never values x values. Count, deviation and range are scalar
    subqueries.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.select(F.count("v")).scalar()
    s = vals.select(F.stddev_samp("v")).scalar()
    lo = vals.select(F.min("v")).scalar()
    hi = vals.select(F.max("v")).scalar()
    h = s * F.pow(n.cast("double"), -0.2)
    step = (hi - lo) / (points - 1)
    # Subqueries cannot sit inside a lambda, so the scalars are bound to columns first.
    distinct = (
        vals.groupBy("v").agg(F.count(F.lit(1)).alias("c")).where((n >= 2) & (s > 0))
        .withColumns({"_lo": lo, "_step": step, "_h": h})
    )
    grid_idx = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = distinct.select(
        F.posexplode(
            F.transform(
                grid_idx,
                lambda i: F.col("c") * F.exp(-F.pow((F.col("_lo") + i * F.col("_step")) - F.col("v"), 2) / (2 * F.col("_h") * F.col("_h"))),
            )
        ).alias("point", "k"),
    )
    norm = n * h * math.sqrt(2 * math.pi)
    return contrib.groupBy("point").agg(F.sum("k").alias("k")).select(
        F.col("point").cast("int").alias("point"),
        F.when(F.col("point") == points - 1, hi).otherwise(lo + F.col("point") * step).alias("x"),
        (F.col("k") / norm).alias("density"),
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present (NaN as NULL)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = df.select(*[_value(c, types[c]).alias(c) for c in cols])
    exprs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a), F.col(b)
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            exprs.append(F.when(F.regr_count(y, x) >= 2, r).alias(f"{i}_{j}"))
    agg = vals.agg(*exprs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(key).alias("corr")))
    return agg.select(F.inline(F.array(*entries)))


def pair_grid(df: DataFrame, x: Column, y: Column, bins: int = 10) -> DataFrame:
    """Counts of non-empty cells of a bins x bins equal-width grid over two measures."""
    pts = df.select(x.cast("double").alias("x"), y.cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    xlo, xhi = pts.select(F.min("x")).scalar(), pts.select(F.max("x")).scalar()
    ylo, yhi = pts.select(F.min("y")).scalar(), pts.select(F.max("y")).scalar()
    return pts.groupBy(
        equal_width_bin(F.col("x"), xlo, xhi, bins).alias("bin_x"),
        equal_width_bin(F.col("y"), ylo, yhi, bins).alias("bin_y"),
    ).agg(F.count(F.lit(1)).alias("count"))


def describe_fields(values: DataFrame, rows: DataFrame, by: str, k: float = 1.5) -> DataFrame:
    """Distribution and outliers of fields that are found in the data, not listed.

    ``values`` has ``by``, field and value (NULL if the value isn't a number), a row for each non-NULL value of
    a field; ``rows`` has ``by`` and the number of its records. A field is described in a group if all its
    values there are numbers. Outliers lie more than ``k`` quartile distances beyond the quartiles.
    """
    keys = [by, "field"]
    plain = values.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.count("*").alias("_all"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).where("count = _all")
    numbers = values.join(plain.select(*keys), keys, "left_semi")
    quartiles = exact_quantiles(numbers, keys, [0.25, 0.5, 0.75]).select(
        *keys, *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )
    reach = k * (F.col("q3") - F.col("q1"))
    beyond = (F.col("value") < F.col("q1") - reach) | (F.col("value") > F.col("q3") + reach)
    outliers = numbers.join(quartiles, keys).groupBy(*keys).agg(F.count_if(beyond).alias("outliers"))
    return plain.join(quartiles, keys).join(outliers, keys).join(rows, by).select(
        *keys, "rows", "count", "mean", "std", "min", "q1", "median", "q3", "max", "outliers",
        (100.0 * F.col("outliers") / F.col("rows")).alias("outlier_pct"),
    )
