"""Generic relational building blocks: dense ids, ranked top-k, unions, lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered_ranges(df: DataFrame, order: list[Column], value: Column | None, partitions: int | None) -> DataFrame:
    """Range-partition on ``order``, add ``_part`` and the inclusive running total ``_local`` of
    ``value`` (row count when None) inside each partition, and materialise the result.

    The checkpoint (into the shared checkpoint folder) fixes the partition assignment: both the
    per-partition totals and the rows below read the same data, even if a task is retried.
    """
    from placelens.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = value if value is not None else F.lit(1)
    ranged = df.withColumn("_v", v).repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.withColumn("_local", F.sum("_v").over(w)).checkpoint(eager=True)


def _with_offsets(numbered: DataFrame) -> DataFrame:
    """Add ``_offset``: the total of all earlier partitions (one small row per partition)."""
    totals = numbered.groupBy("_part").agg(F.sum("_v").alias("_t"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return numbered.join(F.broadcast(offsets), "_part")


def assign_ids(keys: DataFrame, key: str, id_col: str, partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Dense ids 1..n over the distinct values of ``key`` in ascending (binary, NULL first) order.

    A global ``row_number()`` window would pull every key into one task. Instead the distinct keys
    are range-partitioned (so partition order equals key order), numbered inside each partition,
    and shifted by the number of keys in the earlier partitions. The offsets table has one row per
    partition, so its size is bounded by the partition count, not by the data.
    """
    distinct = keys.select(key).distinct()
    numbered = _numbered_ranges(distinct, [F.col(key).asc_nulls_first()], None, partitions)
    return _with_offsets(numbered).select(F.col(key), (F.col("_offset") + F.col("_local")).cast(dtype).alias(id_col))


def assign_ids_within(keys: DataFrame, group: str, key: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Dense ids 1..n per ``group`` over the distinct ``key`` values of that group, in ascending
    (binary, NULL first) key order: several dimensions numbered in one pass. Positions come from
    one range-partitioned numbering over (group, key); each group's first position (one small row
    per group) is subtracted."""
    distinct = keys.select(group, key).distinct()
    order = [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first()]
    numbered = _with_offsets(_numbered_ranges(distinct, order, None, partitions)).select(
        group, key, (F.col("_offset") + F.col("_local")).alias("_pos")
    )
    starts = numbered.groupBy(group).agg(F.min("_pos").alias("_start"))
    return numbered.join(F.broadcast(starts), group).select(
        group, key, (F.col("_pos") - F.col("_start") + 1).cast("int").alias(id_col)
    )


def encode_with_dimension(df: DataFrame, dim: DataFrame, on: str, id_col: str) -> DataFrame:
    """Replace the natural key ``on`` by the dimension's surrogate id (inner join, column kept in place)."""
    joined = df.join(dim, on, "inner")
    return joined.select(*[F.col(id_col) if c == on else F.col(c) for c in df.columns])


def ranked(df: DataFrame, order: list[Column], k: int | None = None, offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Rows in ``order`` with a 1-based position; keep positions ``offset+1 .. offset+k``.

    With ``k``, ``orderBy().limit()`` plans as a distributed TakeOrderedAndProject (each task keeps
    its own top rows), so only ``offset + k`` rows reach the final numbering. Without ``k`` every
    row is numbered through range partitioning and per-partition offsets, never in one task.
    ``order`` should be a total order (end with a unique key) so positions are deterministic.
    """
    if k is None:
        cols = df.columns
        numbered = _with_offsets(_numbered_ranges(df, order, None, None))
        out = numbered.select(*cols, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col))
        return out.where(F.col(rank_col) > offset) if offset else out
    top = df.orderBy(*order).limit(offset + k)
    out = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out.where(F.col(rank_col) > offset) if offset else out


def top_k(df: DataFrame, metric: str, k: int, key: str, ascending: bool = False) -> DataFrame:
    m = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return ranked(df, [m, F.col(key).asc()], k)


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union all by column name; columns missing from an input become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select exactly ``schema``'s columns, cast (with try_cast) to its types; absent columns are NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(name).try_cast(dtype) if name in have else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in schema
        ]
    )


def union_conformed(dfs: list[DataFrame], schema: list[tuple[str, str]]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [conform(d, schema) for d in dfs])


def keep_members(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs in ``ids``; a semi join never multiplies rows."""
    return df.join(ids.select(key), key, "left_semi")


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(subset=cols)


def prefix_sums(df: DataFrame, order: list[str], value: str | None, out: str, partitions: int | None = None) -> DataFrame:
    """Running total of ``value`` (or a row count when None) in ``order``, inclusive, without a
    single-task window: range-partition on the order, sum inside each partition, and add the totals
    of the earlier partitions (one small row per partition). ``order`` must be a total order
    (unique over the rows) for the result to be deterministic.
    """
    numbered = _numbered_ranges(df, [F.col(c).asc_nulls_first() for c in order], F.col(value) if value else None, partitions)
    return _with_offsets(numbered).withColumn(out, F.col("_offset") + F.col("_local")).drop("_part", "_offset", "_local", "_v")


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename ``{old: new}``."""
    out = df.select(*keep) if keep else df
    out = out.drop(*(drop or []))
    return out.withColumnsRenamed(rename) if rename else out


def sort_rows(df: DataFrame, keys: list[str], nulls_last: bool = True) -> DataFrame:
    """Full sort on ``keys`` (ascending), NULLs last by default."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc_nulls_first() for k in keys])


def lookup_column(df: DataFrame, lookup: DataFrame, key: str | list[str], cols: list[str]) -> DataFrame:
    """Add ``cols`` from ``lookup`` by ``key`` (left join); the lookup is reduced to one row per key
    first, so a repeated key can never multiply the rows of ``df``."""
    keys = [key] if isinstance(key, str) else key
    unique = lookup.select(*keys, *cols).dropDuplicates(keys)
    return df.join(unique, keys, "left")


def attach_categories(df: DataFrame, bridge: DataFrame, dim: DataFrame, key: str, id_col: str = "category_id") -> DataFrame:
    """One row per row of ``df`` and category of its key (left joins: rows without a category stay,
    with NULL category columns)."""
    return df.join(bridge, key, "left").join(dim, id_col, "left")
