"""Exact quantiles with linear interpolation between order statistics, per group.

Values are reduced to (value, count) pairs, cumulative counts come from range-partitioned prefix sums,
and each group's few target ranks (two per probability) are matched to the value whose rank interval
contains them. No task holds all values of a group, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.relational import prefix_sums

def exact_quantiles(long: DataFrame, keys: list[str], probs: list[float], value: str = "value") -> DataFrame:
    """``keys`` + ``q`` (array of quantiles in ``probs`` order) over the non-NULL ``value``s of each group."""
    vals = long.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    freq = vals.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    gkey = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    f = freq.withColumn("_g", gkey)
    cum = prefix_sums(f, ["_g", "_x"], "_c", "_cum")
    sizes = f.groupBy("_g").agg(F.sum("_c").alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rows = cum.join(F.broadcast(offsets), "_g").select(
        "_g", "_x", (F.col("_cum") - F.col("_c") - F.col("_off")).alias("_start"), (F.col("_cum") - F.col("_off")).alias("_end")
    )
    targets = offsets.select(
        "_g", "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p")
    ).withColumn("_pos", F.col("_p") * (F.col("_n") - 1)).select(
        "_g", "_i", "_pos",
        F.inline(
            F.array(
                F.struct(F.lit("lo").alias("_side"), F.floor("_pos").alias("_r")),
                F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").alias("_r")),
            )
        ),
    )
    hit = rows.alias("v").join(F.broadcast(targets.alias("t")), F.col("v._g") == F.col("t._g")).where(
        (F.col("v._start") <= F.col("t._r")) & (F.col("t._r") < F.col("v._end"))
    ).select(F.col("t._g").alias("_g"), "t._i", "t._pos", "t._side", F.col("v._x").alias("_x"))
    per_prob = hit.groupBy("_g", "_i", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_x"))).alias("_hi"),
    ).withColumn("_q", F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
    out = per_prob.groupBy("_g").agg(F.array_sort(F.collect_list(F.struct("_i", "_q"))).alias("_qs"))
    cols = [F.col("_g")[k].alias(k) for k in keys]
    return out.select(*cols, F.col("_qs._q").alias("q"))
