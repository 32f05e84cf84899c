"""Demand of the coming year by place category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.operators.places import place_categories
from placelens.session import shared_dir

YEAR_MS = 365 * 24 * 3600 * 1000
#: Reviews of a category at which its own growth counts as much as that of all categories.
OWN = 500
#: Growth rarely lasts: the power of last year's growth that is expected again.
LASTING = 0.5


def category_demand(reviews: DataFrame, current: DataFrame) -> DataFrame:
    """Reviews expected per category in the year after the latest review, from those of the last two years.

    A category's growth is drawn towards that of all categories, the more so the fewer reviews it has, and
    damped. Returns category_name, last_year, next_year, growth_pct and trend (growing, declining or flat), also
    for categories with older reviews only. Reviews without a time are left out.
    """
    shared_dir(reviews.sparkSession)
    timed = reviews.where("time is not null").select("gmap_id", "time")
    years_ago = F.floor((timed.select(F.max("time")).scalar() - F.col("time")) / YEAR_MS)
    by_place = timed.groupBy("gmap_id").agg(F.count_if(years_ago == 0).alias("last"), F.count_if(years_ago == 1).alias("before"))
    counts = place_categories(current).join(by_place, "gmap_id").groupBy("category_name")
    counts = counts.agg(F.sum("last").alias("last"), F.sum("before").alias("before")).checkpoint()
    overall = counts.select(F.coalesce(F.try_divide(F.sum("last"), F.sum("before")), F.lit(1.0))).scalar()
    growth = (F.col("last") + OWN * overall) / (F.col("before") + OWN)
    next_year = F.col("last") * F.pow(growth, F.lit(LASTING))
    change = F.col("next_year") - F.col("last_year")
    return counts.select("category_name", F.col("last").alias("last_year"), next_year.alias("next_year")).select(
        "*",
        F.try_divide(100 * change, F.col("last_year")).alias("growth_pct"),
        F.when(change > 0, "growing").when(change < 0, "declining").otherwise("flat").alias("trend"),
    )
