"""Star schema of reviews: one fact table over both sources, and a dimension of everything reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.operators.relational import prefix_sums

KEY = ["source", "target_id"]


def business_dimension(reviews: DataFrame, current: DataFrame, businesses: DataFrame) -> DataFrame:
    """business_key, source, target_id, name, stars: every place and business that is known or reviewed.

    ``reviews`` is a result of ``union_sources``, ``current`` of ``current_places``. Keys count from 1 in the order
    of source and target_id. Name and stars are NULL for what only reviews know.
    """
    known = current.select(F.lit("map").alias("source"), F.col("gmap_id").alias("target_id"), "name", F.col("avg_rating").alias("stars"))
    listed = businesses.select(F.lit("business").alias("source"), F.col("business_id").alias("target_id"), "name", "stars")
    named = known.unionByName(listed)
    targets = named.select(*KEY).unionByName(reviews.select(*KEY)).where("target_id is not null").distinct()
    numbered = prefix_sums(targets, KEY, None, "business_key")
    return numbered.join(named, KEY, "left").select(F.col("business_key").cast("long").alias("business_key"), *KEY, "name", "stars")


def review_facts(reviews: DataFrame, dimension: DataFrame) -> DataFrame:
    """Reviews with the key of what they are about in place of its source and id."""
    return reviews.join(dimension.select("business_key", *KEY), KEY).select("business_key", "review_key", "user_id", "stars", "text", "review_time")
