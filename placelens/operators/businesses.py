"""Normalisation of business directory records: categories, attributes and weekly hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.categories import split_business_categories
from placelens.functions.hours import business_interval
from placelens.operators.places import weekly_schedule
from placelens.operators.relational import assign_ids, encode_with_dimension


def category_items(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        "business_id", F.explode(split_business_categories(F.col("categories"))).alias("category_name")
    )


def category_tables(businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    items = category_items(businesses)
    dim = assign_ids(items, "category_name", "category_id")
    return dim, encode_with_dimension(items, dim, "category_name", "category_id")


def attribute_items(businesses: DataFrame) -> DataFrame:
    """One row per attribute entry; ``flag`` reads 'True'/'False' as booleans, otherwise NULL."""
    return businesses.select("business_id", F.explode("attributes").alias("attribute", "value")).withColumn(
        "flag", F.when(F.col("value") == "True", True).when(F.col("value") == "False", False)
    )


def opening_intervals(businesses: DataFrame) -> DataFrame:
    e = businesses.select("business_id", F.explode("hours").alias("day", "text"))
    iv = e.select("business_id", "day", business_interval(F.col("text")).alias("iv")).where(F.col("iv").isNotNull())
    return iv.select("business_id", "day", "iv.open_time", "iv.close_time")


def business_hours(businesses: DataFrame) -> DataFrame:
    return weekly_schedule(opening_intervals(businesses), key="business_id")


def filter_state(businesses: DataFrame, code: str) -> DataFrame:
    return businesses.where(F.lower(F.col("state")) == code.lower())


def business_category_star(businesses: DataFrame) -> DataFrame:
    """Businesses joined to category names and ids, one row per business and distinct category."""
    dim, _ = category_tables(businesses)
    pairs = category_items(businesses).distinct()
    return pairs.join(dim, "category_name").join(
        businesses.select("business_id", "name", "city", "state", "stars", "review_count"), "business_id"
    ).select("business_id", "category_name", "category_id", "name", "city", "state", "stars", "review_count")
