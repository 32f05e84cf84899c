"""Business directory jobs: normalisation into category, attribute and hours tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import businesses as B
from placelens.operators.relational import encode_with_dimension
from placelens.session import job_path
from placelens.sources.sinks import publish_overwrite
from placelens.sources.tables import read_table


def _b(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "businesses")


def business_category_dim(spark: SparkSession, folder: str) -> DataFrame:
    return B.category_tables(_b(spark, folder))[0]


def business_category_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return B.category_tables(_b(spark, folder))[1]


def business_attribute_items(spark: SparkSession, folder: str) -> DataFrame:
    return B.attribute_items(_b(spark, folder))


def business_hours(spark: SparkSession, folder: str) -> DataFrame:
    return B.business_hours(_b(spark, folder))


def filter_businesses_by_state(spark: SparkSession, folder: str, code: str = "PA") -> DataFrame:
    return B.filter_state(_b(spark, folder), code).select("business_id", "name", "city", "state", "stars", "review_count")


def normalize_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four business tables; the bridge is encoded against the dimension just written."""
    b = _b(spark, folder)
    counts = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = publish_overwrite(df, name, job_path(spark, folder, "warehouse", name))
        counts.append((name, table.count()))
        return table

    dim = publish("business_category_dim", B.category_tables(b)[0])
    publish("business_category_bridge", encode_with_dimension(B.category_items(b), dim, "category_name", "category_id"))
    publish("business_attribute_items", B.attribute_items(b))
    publish("business_hours", B.business_hours(b))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def business_category_star(spark: SparkSession, folder: str) -> DataFrame:
    return B.business_category_star(_b(spark, folder))
