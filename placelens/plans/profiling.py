"""Profiling jobs over the raw tables: dictionaries, statistics, outliers, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.text import text_length
from placelens.operators import profiling as Q
from placelens.operators.reviews import tag_state
from placelens.sources.tables import read_table

PLACE_NUMERIC = ["latitude", "longitude", "avg_rating", "num_of_reviews"]
REVIEW_FEATURES = ["user_id", "name", "time", "rating", "text", "pics", "resp", "gmap_id"]
REVIEW_LENGTH_EDGES = [0, 1, 50, 100, 200, 500, 1000, 5000]


def column_overview(spark: SparkSession, folder: str) -> DataFrame:
    names = ["places", "place_reviews", "businesses", "business_reviews"]
    return Q.column_overview({n: read_table(spark, folder, n) for n in names})


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return Q.describe_numeric(read_table(spark, folder, "places"), PLACE_NUMERIC)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["business_id", "name", "address", "city", "state", "postal_code", "categories"]
    return Q.distinct_counts(read_table(spark, folder, "businesses"), cols)


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["user_id", "name", "time", "rating", "text", "gmap_id", "source_file"]
    return Q.distinct_counts_approx(read_table(spark, folder, "place_reviews"), cols)


def completeness_by_state(spark: SparkSession, folder: str) -> DataFrame:
    reviews = tag_state(read_table(spark, folder, "place_reviews"))
    return Q.completeness_by_group(reviews, REVIEW_FEATURES, "state")


def completeness_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return Q.completeness_matrix(completeness_by_state(spark, folder), "state")


def iqr_outliers(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    return Q.iqr_outliers(read_table(spark, folder, "places"), PLACE_NUMERIC, k=k)


def iqr_outliers_by_state(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    b = read_table(spark, folder, "businesses").withColumn("state", F.upper(F.trim("state")))
    return Q.iqr_outliers(b, ["stars", "review_count"], by=["state"], k=k)


def iqr_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    r = tag_state(read_table(spark, folder, "place_reviews")).where(F.col("state").isNotNull())
    return Q.iqr_outliers_approx(r, "rating", "state")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "places")
    return Q.box_stats(
        p,
        {
            "avg_rating": F.col("avg_rating"),
            "num_of_reviews": F.col("num_of_reviews"),
            "log1p_num_of_reviews": F.log1p(F.col("num_of_reviews").cast("double")),
        },
    )


def rating_histogram(spark: SparkSession, folder: str, bins: int = 8) -> DataFrame:
    return Q.histogram(read_table(spark, folder, "places"), "avg_rating", bins)


def review_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    lengths = read_table(spark, folder, "place_reviews").select(text_length(F.col("text")).alias("length"))
    return Q.fixed_edge_histogram(lengths, "length", REVIEW_LENGTH_EDGES)


def density_curve(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    return Q.density_curve(read_table(spark, folder, "places"), "avg_rating", points)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return Q.correlation_matrix(read_table(spark, folder, "places"), PLACE_NUMERIC)


def pair_grid(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    p = read_table(spark, folder, "places")
    return Q.pair_grid(p, F.col("avg_rating"), F.log1p(F.col("num_of_reviews").cast("double")), bins)
