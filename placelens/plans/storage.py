"""Storage jobs: appends, merges by key, bounded-size files, compaction, CSV export, staged halves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators.reviews import split_halves
from placelens.session import job_path, output_path
from placelens.sources import sinks
from placelens.sources.tables import read_table

BUSINESS_REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
CSV_SCHEMA = (
    "gmap_id string, name string, address string, avg_rating double, num_of_reviews bigint, "
    "category_json string, hours_json string, misc_json string"
)


def load_business_reviews_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the business reviews, unchanged, to the warehouse review table; returns the rows appended."""
    rows = read_table(spark, folder, "business_reviews").select(*BUSINESS_REVIEW_COLUMNS)
    sinks.publish_append(rows, "business_reviews_appended", output_path(spark, "warehouse", "business_reviews_appended"))
    return rows


def publish_business_reviews_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the business reviews into the keyed review table; reloading the same rows adds nothing."""
    rows = read_table(spark, folder, "business_reviews").select(*BUSINESS_REVIEW_COLUMNS)
    target = job_path(spark, folder, "warehouse", "business_reviews_merged")
    return sinks.merge_by_key(rows, target, "review_id")


def write_reviews_chunked(spark: SparkSession, folder: str, rows_per_file: int = 200_000) -> DataFrame:
    dst = job_path(spark, folder, "tables", "write_reviews_chunked")
    sinks.write_chunked(read_table(spark, folder, "business_reviews").select(*BUSINESS_REVIEW_COLUMNS), dst, rows_per_file)
    return spark.read.parquet(dst)


def compact_place_files(spark: SparkSession, folder: str, files: int = 1) -> DataFrame:
    """Rewrite the place files as at most ``files`` files with every column; inputs are left as they are."""
    dst = job_path(spark, folder, "tables", "compact_place_files")
    sinks.compact(read_table(spark, folder, "places"), dst, files)
    return spark.read.parquet(dst).select("gmap_id", "name", "address", "avg_rating", "num_of_reviews", "category")


def export_places_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw places as one CSV with a header; nested columns as JSON text. Returns the file read back."""
    p = read_table(spark, folder, "places")
    flat = sinks.nested_to_json(p, {"category_json": "category", "hours_json": "hours", "misc_json": "MISC"}).select(
        "gmap_id", "name", "address", "avg_rating", "num_of_reviews", "category_json", "hours_json", "misc_json"
    )
    dst = job_path(spark, folder, "exports", "places_csv")
    spans_lines = sinks.export_csv(flat, dst)
    return sinks.read_csv(spark, dst, CSV_SCHEMA, spans_lines)


def split_reviews_in_halves(spark: SparkSession, folder: str) -> DataFrame:
    """Label business reviews head/tail by review id and write each half, with all columns, as its own dataset
    (``half=head`` and ``half=tail``)."""
    labelled = split_halves(read_table(spark, folder, "business_reviews"), "review_id")
    root = job_path(spark, folder, "tables", "split_reviews_in_halves")
    labelled.write.mode("overwrite").partitionBy("half").parquet(root)
    return spark.read.parquet(root).select("review_id", "half")
