"""Reading the service's raw tables from a folder of Parquet datasets (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "places",
    "place_reviews",
    "businesses",
    "business_reviews",
    "landing_lines",
    "place_vectors",
    "census_payloads",
    "land_areas",
    "county_census",
    "city_counties",
    "lexicon",
)


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """One raw table; column pruning and filters reach the Parquet scan.

    ``spread=True`` is for CPU-heavy per-row work (regular expressions, JSON parsing): when the
    scan yields fewer splits than the cluster runs at once (a few large unsplittable files), rows
    are spread round-robin over that many partitions. Inputs that already arrive in enough splits
    are left alone, so at scale this adds no shuffle.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            return df.repartition(target)
    return df


def scan_parquet(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """A folder, glob or name pattern of Parquet files as one DataFrame."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def scan_ndjson(spark: SparkSession, root: str, schema=None, glob: str = "*.[jJ][sS][oO][nN]") -> DataFrame:
    """JSON-lines files under ``root``, recursively, any case of ``.json``; pass a schema to avoid inference."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def scan_table(spark: SparkSession, table: str, limit: int | None = None) -> DataFrame:
    """A catalog table, optionally capped to a preview of ``limit`` rows."""
    df = spark.table(table)
    return df.limit(limit) if limit is not None else df


def file_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Data files under ``root`` with size and modification time, without reading their content
    (the ``binaryFile`` source only reads ``content`` when it is selected). Empty files are
    included; use ``folder_counts`` on the result for per-folder totals."""
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path").alias("file_path"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))
    )
    return files.withColumn("folder", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1))
