"""Incremental loads with Structured Streaming (``trigger(availableNow=True)``).

Every job keeps a checkpoint, so a rerun processes only input it has not seen, and a restart after
a stop neither loses nor repeats input. Writes happen in ``foreachBatch`` and are idempotent: each
micro-batch writes its own ``batch_id`` partition with dynamic partition overwrite, so a batch that
is replayed after a failure replaces its own output instead of duplicating it. Tables with one row
per key are kept in their latest state (see ``keyed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators.census import latest_per_area, population_rows
from placelens.session import list_data_files, path_exists, set_times
from placelens.sources import landing as L
from placelens.streaming.keyed import KeyedTable

LANDING_LINE_SCHEMA = "file_path string, line_no bigint, line string, landed_at timestamp_ntz"
REVIEW_SCHEMA = (
    "user_id string, name string, time bigint, rating bigint, text string, pics array<struct<url: array<string>>>, "
    "resp struct<time: bigint, text: string>, gmap_id string, source_file string"
)
#: A stream skips files that are this much older than its newest one. Files can arrive with old dates, so
#: the limit is beyond any date.
MAX_FILE_AGE = "36500d"
POPULATION_SCHEMA = (
    "geography string, state_fips string, county_fips string, name string, population long, fetched_at timestamp_ntz"
)
CENSUS_SCHEMA = "fetched_at timestamp_ntz, geography string, state_fips string, payload string"


def write_batch(df: DataFrame, dst: str, batch_id: int, partition_by: list[str]) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(dst)
    )


def run_available(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_files(spark: SparkSession, schema: str):
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)


def stage_lines(lines: DataFrame, landing_dir: str) -> None:
    """Add the lines of landed files that ``landing_dir`` doesn't hold yet, for ``ingest_landing`` to pick up.

    Files are dealt by the time when they landed, those of one time together. The Parquet files get modification
    times in that order, which is the order that streams read files in.
    """
    spark = lines.sparkSession
    if path_exists(spark, landing_dir):
        staged = spark.read.schema(LANDING_LINE_SCHEMA).parquet(landing_dir).select("file_path").distinct()
        lines = lines.join(staged, "file_path", "left_anti")
    columns = [part.split(" ")[0] for part in LANDING_LINE_SCHEMA.split(", ")]
    new = lines.select(*columns)
    if new.isEmpty() and path_exists(spark, landing_dir):
        return
    before = set(list_data_files(spark, landing_dir)) if path_exists(spark, landing_dir) else set()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new.repartitionByRange(parts, "landed_at").write.mode("append").parquet(landing_dir)
    added = [path for path in list_data_files(spark, landing_dir) if path not in before]
    landed = spark.read.schema(LANDING_LINE_SCHEMA).parquet(*added).groupBy(F.col("_metadata.file_name").alias("name"))
    ordered = landed.agg(F.min("landed_at").alias("at")).orderBy("at", "name").collect()
    place = {row.name: k for k, row in enumerate(ordered)}
    set_times(spark, sorted(added, key=lambda path: place.get(path.rsplit("/", 1)[1], -1)))


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    kind: str,
    table_dir: str,
    rejects_dir: str,
    checkpoint: str,
    files_per_trigger: int = 100,
) -> None:
    """Load newly landed line files into the review (``kind='reviews'``) or place table.

    The landing folder holds Parquet files of landed lines (``file_path, line_no, line,
    landed_at``), each file holding whole landed JSON files, so a landed file is never split across
    micro-batches. Records become typed rows with the file's ``landed_at``; unreadable lines go to
    the reject table.
    """
    lines = (
        new_files(spark, LANDING_LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    if kind == "reviews":
        lines, to_rows, parts = lines.where(F.col("file_path").rlike(L.REVIEW_FILES)), L.to_review_rows, ["state"]
    elif kind == "places":
        lines, to_rows, parts = lines.where(F.col("file_path").rlike(L.METADATA_FILES)), L.to_place_rows, []
    else:
        raise ValueError(f"kind must be 'reviews' or 'places', not {kind!r}")

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(to_rows(L.records(batch)), table_dir, batch_id, parts)
            write_batch(L.rejects(L.classify_lines(batch)), rejects_dir, batch_id, [])
        finally:
            batch.unpersist()

    run_available(lines.writeStream.foreachBatch(load), checkpoint)


def read_landed_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """What ``ingest_landing`` has loaded; no rows if nothing of that kind has landed."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    names = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).parquet(table_dir).select(*names)


def _review_stats(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, "gmap_id string, reviews long, rated long, rating_sum long, first_time long, last_time long")


def review_stats_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str) -> None:
    """Per-place review counts, mean rating and first/last time, kept current as reviews arrive.

    ``source`` is a pattern of Parquet files or of folders that hold them.

    A stateful streaming aggregation (update mode) emits the new totals of every place touched by
    a micro-batch; those rows replace the places' old ones.
    """
    reviews = new_files(spark, REVIEW_SCHEMA).parquet(source)
    totals = reviews.groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    table = _review_stats(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        same = F.col("old.gmap_id").eqNullSafe(F.col("new.gmap_id"))
        kept = table.read(before=batch_id).alias("old").join(batch.select("gmap_id").alias("new"), same, "left_anti")
        table.write(kept.unionByName(batch), batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_review_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Totals per place: gmap_id, reviews, rated, mean_rating, first_time, last_time."""
    mean = F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("mean_rating")
    return _review_stats(spark, table_dir).read().select("gmap_id", "reviews", "rated", mean, "first_time", "last_time")


def _populations(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, POPULATION_SCHEMA)


def census_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str) -> None:
    """Area populations from census payloads as they arrive, the latest payload of each area winning."""
    payloads = new_files(spark, CENSUS_SCHEMA).parquet(source)
    table = _populations(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(latest_per_area(table.read(before=batch_id).unionByName(population_rows(batch))), batch_id)

    run_available(payloads.writeStream.foreachBatch(upsert), checkpoint)


def read_population(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per area from the latest payload holding it (an identical refetch only moves fetched_at)."""
    return _populations(spark, table_dir).read()
