"""Writers: publishing catalog tables, appends, merges by key, bounded-size files, compaction, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# RFC 4180 quoting, values kept exactly (no trimming), records may span lines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _table_location(spark: SparkSession, table: str) -> str:
    from placelens.session import output_path

    return output_path(spark, "warehouse", table)


def publish_overwrite(df: DataFrame, table: str, location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace a catalog table (stored at ``location``, by default under the shared output folder).

    Returns the published table as read back from the catalog.
    """
    spark = df.sparkSession
    location = location or _table_location(spark, table)
    df.write.mode("overwrite").format(fmt).option("path", location).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_append(df: DataFrame, table: str, location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Append to a catalog table. An existing table keeps its own location; a new one is created
    at ``location`` (by default under the shared output folder), picking up files already there."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.mode("append").format(fmt).saveAsTable(table)
    else:
        from placelens.session import path_exists

        location = location or _table_location(spark, table)
        if path_exists(spark, location):
            spark.catalog.createTable(table, path=location, source=fmt)
            df.write.mode("append").format(fmt).saveAsTable(table)
        else:
            df.write.mode("append").format(fmt).option("path", location).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def current_version(spark: SparkSession, target: str) -> int:
    """The newest complete version of a merged table, 0 if there is none."""
    from placelens.session import list_data_files, path_exists

    if not path_exists(spark, target):
        return 0
    versions = {int(path.rsplit("/version=", 1)[1].split("/")[0]) for path in list_data_files(spark, target) if "/version=" in path}
    return max((v for v in versions if path_exists(spark, f"{target}/version={v}/_SUCCESS")), default=0)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``merge_by_key`` keeps at ``target``."""
    return spark.read.parquet(f"{target}/version={current_version(spark, target)}")


def merge_by_key(incoming: DataFrame, target: str, key: str) -> DataFrame:
    """Upsert ``incoming`` by ``key`` into the table kept at ``target`` and return the table.

    Incoming rows replace stored rows with the same key; new keys are inserted. Each merge writes the
    table once, as a new version in a folder of its own, which counts from the moment it is complete.
    A merge that fails leaves the last version as it was, and the next one writes over its remains.
    Older versions stay until they are cleared by hand.
    """
    spark = incoming.sparkSession
    version = current_version(spark, target)
    merged = incoming
    if version:
        stored = read_merged(spark, target)
        merged = stored.join(incoming.select(key), key, "left_anti").unionByName(incoming.select(*stored.columns))
    merged.write.mode("overwrite").parquet(f"{target}/version={version + 1}")
    return read_merged(spark, target)


def write_chunked(df: DataFrame, dst: str, rows_per_file: int = 200_000) -> None:
    """Parquet files of at most ``rows_per_file`` rows each, replacing ``dst``."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(dst)


def compact(df: DataFrame, dst: str, files: int = 1) -> None:
    """Rewrite ``df`` as at most ``files`` Parquet files (a coalesce: no shuffle of the rows)."""
    df.coalesce(files).write.mode("overwrite").parquet(dst)


def write_partitioned(df: DataFrame, dst: str, by: str = "state") -> None:
    """Replace ``dst`` by one folder per value of ``by``; values that no longer occur go. Rows are
    gathered by value, and a value with many rows takes several tasks and files."""
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(dst)
    )


def export_csv(df: DataFrame, dst: str, single_file: bool = True) -> bool:
    """CSV with a header row and no index; nested columns must be rendered to text first.

    Returns whether a text holds a line break, so that its record spans lines.
    """
    breaks = [F.coalesce(F.col(name).rlike(r"[\r\n]"), F.lit(False)) for name, kind in df.dtypes if kind == "string"]
    seen = Observation()
    df = df.observe(seen, F.max(F.array_contains(F.array(F.lit(False), *breaks), True)).alias("breaks"))
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(dst)
    return bool(seen.get["breaks"])


def read_csv(spark: SparkSession, path: str, schema: str, spans_lines: bool = True) -> DataFrame:
    """Read a CSV written by ``export_csv`` back with a declared schema.

    One task reads a whole file if records may span lines; otherwise many tasks share it.
    """
    return spark.read.options(**CSV_OPTIONS | {"multiLine": str(spans_lines).lower()}).schema(schema).csv(path)


def nested_to_json(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Render nested columns as JSON text: ``{output_name: nested_column}``; NULL stays NULL."""
    return df.withColumns({out: F.to_json(F.col(src), {"ignoreNullFields": "false"}) for out, src in cols.items()})
