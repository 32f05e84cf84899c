"""Lineage cuts: intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from placelens.session import output_path


#: Lets Spark remove a query's shuffle files when it ends, instead of when the driver's JVM has collected its plan.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that this run wrote.
_written: set[str] = set()


def _folder(spark: SparkSession, path: str):
    """A path and its file system."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps then read one fixed result: retries after a lost executor see the same rows, and
    expensive steps before it run once. What was shuffled for it is removed at once, the folder by
    ``release`` or when the application ends.
    """
    spark = df.sparkSession
    path = output_path(spark, "steps", uuid.uuid4().hex)
    usual = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, usual)
    files, location = _folder(spark, path)
    files.deleteOnExit(location)
    _written.add(path.rsplit("/", 1)[1])
    return spark.read.schema(df.schema).parquet(path)


def release(table: DataFrame) -> None:
    """Remove a table that ``stored`` wrote in this run, once nothing reads it any more."""
    for path in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if path.rsplit("/", 1)[1] in _written:
            files, location = _folder(table.sparkSession, path)
            files.delete(location, True)
