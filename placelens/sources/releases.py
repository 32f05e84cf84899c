"""Several tables published as one: readers get all of them from the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.session import path_exists


class Release:
    """Tables of one run in a folder; two folders take turns, so the last run stays while the next one writes.

    A run counts once all its tables are written and its number is, in that order. One that fails leaves what
    readers see as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _numbers(self) -> dict[int, str]:
        found = {}
        for turn in ("even", "odd"):
            path = f"{self.root}/{turn}/number"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                found[self.spark.read.schema("number long").parquet(path).select(F.max("number")).first()[0]] = f"{self.root}/{turn}"
        return found

    def current(self) -> int:
        """Number of the latest whole run, 0 if there is none."""
        return max(self._numbers(), default=0)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._numbers()[self.current()]}/{table}")

    def begin(self) -> ReleaseWriter:
        number = self.current() + 1
        return ReleaseWriter(self.spark, f"{self.root}/{'even' if number % 2 == 0 else 'odd'}", number)


class ReleaseWriter:
    """One run's tables, which nobody reads before ``finish``."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self.spark = spark
        self.folder = folder
        self.number = number

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as written, for others that refer to it."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{table}")

    def finish(self) -> None:
        self.spark.range(self.number, self.number + 1, 1, 1).withColumnRenamed("id", "number").write.mode("overwrite").parquet(f"{self.folder}/number")
