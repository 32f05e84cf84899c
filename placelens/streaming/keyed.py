"""Tables with one row per key that micro-batches keep current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.session import path_exists


class KeyedTable:
    """The latest state of a table, in two folders that take turns.

    Each micro-batch writes the whole new state over the older of the two, so the table takes the space of two
    states however many batches there were. A batch that is run again starts from the state before it, and a
    write that fails leaves the last state as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def _states(self) -> dict[int, DataFrame]:
        """Complete states by the batch that wrote them."""
        found = {}
        for turn in ("even", "odd"):
            path = f"{self.folder}/{turn}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                state = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(path)
                batch = state.select(F.max("batch_id")).first()[0]
                if batch is not None:
                    found[batch] = state.drop("batch_id")
        return found

    def read(self, before: int | None = None) -> DataFrame:
        """The latest state, or the latest one before a batch; no rows if there is none."""
        states = {batch: state for batch, state in self._states().items() if before is None or batch < before}
        return states[max(states)] if states else self.spark.createDataFrame([], self.schema)

    def exists(self) -> bool:
        return bool(self._states())

    def write(self, state: DataFrame, batch_id: int) -> None:
        """Make ``state``, which may be built on ``read(before=batch_id)``, the table's state after a batch."""
        turn = "even" if batch_id % 2 == 0 else "odd"
        names = [column.strip().split(" ")[0] for column in self.schema.split(", ")]
        state.select(*names, F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{self.folder}/{turn}")
