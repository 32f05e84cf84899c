"""What corpus operators keep on disk while they run. All texts are made up."""

from __future__ import annotations

import os
import random
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from placelens.llm import passages
from placelens.llm.storage import stored
from placelens.session import output_path


def _stored_rows(spark) -> dict[str, int]:
    """Rows of every table that steps have stored and not removed."""
    root = output_path(spark, "steps").removeprefix("file:")
    files = [os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {file: pq.read_metadata(file).num_rows for file in files}


def _shuffled(spark) -> set[str]:
    """Shuffle files that exist now."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for root in folders for _, _, names in os.walk(root) for name in names if name.startswith("shuffle_")}


def test_shuffled_rows_are_removed_once_stored(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 5_000).alias("k")).count()
    before = _shuffled(spark)
    table = stored(counts)
    end = time.monotonic() + 10
    while (left := _shuffled(spark) - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    assert table.count() == 5_000


def test_repeats_are_not_kept_word_by_word(spark, docs_of):
    draw = random.Random(1)
    text = " ".join(f"w{draw.randrange(10**6)}" for _ in range(2000))
    before = _stored_rows(spark)
    found = passages.deduplicate(docs_of([f"{text} end{k}" for k in range(5)]))
    kept = sum(rows for file, rows in _stored_rows(spark).items() if file not in before)
    assert kept < 100
    assert [row.removed_words >= 2000 for row in found.orderBy("doc_id").collect()] == [False, True, True, True, True]
