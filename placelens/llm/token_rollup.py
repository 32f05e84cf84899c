"""Token counts kept current by deltas.

A log holds one signed row for each document that came or went: +1 with its tokens, -1 to take back what
was counted before. Each batch of changes adds its rows to the log and their sums to small totals by
source, language and tokenizer version. Nothing else is read or counted again.

A batch is visible once its commit is written, which is the last step. One that failed half-way is
replaced when it is run again, and one that was committed is not applied twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm import word_tokens
from placelens.llm.distinct_words import portions
from placelens.session import path_exists

GROUP = ["source", "lang", "tokenizer"]
CHANGE = "doc_id long, source string, lang string, text string, gone boolean"
_LOG = "doc_id long, source string, lang string, tokenizer string, tokens long, content long, sign int"
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def _with_tokens(docs: DataFrame, path: str | None) -> DataFrame:
    """``docs`` with the number of token ids of ``text`` instead of the text."""
    path = path or word_tokens.default_path()
    at = docs.columns.index("text")
    fields = [field for field in docs.schema.fields if field.name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in portions(batch, at, word_tokens.BYTES_TOGETHER):
                _, sizes = word_tokens.load(path).encode(portion.column(at))
                rest = [k for k in range(portion.num_columns) if k != at]
                names = [portion.schema.names[k] for k in rest]
                yield pa.RecordBatch.from_arrays([*[portion.column(k) for k in rest], pa.array(sizes)], [*names, "tokens"])

    schema = ", ".join([*[f"`{field.name}` {field.dataType.simpleString()}" for field in fields], "tokens long"])
    return docs.mapInArrow(count, schema)


class TokenRollup:
    """Totals of one corpus in a folder of their own, by one tokenizer version at a time."""

    def __init__(self, spark: SparkSession, folder: str, version: str, path: str | None = None):
        self.spark, self.folder, self.version, self.path = spark, folder, version, path

    def _read(self, part: str, schema: str) -> DataFrame:
        """Committed rows of the log or the totals."""
        if not path_exists(self.spark, f"{self.folder}/commits"):
            return self.spark.createDataFrame([], schema)
        done = [row.number for row in self.commits().collect()]
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{part}/{number}" for number in done])

    def commits(self) -> DataFrame:
        """Batches applied so far: batch (its name), number (from 1, in order)."""
        if not path_exists(self.spark, f"{self.folder}/commits"):
            return self.spark.createDataFrame([], "batch string, number long")
        return self.spark.read.schema("batch string, number long").option("recursiveFileLookup", "true").parquet(f"{self.folder}/commits")

    def counted(self) -> DataFrame:
        """Documents as they are counted now: what the log's signs leave."""
        columns = [name for name in self._read("log", _LOG).columns if name != "sign"]
        return self._read("log", _LOG).groupBy(*columns).agg(F.sum("sign").alias("n")).where("n > 0").drop("n")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens; groups without documents are left out."""
        sums = self._read("totals", _TOTALS).groupBy(*GROUP)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")

    def changes_to(self, docs: DataFrame) -> DataFrame:
        """What turns the documents counted now into ``docs`` (doc_id, source, lang, text): new and
        revised documents, and those that are gone. A new tokenizer version revises all."""
        now = self.counted().select("doc_id", F.struct("source", "lang", "tokenizer", "content").alias("had"))
        new = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
        has = F.struct("source", "lang", F.lit(self.version).alias("tokenizer"), F.xxhash64("text").alias("content"))
        joined = new.withColumn("has", has).join(now, "doc_id", "full")
        return joined.where(~F.col("has").eqNullSafe(F.col("had"))).select(
            "doc_id", "source", "lang", "text", F.col("has").isNull().alias("gone")
        )

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply changes with the columns of ``CHANGE``; False if this batch was applied before.

        A change replaces whatever was counted of its doc_id; ``gone`` ones only take it back. Of rows
        that repeat a doc_id, one counts: a document before a deletion, then the greatest by source, lang
        and content. NULL texts count as 0 tokens.
        """
        done = {row.batch: row.number for row in self.commits().collect()}
        if batch in done:
            return False
        number = max(done.values(), default=0) + 1
        content = F.xxhash64("text").alias("content")
        counts = _with_tokens(changes.select("doc_id", "source", "lang", "gone", content, "text"), self.path)
        latest = (
            counts.groupBy("doc_id")
            .agg(F.max(F.struct((~F.col("gone")).alias("stays"), "source", "lang", "content", "tokens")).alias("x"))
            .select("doc_id", F.lit(self.version).alias("tokenizer"), "x.*")
        )
        latest.write.mode("overwrite").parquet(f"{self.folder}/counted/{number}")
        latest = self.spark.read.schema(latest.schema).parquet(f"{self.folder}/counted/{number}")
        columns = ["doc_id", "source", "lang", "tokenizer", "tokens", "content"]
        come = latest.where("stays").select(*columns, F.lit(1).alias("sign"))
        went = self.counted().join(latest.select("doc_id"), "doc_id", "left_semi").select(*columns, F.lit(-1).alias("sign"))
        come.unionByName(went).write.mode("overwrite").parquet(f"{self.folder}/log/{number}")
        log = self.spark.read.schema(_LOG).parquet(f"{self.folder}/log/{number}")
        sums = log.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/totals/{number}")
        row = self.spark.createDataFrame([(batch, number)], "batch string, number long")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/commits/{number}")
        return True
