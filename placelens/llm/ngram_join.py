"""Near-duplicate documents: a self-join on the Jaccard similarity of word 5-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.shingles import Bands
from placelens.llm.similar_sets import similar
from placelens.llm.storage import stored

NGRAM = 5
THRESHOLD = 0.8
#: Probability that a pair right at the threshold is found; more similar ones are likelier still.
RECALL = 0.999
MOST_HASHES = 128


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, ``_row``: doc_ids can be NULL or repeat."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def _groups(rows: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Groups of numbered rows: _row, group, n_links."""
    found = similar(rows.select(F.col("_row").alias("id"), "text"), NGRAM, threshold, Bands.for_recall(threshold, recall, MOST_HASHES))
    return found.select(F.col("id").alias("_row"), F.col("class_id").alias("group"), "n_links")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Documents (doc_id, text) with the group each belongs to: doc_id, class_id, n_links.

    ``class_id`` is the lowest doc_id of all that similarity of at least ``threshold`` leads to, step by
    step, and ``n_links`` the number of documents at least so similar to this one. Exact copies are
    similar; texts under five words are so only to texts of the same words. NULL and blank texts, and
    documents like no other, are alone in their group.

    Each row is a document, also if its doc_id is NULL or repeats. ``class_id`` is NULL only if no doc_id
    of the group is known.
    """
    rows = _numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    found = stored(_groups(rows, threshold, recall).join(rows.select("_row", "doc_id"), "_row"))
    lowest = found.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return found.join(lowest, "group").select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: one row of each group stays, with all its columns. It is that of the
    lowest doc_id; rows without one come last."""
    rows = _numbered(docs)
    order = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"), "_row")
    found = _groups(rows, THRESHOLD, RECALL).join(rows.select("_row", order.alias("order")), "_row")
    kept = found.groupBy("group").agg(F.min("order").alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
