"""Substring deduplication: passages that an earlier document has too, word for word or nearly so.

Whole paragraphs of a text (blocks between blank lines, or lines if it has no blank ones) are compared by
MinHash banding and the Jaccard similarity of their word 5-grams. Of each group of similar ones the first
stays. That finds edited and short paragraphs, but not passages that start or end within one.

So, besides, every run of ``PASSAGE`` words stays where it occurs first and is cut out elsewhere. Most runs occur once,
so only those around repeated samples are looked at. Samples are chosen by content: among every ``GAP``
word 5-grams in a row, the one of the lowest hash starts a sample of ``SAMPLE`` words. A passage of their
sum therefore holds the same sample wherever it is copied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.shingles import Bands, ngram_hashes, word_hashes
from placelens.llm.similar_sets import similar
from placelens.llm.storage import release, stored
from placelens.llm.worker_memory import giving_back

NGRAM = 5
#: Jaccard similarity of paragraphs that count as the same, and probability that two right at it are compared.
THRESHOLD, RECALL = 0.8, 0.98
MOST_HASHES = 8
#: Words of a sample, and 5-grams of which one starts a sample.
SAMPLE, GAP = 30, 20
#: Words of the shortest passage that is cut.
PASSAGE = SAMPLE + GAP
#: Words next to a passage that can be the same in two documents by chance.
CHANCE = 2
#: Documents whose runs of words are handed on at once.
TOGETHER = 100

_WORD = re.compile(r"\S+")
#: What is between paragraphs; patterns mean the same to Java and Python.
_BLANK_LINE, _LINE_END = r"\n[ \t\r\n]*\n", r"\n"
#: Paragraphs with at least one 5-gram.
_LONG_ENOUGH = r"(?U)^\s*+(?:\S++\s++){%d}\S" % (NGRAM - 1)


def _sliding(lowest_or_highest: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The lowest or highest of each ``width`` values in a row, in a few passes of doubled width."""
    reach = 1
    while 2 * reach <= width:
        values = lowest_or_highest(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return lowest_or_highest(values[:-rest], values[rest:]) if rest else values


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that start samples, and hashes of the samples."""
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = ngram_hashes(words, NGRAM)
    # A 5-gram is the lowest of some ``GAP`` in a row if it is the highest of the lowest around it.
    lowest = _sliding(np.minimum, runs, GAP)
    edge = np.zeros(GAP - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, lowest, edge]), GAP) == runs)
    at = at[at + SAMPLE <= len(words)]
    # In one word repeated, each 5-gram is the lowest in turn: of samples of that word alone, every
    # ``GAP``-th is enough.
    changes = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1], [True])))
    stretch = np.searchsorted(changes, at, side="right")
    inside = at + SAMPLE - NGRAM < changes[stretch]
    at = at[~inside | ((at - changes[stretch - 1]) % GAP == 0)]
    marks = runs[at]
    for k in range(NGRAM, SAMPLE, NGRAM):
        marks = (marks ^ runs[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        marks ^= marks >> np.uint64(32)
    return at, marks


def _starts(docs: DataFrame) -> DataFrame:
    """Where samples start: doc_id, start (word number), mark (hash of the sample)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(word_hashes(text.as_py())) for text in batch.column(1)]
            counts = [len(at) for at, _ in found]
            at = np.concatenate([at for at, _ in found] or [np.zeros(0, np.int64)])
            marks = np.concatenate([marks for _, marks in found] or [np.zeros(0, np.uint64)])
            keys = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(at.astype(np.int32)), pa.array(marks.view(np.int64))], ["doc_id", "start", "mark"]
            )

    return docs.select("doc_id", "text").mapInArrow(giving_back(find), "doc_id long, start int, mark long")


def _runs(docs: DataFrame) -> DataFrame:
    """Runs of ``PASSAGE`` words that hold a sample of the array ``starts``: doc_id, start, run (hash)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                some = batch.slice(first, TOGETHER)
                found = []
                for text, starts in zip(some.column(1).to_pylist(), some.column(2).to_pylist()):
                    runs, starts = ngram_hashes(word_hashes(text), PASSAGE), np.array(starts)
                    around = np.zeros(len(runs) + 1, np.int64)
                    np.add.at(around, np.maximum(starts - GAP, 0), 1)
                    np.add.at(around, np.minimum(starts + 1, len(runs)), -1)
                    at = np.flatnonzero(np.cumsum(around) > 0)
                    found.append((at, runs[at]))
                keys = some.column(0).to_numpy(zero_copy_only=False).repeat([len(at) for at, _ in found])
                at, runs = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(at.astype(np.int32)), pa.array(runs.view(np.int64))], ["doc_id", "start", "run"]
                )

    return docs.select("doc_id", "text", "starts").mapInArrow(giving_back(find), "doc_id long, start int, run long")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of ``PASSAGE`` words that occur earlier too: doc_id, start (word number, from 0), kept_doc_id
    (where the run occurs first).

    Earlier means a lower doc_id, then a lower word number, so a passage repeated within a document
    counts too, unless it overlaps the first. ``docs`` has distinct doc_ids.
    """
    starts = stored(_starts(docs))
    twice = starts.groupBy("mark").count().where("count > 1").select("mark")
    wanted = starts.join(twice, "mark").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    runs = stored(_runs(docs.select("doc_id", "text").join(wanted, "doc_id")))
    release(starts)
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (
        runs.join(first, "run")
        .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") - F.col("kept.start") >= PASSAGE))
        .select("doc_id", "start", F.col("kept.doc_id").alias("kept_doc_id"))
    )


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs like an earlier one: doc_id, number (of the paragraph, from 0), kept_doc_id (where the
    first of the group is).

    Similarity leads on from paragraph to paragraph. Those under ``NGRAM`` words, such as headings and
    names, are not compared. ``docs`` has distinct doc_ids.
    """
    between = F.when(F.col("text").rlike(_BLANK_LINE), _BLANK_LINE).otherwise(_LINE_END)
    paragraphs = (
        docs.select("doc_id", F.posexplode(F.split("text", between)).alias("number", "text"))
        .where(F.col("text").rlike(_LONG_ENOUGH))
        .withColumn("id", F.xxhash64("doc_id", "number"))
    )
    groups = similar(paragraphs.select("id", "text"), NGRAM, THRESHOLD, Bands.for_recall(THRESHOLD, RECALL, MOST_HASHES))
    members = stored(
        paragraphs.select("id", "doc_id", "number").join(groups.where("n_links > 0").select("id", "class_id"), "id").drop("id")
    )
    first = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "number")).alias("kept"))
    return (
        members.join(first, "class_id")
        .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("number") != F.col("kept.number")))
        .select("doc_id", "number", F.col("kept.doc_id").alias("kept_doc_id"))
    )


def _paragraph_ranges(text: str, numbers: np.ndarray) -> list[tuple[int, int]]:
    """Start and end word of the paragraphs with these numbers."""
    paragraphs = re.split(_BLANK_LINE if re.search(_BLANK_LINE, text) else _LINE_END, text)
    ends = np.cumsum([0, *[len(paragraph.split()) for paragraph in paragraphs]]).tolist()
    return [(ends[k], ends[k + 1]) for k in numbers]


def _chance(kept: np.ndarray) -> int:
    """How many of the first runs in a row only add words that are the same by chance: the next run is in
    an earlier document, which doesn't have those words."""
    return max((n for n in range(1, min(CHANCE, len(kept) - 1) + 1) if kept[n] < kept[:n].min()), default=0)


def _passages(starts: np.ndarray, kept: np.ndarray) -> list[tuple[int, int, set[int]]]:
    """Repeated runs of a document, in order, as passages: start, end, and documents that have them."""
    found = []
    for at in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) != 1) + 1):
        at = at[_chance(kept[at]) :]
        at = at[: len(at) - _chance(kept[at][::-1])]
        found.append((int(starts[at[0]]), int(starts[at[-1]]) + PASSAGE, set(kept[at].tolist())))
    return found


def _without(text: str, ranges: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the words in the ranges, and how many words that were."""
    words = list(_WORD.finditer(text))
    gone = np.zeros(len(words) + 1, np.int64)
    for start, end in ranges:
        gone[start] += 1
        gone[min(end, len(words))] -= 1
    out = (np.cumsum(gone[:-1]) > 0).tolist()
    parts, at = [], 0
    for k, word in enumerate(words):
        if out[k] and (k == 0 or not out[k - 1]):
            parts.append(text[at : word.start()])
        if out[k]:
            at = word.end()
    parts.append(text[at:].lstrip() if not "".join(parts).strip() else text[at:])
    return "".join(parts), sum(out)


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def _deduplicated(docs: DataFrame) -> DataFrame:
    """``deduplicate`` for distinct doc_ids."""
    repeated = repeated_runs(docs)
    # A row for each word of every repeat takes much more room than a list for each document.
    runs = stored(repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "kept_doc_id"))).alias("_runs")))
    release(repeated)
    like = similar_paragraphs(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "kept_doc_id"))).alias("_like"))

    @F.pandas_udf("text string, removed_words int, removed_ranges array<struct<start:int,end:int>>, kept_in array<bigint>")
    def cut(texts: pd.Series, starts: pd.Series, kept: pd.Series, numbers: pd.Series, like: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at, of, paragraphs, others in zip(texts, starts, kept, numbers, like):
            found = [] if at is None else _passages(at, of)
            ranges, holders = [(start, end) for start, end, _ in found], set().union(*[x for _, _, x in found])
            if paragraphs is not None:
                ranges += _paragraph_ranges(text, paragraphs)
                holders |= set(others.tolist())
            ranges = _joined(ranges)
            changed = _without(text, ranges) if ranges else (text, 0)
            rows.append((*changed, [{"start": a, "end": b} for a, b in ranges], sorted(holders)))
        return pd.DataFrame(rows, columns=["text", "removed_words", "removed_ranges", "kept_in"])

    found = runs.join(like, "doc_id", "full")
    # Spark would cut twice, in two workers, for a condition on the new columns if it were free to repeat the function.
    cuts = cut.asNondeterministic()("text", "_runs.start", "_runs.kept_doc_id", "_like.number", "_like.kept_doc_id")
    joined = docs.join(found, "doc_id", "left").withColumn("_cut", cuts)
    return joined.select(
        *[F.col("_cut.text").alias("text") if name == "text" else F.col(name) for name in docs.columns],
        "_cut.removed_words",
        "_cut.removed_ranges",
        "_cut.kept_in",
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and three new columns.

    ``removed_words`` says how many words went, ``removed_ranges`` which (start and end word in the old
    text) and ``kept_in`` the documents that still have them. Texts without repeats, NULL and empty ones
    stay as they are, with 0 and empty arrays; a document that was all repeats keeps its row with an
    empty text. Every repeat of a passage of ``PASSAGE`` words or more is found, whichever documents share
    it; at its edges, up to ``CHANCE`` words that the first of them doesn't have can stay. Paragraphs
    similar to an earlier one go as a whole.

    Each row is a document, also if its doc_id repeats or is NULL; those without one come last.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _deduplicated(docs)
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    rows = stored(docs.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    cut = stored(_deduplicated(rows.withColumnsRenamed({"doc_id": "_known"}).withColumnsRenamed({"_row": "doc_id"})))
    holders = (
        cut.select("doc_id", F.explode("kept_in").alias("_row"))
        .join(rows.select("_row", F.col("doc_id").alias("_holder")), "_row")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("_holder")).alias("_holders"))
    )
    return cut.join(holders, "doc_id", "left").select(
        *[F.col("_known").alias("doc_id") if name == "doc_id" else F.col(name) for name in docs.columns],
        "removed_words",
        "removed_ranges",
        F.coalesce("_holders", F.array().cast("array<bigint>")).alias("kept_in"),
    )
