"""Texts whose sets of word n-grams are similar, found by MinHash banding and checked in full.

Equal sets are handled as one. Sets that agree in a band share a bucket. Large buckets are cut into
blocks and each pair of blocks is a piece of work of bounded size, so one very common text neither
fills a task nor makes a row for each pair: a piece returns, for each of its sets, the number of its
links and the lowest member of its group. Small buckets share tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from placelens.llm.components import components
from placelens.llm.shingles import Bands, ngram_sets, set_keys
from placelens.llm.storage import release, stored
from placelens.llm.worker_memory import give_back, giving_back

#: Sets, and n-grams of all of them, in a block.
BLOCK_SETS, BLOCK_NGRAMS = 512, 500_000
#: Sets of a bucket up to which many buckets are compared together; n-grams of all those in a task.
SMALL, TASK_NGRAMS = 16, 1_000_000
#: Texts whose n-grams are hashed at once.
DESCRIBED_TOGETHER = 200
#: Columns of the membership matrix that are multiplied at once.
COLUMNS = 4096


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    shared = np.zeros((len(sets), len(sets)), np.float32)
    of = np.repeat(np.arange(len(sets)), [len(each) for each in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, of = values[order], of[order]
    if not len(values):
        return shared
    begins = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(begins) - 1
    common = np.bincount(column)[column] > 1  # an element of one set alone is in no overlap
    of, column = of[common], np.cumsum(begins[common]) - 1
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        member = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        member[of[start:end], column[start:end] - first] = 1
        shared += member @ member.T
    return shared


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected group."""
    labels = np.arange(len(linked))
    while True:
        lowest = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(1))
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def _small_pairs(piece_of: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of the same piece that share n-grams: first, second and how many. For many pieces of few
    sets at once."""
    of = np.repeat(np.arange(len(sets)), [len(each) for each in sets])
    keys = np.concatenate(sets) + (piece_of[of].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    keys, of = keys[order], of[order]
    codes = []
    for apart in range(1, SMALL):
        same = np.flatnonzero(keys[apart:] == keys[:-apart])
        if not len(same):
            break
        codes.append(of[same] * len(sets) + of[same + apart])
    found, shared = np.unique(np.concatenate(codes), return_counts=True) if codes else (np.zeros(0, int), np.zeros(0, int))
    return found // len(sets), found % len(sets), shared


def _compare(n: int, threshold: float):
    """Links among the sets of a task's pieces of work: id, links, root."""

    def similar_enough(shared, a, b):
        return shared >= threshold * (a + b - shared) - 1e-4

    def large(ids, copies, sets, block, crossed, bucket, buckets):
        sizes = np.array([len(each) for each in sets], np.float32)
        shared = overlaps(sets)
        linked = similar_enough(shared, sizes[:, None], sizes[None, :])
        np.fill_diagonal(linked, False)
        if crossed:
            linked &= block[:, None] != block[None, :]
        # A pair that meets in several buckets counts in the first.
        linked &= overlaps([np.array([key for key in keys if key < bucket], np.int64) for keys in buckets]) == 0
        some = linked.any(1)
        return ids[some], np.where(linked, copies[None, :], 0).sum(1)[some], ids[_groups(linked)[some]]

    def small(ids, copies, sets, piece_of, bucket, buckets):
        sizes = np.array([len(each) for each in sets])
        first, second, shared = _small_pairs(piece_of, sets)
        close = similar_enough(shared, sizes[first], sizes[second])
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in zip(first[close].tolist(), second[close].tolist()):
            if min(set(buckets[a]) & set(buckets[b])) < bucket[a]:
                continue
            links[a] += copies[b]
            links[b] += copies[a]
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        some = links > 0
        return ids[some], links[some], ids[root[some]]

    def found_in(task: pa.Table) -> pa.Table:
        # Within a piece in order of ids, so that the first member of a group is its lowest.
        task = task.sort_by([(name, "ascending") for name in ("bucket", "i", "j", "id")])
        ids, copies, bucket, i, j, block = (task[name].to_numpy() for name in ("id", "copies", "bucket", "i", "j", "block"))
        buckets = task["buckets"].to_pylist()
        ngrams, of, _ = ngram_sets(task["text"].to_pylist(), n)
        sets = np.split(ngrams, np.searchsorted(of, np.arange(1, len(ids))))
        changes = (bucket[1:] != bucket[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        piece_of = np.concatenate(([0], np.cumsum(changes)))
        starts = np.flatnonzero(np.concatenate(([True], changes, [True])))
        few = np.diff(starts)[piece_of] <= SMALL
        few &= i == j
        rows = np.flatnonzero(few)
        found = []
        if len(rows):
            own = [buckets[k] for k in rows]
            found.append(small(ids[rows], copies[rows], [sets[k] for k in rows], piece_of[rows], bucket[rows], own))
        for start, end in zip(starts, starts[1:]):
            if not few[start]:
                at = slice(start, end)
                found.append(large(ids[at], copies[at], sets[at], block[at], i[start] != j[start], bucket[start], buckets[at]))
        return pa.table(dict(zip(("id", "links", "root"), map(np.concatenate, zip(*found)))))

    def compare(task: pa.Table) -> pa.Table:
        found = found_in(task)
        give_back()
        return found

    return compare


def similar(texts: DataFrame, n: int, threshold: float, bands: Bands) -> DataFrame:
    """Groups of similar texts: id, class_id, n_links (all long).

    ``texts`` has a distinct whole-number ``id`` and a ``text``, and must give the same rows each time
    it is read. Two texts are linked if the Jaccard similarity of their sets of ``n`` words in a row is
    at least ``threshold``; ``bands`` set how likely a pair is found. ``n_links`` counts a text's linked
    texts, copies included, and ``class_id`` is the lowest id that links lead to. NULL and blank texts
    are linked to none.
    """
    texts = texts.select(F.col("id").cast("long").alias("id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), DESCRIBED_TOGETHER):
                some = batch.slice(at, DESCRIBED_TOGETHER)
                ngrams, of, full = ngram_sets(some.column(1).to_pylist(), n)
                if not len(full):
                    continue
                starts = np.searchsorted(of, full)
                k1, k2 = set_keys(ngrams, starts)
                size = np.diff(np.append(starts, len(of)))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.of(ngrams, starts).ravel()), bands.count)
                columns = [some.column(0).take(pa.array(full)), pa.array(k1), pa.array(k2), pa.array(size), keys.cast(pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "k1", "k2", "size", "bands"])

    sets = stored(texts.mapInArrow(giving_back(describe), "id long, k1 long, k2 long, size long, bands array<long>"))
    distinct = stored(
        sets.groupBy("k1", "k2")
        .agg(F.min(F.struct("id", "size", "bands")).alias("first"), F.count("*").alias("copies"))
        .select("k1", "k2", "copies", "first.*")
    )

    entries = distinct.select("id", "copies", "size", F.explode("bands").alias("bucket"))
    buckets = stored(
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("sets"),
            F.sum("size").alias("ngrams"),
            F.bit_xor(F.xxhash64("id")).alias("x"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
        )
        .where("sets > 1")
        .groupBy("sets", "ngrams", "x", "y")  # of buckets with the same members, one is enough
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "ngrams", F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("ngrams") / BLOCK_NGRAMS)).alias("blocks"))
    )
    met = entries.join(buckets.drop("ngrams"), "bucket").withColumn(
        "buckets", F.collect_list("bucket").over(Window.partitionBy("id"))  # no more than there are bands
    )
    kept = buckets.agg(F.sum("ngrams")).first()[0] or 0
    tasks = F.lit(1 + kept // TASK_NGRAMS)
    work = (
        met.join(texts, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .withColumn(
            "task",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), tasks)).otherwise(F.xxhash64("bucket", "i", "j")),
        )
        .select("task", "id", "copies", "text", "bucket", "buckets", "block", "i", "j")
    )
    found = stored(work.groupBy("task").applyInArrow(_compare(n, threshold), "id long, links long, root long"))

    release(buckets)
    groups = components(found.select("id", "root"))
    links = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    classes = (
        distinct.select("k1", "k2", "copies", F.col("id").alias("node"))
        .join(links.join(groups, "node"), "node", "left")
        .select(
            "k1",
            "k2",
            F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    known = sets.select("id", "k1", "k2").join(classes, ["k1", "k2"]).select("id", "class_id", "n_links")
    result = stored(
        texts.select("id")
        .join(known, "id", "left")
        .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    # The result is small; what led to it is not.
    for step in (sets, distinct, found, groups):
        release(step)
    return result
