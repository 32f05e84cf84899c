"""Approximate nearest neighbours by Euclidean distance, with a statistical stopping test.

Vectors are projected on a few random directions with normal (2-stable) weights. The squared distance
of two projections, over that of the vectors, then follows a chi-square distribution. A kd-tree over the
projections hands out candidates from near to far, their true distances are computed, and the search
ends when vectors as near as the worst one kept would almost surely have come up by now.

The upper part of the tree, learnt from a sample, deals the vectors over tasks. A query searches its own
part first and then only those that could still hold something nearer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.llm.storage import stored

#: Projected dimensions (an even number).
DIMENSIONS = 10
#: Probability that a vector nearer than the worst one kept has come up when the search ends.
CONFIDENCE = 0.98
#: Vectors in a task's part of the tree, about; in a leaf; and leaves whose distances are taken at once.
PART, LEAF, LEAVES_AT_ONCE = 16_384, 64, 8
#: Queries that meet a part in one task.
QUERIES_TOGETHER = 8_192
#: Vectors that the upper part of the tree is learnt from.
SAMPLE = 50_000


def chi_square_quantile(probability: float, degrees: int) -> float:
    """For an even number of degrees of freedom."""

    def below(x: float) -> float:
        terms = [math.exp(k * math.log(x / 2) - math.lgamma(k + 1) - x / 2) for k in range(degrees // 2)]
        return 1 - sum(terms)

    low, high = 1e-9, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def directions(size: int) -> np.ndarray:
    """The random directions for vectors of a size; the same every time."""
    return np.random.default_rng(size).standard_normal((size, DIMENSIONS))


def split(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Halve points ``depth`` times across their widest direction: their order by leaf, and for each inner
    node, numbered from 1 so that node k has the children 2k and 2k + 1, the direction and value."""
    order = np.arange(len(points))
    axes, values = np.zeros(1 << depth, int), np.zeros(1 << depth)
    bounds = [(0, len(points))]
    for level in range(depth):
        halves = []
        for k, (start, end) in enumerate(bounds, start=1 << level):
            middle = (start + end) // 2
            if end - start > 1:
                own = points[order[start:end]]
                axis = int(np.ptp(own, axis=0).argmax())
                ranked = np.argpartition(own[:, axis], middle - start)
                axes[k], values[k] = axis, own[ranked[middle - start], axis]
                order[start:end] = order[start:end][ranked]
            halves += [(start, middle), (middle, end)]
        bounds = halves
    return order, axes, values


class Parts:
    """The upper part of the tree: which task's part a projected vector belongs to."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        _, self.axes, self.values = split(sample, depth)
        self.low = np.full((1 << depth, DIMENSIONS), -np.inf)
        self.high = np.full((1 << depth, DIMENSIONS), np.inf)
        for part in range(1 << depth):
            node = 1
            for level in reversed(range(depth)):
                right = part >> level & 1
                (self.low if right else self.high)[part, self.axes[node]] = self.values[node]
                node = 2 * node + right

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] >= self.values[node])
        return node - (1 << self.depth)

    def within(self, point: np.ndarray, square: float) -> np.ndarray:
        """Parts that reach into a squared distance of a projected point."""
        return np.flatnonzero(_box_squares(point, self.low, self.high) <= square)


def _box_squares(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)


class Tree:
    """A task's part of the tree with its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors @ directions(vectors.shape[1])
        depth = max(0, math.ceil(math.log2(max(1, len(ids) / LEAF))))
        order, _, _ = split(points, depth)
        self.ids, self.vectors = ids[order], vectors[order]
        edges = [0, len(ids)]
        for _ in range(depth):
            edges = sorted({*edges, *[(start + end) // 2 for start, end in zip(edges, edges[1:])]})
        self.starts = np.array(edges)
        self.low = np.minimum.reduceat(points[order], self.starts[:-1])
        self.high = np.maximum.reduceat(points[order], self.starts[:-1])

    def search(self, own: int, query: np.ndarray, k: int, worst: float) -> list[tuple[float, int]]:
        """The nearest found: (distance, id), at most ``k`` and not the query itself. ``worst`` is the
        distance that the k-th must not exceed to matter."""
        squares = _box_squares(query @ directions(len(query)), self.low, self.high)
        order = np.argsort(squares, kind="stable")
        limit = chi_square_quantile(CONFIDENCE, DIMENSIONS)
        found: list[tuple[float, int]] = []
        for at in range(0, len(order), LEAVES_AT_ONCE):
            if squares[order[at]] > limit * worst**2:
                break
            rows = np.concatenate([np.arange(self.starts[leaf], self.starts[leaf + 1]) for leaf in order[at : at + LEAVES_AT_ONCE]])
            distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            near = distances <= worst
            found += [pair for pair in zip(distances[near].tolist(), self.ids[rows[near]].tolist()) if pair[1] != own]
            found = sorted(found)[:k]
            if len(found) == k:
                worst = min(worst, found[-1][0])
        return found


def _vectors(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    values = table[column]
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 1)


def nearest(vectors: DataFrame, wanted: str, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row that meets the condition ``wanted``: query_id,
    rank (from 1), the key's own name, score (Euclidean distance). Equal distances go by the lower key.

    Keys are distinct whole numbers. Vectors that are NULL or zero, hold NULL, NaN or infinite numbers,
    or have another length than most take no part. All candidates are returned if there are fewer than
    ``k``. Of equal vectors, only the ``k + 1`` with the lowest keys can be among the nearest, and only
    those are searched.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(F.col(vector), lambda x: x != 0)
    )
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id long, rank int, {key} long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    size, n = sizes
    usable = usable.where(F.size("v") == size)
    weights = directions(size)
    depth = max(0, math.ceil(math.log2(n / PART)))
    share = min(1.0, SAMPLE / n)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("v").toArrow() if depth else None
    parts = Parts(_vectors(sample, "v") @ weights if depth else np.zeros((0, DIMENSIONS)), depth)
    shared = spark.sparkContext.broadcast(parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = shared.value.of(_vectors(batch, "v") @ weights) if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], ["id", "v", "part"])

    dealt = stored(usable.mapInArrow(deal, "id long, v array<double>, part int"))
    twins = Window.partitionBy("v").orderBy("id")
    candidates = dealt.withColumn("twin", F.row_number().over(twins)).where(F.col("twin") <= k + 1).drop("twin")
    asked_for = vectors.where(wanted).select(F.col(key).cast("long").alias("id"))
    queries = dealt.join(asked_for, "id", "left_semi").select(
        *[F.col(column).alias(column) for column in dealt.columns], F.lit(float("inf")).alias("worst")
    )
    answer = "query_id long, id long, score double"

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if len(asked) and len(held):
            tree = Tree(held["id"].to_numpy(), _vectors(held, "v"))
            for own, query, worst in zip(asked["id"].to_pylist(), _vectors(asked, "v"), asked["worst"].to_pylist()):
                rows += [(own, other, distance) for distance, other in tree.search(own, query, k, worst)]
        columns = zip(*rows) if rows else [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    def meet(asked: DataFrame, blocks: int) -> DataFrame:
        asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        held = candidates.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(search, answer)

    blocks = -(-queries.count() // QUERIES_TOGETHER) or 1
    found = stored(meet(queries, blocks))
    if depth:
        limit = chi_square_quantile(CONFIDENCE, DIMENSIONS)

        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                points = _vectors(batch, "v") @ weights if len(batch) else []
                for k_row, (point, worst, home) in enumerate(zip(points, batch["worst"].to_pylist(), batch["part"].to_pylist())):
                    rows += [(k_row, part) for part in shared.value.within(point, limit * worst**2).tolist() if part != home]
                taken = batch.take(pa.array([row for row, _ in rows], pa.int64()))
                part = pa.array([part for _, part in rows], pa.int32())
                yield pa.RecordBatch.from_arrays([taken["id"], taken["v"], part, taken["worst"]], ["id", "v", "part", "worst"])

        bounds = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.max("score").alias("far"))
        bounded = queries.drop("worst").join(bounds, "id", "left").select(
            "id", "v", "part", F.when(F.col("n") == k, F.col("far")).otherwise(float("inf")).alias("worst")
        )
        further = bounded.mapInArrow(others, "id long, v array<double>, part int, worst double")
        found = found.unionByName(meet(further, blocks))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
