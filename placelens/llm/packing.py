"""Best-fit packing of pieces of known length into as few sequences of fixed capacity as possible.

Lengths are whole numbers up to the capacity, so a histogram of them, with one row per length
whatever the number of pieces, is all that the plan needs. The plan follows the linear grouping
scheme for bin packing:

1. large lengths, longest first, are cut into groups with equally many pieces, and each is rounded
   up to the longest of its group;
2. for these few sizes, a linear program picks configurations (how many pieces of each size share a
   sequence) that need the fewest sequences;
3. actual pieces take the places of the rounded sizes, which leaves them some room;
4. the other pieces go, longest first, where they fit best, as do those of badly filled sequences.

The plan says which ranks among the pieces of each length go to which sequences. Spark ranks the
pieces and joins them with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pieces longer than this share of the capacity count as large.
LARGE = 1 / 8
#: Sizes that the linear program sees.
GROUPS = 48
#: Room, as shares of the capacity, that a configuration's sequences may have left before the small
#: pieces come. The pieces of emptier ones are placed anew by best fit. Each is tried and the plan
#: with the fewest sequences taken, which so never needs more than best fit alone (-1).
MOST_ROOM = (1, 1 / 32, 1 / 128, 1 / 512, 0, -1)
#: Pieces of one length that are ranked together; more are dealt over several tasks.
RANKED_TOGETHER = 20_000

#: Pieces of a sequence: (length, how many).
Contents = tuple[tuple[int, int], ...]


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable configuration that fits the capacity (unbounded knapsack)."""
    useful = np.flatnonzero(values > 0)
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fits = sizes[useful]
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        can = useful[fits <= room]
        if len(can):
            totals = best[room - sizes[can]] + values[can]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], last[room] = totals[top], can[top]
    counts = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], counts


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each, rounded down from the linear program's
    optimum. Solved by the simplex method, which asks the knapsack for one configuration at a time."""
    basis = np.diag(capacity // sizes).astype(float)
    amounts = counts / (capacity // sizes)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, entering = _best_configuration(sizes, prices, capacity)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, entering)
        rising = np.flatnonzero(change > 1e-12)
        ratios = amounts[rising] / change[rising]
        leaving = rising[ratios.argmin()]
        amounts = amounts - ratios.min() * change
        amounts[leaving] = ratios.min()
        basis[:, leaving] = entering
    return [(basis[:, k].round().astype(int), int(amounts[k] + 1e-6)) for k in range(len(sizes)) if amounts[k] >= 1 - 1e-6]


def _take(pool: list[list[int]], wanted: int) -> list[tuple[int, int]]:
    """Runs (length, how many) of the next ``wanted`` pieces of a group, fewer if it runs out."""
    runs = []
    while wanted and pool:
        length, left = pool[-1]
        n = min(wanted, left)
        runs.append((length, n))
        wanted -= n
        pool[-1][1] -= n
        if n == left:
            pool.pop()
    return runs


def _best_fit(
    begun: list[tuple[Contents, int, int]], rest: dict[int, int], capacity: int
) -> list[tuple[Contents, int]]:
    """Put the pieces counted in ``rest``, longest first, where they leave the least room. ``begun``
    holds sequences with pieces in them: (contents, room left, how many such sequences)."""
    by_room: dict[int, list[tuple[Contents, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(contents: Contents, room: int, n: int) -> None:
        if n:
            if room not in by_room:
                insort(rooms, room)
            by_room[room].append((contents, n))

    for contents, room, n in begun:
        put(contents, room, n)
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put((), capacity, -(-left // (capacity // length)))
                continue
            room = rooms[at]
            contents, n = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            each = room // length
            full = min(n, left // each)
            put((*contents, (length, each)), room - each * length, full)
            left -= full * each
            if full < n:
                if left:
                    put((*contents, (length, left)), room - left * length, 1)
                    full, left = full + 1, 0
                put(contents, room, n - full)
    return [item for room in rooms for item in by_room[room] if item[0]]


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[Contents, int]]:
    """Contents of sequences and how many sequences have them, from the count of each length."""
    large = sorted((length for length in histogram if length > capacity * LARGE), reverse=True)
    total = sum(histogram[length] for length in large)
    groups: list[list[list[int]]] = []
    seen = 0
    for length in large:
        left = histogram[length]
        while left:
            group = seen * GROUPS // total
            n = min(left, -(-(group + 1) * total // GROUPS) - seen)
            if len(groups) <= group:
                groups += [[] for _ in range(group + 1 - len(groups))]
            groups[group].append([length, n])
            seen, left = seen + n, left - n
    merged: dict[int, list[list[int]]] = defaultdict(list)
    for group in groups:
        if group:
            merged[group[0][0]] += group
    sizes = np.array(sorted(merged, reverse=True), dtype=int)
    pools = [merged[size][::-1] for size in sizes.tolist()]

    filled: list[tuple[Contents, int]] = []
    if len(sizes):
        counts = np.array([sum(n for _, n in pool) for pool in pools])
        for configuration, n in configurations(sizes, counts, capacity):
            slots = [_take(pools[k], n) for k, times in enumerate(configuration) for _ in range(times)]
            cuts = sorted({0} | {end for runs in slots for end in np.cumsum([m for _, m in runs]).tolist()})
            ends = [np.cumsum([m for _, m in runs]) for runs in slots]
            for start, stop in zip(cuts, cuts[1:]):
                held: dict[int, int] = defaultdict(int)
                for runs, run_ends in zip(slots, ends):
                    at = int(np.searchsorted(run_ends, start, side="right"))
                    if at < len(runs):
                        held[runs[at][0]] += 1
                filled.append((tuple(sorted(held.items(), reverse=True)), stop - start))

    room = [capacity - sum(length * times for length, times in contents) for contents, _ in filled]
    plans = []
    for most in MOST_ROOM:
        kept = [(contents, left, n) for (contents, n), left in zip(filled, room) if left <= most * capacity]
        rest = dict(histogram)
        for contents, _, n in kept:
            for length, times in contents:
                rest[length] -= times * n
        plans.append(_best_fit(kept, rest, capacity))
    return min(plans, key=lambda planned: sum(n for _, n in planned))


def _places(planned: list[tuple[Contents, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, rank after the last, first sequence, pieces in each, offset)."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for contents, n in planned:
        offset = 0
        for length, each in contents:
            first = used[length]
            used[length] += each * n
            rows.append((length, first, used[length], sequence, each, offset))
            offset += length * each
        sequence += n
    return rows


def pack(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece"), length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (both long): places without gaps or overlap.

    ``keys`` tell pieces apart and ``pieces`` must give the same rows each time it is read (a stored
    table). Lengths run from 1 to ``capacity``; others raise an error. The histogram on the driver
    and the broadcast plan depend on the capacity alone. Equal lengths are placed in any order.
    """
    spark = pieces.sparkSession
    histogram = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    if any(value is None or not 0 < value <= capacity for value in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    planned = np.array(_places(plan(histogram, capacity)), np.int64).reshape(-1, 6)
    names = ["_length", "_first", "_end", "_sequence", "_each", "_offset"]
    places = spark.createDataFrame(pa.table(dict(zip(names, planned.T))))  # rows instead of Arrow would start Python workers
    parts = -(-max(histogram.values(), default=1) // RANKED_TOGETHER)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    before = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(length).alias("_of"), F.col("_part").alias("_in"))
        .agg(F.count("*").alias("_n"))
        .select("_of", "_in", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(length, "_part").orderBy(*keys)
    ranked = (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(starts, (F.col(length) == F.col("_of")) & (F.col("_part") == F.col("_in")))
        .withColumn("_rank", F.col("_start") + F.col("_row") - 1)
    )
    at = F.col("_rank") - F.col("_first")
    return ranked.join(
        F.broadcast(places),
        (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
    ).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(at / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + F.pmod(at, F.col("_each")) * F.col(length)).cast("long").alias("offset"),
    )
