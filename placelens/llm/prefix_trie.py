"""A trie of conversations: which beginnings they share, and what computing each one once would save.

Conversations are dealt to containers, each below one head: the turns that all in it begin with. A container
with too many conversations bursts: what follows its head parts it into new ones, again and again, until
all are small or hold one conversation over and over. Spark sorts the conversations of each container, and
one sweep over them builds its nodes. Only the heads that burst are left to be put together from their
containers' totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.llm.storage import release, stored

#: Conversations of a container, unless they are all equal.
CONTAINER = 20_000
#: Nodes that a sweep returns together.
NODES_TOGETHER = 10_000
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256().hexdigest()

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
#: A container's top node also has its turns and their sizes, and whether others hold more of it.
_SWEPT = f"{_NODE}, head array<binary>, head_words array<int>, part boolean"
_ARROW = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends_sha256", pa.string()),
    ("head", pa.list_(pa.binary())),
    ("head_words", pa.list_(pa.int32())),
    ("part", pa.bool_()),
])
_COLUMNS = [column.split()[0] for column in _NODE.split(", ")]


def paths(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as one row each: conv_id, ids, words.

    ``ids`` has a digest of each turn's role and text in the order of ``turn`` (NULL first, equal numbers by
    digest), ``words`` the number of its words. NULL role or text counts as empty. Rows without a conv_id
    belong to no conversation. A row takes about 20 bytes for each turn of its conversation.
    """
    role, text = (F.coalesce(turns[name].cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    turn = F.struct(turns["turn"], digest.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    told = turns.where("conv_id is not null").groupBy(turns["conv_id"].cast("long").alias("conv_id"))
    told = told.agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return told.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"))


def branched(told: DataFrame, origin: Column, shared: Column, most: int) -> DataFrame:
    """Conversations whose first turns are those of another one.

    ``told`` is a result of ``paths``. Each conversation gets the first ``shared`` turns (a number up to
    ``most``) of the one that ``origin`` names, as many as that has, and then its own after its first ``shared``.
    """
    opening = told.select(
        F.col("conv_id").alias("_origin"), F.slice("ids", 1, most).alias("_ids"), F.slice("words", 1, most).alias("_words")
    )
    wanted = told.withColumns({"_origin": origin, "_shared": shared}).join(opening, "_origin", "left")

    def joined(name: str) -> Column:
        first = F.coalesce(F.slice(f"_{name}", F.lit(1), F.col("_shared")), F.slice(name, 1, 0))
        return F.concat(first, F.slice(name, F.col("_shared") + 1, F.greatest(F.size(name), F.lit(1)))).alias(name)

    return wanted.select("conv_id", joined("ids"), joined("words"))


def _common(first: list[bytes], second: list[bytes]) -> int:
    """How many elements two lists begin with alike."""
    for k, (a, b) in enumerate(zip(first, second)):
        if a != b:
            return k
    return min(len(first), len(second))


def burst(told: DataFrame, most: int = CONTAINER) -> DataFrame:
    """Conversations with ``head``: how many of its first turns name a conversation's container.

    A container of more than ``most`` conversations that aren't all equal parts by the turn after those that
    all of them share, so a long common beginning takes one step, not one for each turn.
    """
    held = stored(told.withColumn("head", F.lit(1)))
    while True:
        container = F.slice("ids", F.lit(1), F.col("head"))
        counts = held.groupBy(container.alias("_container"), "head").agg(
            F.count("*").alias("n"), F.min("ids").alias("low"), F.max("ids").alias("high")
        )
        # The lowest and the highest share what all of them share.
        both = F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b))
        large = stored(
            counts.where((F.col("n") > most) & (F.col("low") != F.col("high")))
            .select("_container", "head", F.array_position(both, F.lit(False)).cast("int").alias("_next"))
        )
        if large.isEmpty():
            release(large)
            return held
        parted = held.withColumn("_container", container).join(large, ["_container", "head"], "left")
        last, held = held, stored(parted.select(*told.columns, F.coalesce("_next", "head").alias("head")))
        release(last)
        release(large)


@dataclass
class _Open:
    """A node whose conversations are still coming."""

    words: int
    n_convs: int = 0
    least: int | None = None
    leaves: int = 0
    saved: int = 0
    ends: hashlib._Hash | None = None
    children: list[tuple] = field(default_factory=list)

    def end(self, conv_id: int) -> None:
        """One more conversation ends here; they come in ascending order."""
        if self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
            self.least = conv_id if self.least is None else min(self.least, conv_id)
        else:
            self.ends.update(f",{conv_id}".encode())
        self.n_convs += 1

    def totals(self) -> tuple:
        saved = self.saved + (self.n_convs - 1) * self.words
        digest = self.ends.hexdigest() if self.ends else NOTHING
        return self.n_convs, len(self.children), self.leaves or 1, saved, digest


def _sweep(rows: Iterator[tuple[int, list[bytes], list[int], int]]) -> Iterator[tuple]:
    """Nodes of conversations that come sorted by container, turns and conv_id, as rows of ``_SWEPT``.

    Only the nodes of the latest conversation are open, with their children, as a child's row names the
    lowest conversation of its parent.
    """
    opened: list[_Open] = []
    ids: list[bytes] = []
    words: list[int] = []
    top, part = 0, False

    def close(depth: int) -> Iterator[tuple]:
        """Close the nodes below ``depth``."""
        while opened and top + len(opened) - 1 > depth:
            node, at = opened.pop(), top + len(opened)
            for child in node.children:
                yield child[0], at + 1, node.least, *child[1:], None, None, None
            totals = node.totals()
            if opened:
                above = opened[-1]
                above.children.append((node.least, *totals))
                above.n_convs += node.n_convs
                above.least = node.least if above.least is None else min(above.least, node.least)
                above.leaves += totals[2]
                above.saved += totals[3]
            else:
                yield node.least, at, None, *totals, ids[:at], words[:at], part

    for conv_id, its_ids, its_words, head in rows:
        same = _common(ids, its_ids)
        if opened and (same < top or (len(its_ids) < head) != part or (part and len(its_ids) != top)):
            yield from close(-1)
        else:
            yield from close(same)
        if not opened:
            top, part = min(head, len(its_ids)), len(its_ids) < head
            opened.append(_Open(its_words[top - 1] if top else 0))
        opened.extend(map(_Open, its_words[top + len(opened) - 1 :]))
        opened[-1].end(conv_id)
        ids, words = its_ids, its_words
    yield from close(-1)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*nodes), _ARROW.types)], schema=_ARROW)

    nodes: list[tuple] = []
    for node in _sweep(row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns])):
        nodes.append(node)
        if len(nodes) == NODES_TOGETHER:
            yield made(nodes)
            nodes = []
    if nodes:
        yield made(nodes)


def _heads(tops: DataFrame) -> DataFrame:
    """Nodes above the containers' tops, from the totals of those: the columns of ``_NODE`` and ``head``."""
    size = F.size("head")
    # A top that is part of a node counts for that node too.
    above = tops.select("*", F.explode(F.sequence(F.lit(0), F.when(F.col("part"), size).otherwise(size - 1))).alias("at"))
    parts = above.select(
        F.slice("head", F.lit(1), F.col("at")).alias("node"),
        F.when(F.col("at") < size, F.slice("head", F.lit(1), F.col("at") + 1)).alias("child"),
        F.when(F.col("at") > 0, F.get("head_words", F.col("at") - 1)).otherwise(0).alias("words"),
        "conv_id",
        "n_convs",
        F.when(F.col("part"), 0).otherwise(F.col("n_leaves")).alias("n_leaves"),
        F.when(F.col("part"), 0).otherwise(F.col("saved_tokens")).alias("saved"),
        F.when(F.col("part") & (F.col("at") == size), F.col("ends_sha256")).alias("ends"),
    )
    by_child = parts.groupBy("node", "child").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("words").alias("words"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved")],
        F.max("ends").alias("ends"),
    )
    nodes = by_child.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("child").alias("n_children"),
        F.first("words").alias("words"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved")],
        F.coalesce(F.max("ends"), F.lit(NOTHING)).alias("ends_sha256"),
    )
    nodes = nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("words"))
    # What a head saves itself also counts for all heads above it.
    own = nodes.select(F.explode(F.sequence(F.lit(0), F.size("node"))).alias("at"), "node", "own")
    own = own.groupBy(F.slice("node", F.lit(1), F.col("at")).alias("node")).agg(F.sum("own").alias("heads_saved"))
    return nodes.join(own, "node").select(
        "conv_id",
        F.size("node").cast("long").alias("depth"),
        "n_convs",
        "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") + F.col("heads_saved")).alias("saved_tokens"),
        "ends_sha256",
        F.col("node").alias("head"),
    )


def trie(told: DataFrame, most: int = CONTAINER) -> DataFrame:
    """Nodes of the trie of conversations (conv_id, ids, words; see ``paths``), one row each.

    A node stands for a distinct sequence of first turns; the root has none. Returns

    - conv_id: the lowest conversation that begins so; depth: turns; parent_conv_id: the parent's conv_id;
    - n_convs: conversations that begin so; n_children; n_leaves: nodes without children at or below it;
    - saved_tokens: words that need not be computed again at or below it if each node is computed once;
    - ends_sha256: digest of the conv_ids, ascending and joined by commas, of conversations with no more turns.

    Conversations without turns end at the root. No conversations give no nodes. The conversations of one
    container are read in turn, never held together; equal ones stay in one container however many they are,
    as their digest is one sequence.
    """
    held = burst(told, most)
    container = F.slice("ids", F.lit(1), F.col("head"))
    dealt = held.repartition(container, F.size("ids") < F.col("head")).sortWithinPartitions(F.size("ids") < F.col("head"), "ids", "conv_id")
    swept = stored(dealt.select("conv_id", "ids", "words", "head").mapInArrow(_swept, _SWEPT))
    tops = swept.where("head is not null")
    heads = stored(_heads(tops))
    parents = heads.select(F.col("head").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))

    def placed(nodes: DataFrame) -> DataFrame:
        parent = F.when(F.size("head") > 0, F.slice("head", F.lit(1), F.size("head") - 1))
        return nodes.drop("parent_conv_id").withColumn("_parent", parent).join(parents, "_parent", "left").select(*_COLUMNS)

    inner = swept.where("head is null").select(*_COLUMNS)
    return inner.unionByName(placed(tops.where("not part"))).unionByName(placed(heads))
