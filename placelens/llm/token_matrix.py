"""Binary training input: packed matrices of token ids with their segment boundaries.

Each task packs its own documents, a bounded number of tokens at a time, so nothing is shuffled. Pieces
go longest first into the row with the least room that still holds them; a segment tree over the rows'
room finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from placelens.llm import word_tokens
from placelens.llm.distinct_words import portions

SEQUENCE = 2048
#: Tokens that are packed together, and rows of a matrix.
PACKED_TOGETHER, MATRIX_ROWS = 4_000_000, 256
#: ``<|endoftext|>``, after each document and in what stays free at the end of a row.
END_OF_TEXT = 49407

SCHEMA = (
    "matrix_id string, n_rows int, token_ids binary, cumulative_lengths array<array<int>>, "
    "position_resets array<array<int>>, segments array<array<struct<doc_id: long, piece: int>>>"
)
_ARROW = pa.schema([
    ("matrix_id", pa.string()),
    ("n_rows", pa.int32()),
    ("token_ids", pa.binary()),
    ("cumulative_lengths", pa.list_(pa.list_(pa.int32()))),
    ("position_resets", pa.list_(pa.list_(pa.int32()))),
    ("segments", pa.list_(pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32())])))),
])


class Room:
    """Rows by the room they have left: a segment tree over 0..capacity that counts rows."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``length``, and that room; None if there is none."""
        node = length + self.leaves
        if not self.counts[node]:
            # Up to the first right-hand neighbour that holds rows, then down on its left.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers whose lengths add up to ``capacity`` at most."""
    rows: list[list[int]] = []
    room = Room(capacity)
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        row, left = room.take(lengths[piece]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        room.put(row, left - lengths[piece])
    return rows


def _matrices(pieces: list[tuple[int, int, bytes]], capacity: int) -> Iterator[dict]:
    """Matrices of pieces (doc_id, piece, 32-bit ids)."""
    lengths = [len(ids) // word_tokens.ID_BYTES for _, _, ids in pieces]
    rows = best_fit_decreasing(lengths, capacity)
    for at in range(0, len(rows), MATRIX_ROWS):
        some = rows[at : at + MATRIX_ROWS]
        ids = np.full((len(some), capacity), END_OF_TEXT, "<u2")
        for row, held in zip(ids, some):
            joined = np.frombuffer(b"".join([pieces[k][2] for k in held]), "<u4")
            row[: len(joined)] = joined
        ends = [[0, *np.cumsum([lengths[k] for k in held]).tolist()] for held in some]
        yield {
            "n_rows": len(some),
            "token_ids": ids.tobytes(),
            "cumulative_lengths": ends,
            "position_resets": [row[:-1] for row in ends],
            "segments": [[{"doc_id": pieces[k][0], "piece": pieces[k][1]} for k in held] for held in some],
        }


def matrices(docs: DataFrame, capacity: int = SEQUENCE, path: str | None = None) -> DataFrame:
    """Documents (doc_id, text) as matrices of up to ``MATRIX_ROWS`` rows of ``capacity`` token ids.

    Each document is its ids and ``END_OF_TEXT``; longer ones are cut into pieces of ``capacity`` and
    lose nothing. NULL and empty texts are one closing id. Returns the columns of ``SCHEMA``:

    - matrix_id: the task that packed it and the matrix's number there;
    - token_ids: row by row, little-endian unsigned 16-bit;
    - cumulative_lengths: by row, 0 and where each segment ends, as variable-length attention takes them;
    - position_resets: by row, where position ids start again from 0;
    - segments: by row, each segment's document and piece.
    """

    path = path or word_tokens.default_path()

    def packed(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[tuple[int, int, bytes]] = []
        tokens = 0
        for batch in rows:
            for portion in portions(batch, 1, word_tokens.BYTES_TOGETHER):
                cut = word_tokens.cut(word_tokens.load(path), *portion.columns, capacity, END_OF_TEXT)
                for doc_id, piece, _, length, ids in zip(*[column.to_pylist() for column in cut.columns]):
                    if tokens + length > PACKED_TOGETHER:
                        yield from _matrices(held, capacity)
                        held, tokens = [], 0
                    held.append((doc_id, piece, ids))
                    tokens += length
        yield from _matrices(held, capacity)

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, matrix in enumerate(packed(rows)):
            yield pa.RecordBatch.from_pylist([matrix | {"matrix_id": f"{task}-{k}"}], schema=_ARROW)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack, SCHEMA)


def texts_ids(packed: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """The pieces that matrices hold: doc_id, piece, ids (array of int). The inverse of ``matrices``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in batch.to_pylist():
                ids = np.frombuffer(matrix["token_ids"], "<u2").reshape(-1, capacity)
                rows = [
                    {**segment, "ids": row[start:end].tolist()}
                    for row, ends, segments in zip(ids, matrix["cumulative_lengths"], matrix["segments"])
                    for start, end, segment in zip(ends, ends[1:], segments)
                ]
                kinds = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("ids", pa.list_(pa.int32()))])
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return packed.select("token_ids", "cumulative_lengths", "segments").mapInArrow(unpack, "doc_id long, piece int, ids array<int>")
