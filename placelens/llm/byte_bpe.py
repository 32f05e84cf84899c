"""Byte-level BPE encoding and decoding of whole texts, exact at any word length.

A text is cut into pre-tokens by the vocabulary's split pattern; inside each one, the adjacent pair
of lowest rank is merged until none is left, ties to the left. ``RankQueue`` does this for all new
pre-tokens of a batch at once: their parts form one linked list, and positions wait in a bucket for
the rank of their pair. A pre-token of a million bytes costs no more per byte than a short one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from placelens.llm.distinct_words import Words, gathered, portions

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

#: Rank bits in one word of the queue's lower bitmap.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1


class Vocabulary:
    """Tokens, and which two of them join into which third."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        pairs: dict[int, int] = {}
        #: Tokens that can be part of one of lower rank.
        self.sinks = np.zeros(self.size, bool)
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                left, right = ranks.get(token[:at]), ranks.get(token[at:])
                if left is not None and right is not None:
                    pairs[left * (self.size + 1) + right] = rank
                for part in (left, right):
                    if part is not None and part > rank:
                        self.sinks[part] = True
        self.keys = np.array(sorted(pairs))
        self.joined = np.array([pairs[key] for key in self.keys.tolist()])
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)])
        #: Stands between pre-tokens; joins with nothing.
        self.gap = self.size

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two others join into, -1 if there is none."""
        wanted = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.joined[at], -1)


class RankQueue:
    """Positions by the rank of the pair that starts there.

    Two levels of bitmaps, one bit per rank below and one per word of the lower level above, tell the
    lowest rank that holds positions: find-first-set twice.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((ranks >> WORD_BITS) + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions; those of rank -1 have no pair."""
        order = np.argsort(ranks)
        order = order[np.searchsorted(ranks, 0, sorter=order) :]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(_changes(ranks)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            else:
                self.buckets[rank] = [positions[start:end]]
                self.words[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                self.summary |= 1 << (rank >> WORD_BITS)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        self.words[word] = bits ^ low
        if bits == low:
            self.summary ^= 1 << word
        rank = word << WORD_BITS | low.bit_length() - 1
        positions = np.sort(np.concatenate(self.buckets.pop(rank)))
        return rank, positions[_changes(positions)]


def _changes(flags: np.ndarray) -> np.ndarray:
    """Where a sorted array's values differ from the ones before; true for the first."""
    found = np.ones(len(flags), bool)
    np.not_equal(flags[1:], flags[:-1], out=found[1:])
    return found


def merge(tokens: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each pre-token, as little-endian 32-bit integers."""
    if not tokens:
        return []
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ids = vocabulary.bytes[np.frombuffer(b"\0".join([*tokens, b""]), np.uint8)]
    ends = np.cumsum(sizes)
    ids[ends - 1] = vocabulary.gap
    of = np.repeat(np.arange(len(tokens)), sizes)
    after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
    before[0] = len(ids) - 1  # a gap, as before every other pre-token
    pair = np.append(vocabulary.pair(ids[:-1], ids[1:]), -1)
    queue = RankQueue(vocabulary.size)
    queue.push(pair, np.arange(len(ids)))
    while queue.summary:
        rank, at = queue.pop()
        at = at[pair[at] == rank]  # other entries are stale
        if len(at) > 1:
            # In a run such as "aaaa", every other pair overlaps the one to its left.
            begins = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
            if len(begins) < len(at):
                place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
                at = at[place % 2 == 0]
        if vocabulary.sinks[rank] and len(at) > 1:
            # A merge that makes a pair of lower rank ends this turn for its pre-token, as that pair
            # goes first. The positions to its right wait.
            left = ids[before[at]]
            left[1:][after[after[at[:-1]]] == at[1:]] = rank
            token = np.full(len(at), rank)
            makes = np.stack([vocabulary.pair(left, token), vocabulary.pair(token, ids[after[after[at]]])])
            lower = ((makes >= 0) & (makes < rank)).any(0)
            passed = np.cumsum(lower) - lower
            begins = np.flatnonzero(_changes(of[at]))
            waits = passed > np.repeat(passed[begins], np.diff(np.append(begins, len(at))))
            queue.push(np.full(waits.sum(), rank), at[waits])
            at = at[~waits]
        gone = after[at]
        after[at] = after[gone]
        before[after[at]] = at
        ids[at], ids[gone], pair[gone] = rank, -1, -1
        fresh = np.concatenate([at, before[at]])
        ranks = vocabulary.pair(ids[fresh], ids[after[fresh] % len(ids)])
        pair[fresh] = ranks
        queue.push(ranks, fresh)
    left = np.flatnonzero((ids >= 0) & (ids < vocabulary.gap))
    found = ids[left].astype("<i4").tobytes()
    cuts = (np.searchsorted(left, ends) * 4).tolist()
    return [found[start:end] for start, end in zip([0, *cuts], cuts)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a rank file, a line each: the token in base 64, a space and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder of one rank file."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(read_ranks(path))
        # White space as Unicode defines it, whatever the pattern library's own \s holds.
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def encode_cuts(self, cuts: list[str]) -> list[bytes]:
        """Token ids of texts, each by itself, as little-endian 32-bit integers."""
        split = [self.pattern.findall(cut) for cut in cuts]
        ids: dict[str, bytes] = {}
        merged = []
        for token in {token for tokens in split for token in tokens}:
            rank = self.vocabulary.ranks.get(token.encode())
            if rank is None:
                merged.append(token)
            else:
                ids[token] = rank.to_bytes(4, "little")
        ids.update(zip(merged, merge([token.encode() for token in merged], self.vocabulary)))
        return [b"".join([ids[token] for token in tokens]) for tokens in split]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and how many each text has; none for NULL or empty text."""
        words = Words.between_single_spaces(pc.fill_null(texts, ""))
        # A space opens every word but a text's first.
        openings, first = np.unique(words.numbers[words.starts[:-1]], return_inverse=True)
        words.numbers = words.numbers.astype(np.int64)
        words.numbers[words.starts[:-1]] = first + len(words.distinct)
        found = self.encode_cuts([" " + word for word in words.distinct] + [words.distinct[k] for k in openings.tolist()])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<i4")
        return ids[gathered((np.cumsum(sizes) - sizes)[words.numbers], sizes[words.numbers])], words.sums(sizes)


class ByteDecoder:
    """Bytes of token ids."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def load_encoder(path: str) -> ByteBpe:
    """One encoder per file and Python process."""
    return ByteBpe(path)


@lru_cache(maxsize=2)
def load_decoder(path: str) -> ByteDecoder:
    """One decoder per file and Python process."""
    return ByteDecoder(path)


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _ids_column(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids))


def _decoded(decoder: ByteDecoder, ids: pa.ListArray) -> pa.Array:
    return pa.array([None if x.values is None else decoder.decode(x.values.to_numpy()) for x in ids], pa.binary())


def encode(docs: DataFrame, path: str | None = None, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the new column ``ids`` (array of int).

    ``path`` is a rank file on every machine, by default the multilingual one in ``TOKENIZER_DIR``.
    NULL and empty texts get an empty array. Other columns pass through; ``ids`` must be a new name.
    With ``decoded``, a column of that name has the bytes that the ids stand for, as ``decode`` gives them,
    made in the same step.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    at = docs.columns.index(text)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for portion in portions(batch, at):
                column = _ids_column(*load_encoder(path).encode(portion.column(at)))
                out = _with_column(portion, ids, column)
                yield _with_column(out, decoded, _decoded(load_decoder(path), column)) if decoded else out

    fields = [*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append(T.StructField(decoded, T.BinaryType()))
    return docs.mapInArrow(batches, T.StructType(fields))


def decode(docs: DataFrame, path: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids in ``ids`` stand for in the new column ``decoded``.

    NULL ids give NULL. Ids outside the vocabulary raise an error.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    at = docs.columns.index(ids)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield _with_column(batch, decoded, _decoded(load_decoder(path), batch.column(at)))

    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, T.StructField(decoded, T.BinaryType())]))
