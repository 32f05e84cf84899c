"""How the tokens of two tokenizers correspond, in every text and over the whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group of tokens ends:
tokens of one group are linked, whatever the cuts inside it. The ends that both have are found by a
galloping intersection of the two lists of ends, and each distinct word of many texts is aligned once.

Over the corpus, a pair of linked ids counts once for each document that has it. Documents stay in the
blocks that were aligned together: only a block's distinct pairs are counted and get their counts back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm import byte_bpe
from placelens.llm.distinct_words import Words, gathered, portions
from placelens.llm.storage import stored
from placelens.llm.worker_memory import give_back

BYTE_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Words that are encoded in one run, and documents whose pairs are listed at once.
WORDS_IN_RUN, DOCUMENTS_AT_ONCE = 1000, 500
#: Bytes of text that make a block: less than for other work, as each byte's pairs and groups take up to a hundred.
BYTES_TOGETHER = 2_000_000
#: Characters from which a word goes to the encoder whose time grows in proportion to its length.
LONG_WORD = 1000
#: Stands for a space in the pieces of the second tokenizer.
SPACE_MARK = "▁"
#: A pair of ids is one number: the first id times this, plus the second id.
SECOND = 1 << 32

_ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place in the sorted ``ends`` that holds as much or more.

    Each search begins at its own ``start``, which must not lie beyond that place, doubles its steps
    until it has passed the value, and halves the last step down to the place. All searches advance
    together. The last of ``ends`` must be at least as large as every wanted value.
    """
    low, high, step = start - 1, start.copy(), 1
    short = np.flatnonzero(ends[high] < wanted)
    while len(short):
        low[short] = high[short]
        high[short] = np.minimum(high[short] + step, len(ends) - 1)
        step *= 2
        short = short[ends[high[short]] < wanted[short]]
    wide = np.flatnonzero(high - low > 1)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        before = ends[middle] < wanted[wide]
        low[wide[before]] = middle[before]
        high[wide[~before]] = middle[~before]
        wide = wide[high[wide] - low[wide] > 1]
    return high


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def common_ends(first: np.ndarray, first_sizes: np.ndarray, second: np.ndarray, second_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted lists of ends that hold the same value.

    Both lists are joined from those of several words; ``*_sizes`` say how many ends each word has. The
    shorter list drives the search in the longer one.
    """
    if len(first) > len(second):
        return common_ends(second, second_sizes, first, first_sizes)[::-1]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = gallop(first, second, np.repeat(_starts(second_sizes), first_sizes))
    same = np.flatnonzero(second[found] == first)
    return same, found[same]


@dataclass
class AlignedWords:
    """Words aligned one by one. Arrays have a value for each word, but those of pairs: one for each pair
    of ids in a group, in the order of the words."""

    known: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    #: Groups as text, each closed by a semicolon.
    texts: list[str]
    pair: np.ndarray
    times: np.ndarray
    n_pairs: np.ndarray


class Aligner:
    """Two tokenizers, the bytes of their tokens, and how they cut words."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = byte_bpe.read_ranks(byte_path)
        self.first = Encoding("words", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.long_words = byte_bpe.load_encoder(byte_path)
        self.second = SentencePieceProcessor(model_file=piece_path)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace(SPACE_MARK, " ").encode()
            for k, piece in enumerate(pieces)
        ]
        if any(" " in token.decode().lstrip(" ") for k, token in enumerate(self.second_bytes) if not self.second.is_byte(k)):
            raise ValueError("pieces that go on after a space can't be aligned word by word")
        self.tables = [
            (np.array(list(map(len, tokens))), np.array([token[:1] == b" " for token in tokens]))
            for tokens in (self.first_bytes, self.second_bytes)
        ]
        numbers = [str(k) for k in range(max(len(self.first_bytes), len(self.second_bytes)))]
        #: Ids as text, with what follows inside a side of a group, after its first side and after its second.
        self.written = {after: np.array([k + after for k in numbers], object) for after in ",|;"}

    def _encode(self, text: str, long: bool) -> tuple[list[int], list[int]] | None:
        """Ids of a space and the text by both tokenizers; None if they don't stand for just that."""
        if long:
            first = np.frombuffer(self.long_words.encode_cuts([" " + text])[0], "<i4").tolist()
        else:
            first = self.first.encode_ordinary(" " + text)
        second = self.second.encode(text, num_threads=1)
        whole = (" " + text).encode()
        same = all(
            b"".join(map(tokens.__getitem__, ids)) == whole
            for tokens, ids in ((self.first_bytes, first), (self.second_bytes, second))
        )
        return (first, second) if same else None

    def _encode_words(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of all words, and how many each word has; none if it can't be encoded."""
        ids: tuple[list, list] = [], []
        sizes: tuple[list, list] = [], []
        for at in range(0, len(words), WORDS_IN_RUN):
            run = words[at : at + WORDS_IN_RUN]
            # A space opens each word and occurs nowhere else, so tokens that begin with one part the run again.
            text = " ".join(run)
            plain = text.count(" ") == len(run) - 1 and "" not in run and max(map(len, run)) < LONG_WORD
            together = self._encode(text, False) if plain else None
            encoded = [together] if together else [self._encode(word, len(word) >= LONG_WORD) if word else None for word in run]
            for side, (_, opens) in enumerate(self.tables):
                found = [np.array(each[side] if each else [], np.int64) for each in encoded]
                if together:
                    begins = np.flatnonzero(opens[found[0]])
                    if len(begins) != len(run):
                        raise ValueError("a token opens with a space inside a word")
                    sizes[side].append(np.diff(np.append(begins, len(found[0]))))
                else:
                    sizes[side].append(np.array(list(map(len, found))))
                ids[side].extend(found)
        return [(np.concatenate(ids[side]), np.concatenate(sizes[side])) for side in (0, 1)]

    def align(self, words: list[str]) -> AlignedWords:
        (first, n_first), (second, n_second) = self._encode_words(words)
        ends = [np.cumsum(lengths[ids]) for ids, (lengths, _) in zip((first, second), self.tables)]
        last, second_last = common_ends(ends[0], n_first, ends[1], n_second)
        # How many tokens of each side a group has, and which tokens belong to which group.
        sides = [np.diff(each, prepend=-1) for each in (last, second_last)]
        groups = [np.repeat(np.arange(len(last)), size) for size in sides]
        word = np.repeat(np.arange(len(words)), n_first)[last]

        # A group's text has its first side and then its second: tokens move on by those of the other side.
        earlier, through = _starts(sides[1])[groups[0]], np.cumsum(sides[0])[groups[1]]
        written = np.empty(len(first) + len(second), object)
        for ids, own, moved, closing in ((first, last, earlier, "|"), (second, second_last, through, ";")):
            text = self.written[","][ids]
            text[own] = self.written[closing][ids[own]]
            written[np.arange(len(ids)) + moved] = text
        cuts = np.concatenate(([0], np.cumsum(n_first + n_second))).tolist()
        pieces = written.tolist()

        # Each id of a group once, with how often it occurs there.
        (a_group, a, a_times), (b_group, b, b_times) = (
            (keys // SECOND, keys % SECOND, times)
            for keys, times in (
                np.unique(group * SECOND + ids, return_counts=True) for group, ids in zip(groups, (first, second))
            )
        )
        a_sizes, b_sizes = np.bincount(a_group, minlength=len(last)), np.bincount(b_group, minlength=len(last))
        partners = b_sizes[a_group]
        right = gathered(_starts(b_sizes)[a_group], partners)
        return AlignedWords(
            known=n_first > 0,
            n_first=n_first,
            n_second=n_second,
            n_groups=np.bincount(word, minlength=len(words)),
            n_links=_sums(word, sides[0] * sides[1], len(words)),
            texts=["".join(pieces[start:end]) for start, end in zip(cuts, cuts[1:])],
            pair=np.repeat(a * SECOND, partners) + b[right],
            times=np.repeat(a_times, partners) * b_times[right],
            n_pairs=_sums(word, a_sizes * b_sizes, len(words)),
        )


def _sums(of: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Whole-number sums of values by the sorted numbers ``of``."""
    total = np.concatenate(([0], np.cumsum(values)))
    cuts = np.searchsorted(of, np.arange(length + 1))
    return total[cuts[1:]] - total[cuts[:-1]]


@lru_cache(maxsize=2)
def load(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per pair of files and Python process."""
    return Aligner(byte_path, piece_path)


def _aligned(aligner: Aligner, block: int, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Rows of a block's documents, and then one of the block with its distinct pairs (``pairs``) and how many
    of its documents have each (``times``). A document's ``pairs`` are places in the block's."""
    words = Words.between_single_spaces(pc.fill_null(texts, ""))
    known = aligner.align(words.distinct)
    pairs, number = np.unique(known.pair, return_inverse=True)
    first_pair, holders = _starts(known.n_pairs), np.zeros(len(pairs), np.int64)
    whole = words.sums((~known.known).astype(np.int64)) == 0
    totals = [np.where(whole, words.sums(each), 0) for each in (known.n_first, known.n_second, known.n_groups, known.n_links)]
    kind = pa.list_(pa.int64())
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
        end = min(at + DOCUMENTS_AT_ONCE, len(texts))
        starts = words.starts[at : end + 1]
        numbers = words.numbers[starts[0] : starts[-1]]
        digests = [
            hashlib.sha256("".join([known.texts[k] for k in numbers[a:b].tolist()])[:-1].encode()).hexdigest() if ok else ""
            for a, b, ok in zip(starts - starts[0], starts[1:] - starts[0], whole[at:end])
        ]
        document = np.repeat(np.arange(end - at), np.diff(starts))
        kept = whole[at:end][document]
        keys, times = np.unique(document[kept] * len(words.distinct) + numbers[kept], return_counts=True)
        document, word = np.divmod(keys, len(words.distinct))
        sizes = known.n_pairs[word]
        place = gathered(first_pair[word], sizes)
        keys = np.repeat(document, sizes) * max(len(pairs), 1) + number[place]
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], (known.times[place] * np.repeat(times, sizes))[order]
        begins = np.flatnonzero(np.diff(keys, prepend=-1))
        document, pair = np.divmod(keys[begins], max(len(pairs), 1))
        holders += np.bincount(pair, minlength=len(pairs))
        cuts = pa.array(np.searchsorted(document, np.arange(end - at + 1)), pa.int32())
        links = np.add.reduceat(weights, begins) if len(begins) else weights
        columns = [
            pa.array(np.full(end - at, block)),
            doc_ids.slice(at, end - at),
            *[pa.array(each[at:end]) for each in totals],
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(cuts, pa.array(pair, pa.int64())),
            pa.ListArray.from_arrays(cuts, pa.array(links, pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, names)
    nothing = [pa.nulls(1, pa.int64())] * 5
    yield pa.RecordBatch.from_arrays(
        [pa.array([block]), *nothing, pa.nulls(1, pa.string()), pa.array([pairs], kind), pa.array([holders], kind)], names
    )


def _counted(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """A block's documents with the sums over their links, from its pairs' counts in the corpus."""
    counts = np.zeros((2, pairs.num_rows), np.int64)
    counts[:, pairs["place"].to_numpy()] = pairs["best"].to_numpy(), pairs["count"].to_numpy()
    cuts = np.concatenate(([0], np.cumsum(pc.list_value_length(documents["pairs"]).to_numpy())))
    place, times = (pc.list_flatten(documents[name]).to_numpy() for name in ("pairs", "times"))
    for name, values in zip(("n_best", "count_sum"), counts):
        total = np.concatenate(([0], np.cumsum(values[place] * times)))
        documents = documents.append_column(name, pa.array(total[cuts[1:]] - total[cuts[:-1]]))
    return documents.select([column.split()[0] for column in _RESULT.split(", ")])


def align(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Documents (doc_id, text) with how two tokenizers' tokens correspond, one row each.

    The first tokenizer (a rank file of byte-level BPE) encodes a space and the text, the second (a
    sentencepiece model that adds that space) the text. Returns doc_id and

    - n_a, n_b: tokens of each;
    - n_groups: groups of tokens between ends that both have;
    - n_links: pairs of tokens of the two sides that share a group;
    - n_best: links whose pair of ids is in as many documents as any with the same first id;
    - count_sum: over all links, in how many documents of the corpus the pair of ids is linked;
    - groups_sha256: digest of all groups as text, ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and those that either tokenizer doesn't reproduce byte for byte, have no tokens:
    zeros, and an empty digest. Rows with equal or NULL doc_ids are documents of their own.
    """
    folder = "" if byte_path and piece_path else os.environ["TOKENIZER_DIR"]
    paths = byte_path or os.path.join(folder, BYTE_RANKS), piece_path or os.path.join(folder, PIECE_MODEL)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(*paths)
        block = TaskContext.get().partitionId() << 32
        for batch in rows:
            for portion in portions(batch, 1, BYTES_TOGETHER):
                yield from _aligned(aligner, block, *portion.columns)
                block += 1
        batch = portion = None
        give_back()

    # Blocks are named by task, so they must be fixed before anything is joined to them.
    aligned = stored(docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(batches, _ALIGNED))
    listed = aligned.where("n_a is null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of"))
    listed = listed.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.times").alias("holders"))
    first = F.shiftright("pair", 32).alias("first")
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count"))
    most = counts.groupBy(first).agg(F.max("count").alias("most"))
    judged = counts.select("*", first).join(most, "first").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    back = listed.join(judged, "pair").select(F.col("block").alias("home"), "place", "count", "best")
    documents = aligned.where("n_a is not null")
    return documents.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(_counted, _RESULT)
