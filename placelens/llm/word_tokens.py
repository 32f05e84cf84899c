"""Token ids of whole texts by a tokenizer whose tokens never cross white space."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from placelens.llm.distinct_words import Words, gathered, portions
from placelens.llm.worker_memory import give_back

WORD_TOKENIZER = "word_bpe_49k.json"
#: Bytes of one token id.
ID_BYTES = 4
#: Bytes of text whose distinct words are encoded together: more than for other work, as what is kept is small.
BYTES_TOGETHER = 16_000_000
#: Parts of words that are encoded in one run.
PARTS_IN_RUN = 1000
#: Parts and their ids that are kept for later texts; with more, a tokenizer starts anew.
PARTS_KEPT, IDS_KEPT = 250_000, 2_000_000
#: Characters of the longest word that is merged together with others.
LONGEST = 1000
#: White space that is not a plain space.
_ODD_SPACE = re.compile(r"[^\S ]")


def _ranks(vocabulary: dict[str, int], suffix: str, special: set[str]) -> dict[bytes, int]:
    """Tokens' bytes and ranks, with a space for the end-of-word mark. The vocabulary writes each byte as one character:
    printable ones as themselves, the others in order from character 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    byte = {chr(k): k for k in printable} | {chr(256 + k): value for k, value in enumerate(others)}
    found = {}
    for token, rank in vocabulary.items():
        if token not in special:
            inner = token.removesuffix(suffix)
            found[bytes(map(byte.__getitem__, inner)) + b" " * (inner != token)] = rank
    return found


class WordTokenizer:
    """Encodes each distinct part of many texts' words once; a text's ids are those of its words in order.

    Words are normalised and cut by the tokenizer's own pattern. Parts that were not met before are merged by rank, many in
    one run. A space stands for the end-of-word mark there, as no part holds one. Tokens of one byte and that mark have
    lower ranks than all merges, so each part's last byte takes the mark first, as it does in the tokenizer.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer, normalizers

        # Spark runs a task on each core; threads of their own would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # Words hold no white space, so what the tokenizer does about that is left out.
        steps = [step["type"] for step in settings["normalizer"]["normalizers"] if step["type"] != "Replace"]
        self.normalizer = normalizers.Sequence([getattr(normalizers, step)() for step in steps])
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + "| ")
        model = settings["model"]
        ranks = _ranks(model["vocab"], model["end_of_word_suffix"], {token["content"] for token in settings["added_tokens"]})
        self.merges = Encoding("parts", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[rank for token, rank in ranks.items() if token[1:].endswith(b" ")]] = True
        #: Characters that the pattern and the tokenizer are known to take for the same kind.
        self.agreed = {" "}
        self.forget()

    def forget(self) -> None:
        """Drop what is kept of parts that were encoded: their numbers, ids in that order, and where each one's end."""
        self.numbers = defaultdict(count(1).__next__, {" ": 0})
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(2, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Encode parts that come next by number."""
        runs = [" ".join([*parts[at : at + PARTS_IN_RUN], ""]) for at in range(0, len(parts), PARTS_IN_RUN)]
        ids = np.concatenate([np.zeros(0, "<u4"), *map(self.merges.encode_to_numpy, runs)])
        self.ends = np.concatenate([self.ends, np.flatnonzero(self.closes[ids]) + 1 + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def _agree(self, text: str) -> bool:
        """Whether the pattern cuts at all characters of a text as the tokenizer does, which may know another Unicode."""
        new = set(text) - self.agreed
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.agreed |= {x for x in new if all(len(cut(y + x)) == len(self.pattern.findall(y + x)) for y in "a!")}
        return new <= self.agreed

    def _encode_alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        return np.array([k for ids in found for k in ids], "<u4"), np.array(list(map(len, found)), np.int64)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, and how many each has."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        if len(self.numbers) > PARTS_KEPT or len(self.ids) > IDS_KEPT:
            self.forget()
        text = self.normalizer.normalize_str(" ".join(words))
        if text.count(" ") != len(words) - 1 or not self._agree(text):
            return self._encode_alone(words)
        # A space is part number 0, without ids, and tells where the next word begins.
        parts = self.pattern.findall(text)
        known = len(self.numbers)
        used = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
        self._learn(list(islice(self.numbers, known, None)))
        starts, sizes = self.ends[used], self.ends[used + 1] - self.ends[used]
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.flatnonzero(used == 0), [len(parts)]))]
        return self.ids[gathered(starts, sizes)], np.diff(ends)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in order, and how many each has."""
        if max(map(len, words), default=0) <= LONGEST and not _ODD_SPACE.search(" ".join(words)):
            return self._encode_plain(words)
        # Very long words and rare kinds of white space inside a word are left to the tokenizer.
        odd = np.array([len(word) > LONGEST or bool(_ODD_SPACE.search(word)) for word in words])
        order = np.argsort(odd, kind="stable")
        plain, other = ([words[k] for k in part.tolist()] for part in np.split(order, [len(words) - odd.sum()]))
        ids, sizes = map(np.concatenate, zip(self._encode_plain(plain), self._encode_alone(other)))
        back = np.argsort(order, kind="stable")
        return ids[gathered((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order (unsigned 32-bit), and how many each text has; none if NULL or empty."""
        words = Words.of_lists(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
        ids, sizes = self._encode_words(words.distinct)
        return ids[gathered((np.cumsum(sizes) - sizes)[words.numbers], sizes[words.numbers])], words.sums(sizes)


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """One tokenizer per file and Python process."""
    return WordTokenizer(path)


def default_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def pieces(docs: DataFrame, longest: int, closing: int | None = 0, path: str | None = None) -> DataFrame:
    """Documents (doc_id, text) as rows of at most ``longest`` token ids.

    Each document is its text's ids and then the id ``closing`` (None: nothing), so with a closing
    id an empty or NULL text still has one row. Only documents over ``longest`` ids are cut. Returns
    doc_id, piece (from 0), start (the document's ids before the piece), length and ids (binary,
    little-endian unsigned 32-bit).
    """
    path = path or default_path()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for portion in portions(batch, 1):
                yield cut(load(path), *portion.columns, longest, closing)
        batch = portion = None
        load(path).forget()
        give_back()

    wanted = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return wanted.mapInArrow(batches, "doc_id long, piece int, start long, length long, ids binary")


def cut(tokenizer: WordTokenizer, doc_ids: pa.Array, texts: pa.Array, longest: int, closing: int | None) -> pa.RecordBatch:
    """Pieces of some documents, as ``pieces`` returns them."""
    ids, sizes = tokenizer.encode(texts)
    if closing is not None:
        ids = np.insert(ids, np.cumsum(sizes), closing)
        sizes = sizes + 1
    n_pieces = -(-sizes // longest)
    piece = gathered(np.zeros_like(n_pieces), n_pieces)
    start = piece * longest
    length = np.minimum(np.repeat(sizes, n_pieces) - start, longest)
    ends = np.concatenate(([0], np.cumsum(length))) * ID_BYTES
    columns = [
        doc_ids.take(pa.array(np.repeat(np.arange(len(sizes)), n_pieces))),
        pa.array(piece, pa.int32()),
        pa.array(start, pa.int64()),
        pa.array(length, pa.int64()),
        pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(ids.astype("<u4"))]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])
