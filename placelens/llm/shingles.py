"""Sets of word n-grams, as hashes, and their MinHash bands."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash

#: Odd 64-bit multipliers.
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each lower-cased word; words end at white space."""
    words = text.lower().split() if text else []
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, in order; of all the words together if there are fewer."""
    n = min(n, len(words))
    if n == 0:
        return words
    runs = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        runs *= _STEP
        runs ^= words[k : len(words) - n + 1 + k]
    runs ^= runs >> np.uint64(31)
    return runs * _MIX


def ngram_sets(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of many texts, in order: all of them, which text each is from, and the numbers
    of the texts that have any. Texts under ``n`` words have one n-gram, of all their words."""
    words = [word_hashes(text) for text in texts]
    sizes = np.array([len(each) for each in words], np.int64)
    runs = ngram_hashes(np.concatenate([*words, np.zeros(n, np.uint64)]), n)
    counts = np.maximum(sizes - n + 1, 0)
    of = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(sizes) - sizes
    values = runs[np.arange(len(of)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    of = np.concatenate([of, short])
    values = np.concatenate([values, *[ngram_hashes(words[k], n) for k in short]])
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    if len(of):
        first = np.append(True, (values[1:] != values[:-1]) | (of[1:] != of[:-1]))
        values, of = values[first], of[first]
    return values, of, np.flatnonzero(sizes > 0)


def set_keys(ngrams: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each set that tell sets of distinct hashes apart."""
    mixed = (ngrams ^ (ngrams >> np.uint64(29))) * _STEP
    mixed ^= mixed >> np.uint64(32)
    return np.add.reduceat(ngrams, starts).view(np.int64), np.add.reduceat(mixed, starts).view(np.int64)


@dataclass(frozen=True)
class Bands:
    """MinHash banding: sets that agree in all ``rows`` minima of any of ``count`` bands are compared."""

    count: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, most_hashes: int) -> Bands:
        """The most selective bands that find pairs at the threshold with the given probability."""
        best = None
        for rows in range(1, most_hashes + 1):
            count = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
            if count * rows <= most_hashes:
                best = cls(count, rows)
        if best is None:
            raise ValueError("too few hashes for this recall")
        return best

    def of(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Keys [set, band] of sets that aren't empty, given one after the other from ``starts``."""
        keys = np.repeat(np.arange(self.count, dtype=np.uint64)[None, :], len(starts), 0)
        for k in range(self.count * self.rows):
            number = (k + 1) * int(_MIX)
            flip, factor = np.uint64((number ^ k << 40) % 2**64), np.uint64((k + 1) * int(_STEP) % 2**64 | 1)
            band = keys[:, k // self.rows]
            band ^= np.minimum.reduceat((ngrams ^ flip) * factor, starts)
            band *= _STEP
            band ^= band >> np.uint64(32)
        return keys.view(np.int64)
