"""Texts as numbered words, so that a tokenizer sees each distinct word of many texts only once.

The work is done on whole Arrow columns. What is held at a time follows from the bytes of the texts that
are taken together, whatever their words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are taken together; a longer text is taken alone.
BYTES_TOGETHER = 8_000_000
#: A single space between two other characters. Splitters that let a space open the next word and tokenizers
#: that never join across one give the same tokens if the text is cut there first.
SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_BLANK = r"[\s\v\x1c-\x1f\x{85}\pZ]"
#: Finds texts in which some space is not such a single one, or white space stands at an end.
ODD_SPACE = f"^{_BLANK}|{_BLANK}$|{_BLANK} | {_BLANK}"


def portions(batch: pa.RecordBatch, text: int, most: int = BYTES_TOGETHER) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts (column number ``text``) have about ``most`` bytes at most."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of runs that begin at ``starts`` and have ``sizes`` elements, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass
class Words:
    """The distinct words of some texts, and which of them each text is made of."""

    distinct: list[str]
    #: Numbers of all texts' words in order, and where each text begins among them (and the last one ends).
    numbers: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Words:
        flat = lists.flatten().dictionary_encode()
        starts = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)))
        return cls(flat.dictionary.to_pylist(), flat.indices.to_numpy(zero_copy_only=False), starts)

    @classmethod
    def between_single_spaces(cls, texts: pa.Array) -> Words:
        """What stands between the single spaces of each text; texts must not be NULL.

        Any other white space stays in its word. An empty text is one empty word.
        """
        odd = np.flatnonzero(pc.match_substring_regex(texts, ODD_SPACE).to_numpy(zero_copy_only=False))
        lists = pc.split_pattern(texts, " ")
        if len(odd):
            own = pa.array([SINGLE_SPACE.split(text) for text in texts.take(pa.array(odd)).to_pylist()], lists.type)
            order = np.arange(len(texts))
            order[odd] = len(texts) + np.arange(len(odd))
            lists = pa.concat_arrays([lists, own]).take(pa.array(order))
        return cls.of_lists(lists)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of its words' values."""
        total = np.concatenate(([0], np.cumsum(values[self.numbers])))
        return total[self.starts[1:]] - total[self.starts[:-1]]
