"""Tokenizers and packing: exact against the public libraries, and lossless."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelens.llm import byte_bpe, packing, queries, token_matrix, token_rollup, word_tokens

PIECES = [
    "a", "B", "the", "Harbour", " ", "  ", "\n", " \n", "\t", "é", "'s", "'", "12", "٣", " ", "　", "\x1c", "\x85",
    "😀", "漢字", "!!", "...", "​", "é", "\r\n", "\0", "ΑΣ", "İ", "<|endoftext|>",
]


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(7)
    return [None, "", " ", "\n\n"] + ["".join(draw.choices(PIECES, k=draw.randrange(20))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def tiktoken_encode(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    return tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_byte_bpe_equals_tiktoken_and_decodes(docs_of, tiktoken_encode):
    texts = odd_texts(400) + ["word " * 3000]
    rows = byte_bpe.decode(byte_bpe.encode(docs_of(texts))).collect()
    assert rows == byte_bpe.encode(docs_of(texts), decoded="decoded").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == tiktoken_encode(text)
        assert bytes(row.decoded) == text.encode()


def test_byte_bpe_merges_very_long_words_exactly(ranks_path, tiktoken_encode):
    draw = random.Random(3)
    words = ["a" * 5000, "ab" * 3000, "".join(draw.choices("abcdeth", k=20_000)), "é漢" * 500]
    words += ["".join(draw.choices("aabbcdeht", k=draw.randrange(1, 40))) for _ in range(3000)]
    ranks = byte_bpe.read_ranks(ranks_path)
    vocabulary = byte_bpe.Vocabulary(ranks)
    for word, ids in zip(words, byte_bpe.merge([word.encode() for word in words], vocabulary)):
        if word.encode() not in ranks:  # whole tokens never reach the merge
            assert np.frombuffer(ids, "<i4").tolist() == tiktoken_encode(word)


def test_word_tokens_equal_the_tokenizer_and_cut_losslessly(docs_of):
    tokenizer = Tokenizer.from_file(word_tokens.default_path())
    tokenizer.encode_special_tokens = True
    texts = odd_texts(400) + ["harbour lights " * 50]
    ids = defaultdict(list)
    for row in word_tokens.pieces(docs_of(texts), 30).orderBy("doc_id", "piece").collect():
        part = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(ids[row.doc_id]) and row.length == len(part) and row.piece == row.start // 30
        ids[row.doc_id] += part
    for k, text in enumerate(texts):
        assert ids[k] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_holds_every_piece_and_needs_no_more_than_best_fit(seed):
    draw = np.random.default_rng(seed)
    lengths = [draw.integers(1, 101, 4000), draw.integers(30, 55, 3000), draw.integers(1, 101, 9), [100], [1] * 7, [51] * 5][seed]
    histogram = {int(length): n for length, n in Counter(np.asarray(lengths).tolist()).items()}
    planned = packing.plan(histogram, 100)
    placed = Counter()
    for contents, n in planned:
        assert n > 0 and sum(length * times for length, times in contents) <= 100
        for length, times in contents:
            placed[length] += times * n
    assert placed == Counter(histogram)
    plain = len(token_matrix.best_fit_decreasing(np.asarray(lengths).tolist(), 100))
    assert sum(n for _, n in planned) <= plain


def test_packed_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(1)
    rows = [(k, 0, draw.choice([5, 64, 64, 64, 33, 17, 1])) for k in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    held = defaultdict(list)
    for row in packing.pack(pieces, 64).collect():
        held[row.sequence_id].append((row.offset, row.length))
    assert sum(map(len, held.values())) == 3000
    for segments in held.values():
        at = 0
        for offset, length in sorted(segments):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(pieces.limit(0), 64).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces, 63)


def test_words_met_before_are_not_merged_again():
    tokenizer = word_tokens.WordTokenizer(word_tokens.default_path())
    whole = Tokenizer.from_file(word_tokens.default_path())
    whole.encode_special_tokens = True
    merged = []
    learn = tokenizer._learn
    tokenizer._learn = lambda parts: (merged.extend(parts), learn(parts))
    for text in ("Harbour lights, 12", "(lights) HARBOUR's", "x" * 3000 + " \u212b\u0301 lights"):
        ids, sizes = tokenizer.encode(pa.array([text, None]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert sizes.tolist() == [len(ids), 0]
    assert merged[:8] == ["harbour", "lights", ",", "1", "2", "(", ")", "'s"]
    assert merged.count("lights") == 1


def test_matrices_give_back_every_document(docs_of):
    texts = odd_texts(60) + ["harbour lights " * 300]
    matrices = token_matrix.matrices(docs_of(texts), capacity=64)
    for row in matrices.collect():
        assert len(row.token_ids) == row.n_rows * 64 * 2
        for ends, resets in zip(row.cumulative_lengths, row.position_resets):
            assert ends[0] == 0 and ends[-1] <= 64 and resets == ends[:-1]
    found = defaultdict(dict)
    for row in token_matrix.texts_ids(matrices, 64).collect():
        found[row.doc_id][row.piece] = row.ids
    ids, sizes = word_tokens.load(word_tokens.default_path()).encode(pa.array(texts, pa.string()))
    for k, ids in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
        whole = [x for piece in sorted(found[k]) for x in found[k][piece]]
        assert whole == [*ids.tolist(), token_matrix.END_OF_TEXT]
    assert token_matrix.matrices(docs_of([])).count() == 0


def test_best_fit_decreasing_takes_the_fullest_row_that_holds_a_piece():
    draw = random.Random(2)
    lengths = [draw.randrange(1, 40) for _ in range(400)]
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 50) - length)
    rows = token_matrix.best_fit_decreasing(lengths, 50)
    assert sorted(50 - sum(lengths[k] for k in row) for row in rows) == sorted(rooms)


def test_token_totals_follow_changes_and_repeat_no_batch(spark, docs_of, tmp_path):
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "totals"), "v1")

    def totals():
        return {(row.source, row.lang, row.tokenizer): (row.documents, row.tokens) for row in rollup.totals().collect()}

    first = docs_of({1: "one two", 2: "three", 3: None})
    assert totals() == {}
    assert rollup.commit("a", rollup.changes_to(first))
    assert totals() == {("s", "en", "v1"): (3, 3)}
    assert not rollup.commit("a", rollup.changes_to(docs_of({1: "ignored"})))
    assert totals() == {("s", "en", "v1"): (3, 3)}

    second = docs_of({1: "one two four", 3: None}).unionByName(docs_of({4: "neu"}, lang=None))
    changes = rollup.changes_to(second)
    assert sorted((row.doc_id, row.gone) for row in changes.collect()) == [(1, False), (2, True), (4, False)]
    assert rollup.commit("b", changes)
    assert totals() == {("s", "en", "v1"): (2, 3), ("s", None, "v1"): (1, 1)}
    assert rollup.changes_to(second).count() == 0

    newer = token_rollup.TokenRollup(spark, rollup.folder, "v2")
    assert newer.commit("c", newer.changes_to(second))
    assert {key[2] for key in totals()} == {"v2"}


def test_token_totals_follow_a_table_that_returns_to_an_earlier_state(spark, docs_of, tmp_path):
    def totals(docs):
        docs.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        return [(row.documents, row.tokens) for row in queries.token_totals(spark, str(tmp_path)).collect()]

    first, second = docs_of({1: "one two", 2: "three"}), docs_of({1: "one two four"})
    assert [totals(docs) for docs in (first, second, first, first)] == [[(2, 3)], [(1, 3)], [(2, 3)], [(2, 3)]]
    twice, other = docs_of({5: "one"}), docs_of({5: "one two"})
    assert [totals(docs.unionByName(docs)) for docs in (twice, other)] == [[(2, 2)], [(2, 4)]]
    # Made-up rows without a doc_id, and a value that moves from one column to another.
    nameless = docs_of({1: "one", 2: "one two"}).withColumn("doc_id", F.lit(None).cast("long"))
    assert [totals(nameless), totals(nameless.unionByName(docs_of({1: "one"})))] == [[(2, 3)], [(3, 4)]]
    swapped = [docs_of({1: None}, lang="en"), docs_of({1: "en"}, lang=None)]
    assert [totals(docs) for docs in swapped] == [[(1, 0)], [(1, 1)]]
