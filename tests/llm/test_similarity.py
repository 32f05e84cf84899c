"""Near-duplicates, passages, fingerprints and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.llm import fingerprints, nearest, ngram_join, passages, similar_sets
from placelens.llm.components import components
from placelens.llm.shingles import Bands

WORDS = [a + b + c for a in "bdfklm" for b in "aeiou" for c in "nrst"]


def prose(draw: random.Random, n: int) -> list[str]:
    return draw.choices(WORDS, k=n)


def grams(text: str | None, n: int = 5) -> set:
    words = (text or "").lower().split()
    n = min(n, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {k: grams(text) for k, text in texts.items()}
    root, links = {k: k for k in texts}, dict.fromkeys(texts, 0)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {k: (find(k), links[k]) for k in texts}


def texts_with_copies() -> dict[int, str | None]:
    draw = random.Random(11)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  words", 5: None}
    base = prose(draw, 120)
    for k in range(10, 70):  # near copies of one text, a few words changed
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        texts[k] = " ".join(words)
    for k in range(70, 90):
        texts[k] = " ".join(base)
    for k in range(90, 120):
        texts[k] = " ".join(prose(draw, draw.randrange(1, 200)))
    texts[200] = " ".join(prose(draw, 30_000))
    texts[201] = texts[200] + " end"
    return texts


@pytest.mark.parametrize("block", [512, 20])
def test_near_duplicates_equal_brute_force(docs_of, monkeypatch, block):
    # Small blocks take the path of very large buckets. Functions sent to workers carry no patches, so
    # only what is planned here changes.
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)
    texts = texts_with_copies()
    found = {row.doc_id: (row.class_id, row.n_links) for row in ngram_join.near_duplicates(docs_of(texts)).collect()}
    assert found == brute_groups(texts)


def test_one_of_each_group_stays_with_its_columns(docs_of):
    texts = texts_with_copies()
    kept = ngram_join.one_of_each(docs_of(texts))
    assert kept.columns == docs_of([]).columns
    assert {row.doc_id for row in kept.collect()} == {root for root, _ in brute_groups(texts).values()}
    assert ngram_join.one_of_each(docs_of([])).count() == 0


def test_null_and_repeated_doc_ids(spark):
    draw = random.Random(6)
    copied, repeated, alone, unknown = (" ".join(prose(draw, 40)) for _ in range(4))
    rows = [(None, copied), (7, copied), (3, copied), *[(4, repeated)] * 3, (None, alone), (None, unknown), (None, unknown), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(row) for row in ngram_join.near_duplicates(docs).collect()]
    expected = [(None, 3, 2), (7, 3, 2), (3, 3, 2), *[(4, 4, 2)] * 3, (None, None, 0), *[(None, None, 1)] * 2, (None, None, 0)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = [tuple(row) for row in ngram_join.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, copied), (4, repeated), (None, alone), (None, unknown), (None, None)], key=str)


def test_bands_reach_their_recall():
    bands = Bands.for_recall(0.8, 0.999, 128)
    assert 1 - (1 - 0.8**bands.rows) ** bands.count >= 0.999 and bands.count * bands.rows <= 128
    with pytest.raises(ValueError):
        Bands.for_recall(0.1, 0.999, 8)


def test_components_equal_a_search(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(k, k + 1) for k in range(1000, 1060)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for start in sorted(near):
        waiting = [start] if start not in expected else []
        while waiting:
            node = waiting.pop()
            if node not in expected:
                expected[node] = start
                waiting += near[node]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(expected) and {row.node: row.root for row in found} == expected


def test_passages_are_cut_from_later_documents_only(docs_of):
    draw = random.Random(9)
    passage = " ".join(prose(draw, 60))
    parts = {k: (" ".join(prose(draw, 80)), " ".join(prose(draw, 70))) for k in range(12)}
    texts: dict[int, str | None] = {k: f"{a} {passage} {b}" for k, (a, b) in parts.items()}
    clean = {100 + k: "\n ".join(prose(draw, 90)) for k in range(10)}
    short = " ".join(prose(draw, 20))
    clean |= {200: f"{short} {' '.join(prose(draw, 60))}", 201: f"{short} {' '.join(prose(draw, 60))}", 300: None, 301: "", 302: "a"}
    found = {row.doc_id: row for row in passages.deduplicate(docs_of(texts | clean)).collect()}
    assert found[0].text == texts[0] and found[0].removed_words == 0
    for k in range(1, 12):
        words = found[k].text.split()
        assert found[k].kept_in == [0] and 50 <= found[k].removed_words <= 60
        assert passage not in found[k].text
        assert words[:80] == parts[k][0].split() and words[-70:] == parts[k][1].split()
    for k, text in clean.items():
        assert found[k].text == text and found[k].removed_words == 0 and found[k].kept_in == []


def test_passages_are_cut_though_the_first_holder_has_an_edited_one(docs_of):
    draw = random.Random(21)
    texts, passages_of = {}, {}
    for k in range(0, 90, 3):
        passage = prose(draw, 51 + k % 12)
        edited = list(passage)
        edited[2 + k % 9] = "edited"
        for copy, words in enumerate((edited, passage, passage)):
            texts[k + copy] = " ".join([*prose(draw, 60), f"a{k + copy}", *words, f"z{k + copy}", *prose(draw, 60)])
        passages_of[k + 2] = passage
    found = {row.doc_id: row for row in passages.deduplicate(docs_of(texts)).collect()}
    for k, passage in passages_of.items():
        assert found[k].removed_words == len(passage), k
        assert found[k].text.split() == texts[k].split()[:61] + texts[k].split()[-61:]


@pytest.mark.parametrize("between", ["\n", "\n \n"])
def test_edited_and_short_paragraphs_are_cut(docs_of, between):
    draw = random.Random(8)
    first, long, short = prose(draw, 60), prose(draw, 300), prose(draw, 12)
    edited = [*first[:30], "edited", *first[31:]]
    rewritten = ["edited" if k % 45 == 44 else word for k, word in enumerate(long)]
    own = [" ".join(prose(draw, 40)) for _ in range(4)]
    texts = {
        1: between.join([own[0], " ".join(first), " ".join(long), "Two words", " ".join(short)]),
        2: between.join([own[1], " ".join(edited), own[2], "Two words"]),
        3: between.join([" ".join(short), " ".join(rewritten), own[3]]),
    }
    found = {row.doc_id: row for row in passages.deduplicate(docs_of(texts)).collect()}
    assert found[1].text == texts[1] and found[1].removed_words == 0
    assert found[2].text.split() == f"{own[1]} {own[2]} Two words".split() and found[2].kept_in == [1]
    assert [tuple(x) for x in found[2].removed_ranges] == [(40, 100)]
    assert found[3].text.split() == own[3].split() and found[3].removed_words == 312


def test_passages_of_documents_with_null_and_repeated_doc_ids(spark):
    draw = random.Random(12)
    passage = " ".join(prose(draw, 60))
    own = [" ".join(prose(draw, 70)) for _ in range(5)]
    rows = [(None, f"{own[0]} a {passage}"), (5, f"{own[1]} b {passage}"), (2, f"c {passage} {own[2]}"), (5, own[3]), (None, own[4])]
    found = passages.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(None, f"{own[0]} a", [2]), (5, f"{own[1]} b", [2]), (2, rows[2][1], []), (5, own[3], []), (None, own[4], [])]
    assert sorted([(row.doc_id, row.text.strip(), row.kept_in) for row in found], key=str) == sorted(expected, key=str)


def test_whole_copies_leave_an_empty_text(docs_of):
    text = " ".join(prose(random.Random(4), 100))
    found = {row.doc_id: row.text for row in passages.deduplicate(docs_of({5: text, 9: text})).collect()}
    assert found[5] == text and len(found[9].split()) <= 40
    assert passages.deduplicate(docs_of([])).count() == 0


def test_fingerprints_estimate_similarity(docs_of):
    draw = random.Random(2)
    base = prose(draw, 600)
    texts = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:300] + prose(draw, 300)), 4: None, 5: "", 6: "one", 7: "One"}
    marks = fingerprints.fingerprint(docs_of(texts), "text", "mark")
    pairs = marks.select("doc_id", "mark").crossJoin(marks.select(F.col("doc_id").alias("other"), F.col("mark").alias("of")))
    near = {(row[0], row[1]): row[2] for row in pairs.select("doc_id", "other", fingerprints.likeness(F.col("mark"), F.col("of"))).collect()}
    assert near[1, 2] == near[4, 5] == near[6, 7] == 1.0 and near[1, 4] == near[5, 6] == 0.0
    a, b = grams(texts[1]), grams(texts[3])
    assert abs(near[1, 3] - len(a & b) / len(a | b)) < 0.15
    digits = dict(marks.select("doc_id", fingerprints.digits(F.col("mark"))).collect())
    assert len(digits[1]) == 2 * fingerprints.BINS and digits[1] == digits[2] != digits[3] and digits[4] == ""


@pytest.mark.parametrize("n", [0, 1, 2, 57])
def test_next_row_in_a_ring(spark, n):
    keys = random.Random(n).sample(range(-500, 500), n)
    rows = spark.createDataFrame([(k, hashlib.md5(str(k).encode()).hexdigest()) for k in keys], "k long, v string")
    found = {row.k: row.next_v for row in fingerprints.with_next(rows, "k", ("v",), parts=5).collect()}
    order = sorted(keys, reverse=True)
    assert found == {k: hashlib.md5(str(order[(i + 1) % n]).encode()).hexdigest() for i, k in enumerate(order)}


def vectors_of(spark, n: int):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(12, 16))
    rows = {k: (centres[k % 12] + draw.normal(size=16) * 0.4).astype(np.float32).tolist() for k in range(n)}
    rows |= {n + k: [0.5] * 16 for k in range(40)}  # one vector many times
    odd = {n + 100: None, n + 101: [0.0] * 16, n + 102: [None] + [1.0] * 15, n + 103: [float("nan")] + [1.0] * 15, n + 104: [1.0]}
    return rows, spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<float>")


@pytest.mark.parametrize("part", [16_384, 300])
def test_nearest_neighbours_reach_the_recall(spark, monkeypatch, part):
    monkeypatch.setattr(nearest, "PART", part)
    rows, table = vectors_of(spark, 2000)
    found = defaultdict(list)
    for row in nearest.nearest(table, "vec_id % 40 = 0").orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.score, row.vec_id))
    ids = np.array(list(rows))
    matrix = np.array(list(rows.values()), dtype=float)
    hits = 0
    for query in ids[ids % 40 == 0].tolist():
        distance = np.sqrt(((matrix - np.array(rows[query], dtype=float)) ** 2).sum(1))
        best = sorted((d, k) for d, k in zip(distance.tolist(), ids.tolist()) if k != query)[:10]
        assert found[query] == sorted(found[query]) and len(found[query]) == 10
        hits += len({k for _, k in best} & {k for _, k in found[query]})
    assert set(found) == set(ids[ids % 40 == 0].tolist())
    assert hits >= 0.9 * 10 * len(found)
    assert found[2000] == [(0.0, k) for k in range(2001, 2011)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (3, [0.0, 1.0]), (100, [1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = nearest.nearest(table, "vec_id % 100 = 0").orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.rank, row.vec_id) for row in rows] == [(0, 1, 100), (0, 2, 3), (100, 1, 0), (100, 2, 3)]
    assert nearest.nearest(table.limit(0), "true").count() == 0
