"""Main texts of pages, tries of conversations and token correspondence, against hand-made cases and brute force."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.llm import alignment, byte_bpe, prefix_trie
from placelens.llm.distinct_words import portions
from placelens.llm.main_text import extract, main_text

LONG = "The house on the hill is old and it was built by a man who had come from the sea with all of his sons. " * 3

# Pages made up for the tests.
PAGES = {
    None: "",
    "": "",
    "only text": "only text",
    "<article><h1>A  &amp;\n B</h1><p><b>Short.<br><p>x&nbsp;y</p></article><footer>(c)</footer>": "A & B\nShort.\nx y",
    "<nav>Menu</nav><div class='ad'>Buy this and that</div><article><p>Yes.</p></article>": "Yes.",
    "<div class='with-sidebar'><article><p>Kept.</p><div class='comments'><article>Mine!</article></div></article></div>": "Kept.",
    "<article><header><h1>Title</h1></header><script>if (a < b) '</p>'</script><form>Mail: <input></form>End</article>": "Title\nEnd",
    "<main><h2>Top</h2><p>Text.</p><aside>More</aside></main><p>Outside</p>": "Top\nText.",
    f"<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul><h1>Head</h1><p>{LONG}</p><p>Short.</p><ul><li><a href=/c>Next</a></ul>": (
        f"Head\n{LONG.strip()}\nShort."
    ),
    "<article><p>cut off <b>here": "cut off here",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def test_extract_keeps_other_columns(spark):
    pages = spark.createDataFrame([(None, page, "e") for page in PAGES], "page_id long, html string, _extra string")
    assert [row.text for row in extract(pages).collect()] == list(PAGES.values())
    assert extract(pages.limit(0)).count() == 0


def test_a_very_long_page():
    assert main_text("<article>" + "<p>a</p>" * 50_000 + "</article>") == "\n".join(["a"] * 50_000)


# Chat turns made up for the tests: (conv_id, turn, role, text).
TURNS = [
    *[(k, turn, role, text) for k in range(1, 9) for turn, role, text in ((1, "user", "one two"), (2, "bot", "three"))],
    *[(k, 3, "user", f"own {k % 2}") for k in range(1, 5)],
    (20, 1, "user", "one two"),
    (21, None, None, None),
    (21, 1, "user", ""),
    (21, 1, "user", ""),
    (22, 5, "user", "else"),
    (-3, 0, "user", "one two"),
    (None, 1, "user", "of no conversation"),
    *[(30, turn, "user", "again") for turn in range(60)],
    *[(31, turn, "user", "again") for turn in range(50)],
]


def _trie(turns: list[tuple]) -> Counter:
    """Nodes by listing every beginning of every conversation."""
    told = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            told[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {conv_id: tuple(turn[2:] for turn in sorted(found)) for conv_id, found in told.items()}
    members = defaultdict(list)
    for conv_id, path in told.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    nodes, below = Counter(), defaultdict(lambda: [0, 0, 0])
    for path in sorted(members, key=len, reverse=True):
        held, (children, leaves, saved) = members[path], below[path]
        leaves = leaves or 1
        saved += (len(held) - 1) * len(path[-1][1].split()) if path else 0
        ends = ",".join(str(k) for k in sorted(held) if len(told[k]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        nodes[min(held), len(path), parent, len(held), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
        if path:
            below[path[:-1]] = [a + b for a, b in zip(below[path[:-1]], (1, leaves, saved))]
    return nodes


@pytest.mark.parametrize("most", [1, 3, 1000])
def test_trie_equals_listing_all_beginnings(spark, most):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    assert Counter(map(tuple, prefix_trie.trie(prefix_trie.paths(turns), most).collect())) == _trie(TURNS)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.trie(prefix_trie.paths(turns)).count() == 0


def test_branched_conversations_begin_like_their_origin(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    told = prefix_trie.paths(turns)
    own = {row.conv_id: row.ids for row in told.collect()}
    origin = F.when(F.col("conv_id") == 22, 30).when(F.col("conv_id") == 21, 99).when(F.col("conv_id") == 20, 1).otherwise(F.col("conv_id"))
    made = {row.conv_id: (row.ids, row.words) for row in prefix_trie.branched(told, origin, F.lit(2), 3).collect()}
    assert made[22][0] == own[30][:2] and made[22][1] == [1, 1]  # its one turn is replaced
    assert made[21][0] == own[21][2:]  # there is no such origin
    assert made[20][0] == own[1][:2]
    assert all(made[k][0] == own[k] for k in (*range(1, 9), 30, 31, -3))


TEXTS = [
    "Unbelievably, tokenizers disagree.  Twice   over!\n\nNew lines \t and tabs ",
    " leading", "trailing ", " ", "", None, "▁ mark", "<|endoftext|> <s>", "日本語 のテキスト 😀", "a" * 3000, "same words", "same words",
    "don't stop here \u0085 x", "\x00",
]


def test_alignment_equals_aligning_each_text_alone(spark, docs_of):
    folder = os.environ["TOKENIZER_DIR"]
    first_path, second_path = (os.path.join(folder, name) for name in (alignment.BYTE_RANKS, alignment.PIECE_MODEL))
    aligner = alignment.Aligner(first_path, second_path)

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        whole = (" " + (text or "")).encode()
        first = np.frombuffer(byte_bpe.load_encoder(first_path).encode_cuts([" " + (text or "")])[0], "<i4").tolist()
        second = aligner.second.encode(text or "")
        tokens = [[table[k] for k in ids] for table, ids in ((aligner.first_bytes, first), (aligner.second_bytes, second))]
        if not text or any(b"".join(each) != whole for each in tokens):
            return []
        ends = [np.cumsum([len(token) for token in each]).tolist() for each in tokens]
        cuts = [(0, 0), *((bisect_right(ends[0], end), bisect_right(ends[1], end)) for end in sorted(set(ends[0]) & set(ends[1])))]
        return [(first[a:c], second[b:d]) for (a, b), (c, d) in zip(cuts, cuts[1:])]

    found = [groups(text) for text in TEXTS]
    links = [Counter((a, b) for left, right in each for a in left for b in right) for each in found]
    holders = Counter(pair for each in links for pair in each)
    most = {a: max(n for (c, _), n in holders.items() if c == a) for a, _ in holders}
    expected = [
        (
            k,
            sum(len(left) for left, _ in each),
            sum(len(right) for _, right in each),
            len(each),
            sum(pairs.values()),
            sum(n for pair, n in pairs.items() if holders[pair] == most[pair[0]]),
            sum(n * holders[pair] for pair, n in pairs.items()),
            hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in each).encode()).hexdigest() if each else "",
        )
        for k, (each, pairs) in enumerate(zip(found, links))
    ]
    assert sorted(map(tuple, alignment.align(docs_of(TEXTS).repartition(3)).collect())) == expected
    assert found[0] and found[9] and not found[6]
    assert alignment.align(docs_of([])).count() == 0


def test_portions_hold_all_rows():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"k": list(range(6)), "text": ["a" * 5, None, "b" * 30, "", "c", "d" * 9]})
    cut = list(portions(batch, 1, 10))
    assert [k for part in cut for k in part.column(0).to_pylist()] == list(range(6)) and len(cut) > 2
