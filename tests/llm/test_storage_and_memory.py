"""What corpus operators hold in workers' memory. All texts are made up."""

from __future__ import annotations

import os

from placelens.llm import alignment, passages, worker_memory
from placelens.llm.worker_memory import give_back


def test_long_texts_are_aligned_in_small_blocks(docs_of, monkeypatch):
    tables, store = [], alignment.stored
    monkeypatch.setattr(alignment, "stored", lambda table: tables.append(store(table)) or tables[-1])
    found = alignment.align(docs_of(["some words to align " * 25_000] * 12).coalesce(1))
    assert tables[0].where("n_a is null").count() >= 3
    assert found.select("n_links", "n_best", "count_sum").distinct().count() == 1


def _resident() -> int:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_freed_memory_goes_back_to_the_system():
    held = [bytes(20_000) + b"x" for _ in range(10_000)]
    last = held[-1]  # keeps the end of the heap in use, so the rest isn't returned by itself
    del held
    before = _resident()
    give_back()
    assert len(last) == 20_001
    assert before - _resident() > 100e6


def test_memory_is_returned_once_a_task_is_through(monkeypatch):
    done = []
    monkeypatch.setattr(worker_memory, "give_back", lambda: done.append("returned"))
    for batch in worker_memory.giving_back(lambda batches: (done.append(x) or x for x in batches))(iter([1, 2])):
        assert done[-1] == batch
    assert done == [1, 2, "returned"]


def test_a_condition_on_what_was_cut_does_not_cut_twice(docs_of):
    text = " ".join(f"word{k}" for k in range(80))
    docs = docs_of([text, f"{text}\n\nand more", "another text"])
    left = passages.deduplicate(docs).where("removed_words = 0 or trim(text) <> ''")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("EvalPython") == 1
    assert {row.doc_id: row.text.strip() for row in left.collect()} == {0: text, 1: "and more", 2: "another text"}
