"""Benchmark passages against a search for every window of words."""

from __future__ import annotations

import random
import re

import pytest

from popflow.llm import decontamination
from tests.llm.rows import PROSE, documents, odd_documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str, items: list[tuple[str, str]]) -> tuple[int, set[int], list[str]]:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(10, len(w))
        for a in range(len(w) - size + 1 if w else 0):
            for b in range(len(own) - size + 1):
                if own[b : b + size] == w[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(item)
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("at_once", [3, decontamination.ITEMS_AT_ONCE])
def test_same_words_as_a_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(8)
    items = [(str(i), " ".join(rng.choices("abcdefgh", k=rng.choice([3, 9, 10, 14])))) for i in range(9)] + [("none", " ,; "), ("twice", "A b c")]
    rows = []
    for i in range(150):
        text = rng.choices("abcdefghxyz", k=rng.randrange(40))
        text[rng.randrange(len(text) + 1) : 0] = rng.choice(items)[1].upper().split()
        rows.append((i, rng.choice([" ", ", "]).join(text)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contamination(documents(spark, rows), benchmark).collect()
    got = {r.doc_id: (r.n_words, {i for s in r.word_spans for i in range(s.start, s.end)}, r["items"]) for r in found}
    assert got == {i: expected(text, items) for i, text in rows}


def test_passages_are_cut_and_the_rest_stays(spark):
    rows = [(1, f"Before it.\n{PROSE} After it."), (2, "Nothing of the kind.")]
    benchmark = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    found = {r.doc_id: r.text for r in decontamination.find_contamination(documents(spark, rows), benchmark, cut=True).collect()}
    assert found == {1: "Before it.. After it.", 2: "Nothing of the kind."}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "again and again"), (None, "one"), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark)
    assert found.columns == [c for c in docs.columns if c not in ("n_words", "items")] + ["n_words", "word_spans", "items"]
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[7]["items"] == ["1"] and by_id[7].n_words == 120_000 and by_id[6]["items"] == [""] and by_id[4].n_words == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0
    assert decontamination.find_contamination(documents(spark, []), benchmark).count() == 0
