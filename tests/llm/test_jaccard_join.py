"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from popflow.llm import jaccard_join
from tests.llm.rows import documents, odd_documents


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows) -> dict[int, tuple[int, int]]:
    """Set size and least reachable id by comparing every pair."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited_copies(seed: int) -> list[tuple[int, str]]:
    """Texts of 1 to 300 words, each with copies in which up to a tenth of the words changed."""
    rng, rows = random.Random(seed), []
    for size in (1, 3, 5, 6, 8, 12, 20, 45, 90, 300):
        base = [f"w{rng.randrange(2000)}" for _ in range(size)]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randint(0, 1 + size // 10)):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["new"], [f"x{rng.randrange(50)}", words[at]]])
            rows.append((len(rows) * 7 % 251, " ".join(words)))
    return rows


@pytest.mark.parametrize("chunk", [5, jaccard_join.CHUNK])
def test_same_groups_as_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    rows = edited_copies(chunk)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(spark, rows)).collect()}
    assert got == expected(rows)


def test_one_large_group_of_different_copies(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(w if rng.random() > 0.02 else f"x{rng.randrange(9)}" for w in base)) for i in range(400)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(spark, rows)).collect()}
    assert got == expected(rows)


def book_length_copies() -> list[tuple[int, str]]:
    """Two texts that are nearly equal, after one that is less similar to both."""
    words = [f"w{i}" for i in range(170_000)]
    return [(1, " ".join(words[:134_000])), (2, " ".join(words)), (3, " ".join([*words[:-9], "end"]))]


def test_book_length_copies_beside_a_less_similar_text(spark):
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(documents(spark, book_length_copies())).collect()}
    assert got == {1: 1, 2: 2, 3: 2}


def test_book_length_copies_are_a_likely_pair():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [text for _, text in book_length_copies()]})
    sets = pa.Table.from_batches(jaccard_join._sets(iter([texts])))
    size, cells, component = sets.column("size").to_numpy(), jaccard_join._cells(sets.column("counts")), np.arange(3)
    few = jaccard_join._pairs_of_few(np.zeros(3), component, size, cells)
    many = jaccard_join._pairs_of_many(component, size, cells)
    assert all((1, 2) in {tuple(sorted(p)) for p in zip(x.tolist(), y.tolist())} for x, y, _ in (few, many))


def test_odd_rows(spark):
    got = jaccard_join.similar_documents(odd_documents(spark)).collect()
    assert len(got) == odd_documents(spark).count()
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].component_id == by_id[2].component_id == 1  # equal but for case and blanks
    assert by_id[3].n_shingles == by_id[4].n_shingles == 0 and by_id[4].component_id == 4
    assert sum(r.doc_id is None for r in got) == 2


def test_no_documents(spark):
    assert jaccard_join.similar_documents(documents(spark, [])).collect() == []
