"""The next document by id, for dense, sparse, few and no ids."""

from __future__ import annotations

import random

import pytest

from popflow.llm.successors import successors, with_next

SPARSE = random.Random(5).sample(range(-(10**15), 10**15), 700)


@pytest.mark.parametrize("ids", [list(range(600)), SPARSE, [*range(250, 260), 10**12], [7], []], ids=["dense", "sparse", "gap", "one", "none"])
def test_each_document_is_followed_by_the_next(spark, ids):
    rows = [(i, None if i % 5 == 0 else f"text {i}", "x") for i in ids] + [(None, "without an id", "y")]
    found = with_next(spark.createDataFrame(rows, "doc_id long, text string, next_id string").repartition(3)).collect()
    order, text = sorted(ids), {i: t or "" for i, t, _ in rows}
    assert sorted(map(tuple, found)) == [(a, text[a], b, text[b]) for a, b in zip(order, order[1:] + order[:1])]


def test_keys_are_ordered_by_ranges(spark):
    keys = spark.createDataFrame([(k,) for k in SPARSE], "key long")
    order = sorted(SPARSE)
    assert sorted(map(tuple, successors(keys).collect())) == list(zip(order, order[1:] + order[:1]))
