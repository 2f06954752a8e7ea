"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from popflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_search(rows, scale=256):
    """All anchors (ids divisible by 5), their positives and negatives, by sorting every row."""
    rows = [(i, [math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, v, label in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:3])]
    return sorted(out)


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for width, size in ((1, 3), (64, 300), (3000, 2**20), (5, 2**26)):
        a, b = rng.integers(-size, size + 1, (20, width)), rng.integers(-size, size + 1, (30, width))
        a[0], b[0] = size, -size
        primes = hard_negatives.moduli(min(hard_negatives.SLICE, width), width * size * size)
        assert (hard_negatives.exact_products(a, b, primes) == a @ b.T).all()
        assert min(width, hard_negatives.SLICE) * (max(primes) // 2) ** 2 < 2**24


@pytest.mark.parametrize("tile", [7, 1 << 14])
def test_equals_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
    rng = random.Random(tile)
    common = [rng.gauss(0.3, 1) for _ in range(6)]
    rows = [(i, [rng.gauss(0.3, 1) for _ in range(6)] if i % 3 else common, rng.randrange(3)) for i in range(90)]
    rows += [(100, None, 1), (101, common, None), (102, [1.0, None], 1), (103, [math.nan], 1), (105, [math.inf] * 6, 1), (110, [], 1), (115, [0.5], 9), (120, [3e3] * 6, 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'kept' AS id", "0 AS score").repartition(3)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows)


def test_no_vectors_and_too_long_ones(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="too long"):
        hard_negatives.hard_negatives(spark.createDataFrame([(1, [1e30], 1)], SCHEMA), F.lit(True))
