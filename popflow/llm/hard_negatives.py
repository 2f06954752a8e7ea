"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Scores are exact integers although the matrix products run in float32: vectors
are cut to integers, their remainders modulo a few small primes are multiplied,
each product small enough for float32, and the Chinese remainder theorem gives
the signed score back.  Anchors and rows are dealt into tiles of bounded size,
and the best of each tile are ranked by Spark's windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.sources.staging import staged

SCALE = 256  # components are multiplied by this before they are cut to integers
POSITIVES = 5  # per anchor
NEGATIVES = 3  # per positive
NEAREST, FARTHEST = 95, 50  # percent of the positive's score that a negative may have
TILE_ANCHORS = 1 << 13
TILE_ROWS = 1 << 14
SCORES_AT_ONCE = 1 << 21
SLICE = 1024  # components multiplied at once
GREATEST_SQUARE = 1 << 56  # squared length of a vector; scores times 20 then fit a long


def moduli(width: int, bound: int) -> list[int]:
    """Primes that tell all integers from -bound to bound apart, with products exact in float32.

    Remainders lie between -p/2 and p/2, so a sum of ``width`` products stays below 2**24.
    """
    candidate = int(2 * (2**24 / max(1, width)) ** 0.5) + 1
    primes, product = [], 1
    while product <= 2 * bound:
        candidate -= 1
        if candidate < 3:
            raise ValueError(f"no primes left for {width} components and scores up to {bound}")
        if candidate % 2 and all(candidate % d for d in range(3, int(candidate**0.5) + 1, 2)):
            primes.append(candidate)
            product *= candidate
    return primes


def balanced(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo an odd ``p`` between -p/2 and p/2."""
    half = p // 2
    return (x + half) % p - half


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` for integer matrices, through one float32 product per prime and slice of components."""
    value, product = np.zeros((len(a), len(b)), dtype=np.int64), 1
    for p in primes:
        rest = np.zeros(value.shape, dtype=np.int64)
        for k in range(0, a.shape[1], SLICE):
            parts = (balanced(x[:, k : k + SLICE], p).astype(np.float32) for x in (a, b))
            rest += np.matmul(next(parts), next(parts).T).astype(np.int64)
        # The next digit of the score in the mixed radix of the primes.
        digit = balanced(balanced(rest - value, p) * pow(product, -1, p), p)
        value += digit * product
        product *= p
    return value


def _first_largest(scores: np.ndarray, allowed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``n`` largest allowed scores of each row, one column at a time: rows and places; ties go by place."""
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    rows = np.arange(len(left))
    for _ in range(min(n, left.shape[1])):
        place = left.argmax(axis=1)
        found = left[rows, place] != np.iinfo(np.int64).min
        yield rows[found], place[found]
        left[rows, place] = np.iinfo(np.int64).min


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tile(width: int, primes: list[int], pick: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a tile's anchors against its rows, some anchors at a time, and what ``pick`` takes of them."""

    def tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("row_id")
            right = _matrix(rows["row_vector"], width)
            step = max(1, SCORES_AT_ONCE // len(rows))
            for k in range(0, len(anchors), step):
                some = anchors.slice(k, step)
                found += pick(some, rows, exact_products(_matrix(some["vector"], width), right, primes))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in TILE_COLUMNS})

    return tile


TILE_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")


def _taken(ids: np.ndarray, positives: np.ndarray, positive_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(TILE_COLUMNS, (pa.array(x, pa.int64()) for x in (ids, positives, positive_scores, rows, scores)))))


def _positives(wanted: int) -> Callable:
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> Iterator[pa.Table]:
        ids, others = anchors["id"].to_numpy(), rows["row_id"].to_numpy()
        allowed = (anchors["label"].to_numpy()[:, None] == rows["row_label"].to_numpy()) & (ids[:, None] != others)
        for a, b in _first_largest(scores, allowed, wanted):
            yield _taken(ids[a], np.zeros(len(a)), np.zeros(len(a)), others[b], scores[a, b])

    return pick


def _negatives(wanted: int, nearest: int, farthest: int) -> Callable:
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> Iterator[pa.Table]:
        ids, others = anchors["id"].to_numpy(), rows["row_id"].to_numpy()
        different = anchors["label"].to_numpy()[:, None] != rows["row_label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        for j in range(max(map(len, positives))):
            has = np.flatnonzero([len(x) > j for x in positives])
            positive_id, positive = (np.array([positives[i][j][c] for i in has], dtype=np.int64) for c in ("id", "score"))
            # Whole scores s with farthest * positive <= 100 * s <= nearest * positive.
            low, high = -(-farthest * positive // 100), nearest * positive // 100
            own = scores[has]
            for a, b in _first_largest(own, different[has] & (own >= low[:, None]) & (own <= high[:, None]), wanted):
                yield _taken(ids[has[a]], positive_id[a], positive[a], others[b], own[a, b])

    return pick


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    nearest: int = NEAREST,
    farthest: int = FARTHEST,
    scale: int = SCALE,
) -> DataFrame:
    """The best negatives for each anchor and positive from ``vectors`` (``vec_id, embedding, label``).

    A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and rounded down.  Anchors are the rows where ``is_anchor``; the
    positives of an anchor are the ``positives`` best other rows of its label.
    For each, the ``negatives`` best rows of other labels follow whose score is
    between ``farthest`` and ``nearest`` percent of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; ``rank`` starts at 1.  Equal scores go by ``vec_id``.  Rows
    with a null id, label, vector or component, or one that is not finite, take
    no part.  Shorter vectors count as filled up with zeros.  Vectors too long
    for exact scores in a long (over a million at the usual scale) stop the job.
    Ids must be given once.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taking_part = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(usable)
    rows = taking_part.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), parts.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = staged(rows, "whole-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width"), F.max(square).alias("square")).first()
    if (sizes.square or 0) > GREATEST_SQUARE:
        raise ValueError("a vector is too long for exact scores; use a smaller scale")
    width, primes = sizes.width or 0, moduli(min(SLICE, sizes.width or 0), int(sizes.square or 0) + 1)
    down, across = sizes.anchors // TILE_ANCHORS + 1, sizes.rows // TILE_ROWS + 1

    def numbered(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def best(anchors: DataFrame, pick: Callable, order_by: list[str], wanted: int) -> DataFrame:
        left = anchors.withColumn("down", numbered(down, "anchor")).withColumn("across", every(across))
        right = rows.select(*(F.col(c).alias(f"row_{c}") for c in ("id", "label", "vector")), numbered(across, "row").alias("across")).withColumn("down", every(down))
        tiles = (side.repartition(down * across, "down", "across").groupBy("down", "across") for side in (left, right))
        scored = next(tiles).cogroup(next(tiles)).applyInArrow(_tile(width, primes, pick), ", ".join(f"{c} long" for c in TILE_COLUMNS))
        rank = F.row_number().over(Window.partitionBy(*order_by).orderBy(F.desc("score"), "id"))
        return scored.withColumn("rank", rank).where(F.col("rank") <= wanted)

    anchors = rows.where("is_anchor").drop("is_anchor")
    chosen = best(anchors, _positives(positives), ["anchor_id"], positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = best(staged(anchors.join(chosen, "id"), "anchors"), _negatives(negatives, nearest, farthest), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
