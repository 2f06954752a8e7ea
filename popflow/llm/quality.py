"""Quality score: nearest labelled neighbours in a latent semantic space.

Texts become weighted counts of hashed terms: pairs and triples of character
classes (capital, letter, digit, each punctuation mark, ...), words that repeat
the word before, and the words and word pairs themselves.  Form and wording
weigh the same.  A truncated singular value decomposition of a bounded
labelled sample gives the latent space.  Every document is compared exactly
with every labelled vector, block by block, and its nearest neighbours vote by
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.text import BLOCK_BYTES, SPACED_WORDS, find_words, join_hashes, text_blocks
from popflow.sources.tables import table_path

FORMS = 1 << 11  # terms of character classes and repeated words
WORDINGS = 3 << 11  # terms of words and word pairs, after the others
TERMS = FORMS + WORDINGS
TERM_BLOCK = BLOCK_BYTES // 4, 256  # bytes and number of the texts whose counts are held at once
DIMENSIONS = 48
SPARE_DIMENSIONS, ITERATIONS = 16, 10  # of the search for the leading axes
SAMPLE_DOCS = 1500  # labelled documents of each class that the space and the votes come from
NEIGHBOURS = 15
GOOD = 0.7
DIGITS = 12  # of a score; the last ones of a product depend on the other texts of its block

# Classes: 0-31 single ASCII marks, then capital, letter, digit, blank, line end.
_CLASSES = np.zeros(256, dtype=np.int64)
_CLASSES[:] = 33
_CLASSES[:128] = [ord(chr(c)) % 32 for c in range(128)]
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58], _CLASSES[32], _CLASSES[10] = 32, 33, 34, 35, 36
_REPEATS = 40  # words equal to the word before, weighed up
_REPEAT_WEIGHT = 8


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Term counts of each text of a block: a row of ``TERMS`` for each text."""
    n_texts = len(offsets) - 1
    inner = data[(data & 0xC0) != 0x80]  # one byte a character
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    classes = _CLASSES[inner]
    text_of = np.repeat(np.arange(n_texts) * TERMS, np.diff(bounds))
    counts = np.zeros(n_texts * TERMS)
    pairs = classes[:-1] * 37 + classes[1:]
    same = text_of[:-1] == text_of[1:]
    counts += np.bincount((text_of[:-1] + 64 + pairs * 2654435761 % 1021)[same], minlength=len(counts))
    triples = pairs[:-1] * 37 + classes[2:]
    same = text_of[:-2] == text_of[2:]
    counts += np.bincount((text_of[:-2] + 1088 + triples * 2654435761 % 953)[same], minlength=len(counts))
    words = find_words(data, offsets, SPACED_WORDS)
    word_text = np.repeat(np.arange(n_texts), np.diff(words.first))
    again = (words.hash[1:] == words.hash[:-1]) & (word_text[1:] == word_text[:-1])
    counts += _REPEAT_WEIGHT * np.bincount(word_text[1:][again] * TERMS + _REPEATS, minlength=len(counts))
    counts += np.bincount(word_text * TERMS + FORMS + (words.hash % np.uint64(WORDINGS)).astype(np.int64), minlength=len(counts))
    word_pairs, same = join_hashes(words.hash, 2), word_text[1:] == word_text[:-1]
    counts += np.bincount((word_text[:-1] * TERMS + FORMS + (word_pairs % np.uint64(WORDINGS)).astype(np.int64))[same], minlength=len(counts))
    return counts.reshape(n_texts, TERMS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weighed(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in which form and wording have equal parts."""
    x = np.sqrt(counts, dtype=np.float32) * weights
    x[:, :FORMS], x[:, FORMS:] = _unit(x[:, :FORMS]), _unit(x[:, FORMS:])
    return _unit(x)


@dataclass
class Neighbours:
    """The latent space and the labelled vectors in it."""

    weights: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    votes: np.ndarray  # weight of each labelled document's vote
    good: np.ndarray  # its label
    share: float  # of label 1 among all labelled documents

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighed(counts, self.weights).astype(float) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the votes of the nearest neighbours."""
        if not len(self.vectors):
            return np.full(len(counts), self.share)
        near = min(NEIGHBOURS, len(self.vectors))
        alike = self.project(counts) @ self.vectors.T
        nearest = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0) ** 8 * self.votes[nearest] + 1e-9
        scores = (weight * self.good[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), scores.round(DIGITS), self.share)


TERM_LISTS = "doc_id long, quality int, terms binary, counts binary"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms that each text has, and how often: most texts have few of all terms."""
    for batch in batches:
        for begin, stop, data, offsets in text_blocks(batch.column("text"), *TERM_BLOCK):
            counts = term_counts(data, offsets)
            terms = [np.flatnonzero(x) for x in counts]
            lists = [pa.array([t.astype(np.uint16).tobytes() for t in terms], pa.binary()), pa.array([x[t].astype(np.float32).tobytes() for x, t in zip(counts, terms)], pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(begin, stop - begin) for c in ("doc_id", "quality")), *lists], ["doc_id", "quality", "terms", "counts"])


class _Sample:
    """Term counts of the labelled sample; whole rows are filled in for a block of documents at a time."""

    def __init__(self, rows):
        self.terms = [np.frombuffer(x, dtype=np.uint16) for x in rows["terms"]]
        self.counts = [np.frombuffer(x, dtype=np.float32) for x in rows["counts"]]

    def weights(self) -> np.ndarray:
        """Inverse document frequency of each term."""
        having = np.bincount(np.concatenate([*self.terms, np.zeros(0, dtype=np.uint16)]), minlength=TERMS)
        return (np.log((1 + len(self.terms)) / (1 + having)) + 0.1).astype(np.float32)

    def weighed(self, weights: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(0, len(self.terms), TERM_BLOCK[1]):
            terms, counts = self.terms[i : i + TERM_BLOCK[1]], self.counts[i : i + TERM_BLOCK[1]]
            block = np.zeros((len(terms), TERMS), dtype=np.float32)
            for row, t, n in zip(block, terms, counts):
                row[t] = n
            yield _weighed(block, weights)

    def leading_axes(self, weights: np.ndarray) -> np.ndarray:
        """The leading right singular vectors of the weighed counts, by subspace iteration."""
        basis = np.random.default_rng(1).standard_normal((TERMS, DIMENSIONS + SPARE_DIMENSIONS)).astype(np.float32)
        for _ in range(ITERATIONS):
            basis = np.linalg.qr(sum((x.T @ (x @ basis) for x in self.weighed(weights)), np.zeros_like(basis)))[0]
        inner = sum((p.T @ p for p in (x @ basis for x in self.weighed(weights))), np.zeros((basis.shape[1],) * 2, dtype=np.float32))
        squares, turned = np.linalg.eigh(inner)
        return np.ascontiguousarray(basis @ (turned * (squares > 1e-5))[:, -DIMENSIONS:], dtype=np.float32)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Neighbours:
    """Fit on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, quality``): about ``sample_docs`` of each label at most.

    The sample is chosen by a hash of the id; votes make up for unequal shares.
    Rows without a label are left out.  The sample is drawn before texts are
    looked up, so few ids go to the texts and no text is shuffled.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("quality IS NOT NULL")
    sizes = {r.quality: r.n for r in labelled.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        nothing = np.zeros((0, DIMENSIONS), dtype=np.float32)
        return Neighbours(np.ones(TERMS, dtype=np.float32), np.zeros((TERMS, DIMENSIONS), dtype=np.float32), nothing, np.zeros(0), np.zeros(0), 0.5)
    share = F.create_map(*[F.lit(x) for q, n in sizes.items() for x in (q, min(1.0, sample_docs / n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share[F.col("quality")] * 1_000_000)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    rows = texts.mapInArrow(_terms, TERM_LISTS).toPandas().sort_values("doc_id")
    found = _Sample(rows)
    weights = found.weights()
    axes = found.leading_axes(weights)
    vectors = np.concatenate([np.zeros((0, DIMENSIONS), dtype=np.float32), *(_unit(x @ axes) for x in found.weighed(weights))])
    labels = rows["quality"].to_numpy()
    votes = np.array([sizes[q] / max(1, (labels == q).sum()) for q in labels]) ** 0.5
    return Neighbours(weights, axes, vectors, votes, labels.astype(float), sizes.get(1, 0) / sum(sizes.values()))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(term_counts(data, offsets)) for _, _, data, offsets in text_blocks(batch.column("text"), *TERM_BLOCK)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))], [*batch.schema.names, "score"])

    return score


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher for better texts.

    Null and empty texts get the share of good documents among the labelled ones.
    """
    shared, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop("score")
    return docs.mapInArrow(_score(shared), docs.withColumn("score", F.lit(0.0).cast("double")).schema)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(location, "labels")).select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
