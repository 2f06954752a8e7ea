"""Find and remove benchmark passages in training text with an FM-index.

Each batch of documents becomes an FM-index over words: the suffix order gives
the Burrows-Wheeler transform, whose wavelet matrix answers how often a word
occurs before a place.  Every window of ten benchmark words is searched
backwards, and its occurrences are located by walking to the next sampled
suffix.  Words that no benchmark has can't be part of an occurrence, so they
only break the text; stretches between breaks that are shorter than the
shortest window are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from popflow.llm.text import PLAIN_WORDS, find_words, text_blocks
from popflow.sources.tables import table_path

WINDOW = 10
ITEMS_AT_ONCE = 20_000  # benchmark items that one pass over the documents searches for
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; each 0 in ``symbols`` is less than the 0s after it.

    ``symbols`` ends with 0, so no two suffixes are equal.
    """
    n, breaks = len(symbols), symbols == 0
    key = np.where(breaks, np.cumsum(breaks), symbols.astype(np.int64) + int(breaks.sum()))
    reach = 1
    while True:
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], sorted_key[1:] != sorted_key[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, dtype=np.int64)
        following[:-reach] = rank[reach:] if reach < n else 0
        key, reach = rank * n + following, reach * 2


class FmIndex:
    """Backward search over a sequence of symbols; 0 breaks it and is never searched for."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])  # symbols smaller than each
        rest, self.levels = symbols[order - 1], []
        for level in reversed(range(max(1, int(largest).bit_length()))):
            bit = (rest >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((level, ones, self.size - int(ones[-1])))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])
        self.begin = self._descend(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))
        sampled = (order % SAMPLE_EVERY == 0) | (symbols[order - 1] == 0)
        self.sampled_rows, self.sampled_starts = np.flatnonzero(sampled), order[sampled]

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for level, ones, zeros in self.levels:
            row = np.where((symbol >> level) & 1, zeros + ones[row], row - ones[row])
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row whose suffix is ``symbol`` followed by one from ``row`` on."""
        return self.less[symbol] + self._descend(symbol, row) - self.begin[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each pattern.

        A row of ``patterns`` is a pattern; shorter ones begin with 0s.
        """
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size)
        for column in patterns.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            low[live], high[live] = self._step(column[live], low[live]), self._step(column[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of ``rows`` start in the sequence."""
        starts, steps, row = np.empty(len(rows), dtype=np.int64), 0, rows.copy()
        waiting = np.arange(len(rows))
        while len(waiting):
            at = np.minimum(np.searchsorted(self.sampled_rows, row), len(self.sampled_rows) - 1)
            found = self.sampled_rows[at] == row
            starts[waiting[found]] = self.sampled_starts[at[found]] + steps
            waiting, row, steps = waiting[~found], row[~found], steps + 1
            symbol, place = np.zeros(len(row), dtype=np.int64), row
            for level, ones, zeros in self.levels:
                bit = ones[place + 1] - ones[place]
                symbol |= bit.astype(np.int64) << level
                place = np.where(bit, zeros + ones[place], place - ones[place])
            row = self.less[symbol] + place - self.begin[symbol]
        return starts


@dataclass
class Phrases:
    """Distinct windows of benchmark words, and the items each comes from."""

    vocabulary: np.ndarray  # sorted word hashes; word i is symbol i + 1
    patterns: np.ndarray  # windows x WINDOW symbols, shorter ones with 0s before
    lengths: np.ndarray
    owners: list[list[str]]


def phrases(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
    """Windows of ``(item id, text)`` pairs; a text of fewer words is one window."""
    found: dict[tuple, dict[str, None]] = {}
    for item, text in items:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        words = find_words(data, np.array([0, len(data)]), PLAIN_WORDS).hash.tolist()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[i : i + window]), {})[item] = None
    vocabulary = np.unique(np.array([w for p in found for w in p], dtype=np.uint64))
    patterns = np.zeros((len(found), window), dtype=np.int64)
    for row, p in zip(patterns, found):
        row[window - len(p) :] = np.searchsorted(vocabulary, np.array(p, dtype=np.uint64)) + 1
    return Phrases(vocabulary, patterns, (patterns > 0).sum(axis=1), [list(x) for x in found.values()])


def _symbols(hashes: np.ndarray, vocabulary: np.ndarray, likely: np.ndarray) -> np.ndarray:
    out = np.zeros(len(hashes), dtype=np.int64)
    maybe = np.flatnonzero(likely[hashes & np.uint64(len(likely) - 1)])
    at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    hit = vocabulary[at] == hashes[maybe]
    out[maybe[hit]] = at[hit] + 1
    return out


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, dtype=bool)
    return starts[fresh], reach[np.concatenate([fresh[1:], [True]])] if len(starts) else reach


def find_phrases(column: pa.Array, wanted: Phrases) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]], dict[int, set[str]]]:
    """Words of each text; for texts with occurrences, merged word spans and the items found."""
    likely = np.zeros(1 << 20, dtype=bool)
    likely[wanted.vocabulary & np.uint64(len(likely) - 1)] = True
    shortest = int(wanted.lengths.min()) if len(wanted.lengths) else 0
    first, symbols, places = [np.zeros(1, dtype=np.int64)], [], []
    for _, _, data, offsets in text_blocks(column):
        words = find_words(data, offsets, PLAIN_WORDS)
        before = first[-1][-1]
        first.append(words.first[1:] + before)
        if not shortest or not len(words.hash):
            continue
        known = _symbols(words.hash, wanted.vocabulary, likely)
        inside = known > 0
        opens = inside & ~np.concatenate([[False], inside[:-1]])
        inner = words.first[1:-1]
        inner = inner[inner < len(inside)]
        opens[inner] = inside[inner]  # texts end a stretch
        begins = np.flatnonzero(opens)
        sizes = np.add.reduceat(inside, begins, dtype=np.int64) if len(begins) else begins
        keep = np.flatnonzero(inside & np.repeat(np.concatenate([[False], sizes >= shortest]), np.diff(np.concatenate([[0], begins, [len(inside)]]))))
        gap = np.flatnonzero((np.diff(keep) > 1) | opens[keep[1:]]) + 1
        symbols.append(np.append(np.insert(known[keep], gap, 0), 0))
        places.append(np.append(np.insert(keep, gap, -1), -1) + before)
    first = np.concatenate(first)
    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    if not symbols or not any(len(s) > 1 for s in symbols):
        return np.diff(first), spans, items
    place = np.concatenate(places)
    index = FmIndex(np.concatenate(symbols), len(wanted.vocabulary))
    low, high = index.search(wanted.patterns)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    starts = place[index.locate(rows)]
    texts = np.searchsorted(first, starts, side="right") - 1
    for text, p in np.unique(np.stack([texts, phrase]), axis=1).T.tolist():
        items.setdefault(text, set()).update(wanted.owners[p])
    order = np.argsort(texts, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(texts[order])) + 1) if len(order) else ():
        text = int(texts[own[0]])
        begin = starts[own] - first[text]
        spans[text] = list(zip(*(x.tolist() for x in _merge(begin, begin + wanted.lengths[phrase[own]]))))
    return np.diff(first), spans, items


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words and the blanks before them."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words = find_words(data, np.array([0, len(data)]), PLAIN_WORDS)
    kept, at = [], 0
    for a, b in spans:
        kept.append(data[at : words.start[a]].tobytes().rstrip())
        at = int(words.end[b - 1])
    return b"".join([*kept, data[at:].tobytes()]).decode("utf-8", "replace")


def _search(shared, schema: pa.Schema, cut: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = find_phrases(batch.column("text"), shared.value)
            old_spans, old_items = batch.column("word_spans").to_pylist(), batch.column("items").to_pylist()
            for i in spans:
                pairs = np.array([*spans[i], *((s["start"], s["end"]) for s in old_spans[i])])
                old_spans[i] = [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _merge(pairs[:, 0], pairs[:, 1])))]
                old_items[i] = sorted(items[i].union(old_items[i]))
            made = {"n_words": pa.array(n_words, pa.int64()), "word_spans": old_spans, "items": old_items}
            if cut and any(old_spans):
                made["text"] = [cut_words(t, [(s["start"], s["end"]) for s in x]) if x else t for t, x in zip(batch.column("text").to_pylist(), old_spans)]
            columns = [made.get(f.name, None) if f.name in made else batch.column(f.name).cast(f.type) for f in schema]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, cut: bool = False) -> DataFrame:
    """Benchmark passages in ``docs.text``: columns ``n_words``, ``word_spans`` and ``items``.

    ``word_spans`` are the merged spans (end exclusive) that windows of the
    benchmark's texts cover; ``items`` are the ids of the items they come from,
    as text in order.  ``keep`` names the columns of ``docs`` that the result
    carries (default: all); with ``cut`` the spans are taken out of ``text``.
    Null texts have no words, a null item id is an empty one.  Columns of ``docs`` named like the new ones go.

    The benchmark reaches the executors in blocks of ``ITEMS_AT_ONCE`` items,
    each searched in all documents.
    """
    spark, new = docs.sparkSession, ("n_words", "word_spans", "items")
    docs = docs.drop(*new).withColumns(
        {"n_words": F.lit(0).cast("long"), "word_spans": F.array().cast("array<struct<start:bigint,end:bigint>>"), "items": F.array().cast("array<string>")}
    )
    items = ((r.item_id, r.text) for r in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").toLocalIterator())
    blocks: list[Phrases] = []
    while block := [x for _, x in zip(range(ITEMS_AT_ONCE), items)]:
        blocks.append(phrases(block))
    for i, block in enumerate(blocks or [phrases([])]):
        last = i >= len(blocks) - 1
        columns = [*(keep if keep is not None and last else [c for c in docs.columns if c not in new]), *new]
        schema = docs.select(columns).schema
        docs = docs.mapInArrow(_search(spark.sparkContext.broadcast(block), to_arrow_schema(schema), cut and last), schema)
    return docs


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words of each document that are part of a benchmark passage, and the items concerned."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(table_path(location, "benchmark")), keep=["doc_id"])
    n_hit = F.aggregate("word_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated")
    )
