"""Remove passages of three or more lines or sentences that repeat earlier text.

The end of a sentence closes a line too, so passages inside long lines are found;
of very short sentences, several count as one.  Every three consecutive lines form a window.  A window is kept where it occurs
first (smallest ``doc_id``, then earliest in the text); the lines of its later
occurrences go, overlapping windows together covering longer passages.  Blank
lines take no part in windows and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from popflow.llm.text import LINES, Words, find_words, join_hashes, text_blocks
from popflow.sources.tables import table_path

WINDOW = 3
SHORT = 24  # a sentence that ends within so many bytes of another's end doesn't close a line
_BLANK, _LINE_END = ord(" "), ord("\n")


def _find_lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Lines of a block of texts, with those of several sentences cut at the blanks between them."""
    after = np.flatnonzero(np.isin(data[:-1], [ord(c) for c in ".!?"]) & (data[1:] == _BLANK)) + 1
    after = after[~np.isin(after, offsets)]
    # Only the same line decides, so lines are cut alike wherever they stand.
    line = np.searchsorted(np.flatnonzero(data == _LINE_END), after) + np.searchsorted(offsets, after)
    after = after[(np.diff(after, prepend=-SHORT - 1) > SHORT) | (np.diff(line, prepend=-1) > 0)]
    data = data.copy()
    data[after] = _LINE_END
    return find_words(data, offsets, LINES)


def _windows(lines, text: int, window: int) -> np.ndarray:
    """Hashes of a text's windows; fewer lines than a window form one window."""
    hashes = lines.hash[lines.first[text] : lines.first[text + 1]]
    return join_hashes(hashes, min(window, len(hashes))) if len(hashes) else hashes


def _window_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for begin, stop, data, offsets in text_blocks(batch.column("text")):
                lines = _find_lines(data, offsets)
                found = [np.unique(_windows(lines, i, window)) for i in range(stop - begin)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids[begin:stop], [len(x) for x in found]))], ["window", "doc_id"]
                )

    return rows


def _keep_lines(data: np.ndarray, lines, text: int, offsets: np.ndarray, earlier: np.ndarray, window: int) -> tuple[str, int]:
    """The text without covered lines, and how many were covered."""
    hashes = _windows(lines, text, window)
    again = np.isin(hashes, earlier)
    # A window that came before in this very text is a later occurrence too.
    first_here = np.zeros(len(hashes), dtype=bool)
    first_here[np.unique(hashes, return_index=True)[1]] = True
    again |= ~first_here
    begin, stop = int(lines.first[text]), int(lines.first[text + 1])
    covered = np.zeros(stop - begin, dtype=bool)
    for k in range(min(window, stop - begin)):
        covered[k : k + len(again)] |= again
    raw, at, kept = data[offsets[text] : offsets[text + 1]].tobytes(), 0, []
    start, end = lines.start[begin:stop] - offsets[text], lines.end[begin:stop] - offsets[text]
    goes_on = covered[:-1] & covered[1:] & (start[1:] == end[:-1] + 1)
    firsts, lasts = covered.copy(), covered.copy()
    firsts[1:] &= ~goes_on
    lasts[:-1] &= ~goes_on
    for a, b in zip(start[firsts].tolist(), end[lasts].tolist()):
        if a and raw[a - 1] == _BLANK and raw[b : b + 1] != b" ":  # the rest of a line whose beginning stays
            a, b = max(a - 1, at), b - 1
        kept.append(raw[at:a])
        at = b + 1  # with its line end
    kept.append(raw[at:])
    out = b"".join(kept)
    if len(covered) and covered[-1]:
        out = out.removesuffix(b"\n")
    return out.decode("utf-8", "replace"), int(covered.sum())


def _cut(window: int, schema: pa.Schema):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, seen = batch.column("text"), batch.column("earlier_windows")
            for begin, stop, data, offsets in text_blocks(column):
                lines = _find_lines(data, offsets)
                texts, removed = [], []
                for i in range(stop - begin):
                    earlier = np.array(seen[begin + i].as_py() or [], dtype=np.int64).view(np.uint64)
                    count = int(lines.first[i + 1] - lines.first[i])
                    if not len(earlier) and (count < 2 or len(np.unique(x := _windows(lines, i, window))) == len(x)):
                        texts.append(column[begin + i].as_py())
                        removed.append(0)
                    else:
                        text, n = _keep_lines(data, lines, i, offsets, earlier, window)
                        texts.append(text)
                        removed.append(n)
                counts = np.diff(lines.first)
                own = batch.slice(begin, stop - begin)
                columns = {"text": texts, "n_lines": counts, "n_removed": removed}
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else own.column(f.name).cast(f.type) for f in schema], schema=schema)

    return cut


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Both count the sentences of a line as lines.  A text of fewer lines than a
    window counts as one window, so short exact copies empty out.  Null and empty texts stay as they are.  Rows that share
    a ``doc_id`` count as one document and don't remove each other; those without
    one lose only what they repeat themselves.
    """
    spark = docs.sparkSession
    places = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_window_rows(window), "window long, doc_id long")
    first = places.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("last_id > first_id")
    later = places.join(first, "window").where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("window").alias("earlier_windows"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed", "earlier_windows")]
    out = docs.select(columns).limit(0).withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return docs.select(columns).join(later, "doc_id", "left").mapInArrow(_cut(window, to_arrow_schema(out)), out)


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document's text without passages that repeat earlier documents."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs)
