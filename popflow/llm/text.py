"""Words of many texts at once: spans and 64-bit hashes computed with numpy on Arrow buffers.

A text column is one run of UTF-8 bytes with row offsets.  Separators of all
word definitions used here are ASCII, so words can be found on the bytes; a
word never spans two rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # texts are worked on in blocks of about this many bytes
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(separators: str, fold_case: bool = True) -> np.ndarray:
    """Value of each byte in a word hash; 0 marks the separators.

    ``separators`` lists ASCII characters.  With ``fold_case`` A-Z count as a-z.
    """
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    table[[ord(c) for c in separators]] = 0
    return table


WHITESPACE = " \t\n\v\f\r"
SPACED_WORDS = byte_class(WHITESPACE)
# Words of letters and digits: every other ASCII character separates.
PLAIN_WORDS = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
LINES = byte_class("\n", fold_case=False)

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the multiplier and of its inverse modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = max(n + 1, 2 * BLOCK_BYTES)
        for name, base in (("_powers", _MULTIPLIER), ("_inverse_powers", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


@dataclass
class Words:
    """Words of a block of texts: byte spans, hashes, and ``first[i]:first[i + 1]`` for text ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Every maximal run of bytes that are no separators in ``table``, text by text."""
    n = len(data)
    if not n:
        empty = np.zeros(0, dtype=np.int64)
        return Words(empty, empty, empty.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    values = table[data]
    inside = values != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverse = _power_tables(n)
    values *= powers[:n]
    sums = np.cumsum(values, dtype=np.uint64)
    hashes = sums[end - 1]
    hashes[1:] -= sums[start[1:] - 1]
    if len(start) and start[0]:
        hashes[0] -= sums[start[0] - 1]
    return Words(start, end, mix(hashes * inverse[start]), np.searchsorted(start, offsets))


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k : len(hashes) - n + 1 + k]
    return mix(out)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole rows, of ``block_rows`` at most: first row, end row, bytes, offsets.

    A null is an empty text.  A text longer than a block is a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, chars = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(chars, dtype=np.uint8) if chars is not None and chars.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        stop = min(stop, len(column), row + (block_rows or len(column)))
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = find_words(data, offsets, SPACED_WORDS)
    shingles = join_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        sets.append(np.unique(shingles[a : b - size + 1]) if b - a >= size else join_hashes(words.hash[a:b], int(b - a)) if b > a else shingles[:0])
    return sets
