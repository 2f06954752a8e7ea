"""Fingerprints whose likeness falls with the edit distance of texts (order MinHash).

A text's elements are its runs of three words, numbered by occurrence, so a
second "of the same" differs from the first.  A hash deals the elements into
bins and orders them inside each; the two least of a bin, put back into the
order of the text, are hashed together into that bin's mark.  Two texts agree on
a mark if they share these elements and their order, so moved passages lower the
likeness as well as replaced ones.

Everything is array expressions on one row: no text is shuffled or exploded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popflow.llm.arrays import let, running

WORDS = 3  # of an element
# Scripts written without blanks (Thai, Lao, Burmese, Khmer, Japanese, Chinese): each character is a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
# Longer runs of other characters are cut, so they can be alike in part.  Plain ASCII is named first, as most characters need no other test then.
WORD = rf"[!-~[^\x20\x09-\x0D{_UNSPACED}]]{{1,24}}|[{_UNSPACED}]"
BIN_BITS = 6  # a fingerprint has a mark for each of 64 bins
IN_ORDER = 2  # elements that make a mark
MARK_DIGITS = 4  # hexadecimal
NO_MARK = "-" * MARK_DIGITS

# Elements are 64-bit numbers: 40 bits of hash, then 24 of the position in the text.
POSITION_BITS = 24
_POSITION = (1 << POSITION_BITS) - 1


def _element(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position)


def _hash(element: Column) -> Column:
    return F.shiftright(element, POSITION_BITS)


def _position(element: Column) -> Column:
    return element.bitwiseAND(F.lit(_POSITION))


def _bin(element: Column) -> Column:
    return F.shiftrightunsigned(element, 64 - BIN_BITS)


def _run_starts(elements: Column) -> Column:
    """For each of some sorted elements, the index at which its run of equal hashes begins."""
    begins = F.transform(elements, lambda x, i: F.when(_hash(x) == _hash(F.get(elements, i - 1)), F.lit(0)).otherwise(i))
    return running(begins, F.greatest)


def _elements(words: Column) -> Column:
    """Hashes of runs of words, in order of hash, then position."""
    coarse = F.shiftright(F.size(words), POSITION_BITS) + 1
    # Before the first word stand nulls, which the hash passes over.
    run = lambda w, i: F.xxhash64(w, *(F.get(words, i - k) for k in range(1, WORDS)))
    return F.sort_array(F.transform(words, lambda w, i: _element(run(w, i), F.floor(i / coarse))))


def _numbered(elements: Column) -> Column:
    """The elements in order of a hash that also counts how often each came before."""
    again = lambda x, i: _hash(x).eqNullSafe(_hash(F.get(elements, i - 1)))
    number = lambda x, n: _element(F.xxhash64(_hash(x), n), _position(x))
    first = F.transform(F.filter(elements, lambda x, i: ~again(x, i)), lambda x: number(x, F.lit(0)))
    count = lambda repeats: let(_run_starts(repeats), lambda starts: F.transform(repeats, lambda x, i: number(x, i - F.get(starts, i) + 1)))
    return F.sort_array(F.concat(first, let(F.filter(elements, again), count)))


def _marks(least: Column) -> Column:
    """Marks by bin, from the one or two least elements of each bin."""

    def mark(x: Column, after: Column) -> Column:
        other = F.when(_bin(x) == _bin(after), after)
        in_order = F.when(_position(other) < _position(x), F.xxhash64(_hash(other), _hash(x))).otherwise(F.xxhash64(_hash(x), _hash(other)))
        return F.struct(_bin(x).alias("bin"), F.lpad(F.hex(in_order.bitwiseAND(F.lit(16**MARK_DIGITS - 1))), MARK_DIGITS, "0").alias("mark"))

    marks = F.transform(least, lambda x, i: F.when(_new_bin(least, x, i - 1), mark(x, F.get(least, i + 1))))
    return F.map_from_entries(F.filter(marks, lambda m: m.isNotNull()))


def _new_bin(elements: Column, x: Column, before: Column) -> Column:
    return ~_bin(x).eqNullSafe(_bin(F.get(elements, before)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 64 marks of four digits as one string.

    Equal texts have equal fingerprints.  A null text counts as empty, and texts
    without words have no marks.  In texts of more than 16 million words,
    positions are rounded.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    least = lambda ordered: F.filter(ordered, lambda x, i: _new_bin(ordered, x, i - IN_ORDER))
    bins = F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long"))
    written = lambda marks: F.array_join(F.transform(bins, lambda b: F.coalesce(F.try_element_at(marks, b), F.lit(NO_MARK))), "")
    return let(let(let(let(let(words, _elements), _numbered), least), _marks), written)


def likeness(a: Column, b: Column) -> Column:
    """Share of marks that two fingerprints have in common, 0 to 1; 1 for two without marks."""
    at = F.sequence(F.lit(1), F.lit(MARK_DIGITS << BIN_BITS), F.lit(MARK_DIGITS))
    one = lambda x, i: F.substring(x, i, F.lit(MARK_DIGITS))
    equal = F.size(F.filter(at, lambda i: (one(a, i) == one(b, i)) & (one(a, i) != NO_MARK)))
    either = F.size(F.filter(at, lambda i: (one(a, i) != NO_MARK) | (one(b, i) != NO_MARK)))
    return F.when(a == b, F.lit(1.0)).otherwise(equal / either)
