"""Comparison helpers for test results."""

from __future__ import annotations

import collections
import datetime as dt


def norm(v):
    """A comparable form of one value: bytes as hex, floats rounded, naive UTC times."""
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def diff(got: collections.Counter, exp: collections.Counter) -> str:
    return f"only got: {list((got - exp).items())[:3]}; only expected: {list((exp - got).items())[:3]}"
