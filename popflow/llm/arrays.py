"""Array expressions that Spark's functions lack: bound values and running results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each member of an array, all members up to it combined.

    ``combine`` must be associative and pass over a null as its second argument.
    The array is gone over as often as its size has binary digits, so long
    arrays cost little more than short ones.
    """
    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(values)))), lambda n: F.pow(F.lit(2), n).cast("int"))
    return F.aggregate(steps, values, lambda found, step: F.transform(found, lambda x, i: combine(x, F.get(found, i - step))))
