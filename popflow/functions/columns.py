"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so that they stay in the
JVM and inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.schemas import AGE_BANDS, LEVEL_SUFFIXES

MICROS_PER_DAY = 86_400_000_000


def round_to_int(c: Column | str, data_type: T.DataType = T.DoubleType()) -> Column:
    """Cast an estimate value to an integer the way a SQL ``::INTEGER`` cast does.

    A plain Spark cast truncates (2.7 -> 2), so the rounding is chosen by type:
    binary floating point rounds half to even (2.5 -> 2, 7.5 -> 8), exact
    decimals round half away from zero (2.5 -> 3), integers pass through and
    text must already hold an integer.  With ANSI mode on, NaN, infinities,
    overflow and non-integral text raise instead of producing a wrong number.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.bround(c, 0).cast("int")
    if isinstance(data_type, T.DecimalType):
        return F.round(c, 0).cast("int")
    return c.cast("int")


def band_condition(age: Column, low: int | None, high: int) -> Column:
    """True when ``age`` falls in the band ``[low, high]``; ``low=None`` means open below."""
    if low is None:
        return age <= F.lit(high)
    if low == high:
        return age == F.lit(high)
    return age.between(low, high)


def age_band(age: Column | str) -> Column:
    """Name of the pivot column an ``age_group_to`` value feeds, or null for none."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for name, low, high in AGE_BANDS:
        cond = band_condition(age, low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_banded(age: Column | str) -> Column:
    """True when the age group belongs to one of the 16 bands (null age gives false)."""
    return F.coalesce(age_band(age).isNotNull(), F.lit(False))


def zone_slug(name: Column | str) -> Column:
    """Table-name prefix of a zone: its name lower-cased with blanks removed."""
    name = F.col(name) if isinstance(name, str) else name
    return F.lower(F.replace(name, F.lit(" "), F.lit("")))


def zone_table_name(slug: Column, level: str) -> Column:
    """Name of a per-zone table, e.g. ``northeast_pop_wards``."""
    return F.concat(slug, F.lit(LEVEL_SUFFIXES[level]))


def slug_of(name: str) -> str:
    """Python-side twin of :func:`zone_slug` for naming output folders."""
    return name.replace(" ", "").lower()


def ward_in_array(ward: Column | str, wards: Column | str) -> Column:
    """Containment of one ward code in a ward list; a null ward is in no list."""
    ward = F.col(ward) if isinstance(ward, str) else ward
    wards = F.col(wards) if isinstance(wards, str) else wards
    return F.coalesce(F.array_contains(wards, ward), F.lit(False))


def merged_band(*cols: Column | str) -> Column:
    """Sum of bands where a null part counts as 0, null only when every part is null."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    total = None
    for c in cs:
        total = F.coalesce(c, F.lit(0)) if total is None else total + F.coalesce(c, F.lit(0))
    all_null = None
    for c in cs:
        all_null = c.isNull() if all_null is None else all_null & c.isNull()
    return F.when(all_null, F.lit(None)).otherwise(total)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Monday-based calendar week of a timestamp in UTC, as a week number since 1970."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    # 1970-01-01 was a Thursday; shifting by 3 days makes weeks start on Monday.
    return F.floor((days + F.lit(3)) / F.lit(7)).cast("long")

