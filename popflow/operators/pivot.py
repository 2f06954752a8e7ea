"""Settlement pivot: long estimates to one row per settlement, ward, source and gender.

Plan shape.  Estimates are filtered (``gender <> 'MF'`` reaches the Parquet
scan), each value is rounded once, and the 16 filtered ``max`` aggregates and
the total are computed in one hash aggregate on the estimate's own keys.
Only then is the (much smaller) aggregate joined to the settlement master.
A settlement id repeated in the master with the same name multiplies the
total but not the bands, exactly as joining before aggregating would; the
master side is therefore reduced to ``(global_id, name, copies)`` first.
Partial aggregation runs map-side, so a hot settlement or ward never reaches
a single reducer as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import band_condition, round_to_int
from popflow.operators.revisions import latest_estimates_sql
from popflow.schemas import ADJUSTED_SOURCES, AGE_BANDS, BAND_COLUMNS, ESTIMATE_KEY, MEASURES, PIVOT_KEYS

ESTIMATE_GROUP = ["global_id", "ward_code", "source", "gender"]


def drop_combined_gender(estimates: DataFrame) -> DataFrame:
    """Drop combined-gender rows: ``gender <> 'MF'`` also drops null genders and keeps ``'mf'``."""
    return estimates.where(F.col("gender") != F.lit("MF"))


def filter_sources(estimates: DataFrame, labels: Iterable[str] = ADJUSTED_SOURCES) -> DataFrame:
    """Keep estimates whose source equals one of ``labels`` exactly (case and blanks count)."""
    return estimates.where(F.col("source").isin(list(labels)))


def band_aggregates(v: str = "v", age: str = "age_group_to") -> list:
    """The 16 filtered maxima and the unfiltered total of a rounded value column."""
    return [agg.alias(name) for name, agg in zip(MEASURES, measure_aggregates(v, age))]


def measure_aggregates(v: str, age: str = "age_group_to") -> list:
    """Unaliased band maxima and total of a rounded value column, in ``MEASURES`` order."""
    aggs = [F.max(F.when(band_condition(F.col(age), lo, hi), F.col(v))) for _, lo, hi in AGE_BANDS]
    aggs.append(F.sum(F.col(v)))
    return aggs


def settlement_names(areas: DataFrame) -> DataFrame:
    """The master reduced to ``(global_id, settlement_name, copies)``: one row per distinct id and name."""
    return (
        areas.where(F.col("global_id").isNotNull())
        .groupBy("global_id", F.col("name").alias("settlement_name"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def estimate_groups(estimates: DataFrame) -> DataFrame:
    """Band maxima and the total of each ``global_id, ward_code, source, gender``, before the master's names."""
    value_type = estimates.schema["value"].dataType
    rows = drop_combined_gender(estimates).select(
        "global_id",
        "ward_code",
        F.col("source").cast("string").alias("source"),
        "gender",
        "age_group_to",
        round_to_int("value", value_type).alias("v"),
    )
    return rows.groupBy(*ESTIMATE_GROUP).agg(*band_aggregates())


def name_groups(groups: DataFrame, areas: DataFrame) -> DataFrame:
    """Pivot rows of :func:`estimate_groups`: one for each name that the master gives the settlement."""
    return groups.join(settlement_names(areas), "global_id", "inner").select(
        *PIVOT_KEYS,
        *BAND_COLUMNS,
        (F.col("pop_total") * F.col("copies")).alias("pop_total"),
    )


def settlement_pop(estimates: DataFrame, areas: DataFrame) -> DataFrame:
    """Pivot estimates into 16 age-band columns and a total per settlement row.

    Group key: ``global_id``, the estimate's ``ward_code``, ``source``,
    ``gender`` and the master's ``name`` (as ``settlement_name``).  Bands are
    the maximum rounded value, the total sums every rounded value of the group
    whatever its age.  Estimates without a master row drop; a master row
    repeated with the same name doubles the total.
    """
    return name_groups(estimate_groups(estimates), areas)


def settlement_pop_change(
    estimates: DataFrame, areas: DataFrame, before: dt.datetime, after: dt.datetime | None = None
) -> DataFrame:
    """The settlement pivot as it stood at ``before`` and at ``after``, and the change of every measure.

    Each side is the pivot over the estimates current at that moment (the
    latest delivered row of each natural key among rows delivered by then);
    ``after=None`` means everything delivered.  Both sides come from one
    aggregation on the natural key, which keeps two latest rows per key
    (one conditional), and one pivot aggregation carrying both sets of
    bands, so no join between the two pivots is needed.

    One row per pivot key present at ``after``; ``in_before`` is false for
    groups with no delivery by ``before``.  For every measure ``m`` the row
    carries ``m_before``, ``m_after`` and ``m_change`` (after minus before,
    a missing side counting as zero, null when both sides are missing);
    ``changed`` says whether the group is new or any measure differs.
    """
    if after is not None and before > after:
        raise ValueError("before must not be later than after")
    value_type = estimates.schema["value"].dataType
    delivered = drop_combined_gender(estimates)
    if after is not None:
        delivered = delivered.where(F.col("loaded_at") <= F.lit(after))
    early = F.col("loaded_at") <= F.lit(before)
    per_key = delivered.groupBy(*ESTIMATE_KEY).agg(
        F.max(F.when(early, F.struct("loaded_at", "value"))).alias("b"),
        F.max(F.struct("loaded_at", "value")).alias("a"),
    )
    rows = per_key.select(
        "global_id",
        "ward_code",
        F.col("source").cast("string").alias("source"),
        "gender",
        "age_group_to",
        F.col("b").isNotNull().alias("delivered_before"),
        round_to_int(F.col("b.value"), value_type).alias("vb"),
        round_to_int(F.col("a.value"), value_type).alias("va"),
    )

    def measures(v: str, suffix: str) -> list:
        return [agg.alias(f"{name}_{suffix}") for name, agg in zip(MEASURES, measure_aggregates(v))]

    per_group = rows.groupBy(*ESTIMATE_GROUP).agg(
        F.max("delivered_before").alias("in_before"), *measures("vb", "before"), *measures("va", "after")
    )
    names = settlement_names(areas)
    joined = per_group.join(names, "global_id", "inner")
    out = [*PIVOT_KEYS, "in_before"]
    changed = ~F.col("in_before")
    for m in MEASURES:
        b, a = F.col(f"{m}_before"), F.col(f"{m}_after")
        if m == "pop_total":
            b, a = b * F.col("copies"), a * F.col("copies")
        change = F.when(b.isNull() & a.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
        )
        out += [b.alias(f"{m}_before"), a.alias(f"{m}_after"), change.alias(f"{m}_change")]
        changed = changed | ~b.eqNullSafe(a)
    return joined.select(*out, changed.alias("changed"))


def incomplete_age_profiles(pivot: DataFrame) -> DataFrame:
    """Pivot rows with at least one null band, with how many bands are missing."""
    missing = sum((F.col(b).isNull().cast("int") for b in BAND_COLUMNS), F.lit(0))
    return (
        pivot.select(*PIVOT_KEYS, missing.alias("missing_bands"), "pop_total")
        .where(F.col("missing_bands") > 0)
        .select(*PIVOT_KEYS, F.col("missing_bands").cast("int").alias("missing_bands"), "pop_total")
    )


def national_age_pyramid(pivot: DataFrame) -> DataFrame:
    """Whole-country sums of every measure by source and gender."""
    return pivot.groupBy("source", "gender").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _band_sql(value: str = "CAST(value AS INTEGER)") -> str:
    lines = []
    for name, lo, hi in AGE_BANDS:
        cond = f"age_group_to <= {hi}" if lo is None else f"age_group_to = {hi}"
        lines.append(f"MAX({value}) FILTER (WHERE {cond}) AS {name}")
    return ",\n       ".join(lines)


def settlement_pop_sql(estimates: str = "pop_estimates") -> str:
    """DuckDB text of the pivot over an estimates relation (join first, then aggregate)."""
    return f"""
SELECT e.global_id, e.ward_code, e.source, e.gender, s.name AS settlement_name,
       {_band_sql('CAST(e.value AS INTEGER)').replace('age_group_to', 'e.age_group_to')},
       CAST(SUM(CAST(e.value AS INTEGER)) AS BIGINT) AS pop_total
FROM {estimates} e JOIN settlement_areas s ON e.global_id = s.global_id
WHERE e.gender <> 'MF'
GROUP BY e.global_id, e.ward_code, e.source, e.gender, s.name
"""


# DuckDB: the settlement pivot straight from the definition.
SETTLEMENT_POP_SQL = settlement_pop_sql()

# DuckDB: the pivot over the two adjusted source labels only.
ADJUSTED_SETTLEMENT_POP_SQL = settlement_pop_sql(
    "(SELECT * FROM pop_estimates WHERE source IN ('WorldPop ORNL / Adjusted', 'CDC Adjusted'))"
)

# DuckDB: pivot rows with at least one null band.
INCOMPLETE_AGE_PROFILES_SQL = f"""
WITH p AS ({SETTLEMENT_POP_SQL}),
m AS (SELECT *, {' + '.join(f'CAST({b} IS NULL AS INTEGER)' for b in BAND_COLUMNS)} AS missing_bands FROM p)
SELECT global_id, ward_code, source, gender, settlement_name, missing_bands, pop_total
FROM m WHERE missing_bands > 0
"""

# DuckDB: country totals by source and gender.
NATIONAL_AGE_PYRAMID_SQL = f"""
WITH p AS ({SETTLEMENT_POP_SQL})
SELECT source, gender, {', '.join(f'CAST(SUM({m}) AS BIGINT) AS {m}' for m in MEASURES)}
FROM p GROUP BY source, gender
"""

# DuckDB: the pivot over current estimates only.
SETTLEMENT_POP_LATEST_SQL = settlement_pop_sql(f"({latest_estimates_sql('pop_estimates')})")

# DuckDB: the current pivot as of 2026-05-15 00:00 UTC.
_DELIVERED_BY_MOMENT = "(SELECT * FROM pop_estimates WHERE loaded_at <= TIMESTAMPTZ '2026-05-15 00:00:00+00')"
SETTLEMENT_POP_AS_OF_SQL = settlement_pop_sql(f"({latest_estimates_sql(_DELIVERED_BY_MOMENT)})")


def settlement_pop_change_sql(before: str) -> str:
    """DuckDB text of the change from the pivot as of ``before`` (a SQL timestamp) to the current pivot.

    Stated as two separate pivots joined on their keys (nulls matching).
    """
    delivered = f"(SELECT * FROM pop_estimates WHERE loaded_at <= {before})"
    earlier = settlement_pop_sql(f"({latest_estimates_sql(delivered)})")
    on = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in PIVOT_KEYS)
    cols = []
    for m in MEASURES:
        cols += [
            f"b.{m} AS {m}_before",
            f"a.{m} AS {m}_after",
            f"CASE WHEN b.{m} IS NULL AND a.{m} IS NULL THEN NULL ELSE coalesce(a.{m}, 0) - coalesce(b.{m}, 0) END AS {m}_change",
        ]
    changed = " OR ".join(["b.global_id IS NULL"] + [f"b.{m} IS DISTINCT FROM a.{m}" for m in MEASURES])
    return f"""
WITH b AS ({earlier}), a AS ({SETTLEMENT_POP_LATEST_SQL})
SELECT {', '.join(f'coalesce(a.{k}, b.{k}) AS {k}' for k in PIVOT_KEYS)},
       b.global_id IS NOT NULL AS in_before,
       {', '.join(cols)},
       {changed} AS changed
FROM b FULL JOIN a ON {on}
"""


# DuckDB: the current pivot against the pivot as of 2026-05-15 00:00 UTC.
SETTLEMENT_POP_CHANGE_SQL = settlement_pop_change_sql("TIMESTAMPTZ '2026-05-15 00:00:00+00'")
