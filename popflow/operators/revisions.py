"""Delivery history of the estimates: revisions, redeliveries and point-in-time views.

Estimates are delivered repeatedly: a revision brings a new value for the same
natural key ``(global_id, ward_code, source, gender, age_group_to)`` with a
later ``loaded_at``; a redelivery repeats a row unchanged.  The *current*
estimate of a key is the row with the greatest ``loaded_at``; among rows
delivered at the same moment the greatest value wins, nulls last.

All of these are single aggregations keyed on the natural key, so they
partition on it and aggregate map-side first; no key's history is ever
collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import round_to_int
from popflow.schemas import ESTIMATE_KEY


ROWS_PER_PART = 250_000  # a task that groups so many rows needs a few hundred MB
LARGE = 16  # parts from which on their number is set


def by_settlement(estimates: DataFrame, rows: int | None = None) -> DataFrame:
    """Estimates dealt out by settlement, in more parts the more there are.

    Spark joins parts by their compressed size; estimates compress so well that
    grouping such a part takes gigabytes.  ``rows`` is their number, or a bound
    that is cheaper to count.
    """
    parts = (estimates.count() if rows is None else rows) // ROWS_PER_PART
    return estimates.repartition(parts, "global_id") if parts >= LARGE else estimates.repartition("global_id")


def latest_estimates(estimates: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per natural key: the latest delivered value.

    Of rows delivered at the same moment the greatest value counts (null only
    if all are null).  Rows are dealt out by settlement once (see
    :func:`by_settlement`, also for ``rows``); both steps, and a pivot of the
    result, keep to that partitioning.
    """
    at_once = by_settlement(estimates, rows).groupBy(*ESTIMATE_KEY, "loaded_at").agg(F.max("value").alias("value"))
    latest = at_once.groupBy(*ESTIMATE_KEY).agg(F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at"))
    return latest.select(*ESTIMATE_KEY, "value", "loaded_at")


def delivered_by(estimates: DataFrame, moment: dt.datetime) -> DataFrame:
    """Estimates delivered at or before ``moment`` (a time-zone aware datetime)."""
    return estimates.where(F.col("loaded_at") <= F.lit(moment))


def duplicate_estimates(estimates: DataFrame) -> DataFrame:
    """Natural keys delivered more than once, with copy count and value disagreement."""
    return (
        estimates.groupBy(*ESTIMATE_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") > 1)
    )


def revision_impact_by_ward(estimates: DataFrame) -> DataFrame:
    """Per estimate ward and source: population first delivered versus current.

    Both totals cover every key of the ward and source: ``first`` is the rounded
    value of a key's earliest row and ``current`` that of its latest row (ties at
    one moment: the greatest value).  ``revised_keys`` counts the keys with two
    or more rows; wards and sources without any are left out.  Keys whose gender
    is null or ``'MF'`` do not count, as in the pivot.
    """
    value_type = estimates.schema["value"].dataType
    keyed = by_settlement(estimates.where(F.col("gender") != F.lit("MF")), estimates.count())
    at_once = keyed.groupBy(*ESTIMATE_KEY, "loaded_at").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
    per_key = at_once.groupBy(*ESTIMATE_KEY).agg(
        F.sum("n").alias("n"), F.min_by("value", "loaded_at").alias("first"), F.max_by("value", "loaded_at").alias("last")
    )
    return (
        per_key.groupBy("ward_code", "source")
        .agg(
            F.count_if(F.col("n") >= 2).alias("revised_keys"),
            F.sum(round_to_int("first", value_type)).alias("first_total"),
            F.sum(round_to_int("last", value_type)).alias("current_total"),
        )
        .where(F.col("revised_keys") > 0)
        .withColumn("change", F.coalesce("current_total", F.lit(0)) - F.coalesce("first_total", F.lit(0)))
    )


def mf_consistency(latest: DataFrame, share: float = 0.05) -> DataFrame:
    """Combined-gender estimates that disagree with male plus female by more than ``share``."""
    value_type = latest.schema["value"].dataType
    v = round_to_int("value", value_type)
    g = F.col("gender")
    sums = latest.groupBy("global_id", "ward_code", "source", "age_group_to").agg(
        F.sum(F.when(g == "M", v)).alias("m"),
        F.sum(F.when(g == "F", v)).alias("f"),
        F.sum(F.when(g == "MF", v)).alias("mf"),
    )
    diff = F.col("mf") - F.coalesce(F.col("m"), F.lit(0)) - F.coalesce(F.col("f"), F.lit(0))
    return (
        sums.where(F.col("mf").isNotNull() & (F.col("m").isNotNull() | F.col("f").isNotNull()))
        .withColumn("diff", diff)
        .where(F.abs(F.col("diff")) > F.lit(share) * F.abs(F.col("mf")))
        .select("global_id", "ward_code", "source", "age_group_to", "m", "f", "mf", "diff")
    )


KEY_SQL = "global_id, ward_code, source, gender, age_group_to"

def latest_estimates_sql(relation: str) -> str:
    """DuckDB text of the latest row per natural key of an estimates relation."""
    return f"""
SELECT {KEY_SQL}, max(value) AS value, max(loaded_at) AS loaded_at
FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY {KEY_SQL}) AS last_at FROM {relation}
) WHERE loaded_at = last_at
GROUP BY {KEY_SQL}
"""


# DuckDB: latest row per natural key (nulls in the key match each other).
LATEST_ESTIMATES_SQL = latest_estimates_sql("pop_estimates")

# DuckDB: keys delivered more than once.
DUPLICATE_ESTIMATES_SQL = f"""
SELECT {KEY_SQL}, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM pop_estimates GROUP BY {KEY_SQL} HAVING count(*) > 1
"""

# DuckDB: first versus current delivery per ward and source.
REVISION_IMPACT_BY_WARD_SQL = f"""
WITH k AS (SELECT * FROM pop_estimates WHERE gender <> 'MF'),
ranked AS (
  SELECT *, count(*) OVER w AS n,
         row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY loaded_at ASC, value DESC NULLS LAST) AS rf,
         row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rl
  FROM k WINDOW w AS (PARTITION BY {KEY_SQL})
),
per_key AS (
  SELECT ward_code, source, max(n) AS n,
         max(CASE WHEN rf = 1 THEN CAST(value AS INTEGER) END) AS first_v,
         max(CASE WHEN rl = 1 THEN CAST(value AS INTEGER) END) AS current_v
  FROM ranked GROUP BY {KEY_SQL}
)
SELECT ward_code, source, count(*) FILTER (n >= 2) AS revised_keys,
       CAST(sum(first_v) AS BIGINT) AS first_total, CAST(sum(current_v) AS BIGINT) AS current_total,
       CAST(coalesce(sum(current_v), 0) - coalesce(sum(first_v), 0) AS BIGINT) AS change
FROM per_key GROUP BY ward_code, source HAVING count(*) FILTER (n >= 2) > 0
"""

# DuckDB: combined-gender estimates far from male plus female.
MF_CONSISTENCY_SQL = f"""
WITH latest AS ({LATEST_ESTIMATES_SQL}),
s AS (
  SELECT global_id, ward_code, source, age_group_to,
         CAST(sum(CASE WHEN gender = 'M' THEN CAST(value AS INTEGER) END) AS BIGINT) AS m,
         CAST(sum(CASE WHEN gender = 'F' THEN CAST(value AS INTEGER) END) AS BIGINT) AS f,
         CAST(sum(CASE WHEN gender = 'MF' THEN CAST(value AS INTEGER) END) AS BIGINT) AS mf
  FROM latest GROUP BY global_id, ward_code, source, age_group_to
)
SELECT *, mf - coalesce(m, 0) - coalesce(f, 0) AS diff FROM s
WHERE mf IS NOT NULL AND (m IS NOT NULL OR f IS NOT NULL)
  AND abs(mf - coalesce(m, 0) - coalesce(f, 0)) > 0.05 * abs(mf)
"""
