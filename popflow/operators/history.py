"""From when to when each delivered value was in force, and the values in force at past moments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popflow.operators.planning import at_once
from popflow.schemas import ESTIMATE_KEY


def estimate_periods(estimates: DataFrame) -> DataFrame:
    """A row for each stretch of time in which an estimate kept its value.

    Rows are cleaned, rejected and keyed as for the standard estimates.
    ``valid_from`` is the delivery that brought the value, ``valid_to`` that of
    the next other value (null while it is in force), ``deliveries`` the rows
    delivered in between.  Delivering a value again starts no new period.
    """
    in_order = Window.partitionBy(*ESTIMATE_KEY).orderBy("loaded_at")
    before = F.lag("value").over(in_order)
    starts = at_once(estimates).withColumn("starts", (before.isNull() | (before != F.col("value"))).cast("int"))
    numbered = starts.withColumn("period", F.sum("starts").over(in_order))
    periods = numbered.groupBy(*ESTIMATE_KEY, "period").agg(F.min("loaded_at").alias("valid_from"), F.first("value").alias("value"), F.sum("n").alias("deliveries"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*ESTIMATE_KEY).orderBy("period"))
    return periods.select(*ESTIMATE_KEY, "valid_from", valid_to.alias("valid_to"), "value", "deliveries")


def values_at(periods: DataFrame, moments: Iterable[dt.datetime]) -> DataFrame:
    """The values in force at each of a list of moments: the estimates' key, ``moment`` and ``value``.

    All moments are looked up in one pass over the periods.
    """
    wanted = F.array(*[F.lit(m) for m in sorted(set(moments))]).cast("array<timestamp>")
    in_force = F.filter(wanted, lambda m: (m >= F.col("valid_from")) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))))
    return periods.select(*ESTIMATE_KEY, F.explode(in_force).alias("moment"), "value")


# DuckDB: the periods, by comparing each moment's value with the one before.
ESTIMATE_PERIODS_SQL = """
WITH t AS (
  SELECT global_id, ward_code, age_group_to, value, loaded_at,
         CASE lower({source}) WHEN 'worldpop / ornl adjusted' THEN 'WorldPop ORNL / Adjusted' WHEN 'worldpop ornl / adjusted' THEN 'WorldPop ORNL / Adjusted'
              WHEN 'cdc adjusted' THEN 'CDC Adjusted' WHEN 'unadjusted' THEN 'Unadjusted' ELSE {source} END AS source,
         upper({gender}) AS gender
  FROM pop_estimates
),
m AS (
  SELECT global_id, ward_code, source, gender, age_group_to, loaded_at, max(value) AS value, count(*) AS n
  FROM t WHERE gender IN ('M', 'F', 'MF') AND value >= 0 AND isfinite(value) GROUP BY ALL
),
c AS (SELECT *, lag(value) OVER k IS DISTINCT FROM value AS starts FROM m WINDOW k AS (PARTITION BY global_id, ward_code, source, gender, age_group_to ORDER BY loaded_at)),
p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY global_id, ward_code, source, gender, age_group_to ORDER BY loaded_at) AS period FROM c),
g AS (SELECT global_id, ward_code, source, gender, age_group_to, period, min(loaded_at) AS valid_from, min(value) AS value, sum(n)::BIGINT AS deliveries FROM p GROUP BY ALL)
SELECT global_id, ward_code, source, gender, age_group_to, valid_from,
       lead(valid_from) OVER (PARTITION BY global_id, ward_code, source, gender, age_group_to ORDER BY period) AS valid_to, value, deliveries
FROM g
""".format(**{c: f"trim({c}, chr(32) || chr(9) || chr(13) || chr(10))" for c in ("source", "gender")})
