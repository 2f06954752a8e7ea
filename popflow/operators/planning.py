"""Clean estimates, and the population of every unit that counts each settlement once.

The zone levels follow the register's joins, repeats and all.  Campaign planning
needs denominators instead: one estimate source at a time, revisions replaced,
and no settlement doubled because a register row is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import round_to_int
from popflow.operators.pivot import ESTIMATE_GROUP, band_aggregates
from popflow.operators.revisions import by_settlement
from popflow.operators.zones import EFFECTIVE_LOOKUPS_CTE
from popflow.schemas import ADJUSTED_SOURCES, AGE_BANDS, ESTIMATE_KEY, MEASURES

# Spellings of a source, in lower case, and the one that stands for them.
SOURCE_SPELLINGS = {
    "worldpop / ornl adjusted": "WorldPop ORNL / Adjusted",
    "worldpop ornl / adjusted": "WorldPop ORNL / Adjusted",
    "cdc adjusted": "CDC Adjusted",
    "unadjusted": "Unadjusted",
}
_BLANKS = " \t\r\n"


def standard_source() -> Column:
    """The column ``source`` under its one spelling."""
    trimmed = F.btrim("source", F.lit(_BLANKS))
    spellings = F.create_map(*[F.lit(x) for pair in SOURCE_SPELLINGS.items() for x in pair])
    return F.coalesce(F.try_element_at(spellings, F.lower(trimmed)), trimmed)


def _standard_gender() -> Column:
    return F.upper(F.btrim("gender", F.lit(_BLANKS)))


def _reason() -> Column:
    """Why a row can't be used, or null."""
    gender, value = F.coalesce(_standard_gender().isin("M", "F", "MF"), F.lit(False)), F.col("value").cast("double")
    usable = F.coalesce((value >= 0) & (value < float("inf")), F.lit(False))
    return F.when(~gender, F.lit("bad_gender")).when(~usable, F.lit("bad_value"))


def rejected_estimates(estimates: DataFrame) -> DataFrame:
    """Rows without a usable gender or value, as they came, with the ``reason``."""
    return estimates.withColumn("reason", _reason()).where("reason IS NOT NULL")


def at_once(estimates: DataFrame) -> DataFrame:
    """Usable rows under standard spellings: a row for each natural key and moment of delivery.

    ``value`` is the greatest delivered at that moment, ``n`` the number of rows.
    """
    usable = estimates.where(_reason().isNull()).withColumns({"source": standard_source(), "gender": _standard_gender()})
    return by_settlement(usable, estimates.count()).groupBy(*ESTIMATE_KEY, "loaded_at").agg(F.max("value").alias("value"), F.count(F.lit(1)).alias("n"))


def standard_estimates(estimates: DataFrame) -> DataFrame:
    """The other rows under one spelling per source and gender, the latest of each natural key.

    ``deliveries`` counts the rows that a result row stands for.  Of rows
    delivered at the same moment the greatest value counts.
    """
    latest = at_once(estimates).groupBy(*ESTIMATE_KEY).agg(
        F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at"), F.sum("n").alias("deliveries")
    )
    return latest.select(*ESTIMATE_KEY, "value", "loaded_at", "deliveries")


def unit_wards(wards: DataFrame, lgas: DataFrame, states: DataFrame, bridge: DataFrame) -> DataFrame:
    """``level, code, ward_code``: the wards of every ward, LGA, state and zone, each once."""
    lga = wards.select(F.col("code").alias("ward_code"), F.col("lga_code").alias("code")).join(lgas.select("code", "state_code"), "code")
    state = lga.select("ward_code", F.col("state_code").alias("code")).join(states.select("code"), "code")
    levels = {
        "ward": wards.select("code", F.col("code").alias("ward_code")),
        "lga": lga.select("code", "ward_code"),
        "state": state.select("code", "ward_code"),
        "zone": bridge.select(F.col("zone_code").alias("code"), "ward_code"),
    }
    rows = None
    for level, codes in levels.items():
        own = codes.distinct().select(F.lit(level).alias("level"), "code", "ward_code")
        rows = own if rows is None else rows.union(own)
    return rows


def planning_population(standard: DataFrame, areas: DataFrame, units: DataFrame, labels: Iterable[str] = ADJUSTED_SOURCES) -> DataFrame:
    """Population of every unit by source, gender and age band, and its number of settlements.

    ``standard`` comes from :func:`standard_estimates`, ``units`` from
    :func:`unit_wards`.  Only settlements of the master count, each once.
    """
    chosen = standard.where(F.col("source").isin(list(labels)) & F.col("gender").isin("M", "F")).join(areas.select("global_id"), "global_id", "left_semi")
    rounded = chosen.withColumn("v", round_to_int("value", standard.schema["value"].dataType))
    settlements = rounded.groupBy(*ESTIMATE_GROUP).agg(*band_aggregates())
    reached = settlements.join(units, "ward_code")
    sums = [F.sum(m).alias(m) for m in MEASURES]
    return reached.groupBy("level", "code", "source", "gender").agg(F.count_distinct("global_id").alias("settlements"), *sums)


def under_five_by_ward(population: DataFrame) -> DataFrame:
    """Children under five of each ward and source, both genders, and their share of its people.

    The share is null where the ward has no people.
    """
    sums = population.where("level = 'ward'").groupBy(F.col("code").alias("ward_code"), "source").agg(F.sum("pop1_4").alias("under_five"), F.sum("pop_total").alias("population"))
    return sums.withColumn("under_five_share", F.when(F.col("population") != 0, F.col("under_five") / F.col("population")))


_TRIM = "trim({}, chr(32) || chr(9) || chr(13) || chr(10))"
_CASES = " ".join(f"WHEN '{spelling}' THEN '{name}'" for spelling, name in SOURCE_SPELLINGS.items())

# DuckDB: the latest usable delivery of each key under standard spellings.
STANDARD_ESTIMATES_SQL = f"""
WITH t AS (
  SELECT global_id, ward_code, upper({_TRIM.format("gender")}) AS gender, age_group_to, value, loaded_at,
         CASE lower({_TRIM.format("source")}) {_CASES} ELSE {_TRIM.format("source")} END AS source
  FROM pop_estimates
),
u AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY global_id, ward_code, source, gender, age_group_to) AS last_at
  FROM t WHERE gender IN ('M', 'F', 'MF') AND value >= 0 AND isfinite(value)
)
SELECT global_id, ward_code, source, gender, age_group_to, max(value) FILTER (loaded_at = last_at) AS value,
       max(loaded_at) AS loaded_at, count(*) AS deliveries
FROM u GROUP BY global_id, ward_code, source, gender, age_group_to
"""

_BAND_MAXIMA = ", ".join(f"max(v) FILTER (age_group_to {'<= ' + str(hi) if i == 0 else f'BETWEEN {lo} AND {hi}'}) AS {name}" for i, (name, lo, hi) in enumerate(AGE_BANDS))

# DuckDB: population of every ward, LGA, state and zone, each settlement once.
PLANNING_POPULATION_SQL = f"""
WITH {EFFECTIVE_LOOKUPS_CTE},
standard AS ({STANDARD_ESTIMATES_SQL}),
p AS (
  SELECT global_id, ward_code, source, gender, {_BAND_MAXIMA}, sum(v) AS pop_total
  FROM (SELECT *, CAST(value AS INTEGER) AS v FROM standard
        WHERE source IN ({", ".join(f"'{s}'" for s in ADJUSTED_SOURCES)}) AND gender IN ('M', 'F')
          AND global_id IN (SELECT global_id FROM settlement_areas))
  GROUP BY global_id, ward_code, source, gender
),
units AS (
  SELECT 'ward' AS level, code, code AS ward_code FROM wards
  UNION SELECT 'lga', l.code, w.code FROM wards w JOIN local_government_areas l ON w.lga_code = l.code
  UNION SELECT 'state', s.code, w.code FROM wards w JOIN local_government_areas l ON w.lga_code = l.code JOIN states s ON l.state_code = s.code
  UNION SELECT 'zone', zone_code, ward_code FROM bridge
)
SELECT level, code, source, gender, count(DISTINCT global_id) AS settlements, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)}
FROM p JOIN units USING (ward_code) GROUP BY level, code, source, gender
"""

# DuckDB: children under five of each ward and source.
UNDER_FIVE_BY_WARD_SQL = f"""
SELECT ward_code, source, under_five, population, CASE WHEN population <> 0 THEN under_five::DOUBLE / population END AS under_five_share
FROM (SELECT code AS ward_code, source, CAST(sum(pop1_4) AS BIGINT) AS under_five, CAST(sum(pop_total) AS BIGINT) AS population
      FROM ({PLANNING_POPULATION_SQL}) WHERE level = 'ward' GROUP BY code, source)
"""
