"""Zones: lookup seeds, the zone-ward bridge and zone filtering of the pivot.

A ward lies in a zone when some boundary row names the ward with a state
that the zone holds.  Instead of looping over zones and testing each pivot
row against a per-zone ward array, the job builds the distinct
``(zone_code, ward_code)`` bridge once and joins it: the zone becomes a
column, every level is computed for all zones in one plan, and the per-zone
tables are partitions of it.

The effective ``zone_states`` holds at most 37 rows (it is either the seed
or a stored table of exactly 37 rows), so broadcasting it is safe at any
scale.  The bridge itself grows with the ward register and is left to the
optimizer's size-checked broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.functions.columns import merged_band
from popflow.operators.pivot import SETTLEMENT_POP_SQL
from popflow.schemas import (
    BAND_COLUMNS,
    PIVOT_KEYS,
    MEASURES,
    ZONE_COUNT,
    ZONE_SEED,
    ZONE_STATE_COUNT,
    ZONE_STATE_SEED,
    ZONE_STATES,
    ZONES,
)


def seed_zones(spark: SparkSession) -> DataFrame:
    """The six standard zones as ``(code, name)``."""
    return spark.createDataFrame(ZONE_SEED, ZONES)


def seed_zone_states(spark: SparkSession) -> DataFrame:
    """The 37 standard ``(zone_code, state_code)`` pairs."""
    pairs = [(z, s) for z, states in ZONE_STATE_SEED for s in states]
    return spark.createDataFrame(pairs, ZONE_STATES)


def effective_zone_seeds(spark: SparkSession, zones: DataFrame, zone_states: DataFrame) -> tuple[DataFrame, DataFrame, bool, bool]:
    """Check the stored lookups by row count and reseed them where the count is wrong.

    Returns ``(zones, zone_states, zones_reseeded, zone_states_reseeded)``.
    ``zones`` is replaced by the seed when it does not hold exactly 6 rows,
    and then ``zone_states`` is reloaded too (its rows depended on the old
    zones).  Otherwise ``zone_states`` is replaced only when it does not hold
    exactly 37 rows.  Contents are never inspected: a wrong table of the right
    size is kept, as the job has always done.
    """
    zones_ok = zones.count() == ZONE_COUNT
    if not zones_ok:
        return seed_zones(spark), seed_zone_states(spark), True, True
    pairs_ok = zone_states.count() == ZONE_STATE_COUNT
    if pairs_ok:
        return zones, zone_states, False, False
    return zones, seed_zone_states(spark), False, True


def zone_seed_report(zones: DataFrame, zone_states: DataFrame) -> DataFrame:
    """Each effective zone-state pair with the effective name of its zone (null if none)."""
    names = zones.select(F.col("code").alias("zone_code"), F.col("name").alias("zone_name"))
    return zone_states.join(F.broadcast(names), "zone_code", "left").select("zone_code", "state_code", "zone_name")


def zone_ward_bridge(boundaries: DataFrame, zone_states: DataFrame) -> DataFrame:
    """Distinct ``(zone_code, ward_code)`` pairs; null codes never appear.

    A boundary row repeated, or a ward listed under two states of one zone,
    still gives one pair, so joining the bridge never multiplies rows within a
    zone.  A ward under states of two zones gives two pairs and is counted in
    both zones.
    """
    pairs = zone_states.where(F.col("zone_code").isNotNull() & F.col("state_code").isNotNull())
    return (
        boundaries.where(F.col("code").isNotNull() & F.col("state_code").isNotNull())
        .join(F.broadcast(pairs), "state_code", "inner")
        .select("zone_code", F.col("code").alias("ward_code"))
        .distinct()
    )


def zone_ward_list(spark: SparkSession, boundaries: DataFrame, zone_states: DataFrame, zone_codes: Iterable[str] | None = None) -> DataFrame:
    """Each zone's ward codes as a sorted array, one entry per boundary row.

    Repeated boundary rows repeat in the list; null codes are left out; a zone
    with no ward, or an unknown zone code, gets an empty list.  This is the
    reporting form of zone membership; the jobs themselves join the bridge.
    """
    codes = list(zone_codes) if zone_codes is not None else [c for c, _ in ZONE_SEED]
    wanted = spark.createDataFrame([(c,) for c in codes], "zone_code string")
    members = (
        boundaries.where(F.col("code").isNotNull())
        .join(F.broadcast(zone_states.select("zone_code", "state_code")), "state_code", "inner")
        .select("zone_code", F.col("code").alias("ward_code"))
    )
    lists = members.groupBy("zone_code").agg(F.sort_array(F.collect_list("ward_code")).alias("ward_codes"))
    return wanted.join(lists, "zone_code", "left").select(
        "zone_code", F.coalesce(F.col("ward_codes"), F.array().cast("array<string>")).alias("ward_codes")
    )


def zone_settlement_pop(pivot: DataFrame, bridge: DataFrame, areas: DataFrame) -> DataFrame:
    """Pivot rows of every zone, with the master's category and outline.

    One output row per pivot row, per zone holding its (estimate) ward code,
    per master row with the same ``global_id``.  Identical rows are kept.
    """
    master = areas.where(F.col("global_id").isNotNull()).select("global_id", "category", "geom")
    return (
        pivot.join(bridge, "ward_code", "inner")
        .join(master, "global_id", "inner")
        .select("zone_code", *PIVOT_KEYS, *MEASURES, "category", "geom")
    )


def zone_settlement_pop_fn(pivot: DataFrame, bridge: DataFrame, areas: DataFrame, zone_code: str) -> DataFrame:
    """One zone's settlements with 15 bands (70 and over merged) and the master's ward.

    Rows are filtered on the estimate's ward code but carry the master row's
    ward code, name and outline.  An unknown zone code gives no rows.
    """
    wards = bridge.where(F.col("zone_code") == F.lit(zone_code)).select("ward_code")
    master = areas.where(F.col("global_id").isNotNull()).select(
        "global_id",
        F.col("name").alias("master_name"),
        F.col("ward_code").alias("master_ward_code"),
        "geom",
    )
    in_zone = pivot.join(wards, "ward_code", "left_semi")
    return in_zone.join(master, "global_id", "inner").select(
        "global_id",
        F.col("master_name").alias("settlement_name"),
        F.col("master_ward_code").alias("ward_code"),
        "gender",
        *BAND_COLUMNS[:14],
        merged_band("pop70_74", "pop75_100").cast("int").alias("pop70_100"),
        F.col("pop_total").cast("int").alias("pop_total"),
        "geom",
    )


def multi_zone_wards(bridge: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Wards placed in two or more zones, with their zones and boundary states."""
    multi = (
        bridge.groupBy("ward_code")
        .agg(F.sort_array(F.collect_set("zone_code")).alias("zone_codes"))
        .where(F.size("zone_codes") >= 2)
    )
    states = (
        boundaries.where(F.col("state_code").isNotNull())
        .groupBy(F.col("code").alias("ward_code"))
        .agg(F.sort_array(F.collect_set("state_code")).alias("state_codes"))
    )
    return multi.join(states, "ward_code", "left").select(
        "ward_code", "zone_codes", F.coalesce(F.col("state_codes"), F.array().cast("array<string>")).alias("state_codes")
    )


def _values(rows: list[tuple[str, ...]]) -> str:
    return ", ".join("(" + ", ".join(f"'{v}'" for v in r) + ")" for r in rows)


# DuckDB: the lookups after the row-count check, as CTEs ``ez`` (zones) and
# ``ezs`` (zone_states); prepend to any query that needs zone membership.
EFFECTIVE_LOOKUPS_CTE = f"""
seed_z(code, name) AS (VALUES {_values(ZONE_SEED)}),
seed_zs(zone_code, state_code) AS (VALUES {_values([(z, s) for z, states in ZONE_STATE_SEED for s in states])}),
zc AS (SELECT count(*) AS n FROM zones),
zsc AS (SELECT count(*) AS n FROM zone_states),
ez AS (SELECT code, name FROM zones WHERE (SELECT n FROM zc) = {ZONE_COUNT}
       UNION ALL SELECT code, name FROM seed_z WHERE (SELECT n FROM zc) <> {ZONE_COUNT}),
ezs AS (SELECT zone_code, state_code FROM zone_states
        WHERE (SELECT n FROM zc) = {ZONE_COUNT} AND (SELECT n FROM zsc) = {ZONE_STATE_COUNT}
        UNION ALL SELECT zone_code, state_code FROM seed_zs
        WHERE NOT ((SELECT n FROM zc) = {ZONE_COUNT} AND (SELECT n FROM zsc) = {ZONE_STATE_COUNT})),
bridge AS (SELECT DISTINCT ezs.zone_code, b.code AS ward_code
           FROM boundaries b JOIN ezs ON b.state_code = ezs.state_code
           WHERE b.code IS NOT NULL AND ezs.zone_code IS NOT NULL)"""

# DuckDB: effective zone-state pairs with their zone names.
EFFECTIVE_ZONE_SEEDS_SQL = f"""
WITH {EFFECTIVE_LOOKUPS_CTE}
SELECT ezs.zone_code, ezs.state_code, ez.name AS zone_name
FROM ezs LEFT JOIN ez ON ezs.zone_code = ez.code
"""

# DuckDB: distinct zone-ward pairs.
ZONE_WARD_BRIDGE_SQL = f"""
WITH {EFFECTIVE_LOOKUPS_CTE}
SELECT zone_code, ward_code FROM bridge
"""

# DuckDB: the ward list of each seed zone, repeats kept.
ZONE_WARD_LIST_SQL = f"""
WITH {EFFECTIVE_LOOKUPS_CTE},
codes(zone_code) AS (VALUES ('NE'), ('NW'), ('NC'), ('SE'), ('SW'), ('SS')),
m AS (SELECT ezs.zone_code, b.code FROM boundaries b JOIN ezs ON b.state_code = ezs.state_code
      WHERE b.code IS NOT NULL)
SELECT c.zone_code,
       COALESCE((SELECT list_sort(list(m.code)) FROM m WHERE m.zone_code = c.zone_code), []::VARCHAR[]) AS ward_codes
FROM codes c
"""

# DuckDB: wards in two or more zones.
MULTI_ZONE_WARDS_SQL = f"""
WITH {EFFECTIVE_LOOKUPS_CTE},
multi AS (SELECT ward_code, list_sort(list(zone_code)) AS zone_codes FROM bridge GROUP BY ward_code HAVING count(*) >= 2)
SELECT m.ward_code, m.zone_codes,
       COALESCE((SELECT list_sort(list(DISTINCT b.state_code)) FROM boundaries b
                 WHERE b.code = m.ward_code AND b.state_code IS NOT NULL), []::VARCHAR[]) AS state_codes
FROM multi m
"""


def zone_settlement_pop_cte(pivot_sql: str) -> str:
    """DuckDB CTE list ending in ``zsp``: zone settlement rows over a pivot query."""
    return f"""{EFFECTIVE_LOOKUPS_CTE},
p AS ({pivot_sql}),
zsp AS (SELECT b.zone_code, p.*, s.category, s.geom
        FROM p JOIN bridge b ON p.ward_code = b.ward_code
        JOIN settlement_areas s ON p.global_id = s.global_id)"""


def _zone_settlement_pop_fn_sql(zone_code: str) -> str:
    early = ", ".join(f"p.{b}" for b in BAND_COLUMNS[:14])
    return f"""
WITH {EFFECTIVE_LOOKUPS_CTE},
p AS ({SETTLEMENT_POP_SQL})
SELECT p.global_id, s.name AS settlement_name, s.ward_code, p.gender, {early},
       CASE WHEN p.pop70_74 IS NULL AND p.pop75_100 IS NULL THEN NULL
            ELSE coalesce(p.pop70_74, 0) + coalesce(p.pop75_100, 0) END AS pop70_100,
       CAST(p.pop_total AS INTEGER) AS pop_total, s.geom
FROM p JOIN settlement_areas s ON p.global_id = s.global_id
WHERE p.ward_code IN (SELECT ward_code FROM bridge WHERE zone_code = '{zone_code}')
"""


# DuckDB: the table function for zone NE.
ZONE_SETTLEMENT_POP_FN_SQL = _zone_settlement_pop_fn_sql("NE")
