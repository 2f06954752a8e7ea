"""Roll-ups up the administrative hierarchy: ward, LGA, state, zone.

Each level sums the level below by ``(zone_code, gender)`` and the parent's
attributes, joining the parent register on its code (inner join: a child
whose parent is missing drops, and its people are lost from that level up).

Plan shape, used three times by :func:`rollup`:

1. Sum the child level by ``(zone_code, gender, parent code)``.  This is the
   only aggregate over the large input; partial aggregation runs map-side,
   so even a ward holding a third of all rows is reduced before the shuffle.
2. Reduce the parent register to its distinct rows with a copy count.  The
   register carries outlines, which are grouped on but never aggregated;
   they are shuffled once here, never with the facts.
3. Join the two on the code and multiply by the copy count.  Because both
   sides are unique on their keys, the result is already one row per
   ``(zone, gender, parent row)`` and needs no second aggregate; a parent
   register row repeated ``k`` times counts ``k`` times, as a plain join
   followed by a ``GROUP BY`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.operators.pivot import SETTLEMENT_POP_LATEST_SQL, SETTLEMENT_POP_SQL
from popflow.operators.zones import EFFECTIVE_LOOKUPS_CTE, zone_settlement_pop_cte
from popflow.schemas import MEASURES


def snapshot_states(states: DataFrame) -> DataFrame:
    """States register with the output's column names, every row kept."""
    return states.select(F.col("name").alias("state_name"), F.col("code").alias("state_code"), "geom")


def snapshot_lgas(lgas: DataFrame) -> DataFrame:
    """LGA register with the output's column names, every row kept."""
    return lgas.select(F.col("name").alias("lga_name"), F.col("code").alias("lga_code"), "state_code", "geom")


def snapshot_wards(wards: DataFrame) -> DataFrame:
    """Ward register with the output's column names, every row kept."""
    return wards.select(F.col("name").alias("ward_name"), F.col("code").alias("ward_code"), "lga_code", "geom")


def rollup(child: DataFrame, parent: DataFrame, code: str, parent_cols: list[str]) -> DataFrame:
    """Sum ``child`` into the rows of ``parent`` joined on ``code``.

    ``parent`` is a snapshot-shaped register whose join column is ``code``;
    ``parent_cols`` are its columns in output order, ``geom`` last.  Output:
    ``zone_code``, the parent columns before ``geom``, ``gender``, the 17
    measures (bigint, null when every input is null) and ``geom``.
    """
    sums = child.groupBy("zone_code", "gender", code).agg(*[F.sum(m).alias(m) for m in MEASURES])
    # Copies of a register row collapse map-side (partial aggregation), so
    # even a code repeated very many times never reaches one task whole.
    register = (
        parent.where(F.col(code).isNotNull())
        .groupBy(*parent_cols)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = sums.join(register, code, "inner")
    head = [c for c in parent_cols if c != "geom"]
    return joined.select(
        "zone_code",
        *head,
        "gender",
        *[(F.col(m) * F.col("copies")).alias(m) for m in MEASURES],
        "geom",
    )


def rollup_wards(zone_settlements: DataFrame, wards_snapshot: DataFrame) -> DataFrame:
    """Ward level: zone settlement rows summed by zone, gender and ward row."""
    return rollup(zone_settlements, wards_snapshot, "ward_code", ["ward_code", "ward_name", "lga_code", "geom"])


def rollup_lgas(ward_level: DataFrame, lgas_snapshot: DataFrame) -> DataFrame:
    """LGA level: ward level summed by zone, gender and LGA row."""
    return rollup(ward_level, lgas_snapshot, "lga_code", ["lga_code", "lga_name", "state_code", "geom"])


def rollup_states(lga_level: DataFrame, states_snapshot: DataFrame) -> DataFrame:
    """State level: LGA level summed by zone, gender and state row."""
    return rollup(lga_level, states_snapshot, "state_code", ["state_code", "state_name", "geom"])


def zone_totals(state_level: DataFrame) -> DataFrame:
    """Zone totals by gender, summed from the state level."""
    return state_level.groupBy("zone_code", "gender").agg(*[F.sum(m).alias(m) for m in MEASURES])


def ward_hierarchy(wards: DataFrame, lgas: DataFrame, states: DataFrame, bridge: DataFrame) -> DataFrame:
    """Flattened register: each ward row with its LGA, state and zones.

    Left joins all the way, so a ward whose chain breaks keeps its row with
    nulls from the break upward; every matching parent row gives a row.
    """
    w = wards.select(F.col("code").alias("ward_code"), "lga_code")
    l_ = lgas.select(F.col("code").alias("lga_code"), F.col("name").alias("lga_name"), "state_code")
    s = states.select(F.col("code").alias("state_code"), F.col("name").alias("state_name"))
    return (
        w.join(l_, "lga_code", "left")
        .join(s, "state_code", "left")
        .join(bridge, "ward_code", "left")
        .select("ward_code", "lga_code", "lga_name", "state_code", "state_name", "zone_code")
    )


def _sum_list(alias: str = "") -> str:
    return ", ".join(f"CAST(SUM({alias}{m}) AS BIGINT) AS {m}" for m in MEASURES)


def rollup_ctes() -> str:
    """DuckDB CTEs ``zw``, ``zl``, ``zs_`` over ``zsp``: the three levels, join then group."""
    return f"""
zw AS (SELECT pt.zone_code, w.code AS ward_code, w.name AS ward_name, w.lga_code, pt.gender, {_sum_list('pt.')}, w.geom
       FROM zsp pt JOIN wards w ON pt.ward_code = w.code
       GROUP BY pt.zone_code, pt.gender, w.code, w.name, w.lga_code, w.geom),
zl AS (SELECT pt.zone_code, l.code AS lga_code, l.name AS lga_name, l.state_code, pt.gender, {_sum_list('pt.')}, l.geom
       FROM zw pt JOIN local_government_areas l ON pt.lga_code = l.code
       GROUP BY pt.zone_code, pt.gender, l.code, l.name, l.state_code, l.geom),
zs_ AS (SELECT pt.zone_code, s.code AS state_code, s.name AS state_name, pt.gender, {_sum_list('pt.')}, s.geom
        FROM zl pt JOIN states s ON pt.state_code = s.code
        GROUP BY pt.zone_code, pt.gender, s.code, s.name, s.geom)"""


# DuckDB: the three register snapshots.
STATE_SNAPSHOT_SQL = "SELECT name AS state_name, code AS state_code, geom FROM states"
LGA_SNAPSHOT_SQL = "SELECT name AS lga_name, code AS lga_code, state_code, geom FROM local_government_areas"
WARD_SNAPSHOT_SQL = "SELECT name AS ward_name, code AS ward_code, lga_code, geom FROM wards"


def level_query(final: str, pivot_sql: str = SETTLEMENT_POP_SQL) -> str:
    """DuckDB query over the level CTEs `zsp`, `zw`, `zl` and `zs_`, which start from a pivot."""
    return f"WITH {zone_settlement_pop_cte(pivot_sql)},{rollup_ctes()}\n{final}"


# DuckDB: zone settlement rows, ward, LGA and state levels, and zone totals,
# each by joining first and grouping after, straight from the definitions.
ZONE_SETTLEMENT_POP_SQL = level_query("SELECT * FROM zsp")
ZONE_WARD_POP_SQL = level_query("SELECT * FROM zw")
ZONE_LGA_POP_SQL = level_query("SELECT * FROM zl")
ZONE_STATE_POP_SQL = level_query("SELECT * FROM zs_")
ZONE_POPULATION_TOTALS_SQL = level_query(f"SELECT zone_code, gender, {_sum_list()} FROM zs_ GROUP BY zone_code, gender")

# DuckDB: the flattened ward register with left joins.
WARD_HIERARCHY_SQL = f"""
WITH {EFFECTIVE_LOOKUPS_CTE}
SELECT w.code AS ward_code, w.lga_code, l.name AS lga_name, l.state_code, s.name AS state_name, b.zone_code
FROM wards w
LEFT JOIN local_government_areas l ON w.lga_code = l.code
LEFT JOIN states s ON l.state_code = s.code
LEFT JOIN bridge b ON w.code = b.ward_code
"""

# DuckDB: zone totals computed from the current pivot instead of the plain one.
LATEST_ZONE_TOTALS_SQL = (
    f"WITH {zone_settlement_pop_cte(SETTLEMENT_POP_LATEST_SQL)},{rollup_ctes()}\n"
    f"SELECT zone_code, gender, {_sum_list()} FROM zs_ GROUP BY zone_code, gender"
)
