"""SQL access: the inputs, the pivot and the zone lookups as views, and two SQL functions.

After :func:`register`, SQL users can write::

    SELECT zone_wards('NE');                          -- the zone's ward codes
    SELECT * FROM settlement_pop_by_zone('NW');       -- one zone's settlements, 15 bands

Both are SQL-language functions, so their bodies are planned together with
the calling query: the zone filter becomes a join to the zone-ward bridge,
never a per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from popflow.operators import pivot
from popflow.plans import inputs
from popflow.schemas import BAND_COLUMNS
from popflow.sources.tables import read_table

ZONE_WARDS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION zone_wards(zone STRING) RETURNS ARRAY<STRING>
RETURN SELECT coalesce(sort_array(collect_list(b.code)), array())
       FROM boundaries b JOIN effective_zone_states zs ON b.state_code = zs.state_code
       WHERE zs.zone_code = zone AND b.code IS NOT NULL
"""


def _table_function() -> str:
    early = BAND_COLUMNS[:14]
    columns = ", ".join(f"{b} INT" for b in early)
    picks = ", ".join(f"p.{b}" for b in early)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION settlement_pop_by_zone(zone STRING)
RETURNS TABLE (global_id STRING, settlement_name STRING, ward_code STRING, gender STRING, {columns},
               pop70_100 INT, pop_total INT, geom BINARY)
RETURN SELECT p.global_id, s.name, s.ward_code, p.gender, {picks},
              CAST(CASE WHEN p.pop70_74 IS NULL AND p.pop75_100 IS NULL THEN NULL
                        ELSE coalesce(p.pop70_74, 0) + coalesce(p.pop75_100, 0) END AS INT),
              CAST(p.pop_total AS INT), s.geom
       FROM settlement_pop p
       JOIN zone_ward_bridge zb ON p.ward_code = zb.ward_code
       JOIN settlement_areas s ON p.global_id = s.global_id
       WHERE zb.zone_code = zone
"""


SETTLEMENT_POP_BY_ZONE_FUNCTION = _table_function()


def register(spark: SparkSession, location: str) -> list[str]:
    """Register views over the inputs at ``location`` and the two SQL functions.

    Views: ``settlement_pop``, ``settlement_areas``, ``boundaries``,
    ``effective_zone_states``, ``effective_zones`` and ``zone_ward_bridge``.
    The views are lazy; only the lookup row counts run now.
    """
    lk = inputs.lookups(spark, location)
    views = {
        "settlement_pop": pivot.settlement_pop(inputs.estimates(spark, location), inputs.areas(spark, location)),
        "settlement_areas": inputs.areas(spark, location),
        "boundaries": read_table(spark, location, "boundaries"),
        "effective_zone_states": lk.zone_states,
        "effective_zones": lk.zones,
        "zone_ward_bridge": inputs.bridge(spark, location, lk),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(ZONE_WARDS_FUNCTION)
    spark.sql(SETTLEMENT_POP_BY_ZONE_FUNCTION)
    return list(views) + ["zone_wards", "settlement_pop_by_zone"]
