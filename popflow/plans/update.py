"""The population update: a restartable job that writes every output table.

Steps, in order, each skipped when its output is already complete:

1. **Lookups.**  The stored ``zones`` and ``zone_states`` are checked by row
   count and reseeded if the count is wrong; the effective tables are
   written as ``zones`` and ``zone_states``.
2. **Snapshots.**  The state, LGA and ward registers are copied with the
   output's column names as ``states``, ``local_government_areas`` and
   ``wards``.
3. **Pivot.**  The settlement pivot is written as ``settlement_pop``.
4. **Zone levels.**  Settlement, ward, LGA and state levels are computed for
   the requested zones and written zone-partitioned.  Each level is read
   back from its written output before the next one is computed, which cuts
   the lineage (a lost executor recomputes at most one level) and lets a
   restarted run continue from the last complete level.

The 24 per-zone tables of the classic layout (``northeast_pop_wards`` and
so on) are the partitions of the four level datasets; :func:`zone_table`
reads one and :func:`register_zone_views` exposes all of them to SQL.

A stop at any point leaves complete outputs marked and partial ones
unmarked; the next run rebuilds exactly the unmarked ones.  ``refresh=True``
rebuilds everything from the current inputs: all outputs are marked as outdated
before the first is replaced, so the run after a stopped refresh finishes it.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.functions.columns import zone_slug
from popflow.operators import balance, hierarchy, history, nearby, pivot, places, planning, zones
from popflow.schemas import ADJUSTED_SOURCES, ESTIMATES, INPUT_SCHEMAS, LEVEL_SUFFIXES, ZONE_BUILD_ORDER, level_schema
from popflow.sources.sinks import OutputNamespace, fresh_namespace, new_build_id
from popflow.sources.staging import staged
from popflow.sources.tables import is_database, read_estimates, read_table, table_path

# Dataset name of each zone level inside the output namespace.
LEVEL_DATASETS: dict[str, str] = {
    "settlement": "zone_pop_settlement",
    "ward": "zone_pop_wards",
    "lga": "zone_pop_lga",
    "state": "zone_pop_state",
}

TABLE_OUTPUTS = ["zones", "zone_states", "states", "local_government_areas", "wards", "settlement_pop"]

# The estimates that an update limited to some sources is built from.
CHOSEN_ESTIMATES = "pop_estimate_adj"

STEPS = ["lookups", "snapshots", "pivot", "settlement", "ward", "lga", "state"]

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


class PopulationUpdate:
    """One update of an output namespace from one input location."""

    def __init__(self, spark: SparkSession, location: str, out: str, sources: Iterable[str] | None = None):
        """``sources`` limits the update to estimates with these source labels, kept as ``pop_estimate_adj``."""
        self.spark = spark
        self.sources = sorted(sources) if sources is not None else None
        self.location = location
        self.ns = OutputNamespace(spark, out)

    # -- steps -----------------------------------------------------------------
    # Each step reads the marker log once and writes what is missing; each output
    # is marked as soon as it is written.
    def write_lookups(self) -> None:
        done = self.ns.markers()
        if ("zones", None) in done and ("zone_states", None) in done:
            return
        z, zs, zones_reseeded, _ = zones.effective_zone_seeds(
            self.spark, read_table(self.spark, self.location, "zones"), read_table(self.spark, self.location, "zone_states")
        )
        # Reloading the zones always reloads their dependant pairs.
        if zones_reseeded and ("zones", None) not in done and ("zone_states", None) in done:
            self.ns.outdate([("zone_states", None)], done)
            del done["zone_states", None]
        self.ns.write_table(z, "zones", done=done)
        self.ns.write_table(zs, "zone_states", done=done)

    def write_snapshots(self, tables: list[str] | None = None) -> None:
        done = self.ns.markers()
        plans = {
            "states": lambda: hierarchy.snapshot_states(read_table(self.spark, self.location, "states")),
            "local_government_areas": lambda: hierarchy.snapshot_lgas(
                read_table(self.spark, self.location, "local_government_areas")
            ),
            "wards": lambda: hierarchy.snapshot_wards(read_table(self.spark, self.location, "wards")),
        }
        for name in tables or list(plans):
            self.ns.write_table(plans[name](), name, done=done)

    def write_pivot(self) -> None:
        estimates = read_estimates(self.spark, self.location)
        if self.sources is not None:
            self.ns.write_table(pivot.filter_sources(estimates, self.sources), CHOSEN_ESTIMATES)
            estimates = self.ns.read_table(CHOSEN_ESTIMATES, ESTIMATES)
        df = pivot.settlement_pop(estimates, read_table(self.spark, self.location, "settlement_areas"))
        self.ns.write_table(df, "settlement_pop")

    def level_frame(self, level: str, zone_codes: list[str]) -> DataFrame:
        """The plan of one zone level, reading its inputs from the namespace."""
        if level == "settlement":
            bridge = zones.zone_ward_bridge(read_table(self.spark, self.location, "boundaries"), self.ns.read_table("zone_states"))
            return zones.zone_settlement_pop(
                self.ns.read_table("settlement_pop"), bridge, read_table(self.spark, self.location, "settlement_areas")
            )
        below = {"ward": "settlement", "lga": "ward", "state": "lga"}[level]
        child = self.read_level(below, zone_codes)
        if level == "ward":
            return hierarchy.rollup_wards(child, self.ns.read_table("wards"))
        if level == "lga":
            return hierarchy.rollup_lgas(child, self.ns.read_table("local_government_areas"))
        return hierarchy.rollup_states(child, self.ns.read_table("states"))

    def read_level(self, level: str, zone_codes: list[str] | None = None) -> DataFrame:
        return self.ns.read_zone_level(LEVEL_DATASETS[level], level_schema(level), zone_codes)

    def write_level(self, level: str, zone_codes: list[str]) -> list[str]:
        return self.ns.write_zone_level(self.level_frame(level, zone_codes), LEVEL_DATASETS[level], zone_codes)

    def outdate(self, zone_codes: list[str]) -> None:
        """Have every output of a run over these zones rebuilt; readers see the old rows until then."""
        outputs = [(name, None) for name in [*TABLE_OUTPUTS, CHOSEN_ESTIMATES]] + [(d, z) for d in LEVEL_DATASETS.values() for z in zone_codes]
        self.ns.outdate(outputs, self.ns.markers())

    def run(self, zone_codes: Iterable[str] | None = None, refresh: bool = False, until: str | None = None) -> None:
        """Run every step (or the steps up to ``until``) for the given zones.

        With ``refresh`` the tables of other zones stay complete as they are.
        """
        codes = [z for z in (list(zone_codes) if zone_codes is not None else ZONE_BUILD_ORDER) if z in ZONE_BUILD_ORDER]
        labels = json.dumps(self.sources)
        if self.ns.markers().get(("sources", None), "null") != labels:
            self.outdate(ZONE_BUILD_ORDER)
            self.ns.mark("sources", build=labels)
        elif refresh:
            self.outdate(codes)
        for step in STEPS:
            if step == "lookups":
                self.write_lookups()
            elif step == "snapshots":
                self.write_snapshots()
            elif step == "pivot":
                self.write_pivot()
            elif codes:
                self.write_level(step, codes)
            if step == until:
                return

    # -- reading the results -----------------------------------------------------
    def zone_names(self, zone_codes: list[str]) -> DataFrame:
        """``(zone_code, slug)`` of the requested codes that have an effective zone name."""
        return (
            self.ns.read_table("zones")
            .where(F.col("code").isin(zone_codes) & F.col("name").isNotNull())
            .select(F.col("code").alias("zone_code"), zone_slug("name").alias("slug"))
        )

    def zone_table_report(self, zone_codes: list[str] | None = None) -> DataFrame:
        """Rows and population of each per-zone table of the requested zones."""
        codes = list(zone_codes) if zone_codes is not None else list(ZONE_BUILD_ORDER)
        names = self.zone_names(codes)
        parts = []
        for level, suffix in LEVEL_SUFFIXES.items():
            stats = (
                self.read_level(level)
                .where(F.col("zone_code").isin(codes))
                .groupBy("zone_code")
                .agg(F.count(F.lit(1)).alias("row_count"), F.sum("pop_total").alias("pop_total_sum"))
            )
            parts.append(
                names.join(stats, "zone_code", "left").select(
                    F.concat(F.col("slug"), F.lit(suffix)).alias("table_name"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                    F.col("pop_total_sum").cast("long").alias("pop_total_sum"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table_names(self) -> list[str]:
        """Outputs that are tables of their own, not zones of a level."""
        return TABLE_OUTPUTS if self.sources is None else [*TABLE_OUTPUTS, CHOSEN_ESTIMATES]

    def report_with_sums(self) -> DataFrame:
        """One row per written table: its name, row count and the sum of its ``pop_total``, if it has one."""
        out = self.zone_table_report()
        for name in self.table_names():
            table = self.ns.read_table(name)
            total = F.sum("pop_total") if "pop_total" in table.columns else F.lit(None)
            sums = table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("pop_total_sum"))
            out = out.unionByName(sums.select(F.lit(name).alias("table_name"), "row_count", "pop_total_sum"))
        return out

    def report(self) -> DataFrame:
        """One row per written table: its name and row count."""
        return self.report_with_sums().select("table_name", "row_count")

    def register_views(self) -> list[str]:
        """Make every written table selectable by name in the session's SQL."""
        for name in self.table_names():
            self.ns.read_table(name).createOrReplaceTempView(name)
        return [*self.table_names(), *register_zone_views(self.spark, self.ns.root)]


def zone_table(spark: SparkSession, out: str, zone_code: str, level: str) -> DataFrame:
    """One per-zone table of a finished update, without its ``zone_code`` column."""
    job = PopulationUpdate(spark, "", out)
    return job.read_level(level, [zone_code]).drop("zone_code")


def register_zone_views(spark: SparkSession, out: str) -> list[str]:
    """Register the per-zone tables of a finished update as temporary views."""
    job = PopulationUpdate(spark, "", out)
    names, readable = [], job.ns.readable()
    for row in job.zone_names(list(ZONE_BUILD_ORDER)).collect():
        for level, suffix in LEVEL_SUFFIXES.items():
            if (LEVEL_DATASETS[level], row.zone_code) not in readable:
                continue
            name = f"{row.slug}{suffix}"
            job.ns.read_zone_level(LEVEL_DATASETS[level], level_schema(level), [row.zone_code], readable).drop("zone_code").createOrReplaceTempView(f"`{name}`")
            names.append(name)
    return names


# -- jobs with the (spark, location) signature ------------------------------------


def population_update_run(spark: SparkSession, location: str) -> DataFrame:
    """The whole update into a new namespace; one row per written table."""
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "update"))
    job.run()
    return job.report()


def adjusted_population_update(spark: SparkSession, location: str, labels: Iterable[str] = ADJUSTED_SOURCES) -> DataFrame:
    """The whole update from adjusted estimates only, read and published as named tables.

    ``location`` is a database, or a folder whose tables are registered in a new
    one first.  Every written table gets its name in the session's SQL.
    """
    if not is_database(spark, location):
        database = f"population_{new_build_id()}"
        spark.sql(f"CREATE DATABASE {database}")
        for name in INPUT_SCHEMAS:
            spark.catalog.createTable(f"{database}.{name}", path=table_path(location, name), source="parquet")
        location = database
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "adjusted"), labels)
    job.run()
    job.register_views()
    return job.report_with_sums()


def population_update_resume(spark: SparkSession, location: str) -> DataFrame:
    """An update stopped after the settlement level, then restarted to the end."""
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "resume"))
    job.run(until="settlement")
    job.run()
    return job.report()


def population_update_refresh(spark: SparkSession, location: str) -> DataFrame:
    """An update followed by a forced rebuild of every output."""
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "refresh"))
    job.run()
    job.run(refresh=True)
    return job.report()


def zone_tables_run(spark: SparkSession, location: str) -> DataFrame:
    """Build the 24 per-zone tables (and what they need); rows and population of each."""
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "zones"))
    job.run()
    return job.zone_table_report()


def zone_tables_one_zone(spark: SparkSession, location: str, zone_codes: list[str] | None = None) -> DataFrame:
    """Build the four tables of the chosen zones only (default ``NE``)."""
    codes = zone_codes if zone_codes is not None else ["NE"]
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "one-zone"))
    job.run(codes)
    return job.zone_table_report([c for c in codes if c in ZONE_BUILD_ORDER])


def _snapshot(spark: SparkSession, location: str, table: str) -> DataFrame:
    job = PopulationUpdate(spark, location, fresh_namespace(spark, table))
    job.write_snapshots(tables=[table])
    return job.ns.read_table(table)


def state_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The states register written with the output's column names."""
    return _snapshot(spark, location, "states")


def lga_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The LGA register written with the output's column names."""
    return _snapshot(spark, location, "local_government_areas")


def ward_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The ward register written with the output's column names."""
    return _snapshot(spark, location, "wards")


def effective_zone_seeds(spark: SparkSession, location: str) -> DataFrame:
    """Write the checked lookups and report each pair with its zone's name."""
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "lookups"))
    job.run(until="lookups")
    return zones.zone_seed_report(job.ns.read_table("zones"), job.ns.read_table("zone_states"))


def standard_estimates(spark: SparkSession, location: str) -> DataFrame:
    """Write the clean estimates, and the rejected ones with their reason; the clean ones."""
    ns = OutputNamespace(spark, fresh_namespace(spark, "standard"))
    estimates = read_estimates(spark, location)
    ns.write_table(planning.standard_estimates(estimates), "standard_estimates")
    ns.write_table(planning.rejected_estimates(estimates), "rejected_estimates")
    return ns.read_table("standard_estimates")


def estimate_periods(spark: SparkSession, location: str) -> DataFrame:
    """Write from when to when each value was in force; see :func:`history.values_at` for looking moments up."""
    ns = OutputNamespace(spark, fresh_namespace(spark, "periods"))
    ns.write_table(history.estimate_periods(read_estimates(spark, location)), "estimate_periods")
    return ns.read_table("estimate_periods")


def balanced_estimates(spark: SparkSession, location: str, scaled: str = "WorldPop ORNL / Adjusted", target: str = "CDC Adjusted") -> DataFrame:
    """One source's estimates scaled to another's totals; warns of genders whose totals can't be met."""
    ns = OutputNamespace(spark, fresh_namespace(spark, "balanced"))
    standard = staged(planning.standard_estimates(read_estimates(spark, location)), "standard")
    balanced, genders = balance.balanced_estimates(standard, scaled, target, lambda factors: staged(factors, "factors"))
    ns.write_table(genders, "balanced_genders")
    for r in ns.read_table("balanced_genders").where("NOT met").collect():
        warnings.warn(f"no factors meet the totals of gender {r.gender}: one is missed by {r.missed_by:.2g}")
    return balanced


def campaign_sites(spark: SparkSession, location: str, distance_km: float = 5.0, sites: int = 5, source: str = "WorldPop ORNL / Adjusted") -> DataFrame:
    """The few settlements of each LGA that reach the most people; writes which site serves each settlement."""
    ns = OutputNamespace(spark, fresh_namespace(spark, "sites"))
    people = places.settlement_people(planning.standard_estimates(read_estimates(spark, location)), source)
    located = places.settlement_places(read_table(spark, location, "settlement_areas"))
    members = nearby.lga_members(located, read_table(spark, location, "wards"), people)
    chosen, served = nearby.campaign_sites(members, distance_km, sites)
    ns.write_table(served, "settlements_served")
    return chosen


def settlement_pop(spark: SparkSession, location: str) -> DataFrame:
    """The settlement pivot written as table ``settlement_pop``."""
    job = PopulationUpdate(spark, location, fresh_namespace(spark, "pivot"))
    job.write_pivot()
    return job.ns.read_table("settlement_pop")


def _zone_level(spark: SparkSession, location: str, level: str) -> DataFrame:
    job = PopulationUpdate(spark, location, fresh_namespace(spark, level))
    job.run(until=level)
    return job.read_level(level)


def zone_settlement_pop(spark: SparkSession, location: str) -> DataFrame:
    """The settlement tables of all zones, written and read back as one."""
    return _zone_level(spark, location, "settlement")


def zone_ward_pop(spark: SparkSession, location: str) -> DataFrame:
    """The ward tables of all zones, written and read back as one."""
    return _zone_level(spark, location, "ward")


def zone_lga_pop(spark: SparkSession, location: str) -> DataFrame:
    """The LGA tables of all zones, written and read back as one."""
    return _zone_level(spark, location, "lga")


def zone_state_pop(spark: SparkSession, location: str) -> DataFrame:
    """The state tables of all zones, written and read back as one."""
    return _zone_level(spark, location, "state")


def estimates_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Load delivered estimates under the declared schema and write the estimates table."""
    ns = OutputNamespace(spark, fresh_namespace(spark, "ingest"))
    ns.write_table(read_estimates(spark, location), "pop_estimates")
    return ns.read_table("pop_estimates")



def _zone_tables_final(zone_codes: list[str], with_sums: bool) -> str:
    codes = ", ".join(f"('{c}')" for c in zone_codes)
    suffixes = ", ".join(f"('{s}')" for s in LEVEL_SUFFIXES.values())
    sums = ", CAST(lv.s AS BIGINT) AS pop_total_sum" if with_sums else ""
    return f"""
SELECT n.slug || x.suffix AS table_name, CAST(coalesce(lv.n, 0) AS BIGINT) AS row_count{sums}
FROM (SELECT c.zone_code, lower(replace(ez.name, ' ', '')) AS slug
      FROM (VALUES {codes}) c(zone_code) JOIN ez ON ez.code = c.zone_code WHERE ez.name IS NOT NULL) n
CROSS JOIN (VALUES {suffixes}) x(suffix)
LEFT JOIN (
  SELECT '_pop_settlement' AS suffix, zone_code, count(*) AS n, sum(pop_total) AS s FROM zsp GROUP BY zone_code
  UNION ALL SELECT '_pop_wards', zone_code, count(*), sum(pop_total) FROM zw GROUP BY zone_code
  UNION ALL SELECT '_pop_lga', zone_code, count(*), sum(pop_total) FROM zl GROUP BY zone_code
  UNION ALL SELECT '_pop_state', zone_code, count(*), sum(pop_total) FROM zs_ GROUP BY zone_code
) lv ON lv.zone_code = n.zone_code AND lv.suffix = x.suffix
"""


# DuckDB: rows and population of the 24 per-zone tables.
ZONE_TABLES_RUN_SQL = hierarchy.level_query(_zone_tables_final(ZONE_BUILD_ORDER, True))

# DuckDB: rows and population of the four tables of zone NE.
ZONE_TABLES_ONE_ZONE_SQL = hierarchy.level_query(_zone_tables_final(["NE"], True))

# DuckDB: the 30 tables of a whole update and their row counts.
POPULATION_UPDATE_RUN_SQL = hierarchy.level_query(
    _zone_tables_final(ZONE_BUILD_ORDER, False)
    + """
UNION ALL SELECT 'zones', count(*) FROM ez
UNION ALL SELECT 'zone_states', count(*) FROM ezs
UNION ALL SELECT 'states', count(*) FROM states
UNION ALL SELECT 'local_government_areas', count(*) FROM local_government_areas
UNION ALL SELECT 'wards', count(*) FROM wards
UNION ALL SELECT 'settlement_pop', count(*) FROM p
"""
)

# DuckDB: the 31 tables of an update from adjusted estimates, with their population.
ADJUSTED_POPULATION_UPDATE_SQL = hierarchy.level_query(
    _zone_tables_final(ZONE_BUILD_ORDER, True)
    + f"""
UNION ALL SELECT 'zones', count(*), NULL FROM ez
UNION ALL SELECT 'zone_states', count(*), NULL FROM ezs
UNION ALL SELECT 'states', count(*), NULL FROM states
UNION ALL SELECT 'local_government_areas', count(*), NULL FROM local_government_areas
UNION ALL SELECT 'wards', count(*), NULL FROM wards
UNION ALL SELECT 'settlement_pop', count(*), CAST(sum(pop_total) AS BIGINT) FROM p
UNION ALL SELECT 'pop_estimate_adj', count(*), NULL FROM pop_estimates WHERE source IN ({", ".join(f"'{s}'" for s in ADJUSTED_SOURCES)})
""",
    pivot.ADJUSTED_SETTLEMENT_POP_SQL,
)

# DuckDB: the estimates as loaded, in the declared column order.
ESTIMATES_INGEST_SQL = "SELECT global_id, ward_code, source, gender, age_group_to, value, loaded_at FROM pop_estimates"
