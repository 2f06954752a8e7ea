"""Shared building blocks of the jobs: inputs, effective lookups and levels.

Each job takes ``(spark, location)``, where ``location`` holds the input
tables, and returns a lazy DataFrame.  Nothing here collects data: the only
actions are the two row counts of the zone lookups, which decide whether
they are reseeded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from popflow.operators import hierarchy, pivot, zones
from popflow.sources.tables import read_estimates, read_table


@dataclass
class Lookups:
    """The zone lookups after the row-count check."""

    zones: DataFrame
    zone_states: DataFrame
    zones_reseeded: bool
    zone_states_reseeded: bool


def estimates(spark: SparkSession, location: str) -> DataFrame:
    return read_estimates(spark, location)


def areas(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "settlement_areas")


def lookups(spark: SparkSession, location: str) -> Lookups:
    z, zs, rz, rzs = zones.effective_zone_seeds(
        spark, read_table(spark, location, "zones"), read_table(spark, location, "zone_states")
    )
    return Lookups(z, zs, rz, rzs)


def bridge(spark: SparkSession, location: str, lk: Lookups | None = None) -> DataFrame:
    lk = lk or lookups(spark, location)
    return zones.zone_ward_bridge(read_table(spark, location, "boundaries"), lk.zone_states)


def settlement_level(spark: SparkSession, location: str, pivot_df: DataFrame | None = None, lk: Lookups | None = None) -> DataFrame:
    """Zone settlement rows over the given pivot (the plain pivot by default)."""
    a = areas(spark, location)
    p = pivot_df if pivot_df is not None else pivot.settlement_pop(estimates(spark, location), a)
    return zones.zone_settlement_pop(p, bridge(spark, location, lk), a)


def ward_level(spark: SparkSession, location: str, settlements: DataFrame | None = None) -> DataFrame:
    s = settlements if settlements is not None else settlement_level(spark, location)
    return hierarchy.rollup_wards(s, hierarchy.snapshot_wards(read_table(spark, location, "wards")))


def lga_level(spark: SparkSession, location: str, wards_df: DataFrame | None = None) -> DataFrame:
    w = wards_df if wards_df is not None else ward_level(spark, location)
    return hierarchy.rollup_lgas(w, hierarchy.snapshot_lgas(read_table(spark, location, "local_government_areas")))


def state_level(spark: SparkSession, location: str, lgas_df: DataFrame | None = None) -> DataFrame:
    l_ = lgas_df if lgas_df is not None else lga_level(spark, location)
    return hierarchy.rollup_states(l_, hierarchy.snapshot_states(read_table(spark, location, "states")))
