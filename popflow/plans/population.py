"""Read-only jobs: each takes ``(spark, location)`` and returns a lazy DataFrame.

``location`` is the folder holding the input tables.  These jobs compute
the pivot, the zone levels and the reports without writing anything; the
writing update job lives in :mod:`popflow.plans.update`.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.operators import borders, coverage, hierarchy, nearby, pivot, places, planning, quality, reports, revisions, zones
from popflow.plans import inputs
from popflow.schemas import ADJUSTED_SOURCES
from popflow.sources.staging import staged
from popflow.sources.tables import read_table

DEFAULT_SOURCE = "WorldPop ORNL / Adjusted"
AS_OF_MOMENT = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)


# -- pivot ------------------------------------------------------------------


def settlement_pop(spark: SparkSession, location: str) -> DataFrame:
    """Settlement pivot: 16 age bands and a total per settlement, ward, source and gender."""
    return pivot.settlement_pop(inputs.estimates(spark, location), inputs.areas(spark, location))


def adjusted_settlement_pop(spark: SparkSession, location: str, labels: list[str] | None = None) -> DataFrame:
    """Settlement pivot over the adjusted estimate sources only."""
    est = pivot.filter_sources(inputs.estimates(spark, location), labels or ADJUSTED_SOURCES)
    return pivot.settlement_pop(est, inputs.areas(spark, location))


def latest_estimates(spark: SparkSession, location: str) -> DataFrame:
    """Current estimates: the latest delivered value of every natural key."""
    return revisions.latest_estimates(inputs.estimates(spark, location))


def settlement_pop_latest(spark: SparkSession, location: str) -> DataFrame:
    """Settlement pivot over current estimates, so revisions replace and redeliveries do not double."""
    return pivot.settlement_pop(revisions.latest_estimates(inputs.estimates(spark, location)), inputs.areas(spark, location))


def settlement_pop_as_of(spark: SparkSession, location: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """Settlement pivot as it stood at ``moment``, from estimates delivered by then."""
    est = revisions.delivered_by(inputs.estimates(spark, location), moment)
    return pivot.settlement_pop(revisions.latest_estimates(est), inputs.areas(spark, location))


def pivot_change_between_deliveries(
    spark: SparkSession, location: str, before: dt.datetime = AS_OF_MOMENT, after: dt.datetime | None = None
) -> DataFrame:
    """Per pivot row, the pivot as of ``before`` and as of ``after`` (default: now), and the change of each band."""
    return pivot.settlement_pop_change(inputs.estimates(spark, location), inputs.areas(spark, location), before, after)


def incomplete_age_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Pivot rows missing one or more age bands."""
    return pivot.incomplete_age_profiles(settlement_pop(spark, location))


def national_age_pyramid(spark: SparkSession, location: str) -> DataFrame:
    """Country totals by source, gender and band, before any zone or hierarchy filter."""
    return pivot.national_age_pyramid(settlement_pop(spark, location))


# -- zones ------------------------------------------------------------------


def effective_zone_seeds(spark: SparkSession, location: str) -> DataFrame:
    """Zone lookups after the row-count check and reseed."""
    lk = inputs.lookups(spark, location)
    return zones.zone_seed_report(lk.zones, lk.zone_states)


def zone_ward_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Distinct zone-ward membership pairs."""
    return inputs.bridge(spark, location)


def zone_ward_list(spark: SparkSession, location: str) -> DataFrame:
    """Each seed zone's ward codes, one per boundary row, sorted."""
    lk = inputs.lookups(spark, location)
    return zones.zone_ward_list(spark, read_table(spark, location, "boundaries"), lk.zone_states)


def multi_zone_wards(spark: SparkSession, location: str) -> DataFrame:
    """Wards counted in more than one zone."""
    return zones.multi_zone_wards(inputs.bridge(spark, location), read_table(spark, location, "boundaries"))


def zone_settlement_pop(spark: SparkSession, location: str) -> DataFrame:
    """Settlement rows of every zone with category and outline."""
    return inputs.settlement_level(spark, location)


def zone_settlement_pop_fn(spark: SparkSession, location: str, zone_code: str = "NE") -> DataFrame:
    """One zone's settlements with 15 bands, the master's ward and outline."""
    a = inputs.areas(spark, location)
    p = pivot.settlement_pop(inputs.estimates(spark, location), a)
    return zones.zone_settlement_pop_fn(p, inputs.bridge(spark, location), a, zone_code)


# -- hierarchy levels ---------------------------------------------------------


def zone_ward_pop(spark: SparkSession, location: str) -> DataFrame:
    """Population by zone, ward and gender."""
    return inputs.ward_level(spark, location)


def zone_lga_pop(spark: SparkSession, location: str) -> DataFrame:
    """Population by zone, LGA and gender, summed from the ward level."""
    return inputs.lga_level(spark, location)


def zone_state_pop(spark: SparkSession, location: str) -> DataFrame:
    """Population by zone, state and gender, summed from the LGA level."""
    return inputs.state_level(spark, location)


def zone_population_totals(spark: SparkSession, location: str) -> DataFrame:
    """Zone totals by gender and band, summed from the state level."""
    return hierarchy.zone_totals(inputs.state_level(spark, location))


def ward_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Flattened register with the point where each ward's chain breaks."""
    return hierarchy.ward_hierarchy(
        read_table(spark, location, "wards"),
        read_table(spark, location, "local_government_areas"),
        read_table(spark, location, "states"),
        inputs.bridge(spark, location),
    )


# -- places -------------------------------------------------------------------


def settlement_wards_by_outline(spark: SparkSession, location: str) -> DataFrame:
    """Wards whose outlines hold each settlement, beside those that the master names."""
    return places.settlement_wards_by_outline(inputs.areas(spark, location), read_table(spark, location, "wards"))


def settlement_clusters(spark: SparkSession, location: str, distance_km: float = 1.0, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Settlements within walking distance of one another, directly or through others, with their people."""
    people = places.settlement_people(planning.standard_estimates(inputs.estimates(spark, location)), source)
    return places.settlement_clusters(places.settlement_places(inputs.areas(spark, location)), people, distance_km)


def settlement_matches(spark: SparkSession, location: str, distance_km: float = 5.0) -> DataFrame:
    """For each settlement the one nearby with the most similar name: they may be registered twice."""
    areas = inputs.areas(spark, location)
    return nearby.settlement_matches(areas, places.settlement_places(areas), distance_km)


def border_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Wards, LGAs and states that border on each other, and over what length."""
    registers = {"ward": "wards", "lga": "local_government_areas", "state": "states"}
    return borders.border_neighbours({level: read_table(spark, location, table) for level, table in registers.items()})


def population_grid(spark: SparkSession, location: str, labels: list[str] | None = None) -> DataFrame:
    """People and density per cell of about one square kilometre, for each adjusted source."""
    standard = staged(planning.standard_estimates(inputs.estimates(spark, location)), "standard")
    sources = [places.settlement_people(standard, s).select(F.lit(s).alias("source"), "global_id", "people") for s in labels or ADJUSTED_SOURCES]
    return coverage.population_grid(coverage.settlement_cells(inputs.areas(spark, location)), functools.reduce(DataFrame.union, sources))


def unusual_settlements(spark: SparkSession, location: str, neighbours: int = 10, factor: float = 3.0, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Settlements much denser or emptier than those nearest to them: likely errors in estimates or outlines."""
    areas = inputs.areas(spark, location)
    people = places.settlement_people(planning.standard_estimates(inputs.estimates(spark, location)), source)
    return coverage.unusual_settlements(coverage.settlement_cells(areas), places.settlement_places(areas), people, neighbours, factor)


# -- reports over the levels --------------------------------------------------


def gender_ratio_by_lga(spark: SparkSession, location: str) -> DataFrame:
    """Males per 100 females per zone and LGA."""
    return reports.gender_ratio_by_lga(inputs.lga_level(spark, location))


def age_band_shares_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Share of each band in the state's total."""
    return reports.age_band_shares_by_state(inputs.state_level(spark, location))


def state_rank(spark: SparkSession, location: str) -> DataFrame:
    """States ranked by total population."""
    return reports.state_rank(inputs.state_level(spark, location))


def top_settlements_by_state(spark: SparkSession, location: str, source: str = DEFAULT_SOURCE, k: int = 10) -> DataFrame:
    """The k most populous settlements of each state for one source."""
    return reports.top_settlements_by_state(
        settlement_pop(spark, location),
        read_table(spark, location, "wards"),
        read_table(spark, location, "local_government_areas"),
        read_table(spark, location, "states"),
        source,
        k,
    )


def category_population_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Population by zone, state, settlement category and gender."""
    return reports.category_population_by_state(
        inputs.settlement_level(spark, location),
        read_table(spark, location, "wards"),
        read_table(spark, location, "local_government_areas"),
        read_table(spark, location, "states"),
    )


def approx_distinct_settlements_by_zone(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct settlements with estimates per zone."""
    return reports.approx_distinct_settlements_by_zone(inputs.settlement_level(spark, location))


def approx_settlement_size_quantiles(spark: SparkSession, location: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Approximate settlement size quantiles per zone for one source."""
    return reports.approx_settlement_size_quantiles(inputs.settlement_level(spark, location), source)


def dependency_ratio_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Children and elders per 100 working-age people, by zone, state and gender."""
    return reports.dependency_ratio_by_state(inputs.state_level(spark, location))


def planning_population(spark: SparkSession, location: str, labels: list[str] | None = None) -> DataFrame:
    """Population of every ward, LGA, state and zone by source, each settlement counted once."""
    registers = [read_table(spark, location, name) for name in ("wards", "local_government_areas", "states")]
    units = planning.unit_wards(*registers, inputs.bridge(spark, location))
    standard = planning.standard_estimates(inputs.estimates(spark, location))
    return planning.planning_population(standard, inputs.areas(spark, location), units, labels or ADJUSTED_SOURCES)


def under_five_by_ward(spark: SparkSession, location: str) -> DataFrame:
    """Children under five per ward and adjusted source, the planning figure for child health campaigns."""
    return planning.under_five_by_ward(planning_population(spark, location))


def rollup_leakage(spark: SparkSession, location: str) -> DataFrame:
    """Population per zone and gender at each level of the roll-up."""
    s = inputs.settlement_level(spark, location)
    w = inputs.ward_level(spark, location, s)
    l_ = inputs.lga_level(spark, location, w)
    st = inputs.state_level(spark, location, l_)
    return reports.rollup_leakage(s, w, l_, st)


def ward_bands_long(spark: SparkSession, location: str) -> DataFrame:
    """Ward level, one row per age band."""
    return reports.ward_bands_long(inputs.ward_level(spark, location))


def source_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Disagreement between sources on each settlement's total, by gender."""
    return reports.source_comparison(settlement_pop_latest(spark, location))


# -- quality and delivery reports ---------------------------------------------


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Violations of the declared keys and of the keys the roll-up assumes."""
    return quality.check_constraints(
        read_table(spark, location, "zones"),
        read_table(spark, location, "zone_states"),
        inputs.areas(spark, location),
        read_table(spark, location, "wards"),
        read_table(spark, location, "local_government_areas"),
        read_table(spark, location, "states"),
        inputs.estimates(spark, location),
    )


def duplicate_settlements(spark: SparkSession, location: str) -> DataFrame:
    """Settlement ids carried by more than one master row."""
    return quality.duplicate_settlements(inputs.areas(spark, location))


def settlements_without_estimates(spark: SparkSession, location: str) -> DataFrame:
    """Master settlements with no estimate rows."""
    return quality.settlements_without_estimates(inputs.areas(spark, location), inputs.estimates(spark, location))


def ward_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per master ward: settlements versus settlements with estimates."""
    return quality.ward_coverage(inputs.areas(spark, location), inputs.estimates(spark, location))


def settlement_ward_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Estimates naming a ward the master does not give the settlement."""
    return quality.settlement_ward_mismatch(inputs.estimates(spark, location), inputs.areas(spark, location))


def value_profile_by_source(spark: SparkSession, location: str) -> DataFrame:
    """Suspicious values per exact source string."""
    return quality.value_profile_by_source(inputs.estimates(spark, location))


def heavy_wards(spark: SparkSession, location: str) -> DataFrame:
    """Estimate wards holding at least one percent of all rows."""
    est = inputs.estimates(spark, location)
    return quality.heavy_wards(est, est.count())


def dropped_estimates(spark: SparkSession, location: str) -> DataFrame:
    """Every estimate row, kept or with the first reason it is lost."""
    return quality.dropped_estimates(
        inputs.estimates(spark, location),
        inputs.areas(spark, location),
        inputs.bridge(spark, location),
        read_table(spark, location, "wards"),
        read_table(spark, location, "local_government_areas"),
        read_table(spark, location, "states"),
    )


def duplicate_estimates(spark: SparkSession, location: str) -> DataFrame:
    """Natural keys delivered more than once."""
    return revisions.duplicate_estimates(inputs.estimates(spark, location))


def revision_impact_by_ward(spark: SparkSession, location: str) -> DataFrame:
    """First-delivered versus current population per estimate ward and source."""
    return revisions.revision_impact_by_ward(inputs.estimates(spark, location))


def mf_consistency(spark: SparkSession, location: str, share: float = 0.05) -> DataFrame:
    """Combined-gender estimates far from male plus female."""
    return revisions.mf_consistency(revisions.latest_estimates(inputs.estimates(spark, location)), share)


def load_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Batch form of the delivery monitor: rows, settlements and value per day and source."""
    return reports.load_monitor(inputs.estimates(spark, location))
