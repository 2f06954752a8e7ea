"""Data-quality reports over the inputs: keys, coverage, duplicates and losses.

The roll-up silently drops rows whose parents are missing and multiplies rows
whose parents are repeated.  These reports say where that happens and how
much population it affects.  All are aggregations or semi/anti joins on the
register keys; the estimates are never collected or looped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import is_banded, round_to_int
from popflow.operators.zones import EFFECTIVE_LOOKUPS_CTE


# -- declared constraints ---------------------------------------------------


def _count(df: DataFrame, rule: str, cond=None) -> DataFrame:
    rows = df if cond is None else df.where(cond)
    return rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def _key_violations(df: DataFrame, cols: list[str], rule: str) -> DataFrame:
    """Rows without nulls in ``cols`` whose key occurs more than once."""
    filled = None
    for c in cols:
        filled = F.col(c).isNotNull() if filled is None else filled & F.col(c).isNotNull()
    counts = df.where(filled).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


def _reference_violations(df: DataFrame, col: str, target: DataFrame, target_col: str, rule: str) -> DataFrame:
    """Rows whose non-null ``col`` has no match in ``target.target_col``.

    The referencing rows are counted per value first, so a large table is
    reduced map-side before it meets the referenced keys.
    """
    keys = target.where(F.col(target_col).isNotNull()).select(F.col(target_col).alias(col)).distinct()
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_value.join(keys, col, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def check_constraints(
    zones: DataFrame,
    zone_states: DataFrame,
    areas: DataFrame,
    wards: DataFrame,
    lgas: DataFrame,
    states: DataFrame,
    estimates: DataFrame,
) -> DataFrame:
    """One row per rule with its violation count; reports, never fails.

    The lookups are checked as stored, before any reseeding.
    """
    parts = [
        _key_violations(zones, ["code"], "zones.code:key"),
        _count(zones, "zones.code:not_null", F.col("code").isNull()),
        _count(zones, "zones.code:length", F.length("code") > 2),
        _key_violations(zones, ["name"], "zones.name:unique"),
        _count(zones, "zones.name:not_null", F.col("name").isNull()),
        _count(zones, "zones.name:length", F.length("name") > 15),
        _key_violations(zone_states, ["zone_code", "state_code"], "zone_states.zone_code,state_code:key"),
        _count(zone_states, "zone_states.zone_code:not_null", F.col("zone_code").isNull()),
        _count(zone_states, "zone_states.state_code:not_null", F.col("state_code").isNull()),
        _count(zone_states, "zone_states.zone_code:length", F.length("zone_code") > 2),
        _count(zone_states, "zone_states.state_code:length", F.length("state_code") > 2),
        _reference_violations(zone_states, "zone_code", zones, "code", "zone_states.zone_code:references"),
        _key_violations(areas, ["global_id"], "settlement_areas.global_id:unique"),
        _key_violations(wards, ["code"], "wards.code:unique"),
        _key_violations(lgas, ["code"], "local_government_areas.code:unique"),
        _key_violations(states, ["code"], "states.code:unique"),
        _reference_violations(wards, "lga_code", lgas, "code", "wards.lga_code:references"),
        _reference_violations(lgas, "state_code", states, "code", "local_government_areas.state_code:references"),
        _reference_violations(estimates, "global_id", areas, "global_id", "pop_estimates.global_id:references"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- settlements ------------------------------------------------------------


def duplicate_settlements(areas: DataFrame) -> DataFrame:
    """Settlement ids with two or more master rows, and how the copies differ.

    Only ids that occur twice are grouped on their outlines, so the bulk of
    the master (and its polygons) is never shuffled for this report.
    """
    repeated = areas.groupBy("global_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("global_id")
    rows = areas.join(repeated, "global_id", "left_semi")
    distinct_rows = rows.groupBy("global_id", "name", "ward_code", "category", "geom").agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.groupBy("global_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("ward_code").alias("wards"),
        F.count_distinct("geom").alias("outlines"),
        (F.sum("n") - F.count(F.lit(1))).alias("exact_copies"),
    )


def settlements_without_estimates(areas: DataFrame, estimates: DataFrame) -> DataFrame:
    """Master settlement ids with no estimate row at all, with their master row count."""
    ids = estimates.select("global_id").where(F.col("global_id").isNotNull()).distinct()
    return (
        areas.where(F.col("global_id").isNotNull())
        .groupBy("global_id")
        .agg(F.count(F.lit(1)).alias("master_rows"))
        .join(ids, "global_id", "left_anti")
    )


def ward_coverage(areas: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per master ward: settlements in the master and how many have any estimate."""
    ids = estimates.select("global_id").where(F.col("global_id").isNotNull()).distinct().withColumn("has", F.lit(True))
    pairs = areas.where(F.col("ward_code").isNotNull()).select("ward_code", "global_id").distinct()
    return (
        pairs.join(ids, "global_id", "left")
        .groupBy("ward_code")
        .agg(
            F.count_distinct("global_id").alias("settlements"),
            F.count(F.col("has")).alias("with_estimates"),
        )
        .withColumn("coverage", F.col("with_estimates") / F.col("settlements"))
    )


def settlement_ward_mismatch(estimates: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate (settlement, ward) pairs whose ward the master never gives that settlement."""
    pairs = (
        estimates.where(F.col("ward_code").isNotNull())
        .groupBy("global_id", "ward_code")
        .agg(F.count(F.lit(1)).alias("estimate_rows"))
    )
    master = areas.groupBy("global_id").agg(F.sort_array(F.collect_set("ward_code")).alias("master_ward_codes"))
    return (
        pairs.join(master, "global_id", "inner")
        .where(~F.array_contains("master_ward_codes", F.col("ward_code")))
        .select("global_id", "ward_code", "master_ward_codes", "estimate_rows")
    )


# -- estimates --------------------------------------------------------------


def value_profile_by_source(estimates: DataFrame) -> DataFrame:
    """Per exact source string: row counts of suspicious values and the delivery window."""
    v = F.col("value")

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return estimates.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        flag(v.isNull()).alias("null_values"),
        flag((v - F.floor(v)) == F.lit(0.5)).alias("half_values"),
        flag(v == F.lit(0.0)).alias("zero_values"),
        flag(v < F.lit(0.0)).alias("negative_values"),
        flag(~is_banded("age_group_to")).alias("unbanded"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def heavy_wards(estimates: DataFrame, total_rows: int, share: float = 0.01) -> DataFrame:
    """Estimate wards (null included) holding at least ``share`` of all rows.

    Counts are exact: a grouped count with map-side combining is as cheap as
    a sketch here and needs no error budget.  ``total_rows`` is the table's
    row count, computed by the caller as a single scalar.
    """
    n = max(total_rows, 1)
    return (
        estimates.groupBy("ward_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= F.lit(share * total_rows))
        .withColumn("share", F.col("rows") / F.lit(float(n)))
    )


def dropped_estimates(
    estimates: DataFrame,
    areas: DataFrame,
    bridge: DataFrame,
    wards: DataFrame,
    lgas: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Account for every estimate row: kept to the state level, or why it was lost.

    Every ward-dependent reason is resolved on a small per-ward status table
    (one row per ward code), and the settlement reason on the distinct master
    ids, so only sums of the estimates take part in joins.
    """
    value_type = estimates.schema["value"].dataType
    ids = areas.where(F.col("global_id").isNotNull()).select("global_id").distinct().withColumn("has_settlement", F.lit(True))
    lga_codes = lgas.where(F.col("code").isNotNull()).select(F.col("code").alias("lga_code")).distinct()
    state_codes = states.where(F.col("code").isNotNull()).select(F.col("code").alias("state_code")).distinct()
    lga_with_state = (
        lgas.where(F.col("code").isNotNull())
        .join(state_codes, "state_code", "left_semi")
        .select(F.col("code").alias("lga_code"))
        .distinct()
    )
    ward_rows = wards.where(F.col("code").isNotNull()).select(F.col("code").alias("ward_code"), "lga_code")
    ward_status = (
        ward_rows.join(lga_codes.withColumn("lga_ok", F.lit(True)), "lga_code", "left")
        .join(lga_with_state.withColumn("state_ok", F.lit(True)), "lga_code", "left")
        .groupBy("ward_code")
        .agg(
            F.lit(True).alias("has_ward"),
            F.coalesce(F.max("lga_ok"), F.lit(False)).alias("has_lga"),
            F.coalesce(F.max("state_ok"), F.lit(False)).alias("has_state"),
        )
    )
    zoned = bridge.select("ward_code").distinct().withColumn("in_zone", F.lit(True))
    # One row per ward code with every ward-dependent fact.
    ward_info = zoned.join(ward_status, "ward_code", "full")
    g = F.col("gender")
    # Estimates are reduced to one row per (settlement, ward, excluded) before
    # any shuffle, so a hot ward or settlement is pre-aggregated map-side.
    per_group = (
        estimates.select(
            "global_id",
            "ward_code",
            (g.isNull() | (g == F.lit("MF"))).alias("excluded"),
            round_to_int("value", value_type).alias("v"),
        )
        .groupBy("global_id", "ward_code", "excluded")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"))
    )
    # Summed by ward before the ward's facts join, so a hot or null ward is a few rows there.
    per_ward = per_group.join(ids, "global_id", "left").groupBy("ward_code", "excluded", "has_settlement").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    rows = per_ward.join(ward_info, "ward_code", "left")
    reason = (
        F.when(F.col("excluded"), "gender_excluded")
        .when(F.col("has_settlement").isNull(), "no_settlement")
        .when(F.col("in_zone").isNull(), "no_zone")
        .when(F.col("has_ward").isNull(), "no_ward")
        .when(~F.col("has_lga"), "no_lga")
        .when(~F.col("has_state"), "no_state")
        .otherwise("kept")
    )
    return rows.groupBy(reason.alias("reason")).agg(F.sum("n").alias("rows"), F.sum("v").alias("value_sum"))


# DuckDB: constraint violations of the stored tables.
CHECK_CONSTRAINTS_SQL = """
SELECT 'zones.code:key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations
  FROM (SELECT count(*) AS n FROM zones WHERE code IS NOT NULL GROUP BY code)
UNION ALL SELECT 'zones.code:not_null', count(*) FROM zones WHERE code IS NULL
UNION ALL SELECT 'zones.code:length', count(*) FROM zones WHERE length(code) > 2
UNION ALL SELECT 'zones.name:unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM zones WHERE name IS NOT NULL GROUP BY name)
UNION ALL SELECT 'zones.name:not_null', count(*) FROM zones WHERE name IS NULL
UNION ALL SELECT 'zones.name:length', count(*) FROM zones WHERE length(name) > 15
UNION ALL SELECT 'zone_states.zone_code,state_code:key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM zone_states WHERE zone_code IS NOT NULL AND state_code IS NOT NULL GROUP BY zone_code, state_code)
UNION ALL SELECT 'zone_states.zone_code:not_null', count(*) FROM zone_states WHERE zone_code IS NULL
UNION ALL SELECT 'zone_states.state_code:not_null', count(*) FROM zone_states WHERE state_code IS NULL
UNION ALL SELECT 'zone_states.zone_code:length', count(*) FROM zone_states WHERE length(zone_code) > 2
UNION ALL SELECT 'zone_states.state_code:length', count(*) FROM zone_states WHERE length(state_code) > 2
UNION ALL SELECT 'zone_states.zone_code:references', count(*) FROM zone_states
  WHERE zone_code IS NOT NULL AND zone_code NOT IN (SELECT code FROM zones WHERE code IS NOT NULL)
UNION ALL SELECT 'settlement_areas.global_id:unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM settlement_areas WHERE global_id IS NOT NULL GROUP BY global_id)
UNION ALL SELECT 'wards.code:unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM wards WHERE code IS NOT NULL GROUP BY code)
UNION ALL SELECT 'local_government_areas.code:unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM local_government_areas WHERE code IS NOT NULL GROUP BY code)
UNION ALL SELECT 'states.code:unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM states WHERE code IS NOT NULL GROUP BY code)
UNION ALL SELECT 'wards.lga_code:references', count(*) FROM wards
  WHERE lga_code IS NOT NULL AND lga_code NOT IN (SELECT code FROM local_government_areas WHERE code IS NOT NULL)
UNION ALL SELECT 'local_government_areas.state_code:references', count(*) FROM local_government_areas
  WHERE state_code IS NOT NULL AND state_code NOT IN (SELECT code FROM states WHERE code IS NOT NULL)
UNION ALL SELECT 'pop_estimates.global_id:references', count(*) FROM pop_estimates
  WHERE global_id IS NOT NULL AND global_id NOT IN (SELECT global_id FROM settlement_areas WHERE global_id IS NOT NULL)
"""

# DuckDB: settlement ids with several master rows.
DUPLICATE_SETTLEMENTS_SQL = """
SELECT global_id, count(*) AS rows, count(DISTINCT name) AS names, count(DISTINCT ward_code) AS wards,
       count(DISTINCT geom) AS outlines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, ward_code, category, geom
                                         FROM settlement_areas s2 WHERE s2.global_id = s.global_id)) AS exact_copies
FROM settlement_areas s GROUP BY global_id HAVING count(*) >= 2
"""

# DuckDB: master settlements with no estimate.
SETTLEMENTS_WITHOUT_ESTIMATES_SQL = """
SELECT global_id, count(*) AS master_rows FROM settlement_areas
WHERE global_id NOT IN (SELECT global_id FROM pop_estimates WHERE global_id IS NOT NULL)
GROUP BY global_id
"""

# DuckDB: per master ward, settlements with any estimate.
WARD_COVERAGE_SQL = """
SELECT ward_code, count(DISTINCT global_id) AS settlements,
       count(DISTINCT global_id) FILTER (WHERE global_id IN (SELECT global_id FROM pop_estimates)) AS with_estimates,
       (count(DISTINCT global_id) FILTER (WHERE global_id IN (SELECT global_id FROM pop_estimates)))::DOUBLE
         / count(DISTINCT global_id) AS coverage
FROM settlement_areas WHERE ward_code IS NOT NULL GROUP BY ward_code
"""

# DuckDB: estimate wards that the master does not give the settlement.
SETTLEMENT_WARD_MISMATCH_SQL = """
WITH pairs AS (SELECT global_id, ward_code, count(*) AS estimate_rows FROM pop_estimates
               WHERE ward_code IS NOT NULL GROUP BY global_id, ward_code),
m AS (SELECT global_id, list_sort(list(DISTINCT ward_code) FILTER (WHERE ward_code IS NOT NULL)) AS master_ward_codes
      FROM settlement_areas GROUP BY global_id)
SELECT p.global_id, p.ward_code, coalesce(m.master_ward_codes, []::VARCHAR[]) AS master_ward_codes, p.estimate_rows
FROM pairs p JOIN m ON p.global_id = m.global_id
WHERE NOT EXISTS (SELECT 1 FROM settlement_areas s WHERE s.global_id = p.global_id AND s.ward_code = p.ward_code)
"""

# DuckDB: value profile per exact source string.
VALUE_PROFILE_BY_SOURCE_SQL = """
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value - floor(value) = 0.5) AS half_values,
       count(*) FILTER (WHERE value = 0) AS zero_values,
       count(*) FILTER (WHERE value < 0) AS negative_values,
       count(*) FILTER (WHERE age_group_to IS NULL OR (age_group_to > 4 AND age_group_to NOT IN
           (9, 14, 19, 24, 29, 34, 39, 44, 49, 54, 59, 64, 69, 74, 100))) AS unbanded,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM pop_estimates GROUP BY source
"""

# DuckDB: exact row counts of wards holding at least one percent of all rows.
HEAVY_WARDS_SQL = """
WITH n AS (SELECT count(*) AS n FROM pop_estimates)
SELECT ward_code, count(*) AS rows, count(*)::DOUBLE / (SELECT n FROM n) AS share
FROM pop_estimates GROUP BY ward_code HAVING count(*) >= 0.01 * (SELECT n FROM n)
"""


def _dropped_estimates_sql() -> str:
    return f"""
WITH {EFFECTIVE_LOOKUPS_CTE},
r AS (
  SELECT CASE
    WHEN e.gender IS NULL OR e.gender = 'MF' THEN 'gender_excluded'
    WHEN NOT EXISTS (SELECT 1 FROM settlement_areas s WHERE s.global_id = e.global_id) THEN 'no_settlement'
    WHEN e.ward_code IS NULL OR NOT EXISTS (SELECT 1 FROM bridge b WHERE b.ward_code = e.ward_code) THEN 'no_zone'
    WHEN NOT EXISTS (SELECT 1 FROM wards w WHERE w.code = e.ward_code) THEN 'no_ward'
    WHEN NOT EXISTS (SELECT 1 FROM wards w JOIN local_government_areas l ON w.lga_code = l.code
                     WHERE w.code = e.ward_code) THEN 'no_lga'
    WHEN NOT EXISTS (SELECT 1 FROM wards w JOIN local_government_areas l ON w.lga_code = l.code
                     JOIN states st ON l.state_code = st.code WHERE w.code = e.ward_code) THEN 'no_state'
    ELSE 'kept' END AS reason,
    CAST(e.value AS INTEGER) AS v
  FROM pop_estimates e
)
SELECT reason, count(*) AS rows, CAST(sum(v) AS BIGINT) AS value_sum FROM r GROUP BY reason
"""


# DuckDB: every estimate row with the first reason it is lost, or kept.
DROPPED_ESTIMATES_SQL = _dropped_estimates_sql()
