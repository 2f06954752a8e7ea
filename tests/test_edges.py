"""Edge cases: casts, repeated register rows, seeds, constraints and the table function."""

from __future__ import annotations

import decimal
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.functions.columns import merged_band, round_to_int, utc_date, utc_week, ward_in_array, zone_slug
from popflow.plans import population
from tests.inputs import golden_tables, outline, uid, write_tables


def _cast(spark, values, data_type):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", data_type)]))
    return [r.y for r in df.select(round_to_int("x", data_type).alias("y")).collect()]


def test_double_cast_rounds_half_to_even(spark):
    assert _cast(spark, [0.5, 1.5, 2.5, 2.7, -2.5, 7.5, 10.5], T.DoubleType()) == [0, 2, 2, 3, -2, 8, 10]


def test_decimal_cast_rounds_half_away_from_zero(spark):
    vals = [decimal.Decimal(x) for x in ("0.5", "1.5", "2.5", "2.7", "-2.5")]
    assert _cast(spark, vals, T.DecimalType(10, 2)) == [1, 2, 3, 3, -3]


@pytest.mark.parametrize("bad", [math.nan, 3e10])
def test_bad_double_casts_fail(spark, bad):
    with pytest.raises(Exception):
        _cast(spark, [bad], T.DoubleType())


def test_fractional_text_fails(spark):
    with pytest.raises(Exception):
        _cast(spark, ["2.5"], T.StringType())


def test_merged_band(spark):
    df = spark.createDataFrame([(3, 4), (None, 4), (None, None)], "a int, b int")
    assert [r.m for r in df.select(merged_band("a", "b").alias("m")).collect()] == [7, 4, None]


def test_ward_in_array_null_ward_is_in_no_list(spark):
    df = spark.createDataFrame([("W1",), (None,), ("W9",)], "w string")
    got = [r.x for r in df.select(ward_in_array("w", F.array(F.lit("W1"), F.lit(None).cast("string"))).alias("x")).collect()]
    assert got == [True, False, False]


def test_zone_slug_keeps_hyphens(spark):
    df = spark.createDataFrame([("North East",), ("South-South",)], "n string")
    assert [r.s for r in df.select(zone_slug("n").alias("s")).collect()] == ["northeast", "south-south"]


def test_utc_day_and_week_ignore_session_time_zone(spark):
    import datetime as dt

    moment = dt.datetime(2026, 5, 3, 23, 30, tzinfo=dt.timezone.utc)  # a Sunday, late evening UTC
    df = spark.createDataFrame([(moment,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Lagos")
        row = df.select(utc_date("t").alias("d"), utc_week("t").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 5, 3)
    monday = dt.datetime(2026, 5, 4, 0, 0, tzinfo=dt.timezone.utc)
    assert spark.createDataFrame([(monday,)], "t timestamp").select(utc_week("t").alias("w")).first().w == row.w + 1


def _variant(spark, tmp_path, change):
    tables = golden_tables()
    change(tables)
    return write_tables(spark, str(tmp_path), tables)


def test_repeated_settlement_doubles_total_not_band(spark, tmp_path):
    loc = _variant(spark, tmp_path, lambda t: t["settlement_areas"].append((uid(4), "Settlement 4", "W4", "Hamlet", outline(4))))
    p = population.settlement_pop(spark, loc).where(F.col("global_id") == uid(4)).first()
    assert (p.pop5_9, p.pop_total) == (20, 40)
    w = population.zone_ward_pop(spark, loc).where(F.col("ward_code") == "W4").first()
    assert (w.pop5_9, w.pop_total) == (40, 80)


def test_repeated_ward_row_counts_twice(spark, tmp_path):
    loc = _variant(spark, tmp_path, lambda t: t["wards"].append(("W4", "Ward 4", "L3", outline(104))))
    rows = population.zone_ward_pop(spark, loc).where(F.col("ward_code") == "W4").collect()
    assert len(rows) == 1 and (rows[0].pop5_9, rows[0].pop_total) == (40, 40)


def test_ward_with_two_outlines_gives_two_rows(spark, tmp_path):
    loc = _variant(spark, tmp_path, lambda t: t["wards"].append(("W4", "Ward 4", "L3", outline(999))))
    rows = population.zone_ward_pop(spark, loc).where(F.col("ward_code") == "W4").collect()
    assert sorted(r.pop_total for r in rows) == [20, 20]


def test_table_function_shows_master_ward(spark, tmp_path):
    def move(t):
        t["settlement_areas"] = [r if r[0] != uid(4) else (r[0], r[1], "W1", r[3], r[4]) for r in t["settlement_areas"]]

    loc = _variant(spark, tmp_path, move)
    rows = population.zone_settlement_pop_fn(spark, loc, "NW").collect()
    g4 = [r for r in rows if r.global_id == uid(4)]
    assert len(g4) == 1 and g4[0].ward_code == "W1" and g4[0].pop70_100 is None and g4[0].pop_total == 20


def test_short_zone_seed_reloads_both(spark, tmp_path):
    def short(t):
        t["zones"] = t["zones"][:5]
        t["zone_states"] = [("NE", "AD")]

    loc = _variant(spark, tmp_path, short)
    rows = population.effective_zone_seeds(spark, loc).collect()
    assert len(rows) == 37 and {r.zone_name for r in rows if r.zone_code == "SS"} == {"South South"}


def test_wrong_zone_seed_of_right_size_is_kept(spark, tmp_path):
    def rename(t):
        t["zones"] = [(c, "Elsewhere" if c == "NE" else n) for c, n in t["zones"]]

    loc = _variant(spark, tmp_path, rename)
    rows = population.effective_zone_seeds(spark, loc).collect()
    assert {r.zone_name for r in rows if r.zone_code == "NE"} == {"Elsewhere"}


def test_short_zone_states_reloads_pairs_only(spark, tmp_path):
    def drop_pair(t):
        t["zone_states"] = t["zone_states"][1:]
        t["zones"] = [(c, "Elsewhere" if c == "NE" else n) for c, n in t["zones"]]

    loc = _variant(spark, tmp_path, drop_pair)
    rows = population.effective_zone_seeds(spark, loc).collect()
    assert len(rows) == 37 and {r.zone_name for r in rows if r.zone_code == "NE"} == {"Elsewhere"}


def test_constraint_report_counts_each_violation(spark, tmp_path):
    def spoil(t):
        t["zones"] = [
            ("NE", "North East"),
            ("NE", "North West"),
            ("NCX", "Central"),
            ("SE", "Central"),
            ("SW", None),
        ]
        t["zone_states"] = [("NE", "AD"), ("XX", "KN")]

    loc = _variant(spark, tmp_path, spoil)
    got = {r.rule: r.violations for r in population.check_constraints(spark, loc).collect()}
    assert got["zones.code:key"] == 2
    assert got["zones.code:length"] == 1
    assert got["zones.name:unique"] == 2
    assert got["zones.name:not_null"] == 1
    assert got["zone_states.zone_code:references"] == 1
    assert got["zones.code:not_null"] == 0
    assert got["pop_estimates.global_id:references"] == 1
    assert got["wards.lga_code:references"] == 0
    assert len(got) == 19
