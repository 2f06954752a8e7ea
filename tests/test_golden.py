"""The hand-worked case: pivot and every roll-up level checked figure by figure."""

from __future__ import annotations

import pytest

from popflow.plans import population, sql_functions
from tests.helpers import bag
from tests.inputs import golden_tables, uid, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_tables())


def test_pivot(spark, golden):
    rows = {
        (r.global_id, r.ward_code, r.source, r.gender): (r.pop1_4, r.pop5_9, r.pop75_100, r.pop_total)
        for r in population.settlement_pop(spark, golden).collect()
    }
    assert rows == {
        (uid(1), "W1", "A", "M"): (10, 8, None, 23),
        (uid(1), "W1", "A", "F"): (12, None, None, 12),
        (uid(1), "W1", "B", "M"): (9, None, None, 9),
        (uid(2), "W2", "A", "M"): (None, None, 4, 4),
        (uid(2), "W2", "A", "F"): (None, None, None, None),
        (uid(3), "W3", "A", "M"): (None, 6, None, 6),
        (uid(4), "W4", "A", "F"): (None, 20, None, 20),
        (uid(5), "W5", "A", "M"): (30, None, None, 30),
        (uid(7), "W9", "A", "M"): (50, None, None, 50),
        (uid(8), None, "A", "M"): (60, None, None, 60),
    }


def test_pivot_columns_and_types(spark, golden):
    df = population.settlement_pop(spark, golden)
    assert df.columns[:5] == ["global_id", "ward_code", "source", "gender", "settlement_name"]
    types = dict(df.dtypes)
    assert types["pop1_4"] == "int" and types["pop75_100"] == "int" and types["pop_total"] == "bigint"


def test_settlement_level_zones(spark, golden):
    zones_of = {}
    for r in population.zone_settlement_pop(spark, golden).collect():
        zones_of.setdefault((r.global_id, r.source, r.gender), set()).add(r.zone_code)
    assert zones_of[(uid(3), "A", "M")] == {"NE", "NW"}
    assert zones_of[(uid(4), "A", "F")] == {"NW"}
    assert zones_of[(uid(5), "A", "M")] == {"NE"}
    assert (uid(7), "A", "M") not in zones_of
    assert (uid(8), "A", "M") not in zones_of


def _level(df, code):
    return {(r.zone_code, r[code], r.gender): (r.pop1_4, r.pop5_9, r.pop75_100, r.pop_total) for r in df.collect()}


def test_ward_level(spark, golden):
    assert _level(population.zone_ward_pop(spark, golden), "ward_code") == {
        ("NE", "W1", "M"): (19, 8, None, 32),
        ("NE", "W1", "F"): (12, None, None, 12),
        ("NE", "W2", "M"): (None, None, 4, 4),
        ("NE", "W2", "F"): (None, None, None, None),
        ("NE", "W3", "M"): (None, 6, None, 6),
        ("NW", "W3", "M"): (None, 6, None, 6),
        ("NW", "W4", "F"): (None, 20, None, 20),
    }


def test_lga_level(spark, golden):
    assert _level(population.zone_lga_pop(spark, golden), "lga_code") == {
        ("NE", "L1", "M"): (19, 8, 4, 36),
        ("NE", "L1", "F"): (12, None, None, 12),
        ("NE", "L2", "M"): (None, 6, None, 6),
        ("NW", "L2", "M"): (None, 6, None, 6),
        ("NW", "L3", "F"): (None, 20, None, 20),
    }


def test_state_level(spark, golden):
    assert _level(population.zone_state_pop(spark, golden), "state_code") == {
        ("NE", "AD", "M"): (19, 14, 4, 42),
        ("NE", "AD", "F"): (12, None, None, 12),
        ("NW", "AD", "M"): (None, 6, None, 6),
        ("NW", "KN", "F"): (None, 20, None, 20),
    }


def test_ward_lists(spark, golden):
    lists = {r.zone_code: r.ward_codes for r in population.zone_ward_list(spark, golden).collect()}
    assert lists["NE"] == ["W1", "W1", "W2", "W3", "W5"]
    assert lists["NW"] == ["W3", "W4"]
    assert lists["SS"] == []


def test_table_function_unknown_zone_is_empty(spark, golden):
    assert population.zone_settlement_pop_fn(spark, golden, "XX").count() == 0


def test_dropped_estimates_account_for_every_row(spark, golden):
    reasons = {r.reason: (r.rows, r.value_sum) for r in population.dropped_estimates(spark, golden).collect()}
    assert reasons == {
        "gender_excluded": (2, 27),
        "no_settlement": (1, 40),
        "no_zone": (2, 110),
        "no_ward": (1, 30),
        "kept": (10, 10 + 3 + 8 + 2 + 12 + 9 + 4 + 6 + 20),
    }


def test_rollup_leakage(spark, golden):
    rows = {(r.zone_code, r.gender): r for r in population.rollup_leakage(spark, golden).collect()}
    ne_m = rows[("NE", "M")]
    assert (ne_m.settlement_total, ne_m.ward_total, ne_m.lga_total, ne_m.state_total, ne_m.lost) == (72, 42, 42, 42, 30)


def test_sql_functions(spark, golden):
    sql_functions.register(spark, golden)
    row = spark.sql("SELECT zone_wards('NE') AS ne, zone_wards('XX') AS xx").first()
    assert row.ne == ["W1", "W1", "W2", "W3", "W5"] and row.xx == []
    from_sql = bag(spark.sql("SELECT * FROM settlement_pop_by_zone('NW')").collect())
    assert from_sql == bag(population.zone_settlement_pop_fn(spark, golden, "NW").collect())
    assert spark.sql("SELECT * FROM settlement_pop_by_zone('NW')").columns == population.zone_settlement_pop_fn(spark, golden, "NW").columns
