"""Physical plans: no Python in the hot path, no nested loops, filters and pruning at the scan."""

from __future__ import annotations

import re

import pytest

from popflow.plans import population

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]

JOBS = [
    population.settlement_pop,
    population.settlement_pop_latest,
    population.zone_state_pop,
    population.zone_settlement_pop_fn,
    population.dropped_estimates,
    population.top_settlements_by_state,
    population.category_population_by_state,
    population.check_constraints,
    population.revision_impact_by_ward,
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def scans(plan: str, table: str) -> list[str]:
    """The detail blocks of the plan's scans of one input table."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_nested_loop(spark, sf001, job, capsys):
    plan = plan_of(job(spark, sf001), capsys)
    for word in FORBIDDEN:
        assert word not in plan


def test_gender_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(population.settlement_pop(spark, sf001), capsys)
    (scan,) = scans(plan, "pop_estimates")
    assert "PushedFilters: [IsNotNull(gender), Not(EqualTo(gender,MF))" in scan
    assert "loaded_at" not in scan.split("ReadSchema:")[1]


def test_outlines_are_not_read_for_sums(spark, sf001, capsys):
    plan = plan_of(population.zone_ward_pop(spark, sf001), capsys)
    areas = scans(plan, "settlement_areas")
    assert areas and all("geom" not in s.split("ReadSchema:")[1] for s in areas)


def test_as_of_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(population.settlement_pop_as_of(spark, sf001), capsys)
    (scan,) = scans(plan, "pop_estimates")
    assert "LessThanOrEqual(loaded_at" in scan


def test_top_k_is_limited_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(population.top_settlements_by_state(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan


def test_pivot_is_one_aggregate_pass_over_estimates(spark, sf001, capsys):
    plan = plan_of(population.settlement_pop(spark, sf001), capsys)
    assert len(scans(plan, "pop_estimates")) == 1 and len(scans(plan, "settlement_areas")) == 1
    assert "Expand" not in plan
