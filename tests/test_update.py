"""The restartable update: reruns, stops part-way, refreshes and single-zone runs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from popflow.plans import population
from popflow.plans.update import PopulationUpdate, register_zone_views, zone_table
from tests.helpers import bag
from tests.inputs import golden_tables, write_tables


def _report(job):
    return dict(job.report().collect())


def _log_size(spark, job):
    return spark.read.json(job.ns.path("_completed")).count()


def test_second_run_writes_nothing(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run()
    first = _report(job)
    logged = _log_size(spark, job)
    job.run()
    assert _report(job) == first
    assert _log_size(spark, job) == logged
    assert len(first) == 30
    assert first["northeast_pop_wards"] == 5 and first["northwest_pop_state"] == 2
    assert first["southsouth_pop_settlement"] == 0


def test_resume_after_stop_matches_uninterrupted_run(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    whole = PopulationUpdate(spark, loc, os.path.join(scratch, "whole"))
    whole.run()

    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run(until="ward")
    pivot_build = job.ns.markers()[("settlement_pop", None)]
    # A stop in the middle of the next level: files without a completion marker.
    spark.range(3).write.parquet(job.ns.path("zone_pop_lga") + "/zone_code=NE/build=bpartial")
    job.run()
    assert _report(job) == _report(whole)
    assert job.ns.markers()[("settlement_pop", None)] == pivot_build
    lga = bag(job.read_level("lga").collect())
    assert lga == bag(whole.read_level("lga").collect())


def test_refresh_rebuilds_from_changed_inputs_and_empties_zones(spark, scratch):
    tables = golden_tables()
    loc = write_tables(spark, os.path.join(scratch, "in"), tables)
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run()
    before = _report(job)
    assert before["northwest_pop_settlement"] == 2

    # The two settlements of the north-west zone stop being estimated.
    tables["pop_estimates"] = [r for r in tables["pop_estimates"] if r[1] not in ("W3", "W4")]
    write_tables(spark, loc, {"pop_estimates": tables["pop_estimates"]})

    job.run()
    assert _report(job) == before, "a plain rerun keeps complete outputs"

    job.run(refresh=True)
    after = _report(job)
    fresh = PopulationUpdate(spark, loc, os.path.join(scratch, "fresh"))
    fresh.run()
    assert after == _report(fresh)
    assert after["northwest_pop_settlement"] == 0 and after["northwest_pop_state"] == 0
    assert zone_table(spark, job.ns.root, "NW", "ward").count() == 0


@pytest.mark.parametrize("last_step", ["lookups", "pivot", "ward"])
def test_a_stopped_refresh_is_finished_by_the_next_run(spark, scratch, last_step):
    tables = golden_tables()
    loc = write_tables(spark, os.path.join(scratch, "in"), tables)
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run()
    tables["pop_estimates"] = [r for r in tables["pop_estimates"] if r[1] not in ("W3", "W4")]
    write_tables(spark, loc, {"pop_estimates": tables["pop_estimates"]})
    job.run(refresh=True, until=last_step)
    finished = job.ns.markers()
    job.run()
    assert finished.items() <= job.ns.markers().items()
    fresh = PopulationUpdate(spark, loc, os.path.join(scratch, "fresh"))
    fresh.run()
    assert _report(job) == _report(fresh)


def test_old_tables_are_read_until_they_are_replaced(spark, scratch):
    tables = golden_tables()
    loc = write_tables(spark, os.path.join(scratch, "in"), tables)
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run()
    before = _report(job)
    write_tables(spark, loc, {"pop_estimates": [r for r in tables["pop_estimates"] if r[1] not in ("W3", "W4")]})
    # Stopped before the zone tables: all of them still hold their old rows.
    job.run(refresh=True, until="pivot")
    during = _report(job)
    assert during.pop("settlement_pop") < before.pop("settlement_pop") and during == before
    job.run()
    assert _report(job)["northwest_pop_settlement"] == 0


def test_unfinished_and_lost_tables_are_no_empty_ones(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run(["NE"], until="settlement")
    for unfinished in (lambda: job.read_level("ward", ["NE"]), lambda: job.read_level("settlement", ["NW"]), lambda: job.ns.read_table("other")):
        with pytest.raises(LookupError, match="never completed"):
            unfinished()
    job.run()
    assert zone_table(spark, job.ns.root, "SS", "ward").count() == 0
    build = job.ns.markers()["zone_pop_wards", "NE"]
    os.rename(f"{job.ns.path('zone_pop_wards')}/zone_code=NE/build={build}", os.path.join(scratch, "lost"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job.read_level("ward", ["NE"])


def test_named_tables_follow_the_source_labels(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    out = os.path.join(scratch, "out")
    PopulationUpdate(spark, loc, out, ["A"]).run()
    job = PopulationUpdate(spark, loc, out, ["B"])
    job.run()
    fresh = PopulationUpdate(spark, loc, os.path.join(scratch, "fresh"), ["B"])
    fresh.run()
    report = _report(job)
    assert report == _report(fresh) and len(report) == 31
    assert sorted(job.register_views()) == sorted(report)
    for name, rows in report.items():
        assert spark.sql(f"SELECT * FROM `{name}`").count() == rows


def test_one_zone_then_all_zones(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run(["NE"])
    report = dict((r.table_name, r.row_count) for r in job.zone_table_report().collect())
    assert report["northeast_pop_settlement"] == 7
    assert report["northwest_pop_settlement"] == 0
    assert ("zone_pop_settlement", "NW") not in job.ns.markers()
    ne_build = job.ns.markers()[("zone_pop_settlement", "NE")]

    job.run()
    assert job.ns.markers()[("zone_pop_settlement", "NE")] == ne_build
    whole = PopulationUpdate(spark, loc, os.path.join(scratch, "whole"))
    whole.run()
    assert _report(job) == _report(whole)


def test_zone_tables_are_readable_by_name(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run()
    names = register_zone_views(spark, job.ns.root)
    assert len(names) == 24
    total = spark.sql("SELECT sum(pop_total) AS t FROM northeast_pop_state").first().t
    assert total == 54
    assert "zone_code" not in spark.table("northwest_pop_wards").columns


def test_zone_reads_prune_to_one_partition(spark, scratch, capsys):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run()
    capsys.readouterr()
    zone_table(spark, job.ns.root, "NE", "ward").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "NE" in plan


def test_written_pivot_equals_computed_pivot(spark, scratch):
    loc = write_tables(spark, os.path.join(scratch, "in"), golden_tables())
    job = PopulationUpdate(spark, loc, os.path.join(scratch, "out"))
    job.run(until="pivot")
    assert bag(job.ns.read_table("settlement_pop").collect()) == bag(population.settlement_pop(spark, loc).collect())
    assert job.ns.read_table("settlement_pop").where(F.col("pop_total").isNull()).count() == 1
