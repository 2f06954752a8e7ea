"""Streamed and incremental pivots: batch boundaries, late revisions, replays and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from popflow.functions.columns import utc_week
from popflow.operators import hierarchy, revisions
from popflow.plans import inputs, population
from popflow.schemas import ESTIMATE_KEY, ESTIMATES
from popflow.sources.tables import read_estimates
from popflow.streaming.incremental import IncrementalPivot
from popflow.streaming.jobs import apply_weekly, week_bounds, estimates_stream, maintain_pivot, monitor_loads, run_until_caught_up, store_load_parts
from tests.helpers import bag
from tests.inputs import LOADED, estimate, golden_tables, write_tables

LATER = LOADED + dt.timedelta(days=3)


def _location_with_files(spark, folder, files):
    """Registers from the golden case; estimates as a folder of one file per list, in order."""
    tables = golden_tables()
    tables.pop("pop_estimates")
    write_tables(spark, folder, tables)
    for rows in files:
        spark.createDataFrame(rows, ESTIMATES).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "pop_estimates.parquet")
        )
    return folder


def _files():
    est = golden_tables()["pop_estimates"]
    revision = estimate(1, "W1", "A", "M", 4, 14.0, at=LATER)
    redelivery = est[0]
    return [est[:8], est[8:], [revision, redelivery]]


def test_stream_equals_current_pivot_whatever_the_batches(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files())
    store = maintain_pivot(spark, loc, os.path.join(scratch, "out"), files_per_batch=1)
    assert store.applied() == {"stream": "2"}
    got = bag(store.current_pivot().collect())
    assert got == bag(population.settlement_pop_latest(spark, loc).collect())
    g1 = store.current_pivot().where((F.col("global_id").endswith("1")) & (F.col("source") == "A") & (F.col("gender") == "M")).first()
    assert (g1.pop1_4, g1.pop_total) == (14, 27)


def test_stream_restart_reads_only_new_files(spark, scratch):
    files = _files()
    loc = _location_with_files(spark, os.path.join(scratch, "in"), files[:2])
    out = os.path.join(scratch, "out")
    maintain_pivot(spark, loc, out, files_per_batch=1)
    spark.createDataFrame(files[2], ESTIMATES).coalesce(1).write.mode("append").parquet(
        os.path.join(loc, "pop_estimates.parquet")
    )
    store = maintain_pivot(spark, loc, out, files_per_batch=1)
    assert store.applied() == {"stream": "2"}
    assert bag(store.current_pivot().collect()) == bag(population.settlement_pop_latest(spark, loc).collect())


def test_replayed_batch_changes_nothing(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files())
    store = IncrementalPivot(spark, loc, os.path.join(scratch, "out"))
    est = read_estimates(spark, loc)
    assert store.apply(est, "delivery", "1")
    before = bag(store.current_pivot().collect())
    assert not store.apply(est, "delivery", "1")
    assert bag(store.current_pivot().collect()) == before


def test_weekly_upsert_resumes_and_is_idempotent(spark, scratch):
    weeks = [
        [estimate(1, "W1", "A", "M", 4, 10.0, at=dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc))],
        [estimate(1, "W1", "A", "M", 9, 5.0, at=dt.datetime(2026, 4, 14, tzinfo=dt.timezone.utc))],
        [estimate(1, "W1", "A", "M", 4, 12.0, at=dt.datetime(2026, 4, 22, tzinfo=dt.timezone.utc))],
    ]
    loc = _location_with_files(spark, os.path.join(scratch, "in"), weeks)
    root = os.path.join(scratch, "out")
    est = read_estimates(spark, loc)
    first_two = est.where(F.col("loaded_at") < F.lit(dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)))
    assert len(apply_weekly(IncrementalPivot(spark, loc, root), first_two)) == 2
    # A new process picks up where the first one stopped.
    store = IncrementalPivot(spark, loc, root)
    assert len(apply_weekly(store, est)) == 1
    assert apply_weekly(store, est) == []
    row = store.current_pivot().first()
    assert (row.pop1_4, row.pop5_9, row.pop_total) == (12, 5, 17)
    assert bag(store.current_pivot().collect()) == bag(population.settlement_pop_latest(spark, loc).collect())


def test_store_can_be_reopened_under_another_partition_count(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files())
    root, est = os.path.join(scratch, "out"), read_estimates(spark, loc)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, day in (("4", LOADED), ("7", LATER)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            store = IncrementalPivot(spark, loc, root)
            store.apply(est.where(F.col("loaded_at") <= F.lit(day)), "delivery", str(day))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert bag(store.current_pivot().collect()) == bag(population.settlement_pop_latest(spark, loc).collect())


def test_a_batch_writes_only_the_groups_it_touches(spark, scratch):
    many = [estimate(i, "W1", "A", "M", 4 + 5 * (i % 3), 10.0 + i) for i in range(60)]
    one = [estimate(7, "W1", "A", "M", 9, 99.0, at=LATER), estimate(7, None, "A", "M", 9, 17.0, at=LATER)]
    loc = _location_with_files(spark, os.path.join(scratch, "in"), [many, one])
    root = os.path.join(scratch, "out")
    store = maintain_pivot(spark, loc, root, files_per_batch=1)
    sizes = {d: sorted(spark.read.parquet(p).count() for p in glob.glob(f"{root}/{d}/*")) for d in ("estimates", "groups")}
    assert sizes == {"estimates": [2, 60], "groups": [2, 60]}
    assert store.current_estimates().where("value = 99").count() == 1


def test_full_tiers_are_merged_without_changing_the_result(spark, scratch):
    days = [LOADED + dt.timedelta(days=d) for d in (3, 0, 4, 1, 2)]
    files = [[estimate(1, "W1", "A", "M", 4, 10.0 + d.day, at=d), estimate(2, "W2", None, "F", 9 + 5 * i, 4.0, at=d)] for i, d in enumerate(days)]
    loc = _location_with_files(spark, os.path.join(scratch, "in"), files)
    store, est = IncrementalPivot(spark, loc, os.path.join(scratch, "out"), merge_after=2), read_estimates(spark, loc)
    for day in days:
        assert store.apply(est.where(F.col("loaded_at") == F.lit(day)), "day", str(day))
    assert {o for o, _ in store.ns.markers()} == {"tier 0", "tier 2", "applied_batch"}
    assert bag(store.current_pivot().collect()) == bag(population.settlement_pop_latest(spark, loc).collect())


def test_rows_that_reach_a_merged_week_later_are_merged(spark, scratch):
    monday, friday = (dt.datetime(2026, 4, d, tzinfo=dt.timezone.utc) for d in (6, 10))
    week = [[estimate(1, "W1", "A", "M", 4, 10.0, at=monday)], [estimate(1, "W1", "A", "M", 4, 12.0, at=friday), estimate(2, "W2", "A", "F", 9, 4.0, at=friday)]]
    loc = _location_with_files(spark, os.path.join(scratch, "in"), week)
    root, est = os.path.join(scratch, "out"), read_estimates(spark, loc)
    assert len(apply_weekly(IncrementalPivot(spark, loc, root), est.where(F.col("loaded_at") < F.lit(friday)))) == 1
    store = IncrementalPivot(spark, loc, root)
    assert len(apply_weekly(store, est)) == 1
    assert bag(store.current_pivot().collect()) == bag(population.settlement_pop_latest(spark, loc).collect())


def test_streamed_files_may_spell_the_id_either_way(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files()[:1])
    older = spark.createDataFrame(_files()[1], ESTIMATES).withColumnRenamed("global_id", "globalid")
    older.coalesce(1).write.mode("append").parquet(os.path.join(loc, "pop_estimates.parquet"))
    assert read_estimates(spark, loc).where("global_id IS NULL").count() == 0
    store = maintain_pivot(spark, loc, os.path.join(scratch, "out"))
    assert bag(store.current_pivot().collect()) == bag(population.settlement_pop_latest(spark, loc).collect())


def test_files_without_a_required_column_fail_by_name(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), [])
    spark.createDataFrame(_files()[0], ESTIMATES).drop("value").write.parquet(os.path.join(loc, "pop_estimates.parquet"))
    for read in (read_estimates, estimates_stream):
        with pytest.raises(ValueError, match="value"):
            read(spark, loc)


@pytest.mark.parametrize("column", ["value", "source", "ward_code", "global_id"])
def test_one_file_without_a_column_among_complete_ones_fails(spark, scratch, column):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files()[:1])
    short = spark.createDataFrame(_files()[1], ESTIMATES).drop(column).coalesce(1)
    short.write.mode("append").parquet(os.path.join(loc, "pop_estimates.parquet"))
    for read in (lambda: read_estimates(spark, loc).collect(), lambda: run_until_caught_up(estimates_stream(spark, loc), lambda df, _: df.collect(), os.path.join(scratch, "progress"))):
        with pytest.raises(Exception, match=f"lack the column {column}"):
            read()


def test_revision_impact_covers_unrevised_keys(spark):
    rows = [
        estimate(1, "W1", "A", "M", 4, 10.0),
        estimate(1, "W1", "A", "M", 4, 12.0, at=LATER),
        estimate(1, "W1", "A", "M", 9, 100.0),
        estimate(2, "W2", "A", "M", 9, 7.0),
    ]
    got = revisions.revision_impact_by_ward(spark.createDataFrame(rows, ESTIMATES)).collect()
    assert [(r.ward_code, r.revised_keys, r.first_total, r.current_total, r.change) for r in got] == [("W1", 1, 110, 112, 2)]


def test_streamed_zone_totals_equal_batch_totals(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files())
    store = maintain_pivot(spark, loc, os.path.join(scratch, "out"), files_per_batch=1)
    latest = population.settlement_pop_latest(spark, loc)
    expected = hierarchy.zone_totals(inputs.state_level(spark, loc, inputs.lga_level(spark, loc, inputs.ward_level(spark, loc, inputs.settlement_level(spark, loc, latest)))))
    assert bag(store.zone_totals().collect()) == bag(expected.collect())


def test_load_monitor_counts_late_rows_in_their_own_day(spark, scratch):
    day1 = dt.datetime(2026, 4, 1, 8, tzinfo=dt.timezone.utc)
    day2 = dt.datetime(2026, 4, 2, 8, tzinfo=dt.timezone.utc)
    files = [
        [estimate(1, "W1", "A", "M", 4, 2.5, at=day2)],
        [estimate(1, "W1", "A", "M", 9, 1.5, at=day1), estimate(2, "W2", "A", "F", 9, 4.0, at=day1)],
    ]
    loc = _location_with_files(spark, os.path.join(scratch, "in"), files)
    out = os.path.join(scratch, "out")
    expected = {dt.date(2026, 4, 2): (1, 1, 2), dt.date(2026, 4, 1): (2, 2, 6)}
    loads = monitor_loads(spark, loc, out, files_per_batch=1)
    assert {r.load_date: (r.rows, r.settlements, r.value_sum) for r in loads.collect()} == expected
    # The second micro-batch comes again, as after a stop before its end was recorded.
    store_load_parts(spark.createDataFrame(files[1], ESTIMATES), 1, f"{out}/parts")
    loads = monitor_loads(spark, loc, out)
    assert {r.load_date: (r.rows, r.settlements, r.value_sum) for r in loads.collect()} == expected


def test_week_bounds_hold_the_week_of_every_instant(spark):
    moments = [
        dt.datetime(2026, 4, 5, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc),
        dt.datetime(1969, 12, 28, 12, tzinfo=dt.timezone.utc),
        dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2031, 2, 3, 7, 30, tzinfo=dt.timezone.utc),
    ]
    df = spark.createDataFrame([(m,) for m in moments], "ts timestamp")
    for r in df.select("ts", utc_week("ts").alias("w")).collect():
        start, end = week_bounds(r.w)
        assert start <= r.ts.astimezone(dt.timezone.utc) < end
        assert start.weekday() == 0


def test_store_keeps_one_current_row_per_key(spark, scratch):
    loc = _location_with_files(spark, os.path.join(scratch, "in"), _files())
    store = maintain_pivot(spark, loc, os.path.join(scratch, "out"), files_per_batch=1)
    current = store.current_estimates()
    assert current.count() == current.select(*ESTIMATE_KEY).distinct().count()
    expected = revisions.latest_estimates(read_estimates(spark, loc))
    assert bag(current.select(*ESTIMATES.fieldNames()).collect()) == bag(expected.select(*ESTIMATES.fieldNames()).collect())
