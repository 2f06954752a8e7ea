"""Bursts of deliveries: against reference SQL, and over restarts with rows that come late."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from popflow.schemas import ESTIMATES
from popflow.streaming import bursts
from tests.conftest import duck_for
from tests.helpers import bag
from tests.inputs import LOADED, estimate


def _in_micros(df):
    return df.withColumns({c: F.unix_micros(c) for c in ("first_loaded_at", "last_loaded_at")}).collect()


def test_equals_reference_sql(spark, odd):
    plain = duck_for(odd).execute(f"SELECT source, epoch_us(first_loaded_at), epoch_us(last_loaded_at), rows, settlements FROM ({bursts.DELIVERY_BURSTS_SQL})").fetchall()
    assert bag(_in_micros(bursts.stream_delivery_bursts(spark, odd))) == bag(plain)


def test_a_late_row_joins_two_bursts_and_closed_ones_come_once(spark, scratch):
    def deliver(*minutes):
        rows = [estimate(i % 3, "W1", " A", "M", 4, 1.0, at=LOADED + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, ESTIMATES).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "in", "pop_estimates.parquet"))

    def found():
        start = int(LOADED.timestamp() * 1e6)
        return sorted(((r.first_loaded_at - start) / 6e7, (r.last_loaded_at - start) / 6e7, r.rows, r.settlements) for r in _in_micros(monitor.bursts()))

    deliver(0, 5, 20)
    monitor = bursts.BurstMonitor(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"), lateness="1 hour")
    monitor.catch_up()
    assert found() == []
    deliver(12, 300)
    monitor.catch_up()
    assert found() == [(0, 20, 4, 3)]
    monitor = bursts.BurstMonitor(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"), lateness="1 hour")
    monitor.finish()
    assert found() == [(0, 20, 4, 3), (300, 300, 1, 1)]


def test_the_stream_keeps_slices_of_time_and_not_rows(spark, scratch):
    rows = [estimate(i, "W1", " A", "M", 4, 1.0, at=LOADED + dt.timedelta(seconds=i)) for i in range(1500)]
    spark.createDataFrame(rows, ESTIMATES).write.parquet(os.path.join(scratch, "in", "pop_estimates.parquet"))
    monitor = bursts.BurstMonitor(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    monitor.catch_up()
    assert spark.read.parquet(os.path.join(scratch, "out", "spans", "*")).count() <= 4
    monitor.finish()
    assert [(r.rows, r.settlements) for r in monitor.bursts().collect()] == [(1500, 1500)]
