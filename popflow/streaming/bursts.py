"""Bursts of deliveries: runs of estimates from one source without a long pause."""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.operators.planning import standard_source
from popflow.sources.sinks import fresh_namespace
from popflow.streaming.jobs import estimates_stream, run_until_caught_up

QUIET = "10 minutes"
LATENESS = "3650 days"  # more than any delivery is behind another, so every row counts
END = dt.datetime(2900, 1, 1, tzinfo=dt.timezone.utc)
MARK = "(end of deliveries)"

SPAN = "source string, first_loaded_at timestamp, last_loaded_at timestamp, rows long"
BURST = f"{SPAN}, settlements long"
DELIVERED = "source string, slice long, global_id string"


def _slice(loaded_at: str, quiet: str) -> Column:
    """Number of the stretch of time, as long as ``quiet``, that holds a moment."""
    return F.floor(F.unix_micros(loaded_at) / F.lit(pd.Timedelta(quiet) // pd.Timedelta("1us"))).cast("long")


def delivery_bursts(spans: DataFrame, quiet: str = QUIET, lateness: str = LATENESS) -> DataFrame:
    """Bursts of a stream (or table) of spans: ``source, first_loaded_at, last_loaded_at, rows``.

    A span stands for rows of a source that belong together; so do spans while
    the pauses between them are shorter than ``quiet``.  As a stream, a burst
    comes out once, when the latest span seen begins ``lateness`` past its end;
    its state goes then.  Until that moment a late span can still join two bursts.
    """
    length = F.unix_micros("last_loaded_at") - F.unix_micros("first_loaded_at")
    burst = F.session_window("first_loaded_at", F.concat(length.cast("string"), F.lit(f" microseconds {quiet}")))
    sums = [F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"), F.sum("rows").alias("rows")]
    return spans.withWatermark("first_loaded_at", lateness).groupBy("source", burst).agg(*sums).drop("session_window")


class BurstMonitor:
    """Watches the estimates of ``location`` and writes closed bursts under ``root``.

    Rows of a source within one slice of time as long as the quiet time always
    belong together.  Each batch of deliveries is reduced to these slices, so the
    stream's state holds no rows or settlements, however large a burst is.  A
    burst's settlements are counted over its slices when it is closed.
    """

    def __init__(self, spark: SparkSession, location: str, root: str, quiet: str = QUIET, lateness: str = LATENESS):
        self.spark, self.location, self.root = spark, location, root
        self.quiet, self.lateness = quiet, lateness
        spark.createDataFrame([], DELIVERED).write.parquet(f"{root}/delivered/{uuid.uuid4().hex}")
        self._tell_time([])

    def _tell_time(self, rows: list) -> None:
        """A span among those delivered moves time on when no delivery does."""
        self.spark.createDataFrame(rows, SPAN).coalesce(1).write.parquet(f"{self.root}/spans/{uuid.uuid4().hex}")

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Write what a batch delivers by slice; the same batch again replaces it."""
        delivered, at = f"{self.root}/delivered/batch-{batch_id}", F.col("loaded_at")
        sums = [F.min(at).alias("first_loaded_at"), F.max(at).alias("last_loaded_at"), F.count("*").alias("rows")]
        batch.groupBy("source", _slice("loaded_at", self.quiet).alias("slice"), "global_id").agg(*sums).write.mode("overwrite").parquet(delivered)
        slices = self.spark.read.schema(f"{SPAN}, slice long").parquet(delivered).groupBy("source", "slice")
        spans = slices.agg(F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"), F.sum("rows").alias("rows"))
        spans.drop("slice").write.mode("overwrite").parquet(f"{self.root}/spans/batch-{batch_id}")

    def _close(self, closed: DataFrame, batch_id: int) -> None:
        """Write closed bursts with their settlements; the same batch again replaces them."""
        slices = F.explode(F.sequence(_slice("first_loaded_at", self.quiet), _slice("last_loaded_at", self.quiet)))
        bursts = closed.where(~F.col("source").eqNullSafe(MARK)).withColumn("slice", slices).alias("b")
        delivered = self.spark.read.schema(DELIVERED).parquet(f"{self.root}/delivered/*").alias("d")
        counted = bursts.join(delivered, F.col("b.source").eqNullSafe(F.col("d.source")) & (F.col("b.slice") == F.col("d.slice")))
        sizes = counted.groupBy("b.source", "first_loaded_at", "last_loaded_at", "rows").agg(F.count_distinct("global_id").alias("settlements"))
        sizes.write.mode("overwrite").parquet(f"{self.root}/bursts/batch-{batch_id}")

    def catch_up(self) -> None:
        """Take in what was delivered since the last call; the streams' checkpoints remember how far that was."""
        files = estimates_stream(self.spark, self.location).select(standard_source().alias("source"), "global_id", "loaded_at")
        run_until_caught_up(files, self._take_in, f"{self.root}/_taken")
        spans = self.spark.readStream.schema(SPAN).parquet(f"{self.root}/spans/*")
        run_until_caught_up(delivery_bursts(spans, self.quiet, self.lateness), self._close, f"{self.root}/_closed")

    def finish(self) -> None:
        """Close all bursts: nothing will be delivered any more."""
        self._tell_time([(MARK, END, END, 1)])
        self.catch_up()

    def bursts(self) -> DataFrame:
        """The bursts closed so far."""
        return self.spark.read.schema(BURST).parquet(f"{self.root}/bursts/*")


def stream_delivery_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Each source's bursts of deliveries, with their times and sizes, from the estimates read as a stream."""
    monitor = BurstMonitor(spark, location, fresh_namespace(spark, "bursts"))
    monitor.catch_up()
    monitor.finish()
    return monitor.bursts()


# DuckDB: a burst begins where the row before is ten minutes back or more.
DELIVERY_BURSTS_SQL = """
WITH t AS (
  SELECT global_id, loaded_at,
         CASE lower({s}) WHEN 'worldpop / ornl adjusted' THEN 'WorldPop ORNL / Adjusted' WHEN 'worldpop ornl / adjusted' THEN 'WorldPop ORNL / Adjusted'
              WHEN 'cdc adjusted' THEN 'CDC Adjusted' WHEN 'unadjusted' THEN 'Unadjusted' ELSE {s} END AS source
  FROM pop_estimates
),
b AS (SELECT *, coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY source ORDER BY loaded_at) >= INTERVAL 10 MINUTES, TRUE) AS begins FROM t),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY source ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS burst FROM b)
SELECT source, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS rows, count(DISTINCT global_id) AS settlements
FROM n GROUP BY source, burst
""".format(s="trim(source, chr(32) || chr(9) || chr(13) || chr(10))")
