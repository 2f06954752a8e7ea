"""Streaming and incremental jobs over the delivered estimates.

The estimates are read as a file stream; each micro-batch is handed to
``foreachBatch``, which merges it into stores that are safe to replay.
Structured Streaming's checkpoint records which micro-batches are done, so
a restarted query resumes where it stopped, and the stores' own batch
records make a replayed micro-batch a no-op.  Jobs run with the
``availableNow`` trigger: they consume everything delivered so far and stop,
which is how a scheduled delivery job runs; the same code runs continuously
with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.functions.columns import round_to_int, utc_date, utc_week
from popflow.schemas import ESTIMATES
from popflow.sources.sinks import fresh_namespace
from popflow.sources.tables import checked_estimates, conform_estimates, estimates_file_schema, read_estimates
from popflow.streaming.incremental import IncrementalPivot

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def estimates_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """The delivered estimate files of ``location`` as a stream under the declared schema.

    A file that lacks a column fails the stream by name, whenever it arrives.
    """
    read_estimates(spark, location)
    # The table may be one file or a folder of files.  A file source anchors
    # partition discovery at a plain path, which must be a folder; naming the
    # table through a one-choice glob and anchoring at the input folder
    # accepts both forms.
    reader = spark.readStream.schema(estimates_file_schema(ESTIMATES)).option("basePath", location)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_estimates(checked_estimates(reader.parquet(f"{location.rstrip('/')}/{{pop_estimates}}.parquet")))


def run_until_caught_up(stream: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle(batch_df, batch_id)`` over every micro-batch available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_pivot(spark: SparkSession, location: str, root: str, files_per_batch: int | None = None) -> IncrementalPivot:
    """Consume the estimates stream into an incrementally maintained pivot under ``root``."""
    store = IncrementalPivot(spark, location, root)
    run_until_caught_up(
        estimates_stream(spark, location, files_per_batch),
        lambda df, batch_id: store.apply(df, "stream", str(batch_id)),
        f"{root}/_stream",
    )
    return store


def stream_settlement_pop(spark: SparkSession, location: str) -> DataFrame:
    """Settlement pivot kept current from the estimates stream, revisions replacing values."""
    return maintain_pivot(spark, location, fresh_namespace(spark, "stream-pivot")).current_pivot()


def stream_zone_totals(spark: SparkSession, location: str) -> DataFrame:
    """Zone totals by gender and band kept current from the estimates stream."""
    return maintain_pivot(spark, location, fresh_namespace(spark, "stream-zones")).zone_totals()


LOAD_PART_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("global_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("value_sum", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)


def load_monitor_parts(batch: DataFrame) -> DataFrame:
    """Per-batch partial counts by delivery day, source and settlement."""
    value_type = batch.schema["value"].dataType
    return (
        batch.select(
            utc_date("loaded_at").alias("load_date"),
            "source",
            "global_id",
            round_to_int("value", value_type).alias("v"),
        )
        .groupBy("load_date", "source", "global_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("v").alias("value_sum"))
    )


def store_load_parts(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the partial counts of one micro-batch; the same batch again replaces them."""
    parts = load_monitor_parts(batch).withColumn("batch", F.lit(f"s{batch_id:010d}"))
    parts.write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def monitor_loads(spark: SparkSession, location: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the estimates stream into partial counts under ``root``; returns the counts by delivery day and source.

    Row counts and sums add up across batches; distinct settlements do not,
    so each batch stores its distinct ``(day, source, settlement)`` partials
    and the final count is taken over all of them.  A late row counts in its
    own delivery day, whatever batch brings it.
    """
    path = f"{root}/parts"
    run_until_caught_up(estimates_stream(spark, location, files_per_batch), lambda df, batch_id: store_load_parts(df, batch_id, path), f"{root}/_stream")
    return spark.read.schema(LOAD_PART_SCHEMA).parquet(path).groupBy("load_date", "source").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("global_id").alias("settlements"),
        F.sum("value_sum").alias("value_sum"),
    )


def stream_load_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Rows, settlements and rounded value per UTC delivery day and source, from the stream."""
    return monitor_loads(spark, location, fresh_namespace(spark, "load-monitor"))


def settlement_pop_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge the estimates week by week (UTC calendar weeks of ``loaded_at``) into a stored pivot.

    Weeks whose rows were all merged before are skipped, so the job can be rerun
    after a stop, and rerun while a week is still being delivered.
    """
    store = IncrementalPivot(spark, location, fresh_namespace(spark, "upsert"))
    apply_weekly(store, read_estimates(spark, location))
    return store.current_pivot()


def apply_weekly(store: IncrementalPivot, estimates: DataFrame) -> list[str]:
    """Apply ``estimates`` to ``store`` one calendar week at a time, oldest first.

    A week is merged again if its rows are not those it had last time, whenever
    the new ones arrive.  Each week is selected by a ``loaded_at`` range, which
    reaches the Parquet scan as a pushed filter, so row groups of other weeks are
    skipped.  Returns the weeks merged.
    """
    digest = F.sum(F.xxhash64(*estimates.columns).cast("decimal(20,0)"))
    weeks = estimates.groupBy(utc_week("loaded_at").alias("week")).agg(F.concat_ws(":", F.count(F.lit(1)), digest).alias("rows")).collect()
    applied = []
    for week, rows in sorted((r.week, r["rows"]) for r in weeks):
        start, end = week_bounds(week)
        batch = estimates.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        if store.apply(batch, f"week {week}", rows):
            applied.append(f"week {week}")
    return applied


def week_bounds(week: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a :func:`utc_week` week and of the week after it."""
    # Week 0 starts on Monday 1969-12-29, three days before the epoch.
    start = EPOCH + dt.timedelta(days=7 * week - 3)
    return start, start + dt.timedelta(days=7)
