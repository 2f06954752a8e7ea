"""Restartable outputs: tables with completion markers and zone-partitioned levels.

An output namespace is a folder (or bucket prefix).  Every output is written
by Spark's file committer and then recorded by a small *completion marker*
dataset under ``<root>/_completed``.  A run that stops part-way leaves an
output without a marker, which the next run rebuilds; outputs with a marker
are skipped unless a refresh is asked for.  Markers are written with Spark
too, so the namespace works on any file system Spark can write to.

Zone levels (settlement, ward, LGA, state) are one dataset per level,
partitioned by ``zone_code`` and by ``build`` (the write that produced the
partition).  The marker of a ``(level, zone)`` names its current build and
readers take only that build, so:

* building a few zones never touches the others: every write adds new
  ``(zone, build)`` partitions;
* a zone without rows is recorded as such, so any other zone whose files are
  gone fails to read instead of reading as empty.

Plain tables have a folder for each build too.  A rebuild, a refresh included,
leaves the current build in place until its replacement is complete, so readers
and restarts always find a whole table, and one that was never finished raises
an error.

Nothing here deletes files; superseded builds stay on disk until the namespace
is cleared.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition values that stand in a path as they are.
_PLAIN_NAME = re.compile(r"[A-Za-z0-9_.-]+")
NO_ROWS = "empty"  # recorded in place of a build that has no files

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("zone_code", T.StringType()),
        T.StructField("build", T.StringType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("written_at", T.LongType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, recorded in the session so later calls share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="popflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_namespace(spark: SparkSession, name: str) -> str:
    """A new, empty output namespace under the shared work folder."""
    return f"{work_root(spark)}/popflow/{name}-{uuid.uuid4().hex[:12]}"


def new_build_id() -> str:
    """Identifier of one write; starts with a letter so it is never read as a number."""
    return "b" + uuid.uuid4().hex[:16]


class OutputNamespace:
    """Folder of restartable outputs with per-output completion markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- markers -------------------------------------------------------------
    # The marker log is append-only: each record says that an output (or one
    # zone of a level) became complete with a given build, or that this build is
    # outdated, though still readable.  The latest record of each output decides.
    def _latest(self, condition: str) -> dict[tuple[str, str | None], str]:
        """Builds whose latest record meets ``condition``, by output and zone.

        The log is reduced to its latest record per output in Spark, so what
        reaches the driver is bounded by the outputs that exist, not by the
        length of the log's history.
        """
        try:
            log = self.spark.read.schema(MARKER_SCHEMA).json(f"{self.root}/_completed")
            latest = log.groupBy("output", "zone_code").agg(
                F.max(F.struct("written_at", "complete", "build")).alias("last")
            )
            rows = latest.select("output", "zone_code", "last.*").where(condition).collect()
        except AnalysisException:
            return {}
        return {(r.output, r.zone_code): r.build for r in rows}

    def markers(self) -> dict[tuple[str, str | None], str]:
        """Complete outputs, ``(output, zone) -> build``."""
        return self._latest("complete")

    def readable(self) -> dict[tuple[str, str | None], str]:
        """Outputs that have a whole build, up to date or not."""
        return self._latest("build != ''")

    def log_many(self, records: list[tuple[str, str | None, str, bool]]) -> None:
        """Append ``(output, zone, build, complete)`` records to the marker log in one write."""
        now = time.time_ns()
        # Literal rows built in the JVM: no Python data crosses into Spark.
        structs = [
            F.struct(
                F.lit(o).alias("output"),
                F.lit(z).cast("string").alias("zone_code"),
                F.lit(b).alias("build"),
                F.lit(c).alias("complete"),
                F.lit(now).cast("long").alias("written_at"),
            )
            for o, z, b, c in records
        ]
        rows = self.spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
        rows.write.mode("append").json(f"{self.root}/_completed")

    def mark(self, output: str, zone_code: str | None = None, build: str = "") -> None:
        """Record that ``output`` (or one zone of it) is complete."""
        self.log_many([(output, zone_code, build, True)])

    def outdate(self, outputs: list[tuple[str, str | None]], done: dict) -> None:
        """Record that complete outputs are to be rebuilt; they stay readable until then."""
        records = [(*output, done[output], False) for output in outputs if output in done]
        if records:
            self.log_many(records)

    # -- plain tables ----------------------------------------------------------
    def write_table(
        self, df: DataFrame, name: str, refresh: bool = False, done: dict | None = None
    ) -> list[tuple[str, str | None, str, bool]]:
        """Write ``df`` as table ``name`` unless a complete copy exists.

        Returns the marker records of what was written (empty if skipped).  An
        older copy stays as it is and is read until the new one is recorded.
        """
        done = self.markers() if done is None else done
        if (name, None) in done and not refresh:
            return []
        build = new_build_id()
        df.write.parquet(f"{self.path(name)}/{build}")
        records = [(name, None, build, True)]
        self.log_many(records)
        return records

    def read_table(self, name: str, schema: T.StructType | None = None, readable: dict | None = None) -> DataFrame:
        """The latest whole copy of a table; an error if there is none."""
        build = (self.readable() if readable is None else readable).get((name, None))
        if not build:
            raise LookupError(f"{name} was never completed in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(name)}/{build}")

    # -- partitioned datasets with per-partition builds -------------------------
    def write_partitioned(
        self,
        df: DataFrame,
        dataset: str,
        key: str,
        values: list[str],
        refresh: bool = False,
        done: dict | None = None,
    ) -> tuple[list[str], list[tuple[str, str | None, str, bool]]]:
        """Write the rows of ``df`` whose string column ``key`` is in ``values``.

        Values already complete are skipped unless ``refresh``.  Returns the
        values written and their marker records.  A value with no rows is
        recorded as such, so it reads as empty.  New ``(value, build)`` partitions are added beside the
        current ones, which stay readable until the new markers are logged, so a
        stop half-way never leaves a value without a complete build.
        """
        done = self.markers() if done is None else done
        todo = [v for v in values if refresh or (dataset, v) not in done]
        if not todo:
            return [], []
        if odd := [v for v in todo if not _PLAIN_NAME.fullmatch(v)]:
            raise ValueError(f"values of {key} can't be folder names: {odd}")
        build = new_build_id()
        rows = df.where(F.col(key).isin(todo)).withColumn("build", F.lit(build))
        rows.write.partitionBy(key, "build").mode("append").parquet(self.path(dataset))
        written = self._values_with_files(dataset, key, build)
        records = [(dataset, v, build if v in written else NO_ROWS, True) for v in todo]
        self.log_many(records)
        return todo, records

    def _values_with_files(self, dataset: str, key: str, build: str) -> set[str]:
        """Values of ``key`` for which a build wrote files; only names are listed, no data is read."""
        try:
            files = self.spark.read.schema("build string").parquet(f"{self.path(dataset)}/{key}=*/build={build}").inputFiles()
        except AnalysisException:  # no value had rows
            return set()
        return {re.search(f"/{key}=([^/]+)/build=", f)[1] for f in files}

    def read_partitioned(
        self, dataset: str, schema: T.StructType, key: str, values: list[str] | None = None, done: dict | None = None
    ) -> DataFrame:
        """Rows of the current build of each value of ``key`` that has one.

        ``schema`` includes ``key``; the result has its columns.  Only the folders
        of the current builds are listed and read, so superseded ones cost
        nothing.  A folder that is gone raises an error.
        """
        done = self.readable() if done is None else done
        builds = {v: b for (o, v), b in done.items() if o == dataset and v is not None and (values is None or v in values) and b != NO_ROWS}
        if not builds:
            return self.spark.createDataFrame([], schema)
        full = T.StructType([f for f in schema.fields if f.name != key] + [T.StructField(key, T.StringType())])
        paths = [f"{self.path(dataset)}/{key}={v}/build={b}" for v, b in sorted(builds.items())]
        df = self.spark.read.schema(full).option("basePath", self.path(dataset)).parquet(*paths)
        return df.where(F.col(key).isin(sorted(builds))).select(*schema.fieldNames())

    def write_zone_level(
        self, df: DataFrame, level: str, zone_codes: list[str], refresh: bool = False, done: dict | None = None
    ) -> list[str]:
        """Write the listed zones of a zone level (a dataset keyed by ``zone_code``)."""
        return self.write_partitioned(df, level, "zone_code", zone_codes, refresh, done)[0]

    def read_zone_level(
        self, level: str, schema: T.StructType, zone_codes: list[str] | None = None, done: dict | None = None
    ) -> DataFrame:
        """Current rows of a zone level: of all zones that it was built for, or of the given ones, which must be among them."""
        done = self.readable() if done is None else done
        if absent := [z for z in zone_codes or [] if (level, z) not in done]:
            raise LookupError(f"{level} was never completed for {', '.join(absent)} in {self.root}")
        return self.read_partitioned(level, schema, "zone_code", zone_codes, done)
