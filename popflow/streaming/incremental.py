"""Incremental maintenance of the current settlement pivot.

Estimates arrive in batches (a stream's micro-batches, or weekly deliveries).
Revisions must replace earlier values and redeliveries must not double, so
the pivot is always computed over the *current* estimates: for each natural
key, the latest delivered row.  Latest-wins is order independent, so the
result never depends on batch boundaries or on a revision arriving after
later batches.

What a batch writes follows its own size, not the store's.  It adds one *part*
to each of two datasets under the output namespace:

``estimates``
    The batch's latest row of each natural key.  The latest over all parts is
    the current estimate.
``groups``
    The pivot's measures of every settlement, ward, source and gender that the
    batch touches, computed anew and numbered by batch.  The row with the highest
    number is the current one.
``_completed``
    The marker log: the parts in use, and the last batch fully applied from
    each source of batches.  Both are logged in one write, so a stop before that
    write leaves the store as it was and a replay starts from there.

Once ``merge_after`` parts of one tier are there, they become one part of the
next tier: a row is rewritten once per tier, and the number of parts grows with
the logarithm of the number of batches.

A batch that is the last one recorded for its source is skipped.  Merging rows
again is harmless in any case: the latest delivery wins, however often it comes.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.operators import hierarchy, pivot, revisions
from popflow.operators.pivot import ESTIMATE_GROUP
from popflow.plans import inputs
from popflow.schemas import ESTIMATES, MEASURES, pivot_schema
from popflow.sources.sinks import OutputNamespace, new_build_id
from popflow.sources.tables import conform_estimates

GROUPS = T.StructType([f for f in pivot_schema().fields if f.name in ESTIMATE_GROUP + MEASURES] + [T.StructField("batch", T.LongType())])


def _newest(groups: DataFrame) -> DataFrame:
    """The row of each group that the latest batch wrote."""
    last = groups.groupBy(*ESTIMATE_GROUP).agg(F.max(F.struct("batch", *MEASURES)).alias("last"))
    return last.select(*ESTIMATE_GROUP, "last.*")


class IncrementalPivot:
    """The current settlement pivot, kept up to date batch by batch."""

    def __init__(self, spark: SparkSession, location: str, root: str, merge_after: int = 16):
        self.spark = spark
        self.location = location
        self.ns = OutputNamespace(spark, root)
        self.merge_after = merge_after

    # -- parts ------------------------------------------------------------------
    @staticmethod
    def _parts(done: dict) -> dict[tuple[int, int], str]:
        """Builds of the parts in use, by tier and last batch."""
        return {(int(o.removeprefix("tier ")), int(batch)): build for (o, batch), build in done.items() if o.startswith("tier ")}

    def _read(self, dataset: str, schema: T.StructType, builds: list[str]) -> DataFrame:
        if not builds:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.ns.path(dataset)}/{b}" for b in builds])

    def _write(self, rows: DataFrame, dataset: str, build: str) -> None:
        rows.write.parquet(f"{self.ns.path(dataset)}/{build}")

    # -- applying a batch ---------------------------------------------------------
    def applied(self) -> dict[str, str]:
        """The last batch applied from each source."""
        return {v: b for (o, v), b in self.ns.markers().items() if o == "applied_batch"}

    def apply(self, batch: DataFrame, source: str, batch_id: str) -> bool:
        """Merge one batch of delivered estimates; False if it was the last one applied from ``source``."""
        done = self.ns.markers()
        if done.get(("applied_batch", source)) == batch_id:
            return False
        parts = self._parts(done)
        number, build = max((n for _, n in parts), default=0) + 1, new_build_id()
        self._write(revisions.latest_estimates(conform_estimates(batch)), "estimates", build)
        delivered = self._read("estimates", ESTIMATES, [build])
        stored = self._read("estimates", ESTIMATES, [build, *parts.values()]).count()
        groups = pivot.estimate_groups(revisions.latest_estimates(self._with_earlier(delivered, list(parts.values())), stored))
        self._write(groups.withColumn("batch", F.lit(number).cast("long")), "groups", build)
        self.ns.log_many([("tier 0", str(number), build, True), ("applied_batch", source, batch_id, True)])
        self._merge_parts(parts | {(0, number): build})
        return True

    def _with_earlier(self, delivered: DataFrame, builds: list[str]) -> DataFrame:
        """Delivered estimates and all earlier ones of the groups that they belong to."""
        if not builds:
            return delivered
        earlier, touched = self._read("estimates", ESTIMATES, builds).alias("e"), delivered.select(ESTIMATE_GROUP).distinct().alias("t")
        same = functools.reduce(lambda a, b: a & b, [F.col(f"e.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ESTIMATE_GROUP])
        return earlier.join(touched, same, "left_semi").unionByName(delivered)

    def _merge_parts(self, parts: dict[tuple[int, int], str]) -> None:
        """Turn the parts of each tier that is full into one of the next tier."""
        tier = 0
        while len(full := {key: build for key, build in parts.items() if key[0] == tier}) >= self.merge_after:
            builds, build, last = list(full.values()), new_build_id(), max(n for _, n in full)
            self._write(revisions.latest_estimates(self._read("estimates", ESTIMATES, builds)), "estimates", build)
            self._write(_newest(self._read("groups", GROUPS, builds)), "groups", build)
            self.ns.log_many([(f"tier {tier}", str(n), "", False) for _, n in full] + [(f"tier {tier + 1}", str(last), build, True)])
            tier += 1
            parts = {key: b for key, b in parts.items() if key not in full} | {(tier, last): build}

    # -- reading the maintained results ---------------------------------------------
    def current_estimates(self) -> DataFrame:
        """The latest delivered row of each natural key."""
        return revisions.latest_estimates(self._read("estimates", ESTIMATES, list(self._parts(self.ns.markers()).values())))

    def current_pivot(self) -> DataFrame:
        """The settlement pivot over the current estimates, with the names that the master gives now."""
        groups = self._read("groups", GROUPS, list(self._parts(self.ns.markers()).values()))
        return pivot.name_groups(_newest(groups), inputs.areas(self.spark, self.location))

    def zone_totals(self) -> DataFrame:
        """Zone totals by gender and band: the current pivot, summed through the registers as they are now."""
        level = self.current_pivot()
        for step in (inputs.settlement_level, inputs.ward_level, inputs.lga_level, inputs.state_level):
            level = step(self.spark, self.location, level)
        return hierarchy.zone_totals(level)
