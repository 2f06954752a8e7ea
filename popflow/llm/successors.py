"""Documents with the one that follows them in the order of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 8  # documents whose ids differ in these last bits only are put in order together


def successors(keys: DataFrame) -> DataFrame:
    """``key, next_key`` for each of the distinct integers in ``key``: the next greater one, the least after the greatest.

    Keys are put in order by ranges, one for each shuffle partition, whose bounds are
    approximate quantiles.  Only the first key of each range is ordered as a whole.
    """
    ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5])).first()[0] or []
    passed = F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda bound: bound < F.col("key"))
    rows = keys.select("key", F.size(passed).alias("range"))
    rows = rows.withColumn("next_key", F.lead("key").over(Window.partitionBy("range").orderBy("key")))
    first = rows.groupBy("range").agg(F.min("key").alias("first"))
    after = F.coalesce(F.lead("first").over(Window.orderBy("range")), F.min("first").over(Window.partitionBy()))
    return rows.join(first.select("range", after.alias("after")), "range").select("key", F.coalesce("next_key", "after").alias("next_key"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_id, next_text``: every document with the next one, the last with the first.

    Null texts are empty, documents without an id are left out, and ids must be
    distinct.  Texts are put in order inside blocks of ids; only the first of each
    block is passed on to the block before.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.shiftright("doc_id", BLOCK_BITS).alias("block"))
    docs = docs.where("doc_id IS NOT NULL AND block IS NOT NULL")  # joins imply it below; said here, both uses share one shuffle
    within = Window.partitionBy("block").orderBy("doc_id")
    opening = docs.withColumn("before", F.lag("doc_id").over(within)).where("before IS NULL").select(F.col("block").alias("opened"), F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
    blocks = successors(docs.select(F.col("block").cast("bigint").alias("key")).distinct()).toDF("block", "opened")
    opening = opening.join(blocks, "opened")
    following = docs.withColumn("next_id", F.lead("doc_id").over(within)).withColumn("next_text", F.lead("text").over(within))
    last = following.join(opening, (following.block == opening.block) & following.next_id.isNull(), "left")
    return last.select("doc_id", "text", F.coalesce("next_id", "first_id").alias("next_id"), F.coalesce("next_text", "first_text").alias("next_text"))
