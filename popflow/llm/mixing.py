"""Mix sources to target weights by thresholds on a hash of the document id.

Each source's budget of words becomes a threshold: documents whose hash lies
below it are taken once more than the others.  The threshold is found from
histograms of words by hash bucket, refined only inside the bucket where the
budget runs out, so no source is ever sorted and none passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popflow.sources.staging import staged
from popflow.sources.tables import table_path

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in code point order, repeating
TOTAL_SHARE = 1.5  # words of the mix against all words
MOST_REPEATS = 2.0  # a source gives at most this many times its words
BUCKET_BITS = 12  # a histogram has 2**12 buckets a source


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, most_repeats=MOST_REPEATS) -> DataFrame:
    """Target words of each source from ``source, source_size``: a row for each source.

    Targets are in proportion to the weights until a source reaches
    ``most_repeats`` times its size; what it can't take goes to the others.
    With the sources in order of size by weight, those before the first that
    stays below its limit are at their limits, and one level serves the rest.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("rank", rank).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), "rank")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    free = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("limit", limit).withColumn("level", left / free)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rank", "level"))
    target = F.least("limit", F.coalesce(F.min(fits).over(everything)["level"] * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _spread(doc_id: Column) -> Column:
    """A document's place among those of its source: 60 bits of hash."""
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND((1 << 60) - 1)


def mixing_plan(sized: DataFrame, **shares) -> DataFrame:
    """What the mix takes of each source, from ``source, size, spread`` of all documents.

    A row for each source: its size and target, how often all its documents are
    taken (``whole``), and the threshold under which they are taken once more.
    """
    sources = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = sources.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    # `low` is where the boundary bucket begins, `left` the words still wanted there.
    edges = budgets.select(F.col("source").alias("edge_source"), F.lit(0).cast("long").alias("low"), "left")
    width = 60
    while width > 0:
        width -= BUCKET_BITS
        inside = sized.join(edges, F.col("source").eqNullSafe(F.col("edge_source"))).where(F.shiftright(F.col("spread"), width + BUCKET_BITS) == F.shiftright(F.col("low"), width + BUCKET_BITS))
        buckets = inside.groupBy("edge_source", "left", F.shiftright("spread", width).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        through = F.sum("words").over(Window.partitionBy("edge_source").orderBy("bucket"))
        last = F.lead("bucket").over(Window.partitionBy("edge_source").orderBy("bucket")).isNull()
        reached = buckets.withColumn("through", through).withColumn("last", last).where((F.col("through") > F.col("left")) | F.col("last"))
        first = reached.groupBy("edge_source").agg(F.min("bucket").alias("edge_bucket"))
        edges = staged(
            reached.join(first.withColumnRenamed("edge_source", "s"), F.col("edge_source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("edge_bucket")))
            .select("edge_source", F.shiftleft("bucket", width).alias("low"), (F.col("left") - (F.col("through") - F.col("words"))).alias("left"), "words", "docs"),
            "edges",
        )
        if edges.where(F.col("docs") > 1).isEmpty():
            break
    # The boundary documents join the mix if that brings it nearer to the budget.
    threshold = F.col("low") + F.when(F.col("left") * 2 >= F.col("words"), F.lit(1 << width).cast("long")).otherwise(F.lit(0).cast("long"))
    cuts = edges.select("edge_source", threshold.alias("threshold"))
    found = budgets.join(cuts, F.col("source").eqNullSafe(F.col("edge_source")))
    # With no budget left nothing is taken once more, empty documents included.
    return found.withColumn("threshold", F.when(F.col("left") > 0, F.col("threshold")).otherwise(F.lit(0))).drop("left", "edge_source")


def mix(docs: DataFrame, size: Column | None = None, **shares) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies``: how often the mix takes each document.

    ``docs`` needs ``doc_id, source`` and, unless ``size`` is given, ``text``,
    whose words then count.  A null source is a source of its own; a null or
    empty text has size 0.  Documents with the same id and source are taken
    alike.  The choice depends on ids and sizes only, so reruns agree.  Columns
    of ``docs`` named like the new ones are replaced.
    """
    size = word_count(F.col("text")) if size is None else size
    sized = staged(docs.select("source", size.alias("size"), _spread(F.col("doc_id")).alias("spread")), "sized")
    plan = staged(mixing_plan(sized, **shares), "plan").withColumnRenamed("source", "plan_source")
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"))
    extra = (_spread(F.col("doc.doc_id")) < F.col("threshold")).cast("long")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    return rows.join(plan, F.col("doc.source").eqNullSafe(F.col("plan_source"))).select(*kept, "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that the mix takes from each document of ``documents``."""
    docs = spark.read.parquet(table_path(location, "documents"))
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized, F.col("size")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
