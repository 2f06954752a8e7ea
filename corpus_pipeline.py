"""Turns raw documents into a training corpus: quality, repetition, benchmarks, then the mix of sources.

Each stage takes what the one before kept, from files, so a lost executor or a
restart costs one stage at most.  Columns beyond those of documents are dropped.
Nulls in other columns than ``text`` change nothing: documents without an id are
never taken for copies, and those without a source form a source of their own.
Of equal texts the one with the least id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm import decontamination, jaccard_join, line_dedup, mixing, quality
from popflow.sources.staging import staged
from popflow.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


LEAST_LEFT = 0.2  # share of a text that must be new to it, as near copies share four fifths


def _readable() -> Column:
    """Whether a text has a letter or digit; false for null."""
    return F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False))


def _shortened(docs: DataFrame, is_cut: Column) -> DataFrame:
    """The columns of documents, with the length of the text as it is now.

    A document goes if cutting left no letter or digit of it.
    """
    return docs.where(_readable() | ~is_cut).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier does not reject; those without any letter or digit go too."""
    labels = spark.read.parquet(table_path(location, "labels")).select("doc_id", "quality")
    model = quality.train(docs, labels)
    return quality.score_quality(docs.select(COLUMNS).where(_readable()), model).where(F.col("score") >= quality.GOOD).select(COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of lines that repeat earlier ones.

    A document goes if less than a fifth of its text is left: the rest is a
    scrap of a copy, which nothing after this stage could recognise.
    """
    whole = docs.select(*COLUMNS, F.char_length("text").alias("whole_chars"))
    cut = line_dedup.drop_repeated_lines(whole)
    scrap = (F.col("n_removed") > 0) & (F.char_length("text") < LEAST_LEFT * F.col("whole_chars"))
    return _shortened(cut.where(~F.coalesce(scrap, F.lit(False))), F.col("n_removed") > 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document, that with the least id, of each group of near copies."""
    copies = jaccard_join.similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of benchmark items; those that are nothing else go."""
    benchmark = spark.read.parquet(table_path(location, "benchmark"))
    return _shortened(decontamination.find_contamination(docs, benchmark, cut=True), F.size("word_spans") > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The mix: a row for each time that a document is taken, numbered by ``copy``."""
    return mixing.mix(docs).where("copies > 0").select(*COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", cut_benchmarks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read back."""
    docs = spark.read.parquet(table_path(location, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
