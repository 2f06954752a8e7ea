"""Small document tables that the tests build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The river ran low that summer, and the mill stood still.\nNobody came up the road.\nThe miller counted his sacks.\nThen it rained."


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]], lang: str | None = "en", source: str | None = "a") -> DataFrame:
    """Documents with the given ids and texts."""
    return spark.createDataFrame([(i, t, lang, source, len(t) if t is not None else None) for i, t in rows], SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Copies, nulls in every column, blanks only, a repeated row, a very long text and extra columns."""
    rows = [
        (1, PROSE, "en", "a", 10),
        (2, PROSE.upper().replace(" ", "  "), "en", "b", None),
        (3, "", "en", None, 0),
        (4, None, None, "a", None),
        (5, " \n\t ", "de", "a", 4),
        (6, "one", None, None, 3),
        (7, "again and again\n" * 40_000, "en", "a", None),
        (8, "a repeated row", "en", "a", 14),
        (8, "a repeated row", "en", "a", 14),
        (None, PROSE, "en", "a", None),
        (None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Names that the operators use for columns of their own.
    for name in ("score", "size", "copies", "items", "n_words", "window", "key", "component_id", "label", "row"):
        docs = docs.selectExpr("*", f"'kept' AS {name}")
    return docs
