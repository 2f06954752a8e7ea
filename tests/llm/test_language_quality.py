"""Language and quality models: accuracy on documents they did not learn from, and odd rows."""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from popflow.llm import language, quality
from tests.llm.rows import PROSE, documents, odd_documents


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.quality == found.predicted).mean() > 0.95
    assert found.score.between(0, 1).all()


def test_quality_of_texts_that_differ_in_wording_only(spark):
    # Made-up advertisements and reports, of words with the same lengths.
    rng = random.Random(8)
    wordings = ["cheap deals order today bonus prize click offer".split(), "river banks rains falls upper mills stone grain".split()]
    shared = "the and with from this that then when".split()
    rows = []
    for i in range(400):
        own = wordings[i % 2]
        rows.append((i, " ".join(rng.choice(own if rng.random() < 0.4 else shared) for _ in range(60)) + "."))
    docs = documents(spark, rows)
    model = quality.train(docs, docs.where("doc_id < 300").selectExpr("doc_id", "doc_id % 2 AS quality"))
    found = quality.score_quality(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= quality.GOOD) == (r.doc_id % 2 == 1) for r in found) >= 95


def test_many_short_texts_at_once(spark):
    texts = pa.array([f"word{i % 7}" for i in range(10_000)])
    model = quality.train(documents(spark, [(i, f"word{i}") for i in range(7)]), spark.range(7).selectExpr("id AS doc_id", "id % 2 AS quality"))
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    [scored] = quality._score(SimpleNamespace(value=model))(iter([batch]))
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
    assert scored.num_rows == 10_000 and len(set(scored.column("score").to_pylist())) <= 7


def test_odd_rows(spark):
    docs = odd_documents(spark)
    german = "Der Fluss war flach in jenem Sommer, und die Mühle stand still."
    model = language.train(documents(spark, [(1, PROSE)]).union(documents(spark, [(2, german)], "de")).union(documents(spark, [(3, None), (4, "")], None)))
    assert model[0] == ["de", "en"]
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 3, 4, 5)] == ["en", "und", "und", "und"]
    labelled = docs.selectExpr("doc_id", "IF(doc_id < 5, 1, 0) AS quality")
    scored = quality.score_quality(docs, quality.train(docs, labelled))
    assert scored.columns == [c for c in docs.columns if c != "score"] + ["score"]
    assert scored.count() == docs.count() and scored.where("score BETWEEN 0 AND 1").count() == docs.count()


def test_nothing_to_learn_from(spark):
    nothing, docs = documents(spark, []), odd_documents(spark)
    assert {r.lang_pred for r in language.identify(docs, language.train(nothing)).collect()} == {"und"}
    model = quality.train(nothing, nothing.selectExpr("doc_id", "1 AS quality"))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert language.identify(nothing, language.train(docs)).count() == 0
