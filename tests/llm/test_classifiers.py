"""The trained operators against held-out labels, and on odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tamiz.llm import language_id, quality, queries, toxicity

ODD = [(1, None), (2, ""), (3, "🙂 123 !!"), (4, "é"), (5, "word " * 80_000), (5, "word"), (None, "x")]


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return folder, spark.read.parquet(f"{folder}/labels.parquet")


def held_out_accuracy(rows, labels, label):
    judged = rows.filter("held_out").join(labels.filter(F.col(label).isNotNull()), "doc_id")
    return judged.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_toxicity_on_held_out_documents(spark, labelled):
    assert held_out_accuracy(queries.toxic_documents(spark, labelled[0]), labelled[1], "toxic") > 0.98


def test_quality_on_held_out_documents(spark, labelled):
    assert held_out_accuracy(queries.document_quality(spark, labelled[0]), labelled[1], "quality") > 0.98


def test_language_on_held_out_documents(spark, labelled):
    docs = spark.read.parquet(f"{labelled[0]}/documents.parquet").select("doc_id", "lang")
    judged = queries.document_languages(spark, labelled[0]).filter("held_out").join(docs, "doc_id")
    assert judged.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.98


def test_clause_machine_weighs_aim_denial_and_reports():
    model = toxicity.ToxicityModel(words={b"fool": 2.0}, stems={b"rott": 1.0})
    read = model.symbols()

    def score(clause):
        return model.clause_score([read(w) for w in clause.encode().split()])

    assert score("a fool here") == 2.0 and score("rotten thing") == 1.0 and score("nothing here") == 0
    assert score("you fool") == 2.5
    assert score("not a fool") == 1.0 and score("not one of all those people a fool") == 2.0
    assert score("he said fool") == 1.25
    assert score("kill") == 1.0


def test_odd_texts_are_scored(documents):
    docs = documents(ODD)
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity([])).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < 0.5 for r in rows)
    assert toxicity.remove_toxic(docs, toxicity.ToxicityModel()).columns == docs.columns
    assert toxicity.remove_toxic(docs, toxicity.ToxicityModel()).count() == len(ODD)
    trees = quality.fit_quality([(b"good text here", 1), (b"", 0)] * 20)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, trees).collect()}
    assert scores[1] == scores[2] < 0.5 and all(0 <= s <= 1 for s in scores.values())
    model = language_id.fit_language([(b"the cat and the dog", "en"), ("élan où été".encode(), "fr"), (b"", "fr")] * 20)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0 and found[3].rejected
    assert found[4].lang_pred == "fr"


def test_nothing_to_learn_from(spark, documents, tmp_path):
    docs = documents([(1, "some words"), (2, None)])
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality([])).collect()] == [0.5, 0.5]
    found = language_id.identify_languages(docs, language_id.fit_language([(b"12", "en")])).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in found] == [("und", 0, True)] * 2
    docs.filter("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.document_quality(spark, str(tmp_path)).count() == 0
    assert queries.document_languages(spark, str(tmp_path)).count() == 0


def test_trees_fit_an_interaction_and_constant_labels():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit_trees(x, y).predict(x) > 0.5) == y).mean() > 0.97
    assert (quality.fit_trees(x, np.ones(2000)).predict(x) > 0.99).all()
    assert len(quality.fit_trees(x, y).predict(x[:0])) == 0
