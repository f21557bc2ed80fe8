"""Stratified split and folds, lexicon merge and substring matching."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tamiz.operators import lexicon, sampling


@pytest.fixture(scope="module")
def corpus(spark):
    data = [(i, 1 if i % 7 < 3 else 0) for i in range(1, 704)]
    return data, spark.createDataFrame(data, "post_id long, label int")


def test_split_keeps_class_shares(corpus):
    data, df = corpus
    split = sampling.stratified_split(df).collect()
    per = Counter((r.label, r.split) for r in split)
    sizes = Counter(lab for _, lab in data)
    for c, n in sizes.items():
        assert abs(per[(c, "val")] - n / 5) <= 1
    assert sum(per.values()) == len(data)


def test_split_is_seeded_and_partition_independent(corpus):
    _, df = corpus
    a = {r.post_id: r.split for r in sampling.stratified_split(df.repartition(1)).collect()}
    b = {r.post_id: r.split for r in sampling.stratified_split(df.repartition(7)).collect()}
    c = {r.post_id: r.split for r in sampling.stratified_split(df, seed=7).collect()}
    assert a == b
    assert a != c


def test_folds_balanced(corpus):
    _, df = corpus
    folds = sampling.stratified_folds(df).collect()
    per = Counter((r.label, r.fold) for r in folds)
    for c in (0, 1):
        sizes = [per[(c, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


# Made-up lexicon rows for the test, with case, padding, blanks and repeats.
LEXICON_ROWS = [
    (1, "risk", "vomitar", "base", 1), (2, "risk", "vomit", "base", 2), (3, "risk", "ayuno", "base", 3),
    (4, "Risk", "  Ayuno ", "custom", 1), (5, "risk", "   ", "custom", 2), (6, "risk", "atracón", "custom", 3),
    (7, "positive_safe", "me siento bien", "base", 1), (8, "generic_safe", "buenos días", "base", 1),
    (9, "negation_safe", "no quiero", "base", 1), (10, "risk", "VOMITAR", "custom", 4),
]


@pytest.fixture(scope="module")
def active(spark):
    df = spark.createDataFrame([(*r, None) for r in LEXICON_ROWS],
                               "term_id long, category string, term string, origin string, position int, added_at timestamp")
    return lexicon.merge_lexicon(df)


def test_merge_lexicon(active):
    rows = sorted((r.category, r.rank, r.term, r.origin) for r in active.collect())
    assert rows == [
        ("generic_safe", 1, "buenos días", "base"),
        ("negation_safe", 1, "no quiero", "base"),
        ("positive_safe", 1, "me siento bien", "base"),
        ("risk", 1, "vomitar", "base"), ("risk", 2, "vomit", "base"), ("risk", 3, "ayuno", "base"),
        ("risk", 4, "atracón", "custom"),
    ]


def test_lexicon_match_counts_distinct_substrings(spark, active):
    terms = lexicon.active_terms(active)
    texts = ["quiero vomitar vomitar", "ayunoooo", "", "buenos días, no quiero", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {(r.id, r.category): r.n_terms for r in lexicon.lexicon_match(df, "t", terms, keep=("id",)).collect()}
    for i, t in enumerate(texts):
        for cat, ts in terms.items():
            expected = sum(1 for x in ts if t is not None and x in t)
            assert (got[(i, cat)] or 0) == expected, (t, cat)
    assert got[(0, "risk")] == 2  # nested terms each count, repeats do not


def test_keyword_score(spark, active):
    terms = lexicon.active_terms(active)
    df = spark.createDataFrame([(1, "Quiero VOMITAR"), (2, "hola"), (3, None)], "id int, t string")
    got = {r.id: (r.label, r.risk_score) for r in lexicon.keyword_score(df, "t", terms["risk"]).collect()}
    assert got == {1: ("anorexia", 0.92), 2: ("control", 0.08), 3: ("control", 0.08)}


def test_a_filter_works_a_text_out_once_not_once_per_term(spark):
    from tamiz.functions.text import clean_text
    from tamiz.plans.text_jobs import gate_flags

    terms = {"risk": [f"riesgo{n}" for n in range(30)], "positive_safe": ["calma"]}
    rows = spark.createDataFrame([(1, "CALMA"), (2, "calma, riesgo7"), (3, "nada"), (4, None)], "id int, raw string")
    flagged = gate_flags(rows.select("id", clean_text("raw").alias("clean_text")), terms)
    open_rows = flagged.filter(~F.col("gated")).select("id", "has_risk")
    assert sorted(map(tuple, open_rows.collect())) == [(2, True), (3, False), (4, False)]
    plan = open_rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(lambda" in plan and "Contains(trim" not in plan
