"""Text cleaning: worked examples, and laws that hold for any text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.functions.text import (clean_text, is_invalid_text, normalize_whitespace, remove_mentions, remove_urls,
                                  repair_mojibake, strip_text)
from tamiz.operators import tfidf


# Made-up post texts and what is left of them: blanks, null words, URLs, mentions, mojibake, emoji, odd spaces.
CLEANED = [
    (None, ""), ("", ""), ("   ", ""), ("\t\n", ""), ("NaN", "nan"), (" null ", "null"), ("None", "none"),
    ("nulo", "nulo"), ("0", "0"),
    ("Hola   MUNDO\tcon\ttabs\ny saltos", "hola mundo con tabs y saltos"),
    ("mira https://x.test/a?b=1 y www.algo.test/pág ok", "mira y ok"),
    ("awww.x sigue", "a sigue"),
    ("escribe a luz@correo.test o @ana_1 ya", "escribe a luz test o ya"),
    ("#ProAna #día1 ¡¡no!! ¿qué? 100% _guion_", "#proana #día1 no qué 100 _guion_"),
    ("Ã¡rbol y niÃ±o", "árbol y niño"),  # UTF-8 read as Latin-1: repairs
    ("â€œcomillasâ€\x9d mal", "â œcomillasâ mal"),  # Windows-1252 damage: stays
    ("emoji 😀 y más 🙂", "emoji y más"),
    ("acentos: canción, pingüino, ÑANDÚ", "acentos canción pingüino ñandú"),
    ("a\u00a0b\u2003c\u3000d", "a b c d"),  # non-breaking and wide spaces
    ("x" * 5000 + " fin", "x" * 5000 + " fin"),
]
ODD_TEXTS = [t for t, _ in CLEANED]


@pytest.fixture(scope="module")
def odd_frame(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, t string")


def test_clean_text_examples(odd_frame):
    got = {r.id: r.c for r in odd_frame.select("id", clean_text("t").alias("c")).collect()}
    assert got == {i: cleaned for i, (_, cleaned) in enumerate(CLEANED)}


def test_clean_text_laws(odd_frame):
    for r in odd_frame.select(clean_text("t").alias("c")).collect():
        c = r.c
        assert c == c.lower()
        assert c == c.strip()
        assert "  " not in c


def test_repair_is_all_or_nothing(spark):
    words = ["árbol", "niño", "pingüino", "Ñandú", "plain"]
    damaged = [w.encode("utf-8").decode("latin-1") for w in words]
    df = spark.createDataFrame([(d,) for d in damaged] + [("ok “quoted” árbol",), (None,)], "t string")
    got = [r.r for r in df.select(repair_mojibake("t").alias("r")).collect()]
    assert got[:5] == words
    assert got[5] == "ok “quoted” árbol"
    assert got[6] == ""


def test_scrub_steps_are_separate(spark):
    df = spark.createDataFrame([("ver http://a.b y @yo  ahora\t ",)], "t string")
    r = df.select(remove_urls("t").alias("u"), remove_mentions("t").alias("m"),
                  normalize_whitespace("t").alias("w")).first()
    assert r.u == "ver   y @yo  ahora\t "
    assert r.m == "ver http://a.b y    ahora\t "
    assert r.w == "ver http://a.b y @yo ahora"


def test_invalid_text(odd_frame):
    got = {r.id: r.bad for r in odd_frame.select("id", is_invalid_text("t").alias("bad")).collect()}
    expected = {i: (t is None or t.strip().lower() in ("", "nan", "none", "null")) for i, t in enumerate(ODD_TEXTS)}
    assert got == expected


def test_strip_text_unicode(spark):
    df = spark.createDataFrame([(" \t hola  ",)], "t string")
    assert df.select(strip_text("t").alias("s")).first().s == "hola"


# Letters, digits, Spanish punctuation, spaces and a few emoji; code points whose
# Unicode class changed between Java and Python versions are left out.
ALPHABET = st.sampled_from(list("abcñáéíóúüABCÑÁÉ019_ #@.:/-¡!¿?,\t\n") + ["http", "www.", "😀", "Ã±", " "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=20))
def test_clean_text_property(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = df.select("t", clean_text("t").alias("c")).select("t", "c", clean_text("c").alias("again")).collect()
    for t, c, again in rows:
        assert again == c == c.strip().lower()
        assert all(x.isalnum() or x in "_# " for x in c) and "  " not in c
        if not any(x in t for x in ("http", "www.", "@", "Ã")):
            assert c.replace(" ", "") == "".join(x for x in t.lower() if x.isalnum() or x in "_#")


def test_no_python_udf_in_cleaning(odd_frame):
    plan = odd_frame.select(clean_text("t"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_terms_are_counted_in_tasks_sized_by_rows(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "ROWS_PER_TASK", 10)
    texts = spark.range(100).selectExpr("id", "'una casa una' AS clean_text")
    counted = tfidf.term_frequencies(texts, "id")
    assert counted.rdd.getNumPartitions() == 11
    assert counted.filter("id = 7").orderBy("term").select("term", "tf").collect() == [
        ("casa", 1), ("casa una", 1), ("una", 2), ("una casa", 1)]
