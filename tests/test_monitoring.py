"""Drift and explanations: word shares in plain Python, and contributions that add up to the score."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tamiz.operators.drift import monthly_drift

TEXTS = [("2025-01", "a b b c"), ("2025-01", "#a d"), ("2025-02", "a b"), ("", "x y"), ("2025-03", ""), ("2025-02", "a b")]


def plain_divergence(own, other):
    p, q = ({w: n / sum(c.values()) for w, n in c.items()} for c in (own, other))
    parts = [(x[w], (p.get(w, 0) + q.get(w, 0)) / 2) for x in (p, q) for w in x]
    return sum(share * math.log2(share / middle) for share, middle in parts) / 2


@pytest.mark.parametrize("reference", [["a b", "b a"], ["a b c d e", "a"], []])
def test_drift_matches_plain_python(spark, reference):
    texts = spark.createDataFrame(TEXTS, "month string, clean_text string")
    posts = spark.createDataFrame([(t,) for t in reference], "clean_text string")
    got = {r.month: (r.divergence, r.new_words) for r in monthly_drift(texts, posts).collect()}
    months, known = defaultdict(Counter), Counter(w for t in reference for w in t.split())
    for month, text in TEXTS:
        months[month].update(text.split())
    assert got == {m: (pytest.approx(plain_divergence(c, known), abs=1e-11) if known else None, len(set(c) - set(known)))
                   for m, c in months.items() if c}
    if reference == ["a b", "b a"]:
        assert got["2025-02"] == (0, 0) and got[""] == (1, 2)
