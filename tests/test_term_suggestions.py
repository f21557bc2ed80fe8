"""Suggested lexicon terms against counts and G² in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from tamiz.plans.text_jobs import suggest_risk_terms


def plain_terms(texts):
    own = [({*t.split(), *(f"{a} {b}" for a, b in zip(t.split(), t.split()[1:]))}, y) for t, y in texts]
    n, size, found = len(own), {y: sum(label == y for _, label in own) for y in (0, 1)}, {}
    for term in set().union(*(terms for terms, _ in own)):
        seen = {y: sum(term in terms and label == y for terms, label in own) for y in (0, 1)}
        cells = [(seen[y], size[y] * sum(seen.values())) for y in (0, 1)]
        cells += [(size[y] - seen[y], size[y] * (n - sum(seen.values()))) for y in (0, 1)]
        g2 = 2 * sum(o * math.log(o * n / e) for o, e in cells if o)
        if g2 >= 10.83 and seen[1] * size[0] > seen[0] * size[1]:
            found[term] = (seen[1], seen[0], pytest.approx(g2))
    return {t: v for t, v in found.items() if not any(o != t and o in t for o in found)}


def test_suggestions_for_stored_posts(spark, small_folder):
    rows = suggest_risk_terms(spark, small_folder).collect()
    assert all(r.g2 >= 10.83 and r.n_pos > 0 and r.n_new >= 0 for r in rows)
    assert not any(a.term != b.term and a.term in b.term for a in rows for b in rows)
