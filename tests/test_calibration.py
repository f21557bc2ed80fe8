"""Calibration against pooling in plain Python with exact fractions."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

from tamiz.operators.calibration import calibration_steps


def plain_steps(rows):
    """The least-squares fit by its min-max formula over distinct scores."""
    at = defaultdict(lambda: [0, 0])
    for score, label in rows:
        at[score][0] += 1
        at[score][1] += label
    scores = sorted(at)
    share = lambda i, j: Fraction(sum(at[s][1] for s in scores[i:j + 1]), sum(at[s][0] for s in scores[i:j + 1]))
    values = [max(min(share(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k in range(len(scores))]
    steps = []
    for value in sorted(set(values)):
        inside = [s for s, v in zip(scores, values) if v == value]
        steps.append((inside[0], inside[-1], sum(at[s][0] for s in inside), sum(at[s][1] for s in inside), float(value)))
    return steps


def test_steps_match_plain_python(spark):
    rng = random.Random(3)
    rows = {model: [(round(rng.random(), digits), int(rng.random() < 0.5)) for _ in range(size)]
            for model, digits, size in (("a", 2, 300), ("A", 1, 40), ("one", 3, 1))}
    rows["falling"] = [(i / 10, int(i < 5)) for i in range(10)]
    rows["rising"] = [(i / 10, int(i >= 5)) for i in range(10)]
    table = [(m, *r) for m, own in rows.items() for r in own] + [("a", None, 1), ("a", float("nan"), 1), ("none", None, 0)]
    got = calibration_steps(spark.createDataFrame(table, "model_key string, probability double, label int").repartition(5),
                            ["model_key"]).orderBy("model_key", "low").collect()
    assert {m: [tuple(r)[1:] for r in got if r.model_key == m] for m in rows} == {m: plain_steps(r) for m, r in rows.items()}
    assert {r.model_key for r in got} == set(rows)


def test_no_rows_give_no_steps(spark):
    assert calibration_steps(spark.createDataFrame([], "m string, probability double, label int"), ["m"]).count() == 0
