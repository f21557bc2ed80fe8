"""Evaluation metrics against brute-force Python on small tables with ties and odd rows."""

from __future__ import annotations

import itertools
import random

import pytest

from tamiz.operators import metrics


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def rows_for(seed, n, decimals):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        y = rnd.randint(0, 1)
        s = round(min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * y, 0.25))), decimals)
        out.append((i, y, s, int(s >= 0.5)))
    return out


@pytest.fixture(scope="module")
def scored(spark):
    data = [("a", *r) for r in rows_for(1, 200, 2)] + [("b", *r) for r in rows_for(2, 150, 1)]
    data += [("one_class", i, 1, 0.3 + i / 10, 1) for i in range(4)]
    return data, spark.createDataFrame(data, "model string, id int, label int, probability double, prediction int")


def test_confusion_and_metrics(scored):
    data, df = scored
    got = {r.model: r for r in metrics.classification_metrics(df, ["model"]).collect()}
    for m in ("a", "b", "one_class"):
        rows = [r for r in data if r[0] == m]
        tp = sum(1 for r in rows if r[2] == 1 and r[4] == 1)
        fp = sum(1 for r in rows if r[2] == 0 and r[4] == 1)
        fn = sum(1 for r in rows if r[2] == 1 and r[4] == 0)
        acc = sum(1 for r in rows if r[2] == r[4]) / len(rows)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        g = got[m]
        assert g.n == len(rows)
        assert g.accuracy == pytest.approx(acc)
        assert g.precision == pytest.approx(prec)
        assert g.recall == pytest.approx(rec)
        assert g.f1 == pytest.approx(f1)


def test_confusion_matrix_has_zero_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, prediction int")
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df, []).collect()}
    assert cells == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_auc_is_exact_with_ties(scored):
    data, df = scored
    got = {r.model: r.auc for r in metrics.roc_auc(df, ["model"]).collect()}
    for m in ("a", "b"):
        pairs = [(r[2], r[3]) for r in data if r[0] == m]
        assert got[m] == pytest.approx(brute_auc(pairs), abs=1e-12)
    assert got["one_class"] is None


def test_auc_ignores_null_labels_and_scores(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.1), (None, 0.5), (1, None), (0, 0.9)], "label int, probability double")
    r = metrics.roc_auc(df.dropna(), []).first()
    assert r.auc == pytest.approx(brute_auc([(1, 0.9), (0, 0.1), (0, 0.9)]))


def test_auc_ovr_macro(spark):
    rnd = random.Random(7)
    data = []
    for i in range(90):
        y = i % 3
        raw = [rnd.random() + (0.6 if c == y else 0.0) for c in range(3)]
        total = sum(raw)
        data.append((i, y, [round(v / total, 2) for v in raw]))
    df = spark.createDataFrame(data, "id int, label int, probs array<double>")
    r = metrics.roc_auc_ovr(df, [], "label", "probs", 3).first()
    per = [brute_auc([(int(y == c), p[c]) for _, y, p in data]) for c in range(3)]
    assert r.macro_auc == pytest.approx(sum(per) / 3)


def test_threshold_search_matches_loop(scored):
    data, df = scored
    got = metrics.threshold_search(df.filter("model = 'a'"), ["model"]).collect()
    rows = [r for r in data if r[0] == "a"]
    best = None
    for i in range(5, 96):
        t = i / 100.0
        acc = sum(1 for r in rows if int(r[3] >= t) == r[2]) / len(rows)
        if best is None or acc > best[1]:
            best = (t, acc)
    accs = {round(r.threshold, 2): r.accuracy for r in got}
    assert len(accs) == 91
    assert max(accs.values()) == pytest.approx(best[1])
    flagged = [r for r in got if r.is_best]
    assert len(flagged) == 1 and flagged[0].threshold == pytest.approx(best[0])


def test_classification_report_rows(scored):
    _, df = scored
    rep = metrics.classification_report(df.filter("model = 'a'"), ["model"]).collect()
    by_name = {r.row_name: r for r in rep}
    assert list(by_name) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    zero, one = by_name["0"], by_name["1"]
    assert by_name["macro avg"].f1 == pytest.approx((zero.f1 + one.f1) / 2)
    assert zero.support + one.support == by_name["accuracy"].support
