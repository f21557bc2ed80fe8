"""Exact evaluation metrics over tables of (group, label, prediction, score).

Every metric is one partial + final hash aggregate grouped by the caller's
columns (a model key, a method). AUC is exact: rows are ranked by score with
:func:`tamiz.operators.ordering.exact_rank` and the Mann-Whitney rank sum
uses mid-ranks, which counts a tie as one half.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tamiz.operators.ordering import running_sum
from tamiz.profile import DEFAULT_PROFILE, Profile


def _div(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(rows: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and n per group, in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    return rows.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(rows: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows per group, (label, prediction) in {0,1}², zero cells included."""
    c = confusion_counts(rows, by, label, prediction)
    cells = F.array(*[
        F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(name).alias("n"))
        for y, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    return c.select(*by, F.inline(cells))


def metrics_from_counts(c: DataFrame, by: list[str]) -> DataFrame:
    """accuracy and class-1 precision, recall, F1 from confusion counts; 0/0 is 0."""
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        c.withColumns({"accuracy": _div(F.col("tp") + F.col("tn"), F.col("n")),
                       "precision": precision, "recall": recall})
        .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .select(*by, "n", "accuracy", "precision", "recall", "f1")
    )


def classification_metrics(rows: DataFrame, by: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """n, accuracy, precision, recall and F1 per group."""
    return metrics_from_counts(confusion_counts(rows, by, label, prediction), by)


def classification_report(rows: DataFrame, by: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'."""
    c = confusion_counts(rows, by, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))

    def f1(p, r):
        return _div(2 * p * r, p + r)

    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    c = c.withColumns({"p1": p1, "r1": r1, "p0": p0, "r0": r0, "s1": s1, "s0": s0})
    c = c.withColumns({"f1_1": f1(F.col("p1"), F.col("r1")), "f1_0": f1(F.col("p0"), F.col("r0")),
                       "acc": _div(tp + tn, n)})

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")

    def weighted(a, b):
        return _div(a * S0 + b * S1, S0 + S1)

    rows_ = F.array(
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1, S1),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), n),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, n),
        row("weighted avg", weighted(P0, P1), weighted(R0, R1), weighted(F0, F1), n),
    )
    return c.select(*by, F.inline(rows_))


def roc_auc(rows: DataFrame, by: list[str], label: str = "label", score: str = "probability") -> DataFrame:
    """Exact AUC per group (ties half); NULL when a group lacks positives or negatives.

    Rows are first combined per distinct (group, score) into positive and
    negative counts, so a score held by many rows is one row. A running sum of
    negatives over ascending scores then gives, for each score, the negatives
    below it: AUC = Σ pos · (neg_below + neg / 2) / (n+ · n−), kept in
    integers (doubled) until the final division.
    """
    y = F.col(label)
    ties = rows.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    cum = running_sum(ties, by, ["_s"], "_neg", "_cum")
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("_pos") * (2 * (F.col("_cum") - F.col("_neg")) + F.col("_neg"))).alias("_twice"),
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
    )
    npos, nneg = F.col("n_pos"), F.col("n_neg")
    auc = F.when((npos > 0) & (nneg > 0),
                 F.col("_twice").cast("double") / (2.0 * npos.cast("double") * nneg.cast("double")))
    return agg.select(*by, npos.cast("bigint").alias("n_pos"), nneg.cast("bigint").alias("n_neg"), auc.alias("auc"))


def roc_auc_ovr(rows: DataFrame, by: list[str], label: str, scores: str, n_classes: int) -> DataFrame:
    """Macro one-versus-rest AUC: ``scores`` is an array of per-class probabilities.

    Each class becomes a binary problem (label == class against its score),
    scored by :func:`roc_auc`; the result is the mean over classes whose AUC
    is defined, with the per-class values alongside.
    """
    exploded = rows.select(*by, F.col(label).alias("_label"),
                           F.posexplode(F.col(scores)).alias("class_index", "_p"))
    exploded = exploded.filter(F.col("class_index") < n_classes).withColumn(
        "_y", (F.col("_label") == F.col("class_index")).cast("int"))
    per_class = roc_auc(exploded, [*by, "class_index"], "_y", "_p")
    return per_class.groupBy(*by).agg(
        F.avg("auc").alias("macro_auc"),
        F.count("auc").alias("n_classes_defined"),
        F.sort_array(F.collect_list(F.struct("class_index", "auc"))).alias("per_class"),
    )


def threshold_search(rows: DataFrame, by: list[str], label: str = "label", score: str = "probability",
                     lo: int = 5, hi: int = 95) -> DataFrame:
    """Accuracy and confusion counts at cut-offs lo/100 … hi/100; the best one per group.

    A row is predicted 1 at t when score ≥ t. Each row is reduced to the index
    k of the highest cut-off it passes (exact double comparisons), counted per
    (group, label, k) — at most 2 · 101 cells per group — and the 91 cut-offs
    are then read off these small histograms. ``is_best``: highest accuracy,
    ties to the smallest cut-off.
    """
    s = F.col(score)
    k0 = F.least(F.greatest(F.floor(s * 100), F.lit(0)), F.lit(100)).cast("int")
    k = (k0 + F.when((k0 < 100) & (s >= (k0 + 1) / F.lit(100.0)), 1).otherwise(0)
         - F.when((k0 > 0) & (s < k0 / F.lit(100.0)), 1).otherwise(0))
    hist = (rows.select(*by, F.col(label).alias("y"), k.alias("k"))
            .groupBy(*by, "y", "k").agg(F.count(F.lit(1)).alias("c"))
            .groupBy(*by).agg(F.collect_list(F.struct("y", "k", "c")).alias("h")))

    def total(i, cond):
        return F.aggregate("h", F.lit(0).cast("bigint"),
                           lambda acc, x: acc + F.when(cond(x, i), x["c"]).otherwise(F.lit(0).cast("bigint")))

    grid = F.transform(F.sequence(F.lit(lo), F.lit(hi)), lambda i: F.struct(
        F.round(i / F.lit(100.0), 2).alias("threshold"),
        total(i, lambda x, i: (x["y"] == 1) & (x["k"] >= i)).alias("tp"),
        total(i, lambda x, i: (x["y"] == 0) & (x["k"] >= i)).alias("fp"),
        total(i, lambda x, i: (x["y"] == 1) & (x["k"] < i)).alias("fn"),
        total(i, lambda x, i: (x["y"] == 0) & (x["k"] < i)).alias("tn"),
    ))
    out = hist.select(*by, F.inline(grid))
    out = out.withColumn("accuracy", _div(F.col("tp") + F.col("tn"),
                                          F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")))
    w = Window.partitionBy(*by).orderBy(F.desc("accuracy"), F.asc("threshold"))
    return out.withColumn("is_best", F.row_number().over(w) == 1)


def label_distribution(df: DataFrame, by: list[str], label: str) -> DataFrame:
    """Count and percentage (half-even, 2 decimals) of each label value per group, NULL included."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return (counts.withColumn("pct", F.bround(100.0 * F.col("n") / total, 2))
            .orderBy(*by, F.desc("n"), F.asc_nulls_first(label)))


def leaderboard(metrics: DataFrame, auc: DataFrame, by: list[str], digits: int = 4) -> DataFrame:
    """One row per group with accuracy, precision, recall, F1 and AUC rounded half-up."""
    j = metrics.join(auc.select(*by, F.col("auc").alias("roc_auc")), by, "left")
    cols = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    return (j.select(*by, *[F.round(F.col(c), digits).alias(c) for c in cols])
            .orderBy(F.desc_nulls_last("roc_auc"), *by))


def tag_outcomes(rows: DataFrame, label: str = "label", prediction: str = "prediction",
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Label names, correctness and outcome type for each scored row."""
    y, p = F.col(label), F.col(prediction)

    def name(c):
        return F.when(c == 1, F.lit(profile.positive)).when(c == 0, F.lit(profile.negative))

    kind = (F.when((y == 1) & (p == 1), "true_positive").when((y == 0) & (p == 1), "false_positive")
            .when((y == 1) & (p == 0), "false_negative").when((y == 0) & (p == 0), "true_negative")
            .otherwise("unknown"))
    return rows.withColumns({"true_label": name(y), "predicted_label": name(p),
                             "is_correct": y == p, "prediction_type": kind})


def error_slices(outcomes: DataFrame) -> DataFrame:
    """False positives, false negatives and all incorrect rows, tagged by ``slice``."""
    wrong = outcomes.filter(~F.col("is_correct"))
    slices = F.array(F.col("prediction_type"), F.lit("incorrect"))
    return wrong.withColumn("slice", F.explode(slices))


def macro_metrics(counts: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction",
                  n: str = "n") -> tuple[DataFrame, DataFrame]:
    """Metrics of any number of classes from a confusion matrix with one row per non-empty cell.

    Returns the per-class report (precision, recall, f1, support of each class
    that occurs as label or prediction) and, per group, n, accuracy and the
    unweighted means over those classes. 0/0 counts as 0.
    """
    hit = F.when(F.col(label) == F.col(prediction), F.col(n)).otherwise(0)
    sides = counts.select(*by, F.inline(F.array(
        F.struct(F.col(label).alias("class"), F.col(n).alias("support"), F.lit(0).cast("long").alias("predicted"),
                 hit.cast("long").alias("hits")),
        F.struct(F.col(prediction).alias("class"), F.lit(0).cast("long").alias("support"), F.col(n).alias("predicted"),
                 F.lit(0).cast("long").alias("hits")))))
    sums = sides.groupBy(*by, "class").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "hits")])
    precision, recall = _div(F.col("hits"), F.col("predicted")), _div(F.col("hits"), F.col("support"))
    report = sums.select(*by, "class", precision.alias("precision"), recall.alias("recall"),
                         _div(2 * F.col("hits"), F.col("predicted") + F.col("support")).alias("f1"), "support", "hits")
    macro = report.groupBy(*by).agg(
        F.sum("support").alias("n"), (F.sum("hits") / F.sum("support")).alias("accuracy"),
        *[F.avg(c).alias(c) for c in ("precision", "recall", "f1")])
    return report.drop("hits"), macro


def write_error_slices(slices: DataFrame, path: str, by: list[str]) -> None:
    """One folder per slice and group value, in a single partitioned write."""
    slices.write.mode("errorifexists").partitionBy("slice", *by).parquet(path)


def sign_test(only_a: Column, only_b: Column) -> Column:
    """Exact two-sided sign test: how likely so uneven a split of ``only_a + only_b`` fair coin tosses is."""
    @F.pandas_udf("double")
    def p_value(a: pd.Series, b: pd.Series) -> pd.Series:
        import math

        def one(x: int, y: int) -> float:
            tosses, fewer = x + y, min(x, y)
            top = math.exp(math.lgamma(tosses + 1) - math.lgamma(fewer + 1) - math.lgamma(tosses - fewer + 1)
                           - tosses * math.log(2))
            total = term = 1.0
            for heads in range(fewer, 0, -1):  # each smaller count of heads, relative to the largest
                term *= heads / (tosses - heads + 1)
                total += term
                if term < 1e-18 * total:
                    break
            return round(min(1.0, 2 * top * total), 12)  # the logarithms leave an error in the last digits
        return pd.Series([one(int(x), int(y)) for x, y in zip(a, b)], dtype="float64")
    return p_value(only_a, only_b)


def model_pairs(rows: DataFrame, id_col: str = "post_id", model: str = "model_key") -> DataFrame:
    """Every two models compared on the rows that both have scored.

    The models of one row are gathered, of which there are few, and paired
    there; the pairs are counted with partial aggregation, so the scores are
    shuffled once.
    """
    right = (F.col("prediction") == F.col("label")).alias("right")
    scored = rows.groupBy(id_col).agg(F.collect_list(F.struct(F.col(model).alias("model"), right)).alias("_m"))
    pairs = scored.select(F.explode("_m").alias("a"), "_m").select("a", F.explode(
        F.filter("_m", lambda other: other["model"] > F.col("a.model"))).alias("b"))
    a, b = F.col("a.right"), F.col("b.right")
    counted = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(a & b).alias("n_both_right"), F.count_if(a & ~b).alias("n_only_a"),
        F.count_if(~a & b).alias("n_only_b"), F.count_if(~a & ~b).alias("n_both_wrong"))
    return counted.withColumns({
        "accuracy_gain": (F.col("n_only_a") - F.col("n_only_b")) / F.col("n"),
        "p_value": F.round(sign_test(F.col("n_only_a"), F.col("n_only_b")), 6)})
