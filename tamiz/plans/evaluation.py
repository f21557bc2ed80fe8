"""Evaluation jobs over stored model scores and the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.text import strip_text, word_count
from tamiz.operators import calibration, metrics, scores
from tamiz.plans.intake import POSTS_TEXT, prepared_posts, split_posts
from tamiz.profile import DEFAULT_PROFILE, Profile
from tamiz.session import cut_lineage, work_folder
from tamiz.sources.tables import read_back, read_table

BY_MODEL = ["model_key"]


def scored_posts(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest score per (post, model) for labelled posts with a probability, with label and prediction."""
    prepared = prepared_posts(spark, folder)
    return scores.scored_rows(read_table(spark, folder, "model_scores"), prepared, keep=keep)


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, counts of (true label, prediction), zero cells included."""
    return metrics.confusion_matrix(scored_posts(spark, folder), BY_MODEL)


def compare_model_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which of two models is right more often on the posts that both scored, and whether chance explains it."""
    return metrics.model_pairs(scored_posts(spark, folder, keep=("post_id",)))


def classification_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, n, accuracy and class-1 precision, recall and F1."""
    return metrics.classification_metrics(scored_posts(spark, folder), BY_MODEL)


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, per-class rows plus accuracy, macro and weighted averages."""
    return metrics.classification_report(scored_posts(spark, folder), BY_MODEL)


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, exact AUC of probability against the true label."""
    return metrics.roc_auc(scored_posts(spark, folder), BY_MODEL)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, ranges of its probability with the share of posts in them that are really positive."""
    return calibration.calibration_steps(scored_posts(spark, folder), BY_MODEL).select(
        *BY_MODEL, "low", "high", "n", "n_pos", "calibrated")


def threshold_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, confusion counts and accuracy at 91 cut-offs and the best one."""
    return metrics.threshold_search(scored_posts(spark, folder), BY_MODEL)


def label_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, count and share of each stored predicted label, NULL included."""
    return metrics.label_distribution(read_table(spark, folder, "model_scores"), BY_MODEL, "predicted_label")


def model_leaderboard_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per model with five metrics at 4 decimals, saved as a JSON summary table."""
    rows = scored_posts(spark, folder).cache()
    board = metrics.leaderboard(metrics.classification_metrics(rows, BY_MODEL), metrics.roc_auc(rows, BY_MODEL),
                                BY_MODEL)
    out = output or work_folder(spark, "model_leaderboard")
    board.coalesce(1).write.mode("errorifexists").json(out)
    rows.unpersist()
    return (spark.read.schema("model_key string, accuracy double, precision double, recall double, "
                              "f1 double, roc_auc double").json(out)
            .orderBy(F.desc_nulls_last("roc_auc"), "model_key"))


def tag_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome tags and text lengths of every scored labelled post."""
    rows = scored_posts(spark, folder, keep=("clean_text",))
    raw = read_table(spark, folder, "posts").select("post_id", F.length(POSTS_TEXT).cast("int").alias("text_length_chars"))
    tagged = metrics.tag_outcomes(rows).join(raw, "post_id")
    return tagged.select("model_key", "post_id", "true_label", "predicted_label", "probability", "is_correct",
                         "prediction_type", "text_length_chars",
                         word_count("clean_text").cast("int").alias("text_length_words"))


def error_slices_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """False positives, false negatives and all incorrect rows per model, one folder each."""
    slices = metrics.error_slices(tag_outcomes_job(spark, folder)).select(
        "slice", "model_key", "post_id", "probability", "true_label", "predicted_label")
    out = output or work_folder(spark, "error_slices")
    metrics.write_error_slices(slices, out, BY_MODEL)
    return read_back(slices, out)


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's latest probability and label from every model that scored it."""
    return scores.compare_models(read_table(spark, folder, "model_scores"))


def decide_labels_job(spark: SparkSession, folder: str, high: float = 0.70, low: float = 0.35) -> DataFrame:
    """Three-way label, numeric and forced label, and confidence of every stored score."""
    return scores.decide_labels(read_table(spark, folder, "model_scores"), high, low)


def evaluate_model(spark: SparkSession, folder: str, model_key: str = "hybrid_logreg",
                   output: str | None = None) -> DataFrame:
    """Metrics of one model's bare scores on the validation part, with outcomes and error slices.

    Outcome rows and error slices are written below ``output``; the returned
    table has one row per metric.
    """
    val = split_posts(spark, folder).filter(F.col("split") == "val").select("post_id")
    rows = (scored_posts(spark, folder, keep=("clean_text",))
            .filter(F.col("model_key") == model_key).join(val, "post_id")).cache()
    out = output or work_folder(spark, "evaluate_model")
    outcomes = metrics.tag_outcomes(rows)
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    metrics.write_error_slices(metrics.error_slices(outcomes), f"{out}/error_slices", BY_MODEL)
    counts = metrics.confusion_counts(rows, BY_MODEL)
    m = metrics.metrics_from_counts(counts, BY_MODEL).join(counts.drop("n"), BY_MODEL)
    auc = metrics.roc_auc(rows, BY_MODEL)
    j = m.join(auc, BY_MODEL, "left")
    names = ["n", "accuracy", "precision", "recall", "f1", "roc_auc", "tp", "fp", "fn", "tn"]
    src = {"roc_auc": "auc"}
    result = j.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(src.get(n, n)).cast("double").alias("value")) for n in names])))
    if rows.isEmpty():
        spark_ = rows.sparkSession
        result = spark_.createDataFrame([(n, 0.0 if n != "roc_auc" else None) for n in names],
                                        "metric string, value double")
    return result


def evaluate_multiclass(spark: SparkSession, folder: str, output: str | None = None,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per three-class model: accuracy, macro precision, recall and F1, and one-versus-rest AUC.

    Judges each post's latest scores against the reviewer's class; rows without
    a known class or three finite scores are set aside. The confusion matrix and
    the per-class report go to ``<output>/confusion`` and ``<output>/report``.
    """
    out = output or work_folder(spark, "evaluate_multiclass")
    classes = F.array(*[F.lit(c) for c in (profile.positive, profile.negative, profile.abstain)])
    given = F.col("class_scores")
    finite = F.forall(given, lambda s: s.isNotNull() & ~F.isnan(s) & (F.abs(s) < float("inf")))
    latest = scores.latest_per_key(read_table(spark, folder, "triage_scores"), ["post_id", "model_key"],
                            ["scored_at", "score_id"], ["reviewed_class", "class_scores"])
    rows = latest.filter(F.array_contains(classes, F.col("reviewed_class")) & (F.size(given) == 3) & finite).select(
        "model_key", (F.array_position(classes, F.col("reviewed_class")) - 1).cast("int").alias("label"),
        (F.array_position(given, F.array_max(given)) - 1).cast("int").alias("prediction"), given.alias("scores"))
    rows = cut_lineage(rows)
    counts = rows.groupBy("model_key", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    report, macro = metrics.macro_metrics(counts, BY_MODEL)
    counts.write.mode("errorifexists").parquet(f"{out}/confusion")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    auc = metrics.roc_auc_ovr(rows, BY_MODEL, "label", "scores", 3).select(
        "model_key", F.when(F.col("n_classes_defined") == 3, F.col("macro_auc")).alias("roc_auc"))
    return macro.join(auc, "model_key", "left").select(
        "model_key", "n", "accuracy", "precision", "recall", "f1", "roc_auc")


def three_way_scores(p: Column) -> Column:
    """Class scores [negative, positive, abstain] from a positive-class probability.

    The abstain score peaks at p = 0.5 (1 − |2p − 1|); the three are divided by
    their sum so that each row is a distribution.
    """
    raw = [F.lit(1.0) - p, p, F.lit(1.0) - F.abs(F.lit(2.0) * p - F.lit(1.0))]
    total = raw[0] + raw[1] + raw[2]
    return F.array(*[r / total for r in raw])


def roc_auc_ovr_job(spark: SparkSession, folder: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per model, macro one-versus-rest AUC over the three classes negative, positive and abstain.

    The true class is the post's class stripped and lowercased, kept when it
    is one of the three; each model's latest probability is turned into three
    class scores by :func:`three_way_scores`.
    """
    posts = read_table(spark, folder, "posts")
    cls = F.lower(strip_text("class"))
    index = (F.when(cls == profile.negative, 0).when(cls == profile.positive, 1)
             .when(cls == profile.abstain, 2))
    truth = posts.select("post_id", index.alias("label")).filter(F.col("label").isNotNull())
    latest = scores.latest_scores(read_table(spark, folder, "model_scores")).filter(F.col("probability").isNotNull())
    rows = latest.join(truth, "post_id").select("model_key", "label", three_way_scores(F.col("probability"))
                                                .alias("scores"))
    return metrics.roc_auc_ovr(rows, ["model_key"], "label", "scores", 3)
