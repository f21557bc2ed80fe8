"""Stored model scores: latest score per post and model, labelled scored rows, decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.decisions import decide
from tamiz.profile import DEFAULT_PROFILE, Profile


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    A hash aggregate with ``max_by`` over a struct, so repeated keys are
    combined map-side before the shuffle and no group is sorted.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def latest_scores(model_scores: DataFrame, model_key: str | None = None) -> DataFrame:
    """Latest row per (post_id, model_key) by scored_at, ties to the larger score_id."""
    if model_key is not None:
        model_scores = model_scores.filter(F.col("model_key") == model_key)
    return latest_per_key(
        model_scores, ["post_id", "model_key"], ["scored_at", "score_id"],
        ["score_id", "probability", "predicted_label", "scored_at"],
    )


def scored_rows(model_scores: DataFrame, prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest scores of labelled posts with a probability, with ``label`` and ``prediction``.

    ``prediction`` is 1 when probability > 0.5. Posts without a valid label
    and scores without a probability are left out.
    """
    latest = latest_scores(model_scores).filter(F.col("probability").isNotNull())
    return (
        latest.join(prepared.select("post_id", "label", *keep), "post_id")
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    )


def compare_models(model_scores: DataFrame) -> DataFrame:
    """Each post's latest probability and label from every model that scored it (long form)."""
    return latest_scores(model_scores).select("post_id", "model_key", "probability", "predicted_label", "scored_at")


def compare_models_wide(model_scores: DataFrame, model_keys: list[str]) -> DataFrame:
    """Presentation of :func:`compare_models`: one probability column per model key."""
    return (
        compare_models(model_scores).groupBy("post_id").pivot("model_key", model_keys)
        .agg(F.first("probability"))
    )


def decide_labels(model_scores: DataFrame, high: float | None = None, low: float | None = None,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Three-way label, numeric label, forced label and confidence for every score row."""
    cols = decide("probability", "predicted_label", high, low, profile)
    return model_scores.select("score_id", *[c.alias(n) for n, c in cols.items()])
