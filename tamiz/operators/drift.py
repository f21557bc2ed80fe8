"""How far the words of one month lie from those of a reference corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import whitespace_tokens


def utc_month(at: str) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session's time zone; '' for NULL."""
    return F.coalesce(F.date_format(F.to_utc_timestamp(F.col(at), F.current_timezone()), "yyyy-MM"), F.lit(""))


def _word_counts(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.select(*keys, F.explode(whitespace_tokens("clean_text")).alias("word")).groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("n"))


def monthly_drift(texts: DataFrame, reference: DataFrame) -> DataFrame:
    """``month``, ``divergence``, ``new_words`` of ``texts`` (month, clean_text) against ``reference`` (clean_text).

    ``divergence`` is the Jensen-Shannon divergence in bits between the two distributions of words, from 0 (all shares
    agree) to 1 (no word in common); NULL if the reference has no words. ``new_words`` counts the month's distinct words
    that the reference lacks. Months without words have no row.
    """
    known = _word_counts(reference)
    n_known = known.agg(F.sum("n")).first()[0]
    counts = _word_counts(texts, "month")
    totals = counts.groupBy("month").agg(F.sum("n").alias("n_month"))
    both = counts.join(known.select("word", F.col("n").alias("n_ref")), "word", "left").join(F.broadcast(totals), "month")
    p, q = F.col("n") / F.col("n_month"), F.coalesce("n_ref", F.lit(0)) / F.lit(float(n_known or 1))
    middle = (p + q) / 2
    part = p * F.log2(p / middle) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)
    # A word that only the reference has adds its whole share, as log2(q / (q / 2)) is 1.
    divergence = (F.sum(part) + 1 - F.sum(q)) / 2
    return both.groupBy("month").agg(
        F.when(F.lit(bool(n_known)), F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.round(divergence, 12)))).alias("divergence"),
        F.count_if(F.col("n_ref").isNull()).alias("new_words"))
