"""A lemma dictionary that also covers words of the posts which the given one lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions import text as T
from tamiz.operators.lemma_rules import ending_rules, learned_lemmas
from tamiz.plans.intake import POSTS_TEXT
from tamiz.session import cut_lineage, work_folder
from tamiz.sources.tables import read_table


def lemmatize_unseen_words(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The lemma learned for every entry of the form dictionary and for every word of the posts that it lacks.

    An entry's own lemma has no part in what is learned for it, so entries show how good the lemmas of new words are.
    ``<output>/dictionary`` holds the extended dictionary, with the given lemmas for entries, ready for
    ``text_jobs.lemmatize``; ``<output>/accuracy`` the share of entries whose lemma was found.
    """
    forms = read_table(spark, folder, "lemma_forms")
    entries = forms.filter(~F.col("is_punct") & (F.col("form") != "")).select("form", "pos", F.lower("lemma").alias("lemma"))
    tokens = read_table(spark, folder, "posts").select(F.explode(T.whitespace_tokens(T.clean_text(POSTS_TEXT))).alias("form"))
    new = tokens.filter(~F.startswith("form", F.lit("#"))).distinct().join(forms.select("form"), "form", "left_anti")
    words = entries.unionByName(new.select("form", F.lit(None).cast("string").alias("pos"), F.lit(None).cast("string").alias("lemma")))
    learned = learned_lemmas(words, cut_lineage(ending_rules(entries)))
    given = entries.select("form", F.col("lemma").alias("given"))
    result = cut_lineage(learned.join(given, "form", "left"))

    out = output or work_folder(spark, "lemmatize_unseen_words")
    result.select("form", F.coalesce("given", "learned").alias("lemma"), "pos", F.lit(False).alias("is_punct")).unionByName(
        forms.filter("is_punct").select("form", "lemma", "pos", "is_punct")).write.parquet(f"{out}/dictionary")
    result.filter("given IS NOT NULL").agg(
        F.count(F.lit(1)).alias("entries"), F.avg((F.col("given") == F.col("learned")).cast("int")).alias("found")).write.parquet(
        f"{out}/accuracy")
    return result.select("form", "pos", F.col("given").isNotNull().alias("known"), F.col("learned").alias("lemma"))
