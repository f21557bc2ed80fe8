"""Feature jobs over the prepared posts: TF-IDF, scaled lexical features,
assembled sparse vectors, class weights, SVD projection and pooled token states.

Statistics and vocabularies are fitted on the training part of the seeded
split and applied to every prepared post.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import embeddings, features, svd, tfidf
from tamiz.plans.intake import prepared_posts, split_posts
from tamiz.plans.text_jobs import active_lexicon
from tamiz.session import cut_lineage, work_folder
from tamiz.sources.tables import read_table


@dataclass
class FeatureSet:
    """Prepared posts with their split, the training vocabulary and feature tables."""

    posts: DataFrame          # post_id, clean_text, label, split
    vocab: tfidf.Vocabulary
    weights: DataFrame        # post_id, term, weight, index
    terms: dict[str, list[str]]
    lexicon: DataFrame        # the active lexicon that ``terms`` comes from


def feature_set(spark: SparkSession, folder: str, text: DataFrame | None = None, seed: int = 42,
                **vocabulary) -> FeatureSet:
    """Split posts (or ``text`` rows with the same columns) and fit TF-IDF on the training part.

    ``vocabulary`` holds limits for :func:`tamiz.operators.tfidf.fit_vocabulary`.
    """
    posts = cut_lineage(text if text is not None else split_posts(spark, folder, seed))
    vocab = tfidf.fit_vocabulary(posts.filter(F.col("split") == "train"), **vocabulary)
    weights = tfidf.tfidf_weights(posts, vocab, "post_id", with_index=True)
    active, terms = active_lexicon(spark, folder)
    return FeatureSet(posts, vocab, weights, terms, active)


def scaled_lexical(fs: FeatureSet) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Wide lexical features of every post, scaled with training statistics, and those statistics."""
    names = features.lexical_feature_names()
    # Kept, as every scaled column would else search the texts for all terms again.
    lex = cut_lineage(features.lexical_features(fs.posts, fs.terms, keep=("post_id", "split")))
    stats = features.feature_statistics(lex.filter(F.col("split") == "train"), names)
    return features.standardize(lex, stats), stats


def tfidf_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram vocabulary of the prepared posts with df and idf."""
    return tfidf.fit_vocabulary(prepared_posts(spark, folder)).table


def tfidf_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights of each prepared post."""
    posts = cut_lineage(prepared_posts(spark, folder))
    return tfidf.tfidf_weights(posts, tfidf.fit_vocabulary(posts), "post_id")


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexical features of every prepared post, centred and scaled with training statistics (long form)."""
    posts = split_posts(spark, folder)
    _, terms = active_lexicon(spark, folder)
    names = features.lexical_feature_names()
    lex = features.lexical_features(posts, terms, keep=("post_id", "split"))
    stats = features.feature_statistics(lex.filter(F.col("split") == "train"), names)
    return features.to_long(features.standardize(lex, stats), names)


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of [TF-IDF | scaled lexical features] per post, non-zero entries only."""
    fs = feature_set(spark, folder)
    names = features.lexical_feature_names()
    scaled = features.to_long(scaled_lexical(fs)[0], names)
    return features.assemble_long(fs.weights, scaled, fs.vocab.size, names)


def class_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weights of the training posts."""
    train = split_posts(spark, folder).filter(F.col("split") == "train")
    return features.class_weights(train)


def truncated_svd_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Rank-k coordinates of the training posts' TF-IDF rows (uncentred)."""
    fs = feature_set(spark, folder)
    train_ids = fs.posts.filter(F.col("split") == "train").select("post_id")
    entries = fs.weights.join(train_ids, "post_id")
    model = svd.fit_svd(entries, fs.vocab.size, k)
    return svd.project(entries, model, train_ids)


def mean_pool_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Masked mean of each stored token-state row; rows that cannot be pooled go to ``<output>/quarantine``."""
    out, states = output or work_folder(spark, "mean_pool"), read_table(spark, folder, "token_states")
    embeddings.pool_quarantine(states).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return embeddings.mean_pool(states)
