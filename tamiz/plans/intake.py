"""Intake jobs over a data folder: validate, prepare, split, profile and preview.

Each job takes a SparkSession and the folder holding the service's tables and
returns a DataFrame. Jobs that must leave tables behind write them below the
session's shared folder (or the ``output`` path given) and return what they
wrote, read back, so later stages start from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.text import clean_text
from tamiz.operators import corpus, sampling
from tamiz.session import work_folder
from tamiz.sources.tables import read_back, read_table

POSTS_TEXT = "tweet_text"
UPLOADS_TEXT = "contenido"


def prepared_posts(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Labelled posts with clean_text and a 0/1 label (unknown classes dropped)."""
    return corpus.prepare_labelled(read_table(spark, folder, "posts"), keep=keep)


def split_posts(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Prepared posts with their seeded 80/20 ``split``."""
    return sampling.stratified_split(prepared_posts(spark, folder), seed=seed)


def validate_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report of the labelled corpus: one row per check."""
    return corpus.validate_corpus(read_table(spark, folder, "posts"))


def prepare_labelled_job(spark: SparkSession, folder: str) -> DataFrame:
    """post_id, clean_text and label of every usable labelled post."""
    return prepared_posts(spark, folder)


def ingest_labelled_corpus(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole training intake: validate, quarantine unusable rows, write the prepared corpus.

    The validation report is computed first and an empty corpus or one without
    any text stops the job. Unusable rows go to ``quarantine`` with their
    reason; usable rows are cleaned, labelled and written to ``prepared``.
    Returns the prepared table as written.
    """
    posts = read_table(spark, folder, "posts")
    report = {r.check: r for r in corpus.validate_corpus(posts).collect()}
    for check in ("required_columns", "has_rows", "has_text"):
        if not report[check].passed:
            raise corpus.CorpusValidationError(f"corpus check failed: {check}")
    out = output or work_folder(spark, "ingest_labelled_corpus")
    usable, quarantined = corpus.split_usable(posts)
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    prepared = usable.select(
        "post_id", "user_id", "tweet_id", POSTS_TEXT, clean_text(POSTS_TEXT).alias("clean_text"),
        F.when(F.col("class") == "anorexia", 1).otherwise(0).cast("int").alias("label"),
    )
    prepared.write.mode("errorifexists").parquet(f"{out}/prepared")
    spark.createDataFrame(list(report.values())).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/prepared")


def stratified_split_job(spark: SparkSession, folder: str, seed: int = 42, output: str | None = None) -> DataFrame:
    """Seeded 80/20 split of the prepared posts, written as a training and a validation table."""
    split = split_posts(spark, folder, seed).select("post_id", "label", "split")
    out = output or work_folder(spark, "stratified_split")
    sampling.write_split(split, out)
    return read_back(split, out)


def stratified_folds_job(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five class-balanced seeded folds over the prepared posts."""
    return sampling.stratified_folds(prepared_posts(spark, folder), k=k, seed=seed).select("post_id", "label", "fold")


def head_rows_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n uploads by row_id."""
    return corpus.head_rows(read_table(spark, folder, "uploads"), "row_id", n)


def profile_source_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Columns, types, row count and guessed text column of the uploads table; a preview goes to ``<output>/preview``."""
    out = output or work_folder(spark, "profile_source")
    upload_preview(spark, folder).write.mode("errorifexists").parquet(f"{out}/preview")
    return corpus.profile_source(read_table(spark, folder, "uploads"))


def upload_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Side output of profiling: the first rows of the uploads table by row_id."""
    return corpus.preview(read_table(spark, folder, "uploads"), "row_id", n)


def drop_invalid_text_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Upload rows whose text is usable, every column unchanged; the counts go to ``<output>/counts``."""
    out = output or work_folder(spark, "drop_invalid_text")
    invalid_text_counts_job(spark, folder).write.mode("errorifexists").parquet(f"{out}/counts")
    return corpus.drop_invalid_text(read_table(spark, folder, "uploads"), UPLOADS_TEXT)


def invalid_text_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total, valid and dropped upload rows."""
    return corpus.invalid_text_counts(read_table(spark, folder, "uploads"), UPLOADS_TEXT)
