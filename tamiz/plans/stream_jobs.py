"""Streaming jobs over a data folder: the upload table read as a stream.

Each job runs its stream until the files present have been processed
(``availableNow``), then returns the table it maintains. Run it again with the
same ``output`` and the stream resumes from its checkpoint: only new files are
read and rows already written are not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamiz.plans.text_jobs import active_lexicon
from tamiz.session import work_folder
from tamiz.sources.tables import read_table, table_path
from tamiz.streaming import episodes, uploads


def ingest_uploads_stream(spark: SparkSession, folder: str, output: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean upload table kept by a stream: distinct valid rows with their cleaned text."""
    out = output or work_folder(spark, "ingest_uploads_stream")
    schema = read_table(spark, folder, "uploads").schema
    q = uploads.start_ingest(spark, table_path(folder, "uploads"), f"{out}/table", f"{out}/checkpoint", schema,
                             max_files_per_trigger)
    q.awaitTermination()
    return uploads.read_clean(spark, f"{out}/table")


def score_uploads_stream(spark: SparkSession, folder: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored upload table kept by a stream: the rule-baseline verdict of each distinct valid row."""
    out = output or work_folder(spark, "score_uploads_stream")
    schema = read_table(spark, folder, "uploads").schema
    _, terms = active_lexicon(spark, folder)
    q = uploads.start_scoring(spark, table_path(folder, "uploads"), f"{out}/table", f"{out}/checkpoint", schema,
                              read_table(spark, folder, "upload_batches"), terms, max_files_per_trigger)
    q.awaitTermination()
    return uploads.read_scored(spark, f"{out}/table")


def track_author_episodes(spark: SparkSession, folder: str, output: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stretches of flagged posts per author, with pauses of at most 14 days, kept by a stream."""
    out = output or work_folder(spark, "track_author_episodes")
    schema = read_table(spark, folder, "uploads").schema
    _, terms = active_lexicon(spark, folder)
    q = episodes.start_episodes(spark, table_path(folder, "uploads"), f"{out}/table", f"{out}/checkpoint", schema,
                                read_table(spark, folder, "upload_batches"), terms, max_files_per_trigger)
    q.awaitTermination()
    return episodes.read_episodes(spark, f"{out}/table")
