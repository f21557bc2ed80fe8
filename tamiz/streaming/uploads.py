"""Uploads as a stream: a clean upload table and a scored table kept up to date.

Both jobs read upload files as they land in a folder (Structured Streaming's
file source) and write with ``foreachBatch``:

* Re-sent rows are removed by a stateful ``dropDuplicates`` on ``row_id``.
  Equal row ids mean equal rows, so the first copy stands for all of them and
  a later copy would replace it with the same values; the key state makes that
  replacement a no-op instead of a second row. The stream has no watermark:
  late rows (an old ``posted_at``) are kept, so the key state is never
  evicted. It lives in RocksDB (unless the session chose another store),
  checkpointed and spread over the shuffle partitions.
* Each micro-batch is written to its own folder named by the batch id, in
  overwrite mode. After a crash Spark replays the unfinished batch with the
  same offsets and the same key state, and the replay overwrites what the
  failed attempt left; so a restart from the checkpoint neither loses nor
  duplicates rows.

The static sides (upload files and lexicon) are small dimension tables joined
to every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.functions.text import clean_text, is_invalid_text
from tamiz.plans.bulk import SCORED_COLUMNS, score_keyword_rows
from tamiz.profile import DEFAULT_PROFILE, Profile

TEXT = "contenido"
CLEAN_COLUMNS = ["row_id", "batch_id", "author", "contenido", "clean_text", "lang_hint", "posted_at"]


def file_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path``.

    ``path`` may be a folder, a glob, or one file; Spark's file source lists a
    folder or a glob, so a single file is given as a glob matching only itself.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_batches(stream: DataFrame, write_batch, checkpoint: str, available_now: bool,
                processing_time: str | None) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``write_batch``."""
    spark = stream.sparkSession
    # The key state grows with the distinct row ids, so unless the session chose
    # a state store, it is kept in RocksDB (on local disk, spilled from memory)
    # rather than in executor memory. A restarted query keeps the store recorded
    # in its checkpoint.
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, schema,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the clean-upload stream.

    Writes ``<table>/clean`` (one row per distinct valid ``row_id``, all
    columns unchanged plus ``clean_text``) and ``<table>/dropped`` (per
    micro-batch, the distinct rows dropped for invalid text).
    """
    rows = file_source(spark, source, schema, max_files_per_trigger)
    keyed = rows.dropDuplicates(["row_id"]).withColumn("_invalid", is_invalid_text(F.col(TEXT)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(~F.col("_invalid")).withColumn("clean_text", clean_text(TEXT)).select(*CLEAN_COLUMNS)
             .write.mode("overwrite").parquet(f"{table}/clean/micro_batch={batch_id}"))
            (batch.agg(F.count_if("_invalid").alias("n_dropped"), F.count(F.lit(1)).alias("n_rows"))
             .withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{table}/dropped/micro_batch={batch_id}"))
        finally:
            batch.unpersist()

    return run_batches(keyed, write_batch, checkpoint, available_now, processing_time)


def start_scoring(spark: SparkSession, source: str, table: str, checkpoint: str, schema, batches: DataFrame,
                  terms: dict[str, list[str]], max_files_per_trigger: int | None = None,
                  available_now: bool = True, processing_time: str | None = None,
                  profile: Profile = DEFAULT_PROFILE) -> StreamingQuery:
    """Start the scoring stream: rule-baseline verdicts written to ``<table>/scored``.

    Every micro-batch is scored exactly as the batch job does it (file's model
    key and thresholds, safe gate, keyword score). A row that is sent again is
    scored again, and its newest verdict is the one that :func:`read_scored` gives.
    """
    rows = file_source(spark, source, schema, max_files_per_trigger)
    scored = score_keyword_rows(rows, batches, terms, profile=profile)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SCORED_COLUMNS).dropDuplicates(["row_id"]).write.mode("overwrite").parquet(f"{table}/scored/micro_batch={batch_id}")

    return run_batches(scored, write_batch, checkpoint, available_now, processing_time)


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    """The clean upload table written by :func:`start_ingest`."""
    return spark.read.parquet(f"{table}/clean").select(*CLEAN_COLUMNS)


def read_dropped(spark: SparkSession, table: str) -> DataFrame:
    """Per micro-batch: rows seen for the first time and how many of them were dropped."""
    return spark.read.parquet(f"{table}/dropped").select("micro_batch", "n_rows", "n_dropped")


def read_scored(spark: SparkSession, table: str) -> DataFrame:
    """The scored table written by :func:`start_scoring`: each row's verdict from its latest micro-batch."""
    verdict = F.max_by(F.struct(*SCORED_COLUMNS), "micro_batch").alias("verdict")
    return spark.read.parquet(f"{table}/scored").groupBy("row_id").agg(verdict).select("verdict.*")
