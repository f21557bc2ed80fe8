"""Episodes of flagged posts per author, kept current while uploads arrive.

Successive flagged posts of an author that lie at most ``GAP`` apart belong to one episode. Each micro-batch first
folds its posts into pieces, one per author and time slot as long as the gap: posts of a slot always belong together.
An author thus sends at most one row per slot through the shuffle, however many posts there are. The pieces are then
joined with the earlier episodes of the same authors, so a late post can start, extend or join episodes.

The table is a log: a micro-batch writes all episodes of the authors that it touched, and they replace what earlier
micro-batches wrote for these authors. Every ``WHOLE_EVERY``-th writes the whole table, where reading begins. A
replayed micro-batch overwrites its own folder and looks only at earlier ones, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tamiz.plans.bulk import score_keyword_rows
from tamiz.profile import DEFAULT_PROFILE, Profile
from tamiz.streaming.uploads import file_source, run_batches

#: The longest pause inside an episode: 14 days, in microseconds.
GAP = 14 * 24 * 3600 * 1_000_000
WHOLE_EVERY = 50
SCHEMA = "author string, started_at timestamp, ended_at timestamp, n_flagged bigint"


def fold_posts(posts: DataFrame) -> DataFrame:
    """Pieces of episodes from posts (``author``, ``posted_at``): those of one author in one time slot together."""
    slot = F.floor(F.unix_micros("posted_at") / F.lit(GAP))
    return posts.groupBy("author", slot.alias("slot")).agg(
        F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_flagged")).drop("slot")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole episodes from pieces of them: those at most ``GAP`` apart become one."""
    order = Window.partitionBy("author").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = reached.isNull() | (F.unix_micros("started_at") - F.unix_micros(reached) > GAP)
    numbered = pieces.withColumn("first", first.cast("int")).withColumn(
        "episode", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("author", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_flagged").alias("n_flagged")).drop("episode")


def _written(spark: SparkSession, table: str) -> dict[int, str]:
    """Folders written to the end, by micro-batch."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/episodes")
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(root):
        return {}
    folders = [status.getPath() for status in store.listStatus(root)]
    return {int(f.getName().split("=")[1]): f.getName() for f in folders if store.exists(f.suffix("/_SUCCESS"))}


def read_episodes(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The episodes as of now, or as they were before a micro-batch."""
    written = {n: name for n, name in _written(spark, table).items() if before is None or n < before}
    start = max((n for n, name in written.items() if name.startswith("whole")), default=0)
    log = spark.createDataFrame([], f"{SCHEMA}, micro_batch bigint")
    if written:
        paths = [f"{table}/episodes/{name}" for n, name in sorted(written.items()) if n >= start]
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:whole|touched)(?:=|%3D)(\d+)/[^/]*$", 1)
        log = spark.read.schema(SCHEMA).parquet(*paths).withColumn("micro_batch", number.cast("bigint"))
    newest = F.max("micro_batch").over(Window.partitionBy("author"))
    return log.withColumn("newest", newest).filter("micro_batch = newest").drop("micro_batch", "newest")


def start_episodes(spark: SparkSession, source: str, table: str, checkpoint: str, schema, batches: DataFrame,
                   terms: dict[str, list[str]], max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str | None = None, profile: Profile = DEFAULT_PROFILE) -> StreamingQuery:
    """Start the stream that keeps the episodes below ``table``.

    Flagged are rows that the rule baseline calls positive. Rows sent again count once; rows without author or time don't count.
    """
    rows = file_source(spark, source, schema, max_files_per_trigger)
    scored = score_keyword_rows(rows, batches, terms, keep=("author", "posted_at"), profile=profile)
    flagged = scored.filter((F.col("label") == profile.positive) & F.col("author").isNotNull() & F.col("posted_at").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pieces = fold_posts(batch).persist()
        try:
            earlier, whole = read_episodes(spark, table, batch_id), batch_id % WHOLE_EVERY == WHOLE_EVERY - 1
            if not whole:
                earlier = earlier.join(pieces.select("author").distinct(), "author", "left_semi")
            join_pieces(earlier.unionByName(pieces)).write.mode("overwrite").parquet(
                f"{table}/episodes/{'whole' if whole else 'touched'}={batch_id}")
        finally:
            pieces.unpersist()

    return run_batches(flagged.select("row_id", "author", "posted_at").dropDuplicates(["row_id"]), write_batch, checkpoint,
                       available_now, processing_time)
