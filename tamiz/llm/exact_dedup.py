"""Exact duplicates by 128-bit content hash, confirmed byte by byte.

Texts are equal when they are identical after each run of white space has
become one space. The steps, all of them DataFrame operations:

1. Each document is reduced to its id, the MD5 of its text (the group) and the
   SHA-256 of its text; only these narrow rows are counted per group.
2. Only documents of groups with several members move their texts. They are
   grouped by hash *and* text, which compares the bytes, so two texts that
   merely share the hash fall apart here. Copies are combined before they are
   shuffled, and a group that holds a large part of the table is spread by
   Spark's skew handling, since each join has plain shuffled tables on both sides.
3. Every document looks up the text group it belongs to.

NULL counts as the empty text. Rows repeated with the same id form a group like
any other copies. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.session import work_folder


def normalised(text_col: str) -> Column:
    """The text with every run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``keep_id`` (smallest id with an equal text), ``group_size``, ``kept``, ``text_sha256``.

    ``text_sha256`` is the lower-case hex digest of the normalised text.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "exact_duplicates")
    texts = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("text"))
    hashed = texts.withColumn("hash", F.unhex(F.md5(F.col("text").cast("binary"))))
    hashed.select("id", "hash", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")).write.parquet(
        f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")

    shared = digests.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    shared.write.parquet(f"{folder}/shared")
    same_hash = hashed.join(spark.read.parquet(f"{folder}/shared"), "hash")
    groups = same_hash.groupBy("hash", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups.select("hash", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), "keep_id",
                  "group_size").write.parquet(f"{folder}/groups")

    found = digests.join(spark.read.parquet(f"{folder}/groups"), ["hash", "digest"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
