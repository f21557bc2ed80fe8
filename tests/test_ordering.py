"""Ranks and running sums stay exact when range bounds come from a small sample and partitions are small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tamiz.operators import metrics, ordering, sampling

LARGE_TABLE_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture()
def like_a_large_table(spark):
    """Sample and partition sizes that make a small table behave like a very large one."""
    before = {k: spark.conf.get(k, None) for k in LARGE_TABLE_CONF}
    for k, v in LARGE_TABLE_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def wide_rows(spark, n):
    return spark.range(n).select(
        F.col("id").alias("post_id"), (F.col("id") % 10 == 0).cast("int").alias("label"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 6).alias("text"))


def test_exact_rank_numbers_every_row_once(like_a_large_table):
    rows = wide_rows(like_a_large_table, 60_000)
    ranked = ordering.exact_rank(rows, ["label"], ["post_id"], "r")
    got = ranked.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("r").alias("d"), F.min("r").alias("lo"), F.max("r").alias("hi"))
    assert {tuple(r) for r in got.collect()} == {(0, 54_000, 54_000, 1, 54_000), (1, 6_000, 6_000, 1, 6_000)}
    wrong = ranked.filter((F.col("label") == 1) & (F.col("r") != F.col("post_id") / 10 + 1))
    assert wrong.count() == 0


def test_split_and_folds_keep_all_rows_and_shares(like_a_large_table):
    rows = wide_rows(like_a_large_table, 60_000)
    split = sampling.stratified_split(rows).groupBy("label", "split").count()
    assert {tuple(r) for r in split.collect()} == {
        (0, "train", 43_200), (0, "val", 10_800), (1, "train", 4_800), (1, "val", 1_200)}
    folds = sampling.stratified_folds(rows).groupBy("label", "fold").count().collect()
    assert {(r.label, r["count"]) for r in folds} == {(0, 10_800), (1, 1_200)} and len(folds) == 10


def test_auc_counts_every_row(like_a_large_table):
    rows = wide_rows(like_a_large_table, 60_000).select(
        F.lit("m").alias("model"), "label", (F.col("post_id") / 60_000).alias("probability"))
    r = metrics.roc_auc(rows, ["model"]).first()
    # Positive i·10 beats the 9·i negatives below it, for i = 0 .. 5,999.
    want = sum(9 * i for i in range(6_000)) / (6_000 * 54_000)
    assert (r.n_pos, r.n_neg) == (6_000, 54_000) and abs(r.auc - want) < 1e-12
