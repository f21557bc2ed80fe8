"""Exact ranks inside groups of any size, without funnelling a group into one task.

A window ``partitionBy(label).orderBy(...)`` sends a whole class to a single
task, and an unpartitioned window sends the whole table to one. Here the
table is range-partitioned and sorted on (group, order) instead, so one huge
group spreads over many partitions. Each row takes its position inside its
partition from ``monotonically_increasing_id``; a small table of per
partition counts (at most partitions + groups rows) gives the offsets.

Range bounds come from a sample, and Spark may plan two uses of one
range-partitioned table separately, each with bounds of its own. The placed
rows are therefore written once to the shared checkpoint folder, and both the
counts and the ranked rows are read from that one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tamiz.session import cut_lineage


def exact_rank(df: DataFrame, group_cols: list[str], order_cols: list, rank_col: str = "rank",
               few_groups: bool = True) -> DataFrame:
    """Append the 1-based position of each row within ``group_cols`` under ``order_cols``.

    ``order_cols`` (columns or names, with direction) must make the order
    total within a group, so that the result does not depend on partitioning.
    Group keys must not be NULL. With ``few_groups`` (classes, models) the
    offsets table, bounded by partitions + groups rows, is broadcast.
    """
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ordered = cut_lineage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stats = ordered.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *group_cols, "_first", "_before")
    if few_groups:
        offsets = F.broadcast(offsets)
    return (
        ordered.join(offsets, ["_pid", *group_cols])
        .withColumn(rank_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_before")
    )


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str], weight_col: str,
                out_col: str, few_groups: bool = True) -> DataFrame:
    """Append the inclusive cumulative sum of ``weight_col`` within ``group_cols``.

    ``group_cols`` + ``order_cols`` must be unique per row. The table is
    range-partitioned on (group, order); each partition sums its own rows and
    a small table of per-partition totals supplies what came before.
    """
    keys = [*group_cols, *order_cols]
    ordered = cut_lineage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
    )
    local = Window.partitionBy("_pid", *group_cols).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ordered.withColumn("_local", F.sum(weight_col).over(local))
    stats = ordered.groupBy("_pid", *group_cols).agg(F.sum(weight_col).alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    if few_groups:
        offsets = F.broadcast(offsets)
    return (
        with_local.join(offsets, ["_pid", *group_cols])
        .withColumn(out_col, F.col("_before") + F.col("_local"))
        .drop("_pid", "_local", "_before")
    )
