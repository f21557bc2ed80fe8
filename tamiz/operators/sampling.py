"""Seeded, class-balanced splits and folds that do not depend on partitioning.

Within a class, rows are ordered by ``xxhash64(seed, id)`` (ties by id) and
ranked exactly with :func:`tamiz.operators.ordering.exact_rank`, which spreads
even a dominant class over many tasks. The validation quota of each class
comes from its count, a number per class collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.ordering import exact_rank


def validation_quotas(class_counts: dict[int, int], test_share: tuple[int, int] = (1, 5)) -> dict[int, int]:
    """Validation rows per class: ceil(share · N) in total, split by largest remainder.

    ``test_share`` is a fraction (numerator, denominator), so the arithmetic
    is exact. Remainder ties go to the smaller class value.
    """
    num, den = test_share
    n = sum(class_counts.values())
    total = -(-num * n // den)
    floors = {c: num * k // den for c, k in class_counts.items()}
    remainders = {c: (num * k) % den for c, k in class_counts.items()}
    left = total - sum(floors.values())
    for c in sorted(class_counts, key=lambda c: (-remainders[c], c))[:left]:
        floors[c] += 1
    return floors


def _hash_rank(df: DataFrame, id_col: str, label_col: str, seed: int) -> DataFrame:
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    return exact_rank(keyed, [label_col], ["_h", id_col], "_rank")


def stratified_split(df: DataFrame, id_col: str = "post_id", label_col: str = "label", seed: int = 42,
                     test_share: tuple[int, int] = (1, 5)) -> DataFrame:
    """Append ``split`` ('train' or 'val'); each class keeps its share in validation."""
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = validation_quotas(counts, test_share)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label_col) == F.lit(c), F.lit(q)).otherwise(quota)
    ranked = _hash_rank(df, id_col, label_col, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "val").otherwise("train")).drop("_h", "_rank")


def stratified_folds(df: DataFrame, id_col: str = "post_id", label_col: str = "label", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Append ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    ranked = _hash_rank(df, id_col, label_col, seed)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def write_split(split: DataFrame, path: str) -> tuple[str, str]:
    """Write the training and validation parts as two tables; returns their paths."""
    split.write.mode("errorifexists").partitionBy("split").parquet(path)
    return f"{path}/split=train", f"{path}/split=val"
