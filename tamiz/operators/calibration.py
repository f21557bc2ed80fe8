"""Calibrated probabilities: the never-falling function of a score that fits the labels best (least squares).

Neighbouring scores whose share of positives falls are pooled until none is left. Pooling inside parts of the
score range first and between the parts afterwards gives the same function, so each range of scores is pooled in
a task of its own. What is left of a part has strictly rising shares with different fractions n_pos / n. N rows hold
at most some N^(2/3) of those (4.6 million for ten billion rows), which one task per group reads as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BATCH = 50_000


def pool_falling(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.RecordBatch]:
    """Pool rows (keys, low, high, n, n_pos), sorted by keys and low, whose share n_pos / n doesn't rise."""
    schema, key, pooled = None, None, []

    def ready() -> Iterator[pa.RecordBatch]:
        for start in range(0, len(pooled), ROWS_PER_BATCH):
            part = pooled[start:start + ROWS_PER_BATCH]
            columns = [[value] * len(part) for value in key] + list(zip(*part))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:n_keys] != key:
                yield from ready()
                key, pooled = row[:n_keys], []
            low, high, n, n_pos = row[n_keys:]
            while pooled and pooled[-1][3] * n >= n_pos * pooled[-1][2]:
                low, _, more, more_pos = pooled.pop()
                n, n_pos = n + more, n_pos + more_pos
            pooled.append((low, high, n, n_pos))
    yield from ready()


def calibration_steps(rows: DataFrame, by: list[str], label: str = "label", score: str = "probability") -> DataFrame:
    """``by``, ``low``, ``high``, ``n``, ``n_pos``, ``calibrated``: one row per group and value of its fitted function.

    Rows whose score is NULL or not a number are left out.
    """
    known = rows.filter(F.col(score).isNotNull() & ~F.isnan(score))
    ties = known.groupBy(*by, F.col(score).cast("double").alias("low")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_pos")).select(
        *by, "low", F.col("low").alias("high"), "n", "n_pos")
    order, n_keys = [*by, "low"], len(by)

    def pool(batches):
        return pool_falling(batches, n_keys)

    parts = ties.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pool, ties.schema)
    steps = parts.repartition(*by).sortWithinPartitions(*order).mapInArrow(pool, ties.schema)
    return steps.withColumn("calibrated", F.col("n_pos") / F.col("n"))
