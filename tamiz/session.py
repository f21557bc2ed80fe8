"""Session helpers: the shared working folder and lineage cuts.

Intermediate tables and job outputs that the library writes on its own go
below the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of this session, as configured on the cluster.

    When ``spark.checkpoint.dir`` is unset, a folder below the session's
    warehouse directory (shared storage on a cluster) is used and recorded.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        folder = ensure_checkpoint_dir(spark, f"{warehouse}/_tamiz_checkpoints")
    return folder


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder, or ``fallback`` when none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        spark.conf.set("spark.checkpoint.dir", fallback)
        folder = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tamiz/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages neither recompute nor re-sample it."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
