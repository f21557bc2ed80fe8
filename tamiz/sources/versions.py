"""Written tables that are kept current by versions, so a stopped run never leaves a half-written table.

A table is a folder of versions, ``v=0`` and up. A version counts once Spark has written it to the
end. What a stopped run left behind keeps its number and is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_numbers(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of a table's versions, with ``complete`` only of those written to the end."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    places = [status.getPath() for status in store.listStatus(root)]
    return sorted(int(p.getName()[2:]) for p in places
                  if p.getName().startswith("v=") and (not complete or store.exists(p.suffix("/_SUCCESS"))))


def write_version(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as the next version and return its folder."""
    used = version_numbers(rows.sparkSession, path, complete=False)
    folder = f"{path}/v={used[-1] + 1 if used else 0}"
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def read_upserted(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The table whose later versions hold only rows that replace earlier ones with the same ``key``; None without any.

    Replaced rows are few, so the large first version is filtered by their keys and not written anew.
    """
    current = None
    for number in version_numbers(spark, path):
        rows = spark.read.parquet(f"{path}/v={number}")
        current = rows if current is None else current.join(rows.select(key), key, "left_anti").unionByName(rows)
    return current
