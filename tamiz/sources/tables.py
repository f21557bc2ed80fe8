"""Reading the service's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` is stored: ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table that ``df`` was written to. Its declared schema keeps it readable when no row was written."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, folder).posts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
