"""CSV exports: folders of UTF-8 files with a header and quoted, multi-line fields.

Writing doubles quotes inside quoted fields and trims nothing; a byte-order
mark may be written at the start of each file for spreadsheet programs.
Reading keeps every column a string (ids such as ``1184409723310000001.0``
must not become numbers) and removes a byte-order mark from the first column
name. Quoted fields may span lines, so Spark reads each file whole in one task
(such files are not split); many files still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header; with ``bom`` each file starts with U+FEFF."""
    cols = df.columns
    out = df.withColumnRenamed(cols[0], BOM + cols[0]) if bom else df
    (out.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV folder (or file) with a header; columns stay strings unless ``schema`` is given."""
    reader = (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", False))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM)) if first.startswith(BOM) else df


def read_csv_corpus(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A labelled corpus exported as CSV: every column as a string, ``columns`` in that order when given."""
    df = read_csv(spark, path)
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV corpus at {path} lacks columns {missing}")
    return df.select(*[F.col(c).cast("string") for c in columns])
