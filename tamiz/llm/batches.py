"""Running Python over whole texts on the executors, in pieces of bounded memory.

Arrow batches are cut so that one piece holds about ``CHUNK_BYTES`` of text (a
single longer text is a piece of its own). A task therefore needs the same
memory whether its documents are short or very long. Texts arrive as UTF-8
bytes; NULL arrives as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 20
ARROW_BYTES = 16 << 20
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; all characters beyond ASCII count as letters."""
    return text.translate(_WORD_BYTES).split()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_slices(texts: pa.Array) -> list[bytes]:
    """The values of a string or binary array, several times faster than ``to_pylist``."""
    whole = pa.concat_arrays([texts]).cast(pa.large_binary())
    ends = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1].tolist()
    data = (whole.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand a Python task at most ``ARROW_BYTES`` at once, unless the session sets a limit of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, "64MB") in ("64MB", "67108864b"):  # Spark's default
        spark.conf.set(setting, ARROW_BYTES)


def pieces(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch cut so that the sizes of a piece's rows add up to ``limit`` at most, unless it is a single row."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_chunks(batches: Iterator[pa.RecordBatch], column: int,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each piece of the batches with the texts of its column number ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.binary())), 0)
        for piece in pieces(batch, sizes.to_numpy(zero_copy_only=False), chunk_bytes):
            yield piece, [t or b"" for t in piece.column(column).cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, text_col: str, keep: dict[str, str], fields: list[StructField],
              make: Callable[[], Callable[[list[bytes]], list]], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` (name to new name), then ``fields``.

    ``make`` runs once per task and returns the function from a piece's texts
    to one array or list per field.
    """
    bound_batches(docs.sparkSession)
    kept = [docs[c].alias(new) for c, new in keep.items()]
    narrow = docs.select(*kept, docs[text_col].alias("_text"))
    schema = StructType([narrow.schema[new] for new in keep.values()] + fields)

    def run(batches):
        function = make()
        for piece, texts in text_chunks(batches, len(keep), chunk_bytes):
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(texts)]
            yield pa.RecordBatch.from_arrays(piece.columns[:len(keep)] + made, names=schema.names)

    return narrow.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text_col: str,
                 make: Callable[[], Callable[[list[bytes]], np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text the made function marks True."""
    bound_batches(docs.sparkSession)
    column = docs.columns.index(text_col)

    def run(batches):
        function = make()
        for piece, texts in text_chunks(batches, column):
            yield piece.filter(pa.array(np.asarray(function(texts), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)
