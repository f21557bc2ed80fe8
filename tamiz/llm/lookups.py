"""Large lookup tables for Python tasks, read from the shared folder in blocks of bounded size.

A table that grows with the corpus can be neither broadcast nor held whole by a
task. It is written once with Spark; a task goes through its blocks one after the
other and keeps the last ones, so a small table is read once per worker. A block is made
ready for searching when it is read; a search then costs by the keys sought, not by the size of the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm import shared_files
from tamiz.session import work_folder

#: Rows that a task holds at once.
BLOCK_ROWS = 4_000_000


def write_lookup(table: DataFrame, name: str) -> list[list[str]]:
    """Write ``table`` (``key`` and numbers) and return its blocks, each a list of files.

    A block has at most ``BLOCK_ROWS`` rows, unless a single file of it has more.
    """
    folder = work_folder(table.sparkSession, name)
    table.write.option("maxRecordsPerFile", BLOCK_ROWS).parquet(folder)
    written = table.sparkSession.read.schema(table.schema).parquet(folder)
    files = written.groupBy(F.input_file_name().alias("file")).count().orderBy("file").collect()
    blocks: list[list[str]] = []
    held = 0
    for row in files:
        if not blocks or held + row["count"] > BLOCK_ROWS:
            blocks.append([])
            held = 0
        blocks[-1].append(row["file"])
        held += row["count"]
    return blocks


class _Block:
    """Rows of a lookup table: whole-number keys are sorted once, all others hashed once."""

    def __init__(self, table: pa.Table):
        self.rows = table.num_rows
        self.columns = {name: table[name].to_numpy() for name in table.column_names if name != "key"}
        keys = table["key"].to_numpy()
        self.hashed = None if pa.types.is_integer(table["key"].type) else pd.Index(keys, dtype=object)
        if self.hashed is None:
            order = np.argsort(keys)
            self.sorted = keys[order]
            self.columns = {name: values[order] for name, values in self.columns.items()}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of every key, -1 where there is none."""
        if self.hashed is not None:
            return self.hashed.get_indexer(keys)
        if not self.rows:
            return np.full(len(keys), -1)
        wanted, back = np.unique(keys, return_inverse=True)
        row = np.minimum(np.searchsorted(self.sorted, wanted), self.rows - 1)
        return np.where(self.sorted[row] == wanted, row, -1)[back]


_loaded: dict[tuple, _Block] = {}


def _load(files: list[str]) -> _Block:
    if tuple(files) not in _loaded:
        if sum(b.rows for b in _loaded.values()) > BLOCK_ROWS:
            _loaded.clear()
        tables = []
        for path in files:
            with shared_files.open_at(path) as file:
                tables.append(pq.read_table(file))
        _loaded[tuple(files)] = _Block(pa.concat_tables(tables))
    return _loaded[tuple(files)]


def look_up(blocks: list[list[str]], keys: pa.Array, columns: list[str], missing: int = -1) -> list[np.ndarray]:
    """For each of ``columns`` its number at every key, or ``missing`` where the table lacks the key."""
    found = [np.full(len(keys), missing, np.int64) for _ in columns]
    sought = keys.to_numpy(zero_copy_only=False)
    for files in blocks:
        block = _load(files)
        row = block.find(sought)
        hit = np.flatnonzero(row >= 0)
        for out, column in zip(found, columns):
            out[hit] = block.columns[column][row[hit]]
    return found
