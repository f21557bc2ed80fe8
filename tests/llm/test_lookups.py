"""Searches in lookup tables written by Spark."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tamiz.llm import lookups


@pytest.mark.parametrize("kind, name", [("long", lambda i: i * i - 9), ("string", lambda i: f"w{i}é")])
def test_blocks_are_made_searchable_once(spark, monkeypatch, kind, name):
    made, prepare = [], lookups._Block
    monkeypatch.setattr(lookups, "_Block", lambda table: made.append(table.num_rows) or prepare(table))
    monkeypatch.setattr(lookups, "BLOCK_ROWS", 60)
    rows = [(name(i), i, -i) for i in range(0, 100, 2)]
    blocks = lookups.write_lookup(spark.createDataFrame(rows, f"key {kind}, id long, other long").repartition(7), "test")
    keys = pa.array([name(i) for i in (*range(99, -1, -1), 4, 4)])
    for _ in range(3):
        found, other = lookups.look_up(blocks, keys, ["id", "other"], missing=-7)
        wanted = [i if i % 2 == 0 else -7 for i in (*range(99, -1, -1), 4, 4)]
        assert found.tolist() == wanted
        assert other.tolist() == [-i if i >= 0 else -7 for i in wanted]
        assert lookups.look_up(blocks, keys[:0], ["id"])[0].tolist() == []
    assert made == [50]


def test_an_empty_table_has_no_key(spark):
    blocks = lookups.write_lookup(spark.createDataFrame([], "key long, id long"), "test")
    assert lookups.look_up(blocks, pa.array([1, 2]), ["id"])[0].tolist() == [-1, -1]
