"""Helpers for operators on document texts: tables from Python rows."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a documents table from (id, text) pairs, dealt over several partitions, with clashing extra columns."""

    def make(rows, partitions=3):
        rows = [(i, t, "en", f"s{(i or 0) % 3}", 0, "x") for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, score int, fingerprint string"
        return spark.createDataFrame(rows, schema).repartition(partitions)

    return make
