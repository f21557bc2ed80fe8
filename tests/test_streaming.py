"""Upload streams: restarts, replays and re-sent rows give the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tamiz.functions.text import clean_text, is_invalid_text
from tamiz.streaming import uploads

SCHEMA = "row_id bigint, batch_id bigint, author string, contenido string, lang_hint string, posted_at timestamp"
T0 = dt.datetime(2025, 6, 1)

# Made-up upload rows for the test: repeats, invalid texts, a late row, a null author.
ROWS = [
    (1, 10, "ana", "Hola a todos, buenos días", "es", T0),
    (2, 10, "ana", "quiero vomitar todo", None, T0),
    (3, 10, None, "  NaN ", "es", T0),
    (4, 11, "luz", None, "ES", T0),
    (5, 11, "luz", "ayuno de 3 días #proana", "es-AR", dt.datetime(2025, 1, 1)),
    (6, 11, "mar", "Ã¡rbol bonito http://x.test", "pt", T0),
    (7, 12, "mar", "me siento bien, no quiero vomitar", None, None),
    (8, 12, "sol", "texto normal sin nada", "es", T0),
]


@pytest.fixture()
def parts(spark, out_dir):
    """Four upload files; the third re-sends rows 1 and 2."""
    src = f"{out_dir}/source"
    chunks = [ROWS[0:3], ROWS[3:5], ROWS[0:2] + ROWS[5:6], ROWS[6:8] + ROWS[4:5]]

    def land(i):
        spark.createDataFrame(chunks[i], SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{src}/part{i}")
        files = [f for f in os.listdir(f"{src}/part{i}") if f.endswith(".parquet")]
        os.rename(f"{src}/part{i}/{files[0]}", f"{src}/file{i}.parquet")

    os.makedirs(src, exist_ok=True)
    return src, land, spark.createDataFrame(ROWS, SCHEMA)


def expected_clean(all_rows):
    return {r.row_id: r for r in all_rows.filter(~is_invalid_text(F.col("contenido")))
            .withColumn("clean_text", clean_text("contenido")).collect()}


def test_ingest_restart_and_replay(spark, out_dir, parts):
    src, land, all_rows = parts
    schema = all_rows.schema
    table, ckpt = f"{out_dir}/table", f"{out_dir}/ckpt"
    land(0)
    land(1)
    uploads.start_ingest(spark, src, table, ckpt, schema, max_files_per_trigger=1).awaitTermination()
    land(2)
    uploads.start_ingest(spark, src, table, ckpt, schema, max_files_per_trigger=1).awaitTermination()
    # Forget that the last micro-batch finished: the restart must replay it in place.
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    land(3)
    uploads.start_ingest(spark, src, table, ckpt, schema, max_files_per_trigger=1).awaitTermination()

    got = uploads.read_clean(spark, table).collect()
    ids = [r.row_id for r in got]
    assert len(ids) == len(set(ids))
    want = expected_clean(all_rows)
    assert {r.row_id: (r.contenido, r.clean_text, r.posted_at) for r in got} == \
        {k: (r.contenido, r.clean_text, r.posted_at) for k, r in want.items()}
    dropped = uploads.read_dropped(spark, table).agg(F.sum("n_dropped")).first()[0]
    assert dropped == 2
