"""Episodes kept by a stream against a plain pass over all posts, with late rows, repeats and a replay."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from tamiz.plans.stream_jobs import track_author_episodes
from tamiz.sources.tables import read_table
from tamiz.streaming import episodes

SCHEMA = "row_id bigint, batch_id bigint, author string, contenido string, posted_at timestamp"
START, PAUSE = dt.datetime(2025, 3, 1), dt.timedelta(days=14)


def plain_episodes(posts):
    found = []
    for author, at in sorted(posts):
        if found and found[-1][0] == author and at - found[-1][2] <= PAUSE:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([author, at, at, 1])
    return [tuple(e) for e in found]


def test_episodes_whatever_the_micro_batches(spark, out_dir, monkeypatch):
    monkeypatch.setattr(episodes, "WHOLE_EVERY", 3)
    rng = random.Random(5)
    # Made-up posts: one author with many, exact pauses of 14 days, names that differ in case, no author, no time.
    rows = [(i, 1, rng.choice(["ana", "ana", "Ana", "luz ", None]), rng.choice(["ayuno", "ayuno", "hola"]),
             rng.choice([None, *[START + dt.timedelta(hours=rng.randrange(9000))] * 9])) for i in range(90)]
    rows += [(100 + i, 1, "exact", "ayuno", START + i * PAUSE) for i in range(4)]
    rows += [(200 + i, 1, "over", "ayuno", START + i * (PAUSE + dt.timedelta(microseconds=1))) for i in range(4)]
    rng.shuffle(rows)
    parts = [rows[i::5] for i in range(5)]
    parts[3] = parts[3] + parts[0][:9]
    batches = spark.createDataFrame([(1, "keyword", None, None)],
                                    "batch_id bigint, model_key string, high_threshold double, low_threshold double")
    source, table, checkpoint = (f"{out_dir}/{n}" for n in ("source", "table", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    os.makedirs(source)
    for i, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{out_dir}/part{i}")
        file = next(f for f in os.listdir(f"{out_dir}/part{i}") if f.endswith(".parquet"))
        os.rename(f"{out_dir}/part{i}/{file}", f"{source}/{i}.parquet")
        if i == 4:  # as if the last micro-batch had been stopped before it was noted as done
            last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
            os.remove(f"{checkpoint}/commits/{last}")
            os.remove(f"{checkpoint}/commits/.{last}.crc")
        episodes.start_episodes(spark, source, table, checkpoint, schema, batches, {"risk": ["ayuno"]}, 1).awaitTermination()
    posts = [(author, at) for _, _, author, text, at in rows if author and at and text == "ayuno"]
    got = sorted(tuple(r) for r in episodes.read_episodes(spark, table).collect())
    assert got == plain_episodes(posts)
    assert len([e for e in got if e[0] == "exact"]) == 1 and len([e for e in got if e[0] == "over"]) == 4
