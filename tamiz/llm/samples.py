"""Bounded samples of labelled documents on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split that needs no state. NULL ids count as ''."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, label_col: str,
                    usable: Column, max_rows: int, seed: int = 7) -> list[tuple[bytes, object]]:
    """At most ``max_rows`` (text, label) pairs, chosen by a seeded hash of the id and in that order.

    ``labels`` holds (id, label); None when ``docs`` carries the label itself.
    Ids are chosen first, so only the chosen texts are read and moved. Rows
    with a NULL id or label are never chosen. ``usable`` tells which rows may
    be learned from.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    source = docs if labels is None else labels
    chosen = (source.filter(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), order.alias("_order"))
              .orderBy("_order", "_id", "_label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("_order", "_id", "_text", "_label").collect()
    rows.sort(key=lambda r: (r["_order"], str(r["_id"]), str(r["_label"])))
    return [((r["_text"] or "").encode(), r["_label"]) for r in rows[:max_rows]]
