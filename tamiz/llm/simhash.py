"""Near-duplicate texts by SimHash fingerprints and anchor-point covering.

A fingerprint bit is 1 when it is set in over half of the XXH64 hashes of the
text's word shingles. Two fingerprints are linked when at most
``max_bits`` of their 64 bits differ; documents are grouped by reachability.

Finding links without comparing all fingerprints takes anchor points. Each
fingerprint has two halves of 31 bits, and of up to three differing bits at
most one lies in one of the halves. On each half the anchors are the codewords
of the perfect Hamming code, which covers all 31-bit words with radius 1: every
half has one home anchor at distance 0 or 1, and one differing bit leads no
further than distance 2 from it. So each fingerprint goes to its home anchor
and to the other anchors within distance 2 (radius plus threshold), and all
that meet at an anchor are compared there on all 64 bits. A pair with two
homes is found at the larger one, which halves the copies.

Equal fingerprints are one node from the start, so exact copies never meet. An
anchor passes on no pairs but a spanning forest of its links, at most one link
per fingerprint. The fingerprints of a crowded anchor are dealt into blocks, and
every two blocks meet in a task of their own, which bounds what a task holds.

NULL and empty texts have no shingles: their fingerprint is 0, linked like any
other. Texts shorter than a shingle are one shingle. NULL ids take part and
are ignored when a group's smallest id is chosen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from tamiz.llm.batches import free_name, map_texts
from tamiz.operators.components import connected_components
from tamiz.session import cut_lineage, work_folder


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text over shingles of ``shingle`` words, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(b" ".join(words), seed)]
    else:
        hashes = list(map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(shingle)))), repeat(seed)))
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                 seed: int = 42) -> DataFrame:
    """Per row of ``docs``: ``id`` and ``fingerprint`` (64 bits as a signed long)."""

    def make() -> Callable[[list[bytes]], list]:
        return lambda texts: [np.array([fingerprint(t, shingle, seed) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, text_col, {id_col: "id"}, [StructField("fingerprint", LongType())], make)


# The anchors: codewords of the Hamming code on bits 1 to 31.

_PARITIES = np.array([sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1) for j in range(5)], np.int64)
# Per syndrome s: what turns a word into the codewords at distance 1 (flip bit s) and 2 (flip i and i xor s).
_FLIPS = np.array([[0] * 16] + [[1 << (s - 1)] + [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 32)
                                                  if i < i ^ s] for s in range(1, 32)], np.int64)


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 31-bit word its home anchor, and 15 more within distance 2 (the home itself for a codeword)."""
    syndrome = sum((np.bitwise_count(halves & p).astype(np.int64) & 1) << j for j, p in enumerate(_PARITIES))
    near = halves[:, None] ^ _FLIPS[syndrome]
    return near[:, 0], near[:, 1:]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fingerprint: its home anchors, and the larger anchors it visits."""
    for batch in batches:
        for start in range(0, batch.num_rows, 50_000):
            prints = batch.column(0).slice(start, 50_000).to_numpy(zero_copy_only=False)
            for half in (0, 1):
                home, others = anchors(prints >> 31 * half & 0x7FFFFFFF)
                row, column = np.nonzero(others > home[:, None])
                anchor = np.concatenate([home, others[row, column]]) | half << 31
                at_home = np.arange(len(anchor)) < len(home)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.concatenate([prints, prints[row]])), pa.array(at_home)],
                    names=["anchor", "fingerprint", "home"])


def forest(prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints as all pairs within ``max_bits`` with a home member would."""
    group, bits = np.arange(len(prints)), prints.view(np.uint64)
    for i in np.flatnonzero(home):
        joined = np.unique(group[np.bitwise_count(bits ^ bits[i]) <= max_bits])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    linked = group != np.arange(len(prints))
    return prints[linked], prints[group[linked]]


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in chain(batches, [None]):  # None: nothing follows the last group
            new = waiting if batch is None else [
                np.concatenate([old, c.to_numpy(zero_copy_only=False)]) for old, c in zip(waiting, batch.columns)]
            anchor, tile, prints, home = new
            edges = np.flatnonzero((anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])) + 1
            bounds = [0, *edges.tolist()] + ([len(anchor)] if batch is None else [])
            waiting = [c[bounds[-1]:] for c in new]
            links = [forest(prints[a:b], home[a:b], max_bits) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*links)], names=["a", "b"])
    return run


def link_fingerprints(nodes: DataFrame, max_bits: int = 3, tile: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to connect all that differ in ``max_bits`` or fewer.

    ``nodes`` holds distinct fingerprints. At most 3 bits are supported. A task compares about ``2 * tile``
    fingerprints at a time.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors on two halves find up to 3 differing bits")
    visits = cut_lineage(nodes.select("fingerprint").mapInArrow(_visits, "anchor long, fingerprint long, home boolean"))
    crowded = cut_lineage(visits.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / tile).alias("blocks")).filter("blocks > 1"))
    # At most one row per `tile` visits, so the table of crowded anchors stays small.
    dealt = visits.join(F.broadcast(crowded), "anchor", "left").withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
    # A tile is a pair of blocks, so two members of one block meet in any of its tiles.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("block"))
    pairs = F.transform(others, lambda other: F.least(other, "block") * F.col("blocks") + F.greatest(other, "block"))
    tiled = dealt.select("anchor", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("tile"),
                         "fingerprint", "home")
    met = tiled.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile")
    return met.mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``fingerprint`` (signed long) and ``component_id``, the smallest id in its group."""
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "near_duplicates")
    fingerprints(docs, id_col, text_col, shingle, seed).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    roots = connected_components(link_fingerprints(nodes, max_bits))
    linked = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked.join(smallest, "root").select("fingerprint", "component_id").write.parquet(f"{folder}/components")
    return prints.join(spark.read.parquet(f"{folder}/components"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                           max_bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; columns unchanged.

    Every row counts by itself, also if its id repeats or is NULL. Of several rows with the smallest id any one
    stays, and one with a NULL id only if its group has no other.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "near_duplicates_removed")
    key, place = free_name(docs, "row_key"), free_name(docs, "row_place")
    # Rows are numbered once and written, as another reading of ``docs`` could number them otherwise.
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    placed = rows.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                                  F.col(key).alias("key")).alias(place), text_col)
    groups = near_duplicates(placed, place, text_col, shingle, max_bits)
    groups.filter(F.col(place) != F.col("component_id")).select(F.col(place)["key"].alias(key)).write.parquet(
        f"{folder}/removed")
    return rows.join(spark.read.parquet(f"{folder}/removed"), key, "left_anti").select(*docs.columns)
