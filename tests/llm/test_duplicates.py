"""Exact and near duplicates against plain Python versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tamiz.llm import exact_dedup, simhash
from tamiz.operators import components

ODD_TEXTS = [(1, "a  b"), (2, "a\tb"), (3, None), (4, ""), (5, " "), (6, "  \n"), (7, "a b "), (8, "É b"),
             (9, "É b"), (10, "a b"), (10, "a b"), (None, "a b"), (11, "word " * 60_000), (12, "word  " * 60_000)]


def test_exact_duplicates_match_plain_grouping(documents):
    got = sorted(map(tuple, exact_dedup.exact_duplicates(documents(ODD_TEXTS)).collect()), key=repr)
    groups: dict = {}
    for i, t in ODD_TEXTS:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert got == sorted(want, key=repr)


def test_texts_that_share_a_hash_stay_apart(documents, monkeypatch):
    """With every text in one hash group, only the bytes tell them apart."""
    monkeypatch.setattr(exact_dedup.F, "md5", lambda c: F.lit("00" * 16))
    rows = [(i, f"text {i % 4}") for i in range(20)]
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(documents(rows)).collect()}
    assert got == {i: (i % 4, 5) for i in range(20)}


def plain_fingerprint(text, shingle=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(400)) for _ in range(12)]
    rows = [(i, b) for i, b in enumerate(base)]
    for i in range(12, 90):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words).upper()))
    rows += [(90, None), (91, ""), (92, "two Words"), (93, "TWO words"), (94, "É É"), (95, "é é")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one_of_each_group(documents(rows))
    assert kept.columns == documents(rows).columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_one_row_of_each_group_stays_when_ids_repeat(documents):
    rows = [(1, "red"), (1, "red"), (2, "Red"), (2, "green"), (2, "blue"), (3, "blue"), (None, "blue"), (None, "grey")]
    kept = simhash.keep_one_of_each_group(documents(rows)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("blue", 2), ("green", 2), ("grey", None), ("red", 1)]


def test_links_find_every_close_pair_with_and_without_tiles(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))
              for c in centres for _ in range(6)} | {0, 1, 2**64 - 1, 2**63}
    want = plain_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    nodes = spark.createDataFrame(signed, "fingerprint long")
    for tile in (20_000, 2):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.link_fingerprints(nodes, 3, tile).collect()]
        assert all((want[a] == want[b]) for a, b in links)
        pairs = {frozenset(x) for x in links}
        assert plain_components(sorted(prints), lambda a, b: frozenset((a, b)) in pairs) == want


def test_no_task_holds_all_fingerprints_of_a_crowded_anchor(spark, monkeypatch):
    def sizes(max_bits):
        def run(batches):
            met = Counter(x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(met.values(), pa.int64())] * 2, names=["a", "b"])
        return run

    monkeypatch.setattr(simhash, "_compare", sizes)
    nodes = spark.range(4_000).select(F.shiftleft("id", 31).alias("fingerprint"))
    assert simhash.link_fingerprints(nodes, tile=500).agg(F.max("a")).first()[0] < 1_500


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(7, 7), (21, 7), (300, 301)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(20, 60)} | {301: 300}


def test_empty_tables(documents):
    empty = documents([(1, "x")]).filter("doc_id < 0")
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each_group(empty).count() == 0
