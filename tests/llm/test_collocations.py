"""Phrase mining against plain counting in dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tamiz.llm import collocations


def plain_phrases(rows, min_count, limit):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= min_count}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * n >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, n in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, sizes[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(rows)[:limit])]
    return sorted(out)


@pytest.mark.parametrize("side, grid, numbers", [(256, 64, 4_000_000), (2, 3, 50)])
def test_phrases_match_plain_counting(spark, monkeypatch, side, grid, numbers):
    monkeypatch.setattr(collocations, "SIDE", side)
    monkeypatch.setattr(collocations, "GRID", grid)
    monkeypatch.setattr(collocations, "COUNTED_NUMBERS", numbers)
    dice = random.Random(5)
    words = ["to", "be", "or", "not", "é", "B", "New", "York", "\x1c", "you\xa0know", "日本"]
    rows = [(dice.choice(["en", "en", "de", None, "und"]),
             "".join(dice.choice(words) + dice.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(dice.randrange(60))))
            for _ in range(150)]
    rows += [("en", "In New York City, in new york city"), ("en", None), ("en", ""), ("fr", "a a a a a a a a a a"), (None, " . ")] * 4
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "lang string, text string, n string").repartition(3)
    got = collocations.top_phrases(collocations.mine_phrases(docs, min_count=4), 25).collect()
    want = plain_phrases(rows, 4, 25)
    assert sorted(map(tuple, got)) == want
    assert len(want) > 60


def test_tiles_count_like_a_dictionary():
    dice = np.random.default_rng(1)
    cells = (dice.zipf(1.3, 300_000) % 100_000) << 32 | (dice.zipf(1.3, 300_000) % 100_000)
    cells[::50] = -1
    found, n = collocations.count_cells(cells)
    assert dict(zip(found.tolist(), n.tolist())) == Counter(cells[cells >= 0].tolist())
    assert len(found) == len(set(found.tolist()))


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 9 * 10**17 + 7, 9 * 10**17 + 11, 9 * 10**17 + 13
    row = spark.createDataFrame([(a, [left, a], [right, a])], "n long, heads array<long>, tails array<long>")
    assert row.select(collocations.weakest_cut()["score"]).first()[0] == 2_000_000 * a // (left + right)


def test_no_documents(documents):
    assert collocations.top_phrases(collocations.mine_phrases(documents([]))).count() == 0
