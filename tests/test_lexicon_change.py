"""Many terms at once, and scored uploads that follow a changed lexicon."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from tamiz.operators import lexicon
from tamiz.operators.term_matching import term_finder
from tamiz.plans import rescoring
from tamiz.sources.tables import read_table


def test_automaton_finds_what_testing_every_term_finds(spark, monkeypatch):
    dice = random.Random(2)
    terms = list(dict.fromkeys("".join(dice.choice("abñ #") for _ in range(dice.randrange(1, 5))) for _ in range(150)))
    texts = [(None,), ("",), *[("".join(dice.choice("abñ #c") for _ in range(dice.randrange(30))),) for _ in range(200)]]
    df = spark.createDataFrame(texts, "t string")

    def results():
        found = df.select("t", lexicon.count_terms(F.col("t"), terms).alias("n"), lexicon.any_term(F.col("t"), terms).alias("any"))
        active = spark.createDataFrame([("risk", t) for t in terms], "category string, term string")
        hits = lexicon.term_hit_counts(active, df.select(F.hash("t").alias("row_id"), F.col("t").alias("clean_text")),
                                       df.select(F.lit(1).alias("label"), F.col("t").alias("clean_text")), {"risk": terms})
        return sorted(map(str, found.collect())), sorted(map(str, hits.collect()))

    one_by_one = results()
    monkeypatch.setattr(lexicon, "MAX_TESTED_TERMS", 30)
    assert results() == one_by_one


def test_time_hardly_depends_on_the_number_of_terms():
    dice = random.Random(4)
    words = ["".join(dice.choice("abcdefghij") for _ in range(dice.randrange(3, 9))) for _ in range(3_000)]
    texts = [" ".join(dice.choice(words) for _ in range(15)) for _ in range(20_000)]

    def seconds(n):
        find = term_finder(tuple(dict.fromkeys(f"{dice.choice(words)} {dice.choice(words)}" for _ in range(n))))
        runs = []
        for _ in range(3):
            start = time.process_time()
            for text in texts:
                find(text)
            runs.append(time.process_time() - start)
        return min(runs)

    # Testing term after term would take 300 times as long. The bound leaves room for a busy machine.
    assert seconds(30_000) < 4 * seconds(100)


@pytest.fixture()
def base_and_all(spark, small_folder):
    rows = read_table(spark, small_folder, "lexicon_terms")
    return [lexicon.active_terms(lexicon.merge_lexicon(r)) for r in (rows.filter("origin = 'base'"), rows)]


def test_terms_that_say_nothing_new_change_nothing(base_and_all):
    old, _ = base_and_all
    assert rescoring.changed_terms(old, {**old, "risk": old["risk"][::-1]}) == []
