"""Learned lemmas: endings counted in plain Python with the entry itself left out, and the extended dictionary."""

from __future__ import annotations

from collections import Counter

from tamiz.operators.lemma_rules import MAX_ENDING, ending_rules, learned_lemmas
from tamiz.plans.lemmas import lemmatize_unseen_words
from tamiz.plans.text_jobs import lemmatize

SCHEMA = "form string, pos string, lemma string"
ENTRIES = [("gatos", "NOUN", "gato"), ("patos", "NOUN", "pato"), ("ratos", "NOUN", "rato"), ("luces", "NOUN", "luz"),
           ("voces", "NOUN", "voz"), ("comes", "VERB", "comer"), ("bebes", "VERB", "beber"), ("voy", "VERB", "ir"),
           ("sol", None, "sol"), ("a", "VERB", "haber"), ("pies", "NOUN", "pie"), ("𝒳s", "NOUN", "𝒳")]


def rule(form, lemma):
    shared = 0
    while shared < min(len(form), len(lemma)) and form[shared] == lemma[shared]:
        shared += 1
    return shared - len(form), lemma[shared:]


def plain_lemma(form, pos, entries):
    for n in range(min(len(form), MAX_ENDING), 0, -1):
        rules = Counter(rule(f, lem) for f, p, lem in entries if f[-n:] == form[-n:] and len(f) >= n and pos in (p, None))
        if rules:
            (cut, add), _ = max(rules.items(), key=lambda x: (x[1], x[0]))
            if len(form) + cut >= 0 and form[:len(form) + cut] + add:
                return form[:len(form) + cut] + add
    return form.lower()


def test_entries_are_judged_without_themselves(spark):
    entries = spark.createDataFrame(ENTRIES, SCHEMA)
    new = [("platos", None, None), ("nueces", None, None), ("x", None, None), ("s", None, None), ("Ñu", None, None)]
    words = spark.createDataFrame([*ENTRIES, *new], SCHEMA)
    got = {r.form: r.learned for r in learned_lemmas(words, ending_rules(entries)).collect()}
    assert got == {f: plain_lemma(f, p, [e for e in ENTRIES if e[0] != f]) for f, p, _ in [*ENTRIES, *new]}
    assert got["platos"] == "plato" and got["luces"] == "luz" and got["nueces"] == "nuez"


def test_dictionary_covers_all_words_of_the_posts(spark, small_folder, out_dir):
    rows = lemmatize_unseen_words(spark, small_folder, out_dir)
    assert rows.filter("lemma IS NULL OR lemma = '' OR lemma != lower(lemma)").count() == 0
    assert rows.count() == rows.select("form").distinct().count()
    assert spark.read.parquet(f"{out_dir}/accuracy").first().found >= 0.85
    dictionary = spark.read.parquet(f"{out_dir}/dictionary")
    word = rows.filter("NOT known AND form != lemma").first()
    texts = spark.createDataFrame([(1, f"#{word.form} {word.form} .")], "post_id long, clean_text string")
    assert lemmatize(texts, dictionary, "post_id").first().lemma_text == f"#{word.form} {word.lemma}"
