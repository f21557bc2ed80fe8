"""License templates against regular expressions, and license labels of a small table."""

from __future__ import annotations

import random
import re

import pytest

from tamiz.llm import licenses, queries
from tamiz.llm.batches import words_of


def as_pattern(markup):
    """The same template as a regular expression over words with a space after each."""
    out = ""
    for k, part in enumerate(re.split(r"<<(.*?)>>", markup)):
        if k % 2 == 0:
            out += "".join(re.escape(w.decode()) + " " for w in words_of(part.encode()))
        elif part == "optional":
            out += "(?:"
        elif part == "end":
            out += ")?"
        else:
            out += r"(?:\S+ ){%s,%s}" % tuple(part.removeprefix("any ").split("-"))
    return re.compile(out)


def test_automaton_accepts_what_regular_expressions_do():
    templates = ["a b", "a <<any 0-2>> b", "a <<optional>>b <<optional>>c<<end>> a<<end>> c",
                 "b <<any 1-3>> <<optional>>a<<end>> c", "c <<optional>>a<<end>>", "a b <<any 2-2>> b b"]
    automaton, patterns = licenses.TemplateAutomaton(templates), [as_pattern(t) for t in templates]
    dice = random.Random(3)
    for _ in range(400):
        words = [dice.choice("abcd") for _ in range(dice.randrange(14))]
        want = []
        for start in range(len(words)):
            for number, pattern in enumerate(patterns):
                ends = [stop for stop in range(start + 1, len(words) + 1)
                        if pattern.fullmatch("".join(w + " " for w in words[start:stop]))]
                want += [(number, start, max(ends) - start)] if ends else []
        assert automaton.places([w.encode() for w in words]) == want


def test_templates_are_checked():
    for bad in ("<<any 0-3>> license", "<<optional>>a<<end>>", "a <<optional>> b"):
        with pytest.raises(ValueError):
            licenses.TemplateAutomaton([bad])


def test_labels_of_documents(spark, tmp_path):
    permission = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the 'Software'), to deal in the Software without restriction, including "
                  "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                  "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                  "following conditions: The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software.")
    texts = [
        (1, "Released UNDER the MIT-License. under the mit license", 9, 2, 1, 5, "mit", "mit", 8 / 9),
        (2, permission, len(words_of(permission.encode())), 0, None, None, "", "mit", 1.0),
        (3, permission.replace("merge", "burn"), len(words_of(permission.encode())), 0, None, None, "", "", 0.0),
        (4, "Licensed under the Apache License, Version 2.0 or CC BY-NC 4.0", 14, 2, 3, 9, "apache-2,cc-by-nc",
         "apache-2,cc-by-nc", 10 / 14),
        (5, "under the GNU General Public License, version 3", 8, 0, None, None, "", "gpl-3", 1.0),
        (6, None, 0, 0, None, None, "", "", 0.0), (7, "", 0, 0, None, None, "", "", 0.0),
        (8, "mit mit under the mit", 5, 0, None, None, "", "", 0.0),
        (8, "cc by nc " * 2, 6, 2, 0, 3, "cc-by-nc", "cc-by-nc", 1.0),
    ]
    spark.createDataFrame([(r[0], r[1], "x") for r in texts], "doc_id long, text string, n_words string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = queries.license_labels(spark, str(tmp_path)).collect()
    want = [(r[0], *r[2:]) for r in texts]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    assert licenses.find_licenses(empty).count() == 0
