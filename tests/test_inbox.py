"""Uploaded files as they come: usable rows judged, unusable files listed, large sheets streamed."""

from __future__ import annotations

import tracemalloc
from itertools import islice

import pytest

from tamiz.plans.inbox import classify_inbox_files
from tamiz.sources.uploaded_files import UnusableFile, read_upload
from xlsx_files import workbook_bytes

# Made-up uploads for the test. The text column comes under several names.
SHEETS = [("portada", [["notas"], ["nada"]]),
          ("datos", [["id", "Texto", "fecha"], ["1", "quiero ayunar", None], ["2", "  NaN "], [None, None, "x"],
                     ["4", "hola", "y", "más allá"]])]
CSV = '﻿id,texto\r\n1,"dos\r\nlíneas, ""así"""\r\n\r\n2,\r\n3,null\r\n4,ayunar 100\r\n'
FILES = [
    (1, "a.XLSX", "datos", "Texto", workbook_bytes(SHEETS)),
    (2, "b.csv", None, None, CSV.encode()),
    (3, "b.csv", None, "Texto", CSV.encode()),
    (4, "c.xlsx", "otra", "", workbook_bytes(SHEETS)),
    (5, "cut.xlsx", "datos", "Texto", workbook_bytes(SHEETS)[:-200]),
    (6, "latin.csv", None, "texto", "texto\nñandú\n".encode("latin-1")),
    (7, "late.csv", None, "texto", b"texto\n" + b"bien\n" * 30_000 + b"\xff\n"),
    (8, "note.txt", None, "texto", b"texto\nhola\n"),
    (9, "none.csv", None, "texto", None),
    (10, "empty.csv", None, "texto", b""),
    (11, "blank.csv", None, "texto", b"texto,id\n ,1\nnone,2\n"),
    (12, "head.csv", None, "texto", b"texto\n"),
]


@pytest.fixture()
def inbox(spark, tmp_path):
    terms = [(1, "risk", "ayunar", "base", 1), (2, "positive_safe", "hola", "base", 1)]
    spark.createDataFrame(terms, "term_id long, category string, term string, origin string, position int").write.parquet(
        f"{tmp_path}/lexicon_terms.parquet")
    spark.createDataFrame(FILES, "file_id long, file_name string, sheet_name string, text_column string, content binary"
                          ).repartition(3).write.parquet(f"{tmp_path}/inbox_files.parquet")
    return str(tmp_path)


def test_one_damaged_file_among_many(spark, inbox):
    judged = classify_inbox_files(spark, inbox, f"{inbox}/out").drop("contenido").collect()
    assert sorted(map(tuple, judged)) == [
        (1, 1, "datos", "Texto", ["1", "quiero ayunar", None], "keywords", 0.92, "anorexia"),
        (1, 4, "datos", "Texto", ["4", "hola", "y"], "safe_gate", 0.05, "control"),
        (2, 1, None, "texto", ["1", 'dos\r\nlíneas, "así"'], "keywords", 0.08, "control"),
        (2, 4, None, "texto", ["4", "ayunar 100"], "keywords", 0.92, "anorexia")]
    assert dict(map(tuple, spark.read.parquet(f"{inbox}/out/rejected").collect())) == {
        3: "no_text_column", 4: "no_text_column", 5: "damaged", 6: "not_utf8", 7: "not_utf8", 8: "unknown_type",
        9: "no_content", 10: "no_content", 11: "no_valid_text", 12: "no_valid_text"}
    summary = spark.read.parquet(f"{inbox}/out/summary").select("file_id", "n_rows", "n_valid", "label", "n", "percent")
    assert sorted(map(tuple, summary.collect())) == [
        (1, 4, 2, "anorexia", 1, 50.0), (1, 4, 2, "control", 1, 50.0),
        (2, 4, 2, "anorexia", 1, 50.0), (2, 4, 2, "control", 1, 50.0)]


def test_a_large_sheet_is_read_in_little_memory():
    n = 60_000
    content = workbook_bytes([("datos", [["texto", "n"]] + [[f"texto número {i}", str(i)] for i in range(n)])])
    tracemalloc.start()
    _, _, rows = read_upload("big.xlsx", content)
    count = 0
    while some := list(islice(rows, 1_000)):
        count += len(some)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == n and some == []
    assert peak < 4_000_000


def test_reasons_are_errors_of_their_own():
    with pytest.raises(UnusableFile, match="damaged"):
        read_upload("x.xlsx", b"PK\x03\x04 nothing")
