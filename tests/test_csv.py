"""CSV export and intake round trip with awkward values."""

from __future__ import annotations

import os

from tamiz.sources.csv_files import read_csv_corpus, write_csv

COLUMNS = ["post_id", "user_id", "tweet_id", "tweet_text", "class", "source_file"]

# Made-up posts for the test: quotes, commas, tabs, newlines, padding, emoji,
# mojibake and ids that look like numbers.
ROWS = [
    ("1", "1184409723310000001.0", "0012", 'dijo "basta", y se fue', "anorexia", "a.csv"),
    ("2", "77", None, "línea uno\nlínea dos\r\ny tres", "control", "b.xlsx"),
    ("3", None, "5", "  espacios alrededor\t ", " Control\n", "a.csv"),
    ("4", "8", "9", "emoji 😀 y Ã¡rbol", None, "c d é.csv"),
    ("5", "1e5", "NaN", "null", "", "a.csv"),
    ("6", "0", "0", ",,,", "incierto", "a.csv"),
]


def test_round_trip_keeps_values(spark, out_dir):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    path = f"{out_dir}/csv"
    write_csv(df.repartition(3), path, bom=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_csv_corpus(spark, path, COLUMNS)
    assert back.columns == COLUMNS
    assert all(t == "string" for _, t in back.dtypes)
    got = {r.post_id: tuple(r) for r in back.collect()}

    def same(a, b):
        return a == b or (a in (None, "") and b in (None, ""))

    for row in ROWS:
        assert all(same(a, b) for a, b in zip(got[row[0]], row)), (got[row[0]], row)
