"""Jobs on unusual inputs: nothing kept, stopped runs, re-sent rows, large lexicons, three classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tamiz.operators import corpus, lexicon
from tamiz.plans import evaluation
from tamiz.streaming import uploads

T0 = dt.datetime(2025, 6, 1)
UPLOADS = "row_id bigint, batch_id bigint, author string, contenido string, lang_hint string, posted_at timestamp"


def test_text_column_guess_keeps_accented_letters():
    assert corpus.guess_text_column(["id", "Contenido!", "un texto", "TEXTO"]) == "TEXTO"
    assert corpus.guess_text_column(["pöst", "el mensaje largo"]) == "el mensaje largo"
    assert corpus.guess_text_column(["téxt", "id"]) is None
    assert corpus.guess_text_column(["my_text_b", "text a"]) == "my_text_b"


def test_a_lexicon_of_thirty_thousand_terms(spark):
    terms = [f"w{i:05d}x" for i in range(30_000)]
    active = spark.createDataFrame([("risk", t, "base", i + 1) for i, t in enumerate(terms)],
                                   "category string, term string, origin string, rank int")
    by_category = lexicon.active_terms(active)
    ups = spark.createDataFrame([(1, "a w00007x w29999x"), (2, "w00007x"), (3, "none")], "row_id long, clean_text string")
    posts = spark.createDataFrame([(1, "w00007x"), (0, "w00007x w00001x")], "label int, clean_text string")
    hits = lexicon.term_hit_counts(active, ups, posts, by_category).filter("n_uploads + n_pos + n_neg > 0").collect()
    assert {r.term: (r.n_uploads, r.n_pos, r.n_neg) for r in hits} == {
        "w00007x": (2, 1, 1), "w29999x": (1, 0, 0), "w00001x": (0, 0, 1)}


def test_a_resent_row_takes_its_newest_verdict(spark, out_dir):
    batches = spark.createDataFrame([(1, "f.csv", None, None, "keyword", None, None, T0)],
                                    "batch_id long, file_name string, sheet_name string, text_column string, "
                                    "model_key string, high_threshold double, low_threshold double, received_at timestamp")
    row = spark.createDataFrame([(1, 1, "a", "hoy ayuno", None, T0)], UPLOADS)
    empty = {c: [] for c in lexicon.CATEGORIES}
    for i, terms in enumerate(({**empty, "risk": ["zzz"]}, {**empty, "risk": ["ayuno"]})):
        row.coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
        uploads.start_scoring(spark, f"{out_dir}/in", f"{out_dir}/table", f"{out_dir}/ck", row.schema, batches,
                              terms).awaitTermination()
        scored = uploads.read_scored(spark, f"{out_dir}/table").collect()
        assert [(r.row_id, r.probability) for r in scored] == [(1, (0.08, 0.92)[i])]


def test_multiclass_metrics_by_hand(spark, out_dir):
    a, c, i = "anorexia", "control", "incierto"
    rows = [(1, 1, "m", a, [0.7, 0.2, 0.1], T0), (2, 1, "m", a, [0.1, 0.8, 0.1], dt.datetime(2025, 1, 1)),
            (3, 2, "m", c, [0.4, 0.4, 0.2], T0), (4, 3, "m", i, [0.1, 0.3, 0.6], T0), (5, 4, "m", c, [0.2, 0.7, 0.1], T0),
            (6, 5, "m", "Control", [1.0, 0.0, 0.0], T0), (7, 6, "m", c, [1.0, None, 0.0], T0), (8, 7, "m", c, [1.0, 0.0], T0),
            (9, 8, "m", c, [float("nan"), 0.0, 0.0], T0), (10, 9, "m", None, [1.0, 0.0, 0.0], T0), (11, 1, "n", a, [0.5, 0.5, 0.0], T0)]
    spark.createDataFrame(rows, "score_id long, post_id long, model_key string, reviewed_class string, "
                                "class_scores array<double>, scored_at timestamp").write.parquet(f"{out_dir}/triage_scores.parquet")
    got = {r.model_key: r for r in evaluation.evaluate_multiclass(spark, out_dir, f"{out_dir}/side").collect()}
    m = got["m"]
    assert (m.n, m.accuracy) == (4, 0.75)
    # anorexia: 1 of 2 predicted right, all found; control: 1 of 1 right, 1 of 2 found; incierto: all right.
    assert [round(x, 9) for x in (m.precision, m.recall, m.f1)] == [
        round((0.5 + 1 + 1) / 3, 9), round((1 + 0.5 + 1) / 3, 9), round((2 / 3 + 2 / 3 + 1) / 3, 9)]
    assert m.roc_auc == 1.0
    assert (got["n"].n, got["n"].accuracy, got["n"].roc_auc) == (1, 1.0, None)
    assert spark.read.parquet(f"{out_dir}/side/confusion").agg(F.sum("n")).first()[0] == 5
