"""Choosing settings: the combined methods against plain Python, and the whole experiment on a small grid."""

from __future__ import annotations

import pytest

from tamiz.plans import training
from tamiz.plans.intake import stratified_split_job
from tamiz.sources.tables import read_table


def test_experiment_saves_the_parameters_it_used(spark, small_folder, out_dir, monkeypatch):
    monkeypatch.setattr(training, "GRID", {"ngram_max": (1,), "min_df": (2,), "max_df": (1.0,), "C": (5.0,),
                                           "class_weight": ("none", "balanced")})
    summary = {r.model_key: r for r in training.train_experiment(spark, small_folder, out_dir).collect()}
    n_val = stratified_split_job(spark, small_folder).filter("split = 'val'").count()
    assert len(summary) == 4 and all(r.n_val == n_val and 0 <= r.roc_auc <= 1 for r in summary.values())
    used = {r.parameter: r.value for r in spark.read.json(f"{out_dir}/logreg_tfidf/parameters").collect()}
    assert used["c"] == "5.0" and used["ngram_max"] == "1" and used["max_df"] == "1.0"
    assert spark.read.parquet(f"{out_dir}/logreg_tfidf/vocabulary").filter("term like '% %'").count() == 0
