"""Tuning of the hybrid, lemma and forest models over their parameter grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import sampling, tuning
from tamiz.plans import training
from tamiz.plans.intake import prepared_posts, split_posts
from tamiz.plans.text_jobs import active_lexicon
from tamiz.session import cut_lineage, work_folder

HYBRID, LEMMA, FOREST = "hybrid_logreg", "hybrid_lemma_logreg", "random_forest_svd"


def tune_models(spark: SparkSession, folder: str, output: str | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """Mean five-fold AUC of every candidate of three models; each winner is refitted on all training rows and saved.

    Below ``output``, each model key has its model and ``parameters``.
    """
    folds = sampling.stratified_folds(prepared_posts(spark, folder), k=k, seed=seed).select("post_id", "fold")
    folds = cut_lineage(folds)
    posts = split_posts(spark, folder, seed).filter("split = 'train'").join(folds, "post_id")
    lemmas = training.lemma_posts(spark, folder)[0].filter("split = 'train'").join(folds, "post_id")
    tuned = tuning.cross_validate({FOREST: posts, HYBRID: posts, LEMMA: lemmas}, active_lexicon(spark, folder)[1], FOREST, k,
                                  seed=seed)
    best = tuning.best_candidates(tuned)
    out = output or work_folder(spark, "tune_models")
    table = spark.createDataFrame(
        [(key, i, c, balanced, None, None, None, None) for key in (HYBRID, LEMMA)
         for i, (c, balanced) in enumerate(tuning.LOGREG_GRID)]
        + [(FOREST, i, None, None, *candidate) for i, candidate in enumerate(tuning.FOREST_GRID)],
        "model_key string, candidate int, c double, balanced boolean, components int, trees int, max_depth int, min_leaf int")
    chosen = F.create_map(*[x for key, number in best.items() for x in (F.lit(key), F.lit(number))])
    result = table.join(tuned, ["model_key", "candidate"]).withColumn("is_best", F.col("candidate") == chosen[F.col("model_key")])

    for key, train in ((HYBRID, training.train_hybrid_logreg), (LEMMA, training.train_lemma_logreg)):
        train(spark, folder, *tuning.LOGREG_GRID[best[key]], output=f"{out}/{key}")
    components, trees, depth, leaf = tuning.FOREST_GRID[best[FOREST]]
    training.train_random_forest(spark, folder, components, trees, depth or tuning.MAX_DEPTH, seed, f"{out}/{FOREST}", leaf)
    for key in best:
        result.filter((F.col("model_key") == key) & F.col("is_best")).write.json(f"{out}/{key}/parameters")
    return result
