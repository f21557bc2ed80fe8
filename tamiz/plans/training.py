"""Training jobs: TF-IDF, hybrid, lemma and embedding logistic regressions, a
calibrated linear SVM, a random forest on SVD + lexical features, a
cross-validated grid search and the whole experiment.

Every job trains on the 'train' part of the seeded split and scores the
'val' part, returning (post_id, label, probability). Models are saved with
what they need to score new text (vocabulary, lexicon) below ``output``.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import embeddings, features, metrics, models, sampling, svd, tfidf, tuning
from tamiz.plans.features_jobs import FeatureSet, feature_set, scaled_lexical
from tamiz.plans.intake import ingest_labelled_corpus, prepared_posts, split_posts
from tamiz.plans.text_jobs import active_lexicon, lemmatize
from tamiz.session import cut_lineage, work_folder
from tamiz.sources.tables import read_table

OUTPUT_COLUMNS = ["post_id", "label", "probability"]


def _tfidf_vectors(fs: FeatureSet) -> DataFrame:
    entries = fs.weights.select("post_id", F.col("index").alias("position"), F.col("weight").alias("value"))
    return features.with_vectors(fs.posts.select("post_id", "label", "split"), entries, fs.vocab.size)


def _lexical_vectors(fs: FeatureSet, weights: DataFrame, size: int) -> tuple[DataFrame, dict]:
    """Vectors of ``weights`` (positions below ``size``) followed by the scaled lexical features, and their statistics."""
    names = features.lexical_feature_names()
    scaled, stats = scaled_lexical(fs)
    entries = features.assemble_long(weights, features.to_long(scaled, names), size, names)
    return features.with_vectors(fs.posts.select("post_id", "label", "split"), entries, size + len(names)), stats


def _with_balanced_weights(df: DataFrame) -> DataFrame:
    w = features.class_weights(df.select("post_id", "label"))
    return df.join(F.broadcast(w.select("label", "weight").distinct()), "label")


def _training_folds(spark: SparkSession, folder: str, k: int, seed: int) -> DataFrame:
    """(post_id, fold) of every prepared post; a job joins its training rows, so all jobs share the same folds."""
    return sampling.stratified_folds(prepared_posts(spark, folder), k=k, seed=seed).select("post_id", "fold")


def _score_val(model, data: DataFrame) -> DataFrame:
    val = data.filter(F.col("split") == "val")
    return models.positive_probability(model.transform(val)).select(*OUTPUT_COLUMNS)


def _save(fs: FeatureSet, out: str, kind: str, stats: dict[str, tuple[float, float]] | None = None,
          components: DataFrame | None = None, forms: DataFrame | None = None, parts: int = 1) -> None:
    """Write, beside the fitted classifier, all else that it needs to score new text.

    That is the vocabulary and, where the model uses them, the lexicon with
    the scaling statistics, the SVD components and the lemma dictionary. The
    table ``kind`` comes last and tells the loader what to read.
    """
    spark = fs.posts.sparkSession
    tables = {"vocabulary": fs.vocab.table, "svd_components": components, "lemma_forms": forms}
    if stats is not None:
        tables["lexicon"] = fs.lexicon
        tables["scaling"] = spark.createDataFrame([(n, float(m), float(s)) for n, (m, s) in stats.items()],
                                                  "feature string, mean double, deviation double")
    tables["kind"] = spark.createDataFrame([(kind, forms is not None, parts)],
                                           "kind string, on_lemmas boolean, parts int")
    for name, table in tables.items():
        if table is not None:
            table.write.mode("errorifexists").parquet(f"{out}/{name}")


def train_logreg(spark: SparkSession, folder: str, c: float = 1.0, output: str | None = None, balanced: bool = False,
                 **vocabulary) -> DataFrame:
    """L2 logistic regression on TF-IDF of the cleaned posts; validation probabilities.

    ``vocabulary`` holds ``min_df``, ``max_df`` and ``ngram_max`` where they differ from the usual ones.
    """
    fs = feature_set(spark, folder, **vocabulary)
    data = cut_lineage(_tfidf_vectors(fs))
    train = data.filter(F.col("split") == "train")
    if balanced:
        train = _with_balanced_weights(train)
    model = models.fit_logreg(train, c, "weight" if balanced else None)
    out = output or work_folder(spark, "train_logreg")
    model.write().save(f"{out}/model")
    _save(fs, out, "tfidf")
    return _score_val(model, data)


def train_hybrid_logreg(spark: SparkSession, folder: str, c: float = 1.0, balanced: bool = False,
                        output: str | None = None, text: DataFrame | None = None,
                        forms: DataFrame | None = None) -> DataFrame:
    """Logistic regression on TF-IDF plus scaled lexical features; validation probabilities.

    ``text`` replaces the prepared posts; if it was lemmatised, ``forms`` is
    the dictionary used, which is saved with the model.
    """
    fs = feature_set(spark, folder, text)
    vectors, stats = _lexical_vectors(fs, fs.weights, fs.vocab.size)
    data = cut_lineage(vectors)
    train = data.filter(F.col("split") == "train")
    if balanced:
        train = _with_balanced_weights(train)
    model = models.fit_logreg(train, c, "weight" if balanced else None)
    out = output or work_folder(spark, "train_hybrid_logreg")
    model.write().save(f"{out}/model")
    _save(fs, out, "hybrid", stats, forms=forms)
    return _score_val(model, data)


def train_calibrated_svm(spark: SparkSession, folder: str, c: float = 1.0, k: int = 5, seed: int = 42,
                         output: str | None = None) -> DataFrame:
    """Balanced linear SVM on TF-IDF with five-fold sigmoid calibration.

    For each fold an SVM is fitted on the other folds and a Platt sigmoid on
    the held-out margins; a validation post's probability is the mean of the
    five calibrated SVMs.
    """
    fs = feature_set(spark, folder)
    data = _tfidf_vectors(fs)
    train = data.filter(F.col("split") == "train")
    folds = _training_folds(spark, folder, k, seed)
    train = cut_lineage(train.join(folds, "post_id"))
    val = cut_lineage(data.filter(F.col("split") == "val"))
    out = output or work_folder(spark, "train_calibrated_svm")

    def fold_model(f: int) -> tuple[object, float, float]:
        fit_rows = _with_balanced_weights(train.filter(F.col("fold") != f))
        svm = models.fit_svm(fit_rows, c, "weight")
        platt = models.fit_platt(models.svm_margin(svm, train.filter(F.col("fold") == f)))
        svm.write().save(f"{out}/svm_{f}")
        platt.write().save(f"{out}/calibrator_{f}")
        return svm, float(platt.coefficients[0]), float(platt.intercept)

    # The folds are independent; their fits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=k) as pool:
        model = models.CalibratedSvm(list(pool.map(fold_model, range(k))))
    _save(fs, out, "svm", parts=k)
    return _score_val(model, val)


def train_random_forest(spark: SparkSession, folder: str, k: int = 10, trees: int = 200, depth: int = 10,
                        seed: int = 42, output: str | None = None, min_leaf: int = 1) -> DataFrame:
    """Balanced random forest on rank-k SVD coordinates plus scaled lexical features."""
    fs = feature_set(spark, folder)
    train_ids = fs.posts.filter(F.col("split") == "train").select("post_id")
    entries = fs.weights
    model_svd = svd.fit_svd(entries.join(train_ids, "post_id"), fs.vocab.size, k)
    coords = svd.project(entries, model_svd, fs.posts.select("post_id"))
    coords = coords.select("post_id", F.col("component").alias("index"), F.col("value").alias("weight"))
    vectors, stats = _lexical_vectors(fs, coords, k)
    data = cut_lineage(vectors)
    train = _with_balanced_weights(data.filter(F.col("split") == "train"))
    model = models.fit_forest(train, trees, depth, min_leaf, "weight", seed)
    out = output or work_folder(spark, "train_random_forest")
    model.write().save(f"{out}/model")
    _save(fs, out, "forest", stats, components=model_svd.components)
    return _score_val(model, data)


def lemma_posts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The split posts with lemmas as their text, and the form dictionary."""
    posts = split_posts(spark, folder)
    forms = read_table(spark, folder, "lemma_forms")
    lem = lemmatize(posts, forms, "post_id")
    return posts.join(lem, "post_id").select("post_id", F.col("lemma_text").alias("clean_text"), "label", "split"), forms


def train_lemma_logreg(spark: SparkSession, folder: str, c: float | None = 10.0, balanced: bool = False,
                       output: str | None = None) -> DataFrame:
    """The hybrid model on lemmatised text; the lexical features see lemmas too.

    C and weighting default to the values the hybrid grid selects on this task. With ``c`` None they are chosen anew,
    by the best mean AUC over five folds of the training rows, which takes 40 more fits.
    """
    text, forms = lemma_posts(spark, folder)
    if c is None:
        text = cut_lineage(text)
        rows = text.filter(F.col("split") == "train").join(_training_folds(spark, folder, 5, 42), "post_id")
        found = tuning.cross_validate({"lemma": rows}, active_lexicon(spark, folder)[1])
        c, balanced = tuning.LOGREG_GRID[tuning.best_candidates(found)["lemma"]]
    return train_hybrid_logreg(spark, folder, c, balanced, output or work_folder(spark, "train_lemma_logreg"), text,
                               forms)


def post_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One embedding per post: the mean of its pooled token-state rows."""
    pooled = embeddings.mean_pool(read_table(spark, folder, "token_states"))
    per_dim = pooled.select("post_id", F.posexplode("embedding").alias("j", "x"))
    return (per_dim.groupBy("post_id", "j").agg(F.avg("x").alias("x"))
            .groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("j", "x"))).alias("e"))
            .select("post_id", F.transform("e", lambda s: s["x"]).alias("embedding")))


def train_embedding_logreg(spark: SparkSession, folder: str, k: int = 5, seed: int = 42,
                           grid: tuple[tuple[float, bool], ...] = ((0.1, False), (0.1, True), (1.0, False), (1.0, True),
                                                                   (5.0, False), (5.0, True), (10.0, False), (10.0, True)),
                           output: str | None = None) -> DataFrame:
    """Logistic regression on frozen, unscaled post embeddings, C and weighting tuned by five-fold AUC."""
    posts = split_posts(spark, folder).select("post_id", "label", "split")
    data = posts.join(post_embeddings(spark, folder), "post_id").withColumn(
        "features", array_to_vector("embedding"))
    train = data.filter(F.col("split") == "train")
    folds = _training_folds(spark, folder, k, seed)
    train = cut_lineage(train.join(folds, "post_id"))
    preds = []
    for ci, (c, bal) in enumerate(grid):
        for f in range(k):
            tr = train.filter(F.col("fold") != f)
            if bal:
                tr = _with_balanced_weights(tr)
            m = models.fit_logreg(tr, c, "weight" if bal else None)
            preds.append(models.positive_probability(m.transform(train.filter(F.col("fold") == f)))
                         .select(F.lit(ci).alias("candidate"), F.lit(f).alias("fold"), "label", "probability"))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    auc = metrics.roc_auc(allp, ["candidate", "fold"]).groupBy("candidate").agg(F.avg("auc").alias("m"))
    best = auc.orderBy(F.desc("m"), "candidate").first()["candidate"]
    c, bal = grid[best]
    tr = _with_balanced_weights(train) if bal else train
    model = models.fit_logreg(tr, c, "weight" if bal else None)
    model.write().save(f"{output or work_folder(spark, 'train_embedding_logreg')}/model")
    return _score_val(model, data.join(posts.select("post_id"), "post_id"))


def train_text_encoder_logreg(spark: SparkSession, folder: str, make_encoder, dim: int, c: float = 0.1,
                              output: str | None = None) -> DataFrame:
    """Balanced logistic regression on the user's sentence encoder; validation probabilities."""
    vectors = embeddings.embed_texts(split_posts(spark, folder), "clean_text", make_encoder, dim)
    data = cut_lineage(vectors.select("post_id", "label", "split", array_to_vector("embedding").alias("features")))
    model = models.fit_logreg(_with_balanced_weights(data.filter(F.col("split") == "train")), c, "weight")
    model.write().save(f"{output or work_folder(spark, 'train_text_encoder_logreg')}/model")
    return _score_val(model, data)


GRID = {
    "ngram_max": (1, 2),
    "min_df": (2, 5),
    "max_df": (0.95, 1.0),
    "C": (1.0, 5.0, 10.0),
    "class_weight": ("none", "balanced"),
}


def grid_candidates() -> list[dict]:
    """The 48 candidates of the TF-IDF logistic regression grid, in grid order."""
    keys = list(GRID)
    return [dict(zip(keys, vals)) for vals in itertools.product(*GRID.values())]


def _fold_vectors(rows: DataFrame, fold: int, cand: dict) -> DataFrame:
    fit_rows = rows.filter(F.col("fold") != fold)
    vocab = tfidf.fit_vocabulary(fit_rows, min_df=cand["min_df"], max_df=cand["max_df"], ngram_max=cand["ngram_max"])
    w = tfidf.tfidf_weights(rows, vocab, "post_id", ngram_max=cand["ngram_max"], with_index=True)
    entries = w.select("post_id", F.col("index").alias("position"), F.col("weight").alias("value"))
    return cut_lineage(features.with_vectors(rows.select("post_id", "label", "fold"), entries, vocab.size))


def grid_search(spark: SparkSession, folder: str, k: int = 5, seed: int = 42, parallelism: int = 8,
                output: str | None = None) -> DataFrame:
    """Mean validation-fold AUC of each grid candidate, features refitted inside each fold.

    Candidates that differ only in C or class weighting share the fold's
    vocabulary and vectors; the (feature setting, fold) tasks run
    concurrently, ``parallelism`` at a time. The best candidate
    (ties to the first in grid order) is refitted on all training rows and
    saved with its parameters.
    """
    train = split_posts(spark, folder, seed).filter(F.col("split") == "train").select("post_id", "clean_text", "label")
    folds = _training_folds(spark, folder, k, seed)
    rows = cut_lineage(train.join(folds, "post_id"))
    cands = grid_candidates()
    feature_keys = sorted({(c["ngram_max"], c["min_df"], c["max_df"]) for c in cands}, key=str)

    def fold_task(fk, f):
        members = [i for i, c in enumerate(cands) if (c["ngram_max"], c["min_df"], c["max_df"]) == fk]
        vec = _fold_vectors(rows, f, cands[members[0]])
        fitted = models.fit_logregs(_with_balanced_weights(vec.filter(F.col("fold") != f)), [
            (cands[ci]["C"], "weight" if cands[ci]["class_weight"] == "balanced" else None) for ci in members])
        return [models.positive_probability(m.transform(vec.filter(F.col("fold") == f))).select(
            F.lit(ci).alias("candidate"), F.lit(f).alias("fold"), "label", "probability") for ci, m in zip(members, fitted)]

    # Each (feature setting, fold) task fits its vocabulary once and then all
    # candidates sharing it together; tasks run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = pool.map(lambda t: fold_task(*t), [(fk, f) for fk in feature_keys for f in range(k)])
        preds = [p for group in done for p in group]
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    out = output or work_folder(spark, "grid_search")
    allp.write.mode("errorifexists").parquet(f"{out}/fold_predictions")
    auc = metrics.roc_auc(spark.read.parquet(f"{out}/fold_predictions"), ["candidate", "fold"])
    mean = auc.groupBy("candidate").agg(F.avg("auc").alias("mean_auc"))
    table = spark.createDataFrame(
        [(i, {key: str(v) for key, v in c.items()}) for i, c in enumerate(cands)], "candidate int, params map<string,string>")
    res = table.join(mean, "candidate", "left").cache()
    best = res.orderBy(F.desc_nulls_last("mean_auc"), "candidate").first()["candidate"]
    best_c = cands[best]
    vocab = tfidf.fit_vocabulary(rows, min_df=best_c["min_df"], max_df=best_c["max_df"], ngram_max=best_c["ngram_max"])
    w = tfidf.tfidf_weights(rows, vocab, "post_id", ngram_max=best_c["ngram_max"], with_index=True)
    entries = w.select("post_id", F.col("index").alias("position"), F.col("weight").alias("value"))
    data = features.with_vectors(rows.select("post_id", "label"), entries, vocab.size)
    bal = best_c["class_weight"] == "balanced"
    model = models.fit_logreg(_with_balanced_weights(data) if bal else data, best_c["C"], "weight" if bal else None)
    model.write().save(f"{out}/best_model")
    vocab.table.write.mode("errorifexists").parquet(f"{out}/best_vocabulary")
    spark.createDataFrame([{key: str(v) for key, v in best_c.items()}]).write.mode("errorifexists").json(f"{out}/best_params")
    return res.select("candidate", "params", "mean_auc", (F.col("candidate") == best).alias("is_best"))


def _summary_row(model_key: str, preds: DataFrame) -> DataFrame:
    rows = preds.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).withColumn(
        "model_key", F.lit(model_key))
    m = metrics.classification_metrics(rows, ["model_key"])
    auc = metrics.roc_auc(rows, ["model_key"])
    return m.join(auc.select("model_key", F.col("auc").alias("roc_auc")), "model_key", "left").select(
        "model_key", F.col("n").alias("n_val"), "accuracy", "precision", "recall", "f1", "roc_auc")


def train_experiment(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole run: prepare, split, tune, fit the four classic models, evaluate and save everything.

    The posts first pass the intake checks. Each model gets its folder
    (model, vocabulary, parameters, validation outcomes and error slices); a
    summary table of all models is written as JSON.
    """
    out = output or work_folder(spark, "train_experiment")
    ingest_labelled_corpus(spark, folder, f"{out}/corpus")
    grid = grid_search(spark, folder, output=f"{out}/grid_search")
    best = grid_candidates()[grid.filter("is_best").first()["candidate"]]
    tuned = {"c": best["C"], "balanced": best["class_weight"] == "balanced",
             **{name: best[name] for name in ("ngram_max", "min_df", "max_df")}}
    runs = {
        "logreg_tfidf": (train_logreg, tuned),
        "hybrid_logreg": (train_hybrid_logreg, {"c": 1.0, "balanced": False}),
        "linear_svm": (train_calibrated_svm, {"c": 1.0, "k": 5}),
        "random_forest_svd": (train_random_forest, {"k": 10, "trees": 200, "depth": 10}),
    }
    summaries = []
    for key, (train, parameters) in runs.items():
        preds = train(spark, folder, output=f"{out}/{key}", **parameters)
        spark.createDataFrame([(name, str(value)) for name, value in parameters.items()],
                              "parameter string, value string").write.json(f"{out}/{key}/parameters")
        preds.write.mode("errorifexists").parquet(f"{out}/{key}/validation_predictions")
        preds = spark.read.parquet(f"{out}/{key}/validation_predictions")
        tagged = metrics.tag_outcomes(preds.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
                                      .withColumn("model_key", F.lit(key)))
        metrics.write_error_slices(metrics.error_slices(tagged), f"{out}/{key}/error_slices", ["model_key"])
        summaries.append(_summary_row(key, preds))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    summary.coalesce(1).write.mode("errorifexists").json(f"{out}/summary")
    return spark.read.schema("model_key string, n_val bigint, accuracy double, precision double, recall double, "
                             "f1 double, roc_auc double").json(f"{out}/summary")
