"""Classifier fitting on MLlib, with the regularisation of an L2 problem stated as
½‖β‖² + C · Σ wᵢ · loss, and probability calibration of linear margins.

MLlib minimises (1 / Σw) · Σ wᵢ · loss + (λ / 2) · ‖β‖², so λ = 1 / (C · Σw)
with standardisation off gives the same optimum.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import LinearSVC, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators import logistic


def positive_probability(predictions: DataFrame, col: str = "probability", out: str = "probability") -> DataFrame:
    """Replace the probability vector by the score of class 1."""
    return predictions.withColumn(out, vector_to_array(F.col(col))[1])


def _total_weight(train: DataFrame, weight_col: str | None) -> float:
    if weight_col is None:
        return float(train.count())
    return float(train.agg(F.sum(weight_col)).collect()[0][0])


def fit_logregs(train: DataFrame, settings: list[tuple[float, str | None]], max_iter: int = 3000,
                features: str = "features", label: str = "label") -> list[LogisticRegressionModel]:
    """One L2 logistic regression per (C, weight column or None), fitted together on the same rows."""
    context = train.sparkSession.sparkContext
    fitted = context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    return [LogisticRegressionModel(fitted(f"LogisticRegression_{uuid4().hex[:12]}", _py2java(context, Vectors.dense(slopes)), offset))
            .setFeaturesCol(features) for slopes, offset in logistic.fit_many(train, settings, max_iter, features, label)]


def fit_logreg(train: DataFrame, c: float = 1.0, weight_col: str | None = None, max_iter: int = 3000,
               features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """L2 logistic regression with the C of ½‖β‖² + C · Σ wᵢ · loss."""
    return fit_logregs(train, [(c, weight_col)], max_iter, features, label)[0]


def fit_svm(train: DataFrame, c: float = 1.0, weight_col: str | None = None, max_iter: int = 100,
            tol: float = 1e-6, features: str = "features", label: str = "label"):
    """Linear SVM (hinge loss) with the same C convention.

    The hinge loss is not smooth, so the quasi-Newton solver rarely meets a
    tight tolerance and would spend every allowed iteration (one pass over
    the data each); MLlib's defaults of 100 iterations and 1e-6 are kept.
    """
    svm = LinearSVC(featuresCol=features, labelCol=label, regParam=1.0 / (c * _total_weight(train, weight_col)),
                    standardization=False, maxIter=max_iter, tol=tol)
    if weight_col:
        svm.setWeightCol(weight_col)
    return svm.fit(train)


def platt_rows(margins: DataFrame, margin: str = "margin", label: str = "label") -> DataFrame:
    """Two weighted rows per margin with Platt's targets (n₊+1)/(n₊+2) and 1/(n₋+2)."""
    counts = {r[label]: r["n"] for r in margins.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    hi, lo = (n_pos + 1.0) / (n_pos + 2.0), 1.0 / (n_neg + 2.0)
    t = F.when(F.col(label) == 1, F.lit(hi)).otherwise(F.lit(lo))
    rows = margins.select(F.col(margin), F.explode(F.array(
        F.struct(F.lit(1.0).alias("y"), t.alias("w")),
        F.struct(F.lit(0.0).alias("y"), (1.0 - t).alias("w")))).alias("r"))
    return VectorAssembler(inputCols=[margin], outputCol="mf").transform(
        rows.select(margin, F.col("r.y").alias("y"), F.col("r.w").alias("w")))


def fit_platt(margins: DataFrame, margin: str = "margin", label: str = "label"):
    """Sigmoid calibration of margins: an unregularised one-feature logistic regression."""
    rows = platt_rows(margins, margin, label)
    return LogisticRegression(featuresCol="mf", labelCol="y", weightCol="w", regParam=0.0, maxIter=200,
                              standardization=False).fit(rows)


def svm_margin(model, df: DataFrame, out: str = "margin") -> DataFrame:
    """The SVM's raw margin for class 1."""
    return model.transform(df).withColumn(out, vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "prediction")


@dataclass
class CalibratedSvm:
    """Linear SVMs, each with the sigmoid (slope, offset) fitted on its held-out margins."""

    parts: list[tuple[object, float, float]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``probability``: the mean of the calibrated margins, as a two-class vector."""
        total = F.lit(0.0)
        for i, (svm, slope, offset) in enumerate(self.parts):
            df = svm_margin(svm, df, f"_m{i}")
            total = total + 1.0 / (1.0 + F.exp(-(F.lit(slope) * F.col(f"_m{i}") + F.lit(offset))))
        p = total / len(self.parts)
        return df.withColumn("probability", array_to_vector(F.array(1.0 - p, p))).drop(
            *[f"_m{i}" for i in range(len(self.parts))])


def fit_forest(train: DataFrame, trees: int = 200, depth: int = 10, min_leaf: int = 1, weight_col: str | None = None,
               seed: int = 42, features: str = "features", label: str = "label"):
    """Random forest with square-root feature sampling."""
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                                minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", seed=seed)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf.fit(train)
