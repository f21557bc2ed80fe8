"""Logistic regression against its own optimality condition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors

from tamiz.operators import models


def _rows(n=400, size=30):
    dice = np.random.default_rng(3)
    x = dice.random((n, size)) * (dice.random((n, size)) < 0.2) * np.logspace(-2, 1, size)
    return x, (x[:, -1] + dice.normal(size=n) > 1).astype(int), dice.random(n) + 0.5


def test_one_label_only(spark):
    train = spark.createDataFrame([(Vectors.dense([1.0, 2.0]), 1)] * 3, ["features", "label"])
    model = models.fit_logreg(train)
    assert model.intercept == np.inf and not model.coefficients.toArray().any()
    with pytest.raises(ValueError):
        models.fit_logreg(train.limit(0))
