"""Linear classifiers: elastic-net logistic regression and the support vector machine."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from twofold.functions.metrics import hinge_loss, log_loss
from twofold.operators.encoding import Encoding
from twofold.runtime import partition_count, create_small_df
from twofold.settings import ModelSettings

# Maximum number of partial gradients that a single task should aggregate.
_GRADIENT_FAN_IN = 64


class Objective(NamedTuple):
    """The loss and regularization terms of a linear model's objective function."""

    mean_loss: float
    penalty: float

    @property
    def value(self) -> float:
        return self.mean_loss + self.penalty


def fit_logistic(
    train: DataFrame, settings: ModelSettings = ModelSettings()
) -> LogisticRegressionModel:
    """Minimize the mean log loss plus an elastic-net penalty; predict 1 above probability 0.5."""
    return LogisticRegression(
        family="binomial",
        elasticNetParam=settings.elasticnet_param,
        standardization=settings.lr_standardize,
        **_shared_params(train, settings),
    ).fit(train)


def fit_svm(
    train: DataFrame, settings: ModelSettings = ModelSettings()
) -> LinearSVCModel:
    """Minimize the mean hinge loss plus an L2 penalty; predict 1 above margin 0."""
    return LinearSVC(
        standardization=settings.svm_standardize, **_shared_params(train, settings)
    ).fit(train)


def logistic_objective(
    model: LogisticRegressionModel, df: DataFrame, settings: ModelSettings
) -> Objective:
    """Evaluate the :func:`fit_logistic` objective on ``df`` at the model's weights."""
    loss, weights = _compute_loss_and_weights(
        model, df, log_loss(_margin(), col("label")), settings.lr_standardize
    )
    penalty = (
        settings.l1_penalty * np.abs(weights).sum()
        + settings.l2_penalty * (weights @ weights) / 2
    )
    return Objective(loss, float(penalty))


def svm_objective(
    model: LinearSVCModel, df: DataFrame, settings: ModelSettings
) -> Objective:
    """Evaluate the :func:`fit_svm` objective on ``df`` at the model's weights."""
    loss, weights = _compute_loss_and_weights(
        model, df, hinge_loss(_margin(), col("label")), settings.svm_standardize
    )
    return Objective(loss, float(settings.reg_param * (weights @ weights) / 2))


def build_coefficient_table(
    spark: SparkSession,
    model: LogisticRegressionModel | LinearSVCModel,
    encoding: Encoding,
) -> DataFrame:
    """Return ``column_name, category, weight`` for each feature, on its original scale, and for the intercept."""
    weights_df = create_small_df(
        spark,
        enumerate(model.coefficients.toArray().tolist()),
        "slot int, weight double",
    )
    features_df = (
        encoding.slots(spark)
        .join(weights_df, "slot")
        .select("column_name", "category", "weight")
    )
    intercept = [("intercept", None, model.intercept)]
    return features_df.unionByName(
        create_small_df(
            spark, intercept, "column_name string, category string, weight double"
        )
    )


def _shared_params(train: DataFrame, settings: ModelSettings) -> dict:
    depth = settings.aggregation_depth
    if depth is None:
        depth = max(2, math.ceil(math.log(partition_count(train), _GRADIENT_FAN_IN)))
    return {
        "maxIter": settings.max_iter,
        "regParam": settings.reg_param,
        "fitIntercept": settings.fit_intercept,
        "aggregationDepth": depth,
    }


def _margin() -> Column:
    return vector_to_array(col("rawPrediction"))[1]


def _compute_loss_and_weights(
    model: LogisticRegressionModel | LinearSVCModel,
    df: DataFrame,
    loss: Column,
    standardized: bool,
) -> tuple[float, np.ndarray]:
    """Return the mean loss and the weights on the scale used for regularization."""
    std_exprs = [Summarizer.std(col("features"))] if standardized else []
    stats = model.transform(df).agg(avg(loss), *std_exprs).first()
    weights = model.coefficients.toArray()
    return stats[0], weights * stats[1].toArray() if standardized else weights
