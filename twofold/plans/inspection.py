"""Churn model inspection: coefficients, feature importances, tree nodes and boosting loss curves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twofold.models import linear, trees
from twofold.models.binned_rows import sharing_bins
from twofold.models.boosting import fit_boosted_trees, stage_curve
from twofold.models.classifiers import TREE_CLASSIFIERS, Classifier
from twofold.operators.encoding import Encoding
from twofold.plans.tables import subscriber_roles, read_usable_subscribers
from twofold.plans.training import churn_training_data
from twofold.runtime import (
    materialize_checkpoint,
    new_work_folder,
    run_concurrently,
    materialize_parquet,
    union_all,
)
from twofold.settings import DEFAULT_SEED, ModelSettings
from twofold.sources.files import publish


def logistic_coefficients(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Refit the logistic regression on all usable subscribers and return its coefficients and objective value."""
    return _fit_full_data_coefficients(
        spark, data_dir, linear.fit_logistic, linear.logistic_objective, settings
    )


def svm_coefficients(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Refit the SVM on all usable subscribers and return its coefficients and objective value."""
    return _fit_full_data_coefficients(
        spark, data_dir, linear.fit_svm, linear.svm_objective, settings
    )


def tree_importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Rank the predictors by feature importance in the random forest and the boosted trees."""
    return _describe_tree_models(spark, data_dir, trees.column_importances, settings)


def tree_model_export(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    work_dir: str | None = None,
) -> DataFrame:
    """Export all random forest and boosted tree nodes to a table for external inspection or scoring."""
    nodes = _describe_tree_models(spark, data_dir, trees.node_table, settings)
    return publish(nodes, f"{work_dir or new_work_folder(spark, 'export')}/nodes")


def boosting_stage_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the training and test loss after each boosting stage to show where overfitting starts."""
    split = churn_training_data(spark, data_dir, settings).split
    return stage_curve(fit_boosted_trees(split.train, settings, DEFAULT_SEED), split)


def _fit_full_data_coefficients(
    spark: SparkSession,
    data_dir: str,
    fit_fn: Callable,
    objective_fn: Callable[..., linear.Objective],
    settings: ModelSettings,
) -> DataFrame:
    subscribers = materialize_parquet(read_usable_subscribers(spark, data_dir))
    encoding = Encoding.fit_binary(
        subscribers, subscriber_roles(), settings.max_categories
    )
    model_df = materialize_checkpoint(encoding.model_frame(subscribers))
    model = fit_fn(model_df, settings)
    objective = objective_fn(model, model_df, settings).value
    return linear.build_coefficient_table(spark, model, encoding).withColumn(
        "objective", lit(objective)
    )


def _describe_tree_models(
    spark: SparkSession,
    data_dir: str,
    describe_fn: Callable[..., DataFrame],
    settings: ModelSettings,
) -> DataFrame:
    training_data = churn_training_data(spark, data_dir, settings)

    def fit_and_describe(classifier: Classifier) -> DataFrame:
        model = classifier.fit(training_data.split.train, settings, DEFAULT_SEED)
        return describe_fn(spark, model, training_data.encoding).select(
            lit(classifier.name).alias("model_name"), "*"
        )

    with sharing_bins(training_data.split.train):
        return union_all(run_concurrently(spark, fit_and_describe, TREE_CLASSIFIERS))
