"""Jobs that train and compare churn and offer models and evaluate their stability.

These jobs have no SQL equivalent. The model ``settings`` default to full-scale training.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twofold.models import classifiers
from twofold.models.classifiers import (
    CLASSIFIERS,
    Classifier,
    ModelResult,
    fit_classifiers,
    train_and_test,
)
from twofold.models.grouped_logistic import fit_logistic_by_group
from twofold.operators.cleaning import drop_incomplete_rows
from twofold.operators.imputation import FillValues
from twofold.operators.roles import CATEGORICAL, CONTINUOUS, assign_roles
from twofold.plans.tables import (
    ACCEPTED,
    CHURN,
    EXTRACT_OPTIONS,
    CHURN_POSITIVE_CLASS,
    LINE_ID,
    OBSERVED_AT,
    OFFER_ID,
    read_feed_records,
    offer_role_overrides,
    read_table,
    restore_extracts,
    subscriber_roles,
    table_path,
    read_usable_subscribers,
)
from twofold.runtime import new_work_folder, materialize_parquet
from twofold.settings import ModelSettings
from twofold.sources.files import CATALOG_TABLE
from twofold.workflows import validation
from twofold.workflows.comparison import compare_classifiers
from twofold.workflows.preparation import TrainingData, prepare
from twofold.workflows.sweep import run_parameter_sweep

OFFER_PREDICTORS = {
    "channel": CATEGORICAL,
    "offer_code": CATEGORICAL,
    "discount_pct": CONTINUOUS,
    "offer_value": CONTINUOUS,
    "prior_offers": CONTINUOUS,
    "autopay": CONTINUOUS,
}
PENALTY_STRENGTHS = (0.4, 0.1, 0.03, 0.01, 0.003, 0.001)


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    work_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end comparison of the four churn classifiers on the billing system's CSV exports.

    Reports for all steps, including elapsed minutes, are written under ``work_dir``.
    """
    extracts_dir = restore_extracts(spark, data_dir)
    run = compare_classifiers(
        spark,
        extracts_dir,
        "csv",
        LINE_ID,
        CHURN,
        settings=settings,
        read_options=EXTRACT_OPTIONS,
    )
    reports = run.publish_reports(work_dir or new_work_folder(spark, "reports"))
    return reports["comparison"].drop("minutes").orderBy("position")


def catalog_table_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    work_dir: str | None = None,
) -> DataFrame:
    """Compare the four classifiers on offer acceptance, reading the offers as a catalog table."""
    offers_df = read_table(spark, data_dir, "retention_offers")
    view_name = f"retention_offers_{uuid.uuid4().hex}"
    overrides = offer_role_overrides(offers_df, OFFER_PREDICTORS)
    offers_df.createTempView(view_name)
    try:
        run = compare_classifiers(
            spark,
            view_name,
            CATALOG_TABLE,
            OFFER_ID,
            ACCEPTED,
            settings=settings,
            role_overrides=overrides,
        )
    finally:
        spark.catalog.dropTempView(view_name)

    comparison_df = run.publish_reports(work_dir or new_work_folder(spark, "reports"))[
        "comparison"
    ].drop("minutes")
    position_col, model_name_col, *metric_cols = comparison_df.columns
    class_0 = lit(run.data.encoding.binary_classes()[0]).cast(
        offers_df.schema[ACCEPTED].dataType
    )
    return comparison_df.select(
        position_col, model_name_col, class_0.alias("class_0"), *metric_cols
    ).orderBy(position_col)


def numeric_only_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    work_dir: str | None = None,
) -> DataFrame:
    """Compare the four classifiers on the wide, numeric-only usage history, imputing missing values as zero usage."""
    roles = assign_roles(
        read_table(spark, data_dir, "usage_history").schema, LINE_ID, CHURN
    )
    source_path = table_path(data_dir, "usage_history")
    fill_values = FillValues.zeros(roles.continuous)
    run = compare_classifiers(
        spark,
        source_path,
        "parquet",
        LINE_ID,
        CHURN,
        settings=settings,
        fill_values=fill_values,
    )
    reports = run.publish_reports(work_dir or new_work_folder(spark, "reports"))
    return reports["comparison"].drop("minutes").orderBy("position")


def churn_training_data(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> TrainingData:
    """Encode the usable subscribers and split them 80:20 into training and test sets."""
    usable_df = materialize_parquet(read_usable_subscribers(spark, data_dir))
    return prepare(
        usable_df, subscriber_roles(), max_categories=settings.max_categories
    )


def train_churn_model(
    spark: SparkSession, data_dir: str, classifier: Classifier, settings: ModelSettings
) -> ModelResult:
    """Train and evaluate one classifier on the subscribers. The result includes the model and elapsed time."""
    return train_and_test(
        classifier, churn_training_data(spark, data_dir, settings).split, settings
    )


def logistic_regression(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train an elastic-net logistic regression to predict churn and evaluate it on the holdout set."""
    return _holdout_metrics(
        train_churn_model(spark, data_dir, classifiers.LOGISTIC_REGRESSION, settings)
    )


def random_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train a random forest on churn, and measure it on held-out subscribers."""
    return _holdout_metrics(
        train_churn_model(spark, data_dir, classifiers.RANDOM_FOREST, settings)
    )


def linear_svm(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train a linear support vector machine to predict churn and evaluate it on the holdout set."""
    return _holdout_metrics(
        train_churn_model(spark, data_dir, classifiers.LINEAR_SVM, settings)
    )


def gradient_boosting(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train gradient-boosted trees to predict churn and evaluate them on the holdout set."""
    return _holdout_metrics(
        train_churn_model(spark, data_dir, classifiers.GRADIENT_BOOSTING, settings)
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each usable subscriber with its label and split, plus all four classifiers' predictions for test rows."""
    usable_df = materialize_parquet(read_usable_subscribers(spark, data_dir))
    roles = subscriber_roles()
    split = prepare(
        usable_df, roles, keep=roles.required, max_categories=settings.max_categories
    ).split
    predictions_df = classifiers.holdout_predictions(
        split, fit_classifiers(CLASSIFIERS, split.train, settings)
    )
    prediction_cols = [
        f"{classifier.short_name}_prediction" for classifier in CLASSIFIERS
    ]
    return materialize_parquet(
        predictions_df.select(*usable_df.columns, "label", "split", *prediction_cols)
    )


def regularization_path(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Refit the churn regression with decreasing regularization to assess the impact of the default penalty."""
    usable_df = materialize_parquet(read_usable_subscribers(spark, data_dir))
    return validation.compute_regularization_path(
        usable_df, subscriber_roles(), PENALTY_STRENGTHS, settings
    )


def linear_cross_validation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Run five-fold cross-validation on the two linear classifiers to measure variation across splits."""
    return validation.cross_validate(
        materialize_parquet(read_usable_subscribers(spark, data_dir)),
        subscriber_roles(),
        settings=settings,
    )


def settings_sweep(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the four classifiers for each analyst-requested configuration in ``run_settings``.

    Pass the ``work_dir`` of an interrupted sweep to resume it, fitting only the remaining models.
    """
    usable_df = materialize_parquet(read_usable_subscribers(spark, data_dir))
    run_settings_df = read_table(spark, data_dir, "run_settings")
    results_df = run_parameter_sweep(
        usable_df,
        subscriber_roles(),
        run_settings_df,
        work_dir or new_work_folder(spark, "sweep"),
    )
    return results_df.drop("minutes", "problem", "request")


def per_market_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit one logistic regression per market on the continuous predictors to compare markets."""
    usable_df = read_usable_subscribers(spark, data_dir)
    continuous_cols = subscriber_roles().continuous
    models_df = fit_logistic_by_group(
        usable_df,
        ["market"],
        col(CHURN) == CHURN_POSITIVE_CLASS,
        continuous_cols,
        settings,
    )
    return models_df.withColumnRenamed("n_positive", f"n_{CHURN_POSITIVE_CLASS}")


def monthly_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Run an expanding-window backtest on the feed: train on all earlier months and test on the next."""
    roles = subscriber_roles()
    usable_df = drop_incomplete_rows(
        read_feed_records(spark, data_dir, OBSERVED_AT, *roles.required), roles.required
    )
    return validation.run_monthly_backtest(
        usable_df, roles, OBSERVED_AT, col(CHURN) == CHURN_POSITIVE_CLASS, settings
    )


def _holdout_metrics(result: ModelResult) -> DataFrame:
    return result.stats.drop("position", "minutes")
