"""Model robustness checks: cross-validation, regularization paths and monthly backtests.

Rows are encoded once where possible, and independent fits run concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from twofold.functions.columns import column, columns, month_start
from twofold.functions.metrics import CONFUSION_CELLS, METRICS
from twofold.models.classifiers import LINEAR_CLASSIFIERS, Classifier
from twofold.models.linear import fit_logistic, logistic_objective
from twofold.operators.encoding import Encoding
from twofold.operators.evaluation import confusion_counts, with_metrics
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import assign_fold
from twofold.runtime import (
    materialize_checkpoint,
    max_concurrent_fits,
    run_concurrently,
    create_small_df,
    materialize_parquet,
)
from twofold.settings import DEFAULT_SEED, ModelSettings

_CONFUSION_MATRIX_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)


def cross_validate(
    df: DataFrame,
    roles: ColumnRoles,
    classifiers: Sequence[Classifier] = LINEAR_CLASSIFIERS,
    n_folds: int = 5,
    settings: ModelSettings = ModelSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return confusion counts and metrics per classifier and held-out fold.

    ``n_rows`` and ``n_label_1`` are totals across all folds. All classifiers use the same folds.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    encoding = Encoding.fit_binary(df, roles, settings.max_categories)
    n_label_0, n_label_1 = encoding.vocabularies[roles.target].common.values()
    encoded_df = materialize_checkpoint(
        encoding.model_frame(
            df.withColumn("_fold", assign_fold(df, n_folds, seed)), ["_fold"]
        )
    )

    def evaluate_fold(trial: tuple[Classifier, int]) -> tuple:
        classifier, fold = trial
        model = classifier.fit(encoded_df.filter(col("_fold") != fold), settings, seed)
        counts = (
            confusion_counts(model.transform(encoded_df.filter(col("_fold") == fold)))
            .select(*CONFUSION_CELLS)
            .first()
        )
        return (classifier.name, fold, n_label_0 + n_label_1, n_label_1, *counts)

    trials = [
        (classifier, fold)
        for classifier in classifiers
        for fold in range(1, n_folds + 1)
    ]
    schema = f"model_name string, fold int, n_rows bigint, n_label_1 bigint, {_CONFUSION_MATRIX_SCHEMA}"
    results = run_concurrently(
        df.sparkSession, evaluate_fold, trials, max_concurrent_fits(encoded_df)
    )
    return with_metrics(create_small_df(df.sparkSession, results, schema), decimals=2)


def compute_regularization_path(
    df: DataFrame,
    roles: ColumnRoles,
    reg_params: Sequence[float],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit a logistic regression on all rows for each regularization strength.

    Returns ``position, reg_param, objective``, its ``log_loss`` term, and the nonzero weight count ``n_nonzero``.
    """
    encoded_df = materialize_checkpoint(
        Encoding.fit_binary(df, roles, settings.max_categories).model_frame(df)
    )

    def fit_with_reg_param(trial: tuple[int, float]) -> tuple:
        position, reg_param = trial
        trial_settings = replace(settings, reg_param=reg_param)
        model = fit_logistic(encoded_df, trial_settings)
        objective = logistic_objective(model, encoded_df, trial_settings)
        return (
            position,
            reg_param,
            objective.value,
            objective.mean_loss,
            int(model.coefficients.numNonzeros()),
        )

    results = run_concurrently(
        df.sparkSession,
        fit_with_reg_param,
        enumerate(reg_params, start=1),
        max_concurrent_fits(encoded_df),
    )
    schema = "position int, reg_param double, objective double, log_loss double, n_nonzero int"
    return create_small_df(df.sparkSession, results, schema)


def run_monthly_backtest(
    df: DataFrame,
    roles: ColumnRoles,
    time_column: str,
    is_positive: Column,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Evaluate each month with a logistic regression trained on all earlier months (an expanding window).

    To prevent data leakage, vocabularies are also fitted on the earlier months only, and unseen
    categories are encoded as all zeros. ``is_positive`` defines label 1, so the labels cannot flip
    when the class balance changes. Months whose training data lacks either label are skipped.
    """
    partitioned_df = materialize_parquet(
        df.filter(column(time_column).isNotNull()).select(
            month_start(time_column).alias("_month"),
            when(is_positive, 1.0).otherwise(0.0).alias("_label"),
            *columns(roles.required),
        ),
        partition_by=["_month"],
    )

    def evaluate_month(trial: tuple[date, int]) -> tuple:
        month, n_train = trial
        history_df = partitioned_df.filter(col("_month") < month)
        month_df = partitioned_df.filter(col("_month") == month)
        encoding = Encoding.fit(history_df, roles)
        train_df, test_df = (
            encoding.vectorize(subset_df, ["_label"]).select(
                col("_label").alias("label"), "features"
            )
            for subset_df in (history_df, month_df)
        )
        model = fit_logistic(train_df, settings)
        objective = logistic_objective(model, train_df, settings).value
        return (
            month,
            n_train,
            objective,
            *confusion_counts(model.transform(test_df)).first(),
        )

    results = run_concurrently(
        df.sparkSession,
        evaluate_month,
        _get_testable_months(partitioned_df),
        max_concurrent_fits(partitioned_df),
    )
    schema = f"month_start date, n_train bigint, objective double, n_test bigint, {_CONFUSION_MATRIX_SCHEMA}"
    metrics_df = with_metrics(
        create_small_df(df.sparkSession, results, schema), decimals=2
    )
    return metrics_df.select("month_start", "n_train", "n_test", "objective", *METRICS)


def _get_testable_months(df: DataFrame) -> list[tuple[date, int]]:
    """Return ``(month, prior row count)`` for each month whose earlier data contains both labels."""
    monthly_counts_df = (
        df.groupBy("_month")
        .agg(count("*"), count_if(col("_label") == 1))
        .orderBy("_month")
    )
    months, n_prior_rows, n_prior_positive = [], 0, 0
    for month, n_rows, n_positive in monthly_counts_df.toLocalIterator():
        if 0 < n_prior_positive < n_prior_rows:
            months.append((month, n_prior_rows))
        n_prior_rows += n_rows
        n_prior_positive += n_positive
    return months
