"""Tests that linear models converge to the minimum of their objective functions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import to_numpy_arrays, minimize_elastic_net, elastic_net_objective
from twofold import ModelSettings
from twofold.models.grouped_logistic import fit_logistic_by_group
from twofold.models.linear import fit_logistic, fit_svm, logistic_objective
from twofold.plans import inspection, training
from twofold.plans.tables import subscriber_roles
from twofold.runtime import create_small_df


@pytest.fixture(scope="module")
def all_rows(churn_data):
    return to_numpy_arrays(churn_data.split.rows)


def reconstruct_model_arrays(coefficients, subscribers_df):
    """Rebuild the features, labels, intercept and weights using only the coefficient table and raw rows."""
    terms = [term for term in coefficients if term.column_name != "intercept"]
    rows = subscribers_df.collect()
    x = [
        [
            row[name] if category is None else row[name] == category
            for name, category, *_ in terms
        ]
        for row in rows
    ]
    (intercept,) = (
        term.weight for term in coefficients if term.column_name == "intercept"
    )
    labels = [row.churn == "yes" for row in rows]
    return (
        np.array(x, float),
        np.array(labels, float),
        intercept,
        np.array([term.weight for term in terms]),
    )


def test_settings_are_passed_to_estimators(churn_data):
    settings = ModelSettings(
        2,
        fit_intercept=False,
        lr_standardize=True,
        svm_standardize=False,
        reg_param=0.2,
        aggregation_depth=3,
    )
    logistic, svm = (
        fit(churn_data.split.train, settings) for fit in (fit_logistic, fit_svm)
    )
    for model in (logistic, svm):
        assert (
            model.getMaxIter(),
            model.getRegParam(),
            model.intercept,
            model.getAggregationDepth(),
        ) == (2, 0.2, 0, 3)
    assert (
        logistic.getStandardization(),
        logistic.getElasticNetParam(),
        svm.getStandardization(),
    ) == (True, 0.8, False)


def test_logistic_coefficients(spark, medium_tables, subscribers, all_rows):
    coefs = inspection.logistic_coefficients(spark, medium_tables).collect()
    assert len(coefs) == all_rows[0].shape[1] + 1
    assert coefs[0].objective == pytest.approx(
        elastic_net_objective(*reconstruct_model_arrays(coefs, subscribers)), rel=1e-9
    )
    assert coefs[0].objective == pytest.approx(
        minimize_elastic_net(*all_rows)[0], rel=1e-4
    )


def test_standardized_logistic_objective(churn_data, all_rows):
    settings = ModelSettings(lr_standardize=True, reg_param=0.02)
    model = fit_logistic(churn_data.split.rows, settings)
    min_objective, *_ = minimize_elastic_net(
        *all_rows,
        settings.l1_penalty,
        settings.l2_penalty,
        all_rows[0].std(axis=0, ddof=1)
    )
    assert logistic_objective(
        model, churn_data.split.rows, settings
    ).value == pytest.approx(min_objective, rel=1e-4)


def test_svm_coefficients(spark, medium_tables, subscribers):
    coefs = inspection.svm_coefficients(spark, medium_tables).collect()
    x, y, intercept, weights = reconstruct_model_arrays(coefs, subscribers)
    signs, stddevs = 2 * y - 1, x.std(axis=0, ddof=1)
    objective = (
        np.maximum(1 - signs * (intercept + x @ weights), 0).mean()
        + 0.2 * ((weights * stddevs) ** 2).sum()
    )
    assert coefs[0].objective == pytest.approx(objective, rel=1e-9)

    z = (x - x.mean(axis=0)) / stddevs
    bias = 0.0
    w = np.zeros(len(weights))
    min_objective = np.inf
    for step in range(1, 2000):
        hinge_losses = np.maximum(1 - signs * (bias + z @ w), 0)
        min_objective = min(min_objective, hinge_losses.mean() + 0.2 * w @ w)
        neg_subgradients = signs * (hinge_losses > 0)
        bias = bias + 2.5 * neg_subgradients.mean() / step
        w = w + 2.5 * (neg_subgradients @ z / len(z) - 0.4 * w) / step
    assert objective == pytest.approx(min_objective, rel=1e-3)


def test_regularization_path(spark, medium_tables, all_rows):
    path = sorted(training.regularization_path(spark, medium_tables).collect())
    assert [step.reg_param for step in path] == list(training.PENALTY_STRENGTHS)
    for step in path:
        min_objective, *_ = minimize_elastic_net(
            *all_rows, 0.8 * step.reg_param, 0.2 * step.reg_param
        )
        assert step.log_loss < step.objective == pytest.approx(min_objective, rel=2e-4)
    assert 0 < path[0].n_nonzero < path[-1].n_nonzero


def test_per_market_models_minimize_their_objectives(spark, medium_tables, subscribers):
    rows = subscribers.collect()
    feature_cols = subscriber_roles().continuous
    fits = training.per_market_models(spark, medium_tables).collect()
    assert sorted(fit.market for fit in fits) == sorted({row.market for row in rows})
    assert {fit.status for fit in fits} == {"fitted", "too_small"}
    for fit in fits:
        market_rows = [row for row in rows if row.market == fit.market]
        x = np.array([[row[name] for name in feature_cols] for row in market_rows])
        y = np.array([row.churn == "yes" for row in market_rows], float)
        assert (fit.n_rows, fit.n_yes) == (len(y), y.sum())
        if min(y.sum(), len(y) - y.sum()) < 20:
            assert fit[3:] == ("too_small", None, None, None)
        else:
            assert fit.objective == pytest.approx(
                elastic_net_objective(x, y, fit.intercept, fit.weights), rel=1e-9
            )
            assert fit.objective == pytest.approx(
                minimize_elastic_net(x, y)[0], rel=1e-5
            )


@pytest.mark.parametrize(
    "changes", [{}, {"lr_standardize": True, "fit_intercept": False}]
)
def test_grouped_fits_on_separable_constant_and_collinear_predictors(
    spark, as_on_a_cluster, changes
):
    settings = replace(ModelSettings(reg_param=0.05), **changes)
    rng = np.random.default_rng(5)
    signal = rng.normal(size=300)
    noisy_labels = (signal + rng.normal(size=300) > 0).astype(float)
    groups = {
        1: (
            np.column_stack([signal, np.full(300, 7.0), np.zeros(300)]),
            (signal > 1).astype(float),
        ),
        2: (np.column_stack([signal, signal, -2 * signal]), noisy_labels),
        None: (
            np.column_stack(
                [1e10 * np.exp(signal), rng.normal(size=300), 1e-6 * signal]
            ),
            noisy_labels,
        ),
    }
    rows = [
        (key, *map(float, x), bool(y))
        for key, (xs, ys) in groups.items()
        for x, y in zip(xs, ys)
    ]
    df = create_small_df(spark, rows, "g int, a double, b double, c double, y boolean")
    fits = fit_logistic_by_group(
        df, ["g"], col("y"), ["a", "b", "c"], settings
    ).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        x, y = groups[fit.g]
        scales = x.std(axis=0, ddof=1) if settings.lr_standardize else 1.0
        min_objective, *_ = minimize_elastic_net(
            x,
            y,
            settings.l1_penalty,
            settings.l2_penalty,
            scales,
            settings.fit_intercept,
        )
        assert fit.objective == pytest.approx(min_objective, rel=1e-4)


def test_grouped_fits_reject_missing_predictor_values(spark):
    df = spark.range(8).selectExpr("0 AS g", "nullif(id, 3) AS x", "id % 2 = 0 AS y")
    with pytest.raises(PySparkException, match="missing or infinite"):
        fit_logistic_by_group(df, ["g"], col("y"), ["x"], min_rows_per_label=1)
