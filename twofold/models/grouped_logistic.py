"""Per-group elastic-net logistic regression, with all groups fitted together in a few passes.

Fitting groups sequentially costs dozens of passes each, and fitting each group inside a single task
fails on large groups. Instead, each pass runs one aggregation to compute every group's loss, gradient
and Hessian, then solves a small subproblem per group to propose the next weights. This is the
proximal Newton method (Lee, Sun and Saunders, 2014), which converges in about six passes. No task
holds an entire group and the weights stay in a DataFrame, so neither group size nor count is limited.
The cost per row is quadratic in the number of predictors, so it suits up to a few dozen.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    log,
    pandas_udf,
    stddev,
    struct,
    try_divide,
    when,
)

from twofold.functions.columns import column
from twofold.functions.metrics import log_loss, sigmoid
from twofold.operators.reshaping import null_safe_join
from twofold.operators.skew import salted_join
from twofold.runtime import materialize_checkpoint, fits_broadcast
from twofold.settings import ModelSettings

# Pickle the solver by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit has converged when the next step's predicted decrease is below this fraction of the objective.
_TOLERANCE = 1e-7
_MAX_SWEEPS = 500


def fit_logistic_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    is_positive: Column,
    continuous_cols: Sequence[str],
    settings: ModelSettings = ModelSettings(),
    min_rows_per_label: int = 20,
) -> DataFrame:
    """Fit one model per group and return its ``n_rows, n_positive, status, intercept, weights, objective``.

    The predictors must have no missing values. A group with too few rows of either label has the
    status ``too_small`` and no model; the others are ``fitted``.
    """
    keys = [f"_group_{position}" for position in range(len(group_cols))]
    feature_cols = [f"x_{position}" for position in range(len(continuous_cols))]
    train = materialize_checkpoint(
        df.select(
            *[column(name).alias(key) for name, key in zip(group_cols, keys)],
            when(is_positive, 1.0).otherwise(0.0).alias("label"),
            *[
                column(name).cast("double").alias(alias)
                for name, alias in zip(continuous_cols, feature_cols)
            ],
        ).fillna(math.nan, feature_cols)
    )
    states_df = materialize_checkpoint(
        _initialize_states(
            train, keys, feature_cols, settings, max(min_rows_per_label, 1)
        )
    )
    can_broadcast = fits_broadcast(states_df)
    design_terms = ["1", *feature_cols]
    margin = expr(
        " + ".join(f"{x} * trial[{index}]" for index, x in enumerate(design_terms))
    )
    sums = _aggregate_loss_and_derivatives(design_terms)
    next_state = _next_state_column(settings)

    for _ in range(settings.max_iter + 1):
        trials_df = states_df.where(col("trial").isNotNull()).select(
            *keys, "n_rows", "trial"
        )
        if trials_df.isEmpty():
            break
        sums_df = (
            _join_trial_weights(train, trials_df, keys, can_broadcast)
            .withColumn("margin", margin)
            .withColumn("p", sigmoid(col("margin")))
            .groupBy(*keys)
            .agg(sums.alias("sums"))
        )
        updated_df = null_safe_join(states_df, sums_df, keys, "left").withColumn(
            "next", next_state
        )
        states_df = materialize_checkpoint(
            updated_df.select(*keys, "n_rows", "n_positive", "scales", "next.*")
        )

    return states_df.select(
        *[col(key).alias(name) for name, key in zip(group_cols, keys)],
        "n_rows",
        "n_positive",
        when(col("best").isNull(), "too_small").otherwise("fitted").alias("status"),
        col("best")[0].alias("intercept"),
        F.slice("best", 2, len(feature_cols)).alias("weights"),
        "objective",
    )


def _initialize_states(
    train: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    settings: ModelSettings,
    min_rows_per_label: int,
) -> DataFrame:
    """Initialize each group's optimizer state: ``best`` weights, their ``objective``, and a ``trial`` to evaluate.

    Weight arrays store the intercept first. ``scales`` holds each weight's scale factor in the penalty.
    """
    scales = [
        stddev(name) if settings.lr_standardize else lit(1.0) for name in feature_cols
    ]
    groups_df = train.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("n_positive"),
        array(*scales).cast("array<double>").alias("scales"),
    )
    n_positive = col("n_positive")
    n_negative = col("n_rows") - col("n_positive")
    is_large_enough = least(n_positive, n_negative) >= min_rows_per_label
    intercept = (
        log(try_divide(n_positive, n_negative)) if settings.fit_intercept else lit(0.0)
    )
    init_weights = when(
        is_large_enough, array(intercept, *[lit(0.0) for _ in feature_cols])
    )
    return groups_df.withColumns(
        {
            "best": init_weights,
            "objective": when(is_large_enough, math.inf),
            "trial": init_weights,
        }
    )


def _join_trial_weights(
    train: DataFrame, trials_df: DataFrame, keys: Sequence[str], can_broadcast: bool
) -> DataFrame:
    """Join each row to its group's trial weights. Broadcast if possible; otherwise salt the join to handle skew."""
    if can_broadcast:
        return null_safe_join(train, broadcast(trials_df), keys)
    join_key = struct(*keys)
    return salted_join(
        train.withColumn("group", join_key),
        trials_df.withColumn("group", join_key).drop(*keys),
        "group",
        "n_rows",
    )


def _aggregate_loss_and_derivatives(design_terms: Sequence[str]) -> Column:
    """Build an aggregate expression for the loss, the gradient and the upper triangle of the Hessian."""
    gradient = [f"sum((p - label) * {x})" for x in design_terms]
    hessian = [
        f"sum(p * (1 - p) * {x} * {y})"
        for x, y in combinations_with_replacement(design_terms, 2)
    ]
    loss = F.sum(log_loss(col("margin"), col("label")))
    return concat(array(loss), expr(f"array({', '.join(gradient + hessian)})"))


def _next_state_column(settings: ModelSettings) -> Column:
    """Return a column with each group's next state, computed from the sums at its trial weights."""
    l1 = settings.l1_penalty
    l2 = settings.l2_penalty
    fit_intercept = settings.fit_intercept

    @pandas_udf("best array<double>, objective double, trial array<double>")
    def update_states(groups: pd.DataFrame) -> pd.DataFrame:
        states = [
            _compute_next_state(group, l1, l2, fit_intercept)
            for group in groups.itertuples()
        ]
        return pd.DataFrame(states, columns=["best", "objective", "trial"])

    return update_states(
        struct("n_rows", "scales", "best", "objective", "trial", "sums")
    )


def _compute_next_state(group, l1: float, l2: float, fit_intercept: bool) -> tuple:
    """Accept the trial and propose a Newton step, or backtrack by halving the step if the objective increased."""
    if group.sums is None:
        return group.best, group.objective, None
    trial, n_params = group.trial, len(group.trial)
    l1_factors = l1 * group.scales
    l2_factors = l2 * group.scales**2

    def compute_penalty(params: np.ndarray) -> float:
        return l1_factors @ np.abs(params[1:]) + l2_factors @ params[1:] ** 2 / 2

    means = group.sums / group.n_rows
    objective = means[0] + compute_penalty(trial)
    if not math.isfinite(objective):
        raise ValueError(
            "A predictor of a grouped logistic regression is missing or infinite."
        )
    if objective > group.objective:
        return group.best, group.objective, (group.best + trial) / 2

    gradient = means[1 : n_params + 1]
    hessian = np.zeros((n_params, n_params))
    hessian[np.triu_indices(n_params)] = means[n_params + 1 :]
    hessian += np.triu(hessian, 1).T
    step = _newton_step(trial, gradient, hessian, l1_factors, l2_factors, fit_intercept)
    predicted_decrease = (
        compute_penalty(trial)
        - compute_penalty(trial + step)
        - gradient @ step
        - step @ hessian @ step / 2
    )
    return (
        trial,
        objective,
        trial + step if predicted_decrease > _TOLERANCE * objective else None,
    )


def _newton_step(
    params: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    fit_intercept: bool,
) -> np.ndarray:
    """Compute the step that minimizes the penalized quadratic approximation, using coordinate descent.

    The intercept is solved in closed form, which centers the predictors. Without centering, unscaled
    predictors with large means would make convergence very slow.
    """
    solve_intercept = fit_intercept and hessian[0, 0] > 0
    weighted_means = (
        hessian[0, 1:] / hessian[0, 0] if solve_intercept else np.zeros(len(params) - 1)
    )
    centered_hessian = hessian[1:, 1:] - np.outer(weighted_means, hessian[0, 1:])
    centered_gradient = gradient[1:] - weighted_means * gradient[0]
    nonconstant_features = np.flatnonzero(
        np.diag(centered_hessian) > 1e-12 * np.diag(hessian)[1:]
    )

    weights = params[1:].copy()
    for _ in range(_MAX_SWEEPS):
        squared_change = 0.0
        for j in nonconstant_features:
            rho = centered_hessian[j, j] * weights[j] - centered_gradient[j]
            new_weight = (
                math.copysign(abs(rho) - l1[j], rho) / (centered_hessian[j, j] + l2[j])
                if abs(rho) > l1[j]
                else 0.0
            )
            centered_gradient += centered_hessian[j] * (new_weight - weights[j])
            squared_change += centered_hessian[j, j] * (new_weight - weights[j]) ** 2
            weights[j] = new_weight
        if squared_change < _TOLERANCE**2:
            break

    weight_step = weights - params[1:]
    intercept_step = (
        -gradient[0] / hessian[0, 0] - weighted_means @ weight_step
        if solve_intercept
        else 0.0
    )
    return np.concatenate([[intercept_step], weight_step])
