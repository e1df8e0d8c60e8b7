"""Assertion helpers and simple, unoptimized reference implementations."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from twofold import ModelSettings
from twofold.runtime import BROADCAST_LIMIT_SETTING

NAN = math.nan

FAST_MODEL_SETTINGS = ModelSettings(max_iter=8, max_depth=4, n_trees=24)

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return 3, tuple(map(_sort_key, value))
    return 2, value


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. NaNs compare equal; doubles match to nine digits."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_non_missing(values) -> list:
    """Return the sorted values, excluding nulls and NaNs."""
    return sorted(
        value for value in values if value is not None and not math.isnan(value)
    )


def percentile(values, p: int):
    sorted_values = sorted_non_missing(values)
    return (
        sorted_values[max(-(-p * len(sorted_values) // 100), 1) - 1]
        if sorted_values
        else None
    )


def pairwise_auc(pairs) -> float | None:
    """Compute ROC AUC from ``(label, score)`` pairs by comparing every positive with every negative."""
    positives, negatives = (
        np.array([score for label, score in pairs if label == target_label])
        for target_label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(
        (positives[:, None] > negatives).mean()
        + (positives[:, None] == negatives).mean() / 2
    )


def to_numpy_arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``features`` and ``label`` columns as NumPy arrays."""
    rows = df.select("features", "label").collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.label for row in rows]
    )


def elastic_net_objective(
    x, y, intercept, weights, l1=0.32, l2=0.08, scales=1.0
) -> float:
    margins = intercept + x @ weights
    scaled = np.asarray(weights) * scales
    return float(
        np.mean(np.logaddexp(0, margins) - y * margins)
        + l1 * np.abs(scaled).sum()
        + l2 * scaled @ scaled / 2
    )


def minimize_elastic_net(
    x, y, l1=0.32, l2=0.08, scales=1.0, fit_intercept=True
) -> tuple[float, float, np.ndarray]:
    """Minimize the objective by proximal gradient descent and return ``(objective, intercept, weights)``."""
    center = x.mean(axis=0) * fit_intercept
    rms = np.sqrt(((x - center) ** 2).mean(axis=0))
    rms[rms == 0] = 1
    z = (x - center) / rms
    step_size = 4 / max(np.linalg.norm(z, 2) ** 2 / len(z), 1)
    bias, weights = 0.0, np.zeros(x.shape[1])
    for _ in range(3000):
        residuals = 1 / (1 + np.exp(-bias - z @ weights)) - y
        bias -= step_size * residuals.mean() * fit_intercept
        updated_weights = weights - step_size * residuals @ z / len(z)
        soft_thresholded = np.maximum(
            np.abs(updated_weights) - step_size * l1 * scales / rms, 0
        )
        weights = (
            np.sign(updated_weights)
            * soft_thresholded
            / (1 + step_size * l2 * (scales / rms) ** 2)
        )
    weights = weights / rms
    intercept = bias - center @ weights
    return (
        elastic_net_objective(x, y, intercept, weights, l1, l2, scales),
        intercept,
        weights,
    )
