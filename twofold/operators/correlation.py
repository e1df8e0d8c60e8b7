"""Pairwise correlations for tables with missing values, and correlation-based feature selection.

``pyspark.ml`` correlates only complete vectors, and one aggregate per pair would put thousands in the query
plan. Instead, each task computes the moments of all pairs with matrix products, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, signum, try_divide, when

from twofold.functions.columns import (
    array_sql,
    columns,
    nan_to_null,
    number_sql,
    text_sql,
)
from twofold.operators.roles import ColumnRoles
from twofold.runtime import create_small_df, materialize_parquet

_MOMENTS = ("n", "mean_x", "mean_y", "squares_x", "squares_y", "products")

_SHORTLIST_SCHEMA = """
    position int, column_name string, n_values bigint, target_corr double,
    closest_column string, closest_corr double, kept boolean
"""


@dataclass(frozen=True)
class ScreeningResult:
    """The result of :func:`screen_predictors`.

    Attributes:
        shortlist: one row per predictor with a ``kept`` flag, by descending absolute correlation with the label.
        pairs: the :func:`correlations` between the predictors.
        reduced: the input table with only the id, the selected predictors and the target.
    """

    shortlist: DataFrame
    pairs: DataFrame
    reduced: DataFrame


def correlations(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return ``column_name, other_column, n_values, corr`` for each pair of numeric columns, earlier column first.

    ``corr`` is the Pearson correlation over the ``n_values`` rows in which neither column is null or NaN. It is
    null if either is constant or has an infinite value in those rows. The input is scanned once and not shuffled.
    """
    numeric_df = df.selectExpr(
        *(f"{number_sql(name)} AS c{i}" for i, name in enumerate(column_names))
    )
    schema = "x bigint, y bigint, " + ", ".join(f"{name} double" for name in _MOMENTS)
    moments_df = numeric_df.mapInArrow(
        _make_partition_moments_fn(len(column_names)), schema
    )
    n = col("n")

    # Partition mean minus the pair's overall mean. Shifting by the minimum makes it exactly 0 if all means are equal.
    pair_window = Window.partitionBy("x", "y")  # One row per input partition
    for side in "xy":
        mean = col(f"mean_{side}")
        delta_col = f"gap_{side}"
        moments_df = moments_df.withColumn(
            delta_col, mean - F.min(when(n > 0, mean)).over(pair_window)
        )
        mean_delta = try_divide(
            F.sum(n * col(delta_col)).over(pair_window), F.sum(n).over(pair_window)
        )
        moments_df = moments_df.withColumn(delta_col, col(delta_col) - mean_delta)

    denominator = expr(
        "sqrt(sum(squares_x + n * gap_x * gap_x)) * sqrt(sum(squares_y + n * gap_y * gap_y))"
    )
    raw_corr = nan_to_null(
        try_divide(expr("sum(products + n * gap_x * gap_y)"), denominator)
    )
    corr = when(F.abs(raw_corr) > 1, signum(raw_corr)).otherwise(raw_corr)
    corr_df = moments_df.groupBy("x", "y").agg(
        F.sum(n).cast("bigint").alias("n_values"), corr.alias("corr")
    )
    names_sql = array_sql(map(text_sql, column_names), "string")
    return corr_df.selectExpr(
        f"{names_sql}[x] AS column_name",
        f"{names_sql}[y] AS other_column",
        "n_values",
        "corr",
    )


def screen_predictors(
    df: DataFrame, roles: ColumnRoles, label: Column, limit: float = 0.8
) -> ScreeningResult:
    """Rank the continuous predictors by absolute correlation with ``label``, and drop redundant ones.

    In rank order, a predictor is selected unless its correlation with the label is undefined, or its absolute
    correlation with an already selected predictor exceeds ``limit``. ``closest_column`` is the already selected
    predictor it correlates with most. Ranking ties are broken by column order, ``closest_column`` ties by rank.
    """
    predictors = list(roles.continuous)
    label_col = "_label"
    pairs_df = materialize_parquet(
        correlations(df.withColumn(label_col, label), [*predictors, label_col])
    )
    stats_by_pair = {frozenset(pair[:2]): pair[2:] for pair in pairs_df.collect()}

    def get_pair_stats(left: str, right: str) -> tuple[int, float | None]:
        return stats_by_pair.get(frozenset((left, right)), (0, None))

    def get_abs_corr(left: str, right: str) -> float:
        corr = get_pair_stats(left, right)[1]
        return -1 if corr is None else abs(corr)

    selected, rows = [], []
    for rank, name in enumerate(
        sorted(predictors, key=lambda name: -get_abs_corr(name, label_col)), start=1
    ):
        candidates = [other for other in selected if get_abs_corr(name, other) >= 0]
        closest = max(
            candidates, key=lambda other: get_abs_corr(name, other), default=None
        )
        is_selected = (
            get_abs_corr(name, label_col) >= 0 and get_abs_corr(name, closest) <= limit
        )
        rows.append(
            (
                rank,
                name,
                *get_pair_stats(name, label_col),
                closest,
                get_pair_stats(name, closest)[1],
                is_selected,
            )
        )
        if is_selected:
            selected.append(name)
    return ScreeningResult(
        create_small_df(df.sparkSession, rows, _SHORTLIST_SCHEMA),
        pairs_df.filter(col("other_column") != label_col),
        df.select(
            columns(
                name
                for name in df.columns
                if name in (roles.id, *selected, roles.target)
            )
        ),
    )


def _make_partition_moments_fn(
    n_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that emits one row of ``_MOMENTS`` per column pair.

    The helpers are nested so that they are serialized to the executors with it.
    """

    def compute_batch_moments(values: np.ndarray) -> np.ndarray:
        """Compute column i's count, mean and centred sums of squares and products over rows that also have j."""
        present = ~np.isnan(values)
        finite = np.isfinite(values)
        shift = np.where(finite, values, 0).sum(axis=0) / np.maximum(
            finite.sum(axis=0), 1
        )
        mask = present.astype(float)
        shifted = np.where(finite, values - shift, 0)
        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted**2).T @ mask
        offsets = sums / np.maximum(n, 1)
        mean = shift[:, None] + offsets
        squares = raw_squares - sums * offsets
        products = shifted.T @ shifted - sums * offsets.T

        # On catastrophic cancellation (e.g. a constant column), re-centre using only the pair's complete rows.
        unstable = (n > 0) & (squares <= 1e-4 * raw_squares)
        unstable |= unstable.T
        for i in np.flatnonzero(unstable.any(axis=1)):
            other_cols = np.flatnonzero(unstable[i])
            pair_mask = present[:, [i]] & present[:, other_cols]
            mean[i, other_cols], dx = centre_columns(
                np.broadcast_to(values[:, [i]], pair_mask.shape), pair_mask
            )
            _, dy = centre_columns(values[:, other_cols], pair_mask)
            squares[i, other_cols], products[i, other_cols] = (dx**2).sum(axis=0), (
                dx * dy
            ).sum(axis=0)
        if (infinite := present & ~finite).any():
            squares[infinite.T @ mask > 0] = np.nan
        return np.array([n, np.where(n > 0, mean, 0), squares, products])

    def centre_columns(
        values: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first = values[mask.argmax(axis=0), np.arange(values.shape[1])]
        shifted = np.where(mask, values - first, 0)
        offset = shifted.sum(axis=0) / mask.sum(axis=0)
        return first + offset, np.where(mask, shifted - offset, 0)

    def merge_moments(acc: np.ndarray, batch_moments: np.ndarray) -> np.ndarray:
        n, _, squares, products = acc + batch_moments
        delta = batch_moments[1] - acc[1]
        weight = batch_moments[0] / np.maximum(n, 1)
        scaled_delta = acc[0] * weight * delta
        return np.array(
            [
                n,
                acc[1] + weight * delta,
                squares + scaled_delta * delta,
                products + scaled_delta * delta.T,
            ]
        )

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((4, n_columns, n_columns))
        with np.errstate(all="ignore"):
            for batch in batches:
                values = np.column_stack(
                    [array.to_numpy(zero_copy_only=False) for array in batch.columns]
                )
                acc = merge_moments(acc, compute_batch_moments(values))
        (n, mean, squares, products), (x, y) = acc, np.triu_indices(n_columns, 1)
        pair_moments = (
            n[x, y],
            mean[x, y],
            mean[y, x],
            squares[x, y],
            squares[y, x],
            products[x, y],
        )
        yield pa.record_batch({"x": x, "y": y, **dict(zip(_MOMENTS, pair_moments))})

    return compute_partition_moments
