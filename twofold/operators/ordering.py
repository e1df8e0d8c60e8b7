"""Ranking, running totals and top-N selection for groups of any size.

A window partitioned by group sorts each group in a single task, which fails when the data is
skewed toward one column, model or market. :class:`SortedGroups` range-partitions each group
across as many tasks as its size requires and still returns exact results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from twofold.functions.columns import columns, quoted
from twofold.operators.reshaping import null_safe_join
from twofold.runtime import broadcast_if_small, materialize_parquet

_SLICE = "_slice"
_SEQUENCE = "_sequence"


class SortedGroups:
    """A DataFrame sorted by ``keys`` and ``order``, and range-partitioned into similarly sized slices.

    A row's running total is its running total within its slice plus the totals of the group's
    preceding slices, so the only window that spans a whole group processes one row per slice. The
    slices are materialized because their boundaries are sampled and must not change between reads.

    Attributes:
        rows: the sorted DataFrame, which can be reread without recomputing its source.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> None:
        self._keys = list(keys)
        sort_cols = [*columns(keys), *order]
        self._sliced = materialize_parquet(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {_SLICE: spark_partition_id(), _SEQUENCE: monotonically_increasing_id()}
            )
        )
        self.rows = self._sliced.drop(_SLICE, _SEQUENCE)

        self._slice_key = [*map(quoted, keys), _SLICE]
        partition_clause = (
            f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
        )
        window_prefix = (
            f"{partition_clause} ORDER BY {_SLICE} ROWS BETWEEN UNBOUNDED PRECEDING"
        )
        self._earlier_slices = f"{window_prefix} AND 1 PRECEDING"
        self._all_slices = f"{window_prefix} AND UNBOUNDED FOLLOWING"

    def with_positions(self) -> DataFrame:
        """Return the rows with their 1-based ``position`` within the group and the ``group_size``."""
        offsets_df = self._per_slice(
            "count(*) AS _rows", f"min({_SEQUENCE}) AS _first"
        ).selectExpr(
            *self._slice_key,
            f"coalesce(sum(_rows) OVER ({self._earlier_slices}), 0) + 1 - _first AS position",
            f"sum(_rows) OVER ({self._all_slices}) AS group_size",
        )
        return (
            self._join(offsets_df)
            .withColumn("position", expr(f"position + {_SEQUENCE}"))
            .drop(_SLICE, _SEQUENCE)
        )

    def with_running_totals(
        self, count_cols: Sequence[str], only: Callable[[str, str], str] | None = None
    ) -> DataFrame:
        """Return the rows with ``<count>_through`` (the inclusive running total) and ``<count>_total``.

        ``only(before, through)`` builds a SQL predicate on an interval of the first count column's
        running total; only rows whose interval matches are kept. If it is true for an interval, it must
        be true for every enclosing interval, so that non-matching slices can be pruned before the shuffle.
        """
        first_col = count_cols[0]
        offsets_df = self._per_slice(
            *[f"sum({name}) AS {name}" for name in count_cols]
        ).selectExpr(
            "*",
            *[
                f"coalesce(sum({name}) OVER ({self._earlier_slices}), 0) AS _{name}_before"
                for name in count_cols
            ],
            *[
                f"sum({name}) OVER ({self._all_slices}) AS {name}_total"
                for name in count_cols
            ],
        )
        if only is not None:
            offsets_df = offsets_df.filter(
                only(f"_{first_col}_before", f"(_{first_col}_before + {first_col})")
            )

        running_window = f"PARTITION BY {', '.join(self._slice_key)} ORDER BY {_SEQUENCE} ROWS UNBOUNDED PRECEDING"
        totals_df = self._join(offsets_df.drop(*count_cols)).selectExpr(
            "*",
            *[
                f"_{name}_before + sum({name}) OVER ({running_window}) AS {name}_through"
                for name in count_cols
            ],
        )
        if only is not None:
            totals_df = totals_df.filter(
                only(f"({first_col}_through - {first_col})", f"{first_col}_through")
            )
        return totals_df.drop(
            _SLICE, _SEQUENCE, *[f"_{name}_before" for name in count_cols]
        )

    def _per_slice(self, *agg_exprs: str) -> DataFrame:
        return self._sliced.groupBy(*self._slice_key).agg(*map(expr, agg_exprs))

    def _join(self, per_slice_df: DataFrame) -> DataFrame:
        return null_safe_join(
            self._sliced, broadcast_if_small(per_slice_df), [*self._keys, _SLICE]
        )


def build_quantile_bucketizer(
    df: DataFrame, input_col: str, output_col: str, n_buckets: int | None = None
) -> Bucketizer:
    """Build a Bucketizer that splits a column at its quantiles, by default one bucket per shuffle partition."""
    n_buckets = n_buckets or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundaries = df.approxQuantile(
        input_col, [i / n_buckets for i in range(n_buckets)], 1 / (4 * n_buckets)
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col, handleInvalid="keep"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute :meth:`SortedGroups.with_running_totals` in one shuffle, using an existing slice column.

    ``slice_col`` must be non-decreasing in the sort order. Running totals within each slice are
    materialized, and the totals of the group's preceding slices are added on read.
    """
    slice_window = Window.partitionBy(*columns([*keys, slice_col])).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = materialize_parquet(
        df.withColumns(
            {f"{name}_through": F.sum(name).over(running_window) for name in count_cols}
        )
    )

    offset_window = Window.partitionBy(*columns(keys)).orderBy(slice_col)
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_slice_df = partial_df.groupBy(*columns([*keys, slice_col])).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets_df = per_slice_df.select(
        *columns([*keys, slice_col]),
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_{name}_before")
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )
    joined_df = null_safe_join(
        partial_df, broadcast_if_small(offsets_df), [*keys, slice_col]
    )
    totals = {
        f"{name}_through": col(f"_{name}_before") + col(f"{name}_through")
        for name in count_cols
    }
    return joined_df.withColumns(totals).drop(
        *(f"_{name}_before" for name in count_cols)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``newest_by`` values (nulls sort lowest).

    Uses an aggregation instead of a window, so a key with millions of rows shuffles only one row
    per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(
        struct(*columns(value_cols)), struct(*columns(newest_by))
    ).alias("_newest")
    return (
        df.groupBy(*columns(keys))
        .agg(latest_record)
        .select(*columns(keys), "_newest.*")
        .select(columns(df.columns))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    For small limits, Spark's window group limit optimization truncates each group in every task
    before the shuffle. Above its threshold, this falls back to :class:`SortedGroups`.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        position = row_number().over(Window.partitionBy(*columns(keys)).orderBy(*order))
        ranked_df = df.withColumn("position", position)
    else:
        ranked_df = SortedGroups(df, keys, order).with_positions().drop("group_size")
    return ranked_df.filter(col("position") <= limit).withColumn(
        "position", col("position").cast("int")
    )
