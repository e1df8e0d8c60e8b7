"""Exact column profiling: counts, range, mean and percentiles.

Each report scans its input once, regardless of the number of columns. Rows are first aggregated
into value counts, which are then range-partitioned and sorted. A percentile is the value at which
the cumulative count reaches its rank. No task has to hold an entire column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    expr,
    size,
    when,
)
from pyspark.sql.types import DecimalType, LongType

from twofold.functions.columns import (
    array_sql,
    columns,
    is_missing_sql,
    nan_to_null,
    number_sql,
    quoted,
    explode_records,
    text_sql,
)
from twofold.operators.ordering import SortedGroups
from twofold.operators.reshaping import null_safe_join, add_placeholder_rows

# Percentiles reported in a numeric profile. PROFILE_STATS lists all its statistics in output order.
PERCENTILES = (1, 5, 10, 25, 50, 75, 85, 95, 99)

PROFILE_STATS = (
    "total_obs",
    "unique_no_obs",
    "missing_no_obs",
    "min",
    "pct_1",
    "pct_5",
    "pct_10",
    "pct_25",
    "median",
    "average",
    "pct_75",
    "pct_85",
    "pct_95",
    "pct_99",
    "max",
)

# Maximum decimal precision at which distinct values stay distinct when cast to double.
_EXACT_DIGITS = 15


def percentile_name(percentile: int) -> str:
    """Return the profile column name for a percentile."""
    return "median" if percentile == 50 else f"pct_{percentile}"


def column_counts(df: DataFrame, col_names: Sequence[str] | None = None) -> DataFrame:
    """Compute ``total_obs``, ``unique_no_obs`` and ``missing_no_obs`` for columns of any type.

    NaN counts as both observed and missing. Null and NaN each count as a distinct value. Values are
    compared in their native type, without casting: columns of the same type share a grouping column.
    """
    col_names = df.columns if col_names is None else col_names
    data_types = list(dict.fromkeys(df.schema[name].dataType for name in col_names))
    unpivoted_df = df.select(
        explode_records(
            {
                "column_name": text_sql(name),
                "is_observed": f"{quoted(name)} IS NOT NULL",
                "is_missing": is_missing_sql(df, name),
                **{f"slot_{i}": "NULL" for i in range(len(data_types))},
                f"slot_{data_types.index(df.schema[name].dataType)}": quoted(name),
            }
            for name in col_names
        )
    )
    value_counts_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(
        count("*").alias("n")
    )
    grouped_by_column = add_placeholder_rows(value_counts_df, col_names).groupBy(
        "column_name"
    )
    return grouped_by_column.agg(*_observation_counts("is_observed", "is_missing"))


def numeric_profile(
    df: DataFrame,
    continuous_cols: Sequence[str],
    by: Sequence[str] = (),
    extra_means: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute :data:`PROFILE_STATS` for each column, grouped by the ``by`` columns.

    Counts are defined as in :func:`column_counts` and percentiles as in :func:`exact_quantiles`. The
    other statistics ignore nulls; NaN sorts highest and makes the average NaN. ``extra_means`` maps
    output names to row conditions, and adds the mean over each condition's rows in the same pass.
    """
    extra_means = extra_means or {}
    group_aliases = [f"_group_{i}" for i in range(len(by))]
    keys = [*group_aliases, "column_name"]
    value_counts = _sorted_value_counts(
        df,
        continuous_cols,
        dict(zip(group_aliases, columns(by))),
        list(extra_means.values()),
    )

    def weighted_mean(count_col: str) -> Column:
        filter_clause = f"FILTER (WHERE value IS NOT NULL AND {count_col} > 0)"
        return expr(
            f"sum(value * {count_col}) {filter_clause} / sum({count_col}) {filter_clause}"
        )

    counts_df = (
        value_counts.rows
        if by
        else add_placeholder_rows(value_counts.rows, continuous_cols)
    )
    summary_df = counts_df.groupBy(keys).agg(
        *_observation_counts("value IS NOT NULL", "n_values = 0"),
        F.min("value").alias("min"),
        weighted_mean("n").alias("average"),
        F.max("value").alias("max"),
        *[weighted_mean(f"n_{i}").alias(name) for i, name in enumerate(extra_means)],
    )
    return null_safe_join(
        summary_df, _percentile_table(value_counts, keys, PERCENTILES), keys, "left"
    ).select(
        *[col(alias).alias(name) for alias, name in zip(group_aliases, by)],
        "column_name",
        *PROFILE_STATS,
        *columns(extra_means),
    )


def exact_quantiles(
    df: DataFrame,
    continuous_cols: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return ``column_name, percentile, n_values, quantile`` for each column and integer percentile.

    Uses the nearest-rank method: percentile P is the value at rank ``ceil(P * n_values / 100)``,
    excluding nulls and NaNs. There is no interpolation, so the result is a value from the column, or
    null if it has none. Percentile 0 is the minimum.
    """
    if not percentiles or any(
        percentile not in range(101) for percentile in percentiles
    ):
        raise ValueError("Percentiles must be whole numbers from 0 to 100.")
    percentiles = sorted(set(map(int, percentiles)))
    wide_df = _percentile_table(
        _sorted_value_counts(df, continuous_cols),
        ["column_name"],
        percentiles,
        continuous_cols,
    )
    return wide_df.select(
        "column_name",
        explode_records(
            {
                "percentile": str(p),
                "n_values": "coalesce(n_values, 0)",
                "quantile": percentile_name(p),
            }
            for p in percentiles
        ),
    )


def percentile_bands(
    df: DataFrame,
    continuous_cols: Sequence[str],
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Bin each column at its profile percentiles and count the rows in each band.

    A value's ``band`` is the number of distinct cut points strictly below it, so equal values share
    a band; missing values go in the null band. Returns ``column_name, band, low, high, n_rows`` and,
    for each entry in ``count_conditions``, the number of matching rows in the band.
    """
    value_counts = _sorted_value_counts(
        df, continuous_cols, subsets=list(count_conditions.values())
    )
    cut_points = array_distinct(
        array(*[percentile_name(percentile) for percentile in PERCENTILES])
    )
    cut_points_df = _percentile_table(
        value_counts, ["column_name"], PERCENTILES
    ).select("column_name", cut_points.alias("cuts"))
    value = nan_to_null(col("value"))
    band = when(value.isNotNull(), size(F.filter("cuts", lambda cut: cut < value)))
    return (
        value_counts.rows.join(broadcast(cut_points_df), "column_name", "left")
        .groupBy("column_name", band.alias("band"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("n").alias("n_rows"),
            *[F.sum(f"n_{i}").alias(name) for i, name in enumerate(count_conditions)],
        )
    )


def _observation_counts(is_observed: str, is_missing: str) -> list[Column]:
    """Build the total, distinct and missing count aggregates over one row per distinct value with frequency ``n``."""
    return [
        expr(f"sum(if({is_observed}, n, 0)) AS total_obs"),
        expr("count(n) AS unique_no_obs"),
        expr(f"sum(if({is_missing}, n, 0)) AS missing_no_obs"),
    ]


def _precision_tiebreaker_sql(df: DataFrame, name: str) -> str:
    """Return SQL to distinguish values that collide as doubles: a long's low bits or a high-precision decimal's hash."""
    col_sql = quoted(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, LongType):
        return f"{col_sql} & 4095"
    if isinstance(data_type, DecimalType) and data_type.precision > _EXACT_DIGITS:
        return f"xxhash64({col_sql})"
    return "0"


def _sorted_value_counts(
    df: DataFrame,
    col_names: Sequence[str],
    group_cols: Mapping[str, Column] | None = None,
    subsets: Sequence[Column] = (),
) -> SortedGroups:
    """Return one row per group, column and distinct ``value``, in ascending order.

    ``n`` is the value's row count and ``n_<i>`` is its row count in the i-th subset. ``n_values``
    equals ``n``, or 0 if the value is missing.
    """
    group_cols = group_cols or {}
    subset_flags = {f"_subset_{i}": condition for i, condition in enumerate(subsets)}
    helper_cols = {
        **group_cols,
        **subset_flags,
        "_rests": expr(
            array_sql(
                (_precision_tiebreaker_sql(df, name) for name in col_names), "bigint"
            )
        ),
    }
    # Explode the array inline. With a named array column, Spark would push a filter on all its inputs down the whole plan.
    explode_sql = f"posexplode({array_sql(map(number_sql, col_names), 'double')}) AS (offset, value)"
    counts_df = (
        df.withColumns(helper_cols)
        .selectExpr(*helper_cols, explode_sql)
        .groupBy(*group_cols, "offset", "value", expr("_rests[offset] AS rest"))
        .agg(
            count("*").alias("n"),
            *[count_if(flag).alias(f"n_{i}") for i, flag in enumerate(subset_flags)],
        )
        .selectExpr(
            f"{array_sql(map(text_sql, col_names), 'string')}[offset] AS column_name",
            "* EXCEPT (offset, rest)",
            "if(value IS NULL OR isnan(value), 0, n) AS n_values",
        )
    )
    return SortedGroups(counts_df, [*group_cols, "column_name"], [col("value")])


def _percentile_table(
    value_counts: SortedGroups,
    keys: Sequence[str],
    percentiles: Sequence[int],
    placeholder_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-empty group, with its ``n_values`` and one column per percentile."""

    def reaches_percentile(percentile: int, rank: str) -> str:
        return f"100 * {rank} >= greatest({percentile} * n_values_total, 1)"

    def contains_percentile(start_rank: str, end_rank: str) -> str:
        return " OR ".join(
            f"{reaches_percentile(p, end_rank)} AND NOT {reaches_percentile(p, start_rank)}"
            for p in percentiles
        )

    agg_exprs = [
        f"min(if({reaches_percentile(p, 'n_values_through')}, value, NULL)) AS {percentile_name(p)}"
        for p in percentiles
    ]
    candidates_df = add_placeholder_rows(
        value_counts.with_running_totals(["n_values"], only=contains_percentile),
        placeholder_cols,
    )
    return candidates_df.groupBy(*keys).agg(
        F.max("n_values_total").alias("n_values"), *map(expr, agg_exprs)
    )
