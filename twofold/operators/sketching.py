"""Approximate profiling with mergeable sketches, in a single pass and without shuffling input rows.

Distinct counts use HyperLogLog, percentiles use KLL and frequent values use a frequent-items
sketch, all built into Spark. Sketches are merged in two stages, first within each shard of input
partitions, so no single task has to merge all the sketches of a large table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    lit,
    when,
)
from pyspark.sql.types import StringType

from twofold.functions import sketches
from twofold.functions.columns import columns, quoted
from twofold.operators.profiling import PERCENTILES, PROFILE_STATS, percentile_name
from twofold.operators.reshaping import (
    aggregate_columns,
    aggregate_numeric_columns,
    unpivot_categorical,
    add_placeholder_rows,
)


def build_numeric_summaries(
    df: DataFrame,
    continuous_cols: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Build a fixed-size, mergeable summary per group and ``column_name``.

    Each summary has exact ``n_values, n_null, n_nan, min, sum, max`` plus distinct-count and quantile
    sketches. Nulls and NaNs are excluded from everything but the missing-value counts. Percentile
    estimates have a normalized rank error of at most ``rank_error``.
    """

    def build_aggs(col_sql: str) -> dict[str, str]:
        value_sql = f"nanvl({col_sql}, NULL)"
        return {
            "n_values": f"count({value_sql})",
            "n_null": f"count_if({col_sql} IS NULL)",
            "n_nan": f"count_if(isnan({col_sql}))",
            "min": f"min({value_sql})",
            "sum": f"sum({value_sql})",
            "max": f"max({value_sql})",
            "distinct_sketch": sketches.distinct_sketch(value_sql),
            "quantile_sketch": sketches.quantile_sketch(value_sql, rank_error),
        }

    sharded_df = df.withColumn("_shard", sketches.shard())
    per_shard_df = aggregate_numeric_columns(
        sharded_df, continuous_cols, build_aggs, by=[*by, "_shard"]
    )
    return merge_summaries(
        per_shard_df if by else add_placeholder_rows(per_shard_df, continuous_cols), by
    )


def merge_summaries(summaries_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries into one per group and column, equivalent to summarizing all their source rows."""
    return summaries_df.groupBy(*columns(by), "column_name").agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_values", "n_null", "n_nan")
        ],
        F.min("min").alias("min"),
        F.sum("sum").alias("sum"),
        F.max("max").alias("max"),
        hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        kll_merge_agg_double("quantile_sketch").alias("quantile_sketch"),
    )


def describe_summaries(
    summaries_df: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Extract ``n_values, n_null, n_nan, n_missing, n_distinct, min, average, max`` and percentiles from summaries."""
    quantiles_sql = sketches.quantiles(
        "quantile_sketch", [percentile / 100 for percentile in percentiles]
    )
    return summaries_df.withColumn(
        "_quantiles", expr(f"if(n_values > 0, {quantiles_sql}, NULL)")
    ).selectExpr(
        *map(quoted, by),
        "column_name",
        "n_values",
        "n_null",
        "n_nan",
        "n_null + n_nan AS n_missing",
        f"if(n_values > 0, {sketches.distinct_estimate('distinct_sketch')}, 0) AS n_distinct",
        "min",
        "try_divide(sum, n_values) AS average",
        "max",
        *[
            f"_quantiles[{i}] AS {percentile_name(p)}"
            for i, p in enumerate(percentiles)
        ],
    )


def approx_numeric_profile(
    df: DataFrame, continuous_cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute a numeric profile with approximate distinct counts and percentiles; other statistics are exact."""
    has_nan = col("n_nan") > 0
    has_null = col("n_null") > 0
    nan_if_present = when(has_nan, math.nan)
    stats_df = describe_summaries(
        build_numeric_summaries(df, continuous_cols, rank_error=rank_error)
    )
    return stats_df.withColumns(
        {
            "total_obs": col("n_values") + col("n_nan"),
            "unique_no_obs": col("n_distinct")
            + has_nan.cast("int")
            + has_null.cast("int"),
            "missing_no_obs": col("n_missing"),
            "min": coalesce("min", nan_if_present),
            "average": coalesce(nan_if_present, "average"),
            "max": coalesce(nan_if_present, "max"),
        }
    ).select("column_name", *PROFILE_STATS)


def approx_cardinality(
    df: DataFrame, col_names: Sequence[str] | None = None
) -> DataFrame:
    """Return each column's exact ``n_filled`` and approximate ``n_categories``; defaults to all string columns."""
    if col_names is None:
        col_names = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    if not col_names:
        raise ValueError("There is no column whose categories could be counted.")
    aggs_by_column = {
        name: {
            "n_filled": f"count({quoted(name)})",
            "sketch": sketches.distinct_sketch(quoted(name)),
        }
        for name in col_names
    }
    per_shard_df = aggregate_columns(
        df.withColumn("_shard", sketches.shard()), aggs_by_column, by=["_shard"]
    )
    return (
        add_placeholder_rows(per_shard_df, col_names)
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("n_filled"), lit(0)).alias("n_filled"),
            expr(sketches.distinct_estimate("hll_union_agg(sketch)")).alias(
                "n_categories"
            ),
        )
    )


def frequent_values(
    df: DataFrame,
    col_names: Sequence[str],
    min_share: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of their column's non-null rows.

    Returns ``column_name, value, n_estimate, n_filled``. Estimates are accurate to within
    ``error * n_filled``. There are no false negatives, and no value below ``min_share - 2 * error`` is returned.
    """
    if not 0 < 2 * error < min_share <= 1:
        raise ValueError(
            "min_share must be at most 1 and more than twice the error, which must be positive."
        )
    sketch_size = sketches.frequent_items_sketch_size(error)
    per_shard_df = (
        unpivot_categorical(
            df.withColumn("_shard", sketches.shard()), col_names, keep=["_shard"]
        )
        .filter(col("value").isNotNull())
        .groupBy("column_name", "_shard")
        .agg(
            count("*").alias("n_filled"),
            expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        )
    )
    per_column_df = per_shard_df.groupBy("column_name").agg(
        F.sum("n_filled").alias("n_filled"),
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    max_candidates = min(math.ceil(1 / (min_share - 2 * error)), sketch_size)
    candidates = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return per_column_df.select(
        "column_name", candidates.alias("value", "n_estimate"), "n_filled"
    ).filter(col("n_estimate") >= (min_share - error) * col("n_filled"))
