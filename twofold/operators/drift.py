"""Data drift metrics that compare an incoming feed with a model's training baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide, when

from twofold.functions.columns import double_sql, number_sql, quoted
from twofold.operators.profiling import numeric_profile
from twofold.operators.reshaping import aggregate_columns, unpivot_categorical
from twofold.runtime import materialize_checkpoint


def numeric_drift(
    base_df: DataFrame,
    feed_df: DataFrame,
    continuous: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each group of the feed with the baseline, column by column. NaN counts as missing.

    ``share_below`` and ``share_above`` are the fractions of the group's values outside the baseline's
    exact 5th and 95th percentiles. Without drift, neither is much above 0.05.
    """
    if not continuous:
        raise ValueError("There is no continuous column to compare.")
    numeric_exprs = {name: f"nanvl({number_sql(name)}, NULL)" for name in continuous}
    numeric_df = base_df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in numeric_exprs.items()]
    )
    profile_df = numeric_profile(numeric_df, continuous)
    column_baselines = profile_df.select(
        "column_name", "average", "pct_5", "pct_95"
    ).collect()

    def build_drift_exprs(baseline: Row) -> dict[str, str]:
        value_sql = numeric_exprs[baseline.column_name]
        return {
            "n_values": f"count({value_sql})",
            "n_missing": f"count_if({value_sql} IS NULL)",
            "base_mean": double_sql(baseline.average),
            "feed_mean": f"avg({value_sql})",
            "share_below": f"avg(int({value_sql} < {double_sql(baseline.pct_5)}))",
            "share_above": f"avg(int({value_sql} > {double_sql(baseline.pct_95)}))",
        }

    return aggregate_columns(
        feed_df,
        {row.column_name: build_drift_exprs(row) for row in column_baselines},
        by,
    )


def category_drift(
    base_df: DataFrame, feed_df: DataFrame, categorical: Sequence[str]
) -> DataFrame:
    """Return each non-null category's count and share in both tables, and its status: new, gone or known."""
    in_base = col("_in_base")
    combined_df = unpivot_categorical(
        base_df, categorical, keep=[lit(True).alias("_in_base")]
    ).unionByName(
        unpivot_categorical(feed_df, categorical, keep=[lit(False).alias("_in_base")])
    )
    counts_df = materialize_checkpoint(
        combined_df.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count_if(in_base).alias("n_base"), count_if(~in_base).alias("n_feed"))
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_base").alias("base_total"), F.sum("n_feed").alias("feed_total")
    )
    return counts_df.join(broadcast(column_totals_df), "column_name").select(
        "column_name",
        "value",
        "n_base",
        "n_feed",
        try_divide("n_base", "base_total").alias("share_base"),
        try_divide("n_feed", "feed_total").alias("share_feed"),
        when(col("n_base") == 0, "new")
        .when(col("n_feed") == 0, "gone")
        .otherwise("known")
        .alias("status"),
    )
