"""Approximate profiles of the largest tables, accepting bounded error to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_format, explode, lit

from twofold.operators import sketching
from twofold.operators.readiness import MAX_CATEGORIES
from twofold.plans.tables import (
    LINE_ID,
    SENT_AT,
    read_feed_records,
    read_table,
    subscriber_roles,
)
from twofold.runtime import new_work_folder, union_all
from twofold.sources.files import publish

HIGH_CARDINALITY_COLUMNS = {
    "subscriber_feed": [LINE_ID],
    "retention_offers": ["dealer_code", "agent_note"],
}
DAILY_RANK_ERROR = 0.01
PERIOD_STATS = (
    "n_values",
    "n_missing",
    "n_distinct",
    "min",
    "pct_5",
    "median",
    "average",
    "pct_95",
    "max",
)


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's continuous predictors in one pass, including duplicate records."""
    feed = read_table(spark, data_dir, "subscriber_feed")
    return sketching.approx_numeric_profile(feed, subscriber_roles().continuous)


def approx_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality and flag those that exceed the one-hot encoding limit."""
    estimates = union_all(
        sketching.approx_cardinality(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("retention_offers", "subscriber_feed")
    )
    return estimates.withColumn("too_many", col("n_categories") > MAX_CATEGORIES)


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with at least 1% frequency: placeholder phone numbers, large dealers and boilerplate notes."""
    return union_all(
        sketching.frequent_values(read_table(spark, data_dir, table), columns)
        for table, columns in HIGH_CARDINALITY_COLUMNS.items()
    )


def mergeable_profile_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a summary of each daily load, then merge the summaries into monthly and all-time profiles."""
    work_dir = work_dir or new_work_folder(spark, "summaries")
    continuous_columns = subscriber_roles().continuous
    records = read_feed_records(
        spark, data_dir, SENT_AT, *continuous_columns
    ).withColumn("day", col(SENT_AT).cast("date"))
    daily_summaries = publish(
        sketching.build_numeric_summaries(
            records, continuous_columns, ["day"], DAILY_RANK_ERROR
        ),
        f"{work_dir}/days",
    )

    rollup_periods = explode(array(date_format("day", "yyyy-MM"), lit("all")))
    period_summaries = sketching.merge_summaries(
        daily_summaries.withColumn("period", rollup_periods), ["period"]
    )
    profile_df = sketching.describe_summaries(
        period_summaries, ["period"], percentiles=(5, 50, 95)
    )
    return profile_df.select("period", "column_name", *PERIOD_STATS)
