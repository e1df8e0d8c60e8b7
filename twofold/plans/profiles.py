"""Exact profiling jobs for the modelling tables, and drift reports for the subscriber feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from twofold.functions.columns import month_start
from twofold.operators import classes, drift, profiling
from twofold.operators.cleaning import clean, drop_duplicates
from twofold.operators.correlation import screen_predictors
from twofold.operators.roles import assign_roles
from twofold.plans import sql
from twofold.plans.tables import (
    ACCEPTED,
    CHURN,
    CHURN_CLASSES,
    CHURN_POSITIVE_CLASS,
    LINE_ID,
    OBSERVED_AT,
    read_cleaned_subscribers,
    read_feed_records,
    read_offers,
    read_table,
    subscriber_roles,
)
from twofold.runtime import materialize_parquet
from twofold.workflows.exploration import explore

ORDER_LINE_NUMERIC_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for each continuous subscriber predictor."""
    return profiling.numeric_profile(
        read_cleaned_subscribers(spark, data_dir), subscriber_roles().continuous
    )


_SUBSCRIBER_NUMERIC_LONG = sql.unpivot_numeric(
    "cleaned", sql.NUMERIC_COLUMNS, keep="market, churn,"
)
_SUBSCRIBER_CATEGORICAL_LONG = sql.unpivot_categorical(
    "cleaned", sql.CATEGORICAL_COLUMNS, keep="churn,"
)

NUMERIC_PROFILE_SQL = f"WITH {sql.CLEANED_CTE} SELECT column_name, {sql.PROFILE_AGGREGATES} FROM {_SUBSCRIBER_NUMERIC_LONG} GROUP BY ALL"


def class_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous predictor's mean for retained, churned and all other subscribers."""
    cleaned_df = read_cleaned_subscribers(spark, data_dir)
    return classes.class_means_report(
        cleaned_df, CHURN, subscriber_roles().continuous, CHURN_CLASSES
    )


CLASS_MEANS_REPORT_SQL = f"""
    WITH {sql.CLEANED_CTE}
    SELECT column_name, avg(x) FILTER (WHERE churn = 'no') AS mean_no, avg(x) FILTER (WHERE churn = 'yes') AS mean_yes,
           avg(x) FILTER (WHERE churn IS NULL OR churn NOT IN ('no', 'yes')) AS mean_other
    FROM {_SUBSCRIBER_NUMERIC_LONG} GROUP BY ALL
"""


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical subscriber predictor against churn."""
    cleaned_df = read_cleaned_subscribers(spark, data_dir)
    return classes.categorical_profile(
        cleaned_df, CHURN, subscriber_roles().categorical, CHURN_CLASSES
    )


CATEGORICAL_PROFILE_SQL = f"""
    WITH {sql.CLEANED_CTE} SELECT column_name, value, {sql.CHURN_COUNTS} FROM {_SUBSCRIBER_CATEGORICAL_LONG} GROUP BY ALL
"""


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and response rate of each churn class."""
    return classes.target_rate(
        read_cleaned_subscribers(spark, data_dir), CHURN, LINE_ID
    )


TARGET_RATE_SQL = f"""
    WITH {sql.CLEANED_CTE}
    SELECT (row_number() OVER (ORDER BY churn DESC NULLS LAST))::INT AS position, churn, count(*) AS count,
           count(*) / nullif((SELECT count(phone_number) FROM cleaned), 0) AS count_pct
    FROM cleaned GROUP BY churn
"""


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the subscribers once and return all statistics from the duplicate audit and the four profile reports."""
    return explore(read_table(spark, data_dir, "subscribers"), LINE_ID, CHURN).figures()


_AUDIT_STATS = sql.union_template(
    """SELECT 'audit' AS report, NULL AS column_name, NULL AS value, NULL AS churn, '@' AS statistic,
              @::DOUBLE AS figure FROM audit""",
    ("total_before", "distinct_before", "total_after", "distinct_after"),
)

EXPLORATORY_ANALYSIS_SQL = f"""
    WITH {sql.CLEANED_CTE}, profile AS ({NUMERIC_PROFILE_SQL}), rates AS ({TARGET_RATE_SQL}),
    audit AS (
        SELECT (SELECT count(*) FROM subscribers) AS total_before,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS distinct_before,
               count(*) AS total_after, count(*) AS distinct_after
        FROM cleaned),
    cells AS (
        SELECT column_name, value, churn, 1 AS n FROM {_SUBSCRIBER_CATEGORICAL_LONG}
        UNION ALL SELECT column_name, value, unnest((SELECT list(churn) FROM rates)), 0 FROM {_SUBSCRIBER_CATEGORICAL_LONG})
    FROM {_AUDIT_STATS}
    UNION ALL {sql.union_template("SELECT 'numeric', column_name, NULL, NULL, '@', @ FROM profile", profiling.PROFILE_STATS)}
    UNION ALL SELECT 'class_means', column_name, NULL, churn, 'average', avg(x) FROM {_SUBSCRIBER_NUMERIC_LONG} GROUP BY ALL
    UNION ALL SELECT 'categorical', column_name, value, churn, 'count', sum(n) FROM cells GROUP BY ALL
    UNION ALL {sql.union_template("SELECT 'target_rate', NULL, NULL, churn, '@', @ FROM rates", ("count", "count_pct"))}
"""


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null, distinct and missing values in each column of the retention offers."""
    return profiling.column_counts(
        drop_duplicates(read_table(spark, data_dir, "retention_offers"))
    )


COLUMN_COUNTS_SQL = f"WITH {sql.OFFERS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS total_obs, count(DISTINCT [{column}]) AS unique_no_obs,
               count(*) FILTER (WHERE {sql.missing(column)}) AS missing_no_obs FROM offers"""
    for column in (
        "offer_id",
        *sql.OFFER_STRING_COLUMNS,
        *sql.OFFER_NUMERIC_COLUMNS,
        *sql.OFFER_OTHER_COLUMNS,
        ACCEPTED,
    )
)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact values of the nine profile percentiles for each continuous predictor in the feed."""
    continuous_cols = subscriber_roles().continuous
    return profiling.exact_quantiles(
        read_feed_records(spark, data_dir, *continuous_cols), continuous_cols
    )


EXACT_QUANTILES_SQL = (
    f"WITH {sql.RECORDS_CTE}, numbers AS {sql.unpivot_numeric('records', sql.NUMERIC_COLUMNS)} FROM "
    + sql.union_template(
        f"""SELECT column_name, @ AS percentile, count(*) FILTER (WHERE NOT isnan(x)) AS n_values,
               {sql.percentile("@")} AS quantile FROM numbers GROUP BY column_name""",
        map(str, profiling.PERCENTILES),
    )
)


def multiclass_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class counts and means for the order lines, using the return flag as a multiclass target."""
    order_lines_df = drop_duplicates(read_table(spark, data_dir, "lineitem"))
    return classes.class_means(
        order_lines_df, "l_returnflag", ORDER_LINE_NUMERIC_COLUMNS
    )


MULTICLASS_MEANS_SQL = f"""
    WITH order_lines AS (SELECT DISTINCT * FROM lineitem)
    SELECT l_returnflag, column_name, count(*) AS n_rows, count(x) AS total_obs, avg(x) AS average
    FROM {sql.unpivot_numeric("order_lines", ORDER_LINE_NUMERIC_COLUMNS, keep="l_returnflag,")} GROUP BY ALL
"""


def dealer_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dealer's declined, accepted and open offers."""
    return classes.crosstab(
        read_offers(spark, data_dir, "dealer_code", ACCEPTED),
        ACCEPTED,
        "dealer_code",
        (0, 1),
    )


DEALER_CROSSTAB_SQL = f"""
    WITH {sql.OFFERS_CTE}
    SELECT dealer_code, count(*) FILTER (WHERE accepted = 0) AS n_0, count(*) FILTER (WHERE accepted = 1) AS n_1,
           count(*) - n_0 - n_1 AS n_other
    FROM offers GROUP BY dealer_code
"""


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric profile and class means of all continuous usage history columns in a single pass."""
    history_df = clean(read_table(spark, data_dir, "usage_history"))
    continuous_cols = assign_roles(history_df.schema, LINE_ID, CHURN).continuous
    class_filters = {f"mean_{value}": col(CHURN) == value for value in CHURN_CLASSES}
    return profiling.numeric_profile(
        history_df, continuous_cols, extra_means=class_filters
    )


WIDE_TABLE_PROFILE_SQL = f"""
    WITH history AS (SELECT DISTINCT * FROM usage_history WHERE {sql.any_present([LINE_ID, *sql.USAGE_NUMERIC_COLUMNS, CHURN])})
    SELECT column_name, {sql.PROFILE_AGGREGATES},
           avg(x) FILTER (WHERE churn = 'no') AS mean_no, avg(x) FILTER (WHERE churn = 'yes') AS mean_yes
    FROM {sql.unpivot_numeric("history", sql.USAGE_NUMERIC_COLUMNS, keep="churn,")} GROUP BY ALL
"""


def predictor_screening(
    spark: SparkSession, data_dir: str, max_correlation: float = 0.8
) -> DataFrame:
    """Select usage history predictors by their correlation with churn, dropping collinear ones."""
    history_df = drop_duplicates(read_table(spark, data_dir, "usage_history"))
    label = when(col(CHURN).isin(*CHURN_CLASSES), col(CHURN) == CHURN_POSITIVE_CLASS)
    return screen_predictors(
        history_df,
        assign_roles(history_df.schema, LINE_ID, CHURN),
        label,
        max_correlation,
    ).shortlist


def segment_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscribers' numeric profile grouped by market and churn class."""
    cleaned_df = read_cleaned_subscribers(spark, data_dir)
    return profiling.numeric_profile(
        cleaned_df, subscriber_roles().continuous, by=["market", CHURN]
    )


SEGMENT_NUMERIC_PROFILE_SQL = f"""
    WITH {sql.CLEANED_CTE} SELECT market, churn, column_name, {sql.PROFILE_AGGREGATES} FROM {_SUBSCRIBER_NUMERIC_LONG} GROUP BY ALL
"""


def percentile_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per percentile band to show how churn varies with each continuous predictor."""
    class_filters = {f"n_{value}": col(CHURN) == value for value in CHURN_CLASSES}
    bands_df = profiling.percentile_bands(
        read_cleaned_subscribers(spark, data_dir),
        subscriber_roles().continuous,
        class_filters,
    )
    return bands_df.withColumn(
        "churn_rate", try_divide("n_yes", col("n_no") + col("n_yes"))
    )


PERCENTILE_BAND_RATES_SQL = f"""
    WITH {sql.CLEANED_CTE}, numbers AS {_SUBSCRIBER_NUMERIC_LONG},
    cuts AS (
        SELECT column_name, list_distinct([{", ".join(map(sql.percentile, profiling.PERCENTILES))}]) AS points
        FROM numbers GROUP BY ALL),
    banded AS (
        SELECT column_name, churn, if(isnan(x), NULL, x) AS value,
               CASE WHEN NOT isnan(x) THEN len(list_filter(points, lambda point: point < x))::INT END AS band
        FROM numbers JOIN cuts USING (column_name))
    SELECT column_name, band, min(value) AS low, max(value) AS high, count(*) AS n_rows,
           count(*) FILTER (WHERE churn = 'no') AS n_no, count(*) FILTER (WHERE churn = 'yes') AS n_yes,
           n_yes / nullif(n_no + n_yes, 0) AS churn_rate
    FROM banded GROUP BY column_name, band
"""


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's information value (IV) to compare their univariate power to predict churn."""
    return classes.information_value(
        materialize_parquet(read_cleaned_subscribers(spark, data_dir)),
        subscriber_roles(),
        CHURN_CLASSES,
    )


INFORMATION_VALUE_SQL = f"""
    WITH counts AS (
        SELECT column_name, n_no, n_yes FROM ({CATEGORICAL_PROFILE_SQL})
        UNION ALL SELECT column_name, n_no, n_yes FROM (
            WITH subscribers AS (FROM main.subscribers WHERE churn IN ('no', 'yes'))
            FROM ({PERCENTILE_BAND_RATES_SQL}))),
    shares AS (
        SELECT column_name, (n_no + 0.5) / sum(n_no + 0.5) OVER predictor AS p,
               (n_yes + 0.5) / sum(n_yes + 0.5) OVER predictor AS q
        FROM counts WHERE n_no + n_yes > 0 WINDOW predictor AS (PARTITION BY column_name))
    SELECT column_name, count(*) AS n_groups, sum((p - q) * ln(p / q)) AS information_value FROM shares GROUP BY ALL
"""


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's monthly numeric drift from the subscriber baseline to help decide when to retrain."""
    continuous_cols = subscriber_roles().continuous
    feed_df = read_feed_records(spark, data_dir, OBSERVED_AT, *continuous_cols)
    feed_with_month_df = feed_df.withColumn("month_start", month_start(OBSERVED_AT))
    return drift.numeric_drift(
        read_cleaned_subscribers(spark, data_dir),
        feed_with_month_df,
        continuous_cols,
        by=["month_start"],
    )


NUMERIC_DRIFT_SQL = f"""
    WITH {sql.CLEANED_CTE}, {sql.RECORDS_CTE},
    base AS (
        SELECT column_name, avg(if(isnan(x), NULL, x)) AS base_mean,
               {sql.percentile(5)} AS low, {sql.percentile(95)} AS high
        FROM {_SUBSCRIBER_NUMERIC_LONG} GROUP BY ALL),
    feed AS (
        SELECT date_trunc('month', observed_at)::DATE AS month_start, column_name, if(isnan(x), NULL, x) AS value
        FROM {sql.unpivot_numeric("records", sql.NUMERIC_COLUMNS, keep="observed_at,")})
    SELECT month_start, column_name, count(value) AS n_values, count(*) - count(value) AS n_missing, base_mean,
           avg(value) AS feed_mean, avg((value < low)::INT) AS share_below, avg((value > high)::INT) AS share_above
    FROM feed JOIN base USING (column_name) GROUP BY ALL
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's category distributions with the subscriber baseline, flagging new and absent values."""
    categorical_cols = subscriber_roles().categorical
    feed_df = read_feed_records(spark, data_dir, *categorical_cols)
    return drift.category_drift(
        read_cleaned_subscribers(spark, data_dir), feed_df, categorical_cols
    )


CATEGORY_DRIFT_SQL = f"""
    WITH {sql.CLEANED_CTE}, {sql.RECORDS_CTE},
    counts AS (
        SELECT column_name, value, count(*) FILTER (WHERE in_base) AS n_base, count(*) - n_base AS n_feed
        FROM ({sql.unpivot_categorical("cleaned", sql.CATEGORICAL_COLUMNS, keep="true AS in_base,")}
              UNION ALL {sql.unpivot_categorical("records", sql.CATEGORICAL_COLUMNS, keep="false,")})
        WHERE value IS NOT NULL GROUP BY column_name, value)
    SELECT *, n_base / nullif(sum(n_base) OVER (PARTITION BY column_name), 0) AS share_base,
           n_feed / nullif(sum(n_feed) OVER (PARTITION BY column_name), 0) AS share_feed,
           CASE WHEN n_base = 0 THEN 'new' WHEN n_feed = 0 THEN 'gone' ELSE 'known' END AS status
    FROM counts
"""
