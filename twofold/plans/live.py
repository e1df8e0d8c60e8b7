"""Streaming jobs for the subscriber feed, billing exports and prediction log.

Each job processes all available data and returns its output table. When rerun with the same
``work_dir``, such as on a schedule or after an interruption, it resumes and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twofold.operators.scorecards import Scorecards
from twofold.plans import sql
from twofold.plans.tables import (
    CHURN,
    CHURN_CLASSES,
    CHURN_POSITIVE_CLASS,
    LINE_ID,
    OBSERVED_AT,
    RECORD_ID,
    RECORD_ORDER,
    SENT_AT,
    SUBSCRIBER_COLUMNS,
    read_table,
    subscriber_roles,
    subscriber_schema,
    table_path,
)
from twofold.runtime import new_work_folder
from twofold.sources.csv_lines import RESTORED_FOLDER_OPTIONS, land_new_files
from twofold.streaming import monitors, records
from twofold.streaming.refresh import RefreshedModel
from twofold.streaming.sources import read_parquet_stream


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "subscriber_feed"))


def _folder(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or new_work_folder(spark, "stream")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the billing exports to a landing directory and append each file to a typed table exactly once.

    Each run lands only the files added to the archive since the previous run.
    """
    stream_dir = _folder(spark, work_dir)
    lines = read_table(spark, data_dir, "extract_lines")
    landing_dir = land_new_files(lines, f"{stream_dir}/landing")
    return records.build_csv_ingest_table(
        spark, landing_dir, subscriber_schema(), stream_dir, **RESTORED_FOLDER_OPTIONS
    ).catch_up()


STREAM_CSV_INGEST_SQL = f"WITH {sql.EXTRACTED_CTE} SELECT * FROM extracted WHERE {sql.any_present(SUBSCRIBER_COLUMNS)}"


def stream_deduplicate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed by record ID, regardless of how often or how late duplicates arrive."""
    return records.build_deduplicated_table(
        _read_feed_stream(spark, data_dir), RECORD_ID, _folder(spark, work_dir)
    ).catch_up()


STREAM_DEDUPLICATE_SQL = "SELECT DISTINCT * FROM subscriber_feed"


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a snapshot of the latest record for each phone number, ready for scoring."""
    return records.build_latest_snapshot_table(
        _read_feed_stream(spark, data_dir),
        LINE_ID,
        RECORD_ORDER,
        _folder(spark, work_dir),
    ).catch_up()


STREAM_LATEST_SNAPSHOT_SQL = sql.LATEST_RECORDS


def stream_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each incoming record with every scorecard and append its scores exactly once."""
    scorecards = Scorecards.from_table(
        read_table(spark, data_dir, "scorecards"), subscriber_roles()
    )
    scored_table = records.build_scored_table(
        _read_feed_stream(spark, data_dir),
        RECORD_ID,
        scorecards,
        _folder(spark, work_dir),
    )
    return scored_table.catch_up().select(
        RECORD_ID, "model_name", LINE_ID, "probability", "prediction"
    )


STREAM_SCORING_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT record_id, model_name, phone_number, probability, prediction
    FROM ({sql.scorecard_scores("records", keep="record_id, phone_number")})
"""


def stream_numeric_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running counts, ranges and means of the continuous predictors per churn class."""
    feed = _read_feed_stream(spark, data_dir)
    stream_dir = _folder(spark, work_dir)
    return monitors.build_numeric_monitor(
        feed, RECORD_ID, subscriber_roles(), stream_dir
    ).catch_up()


STREAM_NUMERIC_PROFILE_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT churn, column_name, count(x) AS total_obs, count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS missing_no_obs,
           min(x) AS min, avg(x) AS average, max(x) AS max
    FROM {sql.unpivot_numeric("records", sql.NUMERIC_COLUMNS, keep="churn,")} GROUP BY ALL
"""


def stream_category_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a crosstab of the categorical predictors, flagging values absent from the subscribers table."""
    feed = _read_feed_stream(spark, data_dir)
    baseline_df = read_table(spark, data_dir, "subscribers")
    stream_dir = _folder(spark, work_dir)
    return monitors.build_category_monitor(
        feed,
        RECORD_ID,
        subscriber_roles(),
        CHURN_CLASSES,
        SENT_AT,
        baseline_df,
        stream_dir,
    ).catch_up()


STREAM_CATEGORY_MONITOR_SQL = f"""
    WITH {sql.RECORDS_CTE}, known AS (SELECT DISTINCT *, true AS is_known FROM {sql.unpivot_categorical("subscribers", sql.CATEGORICAL_COLUMNS)})
    SELECT column_name, value, {sql.CHURN_COUNTS}, min(sent_at) AS first_sent_at,
           value IS NOT NULL AND is_known IS NULL AS is_unseen
    FROM {sql.unpivot_categorical("records", sql.CATEGORICAL_COLUMNS, keep="churn, sent_at,")} LEFT JOIN known USING (column_name, value)
    GROUP BY ALL
"""


def stream_daily_target_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain churn counts and rates per observation day, updating past days as late records arrive."""
    feed = _read_feed_stream(spark, data_dir)
    stream_dir = _folder(spark, work_dir)
    return monitors.build_daily_target_rate_monitor(
        feed, RECORD_ID, subscriber_roles(), OBSERVED_AT, SENT_AT, stream_dir
    ).catch_up()


STREAM_DAILY_TARGET_RATE_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT observed_at::DATE AS observed_day, churn, count(*) AS count,
           count(*) FILTER (WHERE sent_at > observed_at + INTERVAL 24 HOUR) AS n_late,
           count(*) / nullif(sum(count(phone_number)) OVER (PARTITION BY observed_day), 0) AS count_pct
    FROM records GROUP BY observed_day, churn
"""


def stream_model_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each model's confusion matrix and metrics over sliding seven-day windows of the prediction log."""
    prediction_log = read_parquet_stream(spark, table_path(data_dir, "scored_cases"))
    return monitors.build_model_monitor(
        prediction_log, ["model_name"], "scored_at", _folder(spark, work_dir)
    ).catch_up()


STREAM_MODEL_MONITOR_SQL = f"""
    WITH {sql.VALID_PREDICTIONS_CTE}
    SELECT *, {sql.METRICS}
    FROM (SELECT model_name, scored_at::DATE - days_before::INT AS window_start, {sql.CONFUSION_COUNTS}
          FROM (SELECT *, unnest(range(7)) AS days_before FROM decided) GROUP BY ALL)
"""


def stream_model_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the saved churn regression model as labelled records arrive and return the latest version."""
    feed = _read_feed_stream(spark, data_dir)
    stream_dir = _folder(spark, work_dir)
    refresher = RefreshedModel(
        feed,
        RECORD_ID,
        col(CHURN) == CHURN_POSITIVE_CLASS,
        subscriber_roles().continuous,
        stream_dir,
    )
    return (
        refresher.catch_up()
        .withColumnRenamed("n_positive", f"n_{CHURN_POSITIVE_CLASS}")
        .drop("saved_as")
    )
