"""Jobs that score subscribers with churn models and rank them by risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit

from twofold.models.release import ReleasedModel, score_with_saved_model
from twofold.operators.cleaning import drop_incomplete_rows
from twofold.operators.ordering import latest_per_key, top_per_group
from twofold.operators.scorecards import Scorecards
from twofold.plans import sql
from twofold.plans.tables import (
    CHURN,
    LINE_ID,
    RECORD_ID,
    read_cleaned_subscribers,
    read_feed_records,
    read_table,
    subscriber_roles,
    table_path,
    read_usable_subscribers,
)
from twofold.runtime import new_work_folder, materialize_parquet
from twofold.settings import ModelSettings
from twofold.sources.filesystem import read_parquet
from twofold.workflows.comparison import compare_classifiers

LINES_PER_CALL_LIST = 100


def saved_model_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a model on all usable subscribers, then load it to score the full feed."""
    work_dir = work_dir or new_work_folder(spark, "release")
    roles = subscriber_roles()
    ReleasedModel.fit(
        materialize_parquet(read_usable_subscribers(spark, data_dir)), roles
    ).save(spark, f"{work_dir}/release")
    feed_df = read_feed_records(spark, data_dir, LINE_ID, *roles.predictors)
    return score_with_saved_model(
        feed_df, f"{work_dir}/release", f"{work_dir}/scores", keep=[RECORD_ID]
    )


def champion_release(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    work_dir: str | None = None,
) -> DataFrame:
    """Compare the four classifiers on the subscribers, save the champion, then load it to score the full feed."""
    work_dir = work_dir or new_work_folder(spark, "release")
    source_path = table_path(data_dir, "subscribers")
    release_path = f"{work_dir}/release"
    compare_classifiers(
        spark, source_path, "parquet", LINE_ID, CHURN, settings=settings
    ).save_champion(release_path)

    feed_df = read_feed_records(
        spark, data_dir, LINE_ID, *subscriber_roles().predictors
    )
    scored_df = score_with_saved_model(
        feed_df, release_path, f"{work_dir}/scores", keep=[RECORD_ID]
    )
    comparison_rows = (
        read_parquet(spark, [f"{release_path}/comparison"])
        .orderBy("position")
        .collect()
    )
    return scored_df.withColumnsRenamed(
        {"probability": "score", "margin": "score"}
    ).select(
        RECORD_ID,
        LINE_ID,
        lit(next(row.model_name for row in comparison_rows if row.is_champion)).alias(
            "model_name"
        ),
        lit([row.auc for row in comparison_rows])
        .cast("array<double>")
        .alias("test_aucs"),
        "status",
        "score",
        f"predicted_{CHURN}",
    )


def scorecard_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the analysts' scorecards to every cleaned subscriber."""
    scorecards = Scorecards.from_table(
        read_table(spark, data_dir, "scorecards"), subscriber_roles()
    )
    return scorecards.score(
        read_cleaned_subscribers(spark, data_dir), keep=[LINE_ID, CHURN]
    )


SCORECARD_SCORING_SQL = f"WITH {sql.CLEANED_CTE} {sql.scorecard_scores('cleaned', keep='phone_number, churn')}"


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing predictors for each feed record flagged by a scorecard."""
    roles = subscriber_roles()
    scorecards = Scorecards.from_table(read_table(spark, data_dir, "scorecards"), roles)
    feed_df = read_feed_records(spark, data_dir, LINE_ID, *roles.predictors)
    reasons_df = scorecards.reasons(
        feed_df, read_usable_subscribers(spark, data_dir), keep=[RECORD_ID, LINE_ID]
    )
    return reasons_df.select(
        RECORD_ID,
        "model_name",
        "position",
        LINE_ID,
        "probability",
        "column_name",
        "effect",
    )


def _contributions_sql(table: str, id_col: str) -> str:
    unpivot_sql = f"""
        {sql.union_template(f"SELECT {id_col}, '@' AS column_name, @::DOUBLE AS x, NULL AS value FROM {table}", sql.NUMERIC_COLUMNS)}
        UNION ALL {sql.union_template(f"SELECT {id_col}, '@', NULL, @ FROM {table}", sql.CATEGORICAL_COLUMNS)}
    """
    return f"""
        SELECT {id_col}, model_name, column_name, sum(weight * coalesce(x, (value = category)::INT, 0)) AS part
        FROM ({unpivot_sql}) JOIN scorecards USING (column_name) GROUP BY ALL
    """


REASON_CODES_SQL = f"""
    WITH {sql.RECORDS_CTE}, {sql.USABLE_CTE},
    base AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM usable),
    baselines AS (SELECT model_name, column_name, avg(part) AS mean FROM ({_contributions_sql("base", "row_no")}) GROUP BY ALL),
    effects AS (
        SELECT record_id, model_name, column_name, part - coalesce(mean, 0) AS effect
        FROM ({_contributions_sql("records", "record_id")}) LEFT JOIN baselines USING (model_name, column_name))
    SELECT record_id, model_name,
           (row_number() OVER (PARTITION BY record_id, model_name ORDER BY effect DESC, column_name))::INT AS position,
           phone_number, probability, column_name, effect
    FROM effects JOIN ({sql.scorecard_scores("records", keep="record_id, phone_number")}) USING (record_id, model_name)
    WHERE prediction = 1 AND effect > 1e-9 QUALIFY position <= 3
"""


def top_risk_by_market(
    spark: SparkSession, data_dir: str, limit: int = LINES_PER_CALL_LIST
) -> DataFrame:
    """Return the top ``limit`` phone numbers by latest score for each model and market."""
    score_log_df = drop_incomplete_rows(
        read_table(spark, data_dir, "scored_cases"), [LINE_ID, "score"]
    )
    scores_df = score_log_df.select(
        "model_name", LINE_ID, "market", "scored_at", "score_id", "score"
    )
    latest_df = latest_per_key(
        scores_df, ["model_name", LINE_ID], newest_by=["scored_at", "score_id"]
    )
    top_risk_df = top_per_group(
        latest_df, ["model_name", "market"], [desc("score"), asc(LINE_ID)], limit
    )
    return top_risk_df.select(
        "model_name", "market", "position", LINE_ID, "score_id", "score"
    )


TOP_RISK_BY_MARKET_SQL = f"""
    WITH latest AS (
        SELECT * FROM scored_cases WHERE phone_number IS NOT NULL AND NOT isnan(score)
        QUALIFY row_number() OVER (PARTITION BY model_name, phone_number ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT model_name, market,
           (row_number() OVER (PARTITION BY model_name, market ORDER BY score DESC, phone_number))::INT AS position,
           phone_number, score_id, score
    FROM latest QUALIFY position <= {LINES_PER_CALL_LIST}
"""
