"""Data quality jobs for the modelling tables: schemas, duplicates, ID conflicts, missing values and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twofold.operators import cleaning, readiness
from twofold.operators.merging import MergedTable
from twofold.operators.roles import assign_roles, schema_report
from twofold.plans import sql
from twofold.plans.tables import (
    ACCEPTED,
    CHURN,
    LINE_ID,
    OBSERVED_AT,
    OFFER_ID,
    RECORD_ID,
    RECORD_ORDER,
    SUBSCRIBER_COLUMNS,
    read_cleaned_subscribers,
    read_table,
    subscriber_roles,
)
from twofold.runtime import new_work_folder, union_all

ID_AND_TARGET = {
    "subscribers": (LINE_ID, CHURN),
    "usage_history": (LINE_ID, CHURN),
    "retention_offers": (OFFER_ID, ACCEPTED),
}
AUDITED_TABLES = ("subscribers", "subscriber_feed", "retention_offers", "usage_history")


def schema_and_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each modelling table with their data types and model roles."""

    def build_report(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        roles = assign_roles(df.schema, *ID_AND_TARGET[table_name])
        return schema_report(df, roles).select(lit(table_name).alias("table_name"), "*")

    return union_all(map(build_report, ID_AND_TARGET))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and empty rows from the subscribers."""
    return read_cleaned_subscribers(spark, data_dir)


CLEAN_TABLE_SQL = f"WITH {sql.CLEANED_CTE} SELECT * FROM cleaned"


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source table's total and distinct rows before and after cleaning."""
    return union_all(
        cleaning.duplicate_audit(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in AUDITED_TABLES
    )


DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_before, count(*) AS distinct_before,
               count(*) FILTER (WHERE {sql.any_present(columns)}) AS total_after, total_after AS distinct_after
        FROM (SELECT DISTINCT * FROM {table})"""
    for table, columns in {
        "subscribers": SUBSCRIBER_COLUMNS,
        "subscriber_feed": [RECORD_ID],
        "retention_offers": [OFFER_ID],
        "usage_history": [LINE_ID, *sql.USAGE_NUMERIC_COLUMNS, CHURN],
    }.items()
)


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers with multiple rows after cleaning, which could leak across a train/test split."""
    return cleaning.find_id_conflicts(
        read_table(spark, data_dir, "subscribers"), LINE_ID, CHURN
    )


ID_CONFLICTS_SQL = f"""
    WITH {sql.CLEANED_CTE}
    SELECT phone_number, count(*) AS n_rows, count(DISTINCT churn) AS n_classes,
           concat_ws(',', {sql.expand_template("CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", sql.REQUIRED_COLUMNS)})
           AS differing_columns
    FROM cleaned WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING count(*) > 1
"""


def encoding_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column of the retention offers for issues that would prevent encoding."""
    offers_df = cleaning.drop_duplicates(
        read_table(spark, data_dir, "retention_offers")
    )
    return readiness.encoding_readiness(offers_df, OFFER_ID, ACCEPTED)


_OFFER_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER (WHERE {sql.missing(column)}) AS n_missing,
               count(DISTINCT {column}) FILTER (WHERE NOT {sql.missing(column)}) AS k,
               {column in sql.OFFER_STRING_COLUMNS} AS is_text, {column in sql.OFFER_OTHER_COLUMNS} AS is_unsupported FROM offers"""
    for column in (
        *sql.OFFER_STRING_COLUMNS,
        *sql.OFFER_NUMERIC_COLUMNS,
        *sql.OFFER_OTHER_COLUMNS,
        ACCEPTED,
    )
)

ENCODING_READINESS_SQL = f"""
    WITH {sql.OFFERS_CTE}
    SELECT column_name, n_missing, CASE WHEN is_text OR column_name = 'accepted' THEN k END AS n_values,
           CASE WHEN is_unsupported THEN 'unsupported_type' WHEN k = 0 THEN 'all_missing'
                WHEN column_name = 'accepted' AND k <> 2 THEN 'not_binary'
                WHEN is_text AND k = 1 THEN 'one_value' WHEN is_text AND k > 100 THEN 'too_many_values'
                WHEN n_missing > 0 THEN 'has_missing' ELSE 'ok' END AS verdict
    FROM ({_OFFER_MISSING_COUNTS})
"""


def unusable_row_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the subscribers that can be encoded, quarantine the rest, and return the quarantined rows."""
    work_dir = work_dir or new_work_folder(spark, "screening")
    cleaned_df = read_cleaned_subscribers(spark, data_dir)
    result = cleaning.quarantine_unusable(
        cleaned_df, subscriber_roles(), f"{work_dir}/usable", f"{work_dir}/quarantine"
    )
    return result.quarantined


_MISSING_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {sql.missing(column)} THEN '{column}' END"
    for column in sql.REQUIRED_COLUMNS
)

UNUSABLE_ROW_QUARANTINE_SQL = f"""
    WITH {sql.CLEANED_CTE}
    SELECT *, concat_ws(',', {_MISSING_COLUMN_NAMES}) AS missing_columns,
           CASE WHEN churn IS NULL THEN 'missing_target' ELSE 'missing_predictor' END AS reason
    FROM cleaned WHERE missing_columns <> ''
"""


def subscriber_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the cleaned subscribers and upsert the latest feed record for each phone number.

    Rerunning with the same ``work_dir`` merges into the existing table and is idempotent for an unchanged feed.
    """
    target_table = MergedTable(
        spark, work_dir or new_work_folder(spark, "subscribers"), LINE_ID, RECORD_ORDER
    )
    target_table.create(read_cleaned_subscribers(spark, data_dir))
    target_table.merge(read_table(spark, data_dir, "subscriber_feed"))
    return target_table.read().drop(OBSERVED_AT)


SUBSCRIBER_UPSERT_SQL = f"""
    WITH {sql.CLEANED_CTE}, latest AS ({sql.LATEST_RECORDS})
    SELECT *, NULL::BIGINT AS record_id, 'kept' AS origin FROM cleaned ANTI JOIN latest USING (phone_number)
    UNION ALL
    SELECT {", ".join(SUBSCRIBER_COLUMNS)}, record_id,
           CASE WHEN phone_number IN (SELECT phone_number FROM cleaned) THEN 'updated' ELSE 'inserted' END
    FROM latest
"""
