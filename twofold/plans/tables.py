"""Paths, schemas, column roles and readers for the telecom tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twofold.operators.cleaning import clean, filter_usable_rows
from twofold.operators.roles import IGNORED, ColumnRoles, assign_roles
from twofold.runtime import new_work_folder
from twofold.sources.csv_lines import RESTORED_FOLDER_OPTIONS, restore_files
from twofold.sources.files import load

LINE_ID, CHURN = "phone_number", "churn"
CHURN_CLASSES = ("no", "yes")
CHURN_POSITIVE_CLASS = "yes"

OFFER_ID, ACCEPTED = "offer_id", "accepted"

# Metadata columns the feed adds to a subscriber row, and the sort key for each phone number's records.
RECORD_ID = "record_id"
OBSERVED_AT = "observed_at"
SENT_AT = "sent_at"
RECORD_ORDER = (OBSERVED_AT, RECORD_ID)

# Read options for the directory returned by restore_extracts.
EXTRACT_OPTIONS = {**RESTORED_FOLDER_OPTIONS, "infer_only_numbers": True}

SUBSCRIBER_COLUMNS = {
    "phone_number": "string",
    "market": "string",
    "tenure_months": "int",
    "area_code": "int",
    "tariff": "string",
    "contract_term": "string",
    "roaming_plan": "string",
    "day_minutes": "double",
    "night_minutes": "double",
    "intl_minutes": "double",
    "data_bytes": "bigint",
    "monthly_charge": "double",
    "payment_method": "string",
    "service_calls": "int",
    "churn": "string",
}


def subscriber_schema() -> StructType:
    """Return the declared subscriber schema, shared by all sources."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in SUBSCRIBER_COLUMNS.items())
    )


def subscriber_roles() -> ColumnRoles:
    """Return the subscriber column roles. Feed metadata columns have no role."""
    return assign_roles(subscriber_schema(), LINE_ID, CHURN)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table from Parquet."""
    return load(spark, table_path(data_dir, table_name), "parquet")


def read_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscribers, dropping duplicate and empty rows."""
    return clean(read_table(spark, data_dir, "subscribers"))


def read_usable_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct subscriber rows with no missing predictor or target values."""
    return filter_usable_rows(
        read_table(spark, data_dir, "subscribers"), subscriber_roles()
    )


def read_feed_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated feed records, selecting the record ID and the given columns.

    Rows with the same ID are exact duplicates, so the other columns can be pruned before deduplication.
    """
    return (
        read_table(spark, data_dir, "subscriber_feed")
        .select(RECORD_ID, *columns)
        .distinct()
    )


def read_offers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated retention offers, selecting the offer ID and the given columns; see :func:`read_feed_records`."""
    return (
        read_table(spark, data_dir, "retention_offers")
        .select(OFFER_ID, *columns)
        .distinct()
    )


def offer_role_overrides(
    offers_df: DataFrame, predictor_roles: Mapping[str, str]
) -> dict[str, str]:
    """Build role overrides that apply ``predictor_roles`` and ignore all other columns except the ID and target."""
    return {
        name: predictor_roles.get(name, IGNORED)
        for name in offers_df.columns
        if name not in (OFFER_ID, ACCEPTED)
    }


def restore_extracts(spark: SparkSession, data_dir: str) -> str:
    """Restore the billing system's archived exports as CSV files and return the output directory."""
    output_dir = new_work_folder(spark, "extracts")
    restore_files(read_table(spark, data_dir, "extract_lines"), output_dir)
    return output_dir
