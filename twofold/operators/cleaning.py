"""Deduplication, empty-row removal, audit counts and quarantining of unusable rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, lit, when

from twofold.functions.columns import (
    all_missing,
    any_missing,
    column,
    columns,
    is_missing_sql,
    concat_matching_names,
    quoted,
)
from twofold.operators.roles import ColumnRoles
from twofold.operators.skew import salted_join
from twofold.runtime import materialize_checkpoint, materialize_parquet
from twofold.sources.files import publish

_DUPLICATE_COUNT = "_copies"


@dataclass(frozen=True)
class CleanedTable:
    """A cleaned table and its single-row audit summary."""

    rows: DataFrame
    audit: DataFrame


@dataclass(frozen=True)
class QuarantineResult:
    """The usable and quarantined tables written by :func:`quarantine_unusable`."""

    usable: DataFrame
    quarantined: DataFrame


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Map-side deduplication keeps this cheap for heavily duplicated data."""
    return df.distinct()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every value is null or NaN."""
    return df.filter(~all_missing(df, df.columns))


def clean(df: DataFrame) -> DataFrame:
    """Drop empty rows and deduplicate the rest."""
    return drop_duplicates(drop_empty_rows(df))


def drop_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``required_columns``."""
    return df.filter(~any_missing(df, required_columns))


def filter_usable_rows(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the deduplicated rows that are usable for training. The id may be missing."""
    return drop_duplicates(drop_incomplete_rows(df, roles.required))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Return the ``total_before, distinct_before, total_after, distinct_after`` row counts for :func:`clean`."""
    return _build_audit(_count_duplicates(df), all_missing(df, df.columns))


def clean_with_audit(df: DataFrame) -> CleanedTable:
    """Clean and audit a table with one shuffle. The result is materialized for reuse."""
    counts_df = materialize_parquet(_count_duplicates(df))
    return CleanedTable(
        drop_empty_rows(counts_df.drop(_DUPLICATE_COUNT)),
        _build_audit(counts_df, all_missing(df, df.columns)),
    )


def find_id_conflicts(df: DataFrame, id_column: str, target: str) -> DataFrame:
    """Return ``n_rows, n_classes, differing_columns`` for each id with multiple rows after cleaning.

    Duplicate ids are found from the id column alone, and only their rows are cleaned and compared.
    A column differs if its min and max differ, or if it has both null and non-null values.
    """

    def has_conflict_sql(col_sql: str) -> str:
        return (
            f"min({col_sql}) != max({col_sql}) OR count({col_sql}) NOT IN (0, count(*))"
        )

    keyed_df = df.filter(column(id_column).isNotNull())
    duplicate_ids_df = (
        keyed_df.groupBy(column(id_column))
        .agg(count("*").alias(_DUPLICATE_COUNT))
        .filter(f"{_DUPLICATE_COUNT} > 1")
    )
    candidates_df = salted_join(
        keyed_df, materialize_checkpoint(duplicate_ids_df), id_column, _DUPLICATE_COUNT
    ).drop(_DUPLICATE_COUNT)
    differing_columns = concat_matching_names(
        {
            name: has_conflict_sql(quoted(name))
            for name in df.columns
            if name != id_column
        }
    )
    return (
        clean(candidates_df)
        .groupBy(column(id_column))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(column(target)).alias("n_classes"),
            differing_columns.alias("differing_columns"),
        )
        .filter("n_rows > 1")
    )


def find_unusable_rows(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows that encoding would reject, with their ``missing_columns`` and a ``reason``."""
    missing_columns = concat_matching_names(
        {
            name: is_missing_sql(df, name)
            for name in df.columns
            if name in roles.required
        }
    )
    reason = when(any_missing(df, [roles.target]), "missing_target").otherwise(
        "missing_predictor"
    )
    return df.filter(any_missing(df, roles.required)).withColumns(
        {"missing_columns": missing_columns, "reason": reason}
    )


def quarantine_unusable(
    df: DataFrame, roles: ColumnRoles, table: str, quarantine: str
) -> QuarantineResult:
    """Write the rows that can be encoded to ``table``, and all others to ``quarantine``.

    Nothing is cached: each filter is pushed down below any upstream cleaning, so every row is shuffled only once.
    """
    usable_df = publish(drop_incomplete_rows(df, roles.required), table)
    return QuarantineResult(
        usable_df, publish(find_unusable_rows(df, roles), quarantine)
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*columns(df.columns)).agg(count("*").alias(_DUPLICATE_COUNT))


def _build_audit(counts_df: DataFrame, is_empty: Column) -> DataFrame:
    return counts_df.agg(
        coalesce(F.sum(_DUPLICATE_COUNT), lit(0)).alias("total_before"),
        count("*").alias("distinct_before"),
        count_if(~is_empty).alias("total_after"),
        count_if(~is_empty).alias("distinct_after"),
    )
