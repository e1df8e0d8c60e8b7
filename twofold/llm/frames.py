"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from twofold.functions.columns import column
from twofold.runtime import temporary_tables

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def word_count(name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(clean_text(name), lit(WORD)).cast("bigint")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate ids.

    Keys sort by id (nulls last), then by text hash. Rows that match on both are treated as
    duplicates of the same document.
    """
    doc_id = column(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(column(text_column)).alias("version"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row, then add or replace the columns that ``derive`` builds from it."""
    temp_column = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(derive(col(temp_column))))
        .drop(temp_column)
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each step's shuffle files as soon as the step is materialized.

    Otherwise Spark keeps them until the next garbage collection, so an operator's peak disk usage
    would be the sum over all its steps rather than that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Combine :func:`temporary_tables` and :func:`freeing_shuffles` in a single context manager."""
    with freeing_shuffles(spark), temporary_tables(spark) as keep:
        yield keep
