"""Helpers for unpivoting columns into rows, so one aggregation can handle any number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from twofold.functions.columns import (
    array_sql,
    column,
    columns,
    number_sql,
    quoted,
    struct_array_sql,
    text_sql,
)


def unpivot(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    value_type: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot to long format, returning the ``keep`` columns, ``column_name`` and ``value``.

    ``value_exprs`` maps each name to a SQL expression. Each entry produces one row per input row.
    """
    id_cols = [column(col) if isinstance(col, str) else col for col in keep]
    if not value_exprs:
        return unpivot(df, {"nothing": "NULL"}, value_type, id_cols).filter("false")
    value_cols = [
        F.expr(f"CAST({expr} AS {value_type}) AS {quoted(name)}")
        for name, expr in value_exprs.items()
    ]
    return df.unpivot(id_cols, value_cols, "column_name", "value")


def unpivot_categorical(
    df: DataFrame, col_names: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply :func:`unpivot` to categorical columns, casting their values to string."""
    return unpivot(df, {name: quoted(name) for name in col_names}, "string", keep)


def aggregate_columns(
    df: DataFrame,
    aggs_by_column: Mapping[str, Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each column's named SQL aggregates, returning one row per group and ``column_name``.

    All columns are aggregated in wide format and only the result is unpivoted, which is several
    times cheaper than unpivoting first.
    """
    records_sql = struct_array_sql(
        {"column_name": text_sql(name), **aggs} for name, aggs in aggs_by_column.items()
    )
    wide_df = df.groupBy(*columns(by)).agg(F.expr(f"{records_sql} AS _records"))
    return wide_df.select(*columns(by), inline("_records"))


def aggregate_numeric_columns(
    df: DataFrame,
    col_names: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`aggregate_columns` with the same aggregates for each numeric column, cast to double."""
    if not col_names:
        return aggregate_columns(
            df, {"nothing": build_aggs("double(NULL)")}, by
        ).filter("false")
    return aggregate_columns(
        df, {name: build_aggs(number_sql(name)) for name in col_names}, by
    )


def add_placeholder_rows(long_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Add an all-null row per ``column_name``, so that a report on empty input still lists its columns."""
    placeholder_df = long_df.sparkSession.sql(
        f"SELECT explode({array_sql(map(text_sql, col_names), 'string')}) AS column_name"
    )
    return (
        long_df.unionByName(placeholder_df, allowMissingColumns=True)
        if col_names
        else long_df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as they do in ``groupBy``."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())
