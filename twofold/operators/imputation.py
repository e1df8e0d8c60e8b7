"""Imputation of missing predictor values using statistics fitted on a training table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.types import BooleanType, IntegralType

from twofold.functions.columns import (
    is_missing_sql,
    concat_matching_names,
    number_sql,
    quoted,
    text_sql,
)
from twofold.operators.ordering import SortedGroups
from twofold.operators.reshaping import unpivot, unpivot_categorical
from twofold.operators.roles import ColumnRoles
from twofold.sources import filesystem


@dataclass(frozen=True)
class FillValues:
    """The replacement for null or NaN in each predictor, as a string. ``None`` leaves missing values as null."""

    values: Mapping[str, str | None]

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> FillValues:
        """Compute the exact lower median of each continuous predictor and the mode of each categorical one.

        Ties for the mode are broken by code point order.
        """
        column_stats_df = _medians(df, roles.continuous).unionByName(
            _modes(df, roles.categorical)
        )
        fill_values = dict(column_stats_df.collect())
        return cls(
            {
                name: fill_values.get(name)
                for name in df.columns
                if name in roles.predictors
            }
        )

    @classmethod
    def zeros(cls, column_names: Sequence[str]) -> FillValues:
        """Use 0 as the fill value for the given numeric columns, e.g. where a missing value means no usage."""
        return cls(dict.fromkeys(column_names, "0"))

    def apply(self, df: DataFrame, record_in: str | None = None) -> DataFrame:
        """Impute missing values, preserving column types.

        If ``record_in`` is set, add a column of that name listing each row's imputed columns, comma-separated.
        """
        missing_conditions = {name: is_missing_sql(df, name) for name in self.values}

        def build_fill_sql(name: str) -> str:
            if name not in missing_conditions:
                return quoted(name)
            value = self.values[name]
            data_type = df.schema[name].dataType.simpleString()
            literal = "NULL" if value is None else text_sql(value)
            return f"if({missing_conditions[name]}, CAST({literal} AS {data_type}), {quoted(name)}) AS {quoted(name)}"

        audit_cols = (
            []
            if record_in is None
            else [concat_matching_names(missing_conditions).alias(record_in)]
        )
        return df.select(
            *(expr(build_fill_sql(name)) for name in df.columns), *audit_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fill values to a new JSON file."""
        filesystem.write_text(spark, path, json.dumps(dict(self.values)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillValues:
        """Read fill values written by :meth:`save`."""
        return cls(json.loads(filesystem.read_text(spark, path)))


def _medians(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute exact lower medians. Integers are also kept as bigint, since doubles lose precision above 2 ** 53."""

    def build_value_sql(name: str) -> str:
        is_integral = isinstance(df.schema[name].dataType, (IntegralType, BooleanType))
        return f"struct({number_sql(name)}, bigint({quoted(name) if is_integral else 'NULL'}))"

    long_df = unpivot(
        df,
        {name: build_value_sql(name) for name in column_names},
        "struct<rough double, whole bigint>",
    )
    non_missing_df = long_df.select("column_name", "value.*").filter(
        "rough IS NOT NULL AND NOT isnan(rough)"
    )
    counts_df = non_missing_df.groupBy("column_name", "rough", "whole").agg(
        count("*").alias("n")
    )
    medians_df = SortedGroups(
        counts_df, ["column_name"], [col("rough"), col("whole")]
    ).with_running_totals(
        ["n"],
        only=lambda prev_total, running_total: f"2 * {prev_total} < n_total AND n_total <= 2 * {running_total}",
    )
    return medians_df.selectExpr(
        "column_name", "coalesce(string(whole), string(rough)) AS value"
    )


def _modes(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    counts_df = (
        unpivot_categorical(df, column_names)
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    return counts_df.groupBy("column_name").agg(
        F.min(struct(-col("count"), "value"))["value"].alias("value")
    )
