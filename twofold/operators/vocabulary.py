"""Indexing and one-hot encoding of categorical columns.

Values are compared as strings and indexed from 0 by descending frequency, with ties broken by
ascending code point. Vocabulary size is unbounded: only the most frequent values are collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from twofold.functions.columns import array_sql, column, quoted, text_sql
from twofold.operators.ordering import SortedGroups, top_per_group
from twofold.operators.reshaping import unpivot_categorical
from twofold.operators.skew import salted_join
from twofold.operators.splitting import row_hash
from twofold.runtime import fits_broadcast, create_small_df, materialize_parquet

# Maximum number of values per column to inline in the query plan for lookup without a join.
MAX_COMMON_VALUES = 128

ENTRY_SCHEMA = "value string, n_rows bigint, category_index double"


@dataclass(frozen=True)
class Vocabulary:
    """The value-to-index mapping for one categorical column.

    Attributes:
        size: the number of distinct values.
        common: the most frequent values in index order, with their row counts.
        rare: a DataFrame of the remaining entries, if any.
    """

    size: int
    common: Mapping[str, int]
    rare: DataFrame | None = None

    @property
    def n_slots(self) -> int:
        """The one-hot vector length. The least frequent value has no slot and encodes as all zeros."""
        return max(self.size - 1, 0)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return all entries as ``value, n_rows, category_index``."""
        rows = [
            (value, n_rows, float(index))
            for index, (value, n_rows) in enumerate(self.common.items())
        ]
        common_df = create_small_df(spark, rows, ENTRY_SCHEMA)
        return common_df if self.rare is None else common_df.unionByName(self.rare)

    def with_index(
        self, df: DataFrame, input_column: str, output_column: str
    ) -> DataFrame:
        """Add the category index of ``input_column``. Null and unseen values get a null index.

        Common values are resolved inline and pass through the rare-value join with a null join key.
        If the rare values are too large to broadcast, each key is salted according to its frequency.
        """
        indexes_sql = array_sql(map(str, range(len(self.common))), "double")
        position_sql = f"array_position({array_sql(map(text_sql, self.common), 'string')}, string({quoted(input_column)}))"
        indexed_df = df.withColumn(
            output_column, expr(f"get({indexes_sql}, int({position_sql}) - 1)")
        )
        if self.rare is None:
            return indexed_df

        keyed_df = indexed_df.withColumn(
            "_rare_key",
            when(col(output_column).isNull(), column(input_column).cast("string")),
        )
        rare_df = self.rare.select("value", "n_rows", "category_index").toDF(
            "_rare_key", "_rare_rows", "_rare_index"
        )
        if self._is_rare_small:
            joined_df = keyed_df.join(broadcast(rare_df), "_rare_key", "left")
        else:
            salt_hash = xxhash64(row_hash(df, seed=0), spark_partition_id())
            joined_df = salted_join(
                keyed_df, rare_df, "_rare_key", "_rare_rows", "left", scatter=salt_hash
            )
        return joined_df.withColumn(
            output_column, coalesce(output_column, "_rare_index")
        ).drop(*rare_df.columns)

    @cached_property
    def _is_rare_small(self) -> bool:
        return fits_broadcast(self.rare)


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, n_rows, category_index`` for each distinct non-null value in ``columns``."""
    ranked_df = SortedGroups(
        _value_counts(df, columns), ["column_name"], _frequency_order()
    ).with_positions()
    index = (col("position") - 1).cast("double").alias("category_index")
    return ranked_df.select("column_name", "value", "n_rows", index)


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], max_common: int = MAX_COMMON_VALUES
) -> dict[str, Vocabulary]:
    """Fit all vocabularies in one pass, plus a second if any column has over ``max_common`` distinct values."""
    top_entries: dict[str, list[tuple[str, int]]] = {name: [] for name in columns}
    top_df = top_per_group(
        _value_counts(df, columns), ["column_name"], _frequency_order(), max_common + 1
    )
    for entry in sorted(top_df.collect(), key=lambda row: row.position):
        top_entries[entry.column_name].append((entry.value, entry.n_rows))
    vocabularies = {
        name: Vocabulary(len(entries), dict(entries))
        for name, entries in top_entries.items()
    }

    high_cardinality_columns = [
        name for name in columns if len(top_entries[name]) > max_common
    ]
    if high_cardinality_columns:
        all_rare_df = materialize_parquet(
            category_index(df, high_cardinality_columns).filter(
                col("category_index") >= max_common
            )
        )
        for name, n_rare in all_rare_df.groupBy("column_name").count().collect():
            rare_df = all_rare_df.filter(col("column_name") == name).drop("column_name")
            vocabularies[name] = Vocabulary(
                max_common + n_rare, dict(top_entries[name][:max_common]), rare_df
            )
    return vocabularies


def nominal_metadata(size: int) -> dict:
    """Return metadata declaring an index column's cardinality, which saves ``pyspark.ml`` a scan."""
    return {"ml_attr": {"type": "nominal", "num_vals": size}}


def add_one_hot_vectors(
    df: DataFrame, sizes: Mapping[str, int], suffix: str
) -> DataFrame:
    """Add a sparse one-hot vector ``<column><suffix>`` for each index column.

    ``sizes`` maps each index column to its cardinality. Both a null index and the last index
    encode as all zeros.
    """
    non_constant_sizes = {name: size for name, size in sizes.items() if size > 1}
    empty_vector = array_to_vector(array().cast("array<double>"))
    df = df.withColumns(
        {
            name + suffix: empty_vector
            for name in sizes
            if name not in non_constant_sizes
        }
    )
    if not non_constant_sizes:
        return df

    filled_columns = [f"{name}_filled" for name in non_constant_sizes]
    annotated_df = df.select(
        "*",
        *[
            coalesce(name, lit(size - 1.0)).alias(
                alias, metadata=nominal_metadata(size)
            )
            for alias, (name, size) in zip(filled_columns, non_constant_sizes.items())
        ],
    )
    encoder = OneHotEncoder(
        inputCols=filled_columns,
        outputCols=[name + suffix for name in non_constant_sizes],
        dropLast=True,
    )
    return encoder.fit(annotated_df).transform(annotated_df).drop(*filled_columns)


def one_hot(df: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Add ``<column>_index`` and the one-hot vector ``<column>_vector`` for each vocabulary.

    Both are null where the value is null or not in the vocabulary.
    """
    index_columns = {
        name: f"_index_{position}" for position, name in enumerate(vocabularies)
    }
    encoded_df = df
    for name, index_column in index_columns.items():
        encoded_df = vocabularies[name].with_index(encoded_df, name, index_column)
    encoded_df = add_one_hot_vectors(
        encoded_df,
        {
            index_column: vocabularies[name].size
            for name, index_column in index_columns.items()
        },
        "_vector",
    )

    output_columns = []
    for name, index_column in index_columns.items():
        vector = when(col(index_column).isNotNull(), col(f"{index_column}_vector"))
        output_columns += [
            col(index_column).alias(f"{name}_index"),
            vector.alias(f"{name}_vector"),
        ]
    return encoded_df.select(*[column(name) for name in df.columns], *output_columns)


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = unpivot_categorical(df, columns).filter(col("value").isNotNull())
    return values_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def _frequency_order():
    return [desc("n_rows"), asc("value")]
