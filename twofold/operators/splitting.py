"""Train/test splitting and cross-validation fold assignment.

A row's split depends only on the row and the seed, so splitting needs no shuffle and assignments
are deterministic across task retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    lit,
    md5,
    rand,
    shiftrightunsigned,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from twofold.functions.columns import column, explode_records, text_sql
from twofold.runtime import materialize_parquet
from twofold.settings import SplitSettings

SPLIT_COLUMN = "split"
TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class Split:
    """A DataFrame whose ``split`` column assigns each row to the training or test set."""

    rows: DataFrame

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.filter(col(SPLIT_COLUMN) == TRAIN).drop(SPLIT_COLUMN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col(SPLIT_COLUMN) == TEST).drop(SPLIT_COLUMN)

    def summary(self, by: str) -> DataFrame:
        """Count the rows in each class of ``by``, per split (``n_rows``) and across both (``n_both``).

        Output rows with a null class hold the totals over all classes.
        """
        splits = (TRAIN, TEST)
        class_counts = self.rows.groupBy(column(by).alias("_class")).agg(
            *[count_if(col(SPLIT_COLUMN) == split).alias(split) for split in splits]
        )
        rollup_keys = array_distinct(array("_class", lit(None)))
        zero_counts = self.rows.sparkSession.range(1, numPartitions=1).select(
            [lit(0).alias(split) for split in splits]
        )
        totals = (
            class_counts.withColumn("_class", explode(rollup_keys))
            .unionByName(zero_counts, allowMissingColumns=True)
            .groupBy("_class")
            .agg(*[F.sum(split).alias(split) for split in splits])
        )
        total_sql = " + ".join(splits)
        return totals.select(
            explode_records(
                {
                    SPLIT_COLUMN: text_sql(split),
                    by: "_class",
                    "n_rows": split,
                    "n_both": total_sql,
                }
                for split in splits
            )
        )


def split_rows(
    df: DataFrame,
    settings: SplitSettings = SplitSettings(),
    id_column: str | None = None,
) -> Split:
    """Assign each row to the training set with probability ``train_share``.

    Split sizes are approximate and not stratified. The ``"random"`` method materializes its result
    immediately, because random draws could change when a task is retried.
    """
    if SPLIT_COLUMN in (name.lower() for name in df.columns):
        raise ValueError(
            f"Rename the column {SPLIT_COLUMN}: that name is needed for the side of each row."
        )
    if settings.method == "id":
        if id_column is None:
            raise ValueError("A split by id needs the name of the id column.")
        is_train = _is_train_id(column(id_column), settings)
    elif settings.method == "random":
        is_train = rand(settings.seed) < settings.train_share
    else:
        is_train = _row_uniform_hash(df, settings.seed) < settings.train_share
    split_df = df.withColumn(SPLIT_COLUMN, when(is_train, TRAIN).otherwise(TEST))
    return Split(
        materialize_parquet(split_df) if settings.method == "random" else split_df
    )


def assign_fold(df: DataFrame, n_folds: int, seed: int) -> Column:
    """Return a fold number uniformly distributed from 1 to ``n_folds``."""
    return (floor(_row_uniform_hash(df, seed) * n_folds) + 1).cast("int")


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded 64-bit hash of all columns. Nested types are hashed as JSON, which maps require."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    values = [
        (
            to_json(column(field.name))
            if isinstance(field.dataType, nested_types)
            else column(field.name)
        )
        for field in df.schema
    ]
    return xxhash64(lit(seed).cast("bigint"), *values)


def _row_uniform_hash(df: DataFrame, seed: int) -> Column:
    """Scale the top 53 bits of the row hash to a value uniform in [0, 1) over distinct rows."""
    return shiftrightunsigned(row_hash(df, seed), 11) / float(2**53)


def _is_train_id(identifier: Column, settings: SplitSettings) -> Column:
    """Compare a prefix of ``md5("<seed>:<id>")`` with ``train_share``. Reproducible in any SQL engine."""
    hash_input = concat(
        lit(f"{settings.seed}:"), coalesce(identifier.cast("string"), lit(""))
    )
    return substring(md5(hash_input), 1, 8) < f"{int(settings.train_share * 2**32):08x}"
