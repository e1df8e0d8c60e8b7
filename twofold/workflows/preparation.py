"""Training data preparation: encoding and train/test splitting, directly or in checkpointed stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from twofold.functions.columns import columns
from twofold.operators.classes import (
    categorical_profile,
    class_means_report,
    target_rate,
)
from twofold.operators.cleaning import clean, drop_incomplete_rows
from twofold.operators.encoding import Encoding
from twofold.operators.profiling import numeric_profile
from twofold.operators.roles import ColumnRoles, assign_roles
from twofold.operators.splitting import SPLIT_COLUMN, Split, split_rows
from twofold.runtime import materialize_checkpoint, run_concurrently, task_count
from twofold.settings import DEFAULT_MAX_CATEGORIES, SplitSettings
from twofold.sources.filesystem import read_parquet
from twofold.sources.stages import StageCheckpointStore


@dataclass(frozen=True)
class TrainingData:
    """The train/test split of a materialized model frame, and the encoding that produced it."""

    encoding: Encoding
    split: Split


def split_model_frame(
    df: DataFrame, encoding: Encoding, settings: SplitSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the model frame with a train/test split column. The split depends on raw values, not the encoding."""
    return encoding.model_frame(
        _assign_train_test_split(df, encoding.roles, settings, keep),
        [*keep, SPLIT_COLUMN],
    )


def build_checkpointed_split(
    df: DataFrame, encoding: Encoding, settings: SplitSettings, keep: Sequence[str] = ()
) -> Split:
    """Like :func:`split_model_frame`, but checkpointed in partitions within ``spark.sql.files.maxPartitionBytes``.

    A feature vector is many times larger than its compressed row, so scan partitions can be too large once encoded.
    """
    spark = df.sparkSession
    split_df = _assign_train_test_split(df, encoding.roles, settings, keep)
    partition_row_limit = max(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        // encoding.row_bytes,
        1,
    )
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    n_rows, largest_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if n_rows and largest_partition_rows > partition_row_limit:
        split_df = split_df.repartition(task_count(spark, n_rows, partition_row_limit))
    return Split(
        materialize_checkpoint(encoding.model_frame(split_df, [*keep, SPLIT_COLUMN]))
    )


def _assign_train_test_split(
    df: DataFrame, roles: ColumnRoles, settings: SplitSettings, keep: Sequence[str]
) -> DataFrame:
    projected_df = df.select(
        columns(
            name for name in df.columns if name in (roles.id, *roles.required, *keep)
        )
    )
    return split_rows(projected_df, settings, roles.id).rows


def prepare(
    df: DataFrame,
    roles: ColumnRoles,
    settings: SplitSettings = SplitSettings(),
    keep: Sequence[str] = (),
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> TrainingData:
    """Encode and split complete rows. Raises unless the target has exactly two classes.

    The encoding is fitted on both train and test rows. ``df`` is scanned more than once, so it should be materialized.
    """
    encoding = Encoding.fit_binary(df, roles, max_categories)
    return TrainingData(
        encoding, build_checkpointed_split(df, encoding, settings, keep)
    )


def prepare_in_stages(
    spark: SparkSession,
    read_source: Callable[[], DataFrame],
    id_column: str,
    target: str,
    checkpoint_dir: str,
    settings: SplitSettings = SplitSettings(),
    role_overrides: Mapping[str, str] | None = None,
    classes: Sequence | None = None,
) -> dict[str, DataFrame]:
    """Import, clean, profile, encode and split, checkpointing each dataset under ``checkpoint_dir``.

    Returns the seven datasets, keyed by name. A rerun on the same directory, such as after an interruption,
    computes only the incomplete stages and does not read the source again once it is imported.
    ``classes`` pins the classes pivoted into report columns, so an unexpected value cannot change their schemas.
    """
    store = StageCheckpointStore(spark, checkpoint_dir)
    store.claim(
        repr(
            (
                id_column,
                target,
                settings,
                sorted((role_overrides or {}).items()),
                classes,
            )
        )
    )
    imported_df = store.ensure("imported", read_source)
    roles = assign_roles(imported_df.schema, id_column, target, role_overrides)
    cleaned_df = store.ensure("cleaned", lambda: clean(imported_df))
    complete_df = drop_incomplete_rows(cleaned_df, roles.required)

    def build_model_frame() -> DataFrame:
        encoding_path = store.run_once(
            "encoding", lambda path: Encoding.fit(complete_df, roles).save(spark, path)
        )
        return split_model_frame(
            complete_df, Encoding.load(spark, encoding_path), settings
        )

    downstream_stages = {
        "numeric_profile": lambda: numeric_profile(cleaned_df, roles.continuous),
        "class_means_report": lambda: class_means_report(
            cleaned_df, target, roles.continuous, classes
        ),
        "categorical_profile": lambda: categorical_profile(
            cleaned_df, target, roles.categorical, classes
        ),
        "target_rate": lambda: target_rate(cleaned_df, target, id_column),
        "model_frame": build_model_frame,
    }
    outputs = run_concurrently(
        spark,
        lambda name: store.ensure(name, downstream_stages[name]),
        downstream_stages,
    )
    return {
        "imported": imported_df,
        "cleaned": cleaned_df,
        **dict(zip(downstream_stages, outputs)),
    }


def load_prepared(spark: SparkSession, checkpoint_dir: str) -> TrainingData:
    """Load the training data written by :func:`prepare_in_stages`. Raises unless the target is binary."""
    stage_paths = StageCheckpointStore(spark, checkpoint_dir).finished()
    if "model_frame" not in stage_paths:
        raise FileNotFoundError(f"{checkpoint_dir} holds no finished model frame.")
    encoding = Encoding.load(spark, stage_paths["encoding"])
    encoding.binary_classes()
    return TrainingData(
        encoding, Split(read_parquet(spark, [stage_paths["model_frame"]]))
    )
