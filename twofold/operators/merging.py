"""Upserts from an incremental feed into a stored modelling table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from twofold.functions.columns import column, columns
from twofold.operators.ordering import latest_per_key
from twofold.operators.skew import salted_join
from twofold.runtime import materialize_checkpoint
from twofold.sources.filesystem import read_parquet
from twofold.sources.stages import StageCheckpointStore

ORIGIN = "origin"


def upsert_latest(
    target_df: DataFrame, feed_df: DataFrame, key: str, newest_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest feed record for each key, replacing all target rows with that key.

    The result has the feed's ``newest_by`` columns and an ``origin``: ``kept``, ``updated`` or
    ``inserted``, relative to the table before its first merge. It can be the target of further upserts:
    previously merged records are ranked with the new ones, so replayed and stale records have no effect.
    Feed records with a null key are ignored, and target rows with a null key are retained.
    """
    if ORIGIN not in target_df.columns:
        null_cols = {
            name: lit(None).cast(feed_df.schema[name].dataType)
            for name in newest_by
            if name not in target_df.columns
        }
        target_df = target_df.withColumns({**null_cols, ORIGIN: lit("kept")})
    data_cols = columns(name for name in target_df.columns if name != ORIGIN)
    has_key = column(key).isNotNull()
    original_df = target_df.filter(col(ORIGIN) == "kept")
    changes_df = (
        feed_df.filter(has_key)
        .select(data_cols)
        .unionByName(target_df.filter(col(ORIGIN) != "kept").select(data_cols))
    )

    key_stats_df = _key_merge_stats(target_df.filter(has_key), changes_df, key)
    origins_df = key_stats_df.filter("_in_feed").select(
        column(key), expr(f"if(_n_stored > 0, 'updated', 'inserted') AS {ORIGIN}")
    )
    upserts_df = latest_per_key(changes_df, [key], newest_by).join(origins_df, [key])
    matched_keys_df = key_stats_df.filter("_in_feed AND _n_stored > 0")
    unchanged_df = salted_join(
        original_df, matched_keys_df, key, "_n_stored", "left"
    ).filter("_in_feed IS NULL")
    return unchanged_df.select(*data_cols, ORIGIN).unionByName(upserts_df)


class MergedTable:
    """A versioned table that is updated by upserting feeds.

    Each merge writes a new version, and readers see the latest committed one, so an
    interrupted merge leaves the table unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, newest_by: Sequence[str]
    ) -> None:
        self._spark = spark
        self._versions = StageCheckpointStore(spark, folder)
        self._key = key
        self._newest_by = newest_by

    def create(self, df: DataFrame) -> None:
        """Write the initial version, unless the table already exists."""
        self._versions.write_once("version-0", lambda: df)

    def merge(self, feed_df: DataFrame) -> None:
        """Apply the feed to the current version with :func:`upsert_latest`, and write the result as a new version."""
        version, _ = self._current()
        self._versions.write_once(
            f"version-{version + 1}",
            lambda: upsert_latest(self.read(), feed_df, self._key, self._newest_by),
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        _, path = self._current()
        return read_parquet(self._spark, [path])

    def _current(self) -> tuple[int, str]:
        committed_versions = self._versions.numbered("version")
        if not committed_versions:
            raise FileNotFoundError(
                f"No table has been created in {self._versions.folder}."
            )
        return max(committed_versions.items())


def _key_merge_stats(
    target_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """For each key, flag whether it is in the feed and count the target rows originating from the initial version."""
    target_keys_df = target_df.select(
        column(key),
        (col(ORIGIN) != "inserted").alias("_stored"),
        lit(False).alias("_fed"),
    )
    feed_keys_df = changes_df.select(
        column(key), lit(False).alias("_stored"), lit(True).alias("_fed")
    )
    return materialize_checkpoint(
        target_keys_df.unionByName(feed_keys_df)
        .groupBy(column(key))
        .agg(count_if("_stored").alias("_n_stored"), bool_or("_fed").alias("_in_feed"))
    )
