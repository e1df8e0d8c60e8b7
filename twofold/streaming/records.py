"""Streaming jobs that persist incoming records or their scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twofold.functions.columns import column, columns
from twofold.operators.scorecards import Scorecards
from twofold.streaming.sinks import LiveTable, build_append_table, build_upsert_table
from twofold.streaming.sources import read_csv_stream, deduplicate_records


def build_csv_ingest_table(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    folder: str,
    **options: object,
) -> LiveTable:
    """Build a table of typed rows from the CSV files in ``landing_path``, ingesting each file once."""
    return build_append_table(
        read_csv_stream(spark, landing_path, schema, **options), folder
    )


def build_deduplicated_table(
    stream_df: DataFrame, record_id: str, folder: str
) -> LiveTable:
    """Build an append-only table of records deduplicated by ``record_id``."""
    return build_append_table(deduplicate_records(stream_df, record_id), folder)


def build_latest_snapshot_table(
    stream_df: DataFrame, key: str, newest_by: Sequence[str], folder: str
) -> LiveTable:
    """Build a table of the latest record per key. Records with a null key are ignored.

    The target table resolves which record is latest, so the stream is stateless, and duplicate or
    out-of-order records do not affect the result.
    """
    return build_upsert_table(
        stream_df.filter(column(key).isNotNull()), folder, [key], newest_by
    )


def build_scored_table(
    stream_df: DataFrame, record_id: str, scorecards: Scorecards, folder: str
) -> LiveTable:
    """Build a table of probabilities and predictions, with one row per record and scorecard."""
    roles = scorecards.roles
    deduped_df = deduplicate_records(
        stream_df.select(columns([record_id, roles.id, *roles.predictors])), record_id
    )
    return build_append_table(
        scorecards.score(deduped_df, keep=[record_id, roles.id]), folder
    )
