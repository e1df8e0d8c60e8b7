"""Exactly-once streaming sinks that append or upsert to a table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twofold.runtime import is_local_mode
from twofold.sources.keyed_table import KeyedTable

# State grows with the record count, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A persisted table and the streaming job that updates it. The job must be started explicitly.

    Attributes:
        read: returns the table as of the last committed batch, whether or not the job is running.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a streaming query that runs until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> LiveTable:
        """Return a view that shares this job and applies ``transform`` on every read."""
        return LiveTable(self.spark, self.writer, lambda: transform(self.read()))

    def _start(self, **trigger: object) -> StreamingQuery:
        with _apply_state_store_defaults(self.spark):
            return self.writer.trigger(**trigger).start()


def build_append_table(stream: DataFrame, output_dir: str) -> LiveTable:
    """Build a job that appends to ``<output_dir>/table``. Spark's file sink hides files from failed batches."""
    spark = stream.sparkSession
    table_path = f"{output_dir}/table"
    writer = stream.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{output_dir}/checkpoint"
    )
    return LiveTable(
        spark, writer, lambda: spark.read.schema(stream.schema).parquet(table_path)
    )


def build_upsert_table(
    stream: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    sequence_by: Sequence[str] = (),
) -> LiveTable:
    """Build a job that upserts a stream, or a streaming aggregation's updated rows, into ``<output_dir>/table``."""
    table = KeyedTable(
        stream.sparkSession, f"{output_dir}/table", stream.schema, keys, sequence_by
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return LiveTable(
        stream.sparkSession,
        writer.foreachBatch(make_replay_safe(table.upsert)),
        table.read,
    )


def make_replay_safe(
    write_batch: Callable[[DataFrame, int], bool],
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer that returns ``False`` for a batch it already committed before a restart.

    A replayed batch must still be fully consumed, or its records would be missing from the state store.
    """

    def write_or_drain(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return write_or_drain


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens its own state store, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
