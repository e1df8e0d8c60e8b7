"""Helpers for materializing intermediate results, broadcast joins and concurrent jobs.

Results that a job reads more than once are written to the shared directory set by
``spark.checkpoint.dir``, so executor loss causes task retries but no data loss. DataFrames are
cached only inside ``with cached(...)`` blocks, so jobs do not leak caches. Materialized tables
are deleted when the enclosing ``with temporary_tables(...)`` block exits, if there is one.
"""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.sources.filesystem import read_parquet, temporary_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_LIMIT_SETTING = "twofold.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_THREADS = 8

# Thread-local Spark property, inherited by the worker threads of run_concurrently.
_SCOPE_PROPERTY = "twofold.temporaryFolder"

_folder_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster no local
    folder can stand in for a shared one, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="twofold-"))
        return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return _unused_path(_current_folder(spark), prefix)


def materialize_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet. Suited to wide tables that benefit from column pruning."""
    return _write_table(df, _current_folder(df.sparkSession), partition_by)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the tables and work directories created in this context when it exits.

    They are written to a dedicated temporary directory, and nothing else is deleted. Yields a function
    like :func:`materialize_parquet` for results that must outlive the context. Contexts can be nested.
    """
    sc = spark.sparkContext
    parent_dir = _current_folder(spark)
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, parent_dir) as temp_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, temp_dir)
        try:
            yield lambda df: _write_table(df, parent_dir)
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


def _current_folder(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or shared_folder(spark)


def _unused_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def _write_table(
    df: DataFrame, parent: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    folder = _unused_path(parent, "table")
    df.write.parquet(folder, partitionBy=list(partition_by))
    return read_parquet(df.sparkSession, [folder], df.schema)


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. No-op if it is already persisted."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a materialized DataFrame, with a minimum of 1."""
    return max(df.rdd.getNumPartitions(), 1)


def task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return the number of tasks needed for the workload, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(total_work / max_per_task / cores), 1)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions for expensive downstream work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * partition_count(df) <= cores else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Size is estimated from the rows' JSON encoding, which includes nested values and tends to
    overestimate. The threshold is the session setting ``twofold.broadcast.maxBytes``.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        df.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0] or 0
    ) < max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is small enough; otherwise leave it to a shuffle join."""
    checkpointed_df = materialize_checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def max_concurrent_fits(train_df: DataFrame) -> int:
    """Return the number of concurrent fits needed to keep all cores busy. More would only add cache usage."""
    cores_per_partition = (
        train_df.sparkSession.sparkContext.defaultParallelism
        / partition_count(train_df)
    )
    return min(math.ceil(2 * cores_per_partition), MAX_THREADS)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_THREADS,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    An iterative fit leaves the cluster idle between iterations; a concurrent fit can use that time.
    The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            for future in futures:
                future.cancel()
