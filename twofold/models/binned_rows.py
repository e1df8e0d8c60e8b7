"""Binned, packed training data for multi-pass tree training on large datasets.

Rows with the same bins and label are indistinguishable to a tree, so they are deduplicated when duplicates are likely.
"""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, monotonically_increasing_id

from twofold.models.packing import FeaturePacking, find_last_conflicts, plan_packing
from twofold.runtime import shared_folder, task_count

# Pickle this module by value so executors need NumPy and PyArrow installed, but not Twofold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_TASK = 96 * 1024 * 1024

# Rows are processed in blocks sized to fit in the CPU cache.
_ROWS_PER_BLOCK = 65_536
_BYTES_PER_BLOCK = 2 * 1024 * 1024

# Above this many features with more than two bins, duplicates are rare, so rows are shuffled in chunks, not grouped.
_MAX_GROUPED_NUMBERS = 32
_ROWS_PER_CHUNK = 512
_CHUNKS_PER_BLOCK = 32


class Block(NamedTuple):
    """A block of rows sorted by ascending ``copies``. ``codes`` is indexed by (column, row); ``key`` is unique."""

    key: tuple[int, ...]
    codes: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


class BinnedRows(NamedTuple):
    """The checkpointed blocks of a dataset, with the metadata needed to decode them."""

    blocks: RDD[Block]
    packing: FeaturePacking
    borders: Sequence[np.ndarray]


# Memoized binning functions, keyed by DataFrame id and registered while sharing_bins is active.
_shared_binners: dict[int, Callable[[int, int], BinnedRows]] = {}


def get_feature_attributes(train: DataFrame) -> dict[str, list[dict]]:
    """Return the feature vector's ML attributes, grouped as ``numeric``, ``binary`` or ``nominal``."""
    return train.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})


def bin_borders(train: DataFrame, max_bins: int, seed: int) -> list[np.ndarray]:
    """Return MLlib's candidate split thresholds for each feature. These are only exposed in the JVM."""
    jvm = train.sparkSession._jvm
    package = jvm.org.apache.spark
    binary_features = {
        attribute["idx"]: 2
        for attribute in get_feature_attributes(train).get("binary", [])
    }
    strategy = package.mllib.tree.configuration.Strategy.defaultStrategy(
        "Classification"
    )
    strategy.setMaxBins(max_bins)
    strategy.setCategoricalFeaturesInfo(binary_features)
    instances = _get_scala_object(package.ml.util, "DatasetUtils").extractInstances(
        DecisionTreeClassifier()._java_obj, train._jdf, jvm.scala.Option.apply(2)
    )
    metadata = package.ml.tree.impl.DecisionTreeMetadata.buildMetadata(
        instances, strategy
    )
    feature_splits = _get_scala_object(package.ml.tree.impl, "RandomForest").findSplits(
        instances, metadata, seed
    )
    return [
        np.array(
            [0.5]
            if feature in binary_features
            else [split.threshold() for split in splits]
        )
        for feature, splits in enumerate(feature_splits)
    ]


def max_bin_count(borders: Sequence[np.ndarray]) -> int:
    """Return the maximum number of bins across all features."""
    return max(map(len, borders)) + 1


def bin_rows(
    train: DataFrame, max_bins: int, seed: int
) -> AbstractContextManager[BinnedRows]:
    """Bin all rows, partition them evenly across cores, and checkpoint them. They stay cached until the context exits."""
    shared_binner = _shared_binners.get(id(train))
    return (
        nullcontext(shared_binner(max_bins, seed))
        if shared_binner
        else _build_binned_rows(train, max_bins, seed)
    )


@contextmanager
def sharing_bins(train: DataFrame) -> Iterator[None]:
    """Within this context, bin this DataFrame instance only once per ``(max_bins, seed)`` and reuse it across fits."""
    lock, cache = threading.Lock(), {}

    def get_or_build(max_bins: int, seed: int) -> BinnedRows:
        with lock:
            if (max_bins, seed) not in cache:
                cache[max_bins, seed] = stack.enter_context(
                    _build_binned_rows(train, max_bins, seed)
                )
            return cache[max_bins, seed]

    with ExitStack() as stack:
        if _shared_binners.setdefault(id(train), get_or_build) is get_or_build:
            stack.callback(_shared_binners.pop, id(train))
        yield


@contextmanager
def _build_binned_rows(
    train: DataFrame, max_bins: int, seed: int
) -> Iterator[BinnedRows]:
    shared_folder(train.sparkSession)
    borders = bin_borders(train, max_bins, seed)
    is_wide = sum(len(thresholds) > 1 for thresholds in borders) > _MAX_GROUPED_NUMBERS
    unpacked = (_build_row_blocks if is_wide else _build_distinct_row_blocks)(
        train, borders
    )
    conflicts = unpacked.map(lambda block: find_last_conflicts(block.codes.T)).reduce(
        np.maximum
    )
    packing = plan_packing(
        np.array([len(thresholds) for thresholds in borders]), conflicts
    )
    blocks = unpacked.map(
        lambda block: block._replace(codes=packing.pack(block.codes.T))
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks.checkpoint()
        blocks.count()
        yield BinnedRows(blocks, packing, borders)
    finally:
        blocks.unpersist()


def _assign_bins(
    batch: pa.RecordBatch, borders: Sequence[np.ndarray], kind: np.dtype
) -> np.ndarray:
    values = batch["features"].flatten().to_numpy().reshape(-1, len(borders))
    return np.column_stack(
        [np.searchsorted(*pair).astype(kind) for pair in zip(borders, values.T)]
    )


def _build_row_blocks(train: DataFrame, borders: Sequence[np.ndarray]) -> RDD[Block]:
    """Build unpacked blocks (one column per feature) without deduplicating rows."""
    n_features = len(borders)
    dtype = np.min_scalar_type(max_bin_count(borders))

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            arrays = _assign_bins(batch, borders, dtype), batch[
                "label"
            ].to_numpy().astype(np.uint8)
            offsets = np.arange(0, len(batch), _ROWS_PER_CHUNK)
            chunks = [
                [chunk.tobytes() for chunk in np.split(array, offsets[1:])]
                for array in arrays
            ]
            yield pa.record_batch(
                [batch["key"].take(offsets), *chunks], names=["key", "bins", "labels"]
            )

    def merge_chunks(chunks: Iterator[Row]) -> Iterator[Block]:
        for group in batched(chunks, _CHUNKS_PER_BLOCK):
            keys, bins, labels = zip(*group)
            labels = np.frombuffer(b"".join(labels), np.uint8)
            yield Block(
                keys[:1],
                np.frombuffer(b"".join(bins), dtype).reshape(-1, n_features).T,
                labels,
                np.ones_like(labels),
            )

    return (
        train.select(monotonically_increasing_id().alias("key"), "label", "features")
        .withColumn("features", vector_to_array("features"))
        .mapInArrow(bin_batches, "key bigint, bins binary, labels binary")
        .repartition(
            task_count(
                train.sparkSession,
                train.count() * n_features * dtype.itemsize,
                _BYTES_PER_TASK,
            )
        )
        .sortWithinPartitions("key")
        .rdd.mapPartitions(merge_chunks)
    )


def _build_distinct_row_blocks(
    train: DataFrame, borders: Sequence[np.ndarray]
) -> RDD[Block]:
    """Build unpacked blocks (one column per feature), deduplicating rows by bins and label."""
    n_features = len(borders)
    dtype = np.min_scalar_type(max_bin_count(borders))
    row_bytes = n_features * dtype.itemsize
    rows_per_block = min(
        _ROWS_PER_BLOCK, max(_BYTES_PER_BLOCK // row_bytes, _ROWS_PER_BLOCK // 4)
    )

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = _assign_bins(batch, borders, dtype)
            rows = pa.Array.from_buffers(
                pa.binary(row_bytes), len(bins), [None, pa.py_buffer(bins.tobytes())]
            )
            yield pa.record_batch(
                [rows.cast(pa.binary()), batch["label"]], names=["bins", "label"]
            )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins, labels, counts = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield pa.record_batch(
                [[b"".join(bins)], [labels.tobytes()], [counts.tobytes()]],
                names=batch.schema.names,
            )

    def build_blocks(partition_id: int, chunks: Iterator[Row]) -> Iterator[Block]:
        if buffers := [b"".join(column) for column in zip(*chunks)]:
            bins, labels, counts = map(
                np.frombuffer, buffers, (dtype, np.uint8, np.int64)
            )
            n_blocks = math.ceil(len(labels) / rows_per_block)
            parts = [
                np.array_split(array, n_blocks)
                for array in (bins.reshape(-1, n_features), labels, counts)
            ]
            for index, (bins, labels, counts) in enumerate(zip(*parts)):
                yield Block(
                    (partition_id, index),
                    bins.T,
                    labels,
                    counts.astype(np.min_scalar_type(counts.max())),
                )

    return (
        train.select(
            col("label").cast("tinyint"), vector_to_array("features").alias("features")
        )
        .mapInArrow(bin_batches, "bins binary, label tinyint")
        .groupBy("bins", "label")
        .agg(count("*").alias("copies"))
        .repartition(
            task_count(train.sparkSession, train.count() * row_bytes, _BYTES_PER_TASK),
            "bins",
        )
        .sortWithinPartitions("copies", "bins", "label")
        .mapInArrow(serialize_batches, "bins binary, label binary, copies binary")
        .rdd.mapPartitionsWithIndex(build_blocks)
    )


def _get_scala_object(package: object, name: str):
    return getattr(getattr(package, f"{name}$"), "MODULE$")
