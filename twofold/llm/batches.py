"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 3 << 20
CHUNK_ROWS = 50_000


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into consecutive slices of at most ``size`` bytes or elements, plus one row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1)).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([*slice_starts, len(values)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to the column ``by``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[by], size)
    )


def make_batch_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to its arguments in slices sized by the first argument.

    Only the argument columns are sent to the Python worker. The UDF is marked non-deterministic only
    so that Spark evaluates it once, regardless of how many filters and expressions use its result.
    """

    # Spark infers the UDF type from these type hints. Multiple arguments are passed as a tuple.
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0]):
                yield kernel(*(array[row_slice] for array in arrays))

    return arrow_udf(apply, return_type).asNondeterministic()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans multiple batches.

    Unlike a grouped map, this yields thousands of small groups per batch. The caller must split
    large groups beforehand.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        buffered = [*pending, batch]
        if last_start and (
            sum(map(len, buffered)) >= CHUNK_ROWS
            or sum(b.nbytes for b in buffered) >= SLICE_SIZE
        ):
            yield pa.concat_batches([*pending, batch[:last_start]])
            buffered = [batch[last_start:]]
        pending = buffered
    if pending:
        yield pa.concat_batches(pending)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def binary_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.BinaryArray:
    """Pack consecutive values into a binary array, with ``lengths`` values per entry (one by default)."""
    ends = np.arange(1, len(values) + 1) if lengths is None else np.cumsum(lengths)
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(ends),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.record_batch(dict(fields)).to_struct_array()
