"""SQL builders for Spark's sketch functions, sized to the caller's error tolerance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, spark_partition_id

PARTITIONS_PER_SHARD = 512

# 2 ** 14 registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A KLL sketch of size k has rank error below 3 / k with 99% confidence, so it almost never exceeds 8 / k.
_KLL_ERROR_TIMES_SIZE = 8
_KLL_MAX_SIZE = 65535

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the row count.
_FREQUENT_ERROR_TIMES_SIZE = 3.5


def shard() -> Column:
    """Return a grouping key shared by adjacent input partitions, for two-stage sketch merging."""
    return floor(spark_partition_id() / PARTITIONS_PER_SHARD)


def distinct_sketch(value: str) -> str:
    """Return SQL for an HLL sketch of non-null values of any type, hashed first so empty strings are counted."""
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_DISTINCT_PRECISION})"


def distinct_estimate(sketch: str) -> str:
    """Return SQL that estimates the distinct count from an HLL sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def quantile_sketch(value: str, rank_error: float) -> str:
    """Return SQL for a KLL sketch of doubles with a normalized rank error of at most ``rank_error``."""
    if not _KLL_ERROR_TIMES_SIZE / _KLL_MAX_SIZE <= rank_error <= 1:
        raise ValueError(
            f"No sketch has a rank error of {rank_error}; use the exact profile for less."
        )
    return f"kll_sketch_agg_double({value}, {math.ceil(_KLL_ERROR_TIMES_SIZE / rank_error)})"


def quantiles(sketch: str, ranks: Sequence[float]) -> str:
    """Return SQL for the quantiles at the given ranks (0 to 1). The sketch must not be empty."""
    literals = ", ".join(f"{rank!r}D" for rank in ranks)
    return f"kll_sketch_get_quantile_double({sketch}, array({literals}))"


def frequent_items_sketch_size(error: float) -> int:
    """Return the frequent-items sketch size that limits count error to ``error`` times the row count."""
    return math.ceil(_FREQUENT_ERROR_TIMES_SIZE / error)
