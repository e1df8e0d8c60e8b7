"""Partition a corpus into shards balanced by byte, token and row count.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for vector
bin packing", 2011): groups are processed largest first, and each is assigned to the shard whose
remaining capacity has the highest dot product with the group's demand vector.

The heuristic is sequential, so it runs in two stages. The few groups that are large relative to a
shard are placed first, on the driver. The rest are hashed into buckets ("lots") that are packed in
parallel, each using an equal share of every shard's remaining capacity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from twofold.functions.columns import column, columns
from twofold.llm.frames import word_count, working_tables
from twofold.operators.ordering import SortedGroups
from twofold.runtime import materialize_parquet

# Per-record storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 8

_MEASURES = ("size", "n_tokens", "n_rows")
_ADDED_COLUMNS = ("size", "n_tokens", "shard", "slot")

# A group is large if it fills at least 1/32 of a shard, so there are at most 3 * 32 large groups per shard.
_PARTS_PER_SHARD = 32


@dataclass(frozen=True)
class PackingSettings:
    """Settings for bin packing groups into shards.

    Attributes:
        emphasis: the weights of bytes, tokens and rows in the dot product. They only matter when
            there are too few groups to balance all three.
        max_fill: a group is split if it has more rows than there are shards and exceeds this
            multiple of the per-shard capacity in any measure. Pass infinity to disable
            splitting, at the cost of skewed shards.
        groups_per_lot: the target number of groups packed by one task.
    """

    emphasis: tuple[float, float, float] = (16.0, 4.0, 1.0)
    max_fill: float = 1.5
    groups_per_lot: int = 20_000


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    packing: PackingSettings = PackingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_column: str | None = None,
    tokens_column: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it, ordered by id.

    Rows with the same ``group_column`` value (default: the text) share a shard unless their group
    is oversized (see :class:`PackingSettings`). Also adds ``size`` (UTF-8 bytes plus the record
    overhead) and ``n_tokens`` (from ``tokens_column``, default: the word count). Existing columns
    with any of these four names are overwritten.

    Null text counts as zero bytes and words, and null keys form a regular group. Duplicate rows and
    null ids each get their own slot. If ``keep_text`` is false, the text is dropped before any shuffle.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, but got {n_shards}.")
    passthrough_columns = docs.drop(
        *_ADDED_COLUMNS, *([] if keep_text else [text_column])
    ).columns
    n_bytes = coalesce(octet_length(column(text_column)), lit(0)).cast("bigint")
    n_tokens = (
        word_count(text_column)
        if tokens_column is None
        else greatest(column(tokens_column), lit(0))
    )
    group_hash = unhex(md5(column(group_column or text_column).cast("string")))

    with working_tables(docs.sparkSession) as persist_result:
        rows = materialize_parquet(
            docs.select(
                struct(*columns(passthrough_columns)).alias("row"),
                coalesce(group_hash, lit(b"")).alias("group"),
                (n_bytes + RECORD_OVERHEAD_BYTES).alias("size"),
                n_tokens.cast("bigint").alias("n_tokens"),
                lit(1).alias("n_rows"),
            )
        )
        totals = rows.agg(*map(F.sum, _MEASURES)).first()
        capacity = np.array([total or 1 for total in totals]) / n_shards
        rows = _split_oversized_groups(
            rows, col("row")[id_column], capacity, n_shards, packing.max_fill
        )
        sharded = persist_result(_assign_shards(rows, capacity, n_shards, packing))

    numbered = SortedGroups(
        sharded, ["shard"], [col("row")[id_column], col("group")]
    ).with_positions()
    return numbered.select(
        "row.*", "size", "n_tokens", "shard", (col("position") - 1).alias("slot")
    )


def place_by_dot_product(
    demands: np.ndarray, free_capacity: np.ndarray, weights: tuple[float, ...]
) -> np.ndarray:
    """Return the bin index for each row of ``demands``, updating ``free_capacity`` (one row per bin) in place."""
    weighted_demands = demands * weights
    bins = np.zeros(len(demands), np.int32)
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable").tolist():
        bins[item] = best_bin = (free_capacity @ weighted_demands[item]).argmax()
        free_capacity[best_bin] -= demands[item]
    return bins


def _aggregate_groups(rows: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Sum the measures per group and add ``fill``, the largest fraction of shard capacity that any of them uses."""
    totals = rows.groupBy("group").agg(*(F.sum(name).alias(name) for name in _MEASURES))
    return totals.withColumn(
        "fill",
        greatest(*(col(name) / limit for name, limit in zip(_MEASURES, capacity))),
    )


def _split_oversized_groups(
    rows: DataFrame,
    row_id: Column,
    capacity: np.ndarray,
    n_shards: int,
    max_fill: float,
) -> DataFrame:
    """Split groups too large for one shard by salting their key. There are at most 3 such groups per shard."""
    is_oversized = (col("fill") > max(max_fill, 1)) & (col("n_rows") > n_shards)
    n_pieces = ceil(col("fill") * _PARTS_PER_SHARD / 2).alias("n_pieces")
    oversized = materialize_parquet(
        _aggregate_groups(rows, capacity).filter(is_oversized).select("group", n_pieces)
    )
    salt = pmod(xxhash64(row_id), col("n_pieces")).cast("string").cast("binary")
    joined = rows.join(broadcast(oversized), "group", "left")
    return joined.withColumn("group", coalesce(concat("group", salt), "group")).drop(
        "n_pieces"
    )


def _assign_shards(
    rows: DataFrame, capacity: np.ndarray, n_shards: int, packing: PackingSettings
) -> DataFrame:
    """Add each group's ``shard`` to its rows. Large groups use a broadcast join to avoid a shuffle."""
    weights = packing.emphasis
    schema = "group binary, shard int"

    def pack_groups(
        groups: pa.Table, free_capacity: np.ndarray, shards: np.ndarray
    ) -> pa.Table:
        groups = groups.sort_by("group")
        demands = (
            np.column_stack([groups[name].to_numpy() for name in _MEASURES]) / capacity
        )
        return pa.table(
            {
                "group": groups["group"],
                "shard": shards[place_by_dot_product(demands, free_capacity, weights)],
            }
        )

    groups = materialize_parquet(_aggregate_groups(rows, capacity))
    is_large = col("fill") >= 1 / _PARTS_PER_SHARD
    free_capacity = np.ones((n_shards, len(_MEASURES)))
    shards = np.arange(n_shards, dtype=np.int32)
    large_groups = broadcast(
        rows.sparkSession.createDataFrame(
            pack_groups(groups.filter(is_large).toArrow(), free_capacity, shards),
            schema,
        )
    )
    n_lots = max(
        math.ceil(
            groups.count() / max(packing.groups_per_lot, _PARTS_PER_SHARD * n_shards)
        ),
        1,
    )

    def pack_lot(lot: pa.Table) -> pa.Table:
        # Rotate the tie-breaking order per lot so that small overflows do not accumulate in the same shards.
        shard_order = np.roll(shards, lot["lot"][0].as_py())
        return pack_groups(lot, free_capacity[shard_order] / n_lots, shard_order)

    lots = groups.filter(~is_large).withColumn(
        "lot", pmod(xxhash64("group"), lit(n_lots))
    )
    small_groups = lots.groupBy("lot").applyInArrow(pack_lot, schema)
    return rows.join(large_groups, "group").unionByName(
        rows.join(large_groups, "group", "anti").join(small_groups, "group")
    )
