"""Near-duplicate document detection using SimHash fingerprints and the pigeonring principle.

Treat the segments of a fingerprint as a ring. If two fingerprints differ in at most d bits over m
segments, there is a start segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

With 3 bits over 8 segments, the distance budgets are 0, 0, 1, 1, 1, 2, 2, 3, so the first two segments
of such a chain must match, as must two of the next three. This yields 24 join keys of 32 bits, versus
16-bit keys with the pigeonhole principle. Candidate pairs that share a key are filtered by the budgets
of the longer chains, then verified by full Hamming distance. There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from twofold.llm.batches import (
    make_batch_udf,
    list_array,
    run_start_mask,
    rebatch_by_group,
)
from twofold.llm.components import connected_components, union_components
from twofold.llm.frames import (
    document_key,
    unique_column_name,
    clean_text,
    working_tables,
)
from twofold.operators.skew import salted_join
from twofold.runtime import broadcast_if_small, materialize_parquet

BITS = 64
HASH_SEED = 42


@dataclass(frozen=True)
class RingSettings:
    """Settings for the pigeonring search. Only ``max_distance`` affects which fingerprints match.

    Attributes:
        max_distance: the maximum Hamming distance between matching fingerprints.
        n_segments: the number of segments in the ring; must exceed ``max_distance``.
        key_chain: the length of the chains used to build join keys. Longer chains give more keys
            per fingerprint, but fewer fingerprints per key.
    """

    max_distance: int = 3
    n_segments: int = 8
    key_chain: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.n_segments <= BITS
            and 1 <= self.key_chain <= self.n_segments
        ):
            raise ValueError(
                f"A ring needs more segments than differing bits, and a chain that fits it: {self}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask of the segments at ``offsets`` from ``start``, wrapping around the ring."""
        segments = {(start + offset) % self.n_segments for offset in offsets}
        return sum(
            1 << bit for bit in range(BITS) if bit * self.n_segments // BITS in segments
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, mask of matching bits) for each key chain mismatch pattern within budget."""
        chain = range(self.key_chain)
        return [
            (start, self.mask(start, set(chain) - set(mismatches)))
            for mismatches in combinations(chain, self.budget(self.key_chain))
            if all(
                distance <= self.budget(offset + 1)
                for distance, offset in enumerate(mismatches, start=1)
            )
            for start in range(self.n_segments)
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start segment, budget) for the longest chain of each budget, excluding the full ring."""
        starts = range(self.n_segments)
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in starts], np.uint64
                ),
                self.budget(length),
            )
            for length in range(1, self.n_segments)
            if self.budget(length) < self.budget(length + 1)
        ]


def simhash(text_column: str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Duplicate
    shingles count each time. A shorter text is a single shingle, and a text with no words has fingerprint 0.
    """
    return make_batch_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )(clean_text(text_column))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: RingSettings = RingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 2048,
) -> DataFrame:
    """Return each row's id and hex ``fingerprint``, with its group's ``component_id`` and ``n_members``.

    Documents match if their fingerprints are within ``ring.max_distance``. A group is a connected
    component of matches, identified by its minimum id. Null and empty texts have fingerprint 0 and
    are matched normally. Duplicate rows are preserved. Sharing an id does not make rows match, and
    a group whose ids are all null has a null ``component_id``. Other columns are not read.

    Args:
        block_size: the approximate number of fingerprints per comparison block within a join key.
    """
    members = _assign_groups(
        docs, shingle_words, ring, id_column, text_column, block_size
    )
    return members.select(
        col("document.id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        col("first.id").alias("component_id"),
        "n_members",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: RingSettings = RingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the text, and
    then arbitrarily.
    """
    members = _assign_groups(
        docs, shingle_words, ring, id_column, text_column, block_size
    )
    join_key = unique_column_name(docs, "_document")
    canonical_keys = (
        members.filter(col("document") == col("first"))
        .select(col("document").alias(join_key))
        .distinct()
    )
    distinct_docs = docs.withColumn(
        join_key, document_key(id_column, text_column)
    ).dropDuplicates([join_key])
    return distinct_docs.join(canonical_keys, join_key, "semi").drop(join_key)


def link_fingerprints(
    fingerprints: DataFrame, ring: RingSettings, block_size: int
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values, with the same connectivity as all matching pairs.

    Each task merges its matches locally and emits one edge per fingerprint rather than one per pair.
    Fingerprints under a hot key are split into blocks, and each block pair is compared in its own ``cell``.
    """
    keys_sql = ", ".join(
        f"struct({start} AS start, xxhash64({key_index}, fingerprint & {np.uint64(mask).view(np.int64)}L) AS key)"
        for key_index, (start, mask) in enumerate(ring.keys())
    )
    keyed = fingerprints.selectExpr("fingerprint", f"inline(array({keys_sql}))")
    block_counts = keyed.groupBy("key").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_block = col("other_block")
    cells = (
        keyed.join(
            broadcast_if_small(block_counts.filter(col("n_blocks") > 1)), "key", "left"
        )
        .withColumn("other_block", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            xxhash64(
                "key", least(block, other_block), greatest(block, other_block)
            ).alias("cell"),
            "start",
            "fingerprint",
        )
    )
    chains = ring.chains()
    max_distance = ring.max_distance
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            lambda batches: (
                _link_within_cells(batch, chains, max_distance)
                for batch in rebatch_by_group(batches, "cell")
            ),
            "one bigint, other bigint",
        )
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    ring: RingSettings,
    id_column: str,
    text_column: str,
    block_size: int,
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group's ``first`` key and ``n_members``."""
    doc_key = document_key(id_column, text_column).alias("document")
    with working_tables(docs.sparkSession) as persist_result:
        rows = materialize_parquet(
            docs.select(
                doc_key, simhash(text_column, shingle_words).alias("fingerprint")
            )
        )
        fingerprints = materialize_parquet(
            rows.groupBy("fingerprint").agg(
                F.min("document").alias("first"), F.count("*").alias("n_rows")
            )
        )
        roots = connected_components(
            link_fingerprints(fingerprints, ring, block_size)
        ).toDF("fingerprint", "root")
        fingerprint_roots = materialize_parquet(
            fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        groups = materialize_parquet(
            fingerprint_roots.groupBy("root").agg(
                F.min("first").alias("first"), F.sum("n_rows").alias("n_members")
            )
        )
        rows_with_roots = salted_join(
            rows, fingerprint_roots.drop("first"), "fingerprint", "n_rows"
        )
        return persist_result(
            salted_join(rows_with_roots, groups, "root", "n_members").drop(
                "root", "n_rows"
            )
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary())
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(text_indices, minlength=len(texts))

    starts = np.flatnonzero(
        np.arange(len(words)) + shingle_words <= np.cumsum(n_words)[text_indices]
    )
    full_shingles = pc.binary_join_element_wise(
        *(words.take(starts + offset) for offset in range(shingle_words)), b" "
    )
    is_short = (n_words > 0) & (n_words < shingle_words)
    short_shingles = pc.binary_join(
        list_array(words.filter(is_short[text_indices]), n_words[is_short]), b" "
    )
    shingles = pa.concat_arrays([full_shingles, short_shingles]).to_numpy(
        zero_copy_only=False
    )
    text_indices = np.append(text_indices[starts], np.flatnonzero(is_short))

    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices << 8 | byte, minlength=len(texts) << 8).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _link_within_cells(
    cells: pa.RecordBatch, chains: list[tuple[np.ndarray, int]], max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each cell and link each to the minimum of its local component."""
    cell_starts = np.flatnonzero(run_start_mask(cells["cell"].to_numpy()))
    sizes = np.diff(cell_starts, append=len(cells))
    cells = cells.filter(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    cell_ends = np.repeat(np.cumsum(sizes), sizes)
    chain_starts = cells["start"].to_numpy()
    unique_fingerprints, nodes = np.unique(
        cells["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = unique_fingerprints.view(np.uint64)[nodes]
    roots = np.arange(len(unique_fingerprints))

    rows = np.arange(len(cells))
    for offset in count(1):
        rows = rows[rows + offset < cell_ends[rows]]
        if not len(rows):
            break
        candidates = rows
        diff_bits = bits[rows] ^ bits[rows + offset]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[chain_starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        union_components(roots, nodes[matches], nodes[matches + offset])

    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "one": unique_fingerprints[is_non_root],
            "other": unique_fingerprints[roots[is_non_root]],
        }
    )
