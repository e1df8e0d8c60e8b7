"""Stages of an exact Jaccard similarity self-join on word sets, using prefix filtering.

Words are ordered globally, rarest first. Two sets that meet the threshold must share a word among
the first few of each, their *prefixes*. Each set is therefore added to one posting list per prefix
word, and only postings in the same list are compared. Three filters, none of which produces false
negatives, prune candidates before the words themselves are compared:

- length: the ratio of the smaller set's size to the larger's is at least the threshold;
- position: enough words remain, from the shared word onwards, to reach the required overlap;
- bitmap: the Hamming distance of the 128-bit parity sketches is within the allowed symmetric difference.

The join only checks whether a set has a match, so a posting stops probing at its first. Candidate
pairs are never shuffled, and the cost of a near-duplicate group is linear in its size.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), and Sandes et
al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from twofold.llm.batches import (
    binary_array,
    concat_ranges,
    run_start_mask,
    rebatch_by_group,
)
from twofold.llm.texts import joined_bytes
from twofold.runtime import broadcast_if_small, materialize_parquet

# Fixed-size summary of a set: the sum of its word hashes, its parity sketch and its word count.
SUMMARY = np.dtype(
    [("digest", "<u8"), ("sketch_low", "<u8"), ("sketch_high", "<u8"), ("size", "<i4")]
)

_POSTING = np.dtype(
    [
        ("word", "<i4"),
        ("summary", f"V{SUMMARY.itemsize}"),
        ("position", "<i4"),
        ("previous", "<i4"),
    ]
)
_POSTINGS_PER_BUCKET = 100_000
_BUCKETS_PER_TASK = 4

_PAIRS_PER_BATCH = 1 << 17
_MIN_BLOCK_SIZE = 256
_TEXT_BYTES_PER_POSTING = 512

# A posting with this many candidates passing the filters is treated as part of a near-duplicate group.
_DENSE_GROUP_THRESHOLD = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """A similarity threshold stored as a fraction, so that all bounds use exact integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        """Create a threshold from a decimal such as 0.8."""
        if not 0.01 <= threshold <= 1:
            raise ValueError(
                f"A Jaccard threshold lies between 0.01 and 1, but got {threshold}."
            )
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set."""
        return -(-size * self.numerator // self.denominator)

    def greatest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares no word before ``position``."""
        return (size - position) * (
            self.numerator + self.denominator
        ) // self.numerator - size

    def greatest_difference(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return (
            combined_size
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a shared word with any matching set."""
        return size - self.least_partner(size) + 1

    def holds(self, left: frozenset, right: frozenset) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        return (
            overlap * self.denominator
            >= (len(left) + len(right) - overlap) * self.numerator
        )


def filter_postings(
    sets: DataFrame, jaccard: JaccardThreshold, block_size: int
) -> DataFrame:
    """Return ``word, summary, position`` for postings with a candidate match, without reading any text.

    ``sets`` is the materialized output of :func:`twofold.llm.word_sets.summarize_word_sets`, including duplicates.
    For every matching pair, both postings for the first shared word are returned, possibly more than once.
    """
    common_prefixes = sets.filter(F.size("common") > 0).selectExpr(
        "summary", "common", "int(length(rare) / 4) AS n_rare"
    )
    common_postings = materialize_parquet(
        common_prefixes.distinct()
        .select("*", posexplode("common").alias("offset", "word"))
        .selectExpr(
            "word",
            "summary",
            "n_rare + offset AS position",
            "ifnull(get(common, offset - 1), -1) AS previous",
        )
    )
    long_lists = _find_long_lists(common_postings, lit(1), F.min("summary"), block_size)
    candidates = _search_posting_lists(
        common_postings,
        long_lists,
        partial(_screen_candidates, jaccard=jaccard),
        "position int",
    )
    return candidates.unionByName(_search_rare_lists(sets, jaccard))


def verify_matches(
    postings: DataFrame, jaccard: JaccardThreshold, block_size: int
) -> DataFrame:
    """Return each ``line`` that matches a lower-numbered line, with one such match as ``partner``.

    ``postings`` is the output of :func:`filter_postings` plus each set's ``line`` number and ``text``.
    It is scanned more than once. The block size is capped at the average workload per task.
    """
    weight = 1 + octet_length("text") / _TEXT_BYTES_PER_POSTING
    n_tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_task = max(
        (postings.agg(F.sum(weight)).first()[0] or 0) / n_tasks, _MIN_BLOCK_SIZE
    )
    matches = _search_posting_lists(
        postings.select("word", "summary", "position", "line", "text"),
        _find_long_lists(
            postings,
            weight,
            min_by("summary", "line"),
            min(weight_per_task, block_size),
        ),
        partial(_verify_candidates, jaccard=jaccard),
        "line bigint, partner bigint",
    )
    return matches.groupBy("line").agg(F.min("partner").alias("partner"))


def _search_rare_lists(sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Screen the posting lists of rare words. Each fits in one block, so they are bucketed without splitting.

    A posting is smaller than the per-row overhead, so postings are packed by bucket for the shuffle.
    """
    n_postings = (sets.agg(F.sum(length("rare"))).first()[0] or 0) // 4
    n_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(n_postings / _POSTINGS_PER_BUCKET), _BUCKETS_PER_TASK * n_tasks
    )

    def pack_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.take(pc.index_in(pc.unique(batch["summary"]), batch["summary"]))
        words = np.frombuffer(joined_bytes(batch["rare"]), "<i4")
        lengths = pc.binary_length(batch["rare"]).to_numpy() // 4
        row_ids = np.repeat(np.arange(len(batch)), lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        order = np.argsort(words % n_buckets)
        postings = np.empty(len(words), _POSTING)
        postings["word"], postings["position"] = words[order], positions[order]
        postings["summary"] = np.frombuffer(
            joined_bytes(batch["summary"]), _POSTING["summary"]
        ).take(row_ids[order])
        postings["previous"] = np.where(positions > 0, np.roll(words, 1), -1)[order]
        buckets, sizes = np.unique(postings["word"] % n_buckets, return_counts=True)
        return pa.record_batch(
            {"bucket": buckets, "postings": binary_array(postings, sizes)}
        )

    def screen_bucket(packed: pa.Table) -> pa.Table:
        postings = np.frombuffer(
            joined_bytes(packed["postings"].combine_chunks()), _POSTING
        )
        digests = postings["summary"].view(SUMMARY)["digest"]
        postings = postings.take(
            np.argsort(postings["word"].astype(np.uint64) << 33 | digests >> 31)
        )
        postings = postings.compress(
            run_start_mask(postings.view(f"S{_POSTING.itemsize}"))
        )
        int_columns = {name: postings[name] for name in ("position", "previous")}
        cells = pa.record_batch(
            {
                "cell": postings["word"],
                "summary": binary_array(postings["summary"]),
                **int_columns,
            }
        )
        return pa.table(_screen_candidates(cells, jaccard)).rename_columns(
            {"cell": "word"}
        )

    packed = sets.select("summary", "rare").mapInArrow(
        lambda batches: map(pack_postings, batches), "bucket int, postings binary"
    )
    return materialize_parquet(
        packed.groupBy("bucket").applyInArrow(
            screen_bucket, "word int, summary binary, position int"
        )
    )


def _find_long_lists(
    postings: DataFrame, weight: Column, first_summary: Column, block_size: float
) -> DataFrame:
    """Return the posting lists that must be split into ``n_blocks``, with their ``length`` and ``first`` set."""
    list_stats = postings.groupBy("word").agg(
        ceil(F.sum(weight) / block_size).alias("n_blocks"),
        count("*").alias("length"),
        first_summary.alias("first"),
    )
    return broadcast_if_small(list_stats.filter(col("n_blocks") > 1))


def _search_posting_lists(
    postings: DataFrame,
    long_lists: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    result_schema: str,
) -> DataFrame:
    """Search each posting's list for a match, with at most two blocks per cell (comparison group).

    A posting in a long list first probes its own block, with the list's first set replicated to every block.
    This resolves most of a near-duplicate group. Only unmatched postings then probe all blocks.
    """

    def run_kernel(assigned: DataFrame, salt: Column, *role_columns: str) -> DataFrame:
        cell_key = (shiftleft(salt.cast("bigint"), 32) + col("word")).alias("cell")
        cells = assigned.select(
            cell_key, *postings.drop("word").columns, *role_columns
        ).repartition("cell")
        matches = cells.sortWithinPartitions("cell").mapInArrow(
            lambda batches: map(kernel, rebatch_by_group(batches, "cell")),
            f"cell bigint, summary binary, {result_schema}",
        )
        return materialize_parquet(
            matches.withColumn("word", pmod("cell", lit(1 << 32)).cast("int")).drop(
                "cell"
            )
        )

    if long_lists.isEmpty():
        return run_kernel(postings, lit(0))

    def hash_to_block(count_column: str) -> Column:
        return coalesce(pmod(xxhash64("summary"), col(count_column)), lit(0))

    def list_blocks(count_column: str) -> Column:
        return sequence(lit(0), col(count_column) - 1)

    block_ids = when(col("summary") == col("first"), list_blocks("n_blocks")).otherwise(
        array(hash_to_block("n_blocks"))
    )
    local_matches = run_kernel(
        postings.join(long_lists, "word", "left").withColumn(
            "block", explode(block_ids)
        ),
        col("block"),
    )

    skewed_postings = postings.join(long_lists, "word")
    unmatched = materialize_parquet(
        skewed_postings.join(local_matches, ["word", "summary"], "anti")
    )
    n_probe_blocks = ceil(count("*") * F.max("n_blocks") / F.max("length")).alias(
        "n_parties"
    )
    probe_block_counts = broadcast_if_small(
        unmatched.groupBy("word").agg(n_probe_blocks)
    )
    probe_side = unmatched.join(probe_block_counts, "word").withColumns(
        {"party": hash_to_block("n_parties"), "seeks": lit(True)}
    )
    build_side = skewed_postings.join(probe_block_counts, "word").withColumns(
        {"block": hash_to_block("n_blocks"), "seeks": lit(False)}
    )
    replicated = probe_side.withColumn(
        "block", explode(list_blocks("n_blocks"))
    ).unionByName(build_side.withColumn("party", explode(list_blocks("n_parties"))))
    return local_matches.unionByName(
        run_kernel(replicated, col("party") * col("n_blocks") + col("block"), "seeks")
    )


def _screen_candidates(
    cells: pa.RecordBatch, jaccard: JaccardThreshold
) -> pa.RecordBatch:
    """Return the postings that need exact verification.

    A pair that also shares its previous word appears in that word's list and is handled there.
    A posting with many such pairs is still accepted early, to avoid scanning an entire dense group.
    """
    previous = cells["previous"].to_numpy()
    match_indices = np.full(len(cells), -1)
    scores = np.zeros(len(cells), np.int64)
    for left, right in _iter_candidate_pairs(cells, jaccard, match_indices):
        same_previous = (previous[left] == previous[right]) & (previous[left] >= 0)
        np.add.at(scores, left, np.where(same_previous, 1, _DENSE_GROUP_THRESHOLD))
        accepted = scores[left] >= _DENSE_GROUP_THRESHOLD
        match_indices[left[accepted]] = right[accepted]
    return cells.select(["cell", "summary", "position"]).filter(match_indices >= 0)


def _verify_candidates(
    cells: pa.RecordBatch, jaccard: JaccardThreshold
) -> pa.RecordBatch:
    """Return the postings whose word set meets the Jaccard threshold with an earlier line."""
    line_ids = cells["line"].to_numpy()
    texts = pc.utf8_lower(cells["text"]).cast(pa.binary())
    get_word_set = lru_cache(2048)(lambda row: frozenset(texts[row].as_py().split()))
    match_indices = np.full(len(cells), -1)
    for left, right in _iter_candidate_pairs(cells, jaccard, match_indices):
        is_earlier = line_ids[right] < line_ids[left]
        for probe, candidate in zip(
            left[is_earlier].tolist(), right[is_earlier].tolist()
        ):
            if match_indices[probe] < 0 and jaccard.holds(
                get_word_set(probe), get_word_set(candidate)
            ):
                match_indices[probe] = candidate
    return (
        cells.select(["cell", "summary", "line"])
        .append_column("partner", line_ids[match_indices])
        .filter(match_indices >= 0)
    )


def _iter_candidate_pairs(
    cells: pa.RecordBatch, jaccard: JaccardThreshold, match_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-cell rows that pass all filters, scanning a growing window per probe row.

    A row stops probing once the caller records a match for it in ``match_indices``. Without a
    ``seeks`` column, every row is on both the probe side and the build side.
    """
    summaries = np.frombuffer(joined_bytes(cells["summary"]), SUMMARY)
    position = cells["position"].to_numpy()
    size = summaries["size"].astype(np.int64)
    sketch_low = summaries["sketch_low"].copy()
    sketch_high = summaries["sketch_high"].copy()
    cell_key = np.cumsum(run_start_mask(cells["cell"].to_numpy())) << 40
    max_match_size = jaccard.greatest_partner(size, position)

    has_lines = "line" in cells.column_names
    probe_rows = build_rows = (
        np.lexsort((cells["line"].to_numpy(), cell_key | size))
        if has_lines
        else np.argsort(cell_key | size)
    )
    if "seeks" in cells.column_names:
        is_probe = cells["seeks"].to_numpy(zero_copy_only=False)[probe_rows]
        probe_rows = probe_rows[is_probe]
        build_rows = build_rows[~is_probe]
    build_keys = cell_key[build_rows] | size[build_rows]
    start = np.searchsorted(
        build_keys, cell_key[probe_rows] | jaccard.least_partner(size[probe_rows])
    )
    stop = np.searchsorted(
        build_keys, cell_key[probe_rows] | max_match_size[probe_rows], "right"
    )

    window_size = _DENSE_GROUP_THRESHOLD
    while (active := (start < stop) & (match_indices[probe_rows] < 0)).any():
        probe_rows = probe_rows[active]
        start = start[active]
        stop = stop[active]
        window_size = min(2 * window_size, _PAIRS_PER_BATCH // len(probe_rows) + 1)
        n_candidates = np.minimum(stop - start, window_size)
        left = np.repeat(probe_rows, n_candidates)
        right = build_rows[concat_ranges(start, n_candidates)]
        eligible = (size[left] <= max_match_size[right]) & (left != right)
        left, right = left[eligible], right[eligible]
        hamming_distance = np.bitwise_count(
            sketch_low[left] ^ sketch_low[right]
        ) + np.bitwise_count(sketch_high[left] ^ sketch_high[right])
        pair_indices = np.flatnonzero(
            hamming_distance <= jaccard.greatest_difference(size[left] + size[right])
        )
        pair_indices = pair_indices[
            summaries[left[pair_indices]] != summaries[right[pair_indices]]
        ]
        yield left[pair_indices], right[pair_indices]
        start += n_candidates
