"""Level-wise tree training for large tables, using one Spark aggregation per level.

Each task computes the left child's row count and target sum for every candidate split of a node, and
Spark merges these partial aggregates. Each node uses the split with the largest variance reduction; for
a 0/1 target, variance is half the Gini impurity. Only the smaller child of each split is aggregated, and
the larger is derived by histogram subtraction (parent minus sibling). The exception is a forest with
many features, where it is cheaper to aggregate both children over just their sampled features.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from twofold.models.binned_rows import BinnedRows, Block, get_feature_attributes
from twofold.models.packing import FeaturePacking
from twofold.settings import ModelSettings

# Pickle this module by value, so executors need NumPy and PyArrow installed, but not Twofold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this row count, MLlib's own fit takes only a minute or two with the default settings.
MIN_ROWS = 50_000

# Limits on task memory: features per row, and histogram cells (nodes * features * bins) per pass.
MAX_FEATURES = 1_024
MAX_CELLS = 4_000_000

# Number of packed blocks a forest aggregates per batch. Blocks that need unpacking are processed one at a time.
_MAX_CONCURRENT_BLOCKS = 8

# Maximum number of partial aggregates that one process should have to merge.
_FAN_IN = 64

# The margins' lineage includes all earlier trees until a checkpoint truncates it.
_TREES_PER_CHECKPOINT = 20

# Rows with up to this many copies get their bootstrap weight from a table indexed by a 16-bit random number.
_MAX_LOOKUP_COPIES = 16

# Near the root, where nodes are few, a forest routes 64 rows at a time using bitsets (one bit per row and split).
_MAX_BITWISE_LEVELS = 7
_MAX_SPLITS_AS_BITS = 4_096


class Level(NamedTuple):
    """The nodes at one depth. The children of node ``i`` are ``2 * i`` and ``2 * i + 1`` of the next level.

    A row goes right if its bin index for ``feature`` exceeds ``border``. An unsplit node has zero
    ``gain`` and sends all rows left. ``sums`` holds each child's row count and target sum.
    """

    feature: np.ndarray
    border: np.ndarray
    gain: np.ndarray
    sums: np.ndarray | None


class Tree(NamedTuple):
    """A tree's levels, root first, and the sum of squared targets for each child of the last level."""

    levels: Sequence[Level]
    squares: np.ndarray


class _BoostedBlock(NamedTuple):
    """A block with each row's cumulative margin and the block's contribution to the latest tree's ``squares``."""

    block: Block
    margins: np.ndarray | None = None
    squares: np.ndarray | None = None

    def targets(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return -1/+1 labels for the first tree, and the negative gradient of the logistic loss for later trees."""
        signs = 2.0 * self.block.labels[rows] - 1
        return (
            signs
            if self.margins is None
            else 4 * signs / (1 + np.exp(2 * signs * self.margins[rows]))
        )


class _BaggedBlock:
    """A block with precomputed bootstrap sampling and routing data, shared by all trees in a pass."""

    def __init__(
        self, block: Block, packing: FeaturePacking, poisson_table: np.ndarray
    ):
        self.block = block
        self.packing = packing
        self.times_drawn = poisson_table
        self.n_tabled = np.count_nonzero(block.copies <= _MAX_LOOKUP_COPIES)
        table_rows = np.minimum(block.copies, _MAX_LOOKUP_COPIES).astype(np.intp) - 1
        self.table_starts = table_rows * poisson_table.shape[1]
        self.least_drawn = np.array(
            [counts.searchsorted(np.uint8(1)) for counts in poisson_table], np.uint16
        )[table_rows]
        bins = packing.unpack(block.codes)
        self.sides = None
        if packing.n_splits <= _MAX_SPLITS_AS_BITS:
            split_bitsets = np.zeros(
                (packing.n_splits, 8 * math.ceil(len(block.labels) / 64)), np.uint8
            )
            for feature, border in np.argwhere(
                packing.splits < packing.n_splits - 1
            ).tolist():
                bits = np.packbits(bins[feature] > border)
                split_bitsets[packing.splits[feature, border], : len(bits)] = bits
            self.sides = split_bitsets.view(np.uint64)

    @cached_property
    def bins(self) -> np.ndarray:
        """Unpacked bin indices of shape (rows, features)."""
        return self.packing.unpack(self.block.codes).T.copy()

    def draw(
        self, seed: Sequence[int], levels: Sequence[Level], wanted: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices, node indices and weights of a tree's bootstrap sample.

        If ``wanted`` is given, only rows that reach those nodes are returned.
        """
        codes = self.block.codes
        copies = self.block.copies
        bit_generator = np.random.PCG64([*seed, *self.block.key])
        random_values = bit_generator.random_raw(len(copies) // 4 + 1).view("<u2")[
            : len(copies)
        ]
        bitwise_levels = [] if self.sides is None else levels[:_MAX_BITWISE_LEVELS]
        remaining_levels = levels[len(bitwise_levels) :]
        is_sampled = random_values >= self.least_drawn
        nodes, node_bitsets = self._descend_by_bits(bitwise_levels)
        if wanted is not None and not remaining_levels:
            is_sampled &= self._in_any(node_bitsets[wanted]).view(bool)
        rows = np.flatnonzero(is_sampled)
        nodes = _route_rows(
            self.packing,
            codes,
            rows,
            _take(nodes, rows).astype(np.intp),
            remaining_levels,
        )
        if wanted is not None and remaining_levels:
            selected = np.flatnonzero(
                _take(_child_positions(wanted, levels) >= 0, nodes)
            )
            rows = _take(rows, selected)
            nodes = _take(nodes, selected)
        weights = _take(
            self.times_drawn,
            _take(self.table_starts, rows) + _take(random_values, rows),
        ).astype(float)
        n_lookup_rows = rows.searchsorted(self.n_tabled)
        if n_lookup_rows < len(rows):
            frequent_row_weights = np.random.Generator(bit_generator).poisson(
                copies[self.n_tabled :]
            )
            weights[n_lookup_rows:] = frequent_row_weights[
                rows[n_lookup_rows:] - self.n_tabled
            ]
        return rows, nodes, weights

    def _descend_by_bits(
        self, levels: Sequence[Level]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows through ``levels`` and return each row's node index and each node's bitset of rows."""
        nodes = np.zeros(len(self.block.labels), np.uint8)
        bitsets = ~np.zeros((1, math.ceil(len(nodes) / 64)), np.uint64)
        for level in levels:
            children = np.empty((2 * len(bitsets), bitsets.shape[1]), np.uint64)
            np.bitwise_and(
                bitsets,
                self.sides[self.packing.splits[level.feature, level.border]],
                out=children[1::2],
            )
            np.bitwise_xor(bitsets, children[1::2], out=children[::2])
            nodes += nodes
            nodes += self._in_any(children[1::2])
            bitsets = children
        return nodes, bitsets

    def _in_any(self, bitsets: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.bitwise_or.reduce(bitsets).view(np.uint8), count=len(self.block.labels)
        )


def should_grow_levelwise(train_df: DataFrame, settings: ModelSettings) -> bool:
    """Return whether to train level-wise.

    Requires enough rows to benefit, no nominal features, and a per-level histogram that fits in task memory.
    """
    if "nominal" in get_feature_attributes(train_df) or train_df.count() < MIN_ROWS:
        return False
    n_features = train_df.select("features").first().features.size
    return (
        0 < n_features <= MAX_FEATURES
        and _histogram_size(n_features, settings.max_bins, settings.max_depth)
        <= MAX_CELLS
    )


def trees_per_pass(packing: FeaturePacking, n_tried: int, max_depth: int) -> int:
    """Return how many of a forest's trees can be grown together within ``MAX_CELLS``, with a minimum of one."""
    if _counts_all_features(packing, n_tried):
        return max(MAX_CELLS // _histogram_size(packing.n_splits, 1, max_depth - 1), 1)
    return max(
        MAX_CELLS // _histogram_size(n_tried, packing.splits.shape[1], max_depth), 1
    )


def grow_bagged_trees(
    binned: BinnedRows, tree_ids: Sequence[int], n_tried: int, max_depth: int, seed: int
) -> list[Tree]:
    """Grow trees on bootstrap samples, considering ``n_tried`` randomly sampled features at each node.

    Each copy of a row has a Poisson(1) weight, so a single Poisson draw covers all its copies. Sampling
    is deterministic given the seed, the tree and the block or level, so samples are not stored between passes.
    """
    seed, packing = seed % 2**64, binned.packing
    use_all_features, (n_features, n_bins) = (
        _counts_all_features(packing, n_tried),
        packing.splits.shape,
    )

    def sample_features(tree_id: int, depth: int) -> np.ndarray:
        features = np.tile(np.arange(n_features), (2**depth, 1))
        return np.random.default_rng([seed, 0, tree_id, depth]).permuted(
            features, axis=1
        )[:, :n_tried]

    def aggregate_all_features(
        blocks: list[_BaggedBlock],
        tree_id: int,
        levels: list[Level],
        wanted: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        node_offsets = 2 * _child_positions(wanted, levels)
        block_arrays = []
        for bagged in blocks:
            rows, nodes, weights = bagged.draw([seed, 1, tree_id], levels, wanted)
            group_ids = _take(node_offsets, nodes) + _take(bagged.block.labels, rows)
            block_arrays.append(
                (bagged.block.codes.take(rows, axis=1, mode="wrap"), group_ids, weights)
            )
        codes, group_ids, weights = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*block_arrays)
        )
        counts += _left_sums(
            packing, codes, group_ids, 2 * len(wanted), [weights]
        ).reshape(counts.shape)

    def aggregate_sampled_features(
        blocks: list[_BaggedBlock],
        tree_id: int,
        levels: list[Level],
        features: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        for bagged in blocks:
            rows, nodes, weights = bagged.draw([seed, 1, tree_id], levels, None)
            row_offsets = rows * n_features
            cell_offsets = (2 * nodes + _take(bagged.block.labels, rows)) * n_bins
            for feature, histogram in zip(features, counts):
                indices = _take(feature, nodes)
                indices += row_offsets
                np.add.at(
                    histogram, cell_offsets + _take(bagged.bins, indices), weights
                )

    def aggregate_partition(
        active_trees: dict[int, tuple], part: Iterable[Block]
    ) -> Iterator[tuple[int, np.ndarray]]:
        poisson_table = _poisson_lookup_table()
        args_by_tree = {}
        for tree_id, (levels, wanted) in active_trees.items():
            if use_all_features:
                args_by_tree[tree_id] = (
                    levels,
                    wanted,
                    np.zeros((len(wanted), 2, packing.n_splits)),
                )
            else:
                features = sample_features(tree_id, len(levels)).T.copy()
                args_by_tree[tree_id] = (
                    levels,
                    features,
                    np.zeros((n_tried, 2 ** len(levels) * 2 * n_bins)),
                )
        for blocks in batched(part, _MAX_CONCURRENT_BLOCKS if use_all_features else 1):
            bagged_blocks = [
                _BaggedBlock(block, packing, poisson_table) for block in blocks
            ]
            for tree_id, args in args_by_tree.items():
                (
                    aggregate_all_features
                    if use_all_features
                    else aggregate_sampled_features
                )(bagged_blocks, tree_id, *args)
        for tree_id, (_, _, counts) in args_by_tree.items():
            yield tree_id, _downcast_counts(counts)

    def split_from_sampled_counts(
        active_trees: dict[int, tuple], tree_counts: tuple[int, np.ndarray]
    ) -> tuple[int, Level]:
        tree_id, counts = tree_counts
        levels, _ = active_trees[tree_id]
        n_neg, n_pos = (
            counts.astype(float)
            .reshape(n_tried, -1, 2, n_bins)
            .cumsum(axis=-1)
            .transpose(2, 1, 0, 3)
        )
        return tree_id, _best_splits(
            np.stack([n_neg + n_pos, n_pos]),
            sample_features(tree_id, len(levels)),
            levels,
            max_depth,
        )

    def split_from_full_counts(
        tree_counts: tuple[int, np.ndarray],
    ) -> tuple[int, Level]:
        tree_id, counts = tree_counts
        levels, (n_neg, n_pos) = trees[tree_id], counts.astype(float).transpose(1, 0, 2)
        sums = _derive_sibling_sums(
            np.stack([n_neg + n_pos, n_pos]), parent_sums.pop(tree_id, None), levels
        )
        if len(levels) + 1 < max_depth:
            parent_sums[tree_id] = sums
        features = sample_features(tree_id, len(levels))
        indices = (
            packing.splits[features]
            + packing.n_splits * np.arange(len(features))[:, None, None]
        )
        return tree_id, _best_splits(
            sums.reshape(2, -1).take(indices, axis=1), features, levels, max_depth
        )

    trees = {tree_id: [] for tree_id in tree_ids}
    parent_sums = {}
    while active_trees := {
        tree_id: (_routing_levels(levels), _smaller_children(levels))
        for tree_id, levels in trees.items()
        if _can_grow(levels, max_depth)
    }:
        counts_rdd = binned.blocks.mapPartitions(
            partial(aggregate_partition, active_trees)
        ).reduceByKey(partial(np.add, dtype=np.int64))
        if use_all_features:
            new_levels = map(
                split_from_full_counts, counts_rdd.mapValues(_downcast_counts).collect()
            )
        else:
            new_levels = counts_rdd.map(
                partial(split_from_sampled_counts, active_trees)
            ).collect()
        for tree_id, level in new_levels:
            trees[tree_id].append(level)
    return [Tree(levels, levels[-1].sums[1]) for levels in trees.values()]


def grow_boosted_trees(
    binned: BinnedRows, weights: Sequence[float], max_depth: int
) -> list[Tree]:
    """Grow one tree per weight on all rows and features, fitting each to the pseudo-residuals of earlier trees."""
    rdd = binned.blocks.map(_BoostedBlock)
    packing = binned.packing
    trees = []
    aggregate_root = partial(_node_sums, packing, [], _smaller_children([]))

    def aggregate_squares_and_next_root(part: Sequence[_BoostedBlock]) -> np.ndarray:
        return np.append(sum(boosted.squares for boosted in part), aggregate_root(part))

    try:
        root_sums = _total(rdd, aggregate_root)
        for weight in weights:
            levels = _grow_on_all_rows(
                rdd, packing, root_sums.reshape(2, 1, -1), max_depth
            )
            previous_rdd, rdd = rdd, rdd.map(
                partial(_add_tree, packing, levels, weight)
            )
            rdd.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if trees and len(trees) % _TREES_PER_CHECKPOINT == 0:
                    rdd.checkpoint()
                squares, root_sums = np.split(
                    _total(rdd, aggregate_squares_and_next_root), [2 ** len(levels)]
                )
                trees.append(Tree(levels, squares))
            finally:
                previous_rdd.unpersist()
    finally:
        rdd.unpersist()
    return trees


def _counts_all_features(packing: FeaturePacking, n_tried: int) -> bool:
    """Return whether aggregating all features for the smaller child is cheaper than sampled features for both."""
    return (
        len(packing.codes_per_column) <= 2 * n_tried
        and packing.n_splits <= 4 * n_tried * packing.splits.shape[1]
    )


def _poisson_lookup_table() -> np.ndarray:
    """Build a Poisson inverse CDF table, indexed by copy count minus 1 and a uniform 16-bit random number."""
    means = np.arange(1.0, _MAX_LOOKUP_COPIES + 1)[:, None]
    counts = np.arange(4 * _MAX_LOOKUP_COPIES, dtype=np.uint8)
    pmf = (
        np.exp(-means) * means**counts / np.cumprod(np.maximum(counts, 1), dtype=float)
    )
    frequencies = np.diff(np.round(2**16 * pmf.cumsum(axis=1)).astype(int), prepend=0)
    return np.stack([np.repeat(counts, repeats) for repeats in frequencies])


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    max_count = int(counts.max())
    return counts.astype(
        np.min_scalar_type(max_count) if max_count < 2**32 else np.int64
    )


def _grow_on_all_rows(
    rdd: RDD, packing: FeaturePacking, sums: np.ndarray, max_depth: int
) -> list[Level]:
    levels = []
    features = np.arange(len(packing.splits))
    while True:
        left = sums.take(packing.splits, axis=-1)
        levels.append(
            _best_splits(
                left, np.broadcast_to(features, left.shape[1:3]), levels, max_depth
            )
        )
        if not _can_grow(levels, max_depth):
            return levels
        smaller_sums = _total(
            rdd,
            partial(
                _node_sums, packing, _routing_levels(levels), _smaller_children(levels)
            ),
        )
        sums = _derive_sibling_sums(smaller_sums, sums, levels)


def _smaller_children(levels: Sequence[Level]) -> np.ndarray:
    """Return the nodes to aggregate next: the root, or the child with fewer rows of each split in the last level."""
    if not levels:
        return np.array([0])
    split_nodes = np.flatnonzero(levels[-1].gain)
    return 2 * split_nodes + levels[-1].sums[0].reshape(-1, 2)[split_nodes].argmin(
        axis=1
    )


def _derive_sibling_sums(
    smaller_sums: np.ndarray, parent_sums: np.ndarray | None, levels: Sequence[Level]
) -> np.ndarray:
    """Compute the sums for all children of the last level by histogram subtraction.

    The left child of an unsplit node inherits its parent's sums.
    """
    if not levels:
        return smaller_sums
    smaller = _smaller_children(levels)
    sums = np.zeros((2, 2 ** len(levels), smaller_sums.shape[-1]))
    sums[:, ::2] = parent_sums
    sums[:, smaller], sums[:, smaller ^ 1] = (
        smaller_sums,
        parent_sums[:, smaller // 2] - smaller_sums,
    )
    return sums


def _child_positions(wanted: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """Map each child of the last level to its index in ``wanted``, or -1 if it is absent."""
    positions = np.full(2 ** len(levels), -1)
    positions[wanted] = np.arange(len(wanted))
    return positions


def _total(
    rdd: RDD, aggregate_fn: Callable[[list[_BoostedBlock]], np.ndarray]
) -> np.ndarray:
    def aggregate_partition(part: Iterable[_BoostedBlock]) -> list[np.ndarray]:
        part = list(part)
        return [aggregate_fn(part)] if part else []

    depth = max(math.ceil(math.log(rdd.getNumPartitions(), _FAN_IN)), 1)
    return rdd.mapPartitions(aggregate_partition).treeReduce(np.add, depth)


def _node_sums(
    packing: FeaturePacking,
    levels: Sequence[Level],
    wanted: np.ndarray,
    part: Sequence[_BoostedBlock],
) -> np.ndarray:
    """Return the left-child row counts and target sums for each ``wanted`` node and candidate split."""
    node_positions = _child_positions(wanted, levels)
    block_arrays = []
    for boosted in part:
        nodes = _route_from_root(packing, boosted.block, levels)
        rows = np.flatnonzero(_take(node_positions >= 0, nodes))
        group_ids = _take(node_positions, _take(nodes, rows))
        copies = _take(boosted.block.copies, rows).astype(float)
        block_arrays.append(
            (
                boosted.block.codes.take(rows, axis=1),
                group_ids,
                copies,
                copies * boosted.targets(rows),
            )
        )
    codes, group_ids, *stats = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*block_arrays)
    )
    return _left_sums(packing, codes, group_ids, len(wanted), stats)


def _left_sums(
    packing: FeaturePacking,
    codes: Sequence[np.ndarray],
    group_ids: np.ndarray,
    n_groups: int,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum each array in ``stats`` over the rows that go left, by group and candidate split."""
    sums = np.empty((len(stats), n_groups, packing.n_splits))
    cells = np.empty_like(group_ids)
    for column, n_codes in enumerate(packing.codes_per_column):
        np.multiply(group_ids, n_codes, out=cells)
        cells += codes[column]
        for values, out in zip(stats, sums):
            packing.left_sums(
                np.bincount(cells, values, n_groups * n_codes).reshape(-1, n_codes),
                column,
                out,
            )
    return sums


def _add_tree(
    packing: FeaturePacking,
    levels: Sequence[Level],
    weight: float,
    boosted: _BoostedBlock,
) -> _BoostedBlock:
    block, margins, _ = boosted
    leaves = _route_from_root(packing, block, levels)
    counts, target_sums = levels[-1].sums
    margin_updates = _take(weight * (target_sums / np.maximum(counts, 1)), leaves)
    squares = np.bincount(
        leaves, block.copies * boosted.targets(slice(None)) ** 2, len(counts)
    )
    return _BoostedBlock(
        block, margin_updates if margins is None else margins + margin_updates, squares
    )


def _best_splits(
    left: np.ndarray,
    candidate_features: np.ndarray,
    levels: Sequence[Level],
    max_depth: int,
) -> Level:
    """Build the next level by choosing the highest-gain split for each node.

    ``left`` holds the left-child row counts and target sums by node, candidate feature and border.
    """
    right = left[..., -1:] - left
    n_nodes = len(candidate_features)
    n_bins = left.shape[-1]
    left = left.reshape(2, n_nodes, -1)
    right = right.reshape(2, n_nodes, -1)
    gains = (left[1] * right[0] - right[1] * left[0]) ** 2
    denominators = left[0] * right[0] * (left[0] + right[0]) ** 2
    gains = np.divide(
        gains, denominators, out=np.zeros_like(gains), where=denominators > 0
    )

    nodes = np.arange(n_nodes)
    best = gains.argmax(axis=1)
    is_split = (gains[nodes, best] > np.finfo(float).eps) & (len(levels) < max_depth)
    if levels:
        is_split &= np.repeat(levels[-1].gain > 0, 2)
    best = np.where(is_split, best, n_bins - 1)
    child_sums = np.stack(
        [left[:, nodes, best], right[:, nodes, best]], axis=-1
    ).reshape(2, -1)
    borders = (best % n_bins).astype(np.min_scalar_type(n_bins))
    return Level(
        candidate_features[nodes, best // n_bins],
        borders,
        gains[nodes, best],
        child_sums,
    )


def _route_from_root(
    packing: FeaturePacking, block: Block, levels: Sequence[Level]
) -> np.ndarray:
    rows = np.arange(len(block.labels))
    return _route_rows(packing, block.codes, rows, np.zeros_like(rows), levels)


def _route_rows(
    packing: FeaturePacking,
    codes: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    levels: Sequence[Level],
) -> np.ndarray:
    """Route rows from the first of ``levels`` to the children of the last, updating ``nodes`` in place."""
    indices = np.empty_like(nodes)
    for level in levels:
        (packing.column[level.feature] * codes.shape[1]).take(
            nodes, out=indices, mode="wrap"
        )
        indices += rows
        row_codes = _take(codes, indices)
        np.multiply(nodes, packing.bins.shape[1], out=indices)
        indices += row_codes
        nodes += nodes
        nodes += _take(packing.bins[level.feature] > level.border[:, None], indices)
    return nodes


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat ``indices``, which are assumed to be in bounds."""
    return values.take(indices, mode="wrap")


def _routing_levels(levels: Sequence[Level]) -> list[Level]:
    """Strip the levels down to the data that tasks need to route rows."""
    return [level._replace(gain=level.gain > 0, sums=None) for level in levels]


def _can_grow(levels: Sequence[Level], max_depth: int) -> bool:
    return not levels or (len(levels) < max_depth and levels[-1].gain.any())


def _histogram_size(n_features: int, n_bins: int, max_depth: int) -> int:
    return 2 ** max(max_depth - 1, 0) * n_features * n_bins
