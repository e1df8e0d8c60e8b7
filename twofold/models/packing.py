"""Pack the bin indices of several features into one byte, so that a single histogram covers all of them."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and PyArrow installed, but not Twofold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODES_PER_BYTE = 256


class FeaturePacking(NamedTuple):
    """Lookup tables for converting between feature bin indices and packed codes.

    For each feature, ``column`` is its packed column, ``bins`` maps codes to bin indices, and ``addends``
    holds each bin's contribution to a code. ``splits`` indexes candidate splits by feature and border.
    From a feature's last bin onward it holds the highest index, a sentinel split that sends every row left.
    """

    column: np.ndarray
    bins: np.ndarray
    addends: np.ndarray
    splits: np.ndarray
    codes_per_column: Sequence[int]

    @property
    def n_splits(self) -> int:
        return int(self.splits[0, -1]) + 1

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Encode bin indices of shape (rows, features) as codes of shape (packed columns, rows)."""
        codes = np.zeros((len(self.codes_per_column), len(bins)), self.addends.dtype)
        for column, addends, feature_bins in zip(self.column, self.addends, bins.T):
            codes[column] += addends.take(feature_bins)
        return codes

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        """Decode packed codes into bin indices of shape (features, rows)."""
        return np.stack(
            [bins.take(codes[column]) for column, bins in zip(self.column, self.bins)]
        )

    def left_sums(self, histogram: np.ndarray, column: int, out: np.ndarray) -> None:
        """Write the left-child sums of a packed column's splits to ``out``, given its (nodes, codes) histogram."""
        features = np.flatnonzero(self.column == column)
        feature_indices, borders = np.nonzero(self.splits[features] < self.n_splits - 1)
        if histogram.shape[-1] > _CODES_PER_BYTE:
            left = histogram.cumsum(axis=-1)[..., borders]
        else:
            left = histogram @ (
                self.bins[features[feature_indices], : histogram.shape[-1]].T <= borders
            ).astype(float)
        out[..., self.splits[features[feature_indices], borders]] = left
        if column == 0:
            out[..., -1] = histogram.sum(axis=-1)


def find_last_conflicts(bins: np.ndarray) -> np.ndarray:
    """Return the index of each feature's nearest preceding conflicting feature, or -1 if there is none.

    Two features conflict if both have a nonzero bin index in the same row.
    """
    last_nonzero_feature = np.full(len(bins), -1, np.int32)
    conflicts = []
    for feature, feature_bins in enumerate(bins.T):
        rows = np.flatnonzero(feature_bins > 0)
        conflicts.append(last_nonzero_feature[rows].max(initial=-1))
        last_nonzero_feature[rows] = feature
    return np.array(conflicts)


def plan_packing(n_borders: np.ndarray, last_conflicts: np.ndarray) -> FeaturePacking:
    """Bundle adjacent mutually exclusive features, such as one-hot indicators, and pack the bundles into bytes.

    Each bundle is one digit of a mixed-radix code.
    """
    bundles = []
    for feature, conflict in enumerate(last_conflicts):
        if (
            bundles
            and conflict < bundles[-1][0]
            and n_borders[bundles[-1][0] : feature + 1].sum() < _CODES_PER_BYTE
        ):
            bundles[-1].append(feature)
        else:
            bundles.append([feature])

    column, stride, radix, offset = np.zeros((4, len(n_borders), 1), np.intp)
    sizes = []
    for features in bundles:
        n_values = 1 + int(n_borders[features].sum())
        column_index = next(
            (i for i, size in enumerate(sizes) if size * n_values <= _CODES_PER_BYTE),
            len(sizes),
        )
        if column_index == len(sizes):
            sizes.append(1)
        column[features], stride[features], radix[features] = (
            column_index,
            sizes[column_index],
            n_values,
        )
        offset[features, 0] = n_borders[features].cumsum() - n_borders[features]
        sizes[column_index] *= n_values

    last_bin = n_borders[:, None]
    all_bins = np.arange(n_borders.max() + 1)
    dtype = np.min_scalar_type(max(sizes) - 1)
    bins = np.arange(max(sizes)) // stride % radix - offset
    return FeaturePacking(
        column.ravel(),
        np.where((bins > 0) & (bins <= last_bin), bins, 0).astype(dtype),
        np.where(
            (all_bins > 0) & (all_bins <= last_bin), stride * (offset + all_bins), 0
        ).astype(dtype),
        np.where(
            all_bins < last_bin,
            last_bin.cumsum(axis=0) - last_bin + all_bins,
            n_borders.sum(),
        ),
        sizes,
    )
