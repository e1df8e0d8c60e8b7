"""Batch scoring for saved tree ensembles, evaluating one tree at a time.

MLlib runs each row through every tree, and the full ensemble is far too large for the CPU cache. A
single tree does fit, so swapping the loop order produces the same scores much faster.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, get, greatest, lit, when

from twofold.models.tree_levels import MAX_FEATURES
from twofold.sources.filesystem import read_parquet

# Pickle this module by value, so executors need NumPy and PyArrow installed, but not Twofold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If rows * distinct splits is within this limit, each split is evaluated once per row and reused across trees.
_MAX_OUTCOMES = 8_000_000


class EnsembleNodes(NamedTuple):
    """Flattened nodes of all trees: each node's split, (right, left) children and raw prediction contributions.

    Trees share most splits, so ``feature`` and ``threshold`` hold the deduplicated splits. A leaf is its own child.
    """

    roots: np.ndarray
    depth: int
    split: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def shares_per_tree(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the raw predictions for a batch of rows."""
        precompute_splits = len(features) * len(self.feature) <= _MAX_OUTCOMES
        row_values = (
            features.take(self.feature, axis=1) <= self.threshold
            if precompute_splits
            else features
        )
        flat_values = row_values.ravel()
        row_offsets = np.arange(len(features)) * row_values.shape[1]
        for root in self.roots:
            nodes = np.full(len(features), root)
            for _ in range(self.depth):
                splits = self.split.take(nodes, mode="wrap")
                nodes += nodes
                if precompute_splits:
                    splits += row_offsets
                    nodes += flat_values.take(splits, mode="wrap")
                else:
                    nodes += flat_values.take(
                        self.feature.take(splits) + row_offsets
                    ) <= self.threshold.take(splits)
                nodes = self.children.take(nodes, mode="wrap")
            yield self.shares.take(nodes, axis=0)


class BatchScoringMixin:
    """Mixin that adds batch scoring to subclasses of MLlib's tree ensembles.

    Falls back to MLlib if :meth:`with_nodes` was not called or the feature count exceeds ``MAX_FEATURES``.
    """

    nodes: EnsembleNodes | None = None

    # Folder the model was saved to during fitting, if any. It is deleted with the temporary tables from that time.
    work_folder: str | None = None

    def with_nodes(self, spark: SparkSession, folder: str):
        """Read the tree nodes from the folder this model was loaded from, and return the model."""
        self._transfer_params_from_java()
        if self.numFeatures > MAX_FEATURES:
            return self
        is_split = col("leftChild") >= 0
        is_categorical = col("split.numCategories") > 0
        split_value = get("split.leftCategoriesOrThreshold", 0)
        children = (
            when(~is_split, array("id", "id"))
            .when(is_categorical & (split_value == 1), array("leftChild", "rightChild"))
            .otherwise(array("rightChild", "leftChild"))
        )
        nodes_df = read_parquet(spark, [f"{folder}/data"]).select(
            "treeID", "nodeData.*"
        )
        table = nodes_df.select(
            "treeID",
            "id",
            greatest("split.featureIndex", lit(0)).cast("bigint").alias("feature"),
            when(is_split & ~is_categorical, split_value)
            .otherwise(0.5)
            .alias("threshold"),
            children.alias("children"),
            self._shares().alias("shares"),
        ).toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        ids, feature, threshold = (
            table[name].to_numpy() for name in ("id", "feature", "threshold")
        )
        children, shares = (
            _to_matrix(table[name].combine_chunks(), 2)
            for name in ("children", "shares")
        )
        children = children + (np.arange(len(ids)) - ids)[:, None]
        split_keys = (
            np.unique(threshold, return_inverse=True)[1] * self.numFeatures + feature
        )
        _, first_indices, split = np.unique(
            split_keys, return_index=True, return_inverse=True
        )
        roots = np.flatnonzero(ids == 0)
        self.nodes = EnsembleNodes(
            roots,
            self.getMaxDepth(),
            split,
            feature[first_indices],
            threshold[first_indices],
            children,
            shares,
        )
        return self

    def _shares(self) -> Column:
        """Return a saved node's contribution to the raw predictions for labels 0 and 1."""
        raise NotImplementedError

    def _probabilities(self, raw: Column) -> Column:
        """Convert raw predictions to the probabilities of labels 0 and 1."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mllib_df = super()._transform(dataset)
        nodes = self.nodes
        n_features = self.numFeatures
        output_cols = [
            self.getRawPredictionCol(),
            self.getProbabilityCol(),
            self.getPredictionCol(),
        ]
        if (
            nodes is None
            or self.isDefined("thresholds")
            or mllib_df.columns != [*dataset.columns, *output_cols]
        ):
            return mllib_df

        def predict_raw(features: pa.Array) -> pa.Array:
            totals = sum(
                nodes.shares_per_tree(_to_matrix(features, n_features))
            ).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(totals) + 1, 2, dtype=np.int32), totals
            )

        scores = arrow_udf(predict_raw, "array<double>")(
            vector_to_array(col(self.getFeaturesCol()))
        )
        raw = col(output_cols[0])
        outputs = (
            array_to_vector(raw),
            array_to_vector(self._probabilities(raw)),
            (raw[1] > raw[0]).cast("double"),
        )
        scored_df = dataset.withColumn(output_cols[0], scores).withColumns(
            dict(zip(output_cols, outputs))
        )
        for name in output_cols:
            scored_df = scored_df.withMetadata(name, mllib_df.schema[name].metadata)
        return scored_df


def _to_matrix(list_array: pa.Array, n_columns: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), n_columns)
