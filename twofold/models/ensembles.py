"""Convert trained trees to a standard MLlib model by writing them in MLlib's Parquet persistence format."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrays_zip, inline

from twofold.models.binned_rows import max_bin_count
from twofold.models.tree_levels import Tree
from twofold.runtime import new_work_folder, create_small_df
from twofold.sources.filesystem import write_text

_PACKAGE = "org.apache.spark.ml"

# Maps each impurity to its (ensemble class, tree class).
_MODEL_CLASSES = {
    "gini": (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    ),
    "variance": (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    ),
}


def save_ensemble(
    spark: SparkSession,
    tree_batches: Iterable[Sequence[Tree]],
    weights: Sequence[float],
    borders: Sequence[np.ndarray],
    params: Mapping[str, object],
) -> str:
    """Write the trees, one batch at a time, to a new directory that MLlib can load, and return its path.

    ``params`` are the MLlib model params. Gini ``impurity`` gives a random forest; variance gives boosted trees.
    """
    model_path = new_work_folder(spark, "ensemble")
    is_forest = params["impurity"] == "gini"
    n_bins, n_written = max_bin_count(borders), 0
    thresholds = np.array(
        [
            np.pad(feature_borders, (0, n_bins - len(feature_borders)))
            for feature_borders in borders
        ]
    )
    node_expr = f"""struct(
        int(id) AS id, prediction, impurity,
        array({"count - total, total" if is_forest else "count, total, squares"}) AS impurityStats,
        bigint(count) AS rawCount, if(child < 0, -1D, gain) AS gain,
        int(child) AS leftChild, int(right_child) AS rightChild,
        struct(
            int(if(child < 0, -1, feature)) AS featureIndex,
            if(child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    for batch in tree_batches:
        trees = pa.Table.from_pylist(
            [_build_node_arrays(tree, thresholds, is_forest) for tree in batch]
        )
        tree_ids = pa.array(range(n_written, n_written + len(batch)), pa.int32())
        trees_df = spark.createDataFrame(trees.append_column("treeID", tree_ids))
        nodes_df = trees_df.select("treeID", inline(arrays_zip(*trees.column_names)))
        nodes_df.selectExpr("treeID", node_expr).write.parquet(
            f"{model_path}/data", mode="append"
        )
        n_written += len(batch)

    def build_metadata(
        class_name: str, param_map: Mapping[str, object], **sizes: int
    ) -> str:
        uid = f"{class_name.partition('.')[2]}_{uuid.uuid4().hex[:12]}"
        header = {
            "class": f"{_PACKAGE}.{class_name}",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": version,
        }
        return json.dumps(
            {
                **header,
                "uid": uid,
                "paramMap": dict(param_map),
                "defaultParamMap": {},
                **sizes,
            }
        )

    version, (model_class, tree_class) = (
        spark.version,
        _MODEL_CLASSES[params["impurity"]],
    )
    tree_params = {
        name: params[name] for name in ("impurity", "maxDepth", "maxBins", "seed")
    }
    tree_metadata = [
        (tree_id, build_metadata(tree_class, tree_params), weight)
        for tree_id, weight in enumerate(weights)
    ]
    create_small_df(spark, tree_metadata, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{model_path}/treesMetadata")
    sizes = {"numFeatures": len(borders), "numClasses": 2, "numTrees": len(weights)}
    write_text(
        spark,
        f"{model_path}/metadata/part-00000",
        build_metadata(model_class, params, **sizes),
    )
    return model_path


def _build_node_arrays(
    tree: Tree, thresholds: np.ndarray, is_forest: bool
) -> dict[str, np.ndarray]:
    """Build a tree's node arrays. As in MLlib, IDs are depth-first and sibling leaves with equal predictions are merged."""
    level_stats = [np.vstack([tree.levels[-1].sums, tree.squares])]
    for _ in tree.levels:
        level_stats.insert(0, level_stats[0][:, ::2] + level_stats[0][:, 1::2])
    count, total, sum_squares = np.hstack(level_stats)
    mean = total / np.maximum(count, 1)
    prediction = (mean > 0.5).astype(float) if is_forest else mean
    feature, border, gain = (
        np.pad(
            np.concatenate([getattr(level, name) for level in tree.levels]),
            (0, len(tree.squares)),
        )
        for name in ("feature", "border", "gain")
    )

    is_split = gain > 0
    n_descendants = np.zeros(len(gain), int)
    for depth in reversed(range(len(tree.levels))):
        nodes = np.arange(2**depth - 1, 2 ** (depth + 1) - 1)
        left, right = 2 * nodes + 1, 2 * nodes + 2
        is_split[nodes] &= (
            is_split[left] | is_split[right] | (prediction[left] != prediction[right])
        )
        n_descendants[nodes] = is_split[nodes] * (
            2 + n_descendants[left] + n_descendants[right]
        )
    node_ids = np.zeros_like(n_descendants)
    right_child = np.full_like(n_descendants, -1)
    for depth in range(len(tree.levels)):
        nodes = (
            2**depth - 1 + np.flatnonzero(is_split[2**depth - 1 : 2 ** (depth + 1) - 1])
        )
        node_ids[2 * nodes + 1] = node_ids[nodes] + 1
        node_ids[2 * nodes + 2] = right_child[nodes] = (
            node_ids[nodes] + 2 + n_descendants[2 * nodes + 1]
        )
    reachable = np.flatnonzero(np.append(True, np.repeat(is_split, 2)))

    scale = 2 if is_forest else 1
    return {
        "id": node_ids[reachable],
        "child": np.where(is_split, node_ids + 1, -1)[reachable],
        "right_child": right_child[reachable],
        "feature": feature[reachable],
        "threshold": thresholds[feature[reachable], border[reachable]],
        "prediction": prediction[reachable],
        "impurity": scale
        * np.maximum(sum_squares / np.maximum(count, 1) - mean**2, 0)[reachable],
        "gain": scale * gain[reachable],
        "count": count[reachable],
        "total": total[reachable],
        "squares": sum_squares[reachable],
    }
