"""Feature importances and node tables for fitted tree ensembles, using the original column names."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, try_divide, when

from twofold.operators.encoding import Encoding
from twofold.runtime import broadcast_if_small, new_work_folder, create_small_df
from twofold.sources.filesystem import is_file

TreeModel = GBTClassificationModel | RandomForestClassificationModel


def column_importances(
    spark: SparkSession, model: TreeModel, encoding: Encoding
) -> DataFrame:
    """Return each predictor's share of the impurity decrease and its rank (``position``), most important first.

    The importances of a categorical predictor's one-hot indicators are summed.
    """
    slot_importances = model.featureImportances.toArray()
    importances = {
        name: float(np.sum(slot_importances[slots]))
        for name, slots in encoding.slot_ranges.items()
    }
    ranked_cols = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], position)
        for position, name in enumerate(ranked_cols, start=1)
    ]
    return create_small_df(
        spark, rows, "column_name string, importance double, position int"
    )


def node_table(spark: SparkSession, model: TreeModel, encoding: Encoding) -> DataFrame:
    """Return one row per node of every tree, with enough detail to score rows without Spark.

    Start at ``node_id`` 0 of a tree. Let x be the value of ``column_name``, or, if the node has a
    ``category``, 1 when the column equals it and 0 otherwise. Go to ``left_child`` if x is at most
    ``threshold``, else to ``right_child``, until ``is_leaf``. Summing ``tree_weight * value`` over
    the leaves reached gives the probability of label 1 for a forest, and its log odds for boosted
    trees. ``n_rows``, ``impurity`` and ``gain`` describe the training rows at the node.

    The nodes are read from the model's saved Parquet data, which avoids traversing the trees in Python.
    """
    folder = getattr(model, "work_folder", None)
    if folder is None or not is_file(spark, f"{folder}/metadata/part-00000"):
        folder = new_work_folder(spark, "trees")
        model.save(folder)
    impurity_stats = col("impurityStats")
    if isinstance(model, GBTClassificationModel):
        weight = 2 * lit(model.treeWeights)[col("tree_id")]
        n_rows = impurity_stats[0]
        value = col("prediction")
    else:
        weight = lit(1 / model.getNumTrees)
        n_rows = impurity_stats[0] + coalesce(get(impurity_stats, 1), lit(0.0))
        value = 1 - try_divide(impurity_stats[0], n_rows)
    raw_nodes_df = spark.read.parquet(f"{folder}/data").select(
        col("treeID").alias("tree_id"), "nodeData.*"
    )
    nodes_df = raw_nodes_df.withColumns(
        {"tree_weight": weight, "n_rows": n_rows, "value": value}
    )

    is_split = col("leftChild") >= 0
    is_categorical = col("split.numCategories") > 0
    split_value = get("split.leftCategoriesOrThreshold", 0)
    swap_children = is_categorical & (split_value == 1)

    def get_child_id(default_col: str, swapped_col: str):
        return when(
            is_split, when(swap_children, col(swapped_col)).otherwise(col(default_col))
        )

    slots_df = broadcast_if_small(encoding.slots(spark).drop("n_rows"))
    return nodes_df.join(
        slots_df, col("split.featureIndex") == col("slot"), "left"
    ).select(
        "tree_id",
        "tree_weight",
        col("id").alias("node_id"),
        (~is_split).alias("is_leaf"),
        "column_name",
        "category",
        when(is_split, when(is_categorical, 0.5).otherwise(split_value)).alias(
            "threshold"
        ),
        get_child_id("leftChild", "rightChild").alias("left_child"),
        get_child_id("rightChild", "leftChild").alias("right_child"),
        "value",
        F.round("n_rows").cast("bigint").alias("n_rows"),
        "impurity",
        when(is_split, col("gain")).alias("gain"),
    )
