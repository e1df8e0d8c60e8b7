"""Gradient-boosted tree training and per-iteration loss curves."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit

from twofold.models.binned_rows import bin_rows
from twofold.models.ensembles import save_ensemble
from twofold.models.tree_levels import grow_boosted_trees, should_grow_levelwise
from twofold.models.tree_scoring import BatchScoringMixin
from twofold.operators.splitting import SPLIT_COLUMN, TEST, TRAIN, Split
from twofold.runtime import materialize_checkpoint, shared_folder
from twofold.settings import ModelSettings

_LEARNING_RATE = 0.1

# Checkpoint to truncate the residuals' lineage, which otherwise includes every earlier tree.
_TREES_PER_CHECKPOINT = 2


class _BoostedTrees(BatchScoringMixin, GBTClassificationModel):
    def _shares(self) -> Column:
        margin = lit(self.treeWeights)[col("treeID")] * col("prediction")
        return array(-margin, margin)

    def _probabilities(self, raw_prediction: Column) -> Column:
        prob_0 = 1 / (1 + exp(-2 * raw_prediction[0]))
        return array(prob_0, 1 - prob_0)


def fit_boosted_trees(
    train: DataFrame, settings: ModelSettings, seed: int
) -> GBTClassificationModel:
    """Fit ``max_iter`` trees with logistic loss, a learning rate of 0.1, and no row or feature subsampling.

    Large datasets use the level-wise aggregations in :mod:`twofold.models.tree_levels`. The resulting
    trees match MLlib's, except for tie-breaking between splits with equal gain.
    """
    spark = train.sparkSession
    params = {
        "maxIter": settings.max_iter,
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "lossType": "logistic",
        "impurity": "variance",
        "stepSize": _LEARNING_RATE,
        "subsamplingRate": 1.0,
        "featureSubsetStrategy": "all",
        "checkpointInterval": _TREES_PER_CHECKPOINT,
        "seed": seed,
    }
    if not should_grow_levelwise(train, settings):
        shared_folder(spark)
        return GBTClassifier(**params).fit(train)

    weights = [1.0] + [_LEARNING_RATE] * (settings.max_iter - 1)
    with bin_rows(train, settings.max_bins, seed) as binned:
        trees = grow_boosted_trees(binned, weights, settings.max_depth)
    model_path = save_ensemble(spark, [trees], weights, binned.borders, params)
    model = load_boosted_trees(spark, model_path)
    model.work_folder = model_path
    return model


def load_boosted_trees(spark: SparkSession, model_path: str) -> GBTClassificationModel:
    """Load a saved gradient-boosted model with batch scoring enabled."""
    java_model = (
        spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel.load(
            model_path
        )
    )
    return _BoostedTrees(java_model).with_nodes(spark, model_path)


def stage_curve(model: GBTClassificationModel, split: Split) -> DataFrame:
    """Return train loss, test loss and test accuracy at each boosting stage (the first ``n_trees`` trees).

    ``is_best`` flags the stage with the lowest test loss, breaking ties by fewest trees.
    """
    stage_metrics_df = materialize_checkpoint(
        _compute_stage_sums(model, split.rows)
        .groupBy("n_trees")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _mean_for_split(TRAIN, "loss").alias("train_loss"),
            _mean_for_split(TEST, "loss").alias("test_loss"),
            (100 * _mean_for_split(TEST, "n_right")).alias("test_accuracy"),
        )
    )
    best_n_trees = stage_metrics_df.orderBy("test_loss", "n_trees").first().n_trees
    return stage_metrics_df.withColumn(
        "is_best", col("n_trees") == best_n_trees
    ).orderBy("n_trees")


def _mean_for_split(split_name: str, sum_col: str) -> Column:
    split_filter = f"FILTER (WHERE {SPLIT_COLUMN} = '{split_name}')"
    return expr(
        f"try_divide(sum({sum_col}) {split_filter}, sum(n_rows) {split_filter})"
    )


def _compute_stage_sums(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Compute partial sums by split and boosting stage in a single pass, scoring each row once per tree."""
    tree_cols = [f"tree_{index}" for index in range(model.getNumTrees)]
    weights = np.array(model.treeWeights)
    nodes = getattr(model, "nodes", None)
    scored_df = df.select(SPLIT_COLUMN, "label", "features")
    if nodes is None:
        for tree, tree_col in zip(model.trees, tree_cols):
            scored_df = tree.transform(scored_df).withColumnRenamed(
                "prediction", tree_col
            )
    else:
        scored_df = scored_df.withColumn("values", vector_to_array(col("features")))

    def compute_tree_margins(batch: pd.DataFrame) -> np.ndarray:
        if nodes is None:
            return batch[tree_cols].to_numpy() * weights
        return np.column_stack(
            [
                scores[:, 1]
                for scores in nodes.shares_per_tree(np.stack(batch["values"]))
            ]
        )

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for split_name, batch in chain.from_iterable(
            batch.groupby(SPLIT_COLUMN) for batch in batches
        ):
            is_label_1 = batch[["label"]].to_numpy() == 1
            # Spark's GBT margin (the weighted sum of tree outputs) is half the log odds.
            log_odds = 2 * np.cumsum(compute_tree_margins(batch), axis=1)
            yield pd.DataFrame(
                {
                    SPLIT_COLUMN: split_name,
                    "n_trees": np.arange(1, len(tree_cols) + 1),
                    "n_rows": len(batch),
                    "loss": np.logaddexp(
                        0, np.where(is_label_1, -log_odds, log_odds)
                    ).sum(axis=0),
                    "n_right": ((log_odds > 0) == is_label_1).sum(axis=0),
                }
            )

    schema = f"{SPLIT_COLUMN} string, n_trees int, n_rows bigint, loss double, n_right bigint"
    return scored_df.drop("features").mapInPandas(aggregate_batches, schema)
