"""A random forest, grown in groves that share the borders of their bins.

On a large table the groves grow by the aggregations of :mod:`twofold.models.tree_levels`, and else
in MLlib. The borders, the rules and the kind of model are the same; the random draws are not.

While MLlib grows trees, it keeps some 8 bytes per row and tree on the executors, and sends all
the growing trees to every task. Growing them a grove at a time, each on all the rows, bounds both,
and lets groves grow side by side where one would leave cores idle.

MLlib takes the borders from a sample that depends on the seed and the order of the rows, so all
groves get the same seed and the same checkpoint. It deals bootstrap counts from one sequence, row by
row and within a row tree by tree, so groves of different sizes still draw different rows. All that
trees of different groves can have in common is the choice of features that their roots try.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, get, lit, try_divide

from twofold.models.binned_rows import bin_rows
from twofold.models.ensembles import save_ensemble
from twofold.models.tree_levels import (
    grow_bagged_trees,
    should_grow_levelwise,
    trees_per_pass,
)
from twofold.models.tree_scoring import BatchScoringMixin
from twofold.runtime import (
    materialize_checkpoint,
    max_concurrent_fits,
    partition_count,
    run_concurrently,
)
from twofold.settings import ModelSettings

TREES_PER_SUBFOREST = 125

# Every task holds statistics for all active nodes, so it needs enough rows to justify that overhead.
_MIN_ROWS_PER_TASK = 2_000


class _LazyForestModel(BatchScoringMixin, RandomForestClassificationModel):
    """Creates Python tree wrappers lazily. The base class creates them eagerly, at 80 JVM calls per tree."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees

    @classmethod
    def of_groves(
        cls, spark: SparkSession, subforests: Sequence[_LazyForestModel]
    ) -> _LazyForestModel:
        """Merge subforests into one standard MLlib model. The required constructor is only exposed in the JVM."""
        first = subforests[0]
        package = spark._jvm.org.apache.spark.ml.classification
        trees = [
            tree for subforest in subforests for tree in subforest._java_obj.trees()
        ]
        java_trees = cls._new_java_array(trees, package.DecisionTreeClassificationModel)
        forest = cls(
            package.RandomForestClassificationModel(
                first.uid, java_trees, first.numFeatures, first.numClasses
            )
        )
        return first._copyValues(forest, {first.numTrees: len(trees)})

    def _shares(self) -> Column:
        counts = [coalesce(get("impurityStats", label), lit(0.0)) for label in (0, 1)]
        return array(
            [coalesce(try_divide(count, sum(counts)), lit(0.0)) for count in counts]
        )

    def _probabilities(self, raw_prediction: Column) -> Column:
        return array(
            [
                raw_prediction[label] / (raw_prediction[0] + raw_prediction[1])
                for label in (0, 1)
            ]
        )


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def fit_forest(
    train: DataFrame, settings: ModelSettings, seed: int
) -> RandomForestClassificationModel:
    """Fit a random forest with Gini impurity, bootstrap sampling and sqrt(n_features) candidate features per node."""
    fit = _fit_level_wise if should_grow_levelwise(train, settings) else _fit_in_mllib
    return fit(train, settings, seed)


def load_forest(
    spark: SparkSession, model_path: str
) -> RandomForestClassificationModel:
    """Load a saved random forest with batch scoring enabled."""
    java_model = spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(
        model_path
    )
    return _LazyForestModel(java_model).with_nodes(spark, model_path)


def _fit_level_wise(
    train: DataFrame, settings: ModelSettings, seed: int
) -> _LazyForestModel:
    spark = train.sparkSession
    n_trees = settings.n_trees
    depth = settings.max_depth
    params = {
        "numTrees": n_trees,
        "maxDepth": depth,
        "maxBins": settings.max_bins,
        "impurity": "gini",
        "seed": seed,
    }
    with bin_rows(train, settings.max_bins, seed) as binned:
        n_features = len(binned.borders)
        features_per_node = (
            math.ceil(math.sqrt(n_features)) if n_trees > 1 else n_features
        )
        subforests = (
            grow_bagged_trees(binned, tree_ids, features_per_node, depth, seed)
            for tree_ids in batched(
                range(n_trees), trees_per_pass(binned.packing, features_per_node, depth)
            )
        )
        model_path = save_ensemble(
            spark, subforests, [1.0] * n_trees, binned.borders, params
        )
    model = load_forest(spark, model_path)
    model.work_folder = model_path
    return model


def _fit_in_mllib(
    train: DataFrame, settings: ModelSettings, seed: int
) -> _LazyForestModel:
    spark = train.sparkSession
    sizes = subforest_sizes(settings.n_trees)
    checkpointed_df = materialize_checkpoint(
        _ensure_parallelism(train.select("label", "features"), len(sizes))
    )

    def fit_subforest(n_trees: int) -> _LazyForestModel:
        return _ForestClassifier(
            numTrees=n_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity="gini",
            bootstrap=True,
            featureSubsetStrategy="auto",
            cacheNodeIds=True,
            seed=seed,
        ).fit(checkpointed_df)

    return _LazyForestModel.of_groves(
        spark,
        run_concurrently(
            spark, fit_subforest, sizes, max_concurrent_fits(checkpointed_df)
        ),
    )


def subforest_sizes(n_trees: int) -> list[int]:
    """Return distinct subforest sizes that sum to ``n_trees`` and are as balanced as possible."""
    n_subforests = min(math.ceil(n_trees / TREES_PER_SUBFOREST), math.isqrt(n_trees))
    base_size, remainder = divmod(n_trees - sum(range(n_subforests)), n_subforests)
    return [
        base_size + index + (index >= n_subforests - remainder)
        for index in range(n_subforests)
    ]


def _ensure_parallelism(train: DataFrame, n_subforests: int) -> DataFrame:
    """Repartition small datasets. Sizing by bytes gives too few partitions, as every tree processes each row."""
    cores_per_subforest = math.ceil(
        train.sparkSession.sparkContext.defaultParallelism / n_subforests
    )
    n_tasks = min(cores_per_subforest, train.count() // _MIN_ROWS_PER_TASK)
    return train.repartition(n_tasks) if n_tasks > partition_count(train) else train
