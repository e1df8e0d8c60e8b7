"""Tests for random forests, gradient-boosted trees, and their inspection tables."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr, lit

from tests.support import FAST_MODEL_SETTINGS, assert_same_rows
from twofold import RANDOM_FOREST, ColumnRoles, ModelSettings, prepare
from twofold.models.boosting import fit_boosted_trees, stage_curve
from twofold.models.forest import fit_forest, subforest_sizes
from twofold.models.trees import column_importances, node_table
from twofold.operators.evaluation import model_stats
from twofold.plans import inspection, training
from twofold.plans.tables import subscriber_roles


@pytest.fixture(scope="module")
def forest(churn_data):
    return fit_forest(churn_data.split.train, FAST_MODEL_SETTINGS, seed=1)


@pytest.fixture(scope="module")
def boosted(churn_data):
    return fit_boosted_trees(churn_data.split.train, FAST_MODEL_SETTINGS, seed=1)


def score_from_exported_nodes(nodes_by_tree, row) -> float:
    """Score a raw row by traversing the exported tree nodes, as an external system would."""
    score = 0.0
    for tree in nodes_by_tree.values():
        node = tree[0]
        while not node.is_leaf:
            x = (
                row[node.column_name]
                if node.category is None
                else row[node.column_name] == node.category
            )
            node = tree[node.left_child if x <= node.threshold else node.right_child]
        score += node.tree_weight * node.value
    return score


def test_default_model_settings():
    assert ModelSettings() == ModelSettings(
        100, 10, 5, 1000, True, False, True, 0.8, 0.4
    )


def test_seeded_forest_is_reproducible_with_distinct_trees(churn_data):
    first_model, second_model = (
        fit_forest(
            churn_data.split.train, replace(FAST_MODEL_SETTINGS, n_trees=7), seed=2
        )
        for _ in range(2)
    )

    def get_tree_structures(model):
        return [tree.toDebugString.split("\n", 1)[1] for tree in model.trees]

    assert len(set(get_tree_structures(first_model))) == 7
    assert get_tree_structures(first_model) == get_tree_structures(second_model)


def test_all_trees_share_bin_boundaries(spark):
    df = (
        spark.range(30_000)
        .selectExpr("id", "randn(1) AS x")
        .withColumn("y", expr("x > randn(99)"))
    )
    data = prepare(df, ColumnRoles("id", "y", continuous=["x"]))
    model = fit_forest(
        data.split.train, ModelSettings(n_trees=130, max_depth=3, max_bins=5), seed=1
    )
    assert (
        node_table(spark, model, data.encoding)
        .select("threshold")
        .dropna()
        .distinct()
        .count()
        <= 5
    )


@pytest.mark.parametrize("n_trees", [1, 2, 125, 126, 251, 1000, 100_000])
def test_subforest_sizes_are_distinct_and_sum_to_n_trees(n_trees):
    sizes = subforest_sizes(n_trees)
    assert (
        sum(sizes) == n_trees
        and len(set(sizes)) == len(sizes)
        and min(sizes) >= min(n_trees, 60)
    )


def test_subforests_bootstrap_independently_and_save_as_one_model(
    spark, churn_data, tmp_path
):
    split = churn_data.split
    model = fit_forest(split.train, ModelSettings(n_trees=300, max_depth=2), seed=1)
    roots = (
        node_table(spark, model, churn_data.encoding)
        .filter("node_id = 0")
        .orderBy("tree_id")
        .collect()
    )
    sizes = subforest_sizes(300)
    sample_counts = [
        counts[: min(sizes)]
        for counts in np.split([root.n_rows for root in roots], np.cumsum(sizes)[:-1])
    ]
    assert [root.tree_id for root in roots] == list(range(300))
    assert np.abs(np.triu(np.corrcoef(sample_counts), 1)).max() < 0.4

    PipelineModel([model]).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model")).stages[0]
    assert loaded_model.getNumTrees == model.getNumTrees == 300
    assert (
        loaded_model.transform(split.test).collect()
        == model.transform(split.test).collect()
    )


def test_forest_trains_with_default_settings(spark, small_tables):
    result = training.train_churn_model(
        spark, small_tables, RANDOM_FOREST, ModelSettings()
    )
    assert result.model.getNumTrees == 1000 and result.stats.first().auc > 55


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_holdout_auc_exceeds_threshold(request, churn_data, kind):
    assert (
        model_stats(request.getfixturevalue(kind).transform(churn_data.split.test))
        .first()
        .auc
        > 62
    )


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_exported_nodes_reproduce_model_probabilities(request, spark, churn_data, kind):
    model = request.getfixturevalue(kind)
    nodes_by_tree = defaultdict(dict)
    for node in node_table(spark, model, churn_data.encoding).collect():
        nodes_by_tree[node.tree_id][node.node_id] = node
    assert sorted(nodes_by_tree) == list(
        range(
            FAST_MODEL_SETTINGS.n_trees
            if kind == "forest"
            else FAST_MODEL_SETTINGS.max_iter
        )
    )
    assert any(
        node.category is not None
        for tree in nodes_by_tree.values()
        for node in tree.values()
    )
    for row in model.transform(churn_data.split.test).collect():
        score = score_from_exported_nodes(nodes_by_tree, row)
        assert row.probability[1] == pytest.approx(
            score if kind == "forest" else 1 / (1 + math.exp(-score))
        )
        assert row.prediction == (row.probability[1] > 0.5)


def test_boosting_learns_sparse_long_tailed_feature(spark):
    feature_expr = "CASE WHEN id < 10 THEN 9999.9D WHEN id % 25 = 0 THEN 1 + id % 301 ELSE 0 END AS x"
    df = (
        spark.range(20_000)
        .selectExpr("id", "string(id % 3) AS noise", feature_expr)
        .withColumn("y", expr("x > 0"))
    )
    split = prepare(df, ColumnRoles("id", "y", ["noise"], ["x"])).split
    model = fit_boosted_trees(
        split.train, ModelSettings(max_iter=3, max_depth=3, max_bins=5), seed=1
    )
    assert model_stats(model.transform(split.test)).first().auc >= 99


def test_stage_curve_matches_spark_per_iteration_losses(churn_data, boosted):
    split = churn_data.split
    curve = sorted(stage_curve(boosted, split).collect())
    assert [(stage.n_trees, stage.n_rows) for stage in curve] == [
        (n + 1, split.rows.count()) for n in range(FAST_MODEL_SETTINGS.max_iter)
    ]
    for loss_col, split_df in (("train_loss", split.train), ("test_loss", split.test)):
        doubled_log_losses = boosted.evaluateEachIteration(
            split_df.withColumn("weight", lit(1.0))
        )
        assert [2 * stage[loss_col] for stage in curve] == pytest.approx(
            doubled_log_losses
        )
    assert curve[-1].test_accuracy == pytest.approx(
        model_stats(boosted.transform(split.test), decimals=None).first().accuracy
    )
    assert [stage.n_trees for stage in curve if stage.is_best] == [
        np.argmin([stage.test_loss for stage in curve]) + 1
    ]


def test_zero_depth_trees_have_zero_feature_importances(spark, churn_data):
    model = fit_forest(
        churn_data.split.train, replace(FAST_MODEL_SETTINGS, max_depth=0), seed=1
    )
    assert {
        row.importance
        for row in column_importances(spark, model, churn_data.encoding).collect()
    } == {0}


def test_feature_importances_rank_churn_drivers_higher(spark, medium_tables):
    importances = inspection.tree_importances(
        spark, medium_tables, FAST_MODEL_SETTINGS
    ).collect()
    for model_name in ("Random Forest", "Gradient Boosting Machine"):
        rows = sorted(
            (row for row in importances if row.model_name == model_name),
            key=lambda row: row.position,
        )
        ranked_cols = [row.column_name for row in rows]
        assert sorted(ranked_cols) == sorted(subscriber_roles().predictors)
        assert sum(row.importance for row in rows) == pytest.approx(1)
        assert rows == sorted(rows, key=lambda row: (-row.importance, row.column_name))
        assert max(
            ranked_cols.index("tenure_months"), ranked_cols.index("day_minutes")
        ) < ranked_cols.index("night_minutes")


def test_export_writes_all_trees_and_stage_curve_covers_all_iterations(
    spark, small_tables, tmp_path
):
    settings = ModelSettings(max_iter=2, max_depth=2, n_trees=3)
    inspection.tree_model_export(spark, small_tables, settings, str(tmp_path))
    roots_df = spark.read.parquet(f"{tmp_path}/nodes").filter("node_id = 0")
    assert_same_rows(
        roots_df.groupBy("model_name").count(),
        [("Random Forest", 3), ("Gradient Boosting Machine", 2)],
    )
    assert inspection.boosting_stage_curve(spark, small_tables, settings).count() == 2
