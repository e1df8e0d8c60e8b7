"""Tests for tree training jobs on the code path used for large datasets."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql.functions import spark_partition_id

from tests.long_tables import ROLES, create_large_df, refuse
from tests.support import assert_same_rows, session_settings
from twofold import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ModelSettings,
    ReleasedModel,
)
from twofold.models import binned_rows, tree_levels
from twofold.models.trees import node_table
from twofold.plans import inspection, training
from twofold.runtime import temporary_tables
from twofold.workflows import sweep

SMALL_MODEL_SETTINGS = ModelSettings(max_iter=3, max_depth=3, n_trees=12)


@pytest.fixture
def by_levels(monkeypatch):
    monkeypatch.setattr(tree_levels, "MIN_ROWS", 1)
    for estimator in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(estimator, "_fit", refuse)


@pytest.fixture
def binnings(monkeypatch):
    calls = []
    original_bin_borders = binned_rows.bin_borders
    monkeypatch.setattr(
        binned_rows,
        "bin_borders",
        lambda *args: calls.append(args) or original_bin_borders(*args),
    )
    return calls


def assert_four_models_on_one_split(comparison_df):
    rows = comparison_df.collect()
    assert [row.position for row in rows] == [1, 2, 3, 4]
    assert len({(row.n_train, row.n00 + row.n01) for row in rows}) == 1
    assert all(
        row.n_train + row.n00 + row.n01 + row.n10 + row.n11 == row.n_rows
        for row in rows
    )
    assert min(rows[1].auc, rows[3].auc) > 55


def test_model_comparison_on_catalog_table(spark, medium_tables, by_levels):
    assert_four_models_on_one_split(
        training.catalog_table_comparison(spark, medium_tables, SMALL_MODEL_SETTINGS)
    )


def test_model_comparison_on_csv_files(spark, medium_tables, by_levels):
    assert_four_models_on_one_split(
        training.classifier_comparison(spark, medium_tables, SMALL_MODEL_SETTINGS)
    )


@pytest.mark.parametrize(
    "classifier", [RANDOM_FOREST, GRADIENT_BOOSTING], ids=["forest", "boosted"]
)
@pytest.mark.parametrize("min_rows", [1, 10**9])
def test_released_model_batch_scoring_matches_mllib(
    spark, churn_data, tmp_path, monkeypatch, classifier, min_rows
):
    monkeypatch.setattr(tree_levels, "MIN_ROWS", min_rows)
    split = churn_data.split
    path = str(tmp_path / "release")
    ReleasedModel(
        churn_data.encoding, classifier.fit(split.train, SMALL_MODEL_SETTINGS, 1)
    ).save(spark, path)
    model = ReleasedModel.load(spark, path).model
    assert len(model.nodes.roots) == model.getNumTrees
    actual, expected = (
        m.transform(split.test).collect()
        for m in (model, PipelineModel.load(f"{path}/model"))
    )
    assert [row.prediction for row in actual] == [row.prediction for row in expected]
    assert [row.probability[1] for row in actual] == pytest.approx(
        [row.probability[1] for row in expected], abs=1e-12
    )


def test_all_four_models_score_the_test_set(spark, small_tables, by_levels):
    rows = training.holdout_predictions(
        spark, small_tables, SMALL_MODEL_SETTINGS
    ).collect()
    for column in ("rf_prediction", "gbm_prediction"):
        assert {(row.split, row[column]) for row in rows} == {
            ("train", None),
            ("test", 0),
            ("test", 1),
        }
    assert all(
        None not in (row.lr_prediction, row.svm_prediction)
        for row in rows
        if row.split == "test"
    )


def test_feature_importances_from_level_wise_split_gains(
    spark, medium_tables, by_levels
):
    rows = inspection.tree_importances(
        spark, medium_tables, SMALL_MODEL_SETTINGS
    ).collect()
    for model_name in ("Random Forest", "Gradient Boosting Machine"):
        importances = {
            row.column_name: row.importance
            for row in rows
            if row.model_name == model_name
        }
        assert (
            len(importances) == 13
            and min(importances.values()) >= 0
            and sum(importances.values()) == pytest.approx(1)
        )
        assert (
            min(importances["tenure_months"], importances["day_minutes"])
            > importances["night_minutes"]
        )


def test_exported_split_nodes_are_consistent_with_children(
    spark, small_tables, by_levels
):
    exported = inspection.tree_model_export(
        spark, small_tables, SMALL_MODEL_SETTINGS
    ).collect()
    nodes = {(node.model_name, node.tree_id, node.node_id): node for node in exported}
    assert (
        sum(node.node_id == 0 for node in exported)
        == SMALL_MODEL_SETTINGS.n_trees + SMALL_MODEL_SETTINGS.max_iter
        < len(exported)
    )
    for node in (node for node in exported if not node.is_leaf):
        children = [
            nodes[node.model_name, node.tree_id, child_id]
            for child_id in (node.left_child, node.right_child)
        ]
        assert sum(child.n_rows for child in children) == node.n_rows
        weighted_child_impurity = (
            sum(child.n_rows * child.impurity for child in children) / node.n_rows
        )
        assert node.gain == pytest.approx(node.impurity - weighted_child_impurity)


def test_model_comparison_on_wide_table(spark, medium_tables, by_levels):
    assert_four_models_on_one_split(
        training.numeric_only_comparison(spark, medium_tables, SMALL_MODEL_SETTINGS)
    )


def test_boosting_stage_curve_matches_mllib(request, spark, medium_tables):
    expected = inspection.boosting_stage_curve(
        spark, medium_tables, SMALL_MODEL_SETTINGS
    ).collect()
    request.getfixturevalue("by_levels")
    assert_same_rows(
        inspection.boosting_stage_curve(spark, medium_tables, SMALL_MODEL_SETTINGS),
        expected,
    )


def test_sweep_splits_large_partitions_and_preserves_train_test_assignment(
    spark, tmp_path, monkeypatch
):
    split_dfs = []
    original_train_and_test = sweep.train_and_test

    def spy_train_and_test(classifier, split, *args):
        split_dfs.append(split.rows)
        return original_train_and_test(classifier, split, *args)

    monkeypatch.setattr(sweep, "train_and_test", spy_train_and_test)
    requests_df = spark.sql(
        "SELECT 1L AS run_id, 0.8D AS train_split, 7 AS random_state, 1 AS max_iter"
    )
    for limit in ("1g", "512k"):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": limit}):
            sweep.run_parameter_sweep(
                create_large_df(spark),
                ROLES,
                requests_df,
                str(tmp_path / limit),
                [LOGISTIC_REGRESSION],
            )
    baseline_df, repartitioned_df = split_dfs
    max_partition_rows = max(
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    )
    assert max_partition_rows * 8 * repartitioned_df.first().features.size < 512 * 1024
    assert sorted(repartitioned_df.select("id", "split").collect()) == sorted(
        baseline_df.select("id", "split").collect()
    )


def test_model_comparison_bins_rows_once_for_both_tree_models(
    spark, small_tables, by_levels, binnings
):
    assert (
        training.classifier_comparison(
            spark, small_tables, SMALL_MODEL_SETTINGS
        ).count()
        == 4
    )
    assert len(binnings) == 1 and not binned_rows._shared_binners


def test_feature_importance_job_bins_rows_once_for_both_tree_models(
    spark, small_tables, by_levels, binnings
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        inspection.tree_importances(spark, small_tables, SMALL_MODEL_SETTINGS).count()
        == 26
    )
    assert (
        len(binnings) == 1
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )


@pytest.mark.parametrize(
    "classifier", [RANDOM_FOREST, GRADIENT_BOOSTING], ids=["forest", "boosted"]
)
def test_export_reuses_nodes_written_during_fit(
    spark, churn_data, by_levels, monkeypatch, classifier
):
    with temporary_tables(spark), monkeypatch.context() as patch:
        model = classifier.fit(
            churn_data.split.train, ModelSettings(max_iter=2, max_depth=8, n_trees=3), 1
        )
        patch.setattr(
            model, "save", lambda _: pytest.fail("The model was saved a second time.")
        )
        fitted_nodes = node_table(spark, model, churn_data.encoding).collect()
    mllib_saved_nodes = node_table(spark, model, churn_data.encoding).collect()
    assert (
        sorted(fitted_nodes) == sorted(mllib_saved_nodes)
        and min(node.n_rows for node in fitted_nodes) > 0
    )
