"""Tests for random forests on datasets large enough to use level-wise training."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier

from tests.long_tables import create_large_training_data, refuse
from twofold import ColumnRoles, ModelSettings, prepare
from twofold.models import tree_levels, tree_scoring
from twofold.models.binned_rows import bin_rows
from twofold.models.forest import fit_forest
from twofold.models.trees import node_table
from twofold.operators.evaluation import model_stats


@pytest.fixture(scope="module")
def data(spark):
    return create_large_training_data(spark)


def test_level_wise_forest_matches_mllib_without_calling_mllib_fit(
    spark, data, monkeypatch
):
    train_df = data.split.train
    test_df = data.split.test
    mllib_model = RandomForestClassifier(
        numTrees=40, maxDepth=6, maxBins=5, seed=1
    ).fit(train_df)
    monkeypatch.setattr(RandomForestClassifier, "_fit", refuse)
    model = fit_forest(train_df, ModelSettings(n_trees=40, max_depth=6), seed=1)

    nodes_df, expected_df = (
        node_table(spark, forest, data.encoding) for forest in (model, mllib_model)
    )
    thresholds = [
        set(df.select("column_name", "threshold").distinct().collect())
        for df in (nodes_df, expected_df)
    ]
    assert thresholds[0] == thresholds[1]
    sample_sizes = np.array(
        [root.n_rows for root in nodes_df.filter("node_id = 0").collect()]
    )
    n_rows = train_df.count()
    assert len(sample_sizes) == 40 and sample_sizes.mean() == pytest.approx(
        n_rows, rel=0.003
    )
    assert sample_sizes.std() == pytest.approx(n_rows**0.5, rel=0.4)
    aucs = [
        model_stats(forest.transform(test_df)).first().auc
        for forest in (model, mllib_model)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=1)
    assert model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=0.03
    )


def test_seed_determines_trees_regardless_of_batch_size(data, monkeypatch):
    def fit_tree_structures(seed):
        model = fit_forest(
            data.split.train, ModelSettings(n_trees=4, max_depth=4), seed
        )
        return [tree.toDebugString.split("\n", 1)[1] for tree in model.trees]

    baseline = fit_tree_structures(-2)
    monkeypatch.setattr(tree_levels, "MAX_CELLS", 400)
    assert (
        fit_tree_structures(-2) == baseline
        and len(set(baseline + fit_tree_structures(3))) == 8
    )


@pytest.mark.parametrize("max_depth", [0, 7])
def test_batch_scoring_matches_mllib(data, tmp_path, max_depth):
    model = fit_forest(
        data.split.train, ModelSettings(n_trees=5, max_depth=max_depth), seed=1
    )
    PipelineModel([model]).save(str(tmp_path / "model"))
    scored_df, expected_df = (
        m.transform(data.split.test)
        for m in (model, PipelineModel.load(f"{tmp_path}/model"))
    )
    assert (
        len(model.nodes.roots) == 5
        and max(tree.depth for tree in model.trees) == max_depth
    )
    assert (
        scored_df.dtypes == expected_df.dtypes
        and scored_df.collect() == expected_df.collect()
    )


def test_binned_rows_are_deduplicated_but_sampled_independently(spark):
    df = spark.range(70_000).selectExpr(
        "id", "string(id % 13) AS plan", "id % 3 AS calls", "id % 7 < id % 3 AS y"
    )
    train_df = prepare(df, ColumnRoles("id", "y", ["plan"], ["calls"])).split.train
    with bin_rows(train_df, max_bins=5, seed=1) as binned:
        blocks = binned.blocks.collect()
        trees = tree_levels.grow_bagged_trees(
            binned, range(200), n_tried=4, max_depth=1, seed=1
        )
    assert (
        sum(len(block.labels) for block in blocks)
        == train_df.select("features", "label").distinct().count()
        == 65
    )
    assert sum(int(block.copies.sum()) for block in blocks) == train_df.count()
    assert {len(block.codes) for block in blocks} == {1}
    sample_sizes = np.array([tree.levels[0].sums[0].sum() for tree in trees])
    assert sample_sizes.mean() == pytest.approx(train_df.count(), rel=0.001)
    assert sample_sizes.std() == pytest.approx(train_df.count() ** 0.5, rel=0.2)


def test_histogram_subtraction_and_bitmask_routing_do_not_change_trees(
    data, monkeypatch
):
    with bin_rows(data.split.train, max_bins=5, seed=1) as binned:
        assert tree_levels._counts_all_features(binned.packing, n_tried=3)
        trees = tree_levels.grow_bagged_trees(
            binned, range(6), n_tried=3, max_depth=10, seed=1
        )
        monkeypatch.setattr(tree_levels, "_counts_all_features", lambda *_: False)
        monkeypatch.setattr(tree_levels, "_MAX_SPLITS_AS_BITS", 0)
        expected = tree_levels.grow_bagged_trees(
            binned, range(6), n_tried=3, max_depth=10, seed=1
        )
    assert max(len(tree.levels) for tree in trees) == 10
    np.testing.assert_equal(trees, expected)


def test_scoring_evaluates_each_distinct_split_once(data, monkeypatch):
    model = fit_forest(data.split.train, ModelSettings(n_trees=8, max_depth=6), seed=1)
    assert len(model.nodes.threshold) <= 4 * model.numFeatures < len(model.nodes.shares)
    vectors = [row.features for row in data.split.test.take(40)]
    expected = [model.predictRaw(vector).toArray() for vector in vectors]
    for max_outcomes in (10**6, 0):
        monkeypatch.setattr(tree_scoring, "_MAX_OUTCOMES", max_outcomes)
        tree_probabilities = model.nodes.shares_per_tree(
            np.array([vector.toArray() for vector in vectors])
        )
        np.testing.assert_array_equal(sum(tree_probabilities), expected)


def test_wide_numeric_rows_pack_three_features_per_byte_losslessly(spark):
    feature_cols = [f"x{index}" for index in range(120)]
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) AS {name}" for name in feature_cols
    ]
    df = spark.range(600).selectExpr("id", "id % 3 = 0 AS y", *feature_exprs)
    train_df = prepare(df, ColumnRoles("id", "y", continuous=feature_cols)).split.train
    with bin_rows(train_df, max_bins=5, seed=1) as binned:
        codes = np.hstack([block.codes for block in binned.blocks.collect()])
    values = np.array([row.features.toArray() for row in train_df.collect()])
    expected = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(binned.borders, values.T)]
    )
    assert len(codes) == 40 and codes.dtype == np.uint8
    assert sorted(binned.packing.unpack(codes).T.tolist()) == sorted(expected.tolist())
