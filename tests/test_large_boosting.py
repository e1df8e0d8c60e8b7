"""Tests for gradient-boosted trees on datasets large enough to trigger level-wise training."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tests.long_tables import create_large_training_data, refuse
from twofold import ColumnRoles, ModelSettings, prepare
from twofold.models import tree_levels
from twofold.models.boosting import fit_boosted_trees


@pytest.fixture(scope="module")
def split(spark):
    return create_large_training_data(spark).split


@pytest.mark.parametrize(
    ("max_depth", "max_bins"), [(0, 5), (2, 2), (5, 5), (3, 32), (2, 300)]
)
def test_level_wise_boosting_matches_mllib_without_calling_mllib_fit(
    spark, split, monkeypatch, max_depth, max_bins
):
    mllib_model = GBTClassifier(
        maxIter=4, maxDepth=max_depth, maxBins=max_bins, seed=1
    ).fit(split.train)
    monkeypatch.setattr(GBTClassifier, "_fit", refuse)
    monkeypatch.setattr(tree_levels, "_TREES_PER_CHECKPOINT", 2)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = fit_boosted_trees(
        split.train, ModelSettings(4, max_depth, max_bins), seed=1
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    def collect_scores(fitted_model):
        predictions = (
            fitted_model.transform(split.test)
            .select("rawPrediction", "probability", "prediction")
            .collect()
        )
        return np.array(
            [
                [*raw, *probabilities, prediction]
                for raw, probabilities, prediction in predictions
            ]
        )

    np.testing.assert_allclose(
        collect_scores(model), collect_scores(mllib_model), atol=1e-9
    )
    np.testing.assert_allclose(
        model.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
        atol=1e-9,
    )


def test_shallow_leaf_retains_its_rows_and_prediction(spark):
    df = spark.range(70_000).selectExpr(
        "id", "id % 2 AS a", "id % 3 AS b", "id % 5 AS c"
    )
    df = df.selectExpr("*", "a = 1 OR (b = 2 AND c = 4) AS y")
    split = prepare(df, ColumnRoles("id", "y", continuous=["a", "b", "c"])).split
    model = fit_boosted_trees(
        split.train, ModelSettings(max_iter=1, max_depth=4), seed=1
    )
    predictions = model.transform(split.test).select("label", "rawPrediction").collect()
    assert {(label, raw[1]) for label, raw in predictions} == {(0, -1), (1, 1)}
