"""Tests for evaluation metrics on predictions and scores."""

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.support import NAN, assert_same_rows
from twofold.functions.metrics import METRICS
from twofold.operators import evaluation
from twofold.plans.tables import read_table
from twofold.runtime import create_small_df

CONFUSION_MATRICES = {
    "mixed": (6, 1, 2, 3),
    "always 0": (7, 0, 5, 0),
    "always 1": (0, 7, 0, 5),
    "one class": (3, 1, 0, 0),
    "undecided": (0, 0, 0, 0),
}


def create_prediction_log(spark, matrices):
    cells = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    rows = [
        (model, *cell)
        for model, counts in matrices.items()
        for cell, n in zip(cells, counts)
        for _ in range(n)
    ]
    rows += [
        (model, *invalid_pair)
        for model in matrices
        for invalid_pair in [(None, 0.0), (1.0, NAN), (2.0, 1.0)]
    ]
    return create_small_df(spark, rows, "model string, label double, prediction double")


def test_metrics_use_label_0_as_default_positive_class(spark):
    assert_same_rows(
        evaluation.model_stats(
            create_prediction_log(spark, CONFUSION_MATRICES), ["model"]
        ).select("model", *METRICS),
        [
            ("mixed", 75.0, 72.86, 75.0, 85.71),
            ("always 0", 58.33, 50.0, 58.33, 100.0),
            ("always 1", 41.67, 50.0, None, 0.0),
            ("one class", 75.0, None, 100.0, 75.0),
            ("undecided", None, None, None, None),
        ],
    )


def test_metrics_for_label_1_match_mllib_evaluators(spark):
    predictions_df = evaluation.filter_valid_predictions(
        create_prediction_log(spark, {"mixed": CONFUSION_MATRICES["mixed"]})
    )
    actual = evaluation.model_stats(
        predictions_df, positive_label=1, decimals=None
    ).first()
    assert actual.auc == pytest.approx(
        100
        * BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
            predictions_df
        )
    )
    for metric, mllib_metric in (
        ("accuracy", "accuracy"),
        ("precision", "precisionByLabel"),
        ("recall", "recallByLabel"),
    ):
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_metric, metricLabel=1.0
        )
        assert actual[metric] == pytest.approx(100 * evaluator.evaluate(predictions_df))


def test_confidence_interval_half_width_is_about_two_standard_errors(spark):
    matrices = {
        "even": (50, 50, 50, 50),
        "lopsided": (9000, 50, 50, 50),
        "typical": (900, 200, 300, 400),
    }
    for model, metric, estimate, lower, upper in evaluation.metric_intervals(
        create_prediction_log(spark, matrices), ["model"]
    ).collect():
        n00, n01, n10, n11 = matrices[model]
        counts = {
            "accuracy": [(n00 + n11, n01 + n10)],
            "precision": [(n00, n10)],
            "recall": [(n00, n01)],
            "auc": [(n00, n01), (n11, n10)],
        }[metric]
        std_error = (
            100
            * math.sqrt(
                sum(hits * misses / (hits + misses) ** 3 for hits, misses in counts)
            )
            / len(counts)
        )
        assert estimate == pytest.approx(
            100 * sum(hits / (hits + misses) for hits, misses in counts) / len(counts)
        )
        assert (
            1.5 < (estimate - lower) / std_error < 2.5
            and 1.5 < (upper - estimate) / std_error < 2.5
        )


def test_paired_comparison_handles_many_models(spark):
    rows = [
        (f"m{model:03d}", case_id, 0, 1.0, float(model % 2))
        for model in range(70)
        for case_id in (1, 2)
    ]
    predictions_df = create_small_df(
        spark, rows, "model string, case_id int, n int, label double, prediction double"
    )
    stats_by_pair = {
        row[:2]: row[2:]
        for row in evaluation.paired_comparison(
            predictions_df, "model", "case_id", ["n"]
        ).collect()
    }
    assert len(stats_by_pair) == 70 * 69 // 2
    assert stats_by_pair["m001", "m068"] == (2, 0, 2, 0, 0, 0.0)
