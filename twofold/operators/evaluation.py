"""Evaluation metrics for binary classification.

The input is a table with ``label`` and ``prediction``, either freshly scored or read from a prediction
log, and ``by``, the grouping columns that identify models or segments. Rows whose label or prediction
is not 0 or 1 are excluded. Metrics are derived from the four confusion matrix counts per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from twofold.functions import metrics
from twofold.functions.columns import column, columns, quoted, explode_records, text_sql
from twofold.functions.metrics import CONFUSION_CELLS, LABELS
from twofold.operators.ordering import latest_per_key


def filter_valid_predictions(scored_df: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are each 0 or 1."""
    return scored_df.filter("label IN (0, 1) AND prediction IN (0, 1)")


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and the confusion counts ``n00, n01, n10, n11`` for each group."""
    counts_df = scored_df.groupBy(*columns(by)).agg(*metrics.count_confusion_cells())
    return counts_df.select(
        *columns(by), expr(metrics.TOTAL_COUNT_SQL).alias("n_rows"), *CONFUSION_CELLS
    )


def to_confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four ``label, prediction, n_rows`` rows per group, including zero counts."""
    return counts_df.select(
        *columns(by),
        explode_records(
            {
                "label": f"{actual}D",
                "prediction": f"{predicted}D",
                "n_rows": f"n{actual}{predicted}",
            }
            for actual in LABELS
            for predicted in LABELS
        ),
    )


def with_metrics(
    counts_df: DataFrame, positive_label: int = 0, decimals: int | None = None
) -> DataFrame:
    """Add ``accuracy, auc, precision, recall`` as percentages to a table of confusion counts."""
    return counts_df.withColumns(metrics.headline_metrics(positive_label, decimals))


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's rows by actual and predicted label. The matrix is always 2x2."""
    return to_confusion_matrix(confusion_counts(scored_df, by), by)


def model_stats(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    positive_label: int = 0,
    decimals: int | None = 2,
) -> DataFrame:
    """Return the confusion counts and headline metrics for each group."""
    return with_metrics(confusion_counts(scored_df, by), positive_label, decimals)


def per_class_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall and F1 as percentages for each of the two labels."""

    def build_metric_exprs(label: int) -> dict[str, str]:
        precision = metrics.precision(label)
        recall = metrics.recall(label)
        return {
            "label": f"{label}D",
            "n_actual": recall.out_of,
            "n_predicted": precision.out_of,
            "n_correct": recall.hits,
            "precision": f"100 * {precision.fraction}",
            "recall": f"100 * {recall.fraction}",
            "f1": f"200 * try_divide({recall.hits}, {recall.out_of} + {precision.out_of})",
        }

    return confusion_counts(scored_df, by).select(
        *columns(by), explode_records(map(build_metric_exprs, LABELS))
    )


def metric_intervals(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    confidence: float = 0.95,
    positive_label: int = 0,
) -> DataFrame:
    """Return a confidence interval for each headline metric: ``metric, estimate, low, high``, in percent.

    The intervals are computed in closed form from the confusion counts, so no resampling is needed.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    intervals = {
        "accuracy": metrics.accuracy().interval(z),
        "auc": metrics.mean_interval(
            metrics.recall(0).interval(z), metrics.recall(1).interval(z)
        ),
        "precision": metrics.precision(positive_label).interval(z),
        "recall": metrics.recall(positive_label).interval(z),
    }
    return confusion_counts(filter_valid_predictions(scored_df), by).select(
        *columns(by),
        explode_records(
            {
                "metric": text_sql(name),
                **{
                    field: f"100 * {value}"
                    for field, value in interval._asdict().items()
                },
            }
            for name, interval in intervals.items()
        ),
    )


def paired_comparison(
    scored_df: DataFrame, model_col: str, case_col: str, newest_by: Sequence[str]
) -> DataFrame:
    """Compare each pair of models on the cases both scored, using the latest prediction per model and case.

    To avoid a self-join of the prediction log, each case is reduced to an outcome: which models scored it,
    what each predicted and whether it was correct. Cases are counted per outcome, and only the
    distinct outcomes, whose number does not grow with the log, are exploded into model pairs.
    """
    required_cols = dict.fromkeys(
        [model_col, case_col, *newest_by, "label", "prediction"]
    )
    latest_df = latest_per_key(
        filter_valid_predictions(scored_df).select(columns(required_cols)),
        [model_col, case_col],
        newest_by,
    )
    prediction_sql = f"struct({quoted(model_col)} AS model, prediction = 1 AS said_1, prediction = label AS is_right)"
    per_model_predictions = expr(
        f"sort_array(collect_list({prediction_sql})) AS verdicts"
    )
    outcomes_df = (
        latest_df.groupBy(column(case_col))
        .agg(per_model_predictions)
        .groupBy("verdicts")
        .count()
    )

    def count_cases(condition: str) -> Column:
        return expr(f"sum(if({condition}, count, 0))")

    return (
        outcomes_df.withColumn("a", explode("verdicts"))
        .withColumn("b", explode("verdicts"))
        .filter("a.model < b.model")
        .groupBy(expr("a.model AS model_a"), expr("b.model AS model_b"))
        .agg(
            F.sum("count").alias("n_cases"),
            count_cases("a.is_right AND b.is_right").alias("both_right"),
            count_cases("a.is_right AND NOT b.is_right").alias("only_a_right"),
            count_cases("NOT a.is_right AND b.is_right").alias("only_b_right"),
            count_cases("NOT a.is_right AND NOT b.is_right").alias("both_wrong"),
            (count_cases("a.said_1 = b.said_1") / F.sum("count")).alias("agreement"),
        )
    )
