"""Classification metrics as SQL over the four cells of a confusion matrix, and per-row losses.

The cell ``nAP`` counts the rows with actual label A and predicted label P. Division by zero
always returns null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, greatest, lit, log1p

LABELS = (0, 1)
CONFUSION_CELLS = ("n00", "n01", "n10", "n11")
METRICS = ("accuracy", "auc", "precision", "recall")

TOTAL_COUNT_SQL = "(n00 + n01 + n10 + n11)"


class Interval(NamedTuple):
    """A point estimate and its confidence bounds, as SQL expressions."""

    estimate: str
    low: str
    high: str


class Proportion(NamedTuple):
    """A ratio of row counts, with numerator ``hits`` and denominator ``out_of`` as SQL expressions."""

    hits: str
    out_of: str

    @property
    def fraction(self) -> str:
        return f"try_divide({self.hits}, {self.out_of})"

    def interval(self, z: float) -> Interval:
        """Return the Wilson score interval, which stays within [0, 1] and has nonzero width even at 0 or 1."""
        p = self.fraction
        z2_over_n = f"try_divide({z * z!r}D, {self.out_of})"
        margin = f"sqrt({z2_over_n} * {p} * (1 - {p}) + {z2_over_n} * {z2_over_n} / 4)"
        low = f"if({p} = 0, 0D, ({p} + {z2_over_n} / 2 - {margin}) / (1 + {z2_over_n}))"
        high = (
            f"if({p} = 1, 1D, ({p} + {z2_over_n} / 2 + {margin}) / (1 + {z2_over_n}))"
        )
        return Interval(p, low, high)


def count_confusion_cells() -> list[Column]:
    """Aggregate ``label`` and ``prediction`` into confusion matrix counts, ignoring values other than 0 or 1."""
    return [
        expr(f"count_if(label = {a} AND prediction = {p}) AS n{a}{p}")
        for a in LABELS
        for p in LABELS
    ]


def accuracy() -> Proportion:
    """Return the proportion of predictions that are correct."""
    return Proportion("(n00 + n11)", TOTAL_COUNT_SQL)


def precision(label: int) -> Proportion:
    """Return true positives over predicted positives for ``label``."""
    return Proportion(f"n{label}{label}", f"(n0{label} + n1{label})")


def recall(label: int) -> Proportion:
    """Return true positives over actual positives for ``label``."""
    return Proportion(f"n{label}{label}", f"(n{label}0 + n{label}1)")


def headline_metrics(
    positive_label: int = 0, decimals: int | None = None
) -> dict[str, Column]:
    """Return accuracy, AUC, precision and recall as percentages.

    Precision and recall are computed for ``positive_label``; the default 0 is the majority class.
    ``auc`` is the ROC AUC of the hard 0/1 predictions, which equals the mean recall of the two classes.
    """
    if positive_label not in LABELS:
        raise ValueError("positive_label must be 0 or 1.")
    metrics = {
        "accuracy": expr(f"100 * {accuracy().fraction}"),
        "auc": expr(f"50 * ({recall(0).fraction} + {recall(1).fraction})"),
        "precision": expr(f"100 * {precision(positive_label).fraction}"),
        "recall": expr(f"100 * {recall(positive_label).fraction}"),
    }
    if decimals is None:
        return metrics
    return {name: F.round(metric, decimals) for name, metric in metrics.items()}


def mean_interval(first: Interval, second: Interval) -> Interval:
    """Return the interval for the mean of two independent estimates, using Newcombe's square-and-add method."""
    mean = f"(({first.estimate} + {second.estimate}) / 2)"
    lower_margin = (
        f"hypot({first.estimate} - {first.low}, {second.estimate} - {second.low}) / 2"
    )
    upper_margin = (
        f"hypot({first.high} - {first.estimate}, {second.high} - {second.estimate}) / 2"
    )
    return Interval(mean, f"({mean} - {lower_margin})", f"({mean} + {upper_margin})")


def sigmoid(margin: Column) -> Column:
    """Convert log odds to the probability of label 1."""
    return 1 / (1 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log) from log odds, without overflowing on large margins."""
    return greatest(margin, lit(0.0)) - margin * label + log1p(exp(-F.abs(margin)))


def hinge_loss(margin: Column, label: Column) -> Column:
    """Compute per-row hinge loss from a margin and a 0/1 label."""
    return greatest(1 - (2 * label - 1) * margin, lit(0.0))
