"""A common interface for training and evaluating the four classifiers."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from twofold.functions.metrics import CONFUSION_CELLS
from twofold.models.binned_rows import sharing_bins
from twofold.models.boosting import fit_boosted_trees
from twofold.models.forest import fit_forest
from twofold.models.linear import fit_logistic, fit_svm
from twofold.models.tree_levels import should_grow_levelwise
from twofold.operators.evaluation import (
    to_confusion_matrix,
    confusion_counts,
    with_metrics,
)
from twofold.operators.splitting import SPLIT_COLUMN, TEST, Split
from twofold.runtime import (
    Result,
    max_concurrent_fits,
    run_concurrently,
    create_small_df,
    union_all,
)
from twofold.settings import DEFAULT_SEED, ModelSettings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Classifier:
    """A classifier type: its sort position in comparisons, its names, and ``fit(train, settings, seed)``."""

    position: int
    name: str
    short_name: str
    fit: Callable[[DataFrame, ModelSettings, int], Model]


def _ignore_seed(fit: Callable[[DataFrame, ModelSettings], Model]):
    return lambda train, settings, seed: fit(train, settings)


# Each classifier's display name in reports and sort order in comparisons.
LOGISTIC_REGRESSION = Classifier(
    1, "Logistic Regression", "lr", _ignore_seed(fit_logistic)
)
RANDOM_FOREST = Classifier(2, "Random Forest", "rf", fit_forest)
LINEAR_SVM = Classifier(3, "Support Vector Machine", "svm", _ignore_seed(fit_svm))
GRADIENT_BOOSTING = Classifier(4, "Gradient Boosting Machine", "gbm", fit_boosted_trees)

CLASSIFIERS = (LOGISTIC_REGRESSION, RANDOM_FOREST, LINEAR_SVM, GRADIENT_BOOSTING)
LINEAR_CLASSIFIERS = (LOGISTIC_REGRESSION, LINEAR_SVM)
TREE_CLASSIFIERS = (RANDOM_FOREST, GRADIENT_BOOSTING)

_COUNTS_SCHEMA = "position int, model_name string, n_rows bigint, n_train bigint, n00 bigint, n01 bigint, n10 bigint, n11 bigint"


@dataclass(frozen=True)
class ModelResult:
    """A fitted model and its test set metrics.

    Attributes:
        stats: one row with ``position, model_name, n_rows, n_train``, the four confusion matrix counts,
            the four metrics as percentages, and the elapsed ``minutes`` for training and evaluation.
    """

    classifier: Classifier
    model: Model
    stats: DataFrame

    @property
    def confusion_matrix(self) -> DataFrame:
        """The test set confusion matrix, with columns ``label, prediction, n_rows``."""
        return to_confusion_matrix(self.stats)


def train_and_test(
    classifier: Classifier,
    split: Split,
    settings: ModelSettings = ModelSettings(),
    seed: int = DEFAULT_SEED,
    positive_label: int = 0,
) -> ModelResult:
    """Fit a classifier on the training set and evaluate it on the test set. Both need ``label`` and ``features``."""
    start_time = time.monotonic()
    model = classifier.fit(split.train, settings, seed)
    confusion = confusion_counts(model.transform(split.test)).first()
    minutes = round((time.monotonic() - start_time) / 60, 3)
    log.info("%s was fitted and tested in %.3f minutes", classifier.name, minutes)

    n_train = split.train.count()
    counts = (
        classifier.position,
        classifier.name,
        n_train + confusion.n_rows,
        n_train,
        *(confusion[cell] for cell in CONFUSION_CELLS),
    )
    stats = with_metrics(
        create_small_df(split.rows.sparkSession, [counts], _COUNTS_SCHEMA),
        positive_label,
        decimals=2,
    )
    return ModelResult(classifier, model, stats.withColumn("minutes", lit(minutes)))


def for_each_classifier(
    job: Callable[[Classifier], Result],
    classifiers: Sequence[Classifier],
    train: DataFrame,
    settings: ModelSettings,
) -> list[Result]:
    """Run ``job`` concurrently for each classifier, where each call fits a model on ``train``.

    Concurrency is limited for MLlib fits on large datasets, as each caches its own copy of the data. Level-wise
    tree fits share one small cache, so they start immediately and use idle time between the other fits' passes.
    """
    semaphore = threading.Semaphore(max_concurrent_fits(train))

    def run_throttled(classifier: Classifier) -> Result:
        with (
            nullcontext()
            if classifier in TREE_CLASSIFIERS and should_grow_levelwise(train, settings)
            else semaphore
        ):
            return job(classifier)

    with sharing_bins(train):
        return run_concurrently(train.sparkSession, run_throttled, classifiers)


def fit_classifiers(
    classifiers: Sequence[Classifier],
    train: DataFrame,
    settings: ModelSettings = ModelSettings(),
    seed: int = DEFAULT_SEED,
) -> dict[Classifier, Model]:
    """Fit multiple classifiers concurrently on the same training data."""
    models = for_each_classifier(
        lambda classifier: classifier.fit(train, settings, seed),
        classifiers,
        train,
        settings,
    )
    return dict(zip(classifiers, models))


def build_comparison_table(results: Sequence[ModelResult]) -> DataFrame:
    """Union the results' stats into one DataFrame ordered by ``position``, without selecting a best model."""
    return union_all(result.stats for result in results).orderBy("position")


def predict(model: Model, df: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Add the model's predicted label to a DataFrame with a ``features`` column."""
    return (
        model.transform(df)
        .drop("rawPrediction", "probability")
        .withColumnRenamed("prediction", output_col)
    )


def holdout_predictions(split: Split, models: dict[Classifier, Model]) -> DataFrame:
    """Return all rows with a ``<short name>_prediction`` column per model, null outside the test set."""
    is_test = col(SPLIT_COLUMN) == TEST
    test_df = split.rows.filter(is_test)
    for classifier, model in models.items():
        test_df = predict(model, test_df, f"{classifier.short_name}_prediction")
    return test_df.unionByName(split.rows.filter(~is_test), allowMissingColumns=True)


def comparison_position(model_name: Column) -> Column:
    """Return the named classifier's sort position in comparisons, or null for an unknown name."""
    return coalesce(
        *[
            when(model_name == classifier.name, classifier.position)
            for classifier in CLASSIFIERS
        ]
    )
