"""Settings for the train/test split and the four classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

DEFAULT_SEED = 1234
DEFAULT_MAX_CATEGORIES = 1_000_000
SPLIT_METHODS = ("row", "id", "random")
MAX_TREE_DEPTH = 30


class InvalidSettingsError(ValueError):
    """One or more settings are out of range."""


def _validate_rules(rules: Mapping[str, bool]) -> None:
    errors = [message for message, is_valid in rules.items() if not is_valid]
    if errors:
        raise InvalidSettingsError("; ".join(errors))


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the train/test split.

    ``method`` determines how each row is assigned to a split:

    * ``"row"``: a seeded hash of all its values. The split is deterministic across clusters.
    * ``"id"``: a seeded MD5 digest of its ID, so rows with the same ID go to the same split.
    * ``"random"``: seeded random sampling, reproducible only if the partitioning is unchanged.
    """

    train_share: float = 0.8
    seed: int = DEFAULT_SEED
    method: str = "row"

    def __post_init__(self) -> None:
        _validate_rules(
            {
                "train_share must lie strictly between 0 and 1": 0
                < self.train_share
                < 1,
                f"method must be one of {', '.join(SPLIT_METHODS)}": self.method
                in SPLIT_METHODS,
            }
        )


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the four classifiers.

    Attributes:
        max_iter: maximum iterations for the two linear models, and the number of boosted trees.
        max_depth: maximum tree depth.
        max_bins: number of bins the tree models use to discretize a continuous feature.
        n_trees: number of trees in the random forest.
        fit_intercept: whether the linear models have an (unpenalized) intercept.
        lr_standardize: regularize logistic regression weights as if features had unit variance.
        svm_standardize: the same for the support vector machine.
        elasticnet_param: elastic net mixing parameter (L1 ratio) for logistic regression.
        reg_param: regularization strength for both linear models.
        aggregation_depth: tree aggregation depth for the linear models' gradients. Does not
            affect the fitted model; derived from the number of partitions by default.
        max_categories: training fails before any fit if a predictor's cardinality exceeds this. High
            cardinality suggests free text or an ID, which would give a model one weight per row.
    """

    max_iter: int = 100
    max_depth: int = 10
    max_bins: int = 5
    n_trees: int = 1000
    fit_intercept: bool = True
    lr_standardize: bool = False
    svm_standardize: bool = True
    elasticnet_param: float = 0.8
    reg_param: float = 0.4
    aggregation_depth: int | None = None
    max_categories: int = DEFAULT_MAX_CATEGORIES

    def __post_init__(self) -> None:
        depth = self.aggregation_depth
        _validate_rules(
            {
                "max_iter must be at least 1": self.max_iter >= 1,
                f"max_depth must be 0 to {MAX_TREE_DEPTH}": 0
                <= self.max_depth
                <= MAX_TREE_DEPTH,
                "max_bins must be at least 2": self.max_bins >= 2,
                "n_trees must be at least 1": self.n_trees >= 1,
                "elasticnet_param must be 0 to 1": 0 <= self.elasticnet_param <= 1,
                "reg_param must be finite and not negative": 0
                <= self.reg_param
                < math.inf,
                "aggregation_depth must be at least 2": depth is None or depth >= 2,
                "max_categories must be at least 1": self.max_categories >= 1,
            }
        )

    @property
    def l1_penalty(self) -> float:
        """The coefficient of ``sum(|w|)`` in the logistic regression objective."""
        return self.reg_param * self.elasticnet_param

    @property
    def l2_penalty(self) -> float:
        """The coefficient of ``sum(w ** 2) / 2`` in the logistic regression objective."""
        return self.reg_param * (1 - self.elasticnet_param)
