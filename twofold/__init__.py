"""Twofold: binary classification on Spark, from a raw table to evaluated models."""

from twofold.models.classifiers import (
    CLASSIFIERS,
    GRADIENT_BOOSTING,
    LINEAR_SVM,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ModelResult,
    train_and_test,
)
from twofold.models.release import ReleasedModel
from twofold.operators.encoding import Encoding, NotBinaryError
from twofold.operators.imputation import FillValues
from twofold.operators.roles import ColumnRoles, assign_roles
from twofold.operators.splitting import Split, split_rows
from twofold.runtime import temporary_tables
from twofold.session import build_session
from twofold.settings import InvalidSettingsError, ModelSettings, SplitSettings
from twofold.sources.files import load, save
from twofold.workflows.comparison import Comparison, compare_classifiers
from twofold.workflows.exploration import Exploration, explore
from twofold.workflows.preparation import load_prepared, prepare, prepare_in_stages

__all__ = [
    "CLASSIFIERS",
    "GRADIENT_BOOSTING",
    "LINEAR_SVM",
    "LOGISTIC_REGRESSION",
    "RANDOM_FOREST",
    "ColumnRoles",
    "Comparison",
    "Encoding",
    "Exploration",
    "FillValues",
    "InvalidSettingsError",
    "ModelResult",
    "ModelSettings",
    "NotBinaryError",
    "ReleasedModel",
    "Split",
    "SplitSettings",
    "assign_roles",
    "build_session",
    "compare_classifiers",
    "explore",
    "load",
    "load_prepared",
    "prepare",
    "prepare_in_stages",
    "save",
    "split_rows",
    "temporary_tables",
    "train_and_test",
]
