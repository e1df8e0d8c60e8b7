"""End-to-end pipeline from a raw source to a comparison of fitted classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from twofold.models.classifiers import (
    CLASSIFIERS,
    Classifier,
    ModelResult,
    build_comparison_table,
    for_each_classifier,
    train_and_test,
)
from twofold.models.release import ReleasedModel
from twofold.operators.cleaning import drop_incomplete_rows
from twofold.operators.evaluation import to_confusion_matrix
from twofold.operators.imputation import FillValues
from twofold.operators.roles import schema_report
from twofold.settings import ModelSettings, SplitSettings
from twofold.sources.files import load, publish, publish_all
from twofold.workflows.exploration import Exploration, explore
from twofold.workflows.preparation import TrainingData, prepare


@dataclass(frozen=True)
class Comparison:
    """The outputs of a classifier comparison run."""

    exploration: Exploration
    data: TrainingData
    results: Sequence[ModelResult]

    @property
    def table(self) -> DataFrame:
        """One row per model, with its test confusion counts, metrics and runtime in minutes."""
        return build_comparison_table(self.results)

    @property
    def models(self) -> dict[str, Model]:
        """The fitted models, keyed by name."""
        return {result.classifier.name: result.model for result in self.results}

    def release(self, model_name: str) -> ReleasedModel:
        """Bundle the named model with its encoding so it can be saved or used to score raw rows."""
        return ReleasedModel(self.data.encoding, self.models[model_name])

    @property
    def champion(self) -> str:
        """The name of the model with the highest ``auc``. Ties go to the lowest ``position``."""
        return self.table.orderBy(desc_nulls_last("auc"), "position").first().model_name

    def save_champion(self, output_dir: str) -> None:
        """Save the champion without refitting, and the table with ``is_champion`` to ``<output_dir>/comparison``."""
        champion = self.champion
        comparison_df = self.table
        publish(
            comparison_df.withColumn("is_champion", col("model_name") == champion),
            f"{output_dir}/comparison",
        )
        self.release(champion).save(comparison_df.sparkSession, output_dir)

    def reports(self) -> dict[str, DataFrame]:
        """Return all reports, from the source schema to the model comparison, keyed by name."""
        confusion_df = to_confusion_matrix(self.table, ["model_name"])
        return {
            **self.exploration.reports(),
            "model_frame_schema": schema_report(self.data.split.train),
            "split_summary": self.data.split.summary("label").orderBy("split", "label"),
            "confusion_matrices": confusion_df.orderBy(
                "model_name", "label", "prediction"
            ),
            "comparison": self.table,
        }

    def publish_reports(self, output_dir: str) -> dict[str, DataFrame]:
        """Write each report to its own table under ``output_dir``."""
        return publish_all(self.reports(), output_dir)


def compare_classifiers(
    spark: SparkSession,
    source: str,
    source_format: str,
    id_column: str,
    target: str,
    split_settings: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    *,
    role_overrides: Mapping[str, str] | None = None,
    read_options: Mapping[str, object] | None = None,
    classifiers: Sequence[Classifier] = CLASSIFIERS,
    positive_label: int = 0,
    fill_values: FillValues = FillValues({}),
) -> Comparison:
    """Load, clean, encode and split a source, then train and evaluate all classifiers on the same split.

    Args:
        source: a file or directory path, or the name of a catalog table.
        source_format: any format that Spark reads, or ``"table"``.
        split_settings: the training fraction and the seed, which also seeds the tree models.
        role_overrides: roles that cannot be inferred from the column type, such as for integer codes.
        positive_label: the label used for precision and recall; 0 is the majority class.
        fill_values: values imputed for missing predictors. Profiles are computed before imputation.

    Cleaned rows still missing a predictor or the target are profiled but excluded from modelling.

    Raises:
        NotBinaryError: if the target does not have exactly two classes. Raised before any training.
    """
    raw_df = load(spark, source, source_format, **(read_options or {}))
    exploration = explore(raw_df, id_column, target, role_overrides)
    roles = exploration.roles
    complete_df = drop_incomplete_rows(
        fill_values.apply(exploration.cleaned), roles.required
    )
    data = prepare(
        complete_df, roles, split_settings, max_categories=settings.max_categories
    )

    def evaluate_classifier(classifier: Classifier) -> ModelResult:
        return train_and_test(
            classifier, data.split, settings, split_settings.seed, positive_label
        )

    return Comparison(
        exploration,
        data,
        for_each_classifier(
            evaluate_classifier, classifiers, data.split.train, settings
        ),
    )
