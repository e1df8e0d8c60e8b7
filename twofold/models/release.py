"""Train, save and load a model together with its encoding, and use it to score new data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from twofold.functions.columns import columns
from twofold.models.boosting import load_boosted_trees
from twofold.models.classifiers import LOGISTIC_REGRESSION, Classifier
from twofold.models.forest import load_forest
from twofold.operators.encoding import STATUS, Encoding
from twofold.operators.roles import ColumnRoles
from twofold.runtime import materialize_checkpoint
from twofold.settings import DEFAULT_SEED, ModelSettings
from twofold.sources import filesystem
from twofold.sources.files import publish

_TREE_LOADERS = {
    "RandomForestClassificationModel": load_forest,
    "GBTClassificationModel": load_boosted_trees,
}


@dataclass(frozen=True)
class ReleasedModel:
    """A fitted model bundled with the vocabularies and class names needed for scoring."""

    encoding: Encoding
    model: Model

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        classifier: Classifier = LOGISTIC_REGRESSION,
        settings: ModelSettings = ModelSettings(),
        seed: int = DEFAULT_SEED,
    ) -> ReleasedModel:
        """Fit the encoding and a classifier on all the given usable rows, with no holdout set."""
        encoding = Encoding.fit_binary(df, roles, settings.max_categories)
        return cls(
            encoding,
            classifier.fit(
                materialize_checkpoint(encoding.model_frame(df)), settings, seed
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new folder. The encoding is written last, so a partial save cannot be loaded."""
        PipelineModel([self.model]).save(f"{folder}/model")
        self.encoding.save(spark, f"{folder}/encoding")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ReleasedModel:
        """Load the model and encoding written by :meth:`save`."""
        encoding = Encoding.load(spark, f"{folder}/encoding")
        (stage_path,) = filesystem.find(spark, f"{folder}/model/stages", "0_*")
        (metadata_path,) = filesystem.find(spark, f"{stage_path}/metadata", "part-*")
        class_name = json.loads(
            spark.read.text(filesystem.escape_glob(metadata_path)).first().value
        )["class"].rpartition(".")[2]
        if class_name in _TREE_LOADERS:
            return cls(encoding, _TREE_LOADERS[class_name](spark, stage_path))
        return cls(encoding, PipelineModel.load(f"{folder}/model").stages[0])

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, ``status``, a score and ``predicted_<target>`` for every row.

        The score is the ``probability`` of label 1, or the ``margin`` if the model does not output probabilities.
        Rows that cannot be encoded are retained with their status and a null score and prediction.
        """
        scored_df = self.model.transform(self.encoding.vectorize(df, keep))
        score_col, source_col = (
            ("probability",) * 2
            if "probability" in scored_df.columns
            else ("margin", "rawPrediction")
        )
        predicted_class = lit(list(self.encoding.binary_classes()))[
            col("prediction").cast("int")
        ]
        is_valid = col(STATUS) == "ok"
        return scored_df.select(
            *columns(keep),
            col(STATUS).alias("status"),
            when(is_valid, vector_to_array(col(source_col))[1]).alias(score_col),
            when(is_valid, predicted_class).alias(
                f"predicted_{self.encoding.roles.target}"
            ),
        )


def score_with_saved_model(
    df: DataFrame, model_folder: str, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load a released model, score the rows, and write them with their ids to a new table."""
    model = ReleasedModel.load(df.sparkSession, model_folder)
    passthrough_cols = list(dict.fromkeys([*keep, model.encoding.roles.id]))
    return publish(model.score(df, passthrough_cols), table)
