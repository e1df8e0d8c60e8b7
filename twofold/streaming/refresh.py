"""Logistic regression that is retrained and saved as labelled records arrive."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from twofold.functions.columns import column
from twofold.models.linear import fit_logistic, logistic_objective
from twofold.operators.cleaning import drop_incomplete_rows
from twofold.runtime import create_small_df
from twofold.settings import ModelSettings
from twofold.sources.keyed_table import KeyedTable
from twofold.streaming.sinks import LiveTable, make_replay_safe
from twofold.streaming.sources import deduplicate_records

MODEL_SCHEMA = "n_rows bigint, n_positive bigint, intercept double, weights array<double>, objective double, saved_as string"


class RefreshedModel:
    """Stores deduplicated labelled records and retrains after every micro-batch that adds new ones.

    Old and new records are weighted equally, so every refit scans the full history and the trigger
    interval determines the cost. If ``min_growth`` is above 0, a running job defers retraining until
    the history has grown by that fraction. Every model is saved.
    """

    def __init__(
        self,
        stream: DataFrame,
        id_column: str,
        is_positive: Column,
        continuous: Sequence[str],
        output_dir: str,
        settings: ModelSettings = ModelSettings(),
        min_growth: float = 0.0,
    ) -> None:
        """``is_positive`` is true for label 1, false for label 0 and null for unlabelled records."""
        self._spark = stream.sparkSession
        self._folder = output_dir
        self._settings = settings
        self._min_growth = min_growth
        self._refits = KeyedTable(
            self._spark, f"{output_dir}/refits", StructType.fromDDL(MODEL_SCHEMA)
        )

        labelled_df = drop_incomplete_rows(stream, continuous).filter(
            is_positive.isNotNull()
        )
        examples_df = labelled_df.select(
            column(id_column).alias("record"),
            is_positive.cast("double").alias("label"),
            array(*[column(name).cast("double") for name in continuous]).alias(
                "numbers"
            ),
        )
        self._history = KeyedTable(
            self._spark, f"{output_dir}/history", examples_df.schema
        )
        writer = deduplicate_records(examples_df, "record").writeStream.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        )
        self._job = LiveTable(
            self._spark, writer.foreachBatch(make_replay_safe(self._absorb)), self.read
        )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a streaming query that runs until it is stopped."""
        return self._job.start(interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, retrain if the model is stale, and return :meth:`read`."""
        self._job.catch_up()
        self._refit(min_growth=0)
        return self.read()

    def read(self) -> DataFrame:
        """Return the latest model as a single row. Its weights are null until both labels have been seen."""
        untrained_df = create_small_df(
            self._spark, [(0, 0, None, None, None, None)], MODEL_SCHEMA
        )
        return (
            self._refits.read()
            .unionByName(untrained_df)
            .orderBy(desc("n_rows"))
            .limit(1)
        )

    def load_model(self) -> LogisticRegressionModel | None:
        """Load the latest saved model, or return ``None`` if there is none."""
        relative_path = self._newest().saved_as
        return (
            None
            if relative_path is None
            else LogisticRegressionModel.load(f"{self._folder}/{relative_path}")
        )

    def _newest(self) -> Row:
        return self.read().first()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> bool:
        is_new = self._history.upsert(batch_df, batch_id)
        self._refit(self._min_growth)
        return is_new

    def _refit(self, min_growth: float) -> None:
        """Retrain on the full history if it has grown enough since the latest model."""
        latest_refit = self._newest()
        history_df = self._history.read()
        n_rows, n_positive = history_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        n_new = n_rows - latest_refit.n_rows
        if n_new and (
            latest_refit.weights is None or n_new >= min_growth * latest_refit.n_rows
        ):
            train_df = history_df.select(
                "label", array_to_vector(col("numbers")).alias("features")
            )
            self._refits.upsert(
                create_small_df(
                    self._spark, [self._fit(train_df, n_rows, n_positive)], MODEL_SCHEMA
                )
            )

    def _fit(self, train_df: DataFrame, n_rows: int, n_positive: int) -> tuple:
        if n_positive in (0, n_rows):
            return n_rows, n_positive, None, None, None, None
        model = fit_logistic(train_df, self._settings)
        relative_path = f"models/{n_rows}-rows-{uuid.uuid4().hex[:8]}"
        model.save(f"{self._folder}/{relative_path}")
        objective = logistic_objective(model, train_df, self._settings).value
        return (
            n_rows,
            n_positive,
            model.intercept,
            model.coefficients.toArray().tolist(),
            objective,
            relative_path,
        )
