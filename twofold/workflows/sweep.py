"""Resumable parameter sweep that compares classifiers over a table of requested settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import collect_set, explode, lit, struct, to_json
from pyspark.sql.types import StructType

from twofold.functions.columns import columns
from twofold.models.classifiers import CLASSIFIERS, Classifier, train_and_test
from twofold.operators.encoding import Encoding
from twofold.operators.roles import ColumnRoles
from twofold.runtime import max_concurrent_fits, run_concurrently, create_small_df
from twofold.settings import (
    DEFAULT_MAX_CATEGORIES,
    InvalidSettingsError,
    ModelSettings,
    SplitSettings,
)
from twofold.sources.keyed_table import KeyedTable
from twofold.workflows.preparation import build_checkpointed_split

_RUN_BATCH_SIZE = 64

RESULT_SCHEMA = """
    run_id bigint, model_name string, status string, n_rows bigint, n_train bigint,
    n00 bigint, n01 bigint, n10 bigint, n11 bigint, accuracy double, auc double, precision double, recall double,
    minutes double, problem string, request string
"""


def parse_request(request: Row) -> tuple[SplitSettings, ModelSettings]:
    """Parse the settings from a row with ``train_split``, ``random_state`` and optional model settings."""
    params = request.asDict()
    overrides = {
        field.name: params[field.name]
        for field in fields(ModelSettings)
        if params.get(field.name) is not None
    }
    return SplitSettings(params["train_split"], params["random_state"]), ModelSettings(
        **overrides
    )


def run_parameter_sweep(
    df: DataFrame,
    roles: ColumnRoles,
    requests_df: DataFrame,
    output_dir: str,
    classifiers: Sequence[Classifier] = CLASSIFIERS,
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> DataFrame:
    """Train and evaluate every classifier for each ``run_id`` in ``requests_df``; return the results table.

    Each result is upserted into the table in ``output_dir`` as soon as it is available. A rerun with
    the same data and directory trains only the models that have no result or whose settings changed.
    A run with out-of-range settings gets status ``invalid`` and an error in ``problem``; other runs continue.
    """
    spark = df.sparkSession
    encoding = Encoding.fit_binary(df, roles, max_categories)
    schema = StructType.fromDDL(RESULT_SCHEMA)
    table = KeyedTable(spark, output_dir, schema, keys=["run_id", "model_name"])

    def run_request(pending_request: Row) -> None:
        request_json, request, model_names = pending_request
        pending_classifiers = [
            classifier for classifier in classifiers if classifier.name in model_names
        ]

        def upsert_results(results_df: DataFrame, status: str) -> None:
            metadata = {
                "run_id": request.run_id,
                "status": status,
                "request": request_json,
            }
            table.upsert(
                results_df.withColumns(
                    {name: lit(value) for name, value in metadata.items()}
                ).to(schema)
            )

        try:
            split_settings, settings = parse_request(request)
        except InvalidSettingsError as error:
            error_rows = [
                (classifier.name, str(error)) for classifier in pending_classifiers
            ]
            upsert_results(
                create_small_df(spark, error_rows, "model_name string, problem string"),
                "invalid",
            )
            return

        split = build_checkpointed_split(df, encoding, split_settings)

        def evaluate_classifier(classifier: Classifier) -> None:
            upsert_results(
                train_and_test(classifier, split, settings, split_settings.seed).stats,
                "done",
            )

        run_concurrently(
            spark,
            evaluate_classifier,
            pending_classifiers,
            max_concurrent_fits(split.train),
        )

    for batch in batched(
        _get_pending_requests(requests_df, classifiers, table.read()).toLocalIterator(),
        _RUN_BATCH_SIZE,
    ):
        run_concurrently(spark, run_request, batch, max_concurrent_fits(df))
    return table.read()


def _get_pending_requests(
    requests_df: DataFrame, classifiers: Sequence[Classifier], results_df: DataFrame
) -> DataFrame:
    """Return each pending request as JSON and as a struct, with the names of the models missing a result."""
    settings_struct = struct(*columns(sorted(requests_df.columns)))
    expected_df = requests_df.select(
        to_json(settings_struct).alias("request"),
        settings_struct.alias("settings"),
        explode(lit([classifier.name for classifier in classifiers])).alias(
            "model_name"
        ),
    )
    pending_df = expected_df.join(results_df, ["request", "model_name"], "anti")
    return (
        pending_df.groupBy("request", "settings")
        .agg(collect_set("model_name"))
        .orderBy("settings.run_id")
    )
