"""End-to-end tests for model comparison, release, validation, and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    FAST_MODEL_SETTINGS,
    to_numpy_arrays,
    assert_same_rows,
    minimize_elastic_net,
    run_sql,
)
from twofold import (
    CLASSIFIERS,
    LINEAR_SVM,
    LOGISTIC_REGRESSION,
    ColumnRoles,
    InvalidSettingsError,
    NotBinaryError,
    ReleasedModel,
    SplitSettings,
    compare_classifiers,
    load_prepared,
    prepare_in_stages,
    save,
    train_and_test,
)
from twofold.cli import main
from twofold.functions.metrics import CONFUSION_CELLS
from twofold.plans import features, loading, scoring, sql, training
from twofold.plans.tables import read_table, subscriber_roles
from twofold.workflows import preparation
from twofold.workflows.sweep import run_parameter_sweep
from twofold.workflows.validation import run_monthly_backtest

CLASSIFIER_NAMES = [classifier.name for classifier in CLASSIFIERS]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args):
    raise SimulatedJobFailure


def assert_valid_result(
    result, n_rows: int, floor: float = 62, svm_floor: float = 53
) -> None:
    assert (
        result.n_train + sum(result[cell] for cell in CONFUSION_CELLS)
        == result.n_rows
        == n_rows
    )
    assert 0.77 <= result.n_train / n_rows <= 0.83
    assert result.auc >= (svm_floor if result.model_name == LINEAR_SVM.name else floor)


@pytest.mark.parametrize(
    "job",
    [
        training.logistic_regression,
        training.random_forest,
        training.linear_svm,
        training.gradient_boosting,
    ],
)
def test_each_classifier_learns_churn(spark, medium_tables, subscribers, job):
    (result,) = job(spark, medium_tables, FAST_MODEL_SETTINGS).collect()
    assert_valid_result(result, subscribers.count())


def test_end_to_end_comparison_from_csv_files(spark, medium_tables, tmp_path):
    results = training.classifier_comparison(
        spark, medium_tables, FAST_MODEL_SETTINGS, str(tmp_path)
    ).collect()
    valid_rows_sql = f"""
        WITH {sql.EXTRACTED_CTE} SELECT DISTINCT * EXCLUDE (file_name) FROM extracted WHERE {sql.all_present(sql.REQUIRED_COLUMNS)}
    """
    assert [row[:2] for row in results] == list(enumerate(CLASSIFIER_NAMES, start=1))
    assert len({(row.n_train, row.n00 + row.n01) for row in results}) == 1
    for result in results:
        assert_valid_result(
            result, len(run_sql(medium_tables, valid_rows_sql).fetchall())
        )

    row_counts = {
        report.name: spark.read.parquet(str(report)).count()
        for report in tmp_path.iterdir()
    }
    assert row_counts.pop("categorical_profile") > 30
    assert row_counts == {
        "schema": 15,
        "audit": 1,
        "numeric_profile": 8,
        "class_means_report": 8,
        "target_rate": 3,
        "model_frame_schema": 3,
        "split_summary": 6,
        "confusion_matrices": 16,
        "comparison": 4,
    }
    assert (
        spark.read.parquet(f"{tmp_path}/comparison").where("minutes > 0").count() == 4
    )


def test_end_to_end_comparison_on_retention_offers(spark, medium_tables):
    required_cols = [*training.OFFER_PREDICTORS, "accepted"]
    valid_offers = run_sql(
        medium_tables,
        f"SELECT DISTINCT offer_id FROM retention_offers WHERE {sql.all_present(required_cols)}",
    ).fetchall()
    results = training.catalog_table_comparison(
        spark, medium_tables, FAST_MODEL_SETTINGS
    ).collect()
    assert [(row.model_name, row.class_0) for row in results] == [
        (name, 1) for name in CLASSIFIER_NAMES
    ]
    for result in results:
        assert_valid_result(result, len(valid_offers), floor=60, svm_floor=50)


def test_models_trained_on_catalog_table_score_identically_after_reload(
    spark, small_tables, tmp_path
):
    raw_df = read_table(spark, small_tables, "subscribers")
    raw_df.write.saveAsTable("lines")
    run = compare_classifiers(
        spark,
        "lines",
        "table",
        "phone_number",
        "churn",
        settings=replace(FAST_MODEL_SETTINGS, max_iter=2),
    )
    assert list(run.models) == CLASSIFIER_NAMES
    assert [row.n_rows for row in run.results[0].confusion_matrix.collect()] == list(
        run.table.select(*CONFUSION_CELLS).first()
    )
    for name in CLASSIFIER_NAMES:
        run.release(name).save(spark, f"{tmp_path}/{name}")
        scores_df = ReleasedModel.load(spark, f"{tmp_path}/{name}").score(
            raw_df, ["phone_number"]
        )
        assert scores_df.columns[2] == (
            "margin" if name == LINEAR_SVM.name else "probability"
        )
        assert_same_rows(scores_df, run.release(name).score(raw_df, ["phone_number"]))


def test_non_binary_target_raises_before_training(spark, tmp_path):
    save(
        spark.range(30).selectExpr("id", "id AS x", "id % 3 AS y"),
        f"{tmp_path}/in",
        "csv",
    )
    with pytest.raises(NotBinaryError):
        compare_classifiers(
            spark,
            f"{tmp_path}/in",
            "csv",
            "id",
            "y",
            classifiers=[replace(LINEAR_SVM, fit=stop)],
        )


def test_max_categories_is_configurable(spark, tmp_path):
    save(
        spark.range(30).selectExpr("id", "concat('v', id) AS c", "id % 2 AS y"),
        f"{tmp_path}/in",
    )
    for max_categories, expected_error in (
        (29, InvalidSettingsError),
        (30, SimulatedJobFailure),
    ):
        settings = replace(FAST_MODEL_SETTINGS, max_categories=max_categories)
        failing_classifier = replace(LINEAR_SVM, fit=stop)
        with pytest.raises(expected_error):
            compare_classifiers(
                spark,
                f"{tmp_path}/in",
                "parquet",
                "id",
                "y",
                settings=settings,
                classifiers=[failing_classifier],
            )


def test_all_models_fit_with_constant_categorical_column(spark, tmp_path):
    save(
        spark.range(400).selectExpr("id", "'only' AS c", "id % 2 AS x", "id % 2 AS y"),
        f"{tmp_path}/in",
    )
    run = compare_classifiers(
        spark,
        f"{tmp_path}/in",
        "parquet",
        "id",
        "y",
        settings=replace(FAST_MODEL_SETTINGS, reg_param=0.01),
    )
    assert [row.auc for row in run.table.collect()] == [
        100
    ] * 4 and run.champion == CLASSIFIER_NAMES[0]


def test_end_to_end_comparison_on_numeric_features_with_missing_values(
    spark, medium_tables, tmp_path
):
    results = training.numeric_only_comparison(
        spark, medium_tables, FAST_MODEL_SETTINGS, str(tmp_path)
    ).collect()
    n_rows = len(
        run_sql(
            medium_tables,
            "SELECT DISTINCT * FROM usage_history WHERE churn IS NOT NULL",
        ).fetchall()
    )
    assert [row[:3] for row in results] == [
        (position, name, n_rows)
        for position, name in enumerate(CLASSIFIER_NAMES, start=1)
    ]
    assert all(row.auc >= 55 for row in results)
    assert spark.read.parquet(f"{tmp_path}/categorical_profile").isEmpty()
    assert (
        not spark.read.parquet(f"{tmp_path}/numeric_profile")
        .where("missing_no_obs > 0")
        .isEmpty()
    )


def test_champion_model_is_released_and_scores_feed(spark, medium_tables):
    churn_by_record = dict(
        run_sql(
            medium_tables, "SELECT record_id, churn FROM subscriber_feed"
        ).fetchall()
    )
    rows = scoring.champion_release(spark, medium_tables, FAST_MODEL_SETTINGS).collect()
    ((champion_name, aucs),) = {(row.model_name, tuple(row.test_aucs)) for row in rows}
    assert champion_name == CLASSIFIER_NAMES[aucs.index(max(aucs))] and sorted(
        row.record_id for row in rows
    ) == sorted(churn_by_record)
    assert all(
        (row.score is None) == (row.predicted_churn is None) == (row.status != "ok")
        for row in rows
    )
    label_pairs = [
        (churn_by_record[row.record_id], row.predicted_churn)
        for row in rows
        if row.status == "ok"
    ]
    recalls = [
        np.mean(
            [predicted == label for actual, predicted in label_pairs if actual == label]
        )
        for label in ("no", "yes")
    ]
    assert np.mean(recalls) >= 0.65


def test_holdout_predictions(spark, medium_tables, subscribers):
    predictions_df = training.holdout_predictions(
        spark, medium_tables, FAST_MODEL_SETTINGS
    )
    assert_same_rows(predictions_df.select(subscribers.columns), subscribers)
    rows = predictions_df.collect()
    assert all(row.label == (row.churn == "yes") for row in rows)
    assert {row[-4:] for row in rows if row.split == "train"} == {(None,) * 4}
    for name, min_balanced_accuracy in (
        ("lr", 0.62),
        ("rf", 0.62),
        ("svm", 0.53),
        ("gbm", 0.62),
    ):
        predictions_by_label = [
            [
                row[f"{name}_prediction"]
                for row in rows
                if (row.split, row.label) == ("test", label)
            ]
            for label in (0, 1)
        ]
        assert (
            1 - np.mean(predictions_by_label[0]) + np.mean(predictions_by_label[1])
        ) / 2 >= min_balanced_accuracy


def test_saved_model_scores_match_reference_solver(spark, medium_tables, churn_data):
    _, intercept, weights = minimize_elastic_net(
        *to_numpy_arrays(churn_data.split.rows)
    )
    encoded = {
        record_id: fields
        for record_id, *fields in run_sql(
            medium_tables, features.ENCODE_NEW_ROWS_SQL
        ).fetchall()
    }
    scores = scoring.saved_model_scoring(spark, medium_tables).collect()
    assert sorted((row.record_id, row.status) for row in scores) == sorted(
        (record_id, fields[0]) for record_id, fields in encoded.items()
    )
    for row in scores:
        if row.status == "ok":
            assert (
                abs(
                    row.probability
                    - 1 / (1 + np.exp(-intercept - weights @ encoded[row.record_id][1]))
                )
                < 0.01
            )
            assert row.predicted_churn == ("yes" if row.probability > 0.5 else "no")
        else:
            assert row[3:] == (None, None)


def test_cross_validation_holds_out_each_row_once(spark, medium_tables, subscribers):
    results = training.linear_cross_validation(
        spark, medium_tables, FAST_MODEL_SETTINGS
    ).collect()
    n_rows = subscribers.count()
    n_churned = subscribers.where("churn = 'yes'").count()
    assert {row[2:4] for row in results} == {(n_rows, n_churned)} and len(results) == 10
    folds = {
        (row.fold, sum(row[cell] for cell in CONFUSION_CELLS), row.n10 + row.n11)
        for row in results
    }
    assert np.sum(list(folds), axis=0).tolist() == [15, n_rows, n_churned]
    assert all(0.17 <= size / n_rows <= 0.23 for _, size, _ in folds)
    assert all(
        row.auc >= (53 if row.model_name == LINEAR_SVM.name else 62) for row in results
    )


def test_backtest_matches_local_reference_implementation(spark, medium_tables):
    roles = subscriber_roles()
    df = (
        read_table(spark, medium_tables, "subscriber_feed")
        .distinct()
        .dropna(subset=["observed_at", *roles.required])
    )
    df = df.toPandas()
    months = df.observed_at.dt.to_period("M").dt.start_time.dt.date
    y = (df.churn == "yes").to_numpy(float)
    results = sorted(training.monthly_backtest(spark, medium_tables).collect())
    assert [result.month_start for result in results] == sorted(set(months))[1:]
    for result in results:
        train_mask, test_mask = (
            months < result.month_start,
            months == result.month_start,
        )
        indicators = []
        for column in roles.categorical:
            ranked_categories = sorted(
                (-count, value)
                for value, count in df[column][train_mask].value_counts().items()
            )
            indicators += [df[column] == value for _, value in ranked_categories[:-1]]
        x = np.column_stack([*indicators, df[list(roles.continuous)]]).astype(float)
        min_objective, intercept, weights = minimize_elastic_net(
            x[train_mask], y[train_mask]
        )
        assert result[1:4] == (
            train_mask.sum(),
            test_mask.sum(),
            pytest.approx(min_objective, rel=1e-4),
        )
        assert result.accuracy == pytest.approx(
            100 * np.mean((intercept + x[test_mask] @ weights > 0) == y[test_mask]),
            abs=0.5,
        )


def test_backtest_requires_both_classes_and_handles_unseen_categories(spark):
    days = [date(2025, month, 15) for month in (1, 2, 2, 5)]
    rows = list(
        zip(range(5), [*days, None], "aabca", [1.0, 2.0, 3.0, 4.0, 5.0], "nnyyy")
    )
    df = spark.createDataFrame(rows, "id int, day date, c string, x double, y string")
    result_df = run_monthly_backtest(
        df, ColumnRoles("id", "y", ["c"], ["x"]), "day", col("y") == "y"
    )
    assert_same_rows(
        result_df.select("month_start", "n_train", "n_test", "auc"),
        [(date(2025, 5, 1), 3, 1, None)],
    )


def test_sweep_runs_valid_settings_and_flags_invalid_settings(
    spark, medium_tables, subscribers
):
    results = training.settings_sweep(spark, medium_tables).collect()
    run_configs = read_table(spark, medium_tables, "run_settings").collect()
    assert len(results) == 4 * len(run_configs)
    for config in run_configs:
        run_results = [row for row in results if row.run_id == config.run_id]
        assert sorted(row.model_name for row in run_results) == sorted(CLASSIFIER_NAMES)
        if (
            0 < config.train_split < 1
            and config.max_bins >= 2
            and config.n_trees >= 1
            and config.reg_param >= 0
        ):
            assert {
                (row.status, row.n_train + sum(row[cell] for cell in CONFUSION_CELLS))
                for row in run_results
            } == {("done", subscribers.count())}
            assert run_results[0].n_train / run_results[0].n_rows == pytest.approx(
                config.train_split, abs=0.03
            )
            assert max(row.auc for row in run_results) >= 62
        else:
            assert {row[2:] for row in run_results} == {("invalid", *[None] * 10)}


def test_resumed_sweep_fits_only_missing_or_changed_models(
    spark, subscribers, tmp_path
):
    fit_calls = []

    def spy_on_fit(classifier):
        return replace(
            classifier,
            fit=lambda *args: fit_calls.append(classifier.short_name)
            or classifier.fit(*args),
        )

    def run_sweep(max_iter, *classifiers):
        run_configs_df = spark.createDataFrame(
            [(1, 0.8, 1, max_iter), (2, 0.8, 1, 0)],
            "run_id long, train_split double, random_state int, max_iter int",
        )
        return run_parameter_sweep(
            subscribers, subscriber_roles(), run_configs_df, str(tmp_path), classifiers
        )

    with pytest.raises(SimulatedJobFailure):
        run_sweep(2, spy_on_fit(LOGISTIC_REGRESSION), replace(LINEAR_SVM, fit=stop))
    resumed_df = run_sweep(2, spy_on_fit(LOGISTIC_REGRESSION), spy_on_fit(LINEAR_SVM))
    assert fit_calls == ["lr", "svm"]
    expected = [(1, "done", None), (2, "invalid", "max_iter must be at least 1")] * 2
    assert_same_rows(resumed_df.select("run_id", "status", "problem"), expected)
    assert run_sweep(3, spy_on_fit(LOGISTIC_REGRESSION)).count() == 4
    assert fit_calls == ["lr", "svm", "lr"]


def test_resumed_preparation_matches_uninterrupted_run(
    spark, accounts, tmp_path, monkeypatch
):
    expected_stages = prepare_in_stages(
        spark, lambda: accounts, "id", "churn", f"{tmp_path}/unbroken"
    )

    work_dir = f"{tmp_path}/stopped"
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(preparation, "split_model_frame", stop)
        prepare_in_stages(spark, lambda: accounts, "id", "churn", work_dir)
    accounts.limit(1).write.parquet(f"{work_dir}/model_frame/attempt-0-half-written")
    with pytest.raises(FileNotFoundError):
        load_prepared(spark, work_dir)
    resumed_stages = prepare_in_stages(spark, stop, "id", "churn", work_dir)

    assert (
        list(resumed_stages) == list(expected_stages)
        and len(list(Path(work_dir, "cleaned").glob("attempt-*"))) == 1
    )
    for name, stage_df in resumed_stages.items():
        assert_same_rows(
            stage_df.toJSON().collect(), expected_stages[name].toJSON().collect()
        )
    with pytest.raises(ValueError, match="other settings"):
        prepare_in_stages(spark, stop, "id", "churn", work_dir, SplitSettings(seed=1))


def test_unexpected_class_is_reported_as_other(spark, small_tables, tmp_path):
    loading.staged_preparation(
        spark, write_edge_case_tables(tmp_path, like=small_tables), f"{tmp_path}/stages"
    )
    cleaned_df, means_df, counts_df = (
        spark.read.parquet(f"{tmp_path}/stages/{name}/*")
        for name in ("cleaned", "class_means_report", "categorical_profile")
    )
    assert not cleaned_df.where("churn = 'Yes'").isEmpty()
    assert means_df.columns[1:] + counts_df.columns[2:] == [
        "mean_no",
        "mean_yes",
        "mean_other",
        "n_no",
        "n_yes",
        "n_other",
    ]
    churned_mean_df = cleaned_df.where("churn = 'yes'").agg(avg("service_calls"))
    assert_same_rows(
        means_df.where("column_name = 'service_calls'").select("mean_yes"),
        churned_mean_df,
    )


def test_training_from_saved_stages_matches_direct_training(
    spark, subscribers, churn_data, tmp_path
):
    prepare_in_stages(
        spark, lambda: subscribers, "phone_number", "churn", str(tmp_path)
    )
    loaded_data = load_prepared(spark, str(tmp_path))
    assert loaded_data.encoding == churn_data.encoding
    actual_df, expected_df = (
        train_and_test(LOGISTIC_REGRESSION, data.split, FAST_MODEL_SETTINGS).stats
        for data in (loaded_data, churn_data)
    )
    assert_same_rows(actual_df.drop("minutes"), expected_df.drop("minutes"))


def test_cli_profile_compare_and_score(spark, small_tables, tmp_path, capsys):
    source_args = [f"{small_tables}/subscribers.parquet", "--format", "parquet"]
    table_args = [
        *source_args,
        "--id",
        "phone_number",
        "--target",
        "churn",
        "--role",
        "area_code=categorical",
    ]
    main(["profile", *table_args, "--output", f"{tmp_path}/profile"])
    assert (
        spark.read.parquet(f"{tmp_path}/profile/reports/numeric_profile").count() == 7
    )

    main(
        [
            "compare",
            *table_args,
            "--output",
            f"{tmp_path}/run",
            "--models",
            "lr",
            "--max-iter",
            "3",
            "--no-fit-intercept",
        ]
    )
    assert "Logistic Regression" in capsys.readouterr().out
    assert ReleasedModel.load(spark, f"{tmp_path}/run/models/lr").model.intercept == 0

    main(
        [
            "score",
            *source_args,
            "--model",
            f"{tmp_path}/run/models/lr",
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scored/scores").count()
        == read_table(spark, small_tables, "subscribers").count()
    )

    for invalid_args in (
        ["--output", f"{tmp_path}/run"],
        ["--output", f"{tmp_path}/new", "--train-share", "80"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["compare", *table_args, *invalid_args])
