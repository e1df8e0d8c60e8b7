"""Tests that streaming results do not depend on arrival order, batch boundaries, restarts or replayed batches."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.awkward_tables import TEXTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    minimize_elastic_net,
    elastic_net_objective,
)
from twofold.operators.roles import ColumnRoles
from twofold.operators.scorecards import Scorecards
from twofold.operators.vocabulary import MAX_COMMON_VALUES
from twofold.plans import live
from twofold.plans.tables import read_table, subscriber_roles
from twofold.runtime import create_small_df
from twofold.streaming import monitors, records
from twofold.streaming.refresh import RefreshedModel
from twofold.streaming.sinks import STATE_STORE_DEFAULTS
from twofold.streaming.sources import read_parquet_stream

JOBS = [
    (live.stream_deduplicate, live.STREAM_DEDUPLICATE_SQL, "subscriber_feed"),
    (live.stream_latest_snapshot, live.STREAM_LATEST_SNAPSHOT_SQL, "subscriber_feed"),
    (live.stream_scoring, live.STREAM_SCORING_SQL, "subscriber_feed"),
    (live.stream_numeric_profile, live.STREAM_NUMERIC_PROFILE_SQL, "subscriber_feed"),
    (live.stream_category_monitor, live.STREAM_CATEGORY_MONITOR_SQL, "subscriber_feed"),
    (
        live.stream_daily_target_rate,
        live.STREAM_DAILY_TARGET_RATE_SQL,
        "subscriber_feed",
    ),
    (live.stream_model_monitor, live.STREAM_MODEL_MONITOR_SQL, "scored_cases"),
]


def delete_last_commit(work_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = work_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink(missing_ok=True)


def run_with_crash_recovery(
    spark, job, tables_dir: str, source_table: str, base_dir: Path
):
    """Stream a table in two random halves with a simulated crash between them, and return the job's final result."""
    source_dir = base_dir / "data" / f"{source_table}.parquet"
    work_dir = base_dir / "work"
    source_dir.mkdir(parents=True)
    for static_table in ("subscribers", "scorecards"):
        shutil.copyfile(
            f"{tables_dir}/{static_table}.parquet",
            base_dir / "data" / f"{static_table}.parquet",
        )
    rows = pq.read_table(f"{tables_dir}/{source_table}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))

    pq.write_table(rows.take(shuffled_indices[::2]), source_dir / "first.parquet")
    job(spark, str(source_dir.parent), str(work_dir))
    delete_last_commit(work_dir)
    pq.write_table(rows.take(shuffled_indices[1::2]), source_dir / "second.parquet")
    return job(spark, str(source_dir.parent), str(work_dir))


@pytest.mark.parametrize(
    ("job", "statement", "streamed"), JOBS, ids=[entry[0].__name__ for entry in JOBS]
)
def test_job_matches_batch_result_after_crash_recovery(
    spark, small_tables, tmp_path, job, statement, streamed
):
    assert_matches_sql(
        run_with_crash_recovery(spark, job, small_tables, streamed, tmp_path),
        small_tables,
        statement,
    )
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_scores_stream_with_weights_table_too_large_to_broadcast(
    spark, small_tables, tmp_path, as_on_a_cluster
):
    scorecards = Scorecards.from_table(
        read_table(spark, small_tables, "scorecards"), subscriber_roles()
    )
    stream_df = read_parquet_stream(spark, f"{small_tables}/subscriber_feed.parquet")
    scores_df = records.build_scored_table(
        stream_df, "record_id", scorecards, str(tmp_path)
    ).catch_up()
    actual_df = scores_df.select(
        "record_id", "model_name", "phone_number", "probability", "prediction"
    )
    assert_matches_sql(actual_df, small_tables, live.STREAM_SCORING_SQL)


def test_csv_ingest_loads_each_file_exactly_once(spark, accounts, tmp_path):
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    landing_dir.mkdir()

    def run_ingest():
        schema = accounts.select("id", "mins").schema
        return records.build_csv_ingest_table(
            spark, str(landing_dir), schema, str(work_dir), maxFilesPerTrigger=1
        ).catch_up()

    assert run_ingest().isEmpty()
    (landing_dir / "a b+100%.csv").write_text('id,mins\nx,1\nx,1\n\n,NaN\n"",\n')
    run_ingest()
    delete_last_commit(work_dir)
    (landing_dir / "b.csv").write_text('id,mins\n"y, z"\n')
    (landing_dir / "c.csv").write_text("id,mins\n,2,surplus\n")
    assert_same_rows(
        run_ingest(),
        [("a b+100%.csv", "x", 1.0)] * 2
        + [("b.csv", "y, z", None), ("c.csv", None, 2.0)],
    )


def test_csv_ingest_loads_new_exports_after_crash_and_partial_write(
    spark, small_tables, tmp_path
):
    archive_dir = tmp_path / "extract_lines.parquet"
    work_dir = tmp_path / "work"
    archive_dir.mkdir()
    lines = pq.read_table(f"{small_tables}/extract_lines.parquet")
    is_first_file = pc.field("file_name") == lines["file_name"][0]
    pq.write_table(lines.filter(is_first_file), archive_dir / "first.parquet")
    initial_count = live.stream_csv_ingest(spark, str(tmp_path), str(work_dir)).count()

    delete_last_commit(work_dir)
    failed_attempt_dir = (
        work_dir / "landing" / "delivery-1" / "attempt-0-half-written" / "files"
    )
    failed_attempt_dir.mkdir(parents=True)
    (failed_attempt_dir / "cut.csv").write_text("phone_number\nnever to be read")
    pq.write_table(lines.filter(~is_first_file), archive_dir / "second.parquet")
    for _ in range(2):
        loaded_df = live.stream_csv_ingest(spark, str(tmp_path), str(work_dir))
        assert_matches_sql(loaded_df, small_tables, live.STREAM_CSV_INGEST_SQL)
    assert loaded_df.count() > initial_count


def test_deduplication_salts_skewed_keys_without_python_udfs(spark, tmp_path):
    spark.range(9000, numPartitions=8).selectExpr(
        "if(id < 10, id, 0) AS id"
    ).write.parquet(f"{tmp_path}/feed")
    table = records.build_deduplicated_table(
        read_parquet_stream(spark, f"{tmp_path}/feed"), "id", f"{tmp_path}/work"
    )
    query = table.start("0 seconds")
    try:
        query.processAllAvailable()
        plan = query._jsq.explainInternal(False)
    finally:
        query.stop()
    assert "_salt" in plan and "Arrow" not in plan and "Python" not in plan
    assert_same_rows(table.read(), spark.range(10))


def bytes_shuffled_per_record(table) -> float:
    """Run a single-batch job, assert its first shuffle is salted to handle skew, and return that shuffle's mean row size."""
    query = table.start("0 seconds")
    try:
        query.processAllAvailable()
        plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
    finally:
        query.stop()
    while plan_node.children().nonEmpty():
        if plan_node.nodeName() == "Exchange":
            first_exchange = plan_node
        plan_node = plan_node.children().head()
    assert "_salt" in first_exchange.outputPartitioning().toString()
    return (
        first_exchange.metrics().apply("dataSize").value()
        / first_exchange.metrics().apply("shuffleRecordsWritten").value()
    )


def test_category_monitor_does_not_shuffle_frequent_strings(
    spark, account_roles, tmp_path
):
    long_label = "stays " * 20
    long_plan = "family " * 20
    rows = [(i, i, long_plan, long_label) for i in range(50)]
    baseline_df = create_small_df(
        spark, rows, "record bigint, sent bigint, plan string, churn string"
    )
    baseline_df.write.parquet(f"{tmp_path}/feed")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/feed")
    table = monitors.build_category_monitor(
        stream_df,
        "record",
        account_roles,
        [long_label],
        "sent",
        baseline_df,
        f"{tmp_path}/work",
    )
    assert bytes_shuffled_per_record(table) < min(len(long_label), len(long_plan))
    assert_same_rows(table.read(), [("plan", long_plan, 50, 0, 0, False)])


def test_edge_case_and_rare_category_counts_are_exact_when_baseline_changes(
    spark, account_roles, tmp_path
):
    sent_at = datetime(2025, 1, 1)
    plans = [None, *TEXTS, *(f"plan {i}" for i in range(MAX_COMMON_VALUES + 5))]
    schema = "record bigint, sent timestamp_ntz, plan string, churn string"

    def process_batch(churn_labels: list, baseline_plans: list):
        pairs = [(plan, churn) for churn in churn_labels for plan in plans]
        rows = [(i, sent_at, *pair) for i, pair in enumerate(pairs)]
        create_small_df(spark, rows * 2, schema).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        stream_df = read_parquet_stream(spark, f"{tmp_path}/feed")
        baseline_df = create_small_df(spark, zip(baseline_plans), "plan string")
        return monitors.build_category_monitor(
            stream_df,
            "record",
            account_roles,
            ["no", "yes"],
            "sent",
            baseline_df,
            f"{tmp_path}/work",
        ).catch_up()

    def build_expected_rows(counts: tuple, baseline_plans: list) -> list:
        return [
            (
                "plan",
                plan,
                *counts,
                sent_at,
                plan is not None and plan not in baseline_plans,
            )
            for plan in plans
        ]

    assert process_batch([], plans).isEmpty()
    assert_same_rows(process_batch(["no"], []), build_expected_rows((1, 0, 0), []))
    assert_same_rows(
        process_batch(["no", "yes"], plans[:-2]),
        build_expected_rows((1, 1, 0), plans[:-2]),
    )
    delete_last_commit(tmp_path / "work")
    assert_same_rows(
        process_batch(["no", "yes", "Yes", None], plans[3::2]),
        build_expected_rows((1, 1, 2), plans[3::2]),
    )


def test_category_monitor_supports_numeric_columns_and_categorical_record_id(
    spark, tmp_path
):
    rows = [("r1", 1, 7, 0), ("r1", 1, 7, 0), ("r2", 2, 7, 1), (None, 3, None, None)]
    baseline_df = create_small_df(
        spark, rows, "record string, sent int, area int, churn int"
    )
    baseline_df.write.parquet(f"{tmp_path}/feed")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/feed")
    roles = ColumnRoles("id", "churn", ["record", "area"])
    assert_same_rows(
        monitors.build_category_monitor(
            stream_df, "record", roles, [0, 1], "sent", baseline_df, f"{tmp_path}/work"
        ).catch_up(),
        [
            ("record", "r1", 1, 0, 0, 1, False),
            ("record", "r2", 0, 1, 0, 2, False),
            ("record", None, 0, 0, 1, 3, False),
            ("area", "7", 1, 1, 0, 1, False),
            ("area", None, 0, 0, 1, 3, False),
        ],
    )


def build_daily_rates_job(spark, rows: list, roles: ColumnRoles, base_dir: Path):
    """Append rows to the stream source and return a daily target rate monitor over all rows written so far."""
    schema = "record bigint, id string, churn string, observed timestamp_ntz, sent timestamp_ntz"
    create_small_df(spark, rows, schema).write.mode("append").parquet(
        f"{base_dir}/feed"
    )
    stream_df = read_parquet_stream(spark, f"{base_dir}/feed")
    return monitors.build_daily_target_rate_monitor(
        stream_df, "record", roles, "observed", "sent", f"{base_dir}/work"
    )


def test_daily_rate_does_not_shuffle_subscriber_ids(spark, account_roles, tmp_path):
    subscriber_id = "line " * 20
    noon = datetime(2025, 1, 1, 12)
    rows = [(i, subscriber_id, "no", noon, noon) for i in range(50)]
    table = build_daily_rates_job(spark, rows, account_roles, tmp_path)
    assert bytes_shuffled_per_record(table) < len(subscriber_id)
    assert_same_rows(table.read(), [(noon.date(), "no", 50, 0, 1.0)])


def test_daily_rate_handles_late_records_nulls_and_duplicates(
    spark, account_roles, tmp_path
):
    noon = datetime(2025, 1, 1, 12)
    next_noon = datetime(2025, 1, 2, 12)
    initial_rows = [
        (1, "a1", "no", noon, next_noon),
        (2, None, "no", noon, noon),
        (3, None, None, None, noon),
    ]
    late_row = (4, "", "yes", noon, next_noon + timedelta(microseconds=1))
    assert (
        build_daily_rates_job(spark, [], account_roles, tmp_path).catch_up().isEmpty()
    )
    assert_same_rows(
        build_daily_rates_job(
            spark, initial_rows * 2, account_roles, tmp_path
        ).catch_up(),
        [(noon.date(), "no", 2, 0, 2.0), (None, None, 1, 0, None)],
    )
    assert_same_rows(
        build_daily_rates_job(
            spark, [*initial_rows, late_row], account_roles, tmp_path
        ).catch_up(),
        [
            (noon.date(), "no", 2, 0, 1.0),
            (noon.date(), "yes", 1, 1, 0.5),
            (None, None, 1, 0, None),
        ],
    )


def test_running_query_processes_new_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/feed")
    table = records.build_deduplicated_table(
        read_parquet_stream(spark, f"{tmp_path}/feed"), "id", f"{tmp_path}/work"
    )
    query = table.start("0 seconds")
    try:
        query.processAllAvailable()
        spark.range(5).write.mode("append").parquet(f"{tmp_path}/feed")
        query.processAllAvailable()
        assert_same_rows(table.read(), spark.range(5))
    finally:
        query.stop()


def test_model_refresh_trains_on_all_deduplicated_records(
    spark, small_tables, tmp_path
):
    (model,) = run_with_crash_recovery(
        spark, live.stream_model_refresh, small_tables, "subscriber_feed", tmp_path
    ).collect()
    feature_cols = list(subscriber_roles().continuous)
    train_pdf = (
        read_table(spark, small_tables, "subscriber_feed")
        .distinct()
        .dropna(subset=[*feature_cols, "churn"])
        .toPandas()
    )
    x = train_pdf[feature_cols].to_numpy(float)
    y = (train_pdf.churn == "yes").to_numpy(float)
    assert (model.n_rows, model.n_yes) == (len(y), y.sum())
    assert model.objective == pytest.approx(
        elastic_net_objective(x, y, model.intercept, model.weights), rel=1e-9
    )
    assert model.objective == pytest.approx(minimize_elastic_net(x, y)[0], rel=1e-4)
    assert len(list(tmp_path.glob("work/models/*"))) == 2


def test_running_refresher_refits_after_small_batch(spark, tmp_path):
    def append_batch(start: int, end: int) -> None:
        batch_df = spark.range(start, end, numPartitions=1).selectExpr(
            "id", "id AS x", "id % 3 = 0 AS y"
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/feed")

    append_batch(0, 1000)
    refresher = RefreshedModel(
        read_parquet_stream(spark, f"{tmp_path}/feed"),
        "id",
        col("y"),
        ["x"],
        f"{tmp_path}/work",
    )
    query = refresher.start("0 seconds")
    try:
        query.processAllAvailable()
        append_batch(1000, 1010)
        query.processAllAvailable()
        assert refresher.read().first().n_rows == 1010
    finally:
        query.stop()


def test_refit_waits_for_both_classes_and_min_growth(spark, tmp_path):
    def append_batch(start: int, end: int, label_expr: str) -> None:
        batch_df = spark.range(start, end, numPartitions=1).selectExpr(
            "id", "id AS x", f"{label_expr} AS y"
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/feed")

    def build_refresher() -> RefreshedModel:
        stream_df = read_parquet_stream(spark, f"{tmp_path}/feed", maxFilesPerTrigger=1)
        return RefreshedModel(
            stream_df, "id", col("y"), ["x"], f"{tmp_path}/work", min_growth=0.5
        )

    append_batch(0, 20, "false")
    assert build_refresher().catch_up().first()[:5] == (20, 0, None, None, None)
    assert build_refresher().load_model() is None
    append_batch(20, 40, "true")
    build_refresher().catch_up()
    append_batch(40, 42, "true")
    append_batch(42, 45, "nullif(true, id = 44)")
    final_result = build_refresher().catch_up().first()
    assert sorted(
        path.name.split("-")[0] for path in tmp_path.glob("work/models/*")
    ) == ["40", "44"]
    assert build_refresher().load_model().coefficients.tolist() == final_result.weights
