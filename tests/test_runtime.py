"""Tests for shared storage, caching and broadcast behavior."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array

from tests.support import assert_same_rows, get_physical_plan, session_settings
from twofold import explore, prepare, runtime


def mock_session_without_checkpoint_dir(master: str, conf: dict):
    return SimpleNamespace(
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
        conf=conf,
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in runtime.new_work_folder(spark, "any")
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize_parquet(spark.range(3)).inputFiles()
    )


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    preexisting_dir = get_table_dir(runtime.materialize_parquet(spark.range(1)))
    with runtime.temporary_tables(spark) as keep:
        (thread_dir,) = runtime.run_concurrently(
            spark,
            lambda n: get_table_dir(runtime.materialize_parquet(spark.range(n))),
            [2],
        )
        with runtime.temporary_tables(spark) as keep_in_outer_scope:
            inner_dir = get_table_dir(runtime.materialize_parquet(spark.range(3)))
            promoted_df = keep_in_outer_scope(spark.range(4))
        assert not inner_dir.exists() and thread_dir.exists()
        result_df = keep(promoted_df)
    assert not thread_dir.exists() and not get_table_dir(promoted_df).exists()
    assert preexisting_dir.exists() and result_df.count() == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(mock_session_without_checkpoint_dir(master, {}))
    session = mock_session_without_checkpoint_dir(
        master, {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    runtime.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("100", False)])
def test_broadcasts_only_when_measured_size_is_within_limit(spark, limit, is_broadcast):
    with session_settings(
        spark,
        {
            runtime.BROADCAST_LIMIT_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = spark.range(1000).join(
            runtime.broadcast_if_small(spark.range(100)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 100


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def test_run_concurrently_preserves_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setJobGroup("outer", "")
    results = runtime.run_concurrently(
        spark,
        lambda item: (item, sc.getLocalProperty("spark.jobGroup.id")),
        range(5),
        2,
    )
    assert results == [(item, "outer") for item in range(5)]


def test_task_retries_with_reordered_rows_do_not_change_results(spark):
    source_df = spark.range(3000, numPartitions=3).selectExpr(
        "id", "string(id % 7) AS c", "id % 101 AS x", "id % 2 AS y"
    )

    def fail_once_then_reorder(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 10)
                raise OSError("This failure is staged by the test.")
            yield batch.sort_by([("id", "descending")])

    def run_pipeline(df):
        exploration = explore(df, "id", "y")
        prepared_df = prepare(df, exploration.roles).split.rows
        return exploration.figures(), prepared_df.withColumn(
            "features", vector_to_array(prepared_df.features)
        )

    for retried_df, expected_df in zip(
        run_pipeline(source_df.mapInArrow(fail_once_then_reorder, source_df.schema)),
        run_pipeline(source_df),
    ):
        assert_same_rows(retried_df, expected_df)
