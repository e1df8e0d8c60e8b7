"""Tests that ranks, running totals and joins stay exact and keep partitions balanced under data skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan, session_settings
from twofold.operators.ordering import SortedGroups, latest_per_key, top_per_group
from twofold.operators.skew import salted_join
from twofold.runtime import create_small_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

GROUP_SIZES = {"hot": 2000, None: 40, "one": 1}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        key: [(key, x, rng.randrange(4)) for x in sorted(rng.sample(range(10**6), n))]
        for key, n in GROUP_SIZES.items()
    }


@pytest.fixture
def table(spark, groups):
    return create_small_df(
        spark, sum(groups.values(), [])[::-1], "`the.key` string, x int, n bigint"
    ).repartition(5)


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_within_groups(table, groups):
    sorted_groups = SortedGroups(table, ["the.key"], [desc("x")])
    expected = [
        (*row, position, len(rows))
        for rows in groups.values()
        for position, row in enumerate(rows[::-1], 1)
    ]
    assert_same_rows(sorted_groups.with_positions(), expected)
    assert max_partition_fraction(sorted_groups.rows) < 0.25


def test_running_totals(table, groups):
    expected = [
        (*row, sum(n for *_, n in rows), running_total)
        for rows in groups.values()
        for row, running_total in zip(rows, accumulate(n for *_, n in rows))
    ]
    sorted_groups = SortedGroups(table, ["the.key"], [col("x")])
    assert_same_rows(sorted_groups.with_running_totals(["n"]), expected)
    crossing_50_df = sorted_groups.with_running_totals(
        ["n"], only=lambda prev, curr: f"{prev} < 50 AND {curr} >= 50"
    )
    assert_same_rows(
        crossing_50_df, [row for row in expected if row[4] - row[2] < 50 <= row[4]]
    )


def test_ranks_globally_without_group_keys(table):
    ranked = (
        SortedGroups(table, [], [col("x")])
        .with_positions()
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in ranked] == list(
        range(1, sum(GROUP_SIZES.values()) + 1)
    )
    assert [row.x for row in ranked] == sorted(row.x for row in ranked)


@pytest.mark.parametrize(
    ("threshold", "is_cut_before_the_shuffle"), [("1000", True), ("2", False)]
)
def test_top_per_group(spark, table, groups, threshold, is_cut_before_the_shuffle):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_per_group(table, ["the.key"], [col("x")], 3)
        assert (
            "row_number(), 3, Partial" in get_physical_plan(top_df)
        ) == is_cut_before_the_shuffle
        assert_same_rows(
            top_df,
            [
                (*row, rank)
                for rows in groups.values()
                for rank, row in enumerate(rows[:3], 1)
            ],
        )


def test_latest_per_key_uses_partial_aggregation(table, groups):
    latest_df = latest_per_key(table, ["the.key"], ["x"])
    assert "partial_max_by" in get_physical_plan(latest_df)
    assert_same_rows(latest_df, [rows[-1] for rows in groups.values()])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys(spark, how):
    df = spark.range(6000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "id"
    )
    key_counts_df = df.filter("key < 3000").groupBy("key").count()
    joined_df = salted_join(df, key_counts_df, "key", "count", how, rows_per_salt=50)
    assert_same_rows(joined_df, df.join(key_counts_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25
