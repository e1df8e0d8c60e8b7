"""Tests that train/test splits cover all rows and are unbiased and reproducible."""

import math
from collections import Counter

import pytest

from tests.support import assert_same_rows, get_physical_plan
from twofold import InvalidSettingsError, SplitSettings, split_rows
from twofold.operators.splitting import assign_fold
from twofold.plans import features


def assert_split_ratio(n_train: int, n_rows: int, expected_ratio: float = 0.8) -> None:
    assert abs(n_train - expected_ratio * n_rows) <= 2 * math.sqrt(n_rows) + 2


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one ID and a third have a null ID."""
    return spark.range(6000).selectExpr(
        "id AS n", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS id"
    )


@pytest.mark.parametrize("method", ["row", "random"])
def test_split_ratio_holds_for_skewed_null_and_unique_ids(rows, method):
    split = split_rows(rows, SplitSettings(0.7, 5, method))
    assert_same_rows(split.train.union(split.test), rows)
    for condition in ("id = 'hot'", "id IS NULL", "id != 'hot'"):
        assert_split_ratio(split.train.filter(condition).count(), 2000, 0.7)


def test_split_assignment_depends_only_on_row_and_seed(rows):
    train_df = split_rows(rows).train
    assert "Exchange" not in get_physical_plan(train_df)
    assert_same_rows(
        split_rows(rows.repartition(7).filter("n < 900")).train,
        train_df.filter("n < 900"),
    )
    assert set(split_rows(rows, SplitSettings(seed=1)).train.collect()) != set(
        train_df.collect()
    )


def test_random_method_matches_spark_random_split(rows):
    repartitioned_df = rows.repartition(3, "id")
    assert_same_rows(
        split_rows(repartitioned_df, SplitSettings(method="random")).train,
        repartitioned_df.randomSplit([0.8, 0.2], 1234)[0],
    )


def test_id_method_assigns_each_id_to_one_split(rows):
    split = split_rows(rows, SplitSettings(method="id"), "id")
    assert split.rows.select("id", "split").distinct().count() == 2002
    assert_split_ratio(split.train.filter("id != 'hot'").count(), 2000)


def test_split_supports_nested_columns(spark):
    assert_split_ratio(
        split_rows(
            spark.range(500).selectExpr("map(id, array(id)) AS m")
        ).train.count(),
        500,
    )


def test_fold_sizes_are_balanced(rows):
    fold_sizes = dict(rows.groupBy(assign_fold(rows, 5, seed=3)).count().collect())
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    for size in fold_sizes.values():
        assert_split_ratio(size, 6000, 0.2)


@pytest.mark.parametrize("share", [0, 1, 80, -0.1, math.nan])
def test_rejects_out_of_range_train_share(share):
    with pytest.raises(InvalidSettingsError, match="train_share"):
        SplitSettings(train_share=share)


def test_summary_includes_empty_splits(spark):
    single_row_split = split_rows(
        spark.range(1).selectExpr("'a' AS y"), SplitSettings(train_share=0.999999)
    )
    assert_same_rows(
        single_row_split.summary("y"),
        [
            ("train", "a", 1, 1),
            ("test", "a", 0, 1),
            ("train", None, 1, 1),
            ("test", None, 0, 1),
        ],
    )
    assert_same_rows(
        split_rows(spark.range(0)).summary("id"),
        [("train", None, 0, 0), ("test", None, 0, 0)],
    )


def test_subscriber_jobs_use_same_unbiased_split(
    spark, medium_tables, subscribers, churn_data
):
    split_df = features.train_test_split(spark, medium_tables)
    assert_same_rows(split_df.drop("split"), subscribers)
    assert_same_rows(
        split_df.select("phone_number", "split"),
        churn_data.split.rows.select("phone_number", "split"),
    )

    rows = split_df.collect()
    for column in ("churn", "market"):
        for value, n_rows in Counter(row[column] for row in rows).items():
            assert_split_ratio(
                sum(row[column] == value and row.split == "train" for row in rows),
                n_rows,
            )
    classes_by_label = {0.0: ("no",), 1.0: ("yes",), None: ("no", "yes")}
    split_counts = {
        label: Counter(row.split for row in rows if row.churn in values)
        for label, values in classes_by_label.items()
    }
    expected = [
        (split_name, label, n, counts.total())
        for label, counts in split_counts.items()
        for split_name, n in counts.items()
    ]
    assert_same_rows(features.split_summary(spark, medium_tables), expected)
