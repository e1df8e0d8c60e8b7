"""Tests for exact profiling reports against hand-checked values and pure Python references."""

import math
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import NAN, assert_same_rows, percentile, sorted_non_missing
from twofold import explore
from twofold.operators import classes, drift, profiling
from twofold.operators.cleaning import clean
from twofold.runtime import create_small_df


def test_reports_match_hand_checked_values(accounts, account_roles):
    exploration = explore(accounts, "id", "churn")
    assert exploration.roles == account_roles
    assert_same_rows(
        exploration.numeric_profile,
        [
            (
                "mins",
                6,
                7,
                2,
                10.0,
                10.0,
                10.0,
                10.0,
                20.0,
                30.0,
                NAN,
                40.0,
                50.0,
                50.0,
                50.0,
                NAN,
            ),
            (
                "calls",
                7,
                6,
                0,
                0.0,
                0.0,
                0.0,
                0.0,
                1.0,
                2.0,
                17 / 7,
                4.0,
                4.0,
                5.0,
                5.0,
                5.0,
            ),
        ],
    )
    assert exploration.class_means_report.columns == [
        "column_name",
        "mean_no",
        "mean_yes",
        "mean_other",
    ]
    assert_same_rows(
        exploration.class_means_report,
        [("mins", NAN, 40.0, None), ("calls", 1.6, 4.5, None)],
    )
    assert_same_rows(
        exploration.categorical_profile,
        [
            ("plan", "basic", 3, 0, 0),
            ("plan", "plus", 1, 1, 0),
            ("plan", "pro", 0, 1, 0),
            ("plan", None, 1, 0, 0),
        ],
    )
    assert_same_rows(
        exploration.target_rate, [(1, "yes", 2, 2 / 6), (2, "no", 5, 5 / 6)]
    )


def test_classes_are_listed_and_counted_by_value(accounts):
    assert classes.list_classes(accounts, "churn") == ["no", "yes", None]
    assert classes.class_counts(accounts, "churn").collect() == [
        ("yes", 2),
        ("no", 6),
        (None, 1),
    ]


def test_crosstab_matches_spark_crosstab(subscribers):
    actual_df = classes.crosstab(subscribers, "churn", "market").drop("n_other")
    assert_same_rows(actual_df, subscribers.crosstab("market", "churn"))


def test_class_column_names_do_not_collide(spark):
    df = spark.createDataFrame(
        [("x", "yes"), ("x", "Yes"), ("x", "other"), ("x", None)], "c string, y string"
    )
    report_df = classes.crosstab(df, "y", "c")
    assert report_df.columns == ["c", "n_Yes", "n_other", "n_yes_", "n_other_"]
    assert_same_rows(report_df, [("x", 1, 1, 1, 1)])


def test_explore_supports_high_cardinality_target(spark):
    df = spark.range(1100).selectExpr("id", "string(id % 2) AS c", "id AS x", "id AS y")
    exploration = explore(df, "id", "y")
    row_counts = dict(exploration.figures().groupBy("report").count().collect())
    assert (
        row_counts["class_means"],
        row_counts["categorical"],
        row_counts["target_rate"],
    ) == (1100, 2200, 2200)
    assert [sum(row[2:]) for row in exploration.categorical_profile.collect()] == [
        550,
        550,
    ]


def test_quantiles_match_approx_quantile_with_zero_error(subscribers):
    actual = (
        profiling.exact_quantiles(subscribers, ["data_bytes"])
        .orderBy("percentile")
        .collect()
    )
    expected = subscribers.approxQuantile(
        "data_bytes", [p / 100 for p in profiling.PERCENTILES], 0
    )
    assert [row.quantile for row in actual] == expected


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none() | st.floats(allow_subnormal=False) | st.sampled_from([0.0, 1.0]),
        max_size=120,
    )
)
def test_quantiles_of_arbitrary_doubles(spark, as_on_a_cluster, values):
    percentiles = (0, 1, 7, 50, 99, 100)
    actual_df = profiling.exact_quantiles(
        create_small_df(spark, [(value,) for value in values], "x double"),
        ["x"],
        percentiles,
    )
    assert_same_rows(
        actual_df,
        [
            ("x", p, len(sorted_non_missing(values)), percentile(values, p))
            for p in percentiles
        ],
    )


def test_percentiles_within_skewed_groups(spark, as_on_a_cluster):
    rng = random.Random(1)
    groups = {
        "huge": [rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(3000)],
        None: [2.0, 1.0],
        "blank": [None, NAN],
    }
    df = create_small_df(
        spark,
        [(group, x) for group, values in groups.items() for x in values],
        "value string, n double",
    )
    percentile_cols = [profiling.percentile_name(p) for p in profiling.PERCENTILES]
    assert_same_rows(
        profiling.numeric_profile(df, ["n"], by=["value"]).select(
            "value", *percentile_cols
        ),
        [
            (group, *(percentile(values, p) for p in profiling.PERCENTILES))
            for group, values in groups.items()
        ],
    )


def test_distinct_counts_are_exact_beyond_double_precision(spark):
    rows = [
        (2**53 + offset, Decimal(10**20 + offset), -(2**63) + offset, offset == 0)
        for offset in (0, 1, 1)
    ]
    df = spark.createDataFrame(
        rows, "big bigint, wide decimal(25,0), least bigint, flag boolean"
    )
    expected = [(name, 2) for name in df.columns]
    assert_same_rows(
        profiling.numeric_profile(df, df.columns).select(
            "column_name", "unique_no_obs"
        ),
        expected,
    )
    assert_same_rows(
        profiling.column_counts(df).select("column_name", "unique_no_obs"), expected
    )


def test_reports_list_columns_for_empty_input(accounts):
    exploration = explore(accounts.filter("id = 'nobody'"), "id", "churn")
    assert_same_rows(
        exploration.numeric_profile,
        [(name, 0, 0, 0, *[None] * 12) for name in ("mins", "calls")],
    )
    assert_same_rows(exploration.class_means_report, [("mins", None), ("calls", None)])
    assert_same_rows(
        profiling.column_counts(exploration.cleaned),
        [(name, 0, 0, 0) for name in accounts.columns],
    )
    assert exploration.figures().count() == 4 + 2 * len(profiling.PROFILE_STATS)


@pytest.mark.parametrize(
    ("kept", "absent"),
    [("plan", {"numeric", "class_means"}), ("mins", {"categorical"})],
)
def test_reports_with_single_predictor_type(accounts, kept, absent):
    metrics_df = explore(accounts.select("id", kept, "churn"), "id", "churn").figures()
    all_reports = {"audit", "numeric", "class_means", "categorical", "target_rate"}
    assert {row.report for row in metrics_df.collect()} == all_reports - absent


def test_reports_are_independent_of_column_names(accounts):
    renames = {
        "id": "count",
        "plan": "value",
        "mins": "a.b `c`",
        "calls": "column_name",
        "churn": "it's left",
    }
    baseline = explore(accounts, "id", "churn").figures().collect()
    renamed_df = explore(
        accounts.toDF(*renames.values()), "count", "it's left"
    ).figures()
    assert_same_rows(
        renamed_df, [(row[0], renames.get(row[1]), *row[2:]) for row in baseline]
    )


def test_job_count_does_not_grow_with_column_count(spark):
    def count_jobs(n_columns: int) -> int:
        df = spark.range(50).selectExpr(
            *[f"id * {factor} AS c{factor}" for factor in range(n_columns)]
        )
        spark.sparkContext.setJobGroup(f"profile of {n_columns}", "")
        profiling.numeric_profile(clean(df), df.columns).collect()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"profile of {n_columns}"
            )
        )

    assert count_jobs(60) <= count_jobs(2) + 1


def test_drift_is_null_when_either_dataset_has_no_values(spark, accounts):
    feed_df = spark.createDataFrame(
        [(5.0, None), (math.inf, None), (NAN, None), (30.0, None)],
        "mins double, calls int",
    )
    assert_same_rows(
        drift.numeric_drift(clean(accounts), feed_df, ["mins", "calls"]),
        [
            ("mins", 3, 1, 30.0, math.inf, 1 / 3, 1 / 3),
            ("calls", 0, 4, 17 / 7, None, None, None),
        ],
    )
    assert_same_rows(
        drift.numeric_drift(feed_df, clean(accounts), ["calls"]),
        [("calls", 7, 0, None, 17 / 7, None, None)],
    )
