"""Tests for scoring from a weights table containing any number of models."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_physical_plan,
    session_settings,
)
from twofold.operators.roles import ColumnRoles
from twofold.operators.scorecards import Scorecards
from twofold.operators.skew import SkewSafeLookup
from twofold.runtime import create_small_df

TERM_SCHEMA = "model_name string, column_name string, category string, weight double"


def test_scoring_avoids_shuffle_and_handles_large_or_empty_scorecards(
    spark, accounts, account_roles
):
    unused_terms = [("long", "plan", f"plan {i}", 9.0) for i in range(300)]
    terms = [
        ("long", None, None, -1.0),
        ("long", "plan", "plus", 1.0),
        *unused_terms,
        ("steep", "mins", None, -99.0),
    ]
    scorecards = Scorecards.from_table(
        create_small_df(spark, terms, TERM_SCHEMA), account_roles
    )
    scores_df = scorecards.score(accounts.filter("id IN ('a3', 'a6')"), keep=["id"])
    assert "Exchange hashpartitioning" not in get_physical_plan(scores_df)
    assert_same_rows(
        scores_df,
        [
            ("a3", "long", 0.5, 0),
            ("a6", "long", 1 / (1 + math.e), 0),
            ("a3", "steep", 0.0, 0),
            ("a6", "steep", None, None),
        ],
    )
    assert (
        Scorecards.from_table(create_small_df(spark, [], TERM_SCHEMA), account_roles)
        .score(accounts)
        .isEmpty()
    )


def test_physical_plan_does_not_grow_with_model_count(spark, accounts, account_roles):
    def score_models(n_models: int):
        terms_df = spark.range(n_models).selectExpr(
            "string(id)", "'calls'", "string(NULL)", "id - 0.5D"
        )
        weights_df = terms_df.toDF("model_name", "column_name", "category", "weight")
        return Scorecards.from_table(weights_df, account_roles).score(
            accounts.filter("id = 'a1'")
        )

    few_models_df = score_models(3)
    many_models_df = score_models(120_000)
    assert len(get_physical_plan(many_models_df)) < 1.2 * len(
        get_physical_plan(few_models_df)
    )
    assert_same_rows(
        many_models_df.groupBy("prediction").count(), [(0.0, 1), (1.0, 119_999)]
    )


def test_lookup_distributes_hot_and_null_categories_without_broadcast(
    spark, as_on_a_cluster
):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 'hot', NULL) AS category")
    weights_df = create_small_df(
        spark, [("hot", 1.0)], "category string, weight double"
    )
    joined_df = SkewSafeLookup.of(weights_df).joined_to(
        df, ["category"], xxhash64("id")
    )
    assert_same_rows(joined_df, df.join(weights_df, "category", "left"))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 0.25 * 6000
    )


def test_reason_codes_with_populated_and_empty_baseline(spark, accounts, account_roles):
    terms = [
        ("m", None, None, -7.0),
        ("m", "plan", "plus", 5.0),
        ("m", "mins", None, -0.01),
        ("m", "calls", None, 1.0),
    ]
    scorecards = Scorecards.from_table(
        create_small_df(spark, terms, TERM_SCHEMA), account_roles
    )

    def get_reasons(baseline_df):
        return scorecards.reasons(accounts, baseline_df, keep=["id"]).drop(
            "model_name", "probability"
        )

    assert_same_rows(
        get_reasons(accounts.filter("id IN ('a1', 'a3')")),
        [("a4", 1, "calls", 3.5), ("a4", 2, "plan", 2.5)],
    )
    assert_same_rows(
        get_reasons(accounts.filter("false")),
        [("a4", 1, "calls", 5.0), ("a4", 2, "plan", 5.0)],
    )


def test_rows_without_positive_predictions_are_filtered_before_shuffle(
    spark, accounts, account_roles
):
    terms = [
        ("p", None, None, -1.0),
        ("p", "plan", "pro", 2.0),
        ("c", None, None, -4.0),
        ("c", "calls", None, 1.0),
    ]
    scorecards = Scorecards.from_table(
        create_small_df(spark, terms, TERM_SCHEMA), account_roles
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        reasons_df = scorecards.reasons(
            accounts.distinct(), accounts, keep=["id"]
        ).select("id", "column_name")
        assert_same_rows(reasons_df, [("a4", "calls"), ("a5", "plan")])
    plan_node = reasons_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 2


@pytest.mark.parametrize(
    ("unused", "settings", "is_filtered_early"),
    [
        ([], {}, True),
        ([], CLUSTER_LIKE_CONF, False),
        ([("by plan", "plan", f"plan {i}", 9.0) for i in range(300)], {}, False),
        ([(f"model {i}", None, None, -1.0) for i in range(70)], {}, False),
    ],
    ids=["short models", "no broadcast", "long models", "many models"],
)
def test_reason_codes_for_duplicates_and_nulls_are_independent_of_prefilter(
    spark, accounts, account_roles, unused, settings, is_filtered_early
):
    terms = [
        ("by plan", None, None, -1.0),
        ("by plan", "plan", "basic", 1.0),
        ("by plan", "plan", "basic", 1.0),
        ("by plan", "plan", "plus", 1.0),
        ("by plan", "plan", "pro", 3.0),
        ("by plan", "plan", None, 9.0),
        ("by mins", None, None, -35.0),
        ("by mins", "mins", None, 1.0),
        ("by calls", None, None, 0.5),
        ("by calls", "calls", None, -1.0),
    ]
    with session_settings(spark, settings):
        scorecards = Scorecards.from_table(
            create_small_df(spark, terms + unused, TERM_SCHEMA), account_roles
        )
        reasons_df = scorecards.reasons(
            accounts, accounts.filter("id = 'a3'"), keep=["id"]
        ).drop("position", "probability")
        assert_same_rows(
            reasons_df,
            [
                *[
                    (account_id, "by plan", "plan", 1.0)
                    for account_id in ("a1", "a2", "a2", None)
                ],
                ("a5", "by plan", "plan", 2.0),
                ("a4", "by mins", "mins", 10.0),
                (None, "by mins", "mins", 20.0),
                ("a6", "by calls", "calls", 2.0),
            ],
        )
    assert ("LeftSemi" in get_physical_plan(reasons_df)) == is_filtered_early


def test_reason_codes_are_empty_without_rows_or_models(spark, accounts, account_roles):
    terms_df = create_small_df(spark, [("m", "calls", None, 1.0)], TERM_SCHEMA)
    assert (
        Scorecards.from_table(terms_df, account_roles)
        .reasons(accounts.filter("false"), accounts)
        .isEmpty()
    )
    assert (
        Scorecards.from_table(terms_df.filter("false"), account_roles)
        .reasons(accounts, accounts)
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("roles", "expected"),
    [
        (ColumnRoles("id", "churn", categorical=["plan"]), ("a5", "plan")),
        (ColumnRoles("id", "churn", continuous=["calls"]), ("a4", "calls")),
    ],
)
def test_reason_codes_with_single_predictor_type(spark, accounts, roles, expected):
    terms = [
        ("m", None, None, -4.0),
        ("m", "plan", "pro", 5.0),
        ("m", "calls", None, 1.0),
    ]
    scorecards = Scorecards.from_table(
        create_small_df(spark, terms, TERM_SCHEMA), roles
    )
    assert_same_rows(
        scorecards.reasons(accounts, accounts, keep=["id"]).select("id", "column_name"),
        [expected],
    )
