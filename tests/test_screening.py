"""Tests for missing value imputation and pairwise-complete correlations."""

import math
import statistics
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import NAN, assert_same_rows, session_settings
from twofold import ColumnRoles, FillValues, assign_roles
from twofold.operators.correlation import correlations, screen_predictors
from twofold.plans import profiles
from twofold.plans.tables import read_table
from twofold.runtime import create_small_df


def test_fill_values_round_trip_preserves_types_and_large_integers(spark, tmp_path):
    rows = [
        (1, 2**53 + 1, 0.1, True, "b", None, 0),
        (2, 2**53 + 2, NAN, True, "", None, 1),
        (3, None, 7.5, None, None, None, None),
    ]
    df = create_small_df(
        spark,
        rows,
        "id int, `big.n` bigint, small float, flag boolean, text string, blank double, y int",
    )
    FillValues.fit(df, assign_roles(df.schema, "id", "y")).save(
        spark, f"{tmp_path}/fills.json"
    )
    imputed_df = FillValues.load(spark, f"{tmp_path}/fills.json").apply(
        df, record_in="gaps"
    )
    assert imputed_df.drop("gaps").dtypes == df.dtypes
    assert imputed_df.where("id > 1").collect() == [
        (2, 2**53 + 2, np.float32(0.1), True, "", None, 1, "small,blank"),
        (3, 2**53 + 1, 7.5, True, "", None, None, "big.n,flag,text,blank"),
    ]


def test_correlations_with_missing_values_constants_and_large_offsets(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=200)
    is_even = np.arange(200) % 2 == 0
    columns = {
        "plain": x,
        "gappy": np.where(is_even, x + rng.normal(size=200), NAN),
        "far": np.where(is_even, rng.normal(size=200) * 1e-6, 1e9),
        "constant_where_shared": np.where(is_even, 0.1, x),
        "disjoint": np.where(is_even, NAN, x),
        "infinite_elsewhere": np.where(is_even, -x, math.inf),
    }

    def pearson(left, right):
        both_present = ~np.isnan(left) & ~np.isnan(right)
        samples = [left[both_present].tolist(), right[both_present].tolist()]
        is_defined = all(
            len(set(sample)) > 1 and np.isfinite(sample).all() for sample in samples
        )
        return int(both_present.sum()), (
            statistics.correlation(*samples) if is_defined else None
        )

    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    ).repartition(5)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        expected = [
            (left, right, *pearson(columns[left], columns[right]))
            for left, right in combinations(columns, 2)
        ]
        assert_same_rows(correlations(df, list(columns)), expected)


def test_usage_history_screening_matches_pandas(spark, medium_tables):
    history_pdf = (
        read_table(spark, medium_tables, "usage_history")
        .distinct()
        .drop("phone_number")
        .toPandas()
    )
    corr_matrix = history_pdf.assign(
        churn=history_pdf.churn.map({"no": 0, "yes": 1})
    ).corr()
    selected_cols = []
    shortlist = sorted(profiles.predictor_screening(spark, medium_tables).collect())
    abs_target_corrs = (
        corr_matrix.churn.drop("churn").abs().sort_values(ascending=False)
    )
    assert [row.column_name for row in shortlist] == list(abs_target_corrs.index)
    for row in shortlist:
        corrs = corr_matrix[row.column_name]
        closest_col = corrs[selected_cols].abs().idxmax() if selected_cols else None
        assert (row.target_corr, row.closest_column) == (
            pytest.approx(corrs.churn),
            closest_col,
        )
        assert row.closest_corr == pytest.approx(
            corrs.get(closest_col)
        ) and row.kept == (abs(corrs.get(closest_col, 0)) <= 0.8)
        selected_cols += [row.column_name] * row.kept
    assert 1 < len(selected_cols) < len(shortlist)


def test_screening_returns_correlation_pairs_and_reduced_table(spark):
    df = spark.range(40).selectExpr(
        "id", "0 AS flat", "id % 4 AS a", "-(id % 4) AS b", "id % 5 AS c", "a > 1 AS y"
    )
    roles = ColumnRoles("id", "y", continuous=["flat", "a", "b", "c"])
    screening = screen_predictors(df, roles, col("y"), limit=0.9)
    assert (
        screening.reduced.columns == ["id", "a", "c", "y"]
        and screening.pairs.count() == 6
    )
    assert screening.shortlist.collect()[-1] == (4, "flat", 40, None, None, None, False)
    assert screen_predictors(df.where("false"), roles, col("y")).reduced.columns == [
        "id",
        "y",
    ]
