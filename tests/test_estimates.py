"""Tests that sketch-based reports stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from tests.support import NAN, assert_same_rows, get_physical_plan, sorted_non_missing
from twofold.functions import sketches
from twofold.operators import profiling, sketching
from twofold.plans import estimates
from twofold.plans.tables import read_table, subscriber_roles

EXACT_STAT_COLUMNS = [
    "column_name",
    "total_obs",
    "missing_no_obs",
    "min",
    "average",
    "max",
]


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_SHARD", 2)


def test_approx_profile_matches_exact_profile_within_tolerance(spark, medium_tables):
    feed_df = read_table(spark, medium_tables, "subscriber_feed")
    columns = subscriber_roles().continuous
    approx_df = estimates.approx_numeric_profile(spark, medium_tables)
    exact_stats = {
        row.column_name: row
        for row in profiling.numeric_profile(feed_df, columns).collect()
    }
    assert_same_rows(
        approx_df.select(EXACT_STAT_COLUMNS),
        [
            [row[column] for column in EXACT_STAT_COLUMNS]
            for row in exact_stats.values()
        ],
    )

    records = feed_df.collect()
    for row in approx_df.collect():
        assert row.unique_no_obs == pytest.approx(
            exact_stats[row.column_name].unique_no_obs, rel=0.05
        )
        values = sorted_non_missing(record[row.column_name] for record in records)
        for p in profiling.PERCENTILES:
            value = row[profiling.percentile_name(p)]
            tolerance = 0.001 * len(values) + 1
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= p * len(values) / 100
                <= max_rank + tolerance
            )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark, many_shards):
    n = 1_000_000
    row = sketching.approx_numeric_profile(
        spark.range(n, numPartitions=16), ["id"]
    ).first()
    assert row.unique_no_obs == pytest.approx(n, rel=0.05)
    for p in profiling.PERCENTILES:
        assert row[profiling.percentile_name(p)] == pytest.approx(
            p * n / 100, abs=0.001 * n
        )


def test_approx_profile_is_exact_for_small_edge_case_inputs(spark):
    rows = [
        (None, NAN, 1.0),
        (None, NAN, NAN),
        (None, None, -0.0),
        (None, NAN, 0.0),
        (None, NAN, None),
    ]
    df = spark.createDataFrame(rows, "nulls double, nans double, mixed double")
    for input_df in (df, df.filter("mixed = 7")):
        assert_same_rows(
            sketching.approx_numeric_profile(input_df, df.columns),
            profiling.numeric_profile(input_df, df.columns),
        )


def test_cardinality_check_matches_exact_counts_within_tolerance(spark, medium_tables):
    report = estimates.approx_cardinality_check(spark, medium_tables).collect()
    rows_by_table = {
        table: read_table(spark, medium_tables, table).collect()
        for table in ("retention_offers", "subscriber_feed")
    }
    assert len(report) == 4 + 7
    for table, column, n_non_null, n_categories, is_high_cardinality in report:
        values = [
            row[column] for row in rows_by_table[table] if row[column] is not None
        ]
        assert (n_non_null, is_high_cardinality) == (len(values), n_categories > 100)
        assert n_categories == pytest.approx(len(set(values)), rel=0.05)


def test_cardinality_is_invariant_to_duplicates_partitioning_and_order(
    spark, many_shards
):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id) AS many", "'' AS empty", "string(NULL) AS nulls"
    )
    baseline = dict(
        sketching.approx_cardinality(df).select("column_name", "n_categories").collect()
    )
    assert (baseline["empty"], baseline["nulls"]) == (1, 0)
    for variant_df in (
        df.union(df).repartition(7),
        df.sortWithinPartitions(desc("many")),
    ):
        assert (
            dict(
                sketching.approx_cardinality(variant_df)
                .select("column_name", "n_categories")
                .collect()
            )
            == baseline
        )


def test_frequent_categories_finds_heavy_hitters_within_error_bounds(
    spark, medium_tables
):
    report = estimates.frequent_categories(spark, medium_tables).collect()
    for table, columns in estimates.HIGH_CARDINALITY_COLUMNS.items():
        rows = read_table(spark, medium_tables, table).select(columns).collect()
        for column in columns:
            counts = Counter(row[column] for row in rows if row[column] is not None)
            heavy_hitters = {
                row.value: row for row in report if row.column_name == column
            }
            assert {
                value for value, n in counts.items() if n >= 0.01 * counts.total()
            } <= set(heavy_hitters)
            for value, row in heavy_hitters.items():
                assert (
                    row.n_filled == counts.total()
                    and counts[value] >= 0.005 * counts.total()
                )
                assert row.n_estimate == pytest.approx(
                    counts[value], abs=0.001 * counts.total()
                )


def test_finds_value_at_frequency_threshold_among_unique_values(spark, many_shards):
    value_expr = "if(id % 100 = 0, '', if(id % 250 = 1, 'rare', if(id % 3 = 0, 'hot', string(id))))"
    df = spark.range(600_000, numPartitions=12).selectExpr(
        f"{value_expr} AS v", "string(NULL) AS nulls"
    )
    estimated_counts = {
        row.value: row.n_estimate
        for row in sketching.frequent_values(df, ["v", "nulls"]).collect()
    }
    assert estimated_counts == {
        "": pytest.approx(6000, abs=600),
        "hot": pytest.approx(197_200, abs=600),
    }


def test_rollup_is_computed_from_stored_daily_sketches(spark, medium_tables, tmp_path):
    rollup_df = estimates.mergeable_profile_rollup(spark, medium_tables, str(tmp_path))
    assert "subscriber_feed" not in get_physical_plan(rollup_df)

    records = read_table(spark, medium_tables, "subscriber_feed").distinct().collect()
    assert spark.read.parquet(f"{tmp_path}/days").count() == 8 * len(
        {record.sent_at.date() for record in records}
    )
    records_by_period = defaultdict(list, all=records)
    for record in records:
        records_by_period[f"{record.sent_at:%Y-%m}"].append(record)
    rows = rollup_df.collect()
    assert len(rows) == 8 * len(records_by_period)
    for row in rows:
        values = sorted_non_missing(
            record[row.column_name] for record in records_by_period[row.period]
        )
        n = len(values)
        assert (row.n_values, row.n_missing, row.min, row.max) == (
            n,
            len(records_by_period[row.period]) - n,
            values[0],
            values[-1],
        )
        assert row.average == pytest.approx(sum(values) / n)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        for column, p in (("pct_5", 0.05), ("median", 0.5), ("pct_95", 0.95)):
            assert (
                values[max(math.floor((p - 0.02) * n), 1) - 1]
                <= row[column]
                <= values[math.ceil((p + 0.02) * n) - 1]
            )
