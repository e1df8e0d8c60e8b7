"""Tests for column roles, cleaning, ID conflicts, quarantine, encoding readiness and upserts."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import NAN, assert_same_rows
from twofold import ColumnRoles, assign_roles
from twofold.operators import cleaning
from twofold.operators.merging import MergedTable
from twofold.operators.readiness import encoding_readiness
from twofold.plans import quality

MIXED_TYPES_SCHEMA = "id int, `a.b` string, code int, price decimal(5,2), flag boolean, at timestamp, tags array<string>, y string"


def test_assigns_roles_from_types_and_overrides(spark):
    schema = StructType.fromDDL(MIXED_TYPES_SCHEMA)
    assert assign_roles(schema, "id", "y") == ColumnRoles(
        "id", "y", ("a.b",), ("code", "price", "flag")
    )
    overridden_roles = assign_roles(
        schema, "id", "y", {"code": "categorical", "a.b": "ignored"}
    )
    assert overridden_roles == ColumnRoles("id", "y", ("code",), ("price", "flag"))


@pytest.mark.parametrize(
    "overrides",
    [
        {"nope": "ignored"},
        {"a.b": "continuous"},
        {"tags": "categorical"},
        {"y": "ignored"},
        {"code": "id"},
    ],
)
def test_rejects_invalid_role_overrides(spark, overrides):
    with pytest.raises(ValueError, match=next(iter(overrides))):
        assign_roles(StructType.fromDDL(MIXED_TYPES_SCHEMA), "id", "y", overrides)


def test_reports_schema_and_roles_for_modeling_tables(spark, small_tables):
    report = {
        (row[0], row[2]): row
        for row in quality.schema_and_roles(spark, small_tables).collect()
    }
    assert len(report) == 15 + 122 + 17
    assert report["retention_offers", "handset"][1:] == (
        15,
        "handset",
        "struct<maker:string,age_months:int>",
        True,
        "ignored",
    )
    assert report["retention_offers", "offer_value"].data_type == "decimal(10,2)"
    roles = [
        report["retention_offers", name].role
        for name in ("offer_id", "agent_note", "autopay", "accepted")
    ]
    assert roles == ["id", "categorical", "continuous", "target"]


def test_cleaning_is_audited_and_idempotent(accounts):
    result = cleaning.clean_with_audit(accounts)
    assert_same_rows(result.audit, [(9, 8, 7, 7)])
    assert_same_rows(result.rows, cleaning.clean(accounts))
    assert_same_rows(cleaning.duplicate_audit(result.rows), [(7, 7, 7, 7)])
    assert_same_rows(cleaning.duplicate_audit(accounts.limit(0)), [(0, 0, 0, 0)])


def test_drops_rows_only_when_all_values_are_null_or_nan(spark):
    non_empty_rows = [("id only", None), ("", None), ("NaN", NAN), (None, 0.0)]
    df = spark.createDataFrame(
        [*non_empty_rows, (None, None), (None, NAN)], "`the id` string, `x``y` double"
    )
    assert_same_rows(cleaning.drop_empty_rows(df), non_empty_rows)


def test_id_conflicts_ignore_exact_duplicates_and_distinguish_null_from_nan(spark):
    rows = [("same", 1.0, "no")] * 3 + [
        ("gap", None, "no"),
        ("gap", NAN, "no"),
        ("both", 1.0, "no"),
        ("both", 2.0, "yes"),
    ]
    df = spark.createDataFrame(
        [*rows, (None, 1.0, "no"), (None, 2.0, "no")],
        "`the.id` string, x double, y string",
    )
    assert_same_rows(
        cleaning.find_id_conflicts(df, "the.id", "y"),
        [("gap", 2, 1, "x"), ("both", 2, 2, "x,y")],
    )


def test_writes_every_row_to_usable_or_quarantine_output(
    spark, accounts, account_roles, tmp_path
):
    cleaned_df = cleaning.clean(accounts)
    cleaning.quarantine_unusable(
        cleaned_df, account_roles, f"{tmp_path}/usable", f"{tmp_path}/quarantine"
    )
    usable_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("usable", "quarantine")
    )
    assert_same_rows(
        quarantined_df.select("id", "missing_columns"),
        [("a5", "mins"), ("a6", "plan,mins")],
    )
    assert_same_rows(
        usable_df.union(quarantined_df.select(cleaned_df.columns)), cleaned_df
    )


def test_encoding_readiness_reports_each_status(spark):
    df = spark.range(4).selectExpr(
        "id",
        "map(id, id) AS nested",
        "double('NaN') AS blank",
        "'x' AS constant",
        "string(id) AS varied",
        "nullif(id, 0) AS gappy",
        "id > 1 AS flag",
        "id % 3 AS y",
    )
    assert_same_rows(
        encoding_readiness(df, "id", "y", max_categories=3),
        [
            ("nested", 0, None, "unsupported_type"),
            ("blank", 4, None, "all_missing"),
            ("constant", 0, 1, "one_value"),
            ("varied", 0, 4, "too_many_values"),
            ("gappy", 1, None, "has_missing"),
            ("flag", 0, None, "ok"),
            ("y", 0, 3, "not_binary"),
        ],
    )


def test_upsert_gives_same_result_for_out_of_order_batches_and_full_replay(
    spark, tmp_path
):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 2, 1)
    base_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("b", 4), (None, 5)], "key string, x int"
    )
    updates_df = spark.createDataFrame(
        [
            (1, later_ts, "a", None),
            (2, earlier_ts, "a", 7),
            (3, None, "c", 8),
            (4, None, "c", 9),
            (5, later_ts, None, 0),
        ],
        "record int, at timestamp_ntz, key string, x int",
    )
    expected = [
        ("a", None, later_ts, 1, "updated"),
        ("b", 3, None, None, "kept"),
        ("b", 4, None, None, "kept"),
        (None, 5, None, None, "kept"),
        ("c", 9, None, 4, "inserted"),
    ]
    table = MergedTable(spark, str(tmp_path), "key", newest_by=["at", "record"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(base_df)
    table.merge(updates_df.filter(col("record").isin(1, 3)))
    table.merge(updates_df.filter(col("record").isin(2, 4, 5)))
    assert_same_rows(table.read(), expected)
    table.create(base_df)
    table.merge(updates_df)
    assert_same_rows(table.read(), expected)
