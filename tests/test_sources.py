"""Tests for table I/O, archived CSV lines, and resumable outputs."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from twofold import load, save
from twofold.plans.tables import read_table, subscriber_schema
from twofold.runtime import create_small_df
from twofold.sources import csv_lines, filesystem
from twofold.sources.keyed_table import KeyedTable, Part, select_parts_to_compact


@pytest.mark.parametrize("file_format", ["csv", "parquet", "orc", "JSON"])
def test_save_and_load_round_trip(spark, accounts, tmp_path, file_format):
    save(accounts, f"{tmp_path}/table", file_format)
    loaded_df = load(spark, f"{tmp_path}/table", file_format)
    assert loaded_df.dtypes == accounts.dtypes
    assert_same_rows(loaded_df, accounts)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save(accounts, f"{tmp_path}/table", file_format)


def test_csv_schema_is_inferred_from_all_files_unless_provided(spark, tmp_path):
    header = "small;big;real;flag;text;blank\n"
    (tmp_path / "a.csv").write_text(header + "1;1;1;True;1;\n")
    (tmp_path / "b.csv").write_text(header + "2;3000000000;NaN;false;555-0100;\n")
    inferred_df = load(spark, str(tmp_path), sep=";")
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    numeric_inferred_df = load(spark, str(tmp_path), infer_only_numbers=True, sep=";")
    assert_same_rows(
        numeric_inferred_df.select("small", "flag"), [(1, "True"), (2, "false")]
    )
    assert_same_rows(
        load(spark, str(tmp_path), schema="small string", sep=";"), [("1",), ("2",)]
    )


def test_infers_schema_of_external_json(spark, tmp_path):
    (tmp_path / "rows.json").write_text('{"id": 1, "x": 0.5}\n{"id": 2}\n')
    assert_same_rows(
        load(spark, f"{tmp_path}/rows.json", "json"), [(1, 0.5), (2, None)]
    )


def test_restore_files_writes_ordered_blocks_with_headers(spark, tmp_path):
    raw_lines = ["n", *map(str, range(1, 25))]
    lines_df = create_small_df(
        spark,
        [("a.csv", *line) for line in enumerate(raw_lines)][::-1],
        "file_name string, line_no long, line_text string",
    )
    csv_lines.restore_files(lines_df, f"{tmp_path}/files", lines_per_block=10)
    blocks = [
        path.read_text().split()
        for path in sorted(tmp_path.glob("files/origin=a.csv/block=*/part-*"))
    ]
    assert blocks == [raw_lines[:10], ["n", *raw_lines[10:20]], ["n", *raw_lines[20:]]]


def test_block_size_does_not_affect_validation_or_type_inference(
    spark, small_tables, as_on_a_cluster
):
    lines_df = read_table(spark, small_tables, "upload_lines")
    schema = subscriber_schema()
    assert_same_rows(
        csv_lines.validate_lines(lines_df, schema, lines_per_block=7),
        csv_lines.validate_lines(lines_df, schema),
    )
    assert_same_rows(
        csv_lines.infer_file_types(lines_df, lines_per_block=7),
        csv_lines.infer_file_types(lines_df),
    )


def test_quarantine_stores_raw_line_and_rejection_reason(spark, tmp_path):
    # Synthetic data: every line after the first two is intentionally malformed.
    raw_lines = [
        "n,flag,day",
        "1,TRUE,2025-01-31",
        "x,true,",
        "1,yes,",
        "1,,soon",
        '1,"true',
    ]
    lines_df = create_small_df(
        spark,
        [("a", *line) for line in enumerate(raw_lines)],
        "file_name string, line_no long, line_text string",
    )
    schema = StructType.fromDDL("n int, flag boolean, day date")
    result = csv_lines.load_validated(
        lines_df, schema, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        result.loaded.selectExpr("line_no", "n", "flag", "string(day)"),
        [(1, 1, True, "2025-01-31")],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            ("a", 2, raw_lines[2], "bad_value", "n"),
            ("a", 3, raw_lines[3], "bad_value", "flag"),
            ("a", 4, raw_lines[4], "bad_value", "day"),
            ("a", 5, raw_lines[5], "quoting", None),
        ],
    )


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = StructType.fromDDL("key string, age int, note string")
    table_dir = tmp_path / "a [table]"
    table = KeyedTable(
        spark, str(table_dir), schema, ["key"], newest_by=["age"], parts_per_merge=2
    )
    assert table.read().isEmpty()
    assert table.upsert(
        create_small_df(
            spark, [("a", 1, "old"), ("a", 2, "new"), (None, 1, "first")], schema
        )
    )
    assert table.upsert(
        create_small_df(spark, [("a", None, "late"), ("b", 1, "only")], schema)
    )
    assert table.upsert(
        create_small_df(spark, [(None, 1, "second")], schema), version=5
    )
    assert not table.upsert(
        create_small_df(spark, [("b", 9, "replayed")], schema), version=5
    )
    with pytest.raises(ValueError, match="too late"):
        table.upsert(create_small_df(spark, [], schema), version=4)
    assert len(list(table_dir.glob("parts/*"))) > 3
    assert_same_rows(
        table.read(), [("a", 2, "new"), ("b", 1, "only"), (None, 1, "second")]
    )


def test_upsert_avoids_directory_listing_and_read_scans_few_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(filesystem, "find")
    schema = StructType.fromDDL("n bigint")
    for i in range(20):
        KeyedTable(spark, str(tmp_path), schema, parts_per_merge=3).upsert(
            create_small_df(spark, [(i,)], schema)
        )
    df = KeyedTable(spark, str(tmp_path), schema).read()
    assert_same_rows(df, zip(range(20)))
    assert len({path.rsplit("/", 1)[0] for path in df.inputFiles()}) <= 4


def test_compaction_bounds_part_count_and_write_amplification():
    parts = [Part("table", 10**12)]
    bytes_rewritten = 0
    for _ in range(5000):
        parts.append(Part("batch", 10**8))
        if parts_to_compact := select_parts_to_compact(parts, 16):
            parts[-len(parts_to_compact) :] = [
                Part("merged", sum(part.n_bytes for part in parts_to_compact))
            ]
            bytes_rewritten += parts[-1].n_bytes
        assert len(parts) < 30
    assert bytes_rewritten < 8 * 5000 * 10**8
