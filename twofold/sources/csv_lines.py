"""Restore and validate CSV files archived as a table of lines: ``file_name``, ``line_no``, ``line_text``.

Line 0 of each file is its header. File sizes can be heavily skewed, so files are processed in
blocks of consecutive lines, with the header replicated to each block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    struct,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructType

from twofold.functions import csv_fields
from twofold.runtime import (
    broadcast_if_small,
    cached,
    materialize_checkpoint,
    ensure_min_parallelism,
)
from twofold.sources.files import publish
from twofold.sources.filesystem import escape_glob, read_parquet
from twofold.sources.stages import StageCheckpointStore

LINES_PER_BLOCK = 1_000_000

# Reader options for the output of restore_files, which writes to nested directories.
RESTORED_FOLDER_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class ValidatedLoad:
    """The output and quarantine tables written by a validated load."""

    loaded: DataFrame
    quarantined: DataFrame


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write the archived lines back out as CSV files, under ``origin=<file>/block=<n>``."""
    headers_df = _block_headers(lines_df, lines_per_block).select(
        "file_name",
        "block",
        lit(0).cast("bigint").alias("line_no"),
        col("header").alias("line_text"),
    )
    (
        _data_lines(lines_df, lines_per_block)
        .unionByName(headers_df)
        .select(
            _encode_folder_name(col("file_name")).alias("origin"),
            "block",
            "line_no",
            "line_text",
        )
        .repartition("origin", "block")
        .sortWithinPartitions("origin", "block", "line_no")
        .drop("line_no")
        .write.partitionBy("origin", "block")
        .text(folder)
    )


def land_new_files(lines_df: DataFrame, folder: str) -> str:
    """Restore the archived files that have not yet landed in ``folder`` as a new batch.

    Returns a glob pattern matching the files of all committed batches. An interrupted batch is
    excluded, and its files are retried on the next call.
    """
    stage_store = StageCheckpointStore(lines_df.sparkSession, folder)
    committed_paths = list(stage_store.numbered("delivery").values())
    names_df = lines_df.select("file_name").distinct()
    if committed_paths:
        landed_df = read_parquet(
            lines_df.sparkSession,
            [f"{path}/names" for path in committed_paths],
            names_df.schema,
        )
        names_df = names_df.join(landed_df, "file_name", "anti")
    names_df = broadcast_if_small(names_df)

    def write_batch(path: str) -> None:
        restore_files(lines_df.join(names_df, "file_name", "semi"), f"{path}/files")
        names_df.write.parquet(f"{path}/names")

    if not committed_paths or not names_df.isEmpty():
        committed_paths.append(
            stage_store.run_once(f"delivery-{len(committed_paths)}", write_batch)
        )
    attempts = ",".join("/".join(path.split("/")[-2:]) for path in committed_paths)
    return f"{escape_glob(folder)}/{{{attempts}}}/files"


def source_file_name() -> Column:
    """Return each row's source file name, or the original name for restored files. Requires a file source."""
    path = col("_metadata.file_path")
    origin = regexp_extract(path, r"/origin=([^/]+)/block=[0-9]+/[^/]+\z", 1)
    basename = replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    return url_decode(
        when(origin != "", translate(origin, "~", "%")).otherwise(basename)
    )


def infer_file_types(
    lines_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Infer column types per file and across all files.

    A single non-numeric value makes a numeric column a string, and so categorical, for the whole
    load; this report identifies the file responsible. Only well-formed lines matching the header's
    field count are used. Returns ``file_name, position, column_name, n_values, data_type, overall_type``.
    """
    valid_fields = when(size("fields") == col("width"), col("fields"))
    observed_types_df = (
        _split_lines(lines_df, lines_per_block)
        .filter(col("line_text") != col("header"))
        .select("file_name", posexplode(valid_fields).alias("offset", "field"))
        .select(
            "file_name",
            "offset",
            csv_fields.compatible_type_mask(col("field")).alias("types"),
        )
        .groupBy("file_name", "offset")
        .agg(count("types").alias("n_values"), bit_and("types").alias("types"))
    )
    header_columns_df = _headers(lines_df).select(
        "file_name",
        posexplode(csv_fields.split_fields(col("header"))).alias(
            "offset", "column_name"
        ),
    )
    file_types_df = materialize_checkpoint(
        header_columns_df.join(observed_types_df, ["file_name", "offset"], "left")
    )
    overall_types_df = file_types_df.groupBy("column_name").agg(
        bit_and("types").alias("overall_types")
    )
    return file_types_df.join(
        broadcast_if_small(overall_types_df), "column_name"
    ).select(
        "file_name",
        (col("offset") + 1).alias("position"),
        "column_name",
        coalesce("n_values", lit(0)).alias("n_values"),
        csv_fields.narrowest_type(col("types")).alias("data_type"),
        csv_fields.narrowest_type(col("overall_types")).alias("overall_type"),
    )


def validate_lines(
    lines_df: DataFrame, schema: StructType, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Validate each data line against ``schema``.

    ``status`` is the first of ``blank``, ``header`` (a repeated header), ``quoting``, ``field_count``
    and ``bad_value`` that applies, otherwise ``ok``. ``bad_column`` names the first column that
    fails to parse as its type. The ``record`` struct holds the typed values of ``ok`` lines.
    """
    text, fields = col("line_text"), col("fields")
    structural_error = (
        when(csv_fields.is_blank(text), "blank")
        .when(text == col("header"), "header")
        .when(fields.isNull(), "quoting")
        .when(size(fields) != len(schema), "field_count")
    )
    parsed_values = [
        csv_fields.parse_field(get(fields, offset), field.dataType).alias(field.name)
        for offset, field in enumerate(schema)
    ]
    invalid_columns = [
        when(
            (get(fields, offset) != "") & col("record")[field.name].isNull(),
            lit(field.name),
        )
        for offset, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    first_invalid_column = when(
        col("damage").isNull(), coalesce(*invalid_columns, lit(None).cast("string"))
    )
    status = coalesce(
        "damage", when(col("bad_column").isNull(), "ok").otherwise("bad_value")
    )
    return (
        _split_lines(lines_df, lines_per_block)
        .withColumns({"damage": structural_error, "record": struct(*parsed_values)})
        .withColumn("bad_column", first_invalid_column)
        .select(
            "file_name",
            "line_no",
            "line_text",
            status.alias("status"),
            "bad_column",
            when(status == "ok", col("record")).alias("record"),
        )
    )


def load_validated(
    lines_df: DataFrame, schema: StructType, table_path: str, quarantine_path: str
) -> ValidatedLoad:
    """Write valid lines to ``table_path`` as typed rows, and invalid lines to ``quarantine_path`` with reasons."""
    is_valid = col("status") == "ok"
    validated_df = validate_lines(lines_df, schema).withColumn(
        "line_text", when(~is_valid, col("line_text"))
    )
    with cached(validated_df):
        valid_df = validated_df.filter(is_valid).select(
            "file_name", "line_no", "record.*"
        )
        invalid_df = validated_df.filter(~is_valid).select(
            "file_name", "line_no", "line_text", "status", "bad_column"
        )
        return ValidatedLoad(
            publish(valid_df, table_path), publish(invalid_df, quarantine_path)
        )


def _block_id(lines_per_block: int) -> Column:
    return expr(f"line_no div {int(lines_per_block)}").alias("block")


def _data_lines(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    return lines_df.filter("line_no > 0").select(
        "file_name", _block_id(lines_per_block), "line_no", "line_text"
    )


def _headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no = 0").select(
        "file_name", col("line_text").alias("header")
    )


def _block_headers(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Return one row per file and block, with the file's header."""
    blocks_df = lines_df.select("file_name", _block_id(lines_per_block)).distinct()
    return blocks_df.join(_headers(lines_df), "file_name")


def _split_lines(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Split data lines into ``fields`` and attach the ``header`` and its field count (``width``)."""
    headers_df = _block_headers(lines_df, lines_per_block).withColumn(
        "width", size(csv_fields.split_fields(col("header")))
    )
    return (
        ensure_min_parallelism(_data_lines(lines_df, lines_per_block))
        .join(broadcast_if_small(headers_df), ["file_name", "block"], "left")
        .withColumn("fields", csv_fields.split_fields(col("line_text")))
    )


def _encode_folder_name(file_name: Column) -> Column:
    """URL-encode a file name, replacing ``%`` with ``~`` so it is safe in paths and URIs."""
    return translate(replace(url_encode(file_name), lit("*"), lit("%2A")), "%", "~")
