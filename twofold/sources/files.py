"""Generic I/O for Spark-supported file formats and catalog tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from twofold.functions.columns import column
from twofold.runtime import run_concurrently
from twofold.sources import filesystem

log = logging.getLogger(__name__)

CATALOG_TABLE = "table"

# Spark's readers ignore files whose names start with an underscore.
_SCHEMA_FILE = "_schema.json"


def load(
    spark: SparkSession,
    source: str,
    source_format: str = "csv",
    schema: StructType | str | None = None,
    infer_only_numbers: bool = False,
    **options: object,
) -> DataFrame:
    """Load a file, a directory or, with the format ``"table"``, a catalog table.

    CSV column names come from the header row, and types are inferred from all values. Inference
    takes an extra scan, which an explicit ``schema`` avoids. With ``infer_only_numbers``, columns
    that look like booleans or dates are kept as unmodified strings. JSON written by :func:`save`
    is read with its saved schema. ``options`` are passed to Spark's reader.
    """
    source_format = source_format.lower()
    if source_format == CATALOG_TABLE:
        table_df = spark.read.options(**options).table(source)
        return table_df if schema is None else conform_to_schema(table_df, schema)

    reader = spark.read.format(source_format)
    if source_format == "csv":
        reader = reader.options(header=True, inferSchema=schema is None)
    if source_format == "json" and schema is None:
        schema = _read_saved_schema(spark, source)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.options(**options).load(source)
    if infer_only_numbers and source_format == "csv" and schema is None:
        return reader.schema(_non_numeric_to_string(df.schema)).load(source)
    return df


def save(
    df: DataFrame, folder: str, file_format: str = "parquet", **options: object
) -> None:
    """Write ``df`` to a new directory that :func:`load` can read. Never overwrites existing output.

    JSON loses column order and integer widths and encodes NaN as a string, so the schema is saved
    in a sidecar file. Without it, a single NaN would make a numeric column categorical.
    """
    file_format = file_format.lower()
    writer = df.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    writer.options(**options).save(folder)
    if file_format == "json":
        filesystem.write_text(
            df.sparkSession, f"{folder}/{_SCHEMA_FILE}", df.schema.json()
        )


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    save(df, folder)
    log.info("Wrote %s", folder)
    return filesystem.read_parquet(df.sparkSession, [folder], df.schema)


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """:func:`publish` several tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    published = run_concurrently(
        spark, lambda name: publish(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, published))


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, since inferred types vary with the data."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(
        [column(field.name).cast(field.dataType).alias(field.name) for field in fields]
    )


def _non_numeric_to_string(schema: StructType) -> StructType:
    return StructType(
        [
            (
                field
                if isinstance(field.dataType, NumericType)
                else StructField(field.name, StringType())
            )
            for field in schema
        ]
    )


def _read_saved_schema(spark: SparkSession, folder: str) -> StructType | None:
    path = f"{folder}/{_SCHEMA_FILE}"
    if not filesystem.is_file(spark, path):
        return None
    return StructType.fromJson(json.loads(filesystem.read_text(spark, path)))
