"""Subscriber ingestion jobs for billing exports, dealer uploads and other file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from twofold.plans import sql
from twofold.plans.tables import (
    CHURN,
    CHURN_CLASSES,
    EXTRACT_OPTIONS,
    LINE_ID,
    SUBSCRIBER_COLUMNS,
    read_table,
    restore_extracts,
    subscriber_schema,
)
from twofold.runtime import new_work_folder, run_concurrently, union_all
from twofold.sources.csv_lines import infer_file_types, load_validated
from twofold.sources.files import conform_to_schema, load, save
from twofold.workflows.preparation import prepare_in_stages

EXCHANGE_FORMATS = ("parquet", "orc", "json")


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the billing export directory, reading column names from the header and inferring types."""
    inferred_df = load(
        spark, restore_extracts(spark, data_dir), "csv", **EXTRACT_OPTIONS
    )
    return conform_to_schema(inferred_df, subscriber_schema())


CSV_IMPORT_SQL = f"WITH {sql.EXTRACTED_CTE} SELECT * EXCLUDE (file_name) FROM extracted"


def format_import(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the subscribers in each exchange format and read them back using only the path and format."""
    work_dir = work_dir or new_work_folder(spark, "formats")
    subscribers = read_table(spark, data_dir, "subscribers")

    def round_trip(file_format: str) -> DataFrame:
        save(subscribers, f"{work_dir}/{file_format}", file_format)
        loaded_df = load(spark, f"{work_dir}/{file_format}", file_format)
        return loaded_df.select(lit(file_format).alias("source_format"), "*")

    return union_all(run_concurrently(spark, round_trip, EXCHANGE_FORMATS))


FORMAT_IMPORT_SQL = "SELECT * FROM " + sql.union_template(
    "SELECT '@' AS source_format, * FROM subscribers", EXCHANGE_FORMATS
)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per dealer upload to find files with non-numeric values in a numeric column."""
    return infer_file_types(read_table(spark, data_dir, "upload_lines"))


_UPLOADS_CTES = f"""
    split AS (
        SELECT *, {sql.csv_fields("line_text")} AS fields,
               first(line_text) OVER (PARTITION BY file_name ORDER BY line_no) AS header
        FROM upload_lines)
"""


def _is_castable_sql(field: str, data_type: str) -> str:
    if data_type == "double":
        return rf"regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')"
    return f"(regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS {data_type}) IS NOT NULL)"


_NARROWEST_TYPE = f"""
    CASE WHEN count(field) = 0 THEN 'string'
         WHEN bool_and(field IS NULL OR {_is_castable_sql("field", "int")}) THEN 'int'
         WHEN bool_and(field IS NULL OR {_is_castable_sql("field", "bigint")}) THEN 'bigint'
         WHEN bool_and({_is_castable_sql("field", "double")}) THEN 'double'
         WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END
"""

CSV_TYPE_INFERENCE_SQL = f"""
    WITH {_UPLOADS_CTES},
    cells AS (SELECT *, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS text FROM split),
    named AS (
        SELECT file_name, position, heading.text AS column_name, nullif(body.text, '') AS field
        FROM (FROM cells WHERE line_no = 0) heading
        LEFT JOIN (FROM cells WHERE line_text <> header AND len(fields) = 15) body USING (file_name, position))
    SELECT file_name, position, column_name, n_values, data_type, overall_type
    FROM (SELECT file_name, position, column_name, count(field) AS n_values, {_NARROWEST_TYPE} AS data_type
          FROM named GROUP BY ALL)
    JOIN (SELECT column_name, {_NARROWEST_TYPE} AS overall_type FROM named GROUP BY ALL) USING (column_name)
"""


def csv_validated_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid dealer upload lines into a table, quarantine the rest, and return each line's status."""
    work_dir = work_dir or new_work_folder(spark, "uploads")
    lines = read_table(spark, data_dir, "upload_lines")
    result = load_validated(
        lines, subscriber_schema(), f"{work_dir}/loaded", f"{work_dir}/quarantine"
    )
    valid_df = result.loaded.withColumn("status", lit("ok"))
    return result.quarantined.drop("line_text").unionByName(
        valid_df, allowMissingColumns=True
    )


_DECLARED_FIELDS = [
    (f"fields[{position}]", *entry)
    for position, entry in enumerate(SUBSCRIBER_COLUMNS.items(), start=1)
]
_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN {field} <> '' AND NOT {_is_castable_sql(field, data_type)} THEN '{name}'"
    for field, name, data_type in _DECLARED_FIELDS
    if data_type != "string"
)
_TYPED_VALUES = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(nullif({field}, '') AS {data_type}) END AS {name}"
    for field, name, data_type in _DECLARED_FIELDS
)

CSV_VALIDATED_LOAD_SQL = f"""
    WITH {_UPLOADS_CTES},
    judged AS (
        SELECT *, CASE {_FIRST_INVALID_COLUMN} END AS unfit,
               CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN line_text = header THEN 'header'
                    WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 15 THEN 'field_count'
                    WHEN unfit IS NOT NULL THEN 'bad_value' ELSE 'ok' END AS status
        FROM split WHERE line_no > 0)
    SELECT file_name, line_no, status, CASE WHEN status = 'bad_value' THEN unfit END AS bad_column, {_TYPED_VALUES}
    FROM judged
"""


def staged_preparation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a split model frame from the billing exports in persisted stages and return each dataset's row count.

    Given the ``work_dir`` of an interrupted run, the job resumes and skips completed stages.
    """
    work_dir = work_dir or new_work_folder(spark, "stages")
    datasets = prepare_in_stages(
        spark,
        lambda: csv_import(spark, data_dir),
        LINE_ID,
        CHURN,
        work_dir,
        classes=CHURN_CLASSES,
    )
    return union_all(
        df.agg(
            lit(position).alias("position"),
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
        )
        for position, (name, df) in enumerate(datasets.items(), start=1)
    )


STAGED_PREPARATION_SQL = f"""
    WITH {sql.EXTRACTED_CTE},
    cleaned AS (SELECT DISTINCT * EXCLUDE (file_name) FROM extracted WHERE {sql.any_present(SUBSCRIBER_COLUMNS)})
    SELECT 1 AS position, 'imported' AS dataset, count(*) AS n_rows FROM extracted
    UNION ALL SELECT 2, 'cleaned', count(*) FROM cleaned
    UNION ALL SELECT 3, 'numeric_profile', {len(sql.NUMERIC_COLUMNS)}
    UNION ALL SELECT 4, 'class_means_report', {len(sql.NUMERIC_COLUMNS)}
    UNION ALL SELECT 5, 'categorical_profile', count(*)
              FROM (SELECT DISTINCT * FROM {sql.unpivot_categorical("cleaned", sql.CATEGORICAL_COLUMNS)})
    UNION ALL SELECT 6, 'target_rate', count(DISTINCT [churn]) FROM cleaned
    UNION ALL SELECT 7, 'model_frame', count(*) FROM cleaned WHERE {sql.all_present(sql.REQUIRED_COLUMNS)}
"""
