"""Streaming file sources and record deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from twofold.functions.columns import all_missing, columns
from twofold.sources import filesystem
from twofold.sources.csv_lines import source_file_name

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

# Number of salt buckets for the duplicates of one record. It is fixed once a job has a checkpoint.
DEDUP_SALT_BUCKETS_KEY = "twofold.stream.copySalts"
DEFAULT_DEDUP_SALT_BUCKETS = 1024


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory."""
    schema = schema or spark.read.parquet(path).schema
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{filesystem.escape_glob(file_name)}}}"
    return (
        spark.readStream.schema(schema)
        .options(**_with_batch_limit(options))
        .parquet(path)
    )


def read_csv_stream(
    spark: SparkSession, input_dir: str, schema: StructType, **options: object
) -> DataFrame:
    """Stream the non-empty rows of the CSV files in a directory, adding a ``file_name`` column."""
    df = (
        spark.readStream.schema(schema)
        .options(header=True, **_with_batch_limit(options))
        .csv(input_dir)
    )
    is_empty = all_missing(df, schema.names)
    return df.select(
        source_file_name().alias("file_name"), *columns(schema.names)
    ).filter(~is_empty)


def deduplicate_records(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, however late the duplicates arrive. Only ids are kept as state.

    Streaming deduplication shuffles all rows with the same id to one task. To avoid skew from hot
    keys, a first pass salts rows by input partition and keeps one row per id and salt. This doubles
    the state size; for streams known to have no hot keys, disable it by setting
    ``twofold.stream.copySalts`` to 1.
    """
    n_salts = int(
        stream.sparkSession.conf.get(
            DEDUP_SALT_BUCKETS_KEY, str(DEFAULT_DEDUP_SALT_BUCKETS)
        )
    )
    if n_salts > 1:
        salted_df = stream.withColumn("_salt", spark_partition_id() % n_salts)
        stream = salted_df.dropDuplicates([id_column, "_salt"]).drop("_salt")
    return stream.dropDuplicates([id_column])


def _with_batch_limit(options: dict) -> dict:
    if any(
        name.lower() in ("maxfilespertrigger", "maxbytespertrigger") for name in options
    ):
        return options
    return {"maxBytesPerTrigger": MAX_BATCH_BYTES, **options}
