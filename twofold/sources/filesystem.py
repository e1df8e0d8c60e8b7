"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work on any storage that Spark can read.
Files are never overwritten, and the only deletion is :func:`temporary_folder` cleaning up on exit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from literal paths, escaping characters that Spark would treat as glob syntax."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, paths))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or ()
    )


def require_new_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast if the output directory is not empty."""
    if find(spark, folder, "*"):
        raise FileExistsError(
            f"{folder} is not empty, and results are never overwritten."
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Fails if the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists, and files are never overwritten.")
    temp_path = hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into memory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
