"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from twofold.operators.ordering import latest_per_key
from twofold.runtime import create_small_df
from twofold.sources import filesystem

_VERSION = "_version"


class Part(NamedTuple):
    """A Parquet directory under the table root, with at most one row per key."""

    name: str
    n_bytes: int


class KeyedTable:
    """A table with one row per key. Upserts write only the incoming rows, which are merged on read.

    For each key, the row with the greatest ``newest_by`` values is kept, with ties going to the
    latest upsert. Without ``newest_by``, keys must be unique within each upsert. Without ``keys``,
    the table is append-only.

    Each upsert commits a numbered marker file listing the table's parts, and small parts are
    compacted as they accumulate. The cost of an upsert therefore does not grow with the number of
    upserts, and a retention policy may expire parts not listed in the latest marker. Instances are
    thread-safe, but only one application may write to a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        parts_per_merge: int = 16,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType([*schema.fields, StructField(_VERSION, LongType())])
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._parts_per_merge = parts_per_merge
        self._n_markers = 0
        self._lock = threading.RLock()

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df`` and commit it as ``version``, which defaults to the next version.

        Returns False without writing if the table is already at that version.
        """
        with self._lock:
            current_version, parts = self._state()
            version = current_version + 1 if version is None else version
            if version == current_version:
                return False
            if version < current_version:
                raise ValueError(
                    f"Version {version} comes too late: the table is at {current_version}."
                )

            if self._newest_by:
                df = latest_per_key(df, self._keys, self._newest_by)
            parts.append(
                self._write(df.withColumn(_VERSION, lit(version).cast("bigint")))
            )
            if parts_to_compact := select_parts_to_compact(
                parts, self._parts_per_merge
            ):
                parts[-len(parts_to_compact) :] = [
                    self._write(self._merged(parts_to_compact))
                ]
            marker = json.dumps({"version": version, "parts": parts})
            filesystem.write_text(
                self._spark, self._marker(self._n_markers + 1), marker
            )
            return True

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._merged(self._state()[1]).drop(_VERSION)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_small_df(self._spark, [], self._schema)
        df = filesystem.read_parquet(
            self._spark, [f"{self._folder}/{part.name}" for part in parts], self._schema
        )
        if len(parts) == 1 or not self._keys:
            return df
        return latest_per_key(df, self._keys, [*self._newest_by, _VERSION])

    def _write(self, df: DataFrame) -> Part:
        name = f"parts/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{name}")
        return Part(
            name, filesystem.size_in_bytes(self._spark, f"{self._folder}/{name}")
        )

    def _marker(self, number: int) -> str:
        return f"{self._folder}/markers/{number}.json"

    def _state(self) -> tuple[int, list[Part]]:
        """Return the latest marker's version and parts, using exponential search to avoid a directory listing."""
        with self._lock:
            step = 1
            while step:
                if filesystem.is_file(
                    self._spark, self._marker(self._n_markers + step)
                ):
                    self._n_markers, step = self._n_markers + step, 2 * step
                else:
                    step //= 2
            if not self._n_markers:
                return -1, []
            marker = json.loads(
                filesystem.read_text(self._spark, self._marker(self._n_markers))
            )
        return marker["version"], [Part(*part) for part in marker["parts"]]


def select_parts_to_compact(parts: Sequence[Part], min_parts: int) -> Sequence[Part]:
    """Return the trailing parts to compact, or an empty tuple if fewer than ``min_parts`` qualify.

    Selection starts at the first part that is no larger than all later parts combined. Each earlier
    part is larger than its successors combined, so few remain. A part is only merged with at least
    its own size in data, so each row is rewritten a logarithmic number of times.
    """
    for index, part in enumerate(parts):
        if part.n_bytes <= sum(later_part.n_bytes for later_part in parts[index + 1 :]):
            return parts[index:] if len(parts) - index >= min_parts else ()
    return ()
