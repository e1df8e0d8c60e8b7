"""Write-once stage checkpoints that let an interrupted job resume."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twofold.sources import filesystem

_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class StageCheckpointStore:
    """A directory of stage checkpoints in which only committed stages are visible.

    Each attempt writes to a new ``<stage>/attempt-...`` directory and commits by adding an empty
    marker file. Incomplete attempts are ignored and left in place, so stage output is never
    renamed or deleted and object stores are as safe as HDFS.
    """

    spark: SparkSession
    folder: str

    def claim(self, job_description: str) -> None:
        """Record or verify the job's fingerprint, so that a different job cannot reuse these checkpoints."""
        marker = f"_job-{hashlib.sha256(job_description.encode()).hexdigest()[:16]}"
        existing_markers = [
            path.rsplit("/", 1)[-1]
            for path in filesystem.find(self.spark, self.folder, "_job-*")
        ]
        if not existing_markers:
            filesystem.write_text(
                self.spark, f"{self.folder}/{marker}", job_description
            )
        elif existing_markers != [marker]:
            raise ValueError(
                f"{self.folder} holds the stages of a job with other settings."
            )

    def finished(self, pattern: str = "*") -> dict[str, str]:
        """Return the paths of committed stages matching a glob pattern, keyed by stage name."""
        paths: dict[str, str] = {}
        for marker in filesystem.find(
            self.spark, self.folder, f"{pattern}/attempt-*/{_FINISHED_MARKER}"
        ):
            attempt_path = marker.removesuffix(f"/{_FINISHED_MARKER}")
            paths.setdefault(attempt_path.split("/")[-2], attempt_path)
        return paths

    def numbered(self, prefix: str) -> dict[int, str]:
        """Return the paths of committed stages named ``<prefix>-<number>``, keyed by number."""
        return {
            int(name.removeprefix(f"{prefix}-")): path
            for name, path in self.finished(f"{prefix}-*").items()
        }

    def run_once(self, stage: str, write: Callable[[str], None]) -> str:
        """Return the stage's path, first calling ``write`` on a new attempt directory if it is not committed."""
        path = self.finished(stage).get(stage)
        if path is None:
            attempt_path = (
                f"{self.folder}/{stage}/attempt-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
            )
            write(attempt_path)
            filesystem.write_text(self.spark, f"{attempt_path}/{_FINISHED_MARKER}", "")
            path = self.finished(stage)[stage]
        return path

    def write_once(self, stage: str, compute: Callable[[], DataFrame]) -> str:
        """Compute a stage and write it as Parquet, unless it is already committed. Returns its path."""
        return self.run_once(stage, lambda path: compute().write.parquet(path))

    def ensure(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's output, computing it first if no earlier run committed it."""
        return filesystem.read_parquet(self.spark, [self.write_once(stage, compute)])
