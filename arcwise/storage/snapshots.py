"""Versioned output folders whose contents are replaced atomically.

Each write goes to a new subfolder, and a small numbered commit file under `_commits` then marks
it as current. If a job fails midway, the previous output stays readable, and a rerun supersedes
that output without deleting anything under the output path.
"""

from __future__ import annotations

import json
import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from arcwise.storage import files
from arcwise.storage.scratch import create_scratch_folder

COMMITS_DIR = "_commits"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)-\d{8}T\d{6}-[0-9a-f]{8}")


@dataclass(frozen=True)
class Snapshot:
    """One version of an output folder: its tables, plus `details` metadata stored as JSON."""

    spark: SparkSession
    root: str
    version: int
    name: str
    details: dict[str, Any] = field(default_factory=dict)

    def path(self, file_name: str) -> str:
        """Return the path of a file or table in this snapshot."""
        return posixpath.join(self.root, self.name, file_name)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` to `<table>.parquet` in this snapshot and read it back."""
        return files.write_table(df, self.path(f"{table}.parquet"))

    def read(self, table: str) -> DataFrame:
        """Read `<table>.parquet` from this snapshot."""
        return self.spark.read.parquet(self.path(f"{table}.parquet"))


@contextmanager
def new_snapshot(spark: SparkSession, root: str | None) -> Iterator[Snapshot]:
    """Open a new snapshot of `root`, which is committed only if the block exits without error.

    Without a `root`, the snapshot is written to scratch space and deleted on application exit.
    If two jobs concurrently replace the same version, the second to commit fails.
    """
    root = root or create_scratch_folder(spark, "output")
    version = _current_version(spark, root) + 1
    started_at = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    snapshot = Snapshot(
        spark, root, version, f"v{version}-{started_at}-{uuid.uuid4().hex[:8]}"
    )
    yield snapshot
    commit_json = json.dumps({"name": snapshot.name, "details": snapshot.details})
    files.create_text(spark, _commit_path(root, version), commit_json)


def current_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """Return the latest committed snapshot of `root`, or None if there is none."""
    version = _current_version(spark, root)
    if not version:
        return None
    commit = json.loads(files.read_text(spark, _commit_path(root, version)))
    return Snapshot(spark, root, version, **commit)


def read_output(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table from the current snapshot of a job's output folder."""
    snapshot = current_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no job has completed an output in {root}")
    return snapshot.read(table)


def superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """List the version folders under `root` that the current snapshot no longer references.

    These are unreferenced older versions and orphaned output from jobs that failed before the
    current snapshot was written. Versions that may still be in progress are excluded. Nothing is
    deleted: remove the folders once no readers of older versions are running.
    """
    current = current_snapshot(spark, root)
    if current is None:
        return []
    metadata_json = json.dumps([current.name, current.details])
    matches = (
        VERSION_NAME_PATTERN.fullmatch(name) for name in files.names(spark, root, "v*")
    )
    candidates = (
        match[0] for match in matches if match and int(match[1]) <= current.version
    )
    return [
        posixpath.join(root, name) for name in candidates if name not in metadata_json
    ]


def discard(snapshot: Snapshot) -> None:
    """Delete a snapshot that this run wrote and has since superseded."""
    files.remove(snapshot.spark, _commit_path(snapshot.root, snapshot.version))
    files.remove(snapshot.spark, posixpath.join(snapshot.root, snapshot.name))


def _commit_path(root: str, version: int) -> str:
    return posixpath.join(root, COMMITS_DIR, f"{version:012d}.json")


def _current_version(spark: SparkSession, root: str) -> int:
    name = files.find_last_matching_name(
        spark, posixpath.join(root, COMMITS_DIR), "*.json"
    )
    return int(name.removesuffix(".json")) if name else 0
