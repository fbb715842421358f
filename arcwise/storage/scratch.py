"""Intermediate data that survives executor loss.

All data is stored in the shared folder configured by `spark.checkpoint.dir`, and is retained
until it is released or the application exits.
"""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arcwise.session import is_local, session_settings
from arcwise.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a table is written, but by default Spark keeps them until
# the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[set[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_folder and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="arcwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new shared folder that is deleted on application exit."""
    return files.make_temporary_folder(spark, get_checkpoint_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table. Prefer this for large data that is rescanned."""
    folder = create_scratch_folder(df.sparkSession, "table")
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return _register(
            files.write_table(df, posixpath.join(folder, "rows.parquet")), folder
        )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, [F.count("*").alias("rows")]
    )
    return materialized_df, metrics["rows"]


def materialize_with_metrics(
    df: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the named aggregate `metrics` in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint. Faster than `materialize` inside a loop."""
    get_checkpoint_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    folder = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    files.remove_at_exit(df.sparkSession, folder)
    return _register(checkpointed_df, folder)


def counted_checkpoint(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, [F.count("*").alias("rows")])
    return checkpointed_df, metrics["rows"]


def checkpoint_with_metrics(
    df: DataFrame, metrics: Sequence[Column], columns: Sequence[Column] = ()
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df`, or only `columns`, and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, *metrics)
    return (
        checkpoint(observed_df.select(*columns) if columns else observed_df),
        observation.get,
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing scratch tables or checkpoints that will not be read again."""
    for df in dfs:
        files.remove(df.sparkSession, _folders.pop(df))
        (_scope.get() or set()).discard(df)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all scratch tables and checkpoints created in a `with` block when it exits.

    Yields a function that excludes a DataFrame, such as the block's result, from cleanup and
    returns it. Ownership of that DataFrame passes to the enclosing scope, if any.
    """
    parent_scope, tracked_dfs = _scope.get(), set()

    def keep(df: DataFrame) -> DataFrame:
        tracked_dfs.remove(df)
        if parent_scope is not None:
            parent_scope.add(df)
        return df

    token = _scope.set(tracked_dfs)
    try:
        yield keep
    finally:
        _scope.reset(token)
        release(*tracked_dfs)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to checkpoint its result and release its larger intermediate data."""

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope() as keep:
            return keep(checkpoint(job(*args, **kwargs)))

    return wrapper


def _register(df: DataFrame, folder: str) -> DataFrame:
    _folders[df] = folder
    if (tracked_dfs := _scope.get()) is not None:
        tracked_dfs.add(df)
    return df
