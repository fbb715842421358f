"""SparkSession setup for the CLI, session utilities, and a helper for creating small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Shuffled vertex ids compress poorly, so compression only slows down caching the arcs.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Iterative jobs plan many similar queries, so cache generated code and keep plan output short.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library works with any other one too."""
    builder = SparkSession.builder.appName("arcwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def can_schedule_task(spark: SparkSession, timeout_seconds: float) -> bool:
    """Return whether a probe task finishes within the timeout. Spark alone would wait forever."""
    sc = spark.sparkContext
    job_tag = "arcwise-core-probe"

    def run_probe_task() -> None:
        sc.addJobTag(job_tag)
        spark.range(1, numPartitions=1).collect()

    with ThreadPoolExecutor(1) as pool:
        probe = pool.submit(run_probe_task)
        if wait([probe], timeout_seconds).done:
            probe.result()
            return True
        while not wait([probe], 0.1).done:
            sc.cancelJobsWithTag(job_tag)
        return False


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the plan, so no Python worker starts."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
