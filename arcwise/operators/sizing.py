"""Size-based heuristics for broadcasts, join strategies and partition counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from arcwise.session import is_local

BROADCAST_SETTING = "spark.arcwise.broadcastBytes"
MAX_BROADCAST_BYTES = 256 << 20
MAX_REPEATED_BROADCAST_BYTES = 4 << 20
HEAP_SHARE_FOR_BROADCAST = 1 / 64
HEAP_SHARE_FOR_HASH_JOIN = 1 / 256
HEAP_SHARE_FOR_SORT = 1 / 24

MIN_ROWS_PER_TASK = 32_000
ROWS_PER_TASK = 2_000_000

FIELD_BYTES = 8
FIXED_WIDTH_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnStats:
    """The count, minimum and maximum of a column of distinct integers."""

    count: int
    low: int
    high: int

    @property
    def gap_free(self) -> bool:
        """Whether the column contains every integer from `low` to `high`."""
        return self.high - self.low + 1 == self.count


def compute_column_stats(df: DataFrame, column: str) -> ColumnStats:
    """Compute a column's count, minimum and maximum. Empty input gives the empty range [0, -1]."""
    return compute_column_stats_per_frame([df], column)[0]


def compute_column_stats_per_frame(
    dfs: Sequence[DataFrame], column: str
) -> list[ColumnStats]:
    """Compute the count, minimum and maximum of `column` for each DataFrame in a single query."""
    agg_exprs = F.count(column), F.min(column), F.max(column)
    stats_dfs = (df.agg(F.lit(index), *agg_exprs) for index, df in enumerate(dfs))
    rows = sorted(reduce(lambda acc, df: acc.union(df), stats_dfs).collect())
    return [
        ColumnStats(count, low, high) if count else ColumnStats(0, 0, -1)
        for _, count, low, high in rows
    ]


def broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast in bytes.

    Uses `spark.arcwise.broadcastBytes` if set. Otherwise defaults to a small fraction of the
    smallest heap, or 0 if automatic broadcast joins are disabled.
    """
    configured = spark.conf.get(BROADCAST_SETTING, None)
    if configured is not None:
        return int(configured)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return min(
        int(smallest_heap(spark) * HEAP_SHARE_FOR_BROADCAST), MAX_BROADCAST_BYTES
    )


def repeated_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum bytes to broadcast per iteration, all of which pass through the driver."""
    return min(broadcast_budget(spark), MAX_REPEATED_BROADCAST_BYTES)


@lru_cache(maxsize=4)
def smallest_heap(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes in bytes."""
    return min(spark._jvm.Runtime.getRuntime().maxMemory(), executor_heap(spark))


def executor_heap(spark: SparkSession) -> int:
    """Return the executor heap size in bytes, or the driver's in local mode."""
    if is_local(spark):
        return spark._jvm.Runtime.getRuntime().maxMemory()
    return spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20


def max_row_bytes(df: DataFrame, max_value_bytes: int | None = None) -> float:
    """Return an upper bound on the row size in bytes.

    String, binary and nested columns are variable-width, so the bound is infinite unless the
    caller guarantees that no such value exceeds `max_value_bytes`.
    """
    fields = df.schema.fields
    variable_width_count = sum(
        not isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in fields
    )
    if variable_width_count and max_value_bytes is None:
        return math.inf
    return FIELD_BYTES * (len(fields) + 1) + variable_width_count * (
        max_value_bytes or 0
    )


def fits_broadcast(
    df: DataFrame, rows: int, max_value_bytes: int | None = None
) -> bool:
    """Return whether `rows` rows of `df` are guaranteed to fit the broadcast budget."""
    return rows * max_row_bytes(df, max_value_bytes) < broadcast_budget(df.sparkSession)


def shuffled_join_strategy(
    spark: SparkSession, total_bytes: float, num_partitions: int
) -> str:
    """Return the join hint for a table distributed evenly across `num_partitions` partitions.

    A shuffle hash join is faster but cannot spill, so it is chosen only if each partition is known
    to be small relative to the heap. Otherwise falls back to a sort-merge join.
    """
    fits_in_memory = (
        total_bytes / num_partitions < smallest_heap(spark) * HEAP_SHARE_FOR_HASH_JOIN
    )
    return "shuffle_hash" if fits_in_memory else "merge"


def scan_fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` for its row count and longest string to check that it fits the broadcast budget."""
    fields = df.schema.fields
    if not all(
        isinstance(field.dataType, (*FIXED_WIDTH_TYPES, StringType)) for field in fields
    ):
        return False
    string_cols = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    rows, *max_lengths = df.agg(
        F.count("*"), *(F.max(F.octet_length(c)) for c in string_cols)
    ).first()
    return fits_broadcast(df, rows, max(filter(None, max_lengths), default=0))


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if `df`, known to have at most `rows` rows, fits the budget."""
    return F.broadcast(df) if fits_broadcast(df, rows) else df


def choose_partition_count(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Choose a partition count where AQE cannot, such as for cached or exploded rows."""
    cores = spark.sparkContext.defaultParallelism
    if rows < cores * MIN_ROWS_PER_TASK:
        return max(1, math.ceil(rows / MIN_ROWS_PER_TASK))
    return cores * math.ceil(rows / (cores * rows_per_task))


def max_rows_per_task(spark: SparkSession, row_bytes: float) -> int:
    """Return the per-task row limit for sorting rows of at most `row_bytes` bytes in memory."""
    if math.isinf(row_bytes):
        return ROWS_PER_TASK
    return min(
        ROWS_PER_TASK, math.ceil(smallest_heap(spark) * HEAP_SHARE_FOR_SORT / row_bytes)
    )
