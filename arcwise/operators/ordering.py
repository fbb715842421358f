"""Global ordering operations that avoid shuffling all rows into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcwise.operators.sizing import choose_partition_count
from arcwise.session import create_small_df
from arcwise.storage.scratch import materialize

BLOCK = "_block"
IS_PRIMARY_BLOCK = "_at_home"

# Spark allocates a sorter for each window partition of 4096+ rows, so keep blocks well below that.
BLOCK_BITS = 11

# Maximum number of rows that a single row is exploded into within a task.
FAN_OUT = 4096

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << ROW_INDEX_BITS) - 1)


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based global row number in ascending `order`.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of
    all preceding partitions. The input partition ID breaks ties, so that rows with a skewed sort
    key can span several partitions.
    """
    numbered_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), name: row_index_in_partition()})
        .drop("_origin")
    )
    with_offsets_df = _with_range_offsets(numbered_df, F.count("*"))
    return with_offsets_df.select(
        *df.columns, (F.col("_offset") + F.col(name)).alias(name)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[str], weight: str, name: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows. `order` must be a unique sort key."""
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_offset") + F.sum(weight).over(running_window) - F.col(weight)
    return _with_range_offsets(partitioned_df, F.sum(weight)).select(
        *df.columns, prefix_sum.alias(name)
    )


def _with_range_offsets(partitioned_df: DataFrame, size: Column) -> DataFrame:
    """Add the total `size` of preceding partitions as `_offset`. Collects one row per partition."""
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").agg(size).collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_small_df(
        partitioned_df.sparkSession, offsets, "_range int, _offset long"
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range")


def split_into_overlapping_blocks(
    df: DataFrame, number: str, *, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Split consecutively numbered rows into small overlapping blocks for a narrow window frame.

    Each `BLOCK` also includes copies of the preceding `behind` rows and following `ahead` rows.
    Partition the window by `BLOCK`, then filter on `IS_PRIMARY_BLOCK` to drop the copies.
    """
    row_number = F.col(number)
    first_block, last_block = (
        F.shiftright(bound, BLOCK_BITS)
        for bound in (row_number - ahead, row_number + behind)
    )
    replicated_df = df.withColumn(BLOCK, F.explode(F.sequence(first_block, last_block)))
    return replicated_df.withColumn(
        IS_PRIMARY_BLOCK, F.col(BLOCK) == F.shiftright(row_number, BLOCK_BITS)
    )


def explode_span(
    df: DataFrame, start: Column, end: Column, name: str, *, longest: int, rows: int
) -> DataFrame:
    """Explode each row into one row per integer in [`start`, `end`], or none if `start > end`.

    `longest` and `rows` are upper bounds on the span length and the output row count. Short spans
    are exploded without a shuffle. Long spans are repeatedly split into smaller chunks and
    repartitioned after each split, so that no single task has to explode an entire long span.
    """
    spans_df = df.withColumns({"_first": start, "_last": end}).filter("_first <= _last")
    if longest > FAN_OUT:
        is_long = F.col("_last") - F.col("_first") >= FAN_OUT
        chunks_df = spans_df.filter(is_long)
        num_partitions = choose_partition_count(df.sparkSession, rows)
        while longest > FAN_OUT:
            longest = max(math.ceil(longest / FAN_OUT), FAN_OUT)
            chunk_start = F.explode(F.sequence("_first", "_last", F.lit(longest)))
            chunk_end = F.least("_last", F.try_add("_first", F.lit(longest - 1)))
            chunks_df = chunks_df.withColumn("_first", chunk_start).withColumn(
                "_last", chunk_end
            )
            chunks_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
        spans_df = spans_df.filter(~is_long).unionByName(chunks_df)
    return spans_df.select(
        *df.columns, F.explode(F.sequence("_first", "_last")).alias(name)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return `keys` and the exact `median` of each group's non-null values.

    Spark's built-in `median` buffers an entire group in one task. This instead assigns global
    row numbers and selects the middle one or two rows of each group with a semi join.
    """
    values_df = df.select(*keys, value).filter(F.col(value).isNotNull())
    numbered_df = with_row_number(values_df, [*keys, value], "_number")
    bounds_sum = F.min("_number") + F.max("_number")
    median_indices = F.sequence(
        F.shiftright(bounds_sum, 1), F.shiftright(bounds_sum + 1, 1)
    )
    median_indices_df = numbered_df.groupBy(*keys).agg(median_indices.alias("_middle"))
    median_indices_df = median_indices_df.select(F.explode("_middle").alias("_number"))
    return (
        numbered_df.join(median_indices_df, "_number", "semi")
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
