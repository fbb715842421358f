"""Skew-resistant joins for data where one key, such as a hub vertex, has a large share of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from arcwise.operators.sizing import (
    ROWS_PER_TASK,
    fits_broadcast,
    scan_fits_broadcast,
    choose_partition_count,
)
from arcwise.session import create_small_df
from arcwise.storage.scratch import materialize_with_metrics

SALT = "_salt"
SLICES = "_slices"
SAMPLE_FRACTION = 0.002
MIN_SAMPLED_ROWS = 20
SLICES_PER_PARTITION = 8
USUAL_HOT_KEYS = 256
TILE_ROWS = 1024


@dataclass(frozen=True)
class SaltingPlan:
    """A plan for partitioning a table evenly by `keys`, salting any hot keys.

    `hot` lists the keys too large for one partition and the number of salt buckets for each, or
    is None if there are none. It cannot have more rows than there are partitions, so it is
    broadcast. `rows` is the table's estimated row count.
    """

    keys: list[str]
    partitions: int
    hot: DataFrame | None
    rows: int

    @property
    def columns(self) -> list[str]:
        """The columns to partition and join on, after `split` or `replicate`."""
        return self.keys if self.hot is None else [*self.keys, SALT]

    def split(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets.

        The salt depends on a row's values and its input partition, never on row order. This
        spreads duplicate rows too, and keeps the salt deterministic across task retries.
        """
        if self.hot is None:
            return rows
        hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.col(SLICES))
        return self._with_slices(rows).select(*rows.columns, salt.alias(SALT))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row to all of its salt buckets."""
        if self.hot is None:
            return table
        salts = F.explode(F.sequence(F.lit(0), F.col(SLICES) - 1))
        return self._with_slices(table).select(*table.columns, salts.alias(SALT))

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Add each row's salt bucket count. Null keys match too, since outer joins shuffle them."""
        hot_key_cols = [f"_hot_{key}" for key in self.keys]
        join_condition = [
            F.col(key).eqNullSafe(F.col(hot_col))
            for key, hot_col in zip(self.keys, hot_key_cols)
        ]
        joined_df = df.join(
            F.broadcast(self.hot.toDF(*hot_key_cols, SLICES)), join_condition, "left"
        )
        return joined_df.drop(*hot_key_cols).fillna({SLICES: 1})


def plan_salting(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> SaltingPlan:
    """Estimate the row count and hot keys of `df`. Sampling affects partitioning, not results."""
    spark = df.sparkSession
    sample_df = df.select(F.struct(*keys).alias("key")).sample(
        fraction=SAMPLE_FRACTION, seed=0
    )
    sorted_counts_df = sample_df.rollup("key").count().orderBy(F.desc("count"))
    key_counts = dict(sorted_counts_df.take(USUAL_HOT_KEYS + 1))
    sample_size = key_counts.pop(None, 0)
    estimated_rows = int(sample_size / SAMPLE_FRACTION)
    num_partitions = choose_partition_count(spark, estimated_rows, rows_per_task)
    skew_threshold = max(sample_size / num_partitions, MIN_SAMPLED_ROWS)
    if len(key_counts) == USUAL_HOT_KEYS and min(key_counts.values()) > skew_threshold:
        key_counts = dict(sorted_counts_df.dropna(subset="key").take(num_partitions))
    hot_keys = [
        (*key, math.ceil(SLICES_PER_PARTITION * count / skew_threshold))
        for key, count in key_counts.items()
        if count > skew_threshold
    ]
    if not hot_keys:
        return SaltingPlan(list(keys), num_partitions, None, estimated_rows)
    schema = StructType(
        [*(df.schema[key] for key in keys), StructField(SLICES, IntegerType())]
    )
    return SaltingPlan(
        list(keys),
        num_partitions,
        create_small_df(spark, hot_keys, schema),
        estimated_rows,
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key, as an inner, left, semi or anti join.

    The table is broadcast if it fits. Its size is measured unless `table_rows` gives an upper
    bound. If it does not fit, both sides are shuffled, with the hot keys of `rows` salted.
    `keys_from` is an optional, cheaper DataFrame to sample for those keys.
    """
    can_broadcast = (
        scan_fits_broadcast(table)
        if table_rows is None
        else fits_broadcast(table, table_rows)
    )
    if can_broadcast:
        return rows.join(F.broadcast(table), list(keys), how)
    salting = plan_salting(rows if keys_from is None else keys_from, keys)
    return (
        salting.split(rows)
        .join(salting.replicate(table), salting.columns, how)
        .drop(SALT)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a skew-resistant many-to-many join.

    On each side, a key's rows are split into blocks of about `tile_rows`. Every pair of blocks
    (a tile) gets its own join key, so no single task produces all the matches for a hot key.
    """
    sides = {"_left": left, "_right": right}
    tagged_dfs = (df.select(*keys, F.lit(1).alias(side)) for side, df in sides.items())
    # Keep block counts fractional so that many small tiles share a task.
    block_counts = ((F.count(side) / tile_rows).alias(side) for side in sides)
    blocks_df = (
        union_by_name(list(tagged_dfs))
        .groupBy(*keys)
        .agg(*block_counts)
        .filter("_left > 0 AND _right > 0")
    )
    blocks_df, metrics = materialize_with_metrics(
        blocks_df,
        [F.count("*").alias("keys"), F.max(F.expr("_left * _right")).alias("tiles")],
    )
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, math.ceil(metrics["tiles"] or 0))

    def partition_by_tile(side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64(*sides[side].columns), F.ceil(side))
        return (
            lookup_join(sides[side], blocks_df, keys, table_rows=metrics["keys"])
            .withColumn(side, block_id)
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.ceil(other_side) - 1))
            )
            .repartition(num_partitions, *keys, *sides)
        )

    joined_df = partition_by_tile("_left", "_right").join(
        partition_by_tile("_right", "_left"), [*keys, *sides]
    )
    return joined_df.drop(*sides)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    union_df = union_by_name(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
