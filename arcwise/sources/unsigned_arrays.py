"""Ingest CSR arrays written as unsigned 64-bit integers, a type Spark does not support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators.csr import array_elements
from arcwise.operators.joins import union_by_name
from arcwise.sources.graph_files import CSR_TABLES
from arcwise.sources.tables import read_columns
from arcwise.storage.snapshots import new_snapshot

VALUE_COLUMNS = {"indptr": "ptr", "indices": "target"}


def ingest_arrays(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the signed or unsigned `csr_indptr` and `csr_indices` inputs as signed tables.

    Values of 2^63 or more are never wrapped or clamped: those rows go to the `quarantine` table,
    and the remaining rows keep their positions. Returns every stored element, with `array_name`,
    `pos` and either its `value` or its `rejected_value` as a decimal string.
    """
    source_dfs = {
        array: read_columns(spark, source_dir, CSR_TABLES[array], ["pos", column])
        for array, column in VALUE_COLUMNS.items()
    }
    valid_dfs = {}
    rejected_dfs = []
    pos = F.col("pos").cast("long")
    with new_snapshot(spark, output_dir) as snapshot:
        for array, column in VALUE_COLUMNS.items():
            signed_value = F.col(column).try_cast("long")
            is_overflow = F.isnotnull(column) & signed_value.isNull()
            valid_df = (
                source_dfs[array]
                .filter(~is_overflow)
                .select(pos, signed_value.alias(column))
            )
            valid_dfs[array] = snapshot.write(CSR_TABLES[array], valid_df)
            rejected_value = F.col(column).cast("string").alias("rejected_value")
            array_name = F.lit(array).alias("array_name")
            rejected_dfs.append(
                source_dfs[array]
                .filter(is_overflow)
                .select(array_name, pos, rejected_value)
            )
        quarantine_df = snapshot.write("quarantine", union_by_name(rejected_dfs))
    return union_by_name([array_elements(**valid_dfs), quarantine_df])
