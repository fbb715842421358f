"""Count rows by vertex id while shuffling only about one byte per row.

When a graph has many more vertices than a task has arcs, Spark's partial aggregation combines few
rows and shuffles nearly one row per arc. This module shuffles partial counts in packed batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.operators.packed_sums import HOME_PARTITION, VertexPartitioner, sum_by_id
from arcwise.operators.parcels import (
    BUFFER_BYTES,
    PACKED_BATCH_COL,
    buffer_batches,
    pack_batches,
    unpack_batches,
)
from arcwise.operators.sizing import (
    max_row_bytes,
    choose_partition_count,
    repeated_broadcast_budget,
)


def count_by_id(
    rows: DataFrame, id_col: str, name: str, vertex_count: int
) -> DataFrame:
    """Return each distinct non-null `id` in `id_col`, with its row count as `name`.

    `vertex_count` estimates the number of distinct ids. It affects the strategy, not the result.
    """
    spark = rows.sparkSession
    ids_df = rows.select(F.col(id_col).alias("id")).filter("id IS NOT NULL")
    is_low_cardinality = vertex_count * max_row_bytes(
        ids_df
    ) < repeated_broadcast_budget(spark)
    if is_low_cardinality or ids_df.dtypes != [("id", "bigint")]:
        return ids_df.groupBy("id").agg(F.count("*").alias(name))
    partitioner = VertexPartitioner.plan(
        spark, choose_partition_count(spark, vertex_count)
    )
    buffer_bytes = BUFFER_BYTES

    def compute_partial_counts(table: pa.Table) -> pa.Table:
        unique_ids, counts = np.unique(table["id"].to_numpy(), return_counts=True)
        return pa.table(
            {
                HOME_PARTITION: partitioner.of_ids(unique_ids),
                "id": unique_ids,
                name: counts,
            }
        )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = unpack_batches(
            packed_batch
            for batch in batches
            for packed_batch in batch[PACKED_BATCH_COL]
        )
        totals = pa.schema({"id": pa.int64(), name: pa.int64()}).empty_table()
        for buffered_counts in buffer_batches(
            (batch for table in partial_counts for batch in table.to_batches()),
            buffer_bytes,
        ):
            unique_ids, (counts,) = sum_by_id(
                pa.concat_tables([totals, buffered_counts])
            )
            totals = pa.table({"id": unique_ids, name: counts})
        yield from totals.to_batches()

    packed_df = pack_batches(
        ids_df, HOME_PARTITION, "id", compute_partial_counts
    ).repartition(len(partitioner.labels), HOME_PARTITION)
    return packed_df.mapInArrow(merge_partial_counts, f"id long, {name} long")
