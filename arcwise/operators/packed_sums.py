"""Sum by vertex id with low shuffle volume, producing results co-partitioned with the vertices.

A shuffled (id, value) row takes about twice the bytes of the value alone. Instead, each task
pre-aggregates by id and shuffles its partial sums as arrays, in a few rows (packets) per partition.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators.parcels import (
    NUMERIC_ARROW_BATCH_CONF,
    buffer_batches,
    group_indices_by_label,
    find_run_starts,
)
from arcwise.session import session_settings

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOME_PARTITION = "_home"

# Vertices with nearby ids are often connected, so runs of 2^8 consecutive ids share a partition.
RUN_BITS = 8

# Runs are hashed by multiplication modulo a prime, which SQL and NumPy compute identically.
PRIME = 2**31 - 1
MULTIPLIER = 1_327_217_885

# A task packs and flushes its buffer whenever it reaches this size.
BUFFER_BYTES = 192 << 20
IDS_PER_PACKET = 1 << 15

COPARTITION_CONF = {
    # Checkpointing an adaptive plan loses its partitioning and sort order metadata.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    **NUMERIC_ARROW_BATCH_CONF,
}


@dataclass(frozen=True)
class VertexPartitioner:
    """Partitions vertices by `HOME_PARTITION`, whose `labels` each hash to a distinct partition."""

    labels: tuple[int, ...]

    @classmethod
    def plan(cls, spark: SparkSession, num_partitions: int) -> VertexPartitioner:
        """Build a partitioner by finding a label that hashes to each partition."""
        candidates_df = spark.range(0, 64 * num_partitions, 1, 1).selectExpr(
            "int(id) AS label"
        )
        min_labels_df = candidates_df.groupBy(
            F.pmod(F.hash("label"), F.lit(num_partitions))
        ).min("label")
        return cls(tuple(label for _, label in sorted(min_labels_df.collect())))

    def of(self, id_col: str, salt_col: str | None = None) -> Column:
        """Return the partition label for `id_col`, offsetting the partition by any `salt_col`."""
        run_hash = (
            f"pmod(shiftright({id_col}, {RUN_BITS}), {PRIME}L) * {MULTIPLIER} % {PRIME}"
        )
        return self.numbered(
            f"shiftright({run_hash} * {len(self.labels)}, 31) + {salt_col or 0}"
        )

    def of_ids(self, ids: np.ndarray) -> np.ndarray:
        """Compute the same partition labels as `of` in NumPy, for use within a task."""
        run_hashes = (ids >> RUN_BITS) % PRIME * MULTIPLIER % PRIME
        return np.array(self.labels, np.int32)[run_hashes * len(self.labels) >> 31]

    def numbered(self, number: str) -> Column:
        """Return the label indexed by the SQL expression `number`, modulo the partition count."""
        labels_sql = ", ".join(map(str, self.labels))
        # A non-nullable partition column avoids a null filter on it in every join.
        return F.expr(
            f"coalesce(array({labels_sql})[int(pmod({number}, {len(self.labels)}))], 0)"
        )

    def move(self, rows: DataFrame, partition_label: Column) -> DataFrame:
        """Set `HOME_PARTITION` to `partition_label` and repartition by it."""
        return rows.withColumn(HOME_PARTITION, partition_label).repartition(
            len(self.labels), HOME_PARTITION
        )


def vertex_key(vertices: DataFrame) -> list[str]:
    """Return the join and grouping key for vertices: `id`, plus `HOME_PARTITION` if present."""
    return [HOME_PARTITION, "id"] if HOME_PARTITION in vertices.columns else ["id"]


def preserve_partitioning(vertices: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which joins and checkpoints keep any partitioning by `HOME_PARTITION`."""
    return session_settings(
        vertices.sparkSession,
        COPARTITION_CONF if HOME_PARTITION in vertices.columns else {},
    )


def sum_at_home(rows: DataFrame, partitioner: VertexPartitioner) -> DataFrame:
    """Sum all double columns by `id` with SQL semantics, partitioned by `HOME_PARTITION`."""
    names = [name for name in rows.columns if name != "id"]
    packets_df = rows.select("id", *names).mapInArrow(
        make_partial_sum_packer(partitioner, names), packet_schema(names)
    )
    return shuffle_and_sum_packets(packets_df, partitioner, names)


def packet_schema(names: Sequence[str]) -> str:
    """Return the DDL schema for packets holding the partial sums of `names`."""
    array_fields = (
        f"{name} array<{dtype}>" for name, dtype in _packet_array_types(names).items()
    )
    return ", ".join([f"{HOME_PARTITION} int", *array_fields])


def shuffle_and_sum_packets(
    packets_df: DataFrame, partitioner: VertexPartitioner, names: Sequence[str]
) -> DataFrame:
    """Shuffle and sum `make_partial_sum_packer` packets into `id`, `HOME_PARTITION` and `names`."""
    _, _, *sum_cols = array_types = _packet_array_types(names)
    # Unpack in SQL, because a Python UDF would discard the plan's output partitioning.
    return (
        packets_df.repartition(len(partitioner.labels), HOME_PARTITION)
        .selectExpr(HOME_PARTITION, f"inline(arrays_zip({', '.join(array_types)}))")
        .groupBy(F.expr("shiftleft(high, 8) | (low & 255) AS id"), HOME_PARTITION)
        .agg(
            *(
                F.expr(f"sum({sum_col})").alias(name)
                for sum_col, name in zip(sum_cols, names)
            )
        )
    )


def make_partial_sum_packer(
    partitioner: VertexPartitioner, names: Sequence[str]
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that aggregates batches of an id and `names` into packets of partial sums.

    A packet stores the low byte of its sorted ids separately from the seven high bytes. The high
    bytes repeat, so they compress well in the shuffle.
    """
    field_names = [HOME_PARTITION, *_packet_array_types(names)]
    buffer_bytes = BUFFER_BYTES
    ids_per_packet = IDS_PER_PACKET

    def pack_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sums in map(sum_by_id, buffer_batches(batches, buffer_bytes)):
            labels = partitioner.of_ids(ids)
            for indices in group_indices_by_label(labels, ids_per_packet):
                vertex_ids = ids[indices]
                arrays = [
                    vertex_ids >> 8,
                    vertex_ids.astype(np.int8),
                    *(column.take(indices) for column in sums),
                ]
                list_arrays = (
                    pa.ListArray.from_arrays([0, len(vertex_ids)], array)
                    for array in arrays
                )
                yield pa.record_batch(
                    [labels[indices[:1]], *list_arrays], names=field_names
                )

    return pack_partial_sums


def _packet_array_types(names: Sequence[str]) -> dict[str, str]:
    return {
        "high": "long",
        "low": "byte",
        **{f"sum_{i}": "double" for i in range(len(names))},
    }


def sum_by_id(table: pa.Table) -> tuple[np.ndarray, list[pa.Array]]:
    """Within a task, return the first column's distinct ids and the other columns' sums by id."""
    ids = table.column(0).to_numpy()
    sort_indices = np.argsort(ids)
    ids = ids[sort_indices]
    run_starts = find_run_starts(ids)

    def sum_column(values: pa.ChunkedArray) -> pa.Array:
        sums = np.add.reduceat(values.fill_null(0).to_numpy()[sort_indices], run_starts)
        if not values.null_count:
            return pa.array(sums)
        all_null = np.logical_and.reduceat(
            values.is_null().to_numpy()[sort_indices], run_starts
        )
        return pa.array(sums, mask=all_null)

    return ids[run_starts], [sum_column(column) for column in table.columns[1:]]
