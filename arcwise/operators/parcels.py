"""Shuffle rows as sorted, compressed columnar batches.

A shuffled row of two ids takes about ten bytes. In a packed batch, a small Parquet file stored as
one binary value, it takes about three, and Spark processes one row instead of many thousands.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_BATCH_COL = "_parcel"
ROWS_PER_PARCEL = 1 << 17

# A task flushes its buffered rows into packed batches once they reach this size.
BUFFER_BYTES = 32 << 20

# The record limit already bounds fixed-width batches; this byte limit avoids measuring each row.
NUMERIC_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def shuffle_packed_batches(
    rows: DataFrame, partition_col: str, order: str, num_partitions: int
) -> DataFrame:
    """Pack numeric rows into batches and repartition them by `partition_col`, a small integer.

    The result has the columns `partition_col` and `PACKED_BATCH_COL`. Each batch is sorted by the
    integer column `order`. Neither `partition_col` nor `order` may contain nulls.
    """
    return pack_batches(rows, partition_col, order).repartition(
        num_partitions, partition_col
    )


def pack_batches(
    rows: DataFrame,
    partition_col: str,
    order: str,
    combine: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Pack rows into the batches used by `shuffle_packed_batches`, without shuffling them.

    `combine` is a map-side combiner applied to each buffered table before it is packed.
    """
    buffer_bytes = BUFFER_BYTES
    rows_per_batch = ROWS_PER_PARCEL

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(combine, buffer_batches(batches, buffer_bytes)):
            payload = table.drop_columns(partition_col).combine_chunks()
            sort_indices = np.argsort(payload[order].to_numpy(), kind="stable")
            partition_keys = table[partition_col].to_numpy()[sort_indices]
            for indices in group_indices_by_label(partition_keys, rows_per_batch):
                packed_batch = _serialize_batch(
                    payload.take(sort_indices[indices]), order
                )
                yield pa.record_batch(
                    [partition_keys[indices[:1]], [packed_batch]],
                    names=[partition_col, PACKED_BATCH_COL],
                )

    return rows.mapInArrow(
        pack_partition, f"{partition_col} int, {PACKED_BATCH_COL} binary"
    )


def buffer_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Buffer record batches into non-empty tables of about `limit` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_indices_by_label(labels: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    """Yield each label's indices in ascending order, in chunks of at most `rows`."""
    sort_indices = np.argsort(
        labels.astype(np.min_scalar_type(labels.max())), kind="stable"
    )
    for group in np.split(sort_indices, find_run_starts(labels[sort_indices])[1:]):
        for offset in range(0, len(group), rows):
            yield group[offset : offset + rows]


def unpack_batches(packed_batches: Iterable[pa.Scalar]) -> Iterator[pa.Table]:
    """Deserialize each packed batch into an Arrow table."""
    for packed_batch in packed_batches:
        yield pq.ParquetFile(pa.BufferReader(packed_batch.as_buffer())).read(
            use_threads=False
        )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def _serialize_batch(table: pa.Table, order: str) -> bytes:
    # Byte stream split suits ids, which share their high bytes. Floats are left as they are
    # because they compress only when a whole value repeats.
    integer_cols = (
        field.name for field in table.schema if pa.types.is_integer(field.type)
    )
    encodings = dict.fromkeys(integer_cols, "BYTE_STREAM_SPLIT")
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        column_encoding={**encodings, order: "DELTA_BINARY_PACKED"},
        compression="zstd",
        compression_level=3,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
