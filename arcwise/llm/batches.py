"""Apply Python functions to Arrow batches of text in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

MAX_SLICE_BYTES = 4 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


class _PickleByValue:
    """Serializes a broadcast value with its code, which plain pickle stores only by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def make_arrow_udf(
    spark: SparkSession, func: ArrayFunction, return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF from a function that maps an Arrow array to another of the same length.

    `func` is broadcast with the model it is bound to, so each Python worker loads it once and
    reuses its cache across tasks. The caller is responsible for limiting the model's size.
    """
    broadcast_func = spark.sparkContext.broadcast(_PickleByValue(func))
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                yield broadcast_func.value(batch_slice).cast(arrow_type)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, spark_type)


def map_arrow_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[pa.Table]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow slice of `df` and return the yielded tables as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                for table in func(batch_slice):
                    yield from table.select(arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def split_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve a batch until each slice is a single row or fits in `MAX_SLICE_BYTES`."""
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        yield from split_batch(batch[: len(batch) // 2])
        yield from split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """View `data`, delimited by `offsets`, as a large string or large binary array."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by `group_offsets`."""
    return to_list_array(lists.flatten(), list_offsets(lists)[group_offsets])


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Return the index of each value in `known`, or -1 if it is not found."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()
