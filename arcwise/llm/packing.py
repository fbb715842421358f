"""Pack tokenized documents into training sequences without unnecessary splitting.

Only documents longer than a sequence are split (Ding et al., Fewer Truncations Improve Language
Modeling, 2024). A packing plan is built from the histogram of piece lengths, and each piece is
assigned a slot by its rank among pieces of the same length. The result is equivalent to packing
the whole corpus at once, regardless of partitioning.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.llm.batches import (
    ArrayFunction,
    make_arrow_udf,
    array_from_bytes,
    list_offsets,
)
from arcwise.llm.columns import ROW, unpack_row_with_fields, pack_row
from arcwise.llm.packing_plan import plan_packing
from arcwise.operators.ordering import with_row_number
from arcwise.session import create_small_df
from arcwise.storage.scratch import materialize

ID_BYTES = 4
SLOTS_SCHEMA = (
    "length long, first long, stop long, first_bin long, per_bin long, offset long"
)


def tokenize_into_pieces(
    docs: DataFrame, encode: ArrayFunction, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of up to `capacity` tokens.

    `encode` is the encode method of a `WordTokenizer` or `ByteBpe`. Returns `doc_id`, `piece`
    (zero-based), `start`, `length` and `ids` (little-endian unsigned 32-bit integers). A null or
    empty text produces one piece containing only `end_id`. Every row produces its own pieces, even
    if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    tokenize_udf = make_arrow_udf(
        docs.sparkSession, partial(_encode_with_end_id, encode, end_id), "binary"
    )
    piece_bytes = capacity * ID_BYTES
    last_piece = F.floor((F.length("ids") - 1) / piece_bytes).cast("int")
    pieces = (
        docs.select("doc_id", tokenize_udf("text").alias("ids"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .withColumn(
            "ids", F.substring("ids", F.col("piece") * piece_bytes + 1, piece_bytes)
        )
    )
    start = (F.col("piece").cast("long") * capacity).alias("start")
    length = (F.length("ids") / ID_BYTES).cast("long").alias("length")
    return pieces.select("doc_id", "piece", start, length, "ids")


def _encode_with_end_id(
    encode: ArrayFunction, end_id: int, texts: pa.Array
) -> pa.Array:
    token_ids = encode(texts)
    offsets = list_offsets(token_ids)
    terminated_ids = np.insert(
        token_ids.flatten().to_numpy().astype("<u4"), offsets[1:], end_id
    )
    offsets = (offsets + np.arange(len(offsets))) * ID_BYTES
    return array_from_bytes(terminated_ids.view(np.uint8), offsets, pa.large_binary())


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are
    preserved unless they share an output column's name. Sequences are numbered from 0 and filled
    contiguously from offset 0. Pieces of equal length are assigned in order of `doc_id` (nulls
    first) and `piece`, and duplicate rows each get their own slot. Empty input returns no rows.
    """
    keyed_pieces = materialize(
        pieces.select(pack_row(), F.monotonically_increasing_id().alias("key"))
    )
    sort_columns = ["length", "doc_id", "piece"]
    piece_lengths = keyed_pieces.select(
        *(f"{ROW}.{name}" for name in sort_columns), "key"
    )
    histogram = dict(piece_lengths.groupBy("length").count().take(capacity + 1))

    slots, first_slot = [], 0
    for length, first_bin, num_bins, per_bin, offset in sorted(
        plan_packing(histogram, capacity)
    ):
        slots.append(
            (
                length,
                first_slot,
                first_slot + num_bins * per_bin,
                first_bin,
                per_bin,
                offset,
            )
        )
        first_slot += num_bins * per_bin
    assignments = (
        with_row_number(piece_lengths, [*sort_columns, "key"], "number")
        .join(
            F.broadcast(create_small_df(pieces.sparkSession, slots, SLOTS_SCHEMA)),
            "length",
        )
        .filter("first <= number AND number < stop")
        .selectExpr(
            "key",
            "first_bin + (number - first) DIV per_bin AS sequence_id",
            "offset + (number - first) % per_bin * length AS offset",
        )
    )
    return unpack_row_with_fields(
        keyed_pieces.join(assignments, "key"), F.struct("sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns `sequence_id`, `ids`, and the ordered `doc_ids` and `lengths` of the pieces, which a
    trainer uses to build attention masks. The piece count is bounded by the sequence capacity.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
