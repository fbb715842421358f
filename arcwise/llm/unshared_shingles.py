"""Count the shingles that are unique to each document, one fragment at a time.

This is the only step of the Jaccard join that shuffles data for every shingle in the corpus, so it
minimises shuffle size: shingles are truncated to 32 bits and packed into one row per slice and
fragment. A shingle that repeats within a slice is emitted once, without its document ids, so even
the most frequent shingle cannot cause data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.llm.batches import (
    array_from_bytes,
    map_arrow_slices,
    lengths_to_offsets,
    texts_to_bytes,
)
from arcwise.llm.shingles import assign_fragments, shingle_sets
from arcwise.operators.joins import union_by_name

MIN_FRAGMENTS = 64
TEXT_BYTES_PER_FRAGMENT = 16 << 20
POSTINGS_SCHEMA = "fragment int, single binary, owners binary, repeated binary"


def count_unshared(docs: DataFrame, width: int) -> DataFrame:
    """Return `owner` and `unshared`, a lower bound on the number of shingles unique to its `text`.

    `docs` must have `text` and a non-null `owner`. Owners with a bound of 0 or with multiple rows
    are omitted. A 32-bit hash collision makes shingles look shared, which only lowers the bound.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(MIN_FRAGMENTS, math.ceil(total_bytes / TEXT_BYTES_PER_FRAGMENT))
    pack = partial(_pack_postings, width=width, fragments=fragments)
    partial_counts = (
        map_arrow_slices(docs.select("owner", "text"), pack, POSTINGS_SCHEMA)
        .groupBy("fragment")
        .applyInArrow(_count_in_fragment, "owner long, unshared long")
    )
    return (
        union_by_name([partial_counts, docs.select("owner", F.lit(1).alias("rows"))])
        .groupBy("owner")
        .agg(F.sum("unshared").alias("unshared"), F.sum("rows").alias("rows"))
        .filter("rows = 1 AND unshared > 0")
        .drop("rows")
    )


def _pack_postings(
    batch: pa.RecordBatch, width: int, fragments: int
) -> Iterator[pa.Table]:
    shingles, rows = shingle_sets(batch["text"], width)
    is_singleton = _occurs_once(shingles)
    repeated = np.unique(shingles[~is_singleton])
    # A stable sort keeps each document's postings contiguous, so the owner ids compress well.
    singletons = np.flatnonzero(is_singleton)
    singletons = singletons[
        np.argsort(assign_fragments(shingles[singletons], fragments), kind="stable")
    ]
    singletons, singleton_owners = (
        shingles[singletons],
        batch["owner"].to_numpy()[rows[singletons]],
    )
    fragment_ids = np.unique(assign_fragments(shingles, fragments))

    def pack_by_fragment(values: np.ndarray, keys: np.ndarray) -> pa.Array:
        sizes = np.bincount(
            np.searchsorted(fragment_ids, assign_fragments(keys, fragments)),
            minlength=len(fragment_ids),
        )
        offsets = lengths_to_offsets(sizes) * values.itemsize
        return array_from_bytes(values.view(np.uint8), offsets, pa.large_binary())

    yield pa.table(
        {
            "fragment": fragment_ids,
            "single": pack_by_fragment(singletons.astype(np.uint32), singletons),
            "owners": pack_by_fragment(singleton_owners, singletons),
            "repeated": pack_by_fragment(repeated.astype(np.uint32), repeated),
        }
    )


def _count_in_fragment(postings: pa.Table) -> pa.Table:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return texts_to_bytes(postings[name].combine_chunks())[0].view(dtype)

    singletons = unpack_column("single", np.uint32)
    is_unshared = _occurs_once(
        np.concatenate([singletons, unpack_column("repeated", np.uint32)])
    )
    unshared_owners = unpack_column("owners", np.int64)[is_unshared[: len(singletons)]]
    return pa.table(
        list(np.unique(unshared_owners, return_counts=True)), ["owner", "unshared"]
    )


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_singleton = np.ones(len(values), bool)
    is_singleton[order[duplicate_indices]] = is_singleton[
        order[duplicate_indices + 1]
    ] = False
    return is_singleton
