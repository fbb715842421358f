"""Shingle (word n-gram) sets as sorted 64-bit hashes, range-partitioned into fragments."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession

from arcwise.llm.batches import (
    to_list_array,
    make_arrow_udf,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from arcwise.llm.words import split_into_chunks

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their row indices, sorted by row and hash.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `width` words yields a single shingle of all its words; a text with no words yields none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    rows = lengths_to_parent_indices(counts)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    starts += rows * width

    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = (hashes + padded[starts + i]) * MULTIPLIER
        hashes ^= hashes >> 32
    shingles = hashes.view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[is_first], rows[is_first]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chunks, offsets = split_into_chunks(texts)
    chunks = chunks.dictionary_encode()
    words = pc.ascii_lower(pc.ascii_trim_whitespace(chunks.dictionary)).cast(
        pa.large_binary()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)
    )
    codes = chunks.indices.to_numpy()
    is_word = (pc.binary_length(words).to_numpy() > 0)[codes]
    return hashes[codes[is_word]], lengths_to_offsets(is_word)[offsets]


def assign_fragments(shingles: np.ndarray, fragments: int) -> np.ndarray:
    """Split the hash space into `fragments` equal ranges and return each shingle's range index."""
    return (((shingles >> 32) + 2**31) * fragments) >> 32


def shingle_segments(
    spark: SparkSession, text: Column | str, width: int, fragments: int
) -> Column:
    """Return a text's shingle set as an array with one sorted segment per fragment."""
    build_segments = partial(_build_segments, width=width, fragments=fragments)
    return make_arrow_udf(spark, build_segments, "array<array<long>>")(text)


def _build_segments(texts: pa.Array, width: int, fragments: int) -> pa.ListArray:
    shingles, rows = shingle_sets(texts, width)
    segment_ids = rows * fragments + assign_fragments(shingles, fragments)
    sizes = np.bincount(segment_ids, minlength=len(texts) * fragments)
    return to_list_array(
        to_list_array(shingles, lengths_to_offsets(sizes)),
        np.arange(len(texts) + 1) * fragments,
    )
