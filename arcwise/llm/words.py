"""Split batches of texts on whitespace so that expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arcwise.llm.batches import (
    ArrayFunction,
    to_list_array,
    array_from_bytes,
    concat_lists,
    list_offsets,
    lookup_indices,
    texts_to_bytes,
)

CACHE_BYTES = 32 << 20


def at_white_space(data: np.ndarray) -> np.ndarray:
    """Return a Boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_into_chunks(
    texts: pa.Array, split_before: Callable[[np.ndarray], np.ndarray] = at_white_space
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte flagged by `split_before`, without copying or dropping bytes.

    A text's last byte is never split off, so the predicate can safely look ahead one byte. Returns
    a flat array of all chunks and the offsets that delimit each text's chunks.
    """
    data, offsets = texts_to_bytes(texts)
    is_boundary = np.append(split_before(data), False)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_bytes(data, boundaries, pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkCache:
    """A size-bounded cache of a function's result per chunk, backed by two Arrow arrays.

    When the cache is full, the newer half is evicted, since frequent words tend to appear first.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = CACHE_BYTES):
        self._chunks = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)
        self._max_bytes = max_bytes

    def map(self, compute: ArrayFunction, chunks: pa.Array) -> pa.Array:
        """Return `compute(chunks)`, evaluating only the distinct chunks that are not cached."""
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        distinct_indices = lookup_indices(self._chunks, distinct)
        hits = np.flatnonzero(distinct_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[distinct_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            uncached = distinct.take(misses)
            self._values = pa.concat_arrays(
                [self._values, compute(uncached).cast(self._values.type)]
            )
            self._chunks = pa.concat_arrays([self._chunks, uncached])
        values = self._values.take(cache_indices).take(encoded.indices)

        while (
            len(self._chunks)
            and self._chunks.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._chunks) // 2
            self._chunks, self._values = self._chunks[:half], self._values[:half]
        return values


@dataclass(frozen=True)
class TokenizedWords:
    """A batch's dictionary-encoded words: a row index and a `vocabulary` code per occurrence."""

    vocabulary: pa.Array
    rows: np.ndarray
    codes: np.ndarray


def extract_words(texts: pa.Array) -> TokenizedWords:
    """Extract lower-cased runs of letters and combining marks that contain at least one letter."""
    chunks, chunk_offsets = split_into_chunks(texts)
    chunks = chunks.dictionary_encode()
    runs = pc.split_pattern_regex(pc.utf8_lower(chunks.dictionary), r"[^\pL\pM]+")
    words = runs.flatten()
    words = pc.if_else(
        pc.match_substring_regex(words, r"\pL"), words, None
    ).dictionary_encode()
    codes_by_text = concat_lists(
        to_list_array(words.indices, list_offsets(runs)).take(chunks.indices),
        chunk_offsets,
    )
    codes = codes_by_text.flatten()
    rows = pc.list_parent_indices(codes_by_text).filter(codes.is_valid())
    return TokenizedWords(
        words.dictionary, rows.to_numpy(), codes.drop_null().to_numpy()
    )
