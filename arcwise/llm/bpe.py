"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

A short word is stored as contiguous arrays of its tokens and the merge ranks of adjacent pairs.
Each step scans for the lowest rank, merges that pair and recomputes the two neighbouring ranks.
Words with the same token count are stacked into a matrix so that each step is vectorized.
Scanning is quadratic, so long words, which are rare, use a heap instead.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from arcwise.llm.batches import (
    to_list_array,
    make_arrow_udf,
    array_from_bytes,
    concat_lists,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
)
from arcwise.llm.columns import with_fields
from arcwise.llm.words import ChunkCache, split_into_chunks

SHORT_WORD_BYTES = 64
NO_MERGE = np.iinfo(np.int32).max

# Possible first bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"


def byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 bytes map to themselves; the rest map to code points starting at 256.
    """
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


class MergeTable:
    """BPE merge rules, mapping each token pair to its rank and merged token."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        """Build the table from (left, right, merged) token ids, ordered by rank."""
        left, right, self._result = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE` if it has no rule."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each word's token ids, given concatenated per-byte ids and word lengths."""
        starts = lengths_to_offsets(lengths)[:-1]
        output, counts = symbols.copy(), lengths.copy()
        for word_ids, tokens in self._merge_short(symbols, starts, lengths):
            output[starts[word_ids, None] + np.arange(tokens.shape[1])] = tokens
            counts[word_ids] = tokens.shape[1]
        for word_id in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            start = starts[word_id]
            tokens = self._merge_long(symbols[start : start + lengths[word_id]])
            output[start : start + len(tokens)], counts[word_id] = tokens, len(tokens)
        return to_list_array(
            output[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and tokens of fully merged short words, by descending token count."""
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=1)
        word_ids = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_word_ids, None] + np.arange(width)]
            word_ids = np.concatenate([word_ids, new_word_ids])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            can_merge = ranks.min(axis=1) != NO_MERGE
            yield word_ids[~can_merge], tokens[~can_merge]
            word_ids = word_ids[can_merge]
            tokens, ranks = self._delete_lowest_boundary(
                tokens[can_merge], ranks[can_merge]
            )
        yield word_ids, tokens

    def _delete_lowest_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_words, num_pairs = ranks.shape
        rows = np.arange(num_words)
        merge_pos = ranks.argmin(axis=1)
        tokens[rows, merge_pos + 1] = self._result[ranks[rows, merge_pos]]
        keep_mask = np.arange(num_pairs + 1) != merge_pos[:, None]
        tokens = tokens[keep_mask].reshape(num_words, num_pairs)
        ranks = ranks[keep_mask[:, :-1]].reshape(num_words, num_pairs - 1)
        for neighbour in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((neighbour >= 0) & (neighbour < num_pairs - 1))
            pos = neighbour[valid_rows]
            ranks[valid_rows, pos] = self.ranks(
                tokens[valid_rows, pos], tokens[valid_rows, pos + 1]
            )
        return tokens, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one word using a linked list and a min-heap, skipping stale heap entries."""
        size, tokens = len(symbols), symbols.tolist()
        ranks = [*self.ranks(symbols[:-1], symbols[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank != NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._result[rank]), None
            ranks[pos] = ranks[right] = NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = int(self.ranks(tokens[left], tokens[next_pos[left]]))
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, ranks[left] * size + left)
        return [token for token in tokens if token is not None]


class ByteBpe:
    """A byte-level BPE tokenizer for Arrow arrays, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_bpe_spec(spec)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(merges)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = ChunkCache(pa.list_(pa.int32()))

        # Represent each added token as a one-symbol word, using a code point that no byte maps to.
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_symbols = {
            text: chr(512 + i) for i, text in enumerate(added_tokens)
        }
        self._symbol_ids = np.array([*[0] * 512, *added_tokens.values()], np.int32)
        self._symbol_ids[list(map(ord, symbols))] = [
            vocabulary[symbol] for symbol in symbols
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*WHITE_SPACE_LEAD_BYTES, *(text.encode()[0] for text in added_tokens)]
        ] = False

        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    symbol_to_byte[symbol] for symbol in token
                )
        self._spellings = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, offsets = split_into_chunks(texts, self._spaces_before_words)
        return concat_lists(self._cache.map(self._encode_chunks, chunks), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        data, offsets = texts_to_bytes(
            pa.array(self._spellings, pa.large_binary()).take(masked_ids)
        )
        byte_strings = array_from_bytes(
            data, offsets[list_offsets(ids)], pa.large_binary()
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning a struct of `ids` and `decoded`."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _spaces_before_words(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that start a word regardless of the preceding text."""
        return (data == 0x20) & self._opens_word[np.roll(data, -1)]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, offsets = [], [0]
        for chunk in chunks.to_pylist():
            for segment in self._added_pattern.split(chunk):
                if segment in self._added_symbols:
                    words.append(self._added_symbols[segment])
                else:
                    words += [
                        word for word, _ in self._splitter.pre_tokenize_str(segment)
                    ]
            offsets.append(len(words))
        symbols = self._symbol_ids[
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return concat_lists(self._merges.merge(symbols, lengths), np.array(offsets))


def _validate_byte_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(" " in token["content"] for token in spec["added_tokens"])
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix or suffix"
        )


def encode_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each row's full `text` into an `ids` column, replacing it if it exists.

    Null or empty text yields an empty list. Added tokens that appear in the text map to their own
    ids, and rank ties merge leftmost first. Rows are encoded without a shuffle or deduplication,
    and no other column is read.
    """
    encode_udf = make_arrow_udf(docs_df.sparkSession, tokenizer.encode, "array<int>")
    return docs_df.withColumn("ids", encode_udf("text"))


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing it if it exists.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(encoded_df.sparkSession, tokenizer.decode, "string")
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Run the equivalent of `encode_documents` and `decode_documents` in a single Python UDF."""
    return_type = "ids array<int>, decoded string"
    round_trip_udf = make_arrow_udf(
        docs_df.sparkSession, tokenizer.round_trip, return_type
    )
    return with_fields(docs_df, round_trip_udf("text"))
