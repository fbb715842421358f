"""Tests that sequence packing preserves tokens, leaves no gaps and matches a best-fit reference."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arcwise.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from arcwise.llm.packing_plan import plan_packing
from arcwise.llm.queries import packed_pieces
from arcwise.llm.tables import read_corpus_table, tokenizer_path
from arcwise.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n.,\u00a0\u0301\uffff",
    "'s",
    "The",
    "ΟΣ",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    return WordTokenizer(tokenizer_path("word_bpe_49k.json")).encode


@cache
def library():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def reference_token_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def reference_pieces(docs, capacity):
    for row in docs.collect():
        ids = [*reference_token_ids(row.text), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield row.doc_id, piece_index, start, len(piece), np.array(
                piece, "<u4"
            ).tobytes()


def reference_fill_levels(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large_lengths:
        fill_levels.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if fill_levels[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            fill_levels[-1] += candidate_lengths[-1]
    for length in sorted(
        (size for size in lengths if 3 * size <= capacity), reverse=True
    ):
        if candidate_levels := [
            level for level in fill_levels if level + length <= capacity
        ]:
            fill_levels[fill_levels.index(max(candidate_levels))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def check_contiguous_fill_levels(placements):
    """Assert (sequence, offset, length) placements are contiguous and return sorted fill levels."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def assert_well_packed(packed, capacity):
    placements = packed.select("sequence_id", "offset", "length").collect()
    assert check_contiguous_fill_levels(placements) == reference_fill_levels(
        [row.length for row in placements], capacity
    )


@settings(max_examples=500, deadline=None)
@given(lengths=st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_reference_packing(lengths):
    placements = [
        (step.first_bin + bin_index, step.offset + slot * step.length, step.length)
        for step in plan_packing(Counter(lengths), 24)
        for bin_index in range(step.bins)
        for slot in range(step.per_bin)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert check_contiguous_fill_levels(placements) == reference_fill_levels(
        lengths, 24
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048)
    assert sum(step.bins * step.per_bin for step in plan) == sum(histogram.values())
    assert len(plan) < 20_000


@pytest.mark.parametrize("length", [0, 25, None])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 24"):
        plan_packing({length: 1}, 24)


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)))
def test_per_word_encoding_matches_full_text_encoding(encode, parts):
    text = "".join(parts)
    assert encode(pa.array([text])).to_pylist() == [reference_token_ids(text)]


def test_preserves_all_tokens_in_edge_case_rows(spark, encode, either_join):
    docs = make_edge_case_documents(spark)
    packed = pack_pieces(tokenize_into_pieces(docs, encode, 64, 0), 64)
    assert_same_rows(packed.drop("sequence_id", "offset"), reference_pieces(docs, 64))
    assert_well_packed(packed, 64)


def test_sequences_contain_their_pieces_regardless_of_partitioning(spark, encode):
    rng = random.Random(1)
    docs = make_documents(
        spark, [random_text(rng, rng.randrange(40)) for _ in range(200)]
    )
    pieces = tokenize_into_pieces(docs, encode, 64, 0)
    packed, repacked = (
        pack_pieces(pieces.repartition(num_partitions), 64) for num_partitions in (1, 5)
    )
    assert_same_rows(packed, repacked)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.doc_id in sequence.doc_ids and 4 * sum(sequence.lengths) == len(
            sequence.ids
        )


def test_empty_input_returns_no_rows(spark, encode):
    assert pack_pieces(
        tokenize_into_pieces(make_documents(spark, []), encode, 64, 0), 64
    ).isEmpty()


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(tokenizer_path("byte_bpe_50k.json"))


def test_query_packs_reference_token_ids(spark, small_tables):
    packed = packed_pieces(spark, small_tables)
    pieces = reference_pieces(read_corpus_table(spark, small_tables, "documents"), 2048)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert_well_packed(packed, 2048)
