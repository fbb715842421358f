"""Tests that byte-level BPE encoding and decoding match the `tokenizers` library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arcwise.llm.bpe import (
    ByteBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from arcwise.llm.queries import bpe_round_trip
from arcwise.llm.tables import read_corpus_table, tokenizer_path
from arcwise.llm.words import ChunkCache
from arcwise.session import create_small_df
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [*" \n\t  'é7", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=6))
).map("".join)


@pytest.fixture(scope="module")
def ours():
    return ByteBpe(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(ours, library, texts):
    assert ours.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("length", [2, 63, 64, 65, 66, 1000, 30_000])
def test_encodes_words_below_and_above_short_word_limit(ours, library, length):
    words = [
        random_text(random.Random(length), length).replace(" ", "")[:length],
        "=" * length,
    ]
    assert ours.encode(pa.array(words)).to_pylist() == [
        reference_token_ids(library, word) for word in words
    ]


def test_round_trip_preserves_edge_case_rows(spark, ours, library):
    docs = make_edge_case_documents(spark)
    two_step_result = decode_documents(encode_documents(docs, ours), ours)
    for result in (encode_and_decode(docs, ours), two_step_result):
        rows = result.collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert row.ids == reference_token_ids(library, row.text)
            assert (row.decoded, row["with.dot"], row._row) == (
                row.text or "",
                "extra",
                "extra",
            )


def test_decoding_handles_unknown_ids_and_invalid_utf8(spark, ours, library):
    rng = random.Random(0)
    id_lists = [[rng.randrange(300) for _ in range(20)] for _ in range(50)] + [
        [50256, 99999, 64]
    ]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    expected += [(None, ""), ([], ""), ([None, -1, 64], "a")]
    encoded = create_small_df(spark, [(ids,) for ids, _ in expected], "ids array<int>")
    assert_same_rows(decode_documents(encoded, ours), expected)


def test_empty_input_returns_no_rows(spark, ours):
    assert encode_and_decode(make_documents(spark, []), ours).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_path("word_bpe_49k.json"))


def test_cache_eviction_does_not_change_results():
    cache = ChunkCache(pa.int64(), max_bytes=400)
    cache_misses = []

    def parse(chunks):
        cache_misses.extend(chunks.to_pylist())
        return chunks.cast(pa.int64())

    for start in range(0, 300, 30):
        numbers = [0, *range(start, start + 40), 0]
        chunks = pa.array(map(str, numbers), pa.large_string())
        assert cache.map(parse, chunks).to_pylist() == numbers
    assert cache_misses.count("0") == 1
    assert cache_misses.count("35") == 2


def test_query_digests_match_reference_tokenizer(spark, small_tables, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_corpus_table(spark, small_tables, "documents").collect():
        ids = reference_token_ids(library, row.text)
        expected.append(
            (row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(row.text))
        )
    assert_same_rows(bpe_round_trip(spark, small_tables), expected)
