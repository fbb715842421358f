"""Tests that the WordPiece automaton's token counts match greedy longest-match tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from arcwise.llm.queries import word_piece_counts
from arcwise.llm.tables import read_corpus_table, tokenizer_path
from arcwise.llm.token_counts import WordPieceCounter, count_tokens, read_word_pieces
from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.support import assert_same_rows

STEMS = st.text("abc", min_size=1, max_size=4)


@pytest.fixture(scope="module")
def pieces():
    return read_word_pieces(tokenizer_path("piece_bpe_32k.model"))


def greedy_tokenize(word, vocabulary):
    tokens, prefix = [], ""
    while word:
        match_lengths = [
            n
            for n in range(1, min(len(word), 32) + 1)
            if prefix + word[:n] in vocabulary
        ]
        if not match_lengths:
            return []
        tokens.append(word[: match_lengths[-1]])
        word, prefix = word[match_lengths[-1] :], "##"
    return tokens


@settings(max_examples=500, deadline=None)
@given(
    prefixes=st.sets(STEMS),
    continuations=st.sets(STEMS, min_size=3),
    word=st.text("abc", min_size=1),
)
def test_counts_match_greedy_tokenization(prefixes, continuations, word):
    vocabulary = prefixes | {f"##{piece}" for piece in continuations}
    assert WordPieceCounter(vocabulary).count_word(word) == len(
        greedy_tokenize(word, vocabulary)
    )


def test_single_failure_link_pops_multiple_pieces():
    counter = WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert list(map(counter.count_word, ["abcdz", "abcdx", "abcdy", "abcd"])) == [
        4,
        1,
        3,
        0,
    ]


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n")
    assert (
        WordPieceCounter(read_word_pieces(str(tmp_path / "vocab.txt"))).count_word(
            "undo"
        )
        == 2
    )


def test_handles_edge_case_rows_and_empty_input(spark, pieces):
    counter = WordPieceCounter(pieces)
    vocabulary = set(pieces)
    docs = make_edge_case_documents(spark)
    rows = count_tokens(docs, counter).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = [
            word for word, _ in BertPreTokenizer().pre_tokenize_str(row.text or "")
        ]
        counts = [len(greedy_tokenize(word, vocabulary)) for word in words]
        expected = len(words), sum(counts) + counts.count(0), counts.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == expected
    assert count_tokens(make_documents(spark, []), counter).isEmpty()


def test_query_matches_reference_word_piece_tokenizer(spark, small_tables, pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(WordPiece(vocabulary, max_input_chars_per_word=10_000))
    tokenizer.pre_tokenizer = BertPreTokenizer()
    expected = []
    for row in read_corpus_table(spark, small_tables, "documents").collect():
        tokens = tokenizer.encode(row.text)
        expected.append(
            (row.doc_id, len(set(tokens.word_ids)), len(tokens), tokens.ids.count(0))
        )
    assert_same_rows(word_piece_counts(spark, small_tables), expected)
