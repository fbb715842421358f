"""Linear-time greedy WordPiece token counting, without materializing the tokens.

The vocabulary is a trie with failure links (Song et al., Fast WordPiece Tokenization, 2021). When
a character cannot extend the current match, the failure link points to the node for the suffix
that remains after popping the longest matching pieces. Only the number of popped pieces is
stored, so each character is read once and no substrings are allocated.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from arcwise.llm.batches import make_arrow_udf, lengths_to_offsets
from arcwise.llm.columns import with_fields
from arcwise.llm.words import ChunkCache, split_into_chunks

CONTINUATION_PREFIX = "##"
WORD_START, INSIDE_WORD, NOWHERE = 0, 1, -1
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Split on whitespace, treating each punctuation mark or ASCII symbol as a separate word.
WORD_PATTERN = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")


class WordPieceCounter:
    """Token-counting automaton for a vocabulary whose continuation pieces start with `##`."""

    def __init__(self, vocab: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(piece)
            for piece in vocab
            if piece.removeprefix(CONTINUATION_PREFIX)
        }
        self._fallback = [NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)
        self._cache = ChunkCache(
            pa.struct([(name, pa.int32()) for name in COUNT_COLUMNS])
        )

    def _insert(self, piece: str) -> int:
        node = INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute the failure links and pop counts in breadth-first order."""
        children = self._children
        failure_links = self._fallback
        pop_counts = self._popped
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = INSIDE_WORD, 1
                    continue
                suffix_node = failure_links[parent]
                count = pop_counts[parent]
                while suffix_node != NOWHERE and character not in children[suffix_node]:
                    suffix_node, count = (
                        failure_links[suffix_node],
                        count + pop_counts[suffix_node],
                    )
                if suffix_node != NOWHERE:
                    failure_links[node], pop_counts[node] = (
                        children[suffix_node][character],
                        count,
                    )

    def count_word(self, word: str) -> int:
        """Return the number of pieces in a non-empty word, or 0 if it cannot be tokenized."""
        children = self._children
        failure_links = self._fallback
        pop_counts = self._popped
        node, count = WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, count = failure_links[node], count + pop_counts[node]
                if node == NOWHERE:
                    return 0
            node = children[node][character]
        while node not in (INSIDE_WORD, NOWHERE):
            node, count = failure_links[node], count + pop_counts[node]
        return count if node == INSIDE_WORD else 0

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of `COUNT_COLUMNS` for each text."""
        chunks, offsets = split_into_chunks(texts)
        counts = self._cache.map(self._count_chunks, chunks)
        return _sum_counts([field.to_numpy() for field in counts.flatten()], offsets)

    def _count_chunks(self, chunks: pa.Array) -> pa.StructArray:
        counts, offsets = [], [0]
        for chunk in chunks.to_pylist():
            counts += map(self.count_word, WORD_PATTERN.findall(chunk))
            offsets.append(len(counts))
        n_pieces = np.array(counts, np.int64)
        return _sum_counts(
            [np.ones_like(n_pieces), np.maximum(n_pieces, 1), n_pieces == 0],
            np.array(offsets),
        )


def _sum_counts(counts: list[np.ndarray], offsets: np.ndarray) -> pa.StructArray:
    sums = [np.diff(lengths_to_offsets(values)[offsets]) for values in counts]
    return pa.StructArray.from_arrays(sums, COUNT_COLUMNS)


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a text file with one piece per line, or a SentencePiece `.model`.

    SentencePiece marks word-initial pieces rather than continuations, so its pieces are converted
    to WordPiece format. Single characters are added in both forms; control, unknown and byte
    pieces are skipped.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as file:
            return [line.rstrip("\n") for line in file]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        text = piece.removeprefix("\N{LOWER ONE EIGHTH BLOCK}")
        if text == piece:
            vocab.add(CONTINUATION_PREFIX + text)
        if text != piece and not text.startswith(CONTINUATION_PREFIX) or len(text) == 1:
            vocab.add(text)
    return sorted(vocab - {""})


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns computed over each row's full `text`.

    A word that cannot be tokenized counts as one unknown token; there is no maximum word length.
    Null or empty text yields zero counts. Rows are processed without a shuffle or deduplication.
    Only `text` is read, and existing columns with the same names as the outputs are replaced.
    """
    result_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    count_udf = make_arrow_udf(docs.sparkSession, counter.count_texts, result_schema)
    return with_fields(docs, count_udf("text"))
