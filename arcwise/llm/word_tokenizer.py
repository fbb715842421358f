"""A caching wrapper around a `tokenizers` tokenizer that encodes each distinct word once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from arcwise.llm.batches import to_list_array, concat_lists
from arcwise.llm.words import ChunkCache, at_white_space, split_into_chunks

WORDS_PER_CALL = 256

# Encoding words as one string is fastest. This noncharacter is added as a token to delimit them.
WORD_END = "\uffff"


class WordTokenizer:
    """Wraps any tokenizer that discards whitespace, so words can be encoded independently."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marking = Tokenizer.from_str(self._tokenizer.to_str())
        self._marking.add_tokens([AddedToken(WORD_END, normalized=True)])
        self._cache = ChunkCache(pa.list_(pa.int32()))
        if self._tokenizer.encode(" \t\n\x0b\x0c\r", add_special_tokens=False).ids:
            raise ValueError(
                f"{path} encodes white space, so its words cannot be encoded apart"
            )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        parts = (
            [part for part, _ in pre_tokenizer.pre_tokenize_str("a,b.c")]
            if pre_tokenizer
            else []
        )
        self._splits_off_stops = parts == list("a,b.c") and not {",", "."} & set(
            added_token_chars
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, without adding special tokens."""
        chunks, chunk_offsets = split_into_chunks(texts, self._word_starts)
        words = pc.ascii_trim_whitespace(chunks)
        return concat_lists(self._cache.map(self._encode_words, words), chunk_offsets)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of whitespace, plus `,` and `.` after a-z if the tokenizer splits there."""
        is_start = at_white_space(data)
        if self._splits_off_stops:
            punct_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
            prev_bytes = data[punct_indices - 1]
            is_start[
                punct_indices[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
            ] = True
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        starts = range(0, len(words), WORDS_PER_CALL)
        batches = (
            words[start : start + WORDS_PER_CALL].to_pylist() for start in starts
        )
        return pa.concat_arrays([self._encode_together(batch) for batch in batches])

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        text = WORD_END.join(words) + WORD_END
        (encoding,) = self._marking.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(ids == self._marking.token_to_id(WORD_END))
        if len(ends) == len(words):
            return to_list_array(
                np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
            )
        # A word contains the delimiter, so fall back to encoding each word separately.
        ids_by_word = [
            self._tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        return pa.array(ids_by_word, pa.list_(pa.int32()))
