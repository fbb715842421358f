"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its known n-grams, using the largest n that has a
match. A text's score for a language is the mean over its words (Jauhiainen et al., HeLI, 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.llm.batches import (
    make_arrow_udf,
    array_from_bytes,
    map_arrow_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
    concat_ranges,
    texts_to_bytes,
)
from arcwise.llm.columns import with_fields
from arcwise.llm.words import extract_words
from arcwise.operators.joins import lookup_join
from arcwise.operators.sizing import MAX_BROADCAST_BYTES
from arcwise.storage.scratch import materialize_with_metrics, scratch_scope, materialize

UNDETERMINED = "und"
WHOLE_WORD_KIND = 0
ENTRY_BYTES = 32

# A batch of texts is split if its vocabulary size times the number of languages exceeds this.
MAX_WORD_SCORES = 4_000_000

# A feature unseen in a language is treated as this many times rarer than `min_share`.
UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting a language identification model.

    Attributes:
        longest_gram: Maximum n-gram length, which is tried first for out-of-vocabulary words.
        min_share: Minimum relative frequency for a word or n-gram to be retained for a language.
            Limits each language to `1 / min_share` features per kind, regardless of corpus size.
    """

    longest_gram: int = 4
    min_share: float = 1e-5


def extract_char_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Pad each word with a space on both sides and return its n-grams with their word indices."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_starts, offsets)
    ngram_counts = np.maximum(np.diff(word_bounds) - n + 1, 0)
    first_chars = concat_ranges(word_bounds[:-1], ngram_counts)
    byte_lengths = char_starts[first_chars + n] - char_starts[first_chars]
    ngrams = array_from_bytes(
        data[concat_ranges(char_starts[first_chars], byte_lengths)],
        lengths_to_offsets(byte_lengths),
        pa.large_string(),
    )
    return ngrams, lengths_to_parent_indices(ngram_counts)


class _FeatureTable:
    """Sparse lookup table from features of one kind to their `gain` in each language."""

    def __init__(self, entries: pa.Table, languages: pa.Array):
        entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
        features = (
            entries["feature"]
            .combine_chunks()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        self._features = features.dictionary
        self._starts = lengths_to_offsets(np.bincount(features.indices.to_numpy()))
        self._languages = lookup_indices(entries["lang"].combine_chunks(), languages)
        self._gains = entries["gain"].to_numpy()

    def add_means(
        self, scores: np.ndarray, features: pa.Array, word_ids: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to `scores` in place.

        Returns a mask of the words that have at least one known feature.
        """
        feature_ids = lookup_indices(features, self._features)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        known_counts = np.bincount(word_ids, minlength=scores.shape[1])
        entry_counts = self._starts[feature_ids + 1] - self._starts[feature_ids]
        entry_ids = concat_ranges(self._starts[feature_ids], entry_counts)
        word_ids = np.repeat(word_ids, entry_counts)
        flat_indices = (
            self._languages[entry_ids].astype(np.int64) * scores.shape[1] + word_ids
        )
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            self._gains[entry_ids] / known_counts[word_ids],
        )
        return known_counts > 0


class LanguageModel:
    """Word and n-gram log frequencies, stored as gains relative to an unseen feature."""

    def __init__(self, entries: pa.Table, longest_gram: int):
        """Build from a table of `lang`, `kind` (0 for a word, else n), `feature` and `gain`."""
        self.languages = entries["lang"].unique().sort()
        self._backoff = {
            kind: _FeatureTable(
                entries.filter(pc.field("kind") == kind), self.languages
            )
            for kind in (WHOLE_WORD_KIND, *range(longest_gram, 0, -1))
        }

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `lang_pred` and `score`."""
        words = extract_words(texts)
        if (
            len(texts) > 1
            and len(words.vocabulary) * len(self.languages) > MAX_WORD_SCORES
        ):
            mid = len(texts) // 2
            return pa.concat_arrays(
                [self.predict(texts[:mid]), self.predict(texts[mid:])]
            )
        word_counts = np.bincount(words.rows, minlength=len(texts))
        best_language = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if len(self.languages):
            totals = [
                np.bincount(words.rows, language_scores[words.codes], len(texts))
                for language_scores in self._word_scores(words.vocabulary)
            ]
            means = np.array(totals) / np.maximum(word_counts, 1)
            best_language = means.argmax(axis=0)
            score = (word_counts > 0) / np.exp(means - means.max(axis=0)).sum(axis=0)
        labels = self.languages.take(
            pa.array(best_language, mask=score == 0)
        ).fill_null(UNDETERMINED)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a score for each language (row) and word (column)."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        unscored = np.arange(len(vocabulary))
        for kind, table in self._backoff.items():
            features, word_ids = _features(vocabulary.take(unscored), kind)
            unscored = unscored[
                ~table.add_means(scores, features, unscored[word_ids])[unscored]
            ]
        return scores


def _features(words: pa.Array, kind: int) -> tuple[pa.Array, np.ndarray]:
    return (
        (words, np.arange(len(words)))
        if kind == WHOLE_WORD_KIND
        else extract_char_ngrams(words, kind)
    )


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`, including duplicates."""
    labelled = docs.filter(F.isnotnull("lang")).select("lang", "text")
    word_counts = map_arrow_slices(
        labelled, _count_words, "lang string, word string, count long"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    count_features = partial(_count_features, longest_gram=settings.longest_gram)
    schema = "lang string, kind int, feature string, count long"
    features = map_arrow_slices(word_counts, count_features, schema)

    with scratch_scope():
        features = features.groupBy("lang", "kind", "feature").agg(
            F.sum("count").alias("count")
        )
        features = materialize(features)
        totals = materialize(
            features.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
        )
        relative_freq = F.col("count") / F.col("total")
        gain = F.log(relative_freq * UNSEEN_PENALTY / settings.min_share).alias("gain")
        frequent_features = lookup_join(features, totals, ["lang", "kind"]).filter(
            relative_freq >= settings.min_share
        )
        model_bytes = F.sum(
            F.octet_length("feature") + F.octet_length("lang") + ENTRY_BYTES
        )
        entries, metrics = materialize_with_metrics(
            frequent_features.select("lang", "kind", "feature", gain),
            [model_bytes.alias("bytes")],
        )
        if (metrics["bytes"] or 0) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a model of {metrics['bytes']} bytes is too large; raise min_share"
            )
        return LanguageModel(entries.toArrow(), settings.longest_gram)


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    words = extract_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    language_codes = languages.indices.to_numpy().astype(np.int64)[words.rows]
    packed_keys, counts = np.unique(
        language_codes << 32 | words.codes, return_counts=True
    )
    yield pa.table(
        {
            "lang": languages.dictionary.take(packed_keys >> 32),
            "word": words.vocabulary.take(packed_keys & 0xFFFFFFFF),
            "count": counts,
        }
    )


def _count_features(batch: pa.RecordBatch, longest_gram: int) -> Iterator[pa.Table]:
    for kind in range(longest_gram + 1):
        features, word_ids = _features(batch["word"], kind)
        rows = pa.table(batch.select(["lang", "count"]).take(word_ids))
        rows = rows.append_column("feature", features)
        feature_counts = rows.group_by(
            ["lang", "feature"], use_threads=False
        ).aggregate([("count", "sum")])
        kinds = pa.repeat(kind, len(feature_counts))
        yield feature_counts.rename_columns({"count_sum": "count"}).append_column(
            "kind", kinds
        )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a text's `lang_pred` and `score` as a struct."""
    return make_arrow_udf(spark, model.predict, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns based on each row's full `text`.

    The score is the predicted language's per-word likelihood, normalized across languages. It is
    near 1 for clean monolingual text of any length, and approaches the uniform probability for
    mixed or noisy text. Ties go to the language that sorts first. Texts that are null or have no
    letters get 'und' with score 0, as do all texts if the model has no languages. The result
    depends only on the text. Other columns are preserved unless they share an output column's name.
    """
    return with_fields(docs, predict_language(docs.sparkSession, model, "text"))
