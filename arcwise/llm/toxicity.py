"""Toxicity scoring with a k-nearest-neighbour (k-NN) classifier over labelled examples.

Texts are represented as TF-IDF vectors, and a block-max inverted index provides exact top-k search
by cosine similarity. Votes are weighted by similarity and calibrated into a probability using
leave-one-out predictions on the training examples. The neighbours are returned as evidence.

A few insults make a long text toxic, but topic words would dominate a full-vocabulary vector.
Feature selection therefore keeps only terms associated with toxicity (Yang and Pedersen, 1997).
Terms are words and their four-letter stems, which generalise to unseen inflections.

Cosine similarity cannot distinguish one accidental stem match from a text with many matches, so
calibration also uses term density as a feature, with a coefficient learned from the examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.llm.batches import (
    to_list_array,
    make_arrow_udf,
    list_offsets,
    map_arrow_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
)
from arcwise.llm.block_max import BlockMaxIndex
from arcwise.llm.columns import let, with_fields
from arcwise.llm.shingles import shingle_segments
from arcwise.llm.words import TokenizedWords, extract_words
from arcwise.storage.scratch import materialize_with_metrics, scratch_scope

STEM_LETTERS = 4
COPY_SHINGLE_WORDS = 5
EVIDENCE_TYPE = "array<struct<doc_id: long, toxic: int, similarity: double>>"

# Squared weight that each word adds to the denominator of a text's term density.
BACKGROUND_WEIGHT = 3.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_examples` and `max_terms` bound the broadcast size.

    Attributes:
        max_examples: Maximum number of labelled training documents, sampled by id hash.
        max_terms: Maximum number of terms, ranked by their association with toxicity.
        min_evidence: Minimum log-likelihood ratio (G statistic) for that association.
        min_lift: Minimum ratio of a term's frequency in toxic examples to that in clean ones.
        neighbours: Number of nearest neighbours that vote.
    """

    max_examples: int = 50_000
    max_terms: int = 2_000
    min_evidence: float = 15.0
    min_lift: float = 4.0
    neighbours: int = 10


def _extract_terms(words: TokenizedWords) -> TokenizedWords:
    """Return all words, plus a hyphen-suffixed stem for each word longer than `STEM_LETTERS`."""
    has_stem = pc.greater(pc.utf8_length(words.vocabulary), STEM_LETTERS)
    stems = pc.utf8_replace_slice(words.vocabulary, STEM_LETTERS, 2**31 - 1, "-")
    stems = pc.if_else(has_stem, stems, None).dictionary_encode()
    codes = stems.indices.fill_null(-1).to_numpy()[words.codes]
    return TokenizedWords(
        pa.concat_arrays([words.vocabulary, stems.dictionary]),
        np.concatenate([words.rows, words.rows[codes >= 0]]),
        np.concatenate([words.codes, codes[codes >= 0] + len(words.vocabulary)]),
    )


def _count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs and their counts, sorted by row and then code."""
    pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_known_terms(
    words: TokenizedWords, known: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = _extract_terms(words)
    codes = lookup_indices(terms.vocabulary, known)[terms.codes]
    return _count_pairs(terms.rows[codes >= 0], codes[codes >= 0])


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF vocabulary (`terms`) and its inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's L2-normalised vector as a list of (`term` index, `weight`) structs."""
        return self.vectors_and_densities(texts)[0]

    def vectors_and_densities(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's vector and term density (its weighted share of terms, from 0 to 1)."""
        words = extract_words(texts)
        rows, terms, counts = _count_known_terms(words, self.terms)
        weights = (1 + np.log(counts)) * self.idf[terms]
        squared_norms = np.bincount(rows, weights**2, len(texts))
        weights /= np.sqrt(squared_norms)[rows]
        entries = pa.StructArray.from_arrays([terms, weights], ["term", "weight"])
        vectors = to_list_array(
            entries, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        )
        word_counts = np.maximum(np.bincount(words.rows, minlength=len(texts)), 1)
        return vectors, squared_norms / (
            squared_norms + BACKGROUND_WEIGHT * word_counts
        )


def _unpack_sparse_vectors(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = vectors.flatten().flatten()
    return list_offsets(vectors), terms.to_numpy(), weights.to_numpy()


class ExampleIndex:
    """A nearest-neighbour index of labelled examples, queried by text."""

    def __init__(self, space: TermSpace, examples: pa.Table):
        """Index `examples` (`doc_id`, `toxic`, `vector`). Row order breaks similarity ties."""
        offsets, terms, weights = _unpack_sparse_vectors(
            examples["vector"].combine_chunks()
        )
        self.space = space
        self._index = BlockMaxIndex(
            lengths_to_parent_indices(np.diff(offsets)),
            terms,
            weights,
            len(space.terms),
        )
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["toxic"].to_numpy()

    def nearest(self, texts: pa.Array, k: int) -> pa.StructArray:
        """Return each text's `k` nearest examples as `evidence`, along with its term `density`.

        Examples that share no terms with the text are excluded.
        """
        vectors, densities = self.space.vectors_and_densities(texts)
        offsets, terms, weights = _unpack_sparse_vectors(vectors)
        counts = np.zeros(len(texts), np.int64)
        results = [(np.empty(0, np.int64), np.empty(0))]
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            results.append(self._index.search(terms[row_slice], weights[row_slice], k))
            counts[row] = len(results[-1][0])
        indices, similarities = map(np.concatenate, zip(*results))
        evidence = pa.StructArray.from_arrays(
            [self._ids[indices], self._labels[indices], similarities],
            ["doc_id", "toxic", "similarity"],
        )
        evidence_by_text = to_list_array(evidence, lengths_to_offsets(counts))
        return pa.StructArray.from_arrays(
            [evidence_by_text, densities], ["evidence", "density"]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier with logistic calibration over toxic vote share and term density."""

    examples: ExampleIndex
    neighbours: int
    intercept: float
    vote_slope: float
    density_slope: float = 0.0

    def judge(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a text's `score` and its `evidence` as a struct."""

        def compute_score(nearest: Column) -> Column:
            weighted_sum = (
                self.vote_slope * _toxic_vote_share(nearest.evidence)
                + self.density_slope * nearest.density
            )
            score = 1 / (1 + F.exp(-self.intercept - weighted_sum))
            return F.struct(score.alias("score"), nearest.evidence.alias("evidence"))

        return let(
            _find_nearest_examples(spark, self.examples, text, self.neighbours),
            compute_score,
        )


def _find_nearest_examples(
    spark: SparkSession, index: ExampleIndex, text: Column | str, k: int
) -> Column:
    result_type = f"evidence {EVIDENCE_TYPE}, density double"
    return make_arrow_udf(spark, partial(index.nearest, k=k), result_type)(text)


def _toxic_vote_share(evidence: Column) -> Column:
    """Return the toxic vote share, smoothed with one clean vote to discount distant neighbours."""

    def sum_weights(neighbours: Column) -> Column:
        return F.aggregate(neighbours, F.lit(0.0), lambda acc, x: acc + x.similarity**2)

    return sum_weights(F.filter(evidence, lambda x: x.toxic == 1)) / (
        sum_weights(evidence) + 1
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and its supporting `evidence`.

    The evidence lists the nearest examples (`doc_id`, `toxic`, `similarity`) by descending
    similarity, with ties broken by example text. A text that is null, empty or contains none of
    the model's terms gets no evidence and the lowest score. Scores depend only on `text`, so
    identical texts score the same. Other columns are preserved unless named like an output column.
    """
    return with_fields(docs, model.judge(docs.sparkSession, "text"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    Document frequencies are computed over all of `docs`. Null labels and labels with no matching
    document are ignored. If an id has conflicting labels, the toxic one takes precedence. With no
    labels, every text scores 0.
    """
    spark = docs.sparkSession
    with scratch_scope():
        count_exprs = [
            F.count("*").alias("all"),
            F.count_if(F.col("toxic") == 1).alias("toxic"),
        ]
        examples, counts = materialize_with_metrics(
            _sample_examples(docs, labels, settings), count_exprs
        )
        terms = _select_terms(examples, counts["all"], counts["toxic"], settings)
        space = TermSpace(terms, _inverse_document_frequencies(docs, terms))

        vector_udf = make_arrow_udf(
            spark, space.vectors, "array<struct<term: long, weight: double>>"
        )
        vectors = examples.select(
            "doc_id",
            "toxic",
            vector_udf("text").alias("vector"),
            F.xxhash64("text").alias("tie"),
        )
        sorted_vectors = vectors.orderBy("vector", "tie", "toxic").limit(
            settings.max_examples
        )
        index = ExampleIndex(space, sorted_vectors.toArrow())

        with_neighbours = examples.withColumn(
            "found",
            _find_nearest_examples(spark, index, "text", settings.neighbours + 1),
        )
        other_examples = F.filter(
            "found.evidence", lambda x: x.doc_id != F.col("doc_id")
        )
        vote = F.round(
            _toxic_vote_share(F.slice(other_examples, 1, settings.neighbours)), 3
        ).alias("vote")
        observations = (
            with_neighbours.groupBy(vote, F.round("found.density", 3), "toxic")
            .count()
            .collect()
        )
    return ToxicityModel(
        index, settings.neighbours, *fit_logistic_curve(sorted(observations))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts and deduplicate them by label and MinHash.

    Duplicates and near-duplicates are not independent samples: all their words would look toxic.
    """
    sample = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_examples)
    )
    min_hash = F.get(
        shingle_segments(docs.sparkSession, "text", COPY_SHINGLE_WORDS, 1)[0], 0
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("min_hash", min_hash)
        .groupBy("min_hash", "toxic")
        .agg(F.min(F.struct("text", "doc_id")).alias("first"))
        .select("first.*", "toxic")
    )


def _select_terms(
    examples: DataFrame, total: int, toxic_total: int, settings: ToxicitySettings
) -> pa.Array:
    clean_total = total - toxic_total
    if not toxic_total or not clean_total:
        return pa.array([], pa.large_string())
    schema = "term string, toxic long, clean long"
    counts = map_arrow_slices(
        examples.select("text", "toxic"), _count_examples_per_term, schema
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    term_rate = (toxic + clean) / total
    observed_and_expected = (
        (toxic, toxic_total * term_rate),
        (clean, clean_total * term_rate),
        (toxic_total - toxic, toxic_total * (1 - term_rate)),
        (clean_total - clean, clean_total * (1 - term_rate)),
    )
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in observed_and_expected
    )
    ranked_terms = (
        counts.filter(toxic / toxic_total >= settings.min_lift * clean / clean_total)
        .select("term", g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= settings.min_evidence)
        .orderBy(F.desc("evidence"), "term")
    )
    return pa.array(
        [row.term for row in ranked_terms.take(settings.max_terms)], pa.large_string()
    )


def _count_examples_per_term(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    terms = _extract_terms(extract_words(batch["text"]))
    rows, codes, _ = _count_pairs(terms.rows, terms.codes)
    is_toxic = batch["toxic"].to_numpy()[rows] == 1
    toxic_counts, clean_counts = (
        np.bincount(codes[mask], minlength=len(terms.vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    yield pa.table(
        {"term": terms.vocabulary, "toxic": toxic_counts, "clean": clean_counts}
    )


def _inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    frequencies = np.zeros(len(terms))
    if len(terms):
        count_documents = partial(_count_documents_per_term, known=terms)
        counts = map_arrow_slices(
            docs.select("text"), count_documents, "term long, documents long"
        )
        for term, doc_count in counts.groupBy("term").sum("documents").collect():
            frequencies[term] = doc_count
    return np.log((1 + docs.count()) / (1 + frequencies)) + 1


def _count_documents_per_term(
    batch: pa.RecordBatch, known: pa.Array
) -> Iterator[pa.Table]:
    _, codes, _ = _count_known_terms(extract_words(batch["text"]), known)
    yield pa.table(list(np.unique(codes, return_counts=True)), ["term", "documents"])


def fit_logistic_curve(observations: Sequence[Sequence[float]]) -> tuple[float, ...]:
    """Fit a logistic calibration curve and return its intercept and slopes (Platt, 1999).

    Each observation holds the feature values, a label and a count. Labels are smoothed with one
    pseudo-example, which keeps the coefficients finite under perfect separation. Slopes are
    constrained to be non-negative: a feature whose slope would be negative gets a slope of 0.
    """
    if not any(label for *_, label, _ in observations):
        return -math.inf, 0.0
    *features, labels, counts = np.array(observations, float).T
    toxic_total = counts @ labels
    clean_total = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (toxic_total + 1) / (toxic_total + 2), 1 / (clean_total + 2)
    )
    inputs = np.stack([np.ones_like(labels), *features], axis=1)
    is_active = np.ones(inputs.shape[1], bool)
    while True:
        coefs = np.zeros(len(is_active))
        coefs[is_active] = _maximise_likelihood(inputs[:, is_active], targets, counts)
        if coefs[1:].min() >= 0:
            return tuple(coefs.tolist())
        is_active[1 + coefs[1:].argmin()] = False


def _maximise_likelihood(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run Newton's method with backtracking line search, starting from the intercept-only fit."""

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.zeros(inputs.shape[1])
    coefs[0] = math.log((counts @ targets) / (counts @ (1 - targets)))
    while True:
        predicted = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * (counts * predicted * (1 - predicted)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (counts * (targets - predicted)))[0]
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        if log_loss(coefs) - log_loss(coefs + step) < 1e-9:
            return coefs
        coefs = coefs + step
