"""Tests for toxicity scoring: exact nearest-neighbour search, calibration and held-out F1 score."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcwise.llm.block_max import BlockMaxIndex
from arcwise.llm.queries import toxicity_scores
from arcwise.llm.tables import read_corpus_table
from arcwise.llm.toxicity import (
    ToxicitySettings,
    fit_logistic_curve,
    fit_toxicity,
    score_toxicity,
)
from arcwise.session import create_small_df
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic toxic words, too short to be stemmed.
TOXIC_WORDS = ["zork", "quux", "wyx"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    toxic_words_per_doc = (
        [] if n % 4 else rng.choices(TOXIC_WORDS, k=rng.randint(1, 5))
        for n in range(300)
    )
    return [" ".join([random_text(rng, 30), *words]) for words in toxic_words_per_doc]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(n, int(n % 4 == 0)) for n in range(200)]
    return create_small_df(
        spark, [*valid_labels, (0, 0), (None, 1), (201, None), (999, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, texts, labels):
    return fit_toxicity(make_documents(spark, texts), labels)


@pytest.mark.parametrize("block_size", [1, 7, 128])
def test_block_max_search_matches_brute_force(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (400, 12)) * (rng.random((400, 12)) < 0.2) / 4
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 12, block_size)
    for query in vectors[vectors.any(axis=1)][:60]:
        scores = vectors @ query
        expected_ids = [
            n for n in np.argsort(-scores, kind="stable")[:5] if scores[n] > 0
        ]
        actual_ids, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        np.arange(1000), np.zeros(1000, int), np.linspace(0.1, 1, 1000), 1, 10
    )
    visited, score_blocks = [], index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: visited.extend(args[2]) or score_blocks(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        999,
        998,
        997,
    ]
    assert visited == [99, 98]


def test_evidence_contains_top_k_tf_idf_cosine_similarities(spark, texts, model):
    assert sorted(model.examples.space.terms.to_pylist()) == sorted(TOXIC_WORDS)
    term_counts = [Counter(text.split()) for text in texts]
    idf = [
        math.log(301 / (1 + sum(term in counts for counts in term_counts))) + 1
        for term in TOXIC_WORDS
    ]
    tf = [
        [1 + math.log(counts[term]) if term in counts else 0 for term in TOXIC_WORDS]
        for counts in term_counts
    ]
    vectors = np.array(tf) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in score_toxicity(make_documents(spark, texts), model).collect():
        cosines = vectors[:200] @ vectors[row.doc_id]
        similarities = [neighbour.similarity for neighbour in row.evidence]
        assert similarities == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:10]
        )
        assert similarities == pytest.approx(
            [cosines[neighbour.doc_id] for neighbour in row.evidence]
        )
        assert row.score > 0.9 if row.doc_id % 4 == 0 else row.score < 0.05


def test_calibration_recovers_toxic_label_rate():
    intercept, slope = fit_logistic_curve(
        [(0, 0, 9000), (0, 1, 1000), (1, 0, 3000), (1, 1, 7000)]
    )
    probabilities = [1 / (1 + math.exp(-intercept - slope * vote)) for vote in (0, 1)]
    assert probabilities == pytest.approx([0.1, 0.7], abs=1e-3)
    assert fit_logistic_curve([(0, 1, 5), (1, 0, 5)])[1] == 0


def test_calibration_excludes_feature_with_negative_coefficient():
    outcomes = [(0, 1, 0, 90), (0, 0, 1, 10), (1, 1, 0, 30), (1, 0, 1, 70)]
    vote_only_fit = fit_logistic_curve(
        [(vote, label, count) for vote, _, label, count in outcomes]
    )
    assert fit_logistic_curve(outcomes) == pytest.approx((*vote_only_fit, 0))


def test_distinguishes_incidental_match_from_repeated_matches(spark):
    rng = random.Random(1)
    repeats = [6, 6, 1, *[0] * 7] * 30
    docs = make_documents(
        spark, [random_text(rng, 30) + " zork" * count for count in repeats]
    )
    labels = create_small_df(
        spark, [(n, int(repeats[n] > 1)) for n in range(200)], LABELS_SCHEMA
    )
    for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect():
        assert (row.score >= 0.3) == (repeats[row.doc_id] > 1)


def test_detects_high_confidence_toxic_word_at_end_of_long_text(spark, model):
    docs = make_documents(spark, [random_text(random.Random(2), 50_000) + " zork"])
    assert score_toxicity(docs, model).first().score > 0.3


def test_max_examples_limits_indexed_examples(spark, texts, labels):
    docs = make_documents(spark, texts)
    capped_model = fit_toxicity(
        docs, labels, ToxicitySettings(max_examples=80, neighbours=100)
    )
    num_evidence_docs = (
        score_toxicity(docs, capped_model)
        .select(F.explode("evidence.doc_id"))
        .distinct()
        .count()
    )
    assert 0 < num_evidence_docs < 35


def test_edge_case_rows_get_minimum_score(spark, model):
    docs = make_edge_case_documents(spark)
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == docs.count()
    assert len({row.score for row in rows}) == 1 and 0 < rows[0].score < 0.05
    assert not any(row.evidence for row in rows)


def test_scores_are_zero_without_training_labels_or_documents(spark, labels):
    docs = make_documents(spark, ["zork", None])
    empty_docs = make_documents(spark, [])
    for empty_model in (
        fit_toxicity(docs, labels.limit(0)),
        fit_toxicity(empty_docs, labels),
    ):
        assert [row.score for row in score_toxicity(docs, empty_model).collect()] == [
            0,
            0,
        ]
        assert score_toxicity(empty_docs, empty_model).isEmpty()


def test_query_f1_score_on_held_out_documents(spark, medium_tables):
    labels = read_corpus_table(spark, medium_tables, "labels")
    held_out = (
        toxicity_scores(spark, medium_tables).filter("held_out").join(labels, "doc_id")
    )
    confusion = Counter((row.predicted, row.toxic) for row in held_out.collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )
