"""Tests that LSH deduplication matches brute-force search and counts each similar pair once."""

import math

import numpy as np
import pytest

from arcwise.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_rows,
    probes_home_bucket,
)
from arcwise.llm.embedding_dedup import DedupSettings, deduplicate_embeddings
from arcwise.llm.queries import embedding_components
from arcwise.llm.tables import read_corpus_table
from arcwise.session import create_small_df
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    np.fill_diagonal(adjacency, False)
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]


def make_pairs_with_cosine(cosine, count, dimensions):
    base, orthogonal = np.random.default_rng(7).normal(size=(2, count, dimensions))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]]) / math.sqrt(2)
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


@pytest.mark.parametrize("corpus_size", [100, 10**5, 10**9])
def test_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    lsh = CrossPolytopeHash.sized_for(corpus_size, 64, 0.95, 0.999, 8)
    left, right = (
        lsh.buckets(vectors).swapaxes(0, 1)
        for vectors in make_pairs_with_cosine(0.95, 2000, 64)
    )
    is_candidate = np.any(
        [
            probes_home_bucket(a, b) | probes_home_bucket(b, a)
            for a, b in zip(left, right)
        ],
        axis=0,
    )
    assert is_candidate.mean() >= 0.99


def test_recall_against_brute_force_near_threshold(spark):
    above = make_pairs_with_cosine(0.9501, 400, 48)
    below = make_pairs_with_cosine(0.9499, 100, 48)
    vectors = np.concatenate([*above, -below[0], -below[1]])
    result = deduplicate_embeddings(
        create_small_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    degrees = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    expected = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (degrees <= expected).all() and degrees.sum() >= 0.99 * expected.sum() > 0


def test_tiling_large_clusters_does_not_drop_or_duplicate_edges(spark, either_join):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 64))
    sizes = [150, 30, 5, 2, *[1] * 36]
    vectors = np.repeat(centroids, sizes, axis=0) + 0.08 * rng.normal(
        size=(sum(sizes), 64)
    )
    angles = np.arange(20)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[:3], 5 * vectors[-2:], chain])
    )
    embeddings = create_small_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = deduplicate_embeddings(embeddings, DedupSettings(tile_vectors=40))
    assert_same_rows(result, brute_force_dedup(vectors))


def test_dispersed_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    noise_scale = rng.uniform(0.02, 0.3, (300, 1))
    vectors = rng.normal(size=64) + noise_scale * rng.normal(size=(300, 64))
    embeddings = create_small_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = deduplicate_embeddings(
        embeddings, DedupSettings(recall=1 - 1e-9, tile_vectors=30)
    )
    assert_same_rows(result, brute_force_dedup(vectors))


def test_dense_cluster_with_billion_pairs_avoids_pairwise_comparison(spark):
    near_duplicate_expr = (
        "transform(sequence(1, 64), n -> sin(n * n) + hash(id, n) / 3e10) AS embedding"
    )
    result = deduplicate_embeddings(
        spark.range(45_000).selectExpr("id AS vec_id", near_duplicate_expr)
    )
    assert_same_rows(
        result.groupBy("n_links", "component_id").count(), [(44_999, 0, 45_000)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows]
    embeddings = with_conflicting_columns(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    expected = [(n, 0, n, True) for n in (*range(12), 21)]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    assert_same_rows(deduplicate_embeddings(embeddings), expected)
    assert deduplicate_embeddings(
        create_small_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    rows = (
        read_corpus_table(spark, small_tables, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert_same_rows(embedding_components(spark, small_tables), expected)
