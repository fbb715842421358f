"""Test edge weight correctness and shuffle size for graphs too large to broadcast."""

import pytest

from arcwise.operators.graph import Graph, out_degrees
from arcwise.operators.pagerank import pagerank_edge_weights
from tests.support import assert_same_rows, measure_shuffle_bytes, make_graph

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_preserves_parallel_edges_and_edges_with_null_endpoints(spark):
    edges = [(0, 1), (0, 1), (0, None), (1, 0), (2, None), (None, 1)]
    weights = [0.5, 0.5, 0.5, 1.0, None, None]
    weighted_edges = pagerank_edge_weights(make_graph(spark, range(4), edges))
    assert_same_rows(
        weighted_edges, [(*edge, weight) for edge, weight in zip(edges, weights)]
    )


def test_weighting_skewed_graph_shuffles_few_bytes_per_edge(spark):
    edges = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0, id div 40) AS src", "pmod(xxhash64(id), 5000) AS dst"
    )
    weighted_edges = pagerank_edge_weights(Graph(spark.range(5000), edges))
    assert measure_shuffle_bytes(spark, weighted_edges.toArrow) < 3.5 * 200_000
    expected = edges.join(
        out_degrees(edges).selectExpr("id AS src", "1 / out_degree"), "src"
    )
    assert_same_rows(weighted_edges, expected)
