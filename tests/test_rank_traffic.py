"""Test that ranking without broadcast joins shuffles little data and gives the same results."""

import pytest
from pyspark.sql import functions as F

from arcwise.operators import packed_arcs, pagerank, rank_analysis
from arcwise.operators.graph import Graph, valid_subgraph
from arcwise.operators.messages import CachedArcs, Message
from arcwise.operators.pagerank import RankSettings
from arcwise.operators.sizing import BROADCAST_SETTING, smallest_heap
from arcwise.session import session_settings
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_graph,
    to_row_tuples,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")

BROADCAST = {BROADCAST_SETTING: str(64 << 20)}


def generate_random_graph(spark, n_vertices: int, n_arcs: int) -> Graph:
    exprs = (
        f"pmod(xxhash64(id, '{column}'), {n_vertices}) AS {column}"
        for column in ("src", "dst")
    )
    return Graph(
        spark.range(0, n_vertices, 1, 4),
        spark.range(0, n_arcs, 1, 8).selectExpr(*exprs),
    )


def compute_expected_degrees(graph: Graph, endpoint_col: str):
    joined = graph.vertices.join(
        graph.edges, F.col("id") == F.col(endpoint_col), "left"
    )
    return joined.groupBy("id").agg(F.count(endpoint_col))


def collect_rows_and_shuffle_bytes(spark, job) -> tuple[list[tuple], int]:
    rows = []
    return rows, measure_shuffle_bytes(spark, lambda: rows.extend(to_row_tuples(job())))


def test_extra_reset_probabilities_add_minimal_shuffle(spark):
    graph = generate_random_graph(spark, 3000, 100_000)
    resets = [0.3, 0.05, 0.5, 1.0]
    _, baseline_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: pagerank.pagerank_by_reset(graph, resets[:1], 3)
    )
    rows, sweep_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: pagerank.pagerank_by_reset(graph, resets, 3)
    )
    assert sweep_bytes < 1.1 * baseline_bytes
    for reset in (0.05, 1.0):
        with session_settings(spark, BROADCAST):
            reference_ranks = pagerank.pagerank_fixed(
                graph, RankSettings(reset, max_iter=3)
            ).ranks
        sweep_ranks = [row[1:] for row in rows if row[0] == reset]
        assert_same_rows(
            sweep_ranks, reference_ranks.selectExpr("id", "rank / 3000"), 1e-12
        )


def test_arcs_exceeding_task_memory_add_minimal_shuffle(spark, monkeypatch):
    graph = generate_random_graph(
        spark, 30_000, 40_000 * spark.sparkContext.defaultParallelism
    )
    messages = {"heard": Message(F.sqrt("id"), F.sum)}

    def send_and_measure() -> tuple[list[tuple], int]:
        with CachedArcs(graph.edges) as arcs:
            received = arcs.sender(messages, graph.vertices, 30_000)(graph.vertices)
            return collect_rows_and_shuffle_bytes(spark, lambda: received)

    _, baseline_bytes = send_and_measure()
    monkeypatch.setattr(
        packed_arcs, "HEAP_BYTES_PER_ARC", smallest_heap(spark) // 13_000
    )
    rows, low_memory_shuffle_bytes = send_and_measure()
    assert low_memory_shuffle_bytes < 1.1 * baseline_bytes
    assert_same_rows(rows, graph.edges.groupBy("dst").agg(F.sum(F.sqrt("src"))))


def test_tolerance_sweep_comparison_adds_minimal_shuffle(spark):
    graph = generate_random_graph(spark, 20_000, 100_000)
    settings = RankSettings(max_iter=3)

    def run_sweep():
        return rank_analysis.tolerance_sweep(graph, [0.5, 0.25], 3, settings.reset)

    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: rank_analysis.convergence_trace(graph, settings)
    )
    rows, sweep_bytes = collect_rows_and_shuffle_bytes(spark, run_sweep)
    assert sweep_bytes < 1.02 * baseline_bytes
    with session_settings(spark, BROADCAST):
        assert_same_rows(rows, run_sweep())


def test_variant_comparison_does_not_shuffle_ranks(spark):
    graph = generate_random_graph(spark, 20_000, 70_000)
    settings = RankSettings(tol=0.1, max_iter=2)
    ranks = rank_analysis.compute_normalized_variant_ranks(graph, settings, 2)
    rows, shuffle_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: rank_analysis.ranking_distances(ranks)
    )
    assert shuffle_bytes < 20_000
    with session_settings(spark, BROADCAST):
        ranks = rank_analysis.compute_normalized_variant_ranks(graph, settings, 2)
        assert_same_rows(rows, rank_analysis.ranking_distances(ranks))


def test_out_degrees_avoid_shuffling_a_row_per_source_per_task(spark):
    graph = generate_random_graph(spark, 20_000, 200_000)
    graph = graph.with_edges(graph.edges.filter("src > 0"))
    rows, shuffle_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: pagerank.all_out_degrees(graph)
    )
    assert shuffle_bytes < 3 * 200_000
    assert_same_rows(
        rows,
        [
            (0, 0),
            *to_row_tuples(compute_expected_degrees(graph, "src").filter("id > 0")),
        ],
    )


def test_validation_with_noncontiguous_ids_shuffles_few_bytes_per_arc(spark):
    base_graph = generate_random_graph(spark, 10_000, 200_000)
    corner_case_arcs = spark.sql(
        "VALUES (1L, NULL), (NULL, 1L), (1L, 1L), (1L, 1L), (-4L, 1L)"
    )
    hub_arcs = spark.range(0, 60_000, 1, 2).selectExpr(
        "stack(2, 1L, id % 9000, id % 9000, 1L)"
    )
    vertices = base_graph.vertices.filter("id % 50 > 0").union(
        spark.sql("VALUES (1L), (2L), (NULL)")
    )
    graph = Graph(vertices, base_graph.edges.union(corner_case_arcs).union(hub_arcs))
    rows, shuffle_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: valid_subgraph(graph).edges
    )
    assert shuffle_bytes < 9 * 320_000
    endpoint_filters = (
        f"{column} > 0 AND {column} % 50 > 0" for column in ("src", "dst")
    )
    assert sorted(rows) == sorted(
        to_row_tuples(graph.edges.filter(" AND ".join(endpoint_filters)))
    )


def test_in_degrees_avoid_shuffling_a_row_per_destination_per_task(spark):
    graph = generate_random_graph(spark, 20_000, 200_000)
    ranked = graph.vertices
    rows, shuffle_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: rank_analysis.with_in_degree(graph, ranked)
    )
    assert shuffle_bytes < 3 * 200_000
    assert_same_rows(rows, compute_expected_degrees(graph, "dst"))


def test_vertices_not_reached_from_a_seed_send_no_messages(spark, monkeypatch):
    senders = []
    original_sums = packed_arcs.PackedArcs.sums

    def sums_spy(arcs, values, weights):
        senders.append(sorted(row.src for row in values.collect()))
        return original_sums(arcs, values, weights)

    monkeypatch.setattr(packed_arcs.PackedArcs, "sums", sums_spy)
    chain = make_graph(spark, range(5), [(0, 1), (1, 2), (2, 3), (4, 0)])
    ranks = pagerank.pagerank_personalized(chain, F.col("id") == 0, 2, 0.5).ranks
    assert senders == [[0], [0, 1]]
    assert_same_rows(ranks.select("id", "rank"), enumerate([0.5, 0.25, 0.25, 0.0, 0.0]))


def test_weighting_unsorted_arcs_shuffles_only_packed_batches(spark):
    graph = generate_random_graph(spark, 20_000, 200_000)
    rows, shuffle_bytes = collect_rows_and_shuffle_bytes(
        spark, lambda: pagerank.pagerank_edge_weights(graph)
    )
    assert shuffle_bytes < 3.5 * 200_000
    with session_settings(spark, BROADCAST):
        assert sorted(rows) == sorted(
            to_row_tuples(pagerank.pagerank_edge_weights(graph))
        )
