"""Check strongly connected components, triangle counts and top-k stability against brute force."""

import math
import random
from itertools import combinations, count

import numpy as np
import pytest

from arcwise.operators.pagerank import RankSettings
from arcwise.operators.rank_analysis import measure_top_k_stability
from arcwise.operators.strong_components import label_strong_components
from arcwise.operators.triangles import count_triangles
from arcwise.plans import rankings, run_studies, table_graphs
from tests.support import assert_same_rows, make_graph


def generate_random_arcs(seed, num_vertices, num_arcs):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_arcs)
    ]


def test_strong_components_match_mutual_reachability(spark):
    cycle_arcs = [
        (start + n, start + (n + 1) % 3) for start in (40, 43, 46, 49) for n in range(3)
    ]
    arcs = [
        *generate_random_arcs(3, 40, 60),
        *cycle_arcs,
        (40, 43),
        (43, 46),
        (46, 49),
        (52, 52),
        (0, 52),
    ]
    reachable = np.eye(54, dtype=bool)
    reachable[tuple(zip(*arcs))] = True
    reachable = np.linalg.matrix_power(reachable, 54)
    expected = []
    for vertex in range(54):
        component = np.flatnonzero(reachable[vertex] & reachable[:, vertex]).tolist()
        is_internal = [dst in component for src, dst in arcs if src in component]
        expected.append(
            (
                vertex,
                component[0],
                len(component),
                bool(is_internal) and all(is_internal),
            )
        )
    assert_same_rows(
        label_strong_components(make_graph(spark, range(54), arcs)), expected
    )


@pytest.mark.usefixtures("either_join")
def test_triangle_counts_match_brute_force(spark):
    arcs = generate_random_arcs(1, 30, 120) + [(0, other) for other in range(31)]
    undirected_edges = {frozenset(arc) for arc in arcs}
    expected = []
    for vertex in range(32):
        neighbours = [
            other
            for other in range(32)
            if other != vertex and {vertex, other} in undirected_edges
        ]
        num_triangles = sum(
            set(pair) in undirected_edges for pair in combinations(neighbours, 2)
        )
        expected.append(
            (
                vertex,
                len(neighbours),
                num_triangles,
                num_triangles / max(math.comb(len(neighbours), 2), 1),
            )
        )
    assert_same_rows(count_triangles(make_graph(spark, range(32), arcs)), expected)


def test_top_k_stability_matches_reference_power_iteration(spark):
    arcs = generate_random_arcs(5, 50, 130)
    transition_matrix = np.zeros((50, 50))
    np.add.at(transition_matrix, tuple(zip(*arcs)), 1)
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    ranks, order_by_iter = np.full(50, 1 / 50), {}
    for last_iter in count(1):
        ranks, prev_ranks = 0.15 / 50 + 0.85 * ranks @ transition_matrix, ranks
        order_by_iter[last_iter] = np.argsort(-ranks.round(12), kind="stable")
        if np.linalg.norm(ranks - prev_ranks) <= 1e-3:
            break
    expected = []
    for k in (3, 12, 25, 99):
        top_k = {
            iteration: set(order[:k]) for iteration, order in order_by_iter.items()
        }
        stable_iter = min(
            i
            for i in top_k
            if all(top_k[j] == top_k[last_iter] for j in range(i, last_iter))
        )
        first_repeat_iter = min(
            (i for i in top_k if top_k[i] == top_k.get(i - 1)), default=last_iter
        )
        expected.append(
            (
                k,
                last_iter,
                stable_iter,
                first_repeat_iter,
                len(top_k[last_iter] - top_k[first_repeat_iter]),
            )
        )
    graph = make_graph(spark, range(50), arcs)
    assert_same_rows(
        measure_top_k_stability(graph, (3, 12, 25, 99), RankSettings(tol=1e-3)),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        table_graphs.strong_components,
        table_graphs.triangle_counts,
        rankings.pagerank_top_stability,
        run_studies.phase_peak_memory,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
