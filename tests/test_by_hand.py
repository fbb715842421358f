"""Test jobs against hand-computed results and analytical solutions on small synthetic tables."""

import json
import math
from datetime import datetime, timedelta

import pytest

from arcwise.plans import csr_graphs, rankings, run_studies, runs, table_graphs
from tests.support import assert_same_rows, to_row_tuples, write_tables

GIB = 1024**3
START = datetime(2025, 1, 1)
SECOND_SAMPLE_OFFSET = timedelta(seconds=2)

# Run ID, batch, engine, graph, reader memory limit, heap size, exit code, peak RSS in GiB.
RUNS = [
    (1, 1, "native", "small", None, None, 0, 2),
    (2, 1, "pregel", "small", None, "8g", 0, 6),
    (3, 2, "native", "small", "1GB", None, 0, 1),
    (4, 2, "pregel", "small", None, "4096M", 1, 4),
    (5, 3, "pregel", "small", None, "8g", 0, 8),
    (6, 4, "native", "large", None, None, 0, 3),
    (7, 4, "pregel", "large", None, "huge", -9, None),
]
PAYLOADS = {
    1: {"total_seconds": 10, "load_seconds": 2, "build_seconds": 0},
    2: {"total_seconds": 40, "score_count": 9},
    3: {"total_seconds": 10, "load_seconds": 6},
    5: {"total_seconds": 60, "score_count": 11},
    6: {"total_seconds": 100, "prepare_seconds": 2, "build_seconds": 22},
    7: {"count_seconds": -1},
}

# Vertices 1 and 2 link to sink vertex 3, and vertex 4 is isolated. From iteration 2 onward, the
# unnormalized rank is (1 + 2 * 0.85) * 0.15 / 4 for vertex 3 and 0.15 / 4 for all others.
LOW, HIGH = 1 / 5.7, 2.7 / 5.7

EXPECTED_ROWS_BY_JOB = {
    csr_graphs.degree_distribution: [
        *(("out", 0, 1, 3), ("out", 1, 1, 2), ("out", 2, 1, 1)),
        *(("in", 0, 1, 3), ("in", 1, 1, 2), ("in", 2, 1, 1)),
        ("total", 2, 3, 3),
    ],
    csr_graphs.csr_transpose: [
        *(("indptr", pos, value) for pos, value in enumerate([0, 0, 1, 3])),
        *(("indices", pos, value) for pos, value in enumerate([0, 0, 1])),
    ],
    table_graphs.graph_symmetry_audit: [(1, 3, 2, 0), (2, 3, 1, 0)],
    table_graphs.neighbor_messages: [(3, 3, 60, 40, 20.0)],
    rankings.pagerank_top_vertices: [
        (1, 3, "c", 3, HIGH),
        (2, 1, "a", 0, LOW),
        (3, 2, "b", 0, LOW),
        (4, 4, None, 0, LOW),
    ],
    rankings.pagerank_personalized: [
        (1, 1 / 1.85),
        (2, 0.0),
        (3, 0.85 / 1.85),
        (4, 0.0),
    ],
    rankings.pagerank_reset_sweep: [
        (
            reset_prob,
            vertex,
            (3 - 2 * reset_prob if vertex == 3 else 1) / (6 - 2 * reset_prob),
        )
        for reset_prob in (0.05, 0.15, 0.3, 0.5)
        for vertex in (1, 2, 3, 4)
    ],
    rankings.pagerank_by_degree: [(0, 3, 0, 3 * LOW, LOW), (2, 1, 3, HIGH, HIGH)],
    rankings.pagerank_variant_agreement: [
        *(
            (a, b, 4, 0.0, 0.0)
            for a, b in (("delta", "fixed"), ("delta", "probability"))
        ),
        ("fixed", "probability", 4, 0.0, 0.0),
        *((a, "pregel", 2, 2 * (HIGH + LOW), HIGH) for a in ("delta", "fixed")),
        ("pregel", "probability", 2, 2 * (HIGH + LOW), HIGH),
    ],
    rankings.pagerank_convergence_trace: [
        (1, 0.2125, 0.425, 4, 0.575, 0.5),
        (2, 0.36125, 0.36125, 1, 0.21375, 0.13875),
        *((iteration, 0.0, 0.0, 0, 0.21375, 0.13875) for iteration in range(3, 16)),
    ],
    rankings.pagerank_tolerance_sweep: [
        (norm, tol, 3, True, 0.0)
        for norm in ("max", "l1", "l2")
        for tol in (0.01, 0.001, 0.0001)
    ],
    runs.peak_rss: [
        *((run[0], run[7] * GIB, 2, 1, 100, run[7] * GIB - 100) for run in RUNS[:6]),
        (7, 0, 0, None, 0, 0),
    ],
    runs.failed_runs: [
        (4, 2, "pregel", 1, "out_of_memory", 1),
        (7, 4, "pregel", -9, "signal", None),
    ],
    runs.batch_summary: [
        (1, 1, "native", "ok", "2.00 GiB", "10.00s", 0),
        (2, 1, "pregel", "ok", "6.00 GiB", "40.00s", 0),
        (3, 2, "native", "ok", "1.00 GiB", "10.00s", 1),
        (4, 2, "pregel", "failed", "4.00 GiB", "n/a", 1),
        (5, 3, "pregel", "ok", "8.00 GiB", "60.00s", 0),
        (6, 4, "native", "ok", "3.00 GiB", "100.00s", 1),
        (7, 4, "pregel", "failed", "0.00 B", "n/a", 1),
    ],
    runs.benchmark_publish: [
        ("small", "native", 3, "ok", 1.0, 6.0, 10.0),
        ("small", "pregel", 5, "ok", 8.0, None, 60.0),
        ("large", "native", 6, "ok", 3.0, 2.0, 100.0),
        ("large", "pregel", 7, "failed", 0.0, None, None),
    ],
    run_studies.engine_statistics: [
        ("small", "native", 2, 0, 2 * GIB, 1.5 * GIB, 10.0),
        ("small", "pregel", 3, 1, 8 * GIB, 7.0 * GIB, 50.0),
        ("large", "native", 1, 0, 3 * GIB, 3.0 * GIB, 100.0),
        ("large", "pregel", 1, 1, None, None, None),
    ],
    run_studies.engine_head_to_head: [(2, 1, "pregel", 1, 3.0, 4.0)],
    run_studies.memory_limit_tradeoff: [
        ("small", "default", 1, 2.0 * GIB, 2.0, 1.0, 1.0),
        ("small", "1gb", 1, 1.0 * GIB, 6.0, 0.5, 3.0),
    ],
    run_studies.smallest_sufficient_heap: [
        ("small", "pregel", 2, 1, 8 * GIB, 4 * GIB, 8 * GIB)
    ],
    run_studies.phase_breakdown: [
        ("native", "load", 2, 8.0, 4.0, 0.25),
        ("native", "prepare", 1, 2.0, 2.0, 2 / 32),
        ("native", "build", 2, 22.0, 11.0, 22 / 32),
    ],
    run_studies.phase_peak_memory: [
        (1, "load", "native", 1, 500, 500.0, False),
        (1, "build", "native", 0, None, None, False),
        (3, "load", "native", 2, GIB, GIB / 2 + 250, True),
        (6, "prepare", "native", 1, 500, 500.0, False),
        (6, "build", "native", 1, 3 * GIB, 3.0 * GIB, True),
    ],
    run_studies.rerun_regressions: [(5, 60.0, 1, 40.0, 1.5, True)],
    run_studies.payload_count_audit: [(5, "score_count", 11, 10)],
    run_studies.runtime_scaling_fit: [("native", 3, 0.0, 0.5, 0.0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    records = []
    samples = []
    logs = [(4, 1, "java.lang.OutOfMemoryError")]
    for (
        run_id,
        batch_id,
        engine,
        graph,
        memory_limit,
        heap_size,
        exit_code,
        peak_gib,
    ) in RUNS:
        start_ts = START + timedelta(days=run_id)
        settings = (0.15, 0.01, None, memory_limit, heap_size, None, 0.1)
        records.append(
            (run_id, batch_id, engine, graph, *settings, 50, start_ts, exit_code)
        )
        if peak_gib:
            samples += [
                (run_id, 0, 50, 1, 500, start_ts),
                (run_id, 1, 50, 1, 100, start_ts + SECOND_SAMPLE_OFFSET),
            ]
            samples += [
                (run_id, 1, 51, 50, peak_gib * GIB - 100, start_ts),
                (run_id, 1, 99, 1, GIB, start_ts),
            ]
        if payload := PAYLOADS.get(run_id):
            logs.append((run_id, 2, f"RESULT_JSON={json.dumps(payload)}"))
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        graph_metadata=[(0, 3, 3, True)],
        csr_indptr=enumerate([0, 2, 3, 3]),
        csr_indices=enumerate([1, 2, 2]),
        graph_vertices=zip(
            [1, 2, 3, 4], [*"abc", None], [10, 40, 5, None], [True, *[None] * 3]
        ),
        graph_edges=[(1, 3), (1, 3), (2, 3), (None, 4)],
        graph_catalog=[("small", 10, 100, True), ("large", 1000, 10_000, True)],
        bench_runs=records,
        process_samples=samples,
        run_logs=logs,
    )


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_job_matches_hand_computed_rows(spark, tables, job):
    assert_same_rows(job(spark, tables), EXPECTED_ROWS_BY_JOB[job])


def test_undirected_pagerank_matches_analytical_solution(spark, tables):
    # On path 1-3-2 with r = 0.15 / 4, center rank m = r + 1.7 e and endpoint rank e = r + 0.425 m.
    isolated_rank = 0.15 / 4
    center_rank = 2.7 * isolated_rank / (1 - 1.7 * 0.425)
    end_rank = isolated_rank + 0.425 * center_rank
    expected = {
        1: (1, end_rank),
        2: (1, end_rank),
        3: (2, center_rank),
        4: (0, isolated_rank),
    }
    for vertex, degree, rank, _ in to_row_tuples(
        rankings.pagerank_undirected(spark, tables)
    ):
        expected_degree, raw_rank = expected.pop(vertex)
        assert degree == expected_degree
        assert math.isclose(
            rank, raw_rank / (2 * end_rank + center_rank + isolated_rank), abs_tol=1e-4
        )
    assert not expected
