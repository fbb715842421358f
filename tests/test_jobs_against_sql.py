"""Test that every job expressible in SQL matches its reference query."""

import pytest

from arcwise.plans import (
    csr_graphs,
    csr_graphs_sql,
    rankings,
    rankings_sql,
    run_studies,
    run_studies_sql,
    runs,
    runs_sql,
    stored_ranks,
    table_graphs,
    table_graphs_sql,
)
from arcwise.storage import files
from arcwise.streaming import degrees, final_results_sql, memory, run_status
from tests.support import assert_matches_sql, physical_plan

SQL_BY_JOB = {
    csr_graphs.read_graph_metadata: csr_graphs_sql.DECLARED_SIZE,
    csr_graphs.csr_vertices: csr_graphs_sql.DECLARED_VERTICES,
    csr_graphs.csr_ranges: csr_graphs_sql.RANGES,
    csr_graphs.csr_edges: csr_graphs_sql.DECODED_ARCS,
    csr_graphs.csr_export_tables: csr_graphs_sql.DECODED_ARCS,
    csr_graphs.graph_load_profile: csr_graphs_sql.LOAD_PROFILE,
    csr_graphs.csr_pagerank_pregel: csr_graphs_sql.PREGEL_RANKS,
    csr_graphs.csr_pagerank_delta: csr_graphs_sql.DELTA_RANKS,
    csr_graphs.csr_pagerank_fixed: csr_graphs_sql.FIXED_RANKS,
    csr_graphs.csr_pagerank_probability: csr_graphs_sql.PROBABILITY_RANKS,
    csr_graphs.pagerank_summary: csr_graphs_sql.DELTA_SUMMARY,
    csr_graphs.csr_vertex_roles: csr_graphs_sql.VERTEX_ROLES,
    csr_graphs.degree_distribution: csr_graphs_sql.DEGREE_HISTOGRAM,
    csr_graphs.csr_validate: csr_graphs_sql.VIOLATION_COUNTS,
    csr_graphs.csr_transpose: csr_graphs_sql.TRANSPOSED_ARRAYS,
    table_graphs.graph_counts: table_graphs_sql.GRAPH_COUNTS,
    table_graphs.graph_tables_load: table_graphs_sql.LOAD_COUNTS,
    table_graphs.vertex_degrees: table_graphs_sql.VERTEX_DEGREES,
    table_graphs.degree_summary: table_graphs_sql.DEGREE_SUMMARY,
    table_graphs.out_degree_vertices: table_graphs_sql.OUT_DEGREES,
    table_graphs.graph_symmetry_audit: table_graphs_sql.ASYMMETRIC_PAIRS,
    table_graphs.edges_to_csr: table_graphs_sql.ENCODED_ARRAYS,
    table_graphs.neighbor_messages: table_graphs_sql.RECEIVED_POSTS,
    table_graphs.smoothed_activity: table_graphs_sql.SMOOTHED_ACTIVITY,
    table_graphs.connected_components: table_graphs_sql.COMPONENTS,
    table_graphs.hop_distances: table_graphs_sql.HOP_DISTANCES,
    rankings.tables_pagerank_pregel: rankings_sql.RANKED_SOURCES,
    rankings.pagerank_edge_weights: rankings_sql.EDGE_WEIGHTS,
    rankings.pagerank_top_vertices: rankings_sql.TOP_MEMBERS,
    rankings.pagerank_undirected: rankings_sql.UNDIRECTED_RANKS,
    rankings.pagerank_copurchase: rankings_sql.COPURCHASE_RANKS,
    rankings.pagerank_personalized: rankings_sql.PERSONALIZED_RANKS,
    rankings.pagerank_reset_sweep: rankings_sql.RANKS_BY_RESET,
    rankings.pagerank_by_degree: rankings_sql.RANK_BY_DEGREE,
    rankings.pagerank_variant_agreement: rankings_sql.VARIANT_DISTANCES,
    rankings.pagerank_convergence_trace: rankings_sql.CONVERGENCE_TRACE,
    rankings.pagerank_tolerance_sweep: rankings_sql.TOLERANCE_COSTS,
    stored_ranks.pagerank_resume: rankings_sql.RANKS_AFTER_TWELVE_STEPS,
    runs.process_tree_rss: runs_sql.TREE_TOTALS,
    runs.peak_rss: runs_sql.PEAKS,
    runs.run_payloads: runs_sql.PAYLOAD_FIELDS,
    runs.failed_runs: runs_sql.FAILURES,
    runs.run_records: runs_sql.RECORDS,
    runs.run_records_csv: runs_sql.RECORD_COLUMNS,
    runs.batch_summary: runs_sql.BATCH_SUMMARY,
    runs.benchmark_publish: runs_sql.PUBLISHED_METRICS,
    run_studies.engine_statistics: run_studies_sql.ENGINE_STATISTICS,
    run_studies.engine_head_to_head: run_studies_sql.BASELINE_COMPARISON,
    run_studies.memory_limit_tradeoff: run_studies_sql.MEMORY_LIMIT_TRADEOFF,
    run_studies.smallest_sufficient_heap: run_studies_sql.HEAP_REQUIREMENTS,
    run_studies.phase_breakdown: run_studies_sql.PHASE_BREAKDOWN,
    run_studies.rerun_regressions: run_studies_sql.RERUN_RATIOS,
    run_studies.payload_count_audit: run_studies_sql.COUNT_MISMATCHES,
    run_studies.runtime_scaling_fit: run_studies_sql.TIME_SCALING,
    memory.peak_rss_stream: final_results_sql.PEAK_MEMORY,
    memory.memory_timeline_stream: final_results_sql.MEMORY_TIMELINE,
    run_status.run_status_stream: final_results_sql.RUN_STATUS,
    degrees.degrees_stream: final_results_sql.DEGREES_WITH_NEW_ARCS,
}

# Jobs that use a different code path when a table exceeds the broadcast threshold.
SIZE_DEPENDENT_JOBS = [
    csr_graphs.csr_pagerank_probability,
    csr_graphs.csr_validate,
    csr_graphs.csr_transpose,
    table_graphs.graph_tables_load,
    table_graphs.edges_to_csr,
    table_graphs.neighbor_messages,
    table_graphs.connected_components,
    rankings.pagerank_edge_weights,
    runs.batch_summary,
    run_studies.engine_head_to_head,
    run_studies.payload_count_audit,
    degrees.degrees_stream,
]


def assert_no_nested_loop(df) -> None:
    plan = physical_plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.fixture(autouse=True)
def stored_frames_have_no_nested_loop(spark, monkeypatch):
    """Check each plan before a write or checkpoint, since materialization reduces it to a scan."""

    def with_plan_check(store_fn):
        def check_and_store(df, *args):
            assert_no_nested_loop(df)
            return store_fn(df, *args)

        return check_and_store

    for target, name in ((files, "write_table"), (type(spark.range(0)), "checkpoint")):
        monkeypatch.setattr(target, name, with_plan_check(getattr(target, name)))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, any_tables, job):
    result = job(spark, any_tables)
    assert_matches_sql(result, any_tables, SQL_BY_JOB[job])
    assert_no_nested_loop(result)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_reference_sql_without_broadcasts(spark, small_tables, job):
    assert_matches_sql(job(spark, small_tables), small_tables, SQL_BY_JOB[job])
