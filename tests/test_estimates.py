"""Test that estimates meet their error bounds and models beat a constant on held-out runs."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arcwise.operators.run_models import estimate_heap_risk, forecast_peak_memory
from arcwise.plans import csr_graphs, run_studies, table_graphs
from arcwise.plans.csr_graphs_sql import CSR_GRAPH, RANGES
from arcwise.plans.runs_sql import RUN_METRICS_CTES
from arcwise.plans.table_graphs_sql import MEMBER_GRAPH
from tests import brute_force
from tests.support import assert_same_rows, to_row_tuples, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return to_row_tuples(run_sql(data_dir, sql))


def fetch_graph(data_dir: str, ctes: str) -> tuple[list[int], list[tuple]]:
    ids = [
        vertex
        for (vertex,) in fetch_rows(data_dir, f"WITH {ctes} SELECT id FROM vertices")
    ]
    return ids, fetch_rows(data_dir, f"WITH {ctes} FROM arcs")


def assert_quantiles(
    estimates, pairs: list[tuple], quantiles: list[float], rank_error: float
) -> None:
    values_by_key = defaultdict(list)
    for key, value in pairs:
        values_by_key[key].append(value)
    rows = sorted(to_row_tuples(estimates))
    assert [row[:2] for row in rows] == [
        (key, q) for key in sorted(values_by_key) for q in quantiles
    ]
    for key, q, count, estimate in rows:
        values = values_by_key[key]
        assert count == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (q + rank_error) * count + 1
        assert (
            sum(value <= estimate for value in values) >= (q - rank_error) * count - 1
        )


def test_degree_quantiles(spark, tables):
    degrees = fetch_rows(
        tables,
        f"""SELECT 'out', stop_idx - start_idx FROM ({RANGES})
            UNION ALL SELECT 'in', count(*) FROM csr_indices GROUP BY target""",
    )
    estimates = csr_graphs.degree_quantiles_approx(spark, tables)
    assert_quantiles(estimates, degrees, [0.5, 0.9, 0.99, 0.999], 0.0005)


def test_memory_quantiles(spark, tables):
    rss_totals = fetch_rows(
        tables,
        f"WITH RECURSIVE {RUN_METRICS_CTES} SELECT engine, total FROM totals JOIN runs USING (run_id)",
    )
    estimates = run_studies.rss_quantiles_approx(spark, tables)
    assert_quantiles(estimates, rss_totals, [0.5, 0.9, 0.99], 0.002)


def test_finds_all_hubs_with_exact_counts(spark, tables):
    counts = Counter(
        target for (target,) in fetch_rows(tables, "SELECT target FROM csr_indices")
    )
    n_edges = counts.total()
    hubs = [
        (target, count, n_edges)
        for target, count in counts.items()
        if count * 1000 >= n_edges
    ]
    assert_same_rows(csr_graphs.hub_targets_approx(spark, tables), hubs)


def test_approx_graph_size_is_within_tolerance(spark, tables):
    edges = [
        edge for edge in fetch_rows(tables, "FROM graph_edges") if None not in edge
    ]
    sources = {src for src, _ in edges}
    endpoints = {vertex for edge in edges for vertex in edge}
    undirected_edges = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    ((count, *estimates),) = to_row_tuples(
        table_graphs.graph_size_approx(spark, tables)
    )
    assert count == len(edges)
    assert estimates == pytest.approx(
        [len(s) for s in (sources, endpoints, set(edges), undirected_edges)], rel=0.05
    )


def test_approx_top_pagerank_is_within_tolerance(spark, tables):
    expected = brute_force.reference_pagerank(*fetch_graph(tables, CSR_GRAPH))
    top_ranks = dict(to_row_tuples(csr_graphs.pagerank_top_approx(spark, tables)))
    assert len(top_ranks) == min(20, len(expected))
    assert top_ranks == pytest.approx(
        {v: expected[v] for v in top_ranks}, rel=0.1, abs=0.0005
    )
    cutoff = min((expected[v] for v in top_ranks), default=0)
    assert all(
        expected[v] <= 1.1 * cutoff + 0.0005 for v in expected.keys() - top_ranks.keys()
    )


def test_approx_reach_is_within_tolerance(spark, tables):
    expected = brute_force.exact_reach(*fetch_graph(tables, MEMBER_GRAPH), hops=3)
    estimates = dict(to_row_tuples(table_graphs.reach_approx(spark, tables)))
    assert estimates == pytest.approx(expected, rel=0.5)
    assert sum(
        abs(estimates[v] - n) > 0.15 * n for v, n in expected.items()
    ) <= 0.05 * len(expected)


def split_train_test_by_start_time(
    data_dir: str, label_expr: str, condition: str
) -> tuple[list, dict]:
    runs = fetch_rows(
        data_dir,
        f"""WITH RECURSIVE {RUN_METRICS_CTES}
            SELECT run_id, {label_expr}, started_at < '{run_studies.TRAINING_END}'
            FROM runs JOIN graph_catalog USING (db) WHERE {condition}""",
    )
    train_labels = [label for _, label, is_train in runs if is_train]
    return train_labels, {
        run_id: label for run_id, label, is_train in runs if not is_train
    }


def test_memory_forecast_halves_constant_baseline_error(spark, medium_tables):
    train_labels, test_labels = split_train_test_by_start_time(
        medium_tables, "peak", "returncode = 0 AND peak > 0"
    )
    forecasts = to_row_tuples(run_studies.peak_memory_forecast(spark, medium_tables))
    assert {run_id: actual for run_id, actual, _ in forecasts} == test_labels
    baseline = statistics.geometric_mean(train_labels)
    error = sum(abs(math.log(predicted / actual)) for _, actual, predicted in forecasts)
    assert error <= 0.5 * sum(
        abs(math.log(baseline / actual)) for actual in test_labels.values()
    )


def test_heap_risk_model_outperforms_base_rate(spark, medium_tables):
    oom_expr = "returncode <> 0 AND oom_line_no IS NOT NULL"
    train_labels, test_labels = split_train_test_by_start_time(
        medium_tables, oom_expr, "driver_memory IS NOT NULL"
    )
    risks = to_row_tuples(run_studies.heap_failure_risk(spark, medium_tables))
    assert {run_id: label for run_id, label, _ in risks} == test_labels
    base_rate = statistics.mean(train_labels)
    error = sum((risk - label) ** 2 for _, label, risk in risks)
    assert error <= 0.6 * sum(
        (base_rate - label) ** 2 for label in test_labels.values()
    )


@pytest.mark.parametrize("training_end", ["2025-03-01 12:00:30", "2025-03-01 12:04:00"])
def test_predictions_are_valid_with_small_training_set(
    spark, awkward_tables, training_end
):
    forecasts = run_studies.peak_memory_forecast(
        spark, awkward_tables, training_end=training_end
    )
    risks = run_studies.heap_failure_risk(
        spark, awkward_tables, training_end=training_end
    )
    assert {0 < predicted < math.inf for *_, predicted in to_row_tuples(forecasts)} == {
        True
    }
    assert {0 <= risk <= 1 for *_, risk in to_row_tuples(risks)} == {True}


@pytest.mark.parametrize(
    "model", [run_studies.peak_memory_forecast, run_studies.heap_failure_risk]
)
def test_models_return_no_rows_without_training_data(spark, awkward_tables, model):
    assert model(spark, awkward_tables, training_end="2020-01-01").isEmpty()


def test_models_are_accurate_across_many_engines(spark):
    # Synthetic runs for 20 engines, each with a different memory usage profile.
    runs = spark.range(1200).selectExpr(
        "id AS run_id",
        "string(id % 20) AS engine",
        "bigint(1e5 * pow(1.6, id div 20 * 7 % 20)) AS n_edges",
        "n_edges div 10 AS n_nodes",
        "'8g' AS driver_memory",
        "'' AS db_memory_limit",
        "bigint((1 + id % 20) * 50 * pow(n_edges, 0.8 + id % 20 / 100)) AS peak_rss_bytes",
        "peak_rss_bytes > 1e9 AS out_of_memory",
    )
    is_train = F.col("run_id") < 1000
    forecasts = to_row_tuples(forecast_peak_memory(runs, is_train))
    risks = to_row_tuples(estimate_heap_risk(runs, is_train))
    assert len(forecasts) == len(risks) == 200
    assert all(0.95 < predicted / actual < 1.05 for _, actual, predicted in forecasts)
    for engine in range(20):
        squared_errors = [
            (risk - label) ** 2
            for run_id, label, risk in risks
            if run_id % 20 == engine
        ]
        assert statistics.mean(squared_errors) < 0.05
