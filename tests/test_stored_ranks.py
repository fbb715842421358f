"""Resumed and incrementally refreshed PageRank results match an uninterrupted full run."""

import pytest

from arcwise.operators.pagerank import RankSettings, pagerank_probability
from arcwise.plans.stored_ranks import RankedGraph, pagerank_refresh, resumable_pagerank
from arcwise.storage.snapshots import current_snapshot, new_snapshot
from tests.brute_force import reference_pagerank
from tests.support import (
    assert_same_rows,
    make_graph,
    to_row_tuples,
    run_sql,
    write_tables,
)

ARCS = [(0, 1), (0, 1), (0, 2), (1, 3), (3, 0), (3, 2), (3, 3), (5, 0)]


def test_restarts_and_partial_snapshot_do_not_change_ranks(spark, tmp_path):
    graph = make_graph(spark, range(6), ARCS)
    state_dir = str(tmp_path)
    for stop_after in (1, 1, 4):
        assert (
            resumable_pagerank(graph, state_dir, 6, save_every=2, stop_after=stop_after)
            is None
        )
    with pytest.raises(InterruptedError), new_snapshot(
        spark, state_dir
    ) as partial_snapshot:
        partial_snapshot.write("values", spark.range(2))
        raise InterruptedError
    assert current_snapshot(spark, state_dir).details["iteration"] == 4

    uninterrupted = pagerank_probability(graph, RankSettings(tol=0, max_iter=6))
    for _ in range(2):
        resumed_df = resumable_pagerank(graph, state_dir, 6)
        assert_same_rows(resumed_df, uninterrupted.with_iterations("id", "rank"))


def test_resume_rejects_state_from_different_settings_or_graph(spark, tmp_path):
    graph = make_graph(spark, range(6), ARCS)
    state_dir = str(tmp_path)
    resumable_pagerank(graph, state_dir, 6, stop_after=1)
    with pytest.raises(ValueError, match="was saved by"):
        resumable_pagerank(graph, state_dir, 6, reset=0.3)
    with pytest.raises(ValueError, match="was saved by"):
        resumable_pagerank(
            make_graph(spark, range(6), [*ARCS[1:], (1, 0)]), state_dir, 6
        )


def test_refresh_is_within_error_bound_and_idempotent(spark, any_tables, tmp_path):
    ids = [
        vertex
        for (vertex,) in to_row_tuples(
            run_sql(any_tables, "SELECT id FROM graph_vertices")
        )
    ]
    old_arcs, new_arcs = (
        [
            arc
            for arc in to_row_tuples(run_sql(any_tables, f"FROM {table}"))
            if set(arc) <= set(ids)
        ]
        for table in ("graph_edges", "new_edges")
    )
    refreshed = to_row_tuples(
        pagerank_refresh(spark, any_tables, output_dir=str(tmp_path))
    )

    assert sorted(row[0] for row in refreshed) == sorted(ids)
    for column, expected in (
        (1, reference_pagerank(ids, old_arcs)),
        (2, reference_pagerank(ids, old_arcs + new_arcs)),
    ):
        assert sum(abs(row[column] - expected[row[0]]) for row in refreshed) <= 0.001
        assert sum(row[column] for row in refreshed) == pytest.approx(
            min(len(ids), 1), abs=1e-9
        )
        assert all(row[column] > 0 for row in refreshed)
    assert_same_rows(
        pagerank_refresh(spark, any_tables, output_dir=str(tmp_path)), refreshed
    )
    assert_same_rows(RankedGraph(spark, str(tmp_path)).edges(), old_arcs + new_arcs)


def test_refresh_adds_appended_arcs_and_rejects_modified_batch(spark, tmp_path):
    vertices = [(vertex, None, None, None) for vertex in range(6)]
    output_dir = str(tmp_path / "store")

    def refresh(name, new_arcs):
        tables = {
            "graph_vertices": vertices,
            "graph_edges": ARCS,
            "new_edges": new_arcs,
        }
        return pagerank_refresh(
            spark, write_tables(tmp_path / name, **tables), output_dir=output_dir
        )

    refresh("first", [(2, 4)])
    extended_batch = [(2, 4), (2, 4), (4, 5)]
    ranks = to_row_tuples(refresh("grown", extended_batch))
    expected = reference_pagerank(list(range(6)), ARCS + extended_batch)
    assert sum(abs(rank - expected[vertex]) for vertex, _, rank in ranks) <= 0.001
    with pytest.raises(ValueError, match="has lost arcs"):
        refresh("changed", [(1, 5)])
    assert_same_rows(RankedGraph(spark, output_dir).edges(), ARCS + extended_batch)
