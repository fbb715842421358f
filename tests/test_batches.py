"""Tests for engine metrics reporting and the engine, export and validate CLI commands."""

import json
import time

import pytest

from arcwise import cli
from arcwise.storage.snapshots import read_output
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def graph_tables(spark, tmp_path) -> str:
    """Write a triangle graph with one pendant vertex, storing each edge in both directions."""
    return write_tables(
        tmp_path / "graph",
        graph_metadata=[(0, 4, 8, False)],
        csr_indptr=enumerate([0, 2, 4, 7, 8]),
        csr_indices=enumerate([1, 2, 0, 2, 0, 1, 3, 2]),
    )


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_engine_prints_one_sorted_json_line_and_writes_output(
    spark, command, graph_tables, tmp_path, capsys
):
    output_dir = tmp_path / "ranks"
    command(
        "engine",
        "delta",
        "--source",
        graph_tables,
        "--max-iter",
        2,
        "--output",
        output_dir,
    )
    (line,) = capsys.readouterr().out.splitlines()
    payload = json.loads(line.removeprefix("RESULT_JSON="))
    assert list(payload) == sorted(payload)
    assert {"edge_path", "vertex_path", "prepare_seconds", "pagerank_seconds"} <= set(
        payload
    )
    assert [
        payload[key] for key in ("iterations", "score_count", "result_edge_count")
    ] == [2, 4, 8]
    weight_sums = (
        read_output(spark, str(output_dir), "edges").groupBy("src").sum("weight")
    )
    assert_same_rows(weight_sums, [(vertex, 1.0) for vertex in range(4)])


def test_export_and_validate_commands(
    command, graph_tables, awkward_tables, tmp_path, capsys
):
    assert (
        command("export", "--source", graph_tables, "--output", tmp_path / "tables")
        == 0
    )
    assert json.loads(capsys.readouterr().out)["n_edges"] == 8
    assert command("validate", "--source", graph_tables) == 0
    assert command("validate", "--source", awkward_tables) == 1
