"""Streaming results match batch results regardless of arrival order or job restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arcwise.sources.tables import read_table, stream_table
from arcwise.storage.keyed_table import KeyedTable, read_keyed_table
from arcwise.streaming import final_results_sql as sql
from arcwise.streaming.degrees import DegreeTable, degrees_stream
from arcwise.streaming.memory import memory_timeline_stream, peak_rss_stream
from arcwise.streaming.run_status import run_status_stream
from arcwise.streaming.scenario_board import scenario_board_stream
from tests import brute_force
from tests.support import assert_same_rows, to_row_tuples, run_sql

NUM_BATCHES = 3

# Maps each job to (static tables, streaming tables, SQL for the expected final result).
STREAM_CASES = {
    peak_rss_stream: (["bench_runs"], ["process_samples"], sql.PEAK_MEMORY),
    memory_timeline_stream: (["bench_runs"], ["process_samples"], sql.MEMORY_TIMELINE),
    run_status_stream: ([], ["bench_runs", "run_logs"], sql.RUN_STATUS),
    degrees_stream: (["graph_edges"], ["new_edges"], sql.DEGREES_WITH_NEW_ARCS),
    scenario_board_stream: ([], ["result_files"], None),
}


def compute_expected_board(data_dir: str) -> list[tuple]:
    return brute_force.scenario_board(
        to_row_tuples(run_sql(data_dir, "FROM result_files"))
    )


def write_input_batch(
    source_dir: str, input_dir: Path, table: str, batch_index: int
) -> None:
    """Write a random subset of a table's rows to its streaming input directory."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(table).sample(range(rows.num_rows), rows.num_rows)
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    # Write, then rename atomically, so a running query never reads a partial file.
    pq.write_table(
        rows.take(shuffled_indices[batch_index::NUM_BATCHES]), input_dir / "upload"
    )
    (input_dir / "upload").rename(table_dir / f"{batch_index}.parquet")


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, small_tables, tmp_path, job
):
    static_tables, streaming_tables, expected_sql = STREAM_CASES[job]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    for table in static_tables:
        shutil.copy(f"{small_tables}/{table}.parquet", input_dir)

    original_upsert = KeyedTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise InterruptedError("stopped before the batch was recorded as done")

    for batch_index in range(NUM_BATCHES):
        for table in streaming_tables:
            write_input_batch(small_tables, input_dir, table, batch_index)
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(KeyedTable, "upsert", upsert_then_crash)
                job(spark, str(input_dir), output_dir=output_dir)
        else:
            result_df = job(spark, str(input_dir), output_dir=output_dir)
            assert not result_df.isEmpty()

    expected = (
        run_sql(small_tables, expected_sql)
        if expected_sql
        else compute_expected_board(small_tables)
    )
    assert_same_rows(result_df, expected)
    assert_same_rows(job(spark, str(input_dir), output_dir=output_dir), expected)


def test_running_query_publishes_after_every_file(spark, small_tables, tmp_path):
    write_input_batch(small_tables, tmp_path, "new_edges", 0)
    new_edges_stream = stream_table(spark, str(tmp_path), "new_edges", batch_bytes=1)
    existing_edges_df = read_table(spark, small_tables, "graph_edges")
    query = DegreeTable(
        existing_edges_df, new_edges_stream, str(tmp_path / "output")
    ).start()
    degree_sums = []
    try:
        for batch_index in range(1, NUM_BATCHES):
            write_input_batch(small_tables, tmp_path, "new_edges", batch_index)
            query.processAllAvailable()
            published_df = read_keyed_table(spark, str(tmp_path / "output" / "result"))
            degree_sums += published_df.groupBy().sum("degree").first()
        assert (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            == NUM_BATCHES
        )
    finally:
        query.stop()
    assert degree_sums[0] < degree_sums[1]
    assert_same_rows(published_df, run_sql(small_tables, sql.DEGREES_WITH_NEW_ARCS))


def test_scenario_board_counts_all_file_types(spark, any_tables):
    assert_same_rows(
        scenario_board_stream(spark, any_tables), compute_expected_board(any_tables)
    )
