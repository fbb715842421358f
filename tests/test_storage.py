"""Test atomic output replacement, exactly-once upserts and scratch data cleanup."""

import random
from datetime import datetime
from types import SimpleNamespace

import pytest

from arcwise.plans import rankings, table_graphs
from arcwise.session import create_small_df
from arcwise.storage.keyed_table import KeyedTable, read_keyed_table
from arcwise.storage.scratch import (
    checkpoint,
    scratch_scope,
    materialize,
    get_checkpoint_folder,
)
from arcwise.storage.snapshots import (
    current_snapshot,
    new_snapshot,
    read_output,
    superseded_versions,
)
from arcwise.streaming.memory import peak_rss_stream
from tests.support import (
    assert_same_rows,
    to_row_tuples,
    count_scanned_rows,
    list_scratch_entries,
    write_tables,
)

SCHEMA = "team long, member long, value long"


def test_interrupted_write_preserves_previous_output_and_unrelated_files(
    spark, tmp_path
):
    root = str(tmp_path)
    (tmp_path / "mine.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        read_output(spark, root, "numbers")
    for size in (1, 2):
        with new_snapshot(spark, root) as snapshot:
            snapshot.write("numbers", spark.range(size))
    with pytest.raises(InterruptedError), new_snapshot(spark, root) as snapshot:
        snapshot.write("numbers", spark.range(3))
        raise InterruptedError
    assert read_output(spark, root, "numbers").count() == 2
    assert (tmp_path / "mine.txt").read_text() == "kept"


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), new_snapshot(spark, str(tmp_path)):
        with new_snapshot(spark, str(tmp_path)) as first_to_commit:
            first_to_commit.details["writer"] = "quicker"
    assert current_snapshot(spark, str(tmp_path)).details == {"writer": "quicker"}


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_repeated_upserts_keep_latest_rows_and_compact_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["team", "member"])
    rng, expected = random.Random(5), {}
    for batch_id in range(16):
        rows = {
            (rng.randrange(6), rng.randrange(4)): batch_id for _ in range(batch_id % 5)
        }
        expected |= rows
        table.upsert(
            create_small_df(spark, [(*key, batch_id) for key in rows], SCHEMA), batch_id
        )

    actual = read_keyed_table(spark, str(tmp_path))
    assert_same_rows(actual, [(*key, value) for key, value in expected.items()])
    assert len(current_snapshot(spark, str(tmp_path)).details["layers"]) <= 6
    assert len(list(tmp_path.glob("v*"))) < 16


def test_replayed_batch_is_skipped_and_still_reports_affected_groups(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["team", "member"])
    assert to_row_tuples(table.read()) == []
    table.upsert(
        create_small_df(spark, [(1, 1, 10), (1, 2, 20), (2, 1, 30)], SCHEMA), 0
    )
    table.upsert(create_small_df(spark, [(1, 2, 21)], SCHEMA), 1)
    table.upsert(create_small_df(spark, [(2, 1, 99)], SCHEMA), 1)
    assert_same_rows(table.read(), [(1, 1, 10), (1, 2, 21), (2, 1, 30)])
    assert_same_rows(table.touched(["team"]), [(1, 1, 10), (1, 2, 21)])


def test_sparse_key_lookup_does_not_scan_full_key_range(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["team", "member"])
    table.upsert(
        spark.range(10**6).selectExpr("id div 2 AS team", "id AS member", "0L AS value")
    )
    table.upsert(create_small_df(spark, [(3, 6, 1), (499_990, 0, 1)], SCHEMA))
    affected_rows = table.touched(["team"])
    assert 0 < count_scanned_rows(affected_rows) < 50_000
    assert_same_rows(affected_rows.groupBy("team").count(), [(3, 2), (499_990, 3)])


def test_lists_superseded_versions_from_previous_runs(spark, tmp_path):
    root = str(tmp_path)
    assert superseded_versions(spark, root) == []
    for batch_id in range(6):
        reopened_table = KeyedTable(spark, root, SCHEMA, ["team", "member"])
        reopened_table.upsert(
            create_small_df(spark, [(batch_id, 0, 0)], SCHEMA), batch_id
        )
    active_layers = current_snapshot(spark, root).details["layers"]
    unused = {
        str(folder)
        for folder in tmp_path.glob("v*")
        if folder.name not in active_layers
    }
    assert set(superseded_versions(spark, root)) == unused and len(unused) == 4


def test_scratch_scope_releases_unretained_data_even_on_error(spark):
    initial_entries = list_scratch_entries(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        with scratch_scope() as retain:
            retained_df = retain(materialize(checkpoint(spark.range(3))))
        assert (
            len(list_scratch_entries(spark) - initial_entries) == 1
            and retained_df.count() == 3
        )
        raise InterruptedError
    assert list_scratch_entries(spark) <= initial_entries


@pytest.mark.parametrize(
    "job", [table_graphs.hop_distances, rankings.pagerank_by_degree]
)
def test_iterative_job_cleans_up_intermediate_data(spark, awkward_tables, job):
    initial_entries = list_scratch_entries(spark)
    result = job(spark, awkward_tables)
    assert (
        len(list_scratch_entries(spark) - initial_entries) == 1 and not result.isEmpty()
    )


def test_micro_batch_with_large_tick_cleans_up_scratch_data(spark, tmp_path):
    now = datetime(2025, 1, 1)
    run = (1, 1, "load", "graph", 0.15, 0.01, None, None, None, None, 0.1, 0, now, 0)
    samples = [(1, 0, pid, pid // 20, 1, now) for pid in range(400)]
    data_dir = write_tables(tmp_path / "in", bench_runs=[run], process_samples=samples)
    initial_entries = list_scratch_entries(spark)
    peaks = peak_rss_stream(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert (
        to_row_tuples(peaks) == [(1, 400, 1)]
        and list_scratch_entries(spark) <= initial_entries
    )
