"""Tests for decoding, encoding, validating, exporting and importing CSR graphs."""

import hashlib
import inspect

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arcwise.operators import csr as arrays
from arcwise.operators.csr_checks import find_violations
from arcwise.operators.graph import (
    arc_endpoints,
    degree_summary,
    graph_from_tables,
    with_out_degree,
)
from arcwise.operators.sizing import BROADCAST_SETTING
from arcwise.plans import csr_graphs
from arcwise.plans.table_graphs import graph_tables_load
from arcwise.session import session_settings, create_small_df
from arcwise.sources import graph_files
from arcwise.sources.tables import SCHEMAS
from arcwise.sources.unsigned_arrays import ingest_arrays
from arcwise.storage.snapshots import current_snapshot, read_output
from tests.support import (
    assert_same_rows,
    make_csr,
    make_graph,
    physical_plan,
    to_row_tuples,
    write_tables,
)

INDPTR = [0, 3, 4, 4, 7, 7, 8]
INDICES = [1, 1, 2, 3, 0, 2, 3, 0]
ARCS = [(0, 1), (0, 1), (0, 2), (1, 3), (3, 0), (3, 2), (3, 3), (5, 0)]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("bucket_bits", [0, 1, 10])
def test_decoding_preserves_edges_for_any_bucket_size(spark, bucket_bits):
    csr = make_csr(spark, INDPTR, INDICES)
    edges = arrays.csr_to_edges(csr.indptr, csr.indices, bucket_bits)
    assert_same_rows(edges, ARCS)
    assert "NestedLoopJoin" not in physical_plan(edges)


def test_graph_without_edges_preserves_vertices(spark):
    graph = arrays.graph_from_csr(make_csr(spark, [0, 0, 0], []))
    assert_same_rows(graph.vertices, [(0,), (1,)])
    assert to_row_tuples(degree_summary(graph.edges)) == [(0, 0)]


POSITIONS = st.integers(-3, 70) | st.sampled_from([2**40, -(2**50)])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(POSITIONS, POSITIONS, min_size=3, max_size=12),
    st.dictionaries(POSITIONS, st.integers(0, 5), min_size=5, max_size=60),
)
def test_decoding_arbitrary_arrays_matches_range_join(spark, offsets, targets):
    sorted_offsets = sorted(offsets.items())
    expected = [
        (src, target)
        for (src, start), (_, stop) in zip(sorted_offsets, sorted_offsets[1:])
        for pos, target in targets.items()
        if start <= pos < stop
    ]
    indptr = create_small_df(spark, offsets.items(), SCHEMAS["csr_indptr"])
    indices = create_small_df(spark, targets.items(), SCHEMAS["csr_indices"])
    assert_same_rows(arrays.csr_to_edges(indptr, indices), expected)


@pytest.mark.parametrize("indptr", [[2, 2, 5, 7], [-9, 3, 99], [0, 6, 4, 8], [20, 30]])
def test_csr_degrees_match_degrees_from_decoded_edges(spark, indptr):
    csr = make_csr(spark, indptr, INDICES)
    decoded = arc_endpoints(arrays.csr_to_edges(csr.indptr, csr.indices))
    direct = arrays.csr_arc_endpoints(csr.indptr, csr.indices).fillna(0)
    assert_same_rows(
        *(df.groupBy("id").sum("out_degree", "in_degree") for df in (direct, decoded))
    )


def test_ranges_span_blocks_without_single_partition_shuffle(spark):
    indptr = spark.range(-5000, 9000).selectExpr("id AS pos", "id * 3 AS ptr")
    ranges = arrays.csr_ranges(indptr)
    assert_same_rows(
        ranges, [(pos, 3 * pos, 3 * pos + 3) for pos in range(-5000, 8999)]
    )
    assert "SinglePartition" not in physical_plan(ranges)


@pytest.mark.usefixtures("no_broadcast")
def test_decoding_high_degree_vertex_avoids_partition_skew(spark):
    indptr = create_small_df(
        spark, enumerate([0, 10, 599_990, 600_000]), SCHEMAS["csr_indptr"]
    )
    indices = spark.range(600_000).selectExpr("id AS pos", "id AS target")
    edges = arrays.csr_to_edges(indptr, indices, bucket_bits=2)
    assert_same_rows(edges.groupBy("src").count(), [(0, 10), (1, 599_980), (2, 10)])
    partition_sizes = [
        count
        for _, count in to_row_tuples(edges.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.2 * 600_000 / spark.sparkContext.defaultParallelism


def test_csr_round_trip_preserves_valid_edges(spark, tmp_path):
    valid_edges = [(2**40, -7), (2**40, -7), (-7, -7), (5, 2**40)]
    graph = make_graph(spark, [5, -7, 2**40, 9], [*valid_edges, (5, 6), (None, 5)])
    _, id_mapping = graph_files.write_csr(*arrays.graph_to_csr(graph), str(tmp_path))

    stored_csr = graph_files.read_csr(spark, str(tmp_path))
    original_ids = dict(to_row_tuples(id_mapping))
    decoded = to_row_tuples(arrays.graph_from_csr(stored_csr).edges)
    assert_same_rows(
        [(original_ids[src], original_ids[dst]) for src, dst in decoded], valid_edges
    )
    assert arrays.declared_size(stored_csr.metadata) == (4, 4, True)
    assert find_violations(stored_csr).isEmpty()


def test_violations_report_rule_and_position(spark):
    # These synthetic arrays are deliberately corrupt.
    violations = find_violations(make_csr(spark, [1, -(2**63), 2**63 - 1], [0, 9]))
    assert {
        (rule, int(position)) for rule, position, *_ in to_row_tuples(violations)
    } == {
        ("first_offset", 0),
        ("falling_offset", 0),
        ("last_offset", 2),
        ("unknown_target", 1),
        ("declared_edges", 0),
    }


def test_export_overwrite_is_atomic(spark, tmp_path):
    output_dir = str(tmp_path / "not" / "there")
    graph_files.export_csr(make_csr(spark, [0, 1], [0]), output_dir)

    bad_graph = make_graph(spark, [0], [(0, 0)])
    bad_graph = bad_graph.with_edges(
        spark.range(1).selectExpr("id AS src", "1 div id AS dst")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        graph_files.write_graph_parquet(bad_graph, output_dir)
    assert to_row_tuples(graph_files.read_graph_parquet(spark, output_dir).edges) == [
        (0, 0)
    ]

    _, manifest = graph_files.export_csr(make_csr(spark, INDPTR, INDICES), output_dir)
    assert manifest[:3] == (6, 8, True)
    assert current_snapshot(spark, output_dir).details == manifest._asdict()
    assert spark.read.parquet(manifest.vertex_path).count() == 6
    assert_same_rows(graph_files.read_graph_parquet(spark, output_dir).edges, ARCS)


def test_unsigned_ids_from_other_tools_are_read_as_longs(spark, tmp_path):
    ids = pa.array([0, 2**40], pa.uint64())
    pq.write_table(
        pa.table({"id": ids, "name": ["a", "b"]}), tmp_path / "vertices.parquet"
    )
    pq.write_table(
        pa.table({"src": ids[:1], "dst": ids[1:]}), tmp_path / "edges.parquet"
    )
    graph = graph_files.read_graph_parquet(spark, str(tmp_path))
    assert_same_rows(graph.vertices, [(0, "a"), (2**40, "b")])

    sources = with_out_degree(graph)
    assert (to_row_tuples(sources.vertices), to_row_tuples(sources.edges)) == (
        [(0, 1)],
        [(0, 2**40)],
    )


def test_rejects_tables_with_missing_key_column(spark):
    graph = make_graph(spark, [1], [(1, 1)])
    with pytest.raises(ValueError, match="lacks dst"):
        graph_from_tables(graph.vertices, graph.edges.drop("dst"))
    with pytest.raises(ValueError, match="lacks id"):
        graph_from_tables(graph.vertices.toDF("key"), graph.edges)


def test_loading_quarantines_invalid_edges(spark, awkward_tables, tmp_path):
    graph_tables_load(spark, awkward_tables, output_dir=str(tmp_path))
    null_edges = [
        (None, 1, "null_end"),
        (2, None, "null_end"),
        (None, None, "null_end"),
    ]
    orphan_edges = [
        (99, 2, "unknown_end"),
        (2, 98, "unknown_end"),
        (97, 97, "unknown_end"),
    ]
    assert_same_rows(
        read_output(spark, str(tmp_path), "quarantine"), null_edges + orphan_edges
    )
    graph = graph_files.read_graph_parquet(spark, str(tmp_path))
    assert graph.vertices.columns == ["id", "handle", "posts", "verified"]
    assert graph.edges.count() == 12


@pytest.fixture
def database_file(tmp_path):
    path = tmp_path / "ring.duckdb"
    with duckdb.connect(str(path)) as conn:
        for statement in (
            "ring_metadata AS SELECT 150000 AS n_nodes, 300000 AS n_edges, 0 AS directed",
            "ring_indptr_edges AS SELECT (2 * range)::UBIGINT AS ptr FROM range(150001)",
            "ring_indices_edges AS SELECT (range * 7 % 150000)::UINTEGER target FROM range(300000)",
        ):
            conn.execute(f"CREATE TABLE {statement}")
    return path


def test_database_file_is_read_in_parallel_and_not_modified(spark, database_file):
    original_checksum = hashlib.sha256(database_file.read_bytes()).digest()
    csr = graph_files.read_csr(spark, str(database_file), memory_limit="64MB")

    assert arrays.declared_size(csr.metadata) == (150_000, 300_000, False)
    assert csr.indices.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(to_row_tuples(csr.indices)) == [
        (pos, pos * 7 % 150_000) for pos in range(300_000)
    ]
    assert csr.indptr.filter("ptr = 2 * pos").count() == 150_001
    assert hashlib.sha256(database_file.read_bytes()).digest() == original_checksum


def test_positions_are_contiguous_after_database_deletes(spark, database_file):
    with duckdb.connect(str(database_file)) as conn:
        conn.execute("DELETE FROM ring_indptr_edges WHERE ptr IN (2, 4)")
    indptr = graph_files.read_csr(spark, str(database_file)).indptr
    assert to_row_tuples(indptr.orderBy("pos").limit(3)) == [(0, 0), (1, 6), (2, 8)]


def test_database_with_multiple_graphs_requires_prefix(spark, database_file):
    with duckdb.connect(str(database_file)) as conn:
        conn.execute("CREATE TABLE other_indptr_edges (ptr BIGINT)")
    with pytest.raises(ValueError, match="expected one graph"):
        graph_files.read_csr(spark, str(database_file))
    assert graph_files.read_csr(spark, str(database_file), "ring").metadata.count() == 1


def test_jobs_pass_prefix_and_memory_limit_to_reader(spark, database_file):
    with duckdb.connect(str(database_file)) as conn:
        conn.execute("CREATE TABLE other_indptr_edges (ptr BIGINT)")
    functions = inspect.getmembers(csr_graphs, inspect.isfunction)
    jobs = [job for name, job in functions if not name.startswith("_")]
    for job in (job for job in jobs if job.__module__ == csr_graphs.__name__):
        with pytest.raises(ValueError, match="lacks other_metadata"):
            job(spark, str(database_file), prefix="other")
        with pytest.raises(duckdb.Error):
            job(spark, str(database_file), prefix="ring", memory_limit="no size")
    reader_options = {"prefix": "ring", "memory_limit": "64MB"}
    metadata = csr_graphs.read_graph_metadata(
        spark, str(database_file), **reader_options
    )
    assert to_row_tuples(metadata) == [(150_000, 300_000, False)]


def test_decodes_unsigned_arrays_and_rejects_missing_column(spark, tmp_path):
    def write_array(name, column, values):
        table = pa.table(
            {"pos": range(len(values)), column: pa.array(values, pa.uint64())}
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")

    data_dir = write_tables(tmp_path, graph_metadata=[(0, 6, 8, True)])
    write_array("csr_indptr", "ptr", INDPTR)
    write_array("csr_indices", "target", INDICES)
    assert_same_rows(csr_graphs.csr_edges(spark, data_dir), ARCS)
    write_array("csr_indices", "destination", INDICES)
    with pytest.raises(ValueError, match="csr_indices lacks target"):
        csr_graphs.csr_validate(spark, data_dir)


def test_ingest_quarantines_unsigned_values_above_int64_max(spark, tmp_path):
    targets = pa.array([2**63 - 1, 2**63, 7], pa.uint64())
    pq.write_table(
        pa.table({"pos": [0, 1], "ptr": [0, 3]}), tmp_path / "csr_indptr.parquet"
    )
    pq.write_table(
        pa.table({"pos": range(3), "target": targets}), tmp_path / "csr_indices.parquet"
    )
    output_dir = str(tmp_path / "out")
    assert ingest_arrays(spark, str(tmp_path), output_dir=output_dir).count() == 5
    assert_same_rows(
        read_output(spark, output_dir, "csr_indices"), [(0, 2**63 - 1), (2, 7)]
    )
    assert to_row_tuples(read_output(spark, output_dir, "quarantine")) == [
        ("indices", 1, str(2**63))
    ]


@pytest.mark.parametrize("second_block", [50_000, 60_000])
def test_validation_does_not_broadcast_per_vertex_data(spark, tmp_path, second_block):
    data_dir = write_tables(
        tmp_path,
        graph_metadata=[(0, 50_000, 50_000, True), (second_block, 10, 0, True)],
        csr_indptr=enumerate(range(50_001)),
        csr_indices=enumerate(range(50_000)),
    )
    with session_settings(spark, {BROADCAST_SETTING: "1000"}):
        violations = find_violations(graph_files.read_csr(spark, data_dir))
        assert "BroadcastExchange" not in physical_plan(violations)
        assert to_row_tuples(violations.groupBy("rule").count()) == [
            ("missing_offset", 10)
        ]
