"""Test vertex program semantics, shuffles, and behaviour on hub vertices and long chains."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from arcwise.operators import sizing, vertex_programs
from arcwise.operators.graph import Graph
from arcwise.operators.messages import CachedArcs, Message
from arcwise.operators.pregel import VertexProgram, pregel, previous, supersteps
from arcwise.operators.sizing import BROADCAST_SETTING
from arcwise.operators.vertex_programs import find_nearest_origins, weak_components
from arcwise.session import session_settings
from arcwise.storage.scratch import get_checkpoint_folder
from tests.support import (
    assert_same_rows,
    make_graph,
    physical_plan,
    to_row_tuples,
    count_scanned_rows,
)

CHAIN_ARCS = [(0, 1), (1, 2), (2, 3)]


def build_sum_program(**options) -> VertexProgram:
    return VertexProgram(
        initial={"value": F.col("id") + 1},
        messages={"heard": Message(F.col("value"), F.sum)},
        update={"value": F.coalesce("heard", F.lit(-1))},
        **options,
    )


def test_vertices_update_synchronously_even_without_messages(spark):
    graph = make_graph(spark, range(4), [*CHAIN_ARCS, (3, 99), (98, 0), (None, 1)])
    graph.vertices = graph.vertices.withColumn("name", F.concat(F.lit("v"), "id"))
    last_step = pregel(graph, build_sum_program(), max_iter=2)
    assert_same_rows(
        last_step.state, [(0, "v0", -1), (1, "v1", -1), (2, "v2", 1), (3, "v3", 2)]
    )
    assert (last_step.number, last_step.converged) == (2, False)


def test_inactive_vertices_send_messages_unless_skipped(spark):
    graph = make_graph(spark, range(4), CHAIN_ARCS)
    options = {"active": F.lit(False), "initially_active": F.col("id") == 1}
    default_result = pregel(graph, build_sum_program(**options))
    skip_inactive_result = pregel(
        graph, build_sum_program(**options, skip_inactive=True)
    )
    assert_same_rows(default_result.state, [(0, -1), (1, 1), (2, 2), (3, 3)])
    assert_same_rows(skip_inactive_result.state, [(0, -1), (1, -1), (2, 2), (3, -1)])


def test_program_halts_when_no_vertex_is_active(spark):
    program = build_sum_program(active=F.col("value") != previous("value"))
    last_step = pregel(make_graph(spark, range(4), CHAIN_ARCS), program)
    assert (last_step.number, last_step.converged) == (5, True)


def test_rejects_program_without_termination_condition(spark):
    with pytest.raises(ValueError, match="needs max_iter"):
        pregel(make_graph(spark, range(4), CHAIN_ARCS), build_sum_program())


@pytest.mark.usefixtures("either_join")
def test_all_messages_are_delivered_in_skewed_graph(spark):
    arcs = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS src", "if(id % 3 = 1, 0, id * 7 % 1000) AS dst"
    )
    last_step = pregel(Graph(spark.range(1000), arcs), build_sum_program(), max_iter=1)
    assert_same_rows(last_step.state, arcs.groupBy("dst").agg(F.sum(F.col("src") + 1)))


@pytest.mark.parametrize(
    "budget, join", [("1000", "BroadcastHashJoin"), ("0", "ShuffledHashJoin")]
)
def test_sending_messages_does_not_shuffle_cached_arcs(spark, budget, join):
    vertices = spark.range(4)
    edges = spark.range(100_000).selectExpr("id % 1000 AS src", "id * 7 % 1000 AS dst")
    with session_settings(spark, {BROADCAST_SETTING: budget}), CachedArcs(
        edges
    ) as arcs:
        send = arcs.sender({"heard": Message(F.col("id"), F.sum)}, vertices, 4)
        above_join, below_join = physical_plan(send(vertices)).split(join)
    assert "Exchange" not in below_join.split("InMemoryTableScan")[0]
    assert ("Exchange" in above_join) == (join == "ShuffledHashJoin")


@pytest.mark.usefixtures("either_join")
def test_run_recovers_from_lost_cache_and_shuffle_data(spark):
    graph = make_graph(spark, range(4), CHAIN_ARCS)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with CachedArcs(graph.edges) as arcs:
        for last_step in supersteps(graph.vertices, arcs, build_sum_program(), 3):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                spark_env.blockManager().removeRdd(cached_rdd.id())
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(last_step.state, [(0, -1), (1, -1), (2, -1), (3, 1)])


def test_run_releases_caches_and_keeps_only_last_checkpoint(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    pregel(
        make_graph(spark, range(4), CHAIN_ARCS),
        build_sum_program(active=F.lit(True)),
        max_iter=4,
    )
    assert len(set(checkpoint_dir.glob("rdd-*")) - initial_checkpoints) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize("shuffled", [False, True])
def test_weak_components_converge_quickly_on_long_chains(spark, shuffled):
    ids = list(range(1500))
    if shuffled:
        random.Random(1).shuffle(ids)
    chains = [ids[:1000], ids[1000:1499], ids[1499:]]
    arcs = [arc for chain in chains for arc in zip(chain, chain[1:])]
    components = weak_components(make_graph(spark, ids, arcs))
    expected = [
        (vertex, min(chain), len(chain)) for chain in chains for vertex in chain
    ]
    assert_same_rows(components.vertices, expected)
    assert components.iterations < 40


def test_nearest_origin_ties_are_broken_by_smallest_id(spark):
    arcs = [(1, 10), (10, 11), (11, 12), (3, 11), (2, 11), (13, 1)]
    graph = make_graph(spark, [1, 2, 3, 10, 11, 12, 13], arcs)
    nearest = find_nearest_origins(graph, F.col("id") < 10)
    actual = sorted(to_row_tuples(nearest.vertices.filter("id >= 10")))
    assert actual == [(10, 1, 1), (11, 1, 2), (12, 2, 2), (13, None, None)]
    assert nearest.iterations == 3


def test_components_finishing_at_different_levels_are_not_merged(spark):
    isolated_ids = [
        vertex for (vertex,) in to_row_tuples(spark.range(400).select(F.xxhash64("id")))
    ]
    graph = make_graph(
        spark, [*range(400), *isolated_ids], zip(range(399), range(1, 400))
    )
    expected = [(vertex, 0, 400) for vertex in range(400)] + [
        (v, v, 1) for v in isolated_ids
    ]
    assert_same_rows(weak_components(graph).vertices, expected)


@pytest.mark.usefixtures("either_join")
def test_each_hop_checkpoints_only_newly_reached_vertices(spark, monkeypatch):
    checkpoints = []
    original_checkpoint = vertex_programs.counted_checkpoint

    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(vertex_programs, "counted_checkpoint", checkpoint_spy)
    monkeypatch.setattr(vertex_programs, "FRONTIERS_PER_FOLD", 2)
    graph = make_graph(spark, range(100), [*CHAIN_ARCS, (1, 0), (1, 4), (3, 1)])
    nearest = find_nearest_origins(graph, F.col("id") == 0).vertices
    assert [row_count for _, row_count in checkpoints] == [1, 1, 2, 1, 0]
    assert_same_rows(
        nearest.dropna(), [(0, 0, 0), (1, 1, 0), (2, 2, 0), (4, 2, 0), (3, 3, 0)]
    )


def test_single_sender_is_broadcast_and_prunes_cached_arc_scan(spark):
    vertices = spark.range(100_000)
    edges = spark.range(2_000_000).selectExpr("id % 100000 AS src", "id % 7 AS dst")
    with session_settings(spark, {BROADCAST_SETTING: "1000"}), CachedArcs(
        edges
    ) as arcs:
        send = arcs.sender({"heard": Message(F.lit(1), F.sum)}, vertices, 100_000)
        received = send(vertices.filter("id = 4242"), 1)
        assert 0 < count_scanned_rows(received) < 1_000_000
        assert "BroadcastHashJoin" in physical_plan(received)
        assert_same_rows(received, edges.filter("src = 4242").groupBy("dst").count())


def test_already_cached_arcs_keep_a_single_cached_copy(spark):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    history = []
    with make_graph(spark, range(4), CHAIN_ARCS).cached() as graph, CachedArcs.of(
        graph
    ) as arcs:
        for last_step in supersteps(graph.vertices, arcs, build_sum_program(), 3):
            history.append(get_cached_rdd_ids() - initial_rdd_ids)
    assert [len(ids) for ids in history[1:]] == [1, 1, 1] and history[1] != history[
        2
    ] == history[3]
    assert_same_rows(last_step.state, [(0, -1), (1, -1), (2, -1), (3, 1)])


def test_wide_messages_increase_partition_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "smallest_heap", lambda _: 1 << 30)
    cores = spark.sparkContext.defaultParallelism
    vertices = spark.range(1000)
    edges = spark.range(cores * 20_000).selectExpr("id % 1000 AS src", "id % 7 AS dst")
    wide_message = Message(F.col("id").cast("string"), F.max, max_bytes=5000)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with session_settings(spark, {BROADCAST_SETTING: "0"}), CachedArcs(edges) as arcs:
        received = arcs.sender({"heard": wide_message}, vertices, 1000)(vertices)
        assert_same_rows(received, [(vertex, "999") for vertex in range(7)])
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        (arcs_rdd_id,) = set(cached_rdds) - initial_rdd_ids
        assert cached_rdds[arcs_rdd_id].getNumPartitions() >= 2 * cores


@pytest.mark.usefixtures("no_broadcast")
def test_small_frontier_uses_one_partition_in_later_hops(spark, monkeypatch):
    partition_counts = []
    original_checkpoint = vertex_programs.counted_checkpoint

    def checkpoint_spy(df):
        frontier, row_count = original_checkpoint(df)
        partition_counts.append(frontier.rdd.getNumPartitions())
        return frontier, row_count

    monkeypatch.setattr(vertex_programs, "counted_checkpoint", checkpoint_spy)
    with session_settings(spark, {BROADCAST_SETTING: "1000"}):
        nearest = find_nearest_origins(
            make_graph(spark, range(100), CHAIN_ARCS), F.col("id") == 1
        )
    assert_same_rows(nearest.vertices.dropna(), [(1, 0, 1), (2, 1, 1), (3, 2, 1)])
    assert partition_counts[1:3] == [1, 1]
