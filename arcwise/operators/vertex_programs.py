"""Vertex programs for score smoothing, shortest paths, connected components and reachability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.graph import (
    Graph,
    add_reverse_arcs,
    distinct_undirected_edges,
    remap_endpoints,
)
from arcwise.operators.joins import lookup_join, union_by_name
from arcwise.operators.messages import CachedArcs, Message
from arcwise.operators.pregel import Superstep, VertexProgram, pregel, previous
from arcwise.operators.sizing import (
    max_row_bytes,
    choose_partition_count,
    repeated_broadcast_budget,
    max_rows_per_task,
)
from arcwise.session import session_settings
from arcwise.storage.scratch import (
    checkpoint,
    counted_checkpoint,
    materialize_with_count,
    release,
    scratch_scope,
)

# Label propagation supersteps before each contraction: fewer on the full graph, and more on
# contracted graphs, where a superstep is cheaper than another contraction.
INITIAL_PROPAGATION_STEPS = 3
LATER_PROPAGATION_STEPS = 9

# Number of frontiers to accumulate before compacting them, which keeps query plans small.
FRONTIERS_PER_FOLD = 32

# Without this, a cached result keeps every shuffle partition, however few rows it has.
COALESCE_CACHED_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass(frozen=True)
class LabellingResult:
    """A result with one row per vertex, and the number of supersteps run to compute it."""

    vertices: DataFrame
    iterations: int


def smooth_scores(graph: Graph, start: Column, iterations: int) -> DataFrame:
    """Repeatedly average each vertex's `score` with the mean score of its in-neighbours.

    The mean is 0 for a vertex with no incoming arcs. `peak` is the vertex's running maximum score.
    """
    smoothed = 0.5 * F.col("score") + 0.5 * F.coalesce("neighbors_mean", F.lit(0.0))
    program = VertexProgram(
        initial=dict.fromkeys(("score", "peak"), start.cast("double")),
        messages={"neighbors_mean": Message(F.col("score"), F.avg)},
        update={"score": smoothed, "peak": F.greatest("peak", smoothed)},
    )
    return pregel(graph, program, iterations).state


def find_nearest_origins(graph: Graph, is_origin: Column) -> LabellingResult:
    """Find each vertex's nearest `origin_id` and its distance in `hops` using multi-source BFS.

    Ties are broken by the smallest origin id. Both columns are null for unreachable vertices.
    Only the frontier is active, and since all its vertices are at the same depth, the first
    messages a vertex receives determine its final result. Each superstep therefore stores only
    newly visited vertices, and the search ends when there are none.
    """
    messages = {
        "hops": Message(F.col("hops") + 1, F.min),
        "origin_id": Message(F.col("origin_id"), F.min),
    }
    origins = graph.vertices.filter(is_origin).selectExpr(
        "id", "0L AS hops", "id AS origin_id"
    )
    frontier, frontier_size = counted_checkpoint(origins)
    visited, iterations = [frontier], 0
    with CachedArcs(graph.arcs) as arcs:
        send = arcs.sender(messages, frontier, graph.ids.count)
        while frontier_size:
            frontier, frontier_size = _materialize_unvisited(
                send(frontier, frontier_size), union_by_name(visited)
            )
            if len(visited) == FRONTIERS_PER_FOLD:
                old_frontiers, visited = visited, [
                    checkpoint(union_by_name(visited).hint("rebalance", "id"))
                ]
                release(*old_frontiers)
            visited.append(frontier)
            iterations += 1
    return LabellingResult(
        graph.vertices.select("id").join(union_by_name(visited), "id", "left"),
        iterations,
    )


def _materialize_unvisited(
    candidates: DataFrame, visited: DataFrame
) -> tuple[DataFrame, int]:
    """Checkpoint and count the unvisited candidates.

    If `candidates` is small, broadcast joins avoid shuffling `visited`.
    """
    spark = candidates.sparkSession
    with session_settings(spark, COALESCE_CACHED_CONF):
        count = candidates.persist().count()
    try:
        visited_ids = visited.select("id")
        if count * max_row_bytes(visited_ids) < repeated_broadcast_budget(spark):
            visited_ids = F.broadcast(
                visited_ids.join(F.broadcast(candidates.select("id")), "id", "semi")
            )
        # Coalesce because every later hop rereads this frontier with one task per partition.
        frontier = candidates.join(visited_ids, "id", "anti").coalesce(
            choose_partition_count(spark, count)
        )
        return counted_checkpoint(frontier)
    finally:
        candidates.unpersist()


def weak_components(graph: Graph) -> LabellingResult:
    """Return each vertex's weakly connected `component` (its minimum id) and `component_size`.

    Min-label propagation alone takes as many supersteps as the graph's diameter. So after a few
    supersteps, vertices that share a label are contracted and propagation continues on the much
    smaller contracted graph until no vertex is active. Labels are hashes of the ids, so even a
    path with sorted ids shrinks by a constant factor per contraction. XXH64 of a single 64-bit
    value is a permutation, so labels never collide within a level. They can collide across levels,
    so a component is keyed by its final label and final level.
    """
    with scratch_scope() as keep:
        levels = _propagate_and_contract(graph)
        labels = levels[-1].state.select(
            "id", "label", F.lit(len(levels) - 1).alias("level")
        )
        for level in reversed(range(len(levels) - 1)):
            fine, coarse = levels[level : level + 2]
            label_mapping = labels.toDF("label", "last_label", "last_level")
            joined = lookup_join(
                fine.state,
                label_mapping,
                ["label"],
                "left",
                table_rows=coarse.vertex_count,
            )
            last_label = F.coalesce("last_label", "label").alias("label")
            last_level = F.coalesce("last_level", F.lit(level)).alias("level")
            labels = checkpoint(joined.select("id", last_label, last_level))

        component_key = ["level", "label"]
        components = labels.groupBy(component_key).agg(
            F.min("id").alias("component"), F.count("*").alias("component_size")
        )
        members = lookup_join(
            labels, components, component_key, table_rows=levels[0].vertex_count
        )
        members = keep(checkpoint(members.drop(*component_key)))
    return LabellingResult(members, sum(level.number for level in levels))


def _propagate_and_contract(graph: Graph) -> list[Superstep]:
    """Return each level's final superstep. A level's vertex ids are the previous level's labels."""
    program = VertexProgram(
        initial={"label": F.xxhash64("id")},
        messages={"offer": Message(F.col("label"), F.min)},
        update={"label": F.least("label", "offer")},
        active=F.col("label") < previous("label"),
        skip_inactive=True,
    )
    levels = []
    vertices = graph.vertices.select("id")
    edges = graph.edges
    while True:
        max_steps = LATER_PROPAGATION_STEPS if levels else INITIAL_PROPAGATION_STEPS
        last_step = pregel(Graph(vertices, add_reverse_arcs(edges)), program, max_steps)
        levels.append(last_step)
        if last_step.converged:
            return levels
        edges, edge_count = materialize_with_count(
            distinct_undirected_edges(
                remap_endpoints(edges, last_step.state, last_step.vertex_count)
            )
        )
        if not edge_count:
            return levels
        vertices = add_reverse_arcs(edges).select(F.col("src").alias("id")).distinct()


def estimate_reach(graph: Graph, hops: int, precision: int = 10) -> DataFrame:
    """Estimate how many vertices can reach each vertex within `hops` arcs, including itself.

    Exact sets would grow to N ids per vertex. Vertices instead propagate HyperLogLog sketches of
    2^`precision` registers (Boldi et al., 2011), with a standard error of 1.04 / sqrt(registers).
    """
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    self_loops = graph.vertices.selectExpr("id AS src", "id AS dst")
    one_hop_sketches = (
        self_loops.union(graph.arcs)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.hll_sketch_agg("src", precision).alias("sketch"))
    )
    sketch_bytes = 2**precision + 64
    program = VertexProgram(
        initial={"sketch": F.col("sketch")},
        messages={"heard": Message(F.col("sketch"), F.hll_union_agg, sketch_bytes)},
        update={"sketch": F.coalesce(F.hll_union("sketch", "heard"), "sketch")},
    )
    # Size partitions manually: merging sorts uncompressed sketches, but AQE sees compressed sizes.
    row_count = graph.ids.count + graph.edges.count()
    rows_per_task = max_rows_per_task(graph.spark, sketch_bytes)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            choose_partition_count(graph.spark, row_count, rows_per_task)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(
        graph.spark, shuffle_conf if row_count > rows_per_task else {}
    ):
        sketches = pregel(Graph(one_hop_sketches, graph.edges), program, hops - 1).state
    return sketches.select(
        "id", F.hll_sketch_estimate("sketch").alias("reach_estimate")
    )
