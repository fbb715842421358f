"""Strongly connected components: maximal sets of mutually reachable vertices.

Each pass gives every unassigned vertex two labels: the minimum hash among the vertices that reach
it and among those it reaches (Yan et al., Pregel Algorithms for Graph Connectivity Problems,
2014). If they match, the vertex belongs to that hash's component. An arc whose endpoints differ in
either label cannot be on a cycle and is dropped, splitting the rest into ever smaller subgraphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.operators.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    arc_endpoints,
    join_endpoints,
)
from arcwise.operators.joins import lookup_join, union_by_name
from arcwise.operators.messages import Message
from arcwise.operators.pregel import VertexProgram, pregel, previous
from arcwise.storage.scratch import (
    checkpoint,
    materialize_with_count,
    scratch_scope,
    materialize,
)

LABELS = ("upstream", "downstream")


def label_strong_components(graph: Graph) -> DataFrame:
    """Return `component`, `component_size` and `traps_rank` for each vertex of a valid graph.

    A component is identified by its minimum vertex id. `traps_rank` marks rank sinks: components
    with at least one arc (self-loops count) and no outgoing arcs, which PageRank can never leave.
    """
    vertex_count = graph.ids.count
    with scratch_scope() as keep:
        assignments = [graph.vertices.selectExpr("id", "id AS component")]
        arcs, remaining_count = materialize_with_count(
            graph.arcs.filter("src != dst").distinct()
        )
        while remaining_count:
            members, arcs, remaining_count = _extract_components(
                arcs, seed=len(assignments)
            )
            assignments.append(members)
        labels = (
            union_by_name(assignments)
            .groupBy("id")
            .agg(F.min("component").alias("component"))
        )
        labels = keep(materialize(labels))

    labelled_arcs = join_endpoints(graph.arcs, labels, vertex_count, "inner")
    arcs = labelled_arcs.selectExpr(
        "src_component AS component", "src_component = dst_component AS stays"
    )
    components = (
        union_by_name([labels, arcs])
        .groupBy("component")
        .agg(
            F.count("id").alias("component_size"),
            F.bool_and("stays").eqNullSafe(True).alias("traps_rank"),
        )
    )
    enriched = lookup_join(labels, components, ["component"], table_rows=vertex_count)
    return enriched.select("id", *components.columns)


def _extract_components(arcs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Run one pass and return its component assignments, the remaining arcs and their count."""
    upstream = F.col("upstream")
    downstream = F.col("downstream")
    is_forward = F.col("along")
    program = VertexProgram(
        initial=dict.fromkeys(LABELS, F.xxhash64(F.lit(seed), "id")),
        messages={
            "above": Message(upstream, lambda label: F.min(F.when(is_forward, label))),
            "below": Message(
                downstream, lambda label: F.min(F.when(~is_forward, label))
            ),
        },
        update={
            "upstream": F.least(upstream, "above"),
            "downstream": F.least(downstream, "below"),
        },
        active=F.array(*LABELS) != F.array(*map(previous, LABELS)),
        skip_inactive=True,
    )
    # A vertex can only be on a cycle if it has both incoming and outgoing arcs.
    has_in_and_out = F.max("out_degree") + F.max("in_degree") == 2
    candidates = (
        arc_endpoints(arcs)
        .groupBy("id")
        .agg(has_in_and_out.alias("passable"))
        .filter("passable")
    )
    bidirectional_arcs = arcs.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
    )
    with scratch_scope() as keep:
        last_step = pregel(Graph(candidates.select("id"), bidirectional_arcs), program)
        is_assigned = F.col("upstream") == F.col("downstream")
        vertex_count = last_step.vertex_count
        members = last_step.state.filter(is_assigned)
        component_ids = members.groupBy("upstream").agg(F.min("id").alias("component"))
        members = lookup_join(
            members, component_ids, ["upstream"], table_rows=vertex_count
        )
        labels_match = " AND ".join(f"src_{label} = dst_{label}" for label in LABELS)
        remaining_arcs = join_endpoints(
            arcs, last_step.state.filter(~is_assigned), vertex_count, "inner"
        ).filter(labels_match)
        remaining_arcs, remaining_count = materialize_with_count(
            remaining_arcs.select(*ENDPOINT_COLUMNS)
        )
        return (
            keep(checkpoint(members.select("id", "component"))),
            keep(remaining_arcs),
            remaining_count,
        )
