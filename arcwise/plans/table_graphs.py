"""Jobs that analyze the structure of the graph in `graph_vertices` and `graph_edges`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.functions.payload import format_result_line
from arcwise.operators import graph as graphs
from arcwise.operators import vertex_programs
from arcwise.operators.csr import array_elements, graph_to_csr
from arcwise.operators.graph import Graph
from arcwise.operators.joins import combine_summaries
from arcwise.operators.messages import Message, aggregate_messages
from arcwise.operators.sketches import estimate_graph_size
from arcwise.operators.strong_components import label_strong_components
from arcwise.operators.triangles import count_triangles
from arcwise.sources.graph_files import read_member_graph, write_csr
from arcwise.sources.tables import read_table
from arcwise.storage.scratch import leaves_only_result, scratch_scope, materialize
from arcwise.storage.snapshots import new_snapshot


def read_valid_member_graph(
    spark: SparkSession, data_dir: str, *, read_once: bool = False
) -> Graph:
    """Read the member graph, dropping arcs with a null or unknown endpoint."""
    return graphs.valid_subgraph(
        read_member_graph(spark, data_dir), read_once=read_once
    )


@leaves_only_result
def graph_tables_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the valid subgraph, quarantine invalid arcs, and return one row of counts.

    Use `read_graph_parquet` to read the stored graph. The `quarantine` table contains the arcs with
    a null or unknown endpoint, each with its rejection reason.
    """
    graph = read_member_graph(spark, data_dir)
    flagged_arcs = materialize(graphs.flag_invalid_arcs(graph))
    reason = F.col("reason")
    with new_snapshot(spark, output_dir) as snapshot:
        vertices = snapshot.write("vertices", graph.vertices)
        edges = snapshot.write(
            "edges", flagged_arcs.filter(reason.isNull()).drop("reason")
        )
        quarantine = snapshot.write(
            "quarantine", flagged_arcs.filter(reason.isNotNull())
        )
    quarantine_counts = quarantine.agg(
        F.count_if(reason == "null_end").alias("null_arcs"),
        F.count_if(reason == "unknown_end").alias("dangling_arcs"),
    )
    valid_summary = graphs.structure_summary(Graph(vertices, edges))
    return combine_summaries(
        graphs.graph_counts(graph), quarantine_counts, valid_summary
    )


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the vertex and edge tables."""
    return graphs.graph_counts(read_member_graph(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each vertex that has at least one arc."""
    return graphs.degrees(read_table(spark, data_dir, "graph_edges"))


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices that have at least one arc, and sum their degrees."""
    return graphs.degree_summary(read_table(spark, data_dir, "graph_edges"))


def out_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source vertices with their out-degrees, as used by message-passing PageRank."""
    graph = graphs.graph_from_edges(read_table(spark, data_dir, "graph_edges"))
    return graphs.with_out_degree(graph).vertices


def graph_symmetry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vertex pairs whose forward and backward arc counts differ."""
    return graphs.asymmetric_pairs(read_table(spark, data_dir, "graph_edges"))


def graph_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vertex and edge counts for job sizing in a single scan of the edge table."""
    return estimate_graph_size(read_table(spark, data_dir, "graph_edges"))


def edges_to_csr(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the graph as CSR arrays with an id mapping, and return the elements of all three."""
    with scratch_scope():
        csr, mapping = write_csr(
            *graph_to_csr(read_member_graph(spark, data_dir)), output_dir
        )
    return array_elements(mapping=mapping, indptr=csr.indptr, indices=csr.indices)


def neighbor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each member's post count to their out-neighbors, and aggregate by recipient."""
    reducers = {
        "messages": F.count,
        "posts_sum": F.sum,
        "posts_max": F.max,
        "posts_mean": F.avg,
    }
    messages = {
        name: Message(F.col("posts"), reducer) for name, reducer in reducers.items()
    }
    return aggregate_messages(
        read_valid_member_graph(spark, data_dir, read_once=True), messages
    )


@leaves_only_result
def smoothed_activity(
    spark: SparkSession, data_dir: str, *, iterations: int = 5
) -> DataFrame:
    """Smooth post counts over the graph, tracking each member's peak score."""
    graph = read_valid_member_graph(spark, data_dir)
    posts = F.coalesce("posts", F.lit(0))
    scores = vertex_programs.smooth_scores(graph, posts, iterations)
    return scores.select("id", "handle", "score", "peak")


@leaves_only_result
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the weakly connected components, and print the superstep count."""
    components = vertex_programs.weak_components(
        read_valid_member_graph(spark, data_dir)
    )
    print(format_result_line({"iterations": components.iterations}))
    return components.vertices


@leaves_only_result
def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the strongly connected components, and flag those that are rank traps."""
    return label_strong_components(read_valid_member_graph(spark, data_dir))


@leaves_only_result
def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's triangle count and local clustering coefficient."""
    return count_triangles(read_valid_member_graph(spark, data_dir, read_once=True))


@leaves_only_result
def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's nearest verified member, and print the superstep count."""
    graph = read_valid_member_graph(spark, data_dir)
    nearest = vertex_programs.find_nearest_origins(graph, F.col("verified"))
    print(format_result_line({"iterations": nearest.iterations}))
    return nearest.vertices


@leaves_only_result
def reach_approx(spark: SparkSession, data_dir: str, *, hops: int = 3) -> DataFrame:
    """Estimate how many members can reach each member within the given number of hops."""
    return vertex_programs.estimate_reach(
        read_valid_member_graph(spark, data_dir), hops
    )
