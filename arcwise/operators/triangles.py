"""Exact triangle counting that is robust to degree skew (Suri and Vassilvitskii, 2011).

Each undirected edge is oriented from its lower-degree endpoint to its higher-degree one. With M
edges, this bounds every out-degree by sqrt(2M), regardless of in-degree. Each triangle is counted
once, as a common out-neighbour of its two lowest-ranked vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    degrees,
    distinct_undirected_edges,
    join_endpoints,
)
from arcwise.operators.joins import lookup_join, union_by_name
from arcwise.storage.scratch import materialize_with_count, scratch_scope, materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Return `neighbors`, `triangles` and `clustering` for each vertex of a valid graph.

    Direction, duplicate edges and self-loops are ignored. `clustering` is the local clustering
    coefficient: the fraction of neighbour pairs that are adjacent, or 0 with under two neighbours.
    """
    with scratch_scope() as keep:
        edges = materialize(distinct_undirected_edges(graph.edges))
        vertex_degrees, vertex_count = materialize_with_count(degrees(edges))
        sort_keys = [
            F.expr(f"struct({endpoint}_degree AS degree, {endpoint} AS id)")
            for endpoint in ENDPOINT_COLUMNS
        ]
        low = F.least(*sort_keys)["id"]
        high = F.greatest(*sort_keys)["id"]
        edges_with_degrees = join_endpoints(
            edges, keep(vertex_degrees), vertex_count, "inner"
        )
        adjacency = edges_with_degrees.groupBy(low.alias("id")).agg(
            F.collect_list(high).alias("higher")
        )
        adjacency = keep(materialize(adjacency))

    oriented_edges = adjacency.select(
        F.col("id").alias("low"), F.explode("higher").alias("id")
    )
    edges_with_neighbors = adjacency.selectExpr(
        "id AS low", "explode(higher) AS id", "higher AS above_low"
    )
    triangle_vertices = (
        lookup_join(edges_with_neighbors, adjacency, ["id"], keys_from=oriented_edges)
        .selectExpr(
            "low", "id AS middle", "explode(array_intersect(above_low, higher)) AS high"
        )
        .selectExpr("explode(array(low, middle, high)) AS id", "1 AS triangles")
    )
    neighbor_pair_count = F.col("neighbors") * (F.col("neighbors") - 1.0) / 2
    clustering = F.coalesce(F.try_divide("triangles", neighbor_pair_count), F.lit(0.0))
    return (
        union_by_name([graph.vertices.select("id"), vertex_degrees, triangle_vertices])
        .groupBy("id")
        .agg(total("degree", "neighbors"), total("triangles"))
        .withColumn("clustering", clustering)
    )
