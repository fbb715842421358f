"""Graphs as vertex and edge DataFrames, with non-iterative graph statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators.joins import lookup_join, combine_summaries, union_by_name
from arcwise.operators.packed_arcs import PackedArcs
from arcwise.operators.packed_counts import count_by_id
from arcwise.operators.sizing import ColumnStats, fits_broadcast, compute_column_stats
from arcwise.storage.scratch import materialize

ENDPOINT_COLUMNS = ("src", "dst")


class Graph:
    """Vertices (a unique `id` and any attributes) and arcs (`src`, `dst`).

    Arcs are a multiset: parallel arcs and self-loops count. An undirected graph stores each edge
    as two arcs, so `directed` is only metadata and never affects a computation.
    """

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        directed: bool | None = True,
        id_stats: ColumnStats | None = None,
    ):
        self.vertices = vertices
        self.edges = edges
        self.directed = directed
        self.known_ids = id_stats

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the DataFrames belong to."""
        return self.edges.sparkSession

    @property
    def arcs(self) -> DataFrame:
        """The edges without their attributes."""
        return self.edges.select(*ENDPOINT_COLUMNS)

    @property
    def ids(self) -> ColumnStats:
        """The count and range of the vertex ids, computed on first access unless provided."""
        if self.known_ids is None:
            self.known_ids = compute_column_stats(self.vertices, "id")
        return self.known_ids

    def with_edges(self, edges: DataFrame) -> Graph:
        """Return a graph with the same vertices and the given edges."""
        return Graph(self.vertices, edges, self.directed, self.known_ids)

    @contextmanager
    def cached(self) -> Iterator[Graph]:
        """Cache the edges within a `with` block. Useful when they are expensive to recompute."""
        self.edges.persist()
        try:
            yield self
        finally:
            self.edges.unpersist()


def graph_from_tables(
    vertices: DataFrame, edges: DataFrame, directed: bool | None = True
) -> Graph:
    """Build a graph with ids cast to long. Raise `ValueError` if a key column is missing."""
    return Graph(
        _with_long_keys(vertices, ["id"]),
        _with_long_keys(edges, ENDPOINT_COLUMNS),
        directed,
    )


def graph_from_edges(edges: DataFrame, directed: bool | None = True) -> Graph:
    """Build a graph from an edge table, deriving the vertices from its endpoints."""
    return Graph(degrees(edges).select("id"), edges, directed)


def _with_long_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    missing = [key for key in keys if key not in table.columns]
    if missing:
        raise ValueError(
            f"a graph table lacks {', '.join(missing)}; it has {table.columns}"
        )
    return table.withColumns({key: F.col(key).cast("long") for key in keys})


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop rows with a null `src` or `dst`."""
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def add_reverse_arcs(edges: DataFrame) -> DataFrame:
    """Return every arc and its reverse, in one pass over the input."""
    return edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias(*ENDPOINT_COLUMNS)
    )


def distinct_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with `src` < `dst`, excluding self-loops."""
    pairs = edges.filter(F.col("src") != F.col("dst"))
    return pairs.select(
        F.least(*ENDPOINT_COLUMNS).alias("src"),
        F.greatest(*ENDPOINT_COLUMNS).alias("dst"),
    ).distinct()


def join_endpoints(
    edges: DataFrame, table: DataFrame, table_rows: int, how: str
) -> DataFrame:
    """Join both endpoints of each arc to a table's unique `id` using `lookup_join`.

    Every other column `x` of the table is added as `src_x` and `dst_x`.
    """
    joined = edges
    for endpoint in ENDPOINT_COLUMNS:
        lookup = table.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in table.columns
            )
        )
        joined = lookup_join(
            joined, lookup, [endpoint], how, table_rows=table_rows, keys_from=edges
        )
    return joined


def valid_subgraph(graph: Graph, *, read_once: bool = False) -> Graph:
    """Drop arcs with an endpoint that is null or missing from the vertex table.

    For contiguous ids, as in a CSR graph, this is a range filter in the scan. Otherwise it takes
    two joins, and the result is materialized unless `read_once` is set.
    """
    id_stats = graph.ids
    edges = drop_null_endpoints(graph.edges)
    if id_stats.gap_free:
        src_known, dst_known = (
            F.col(endpoint).between(id_stats.low, id_stats.high)
            for endpoint in ENDPOINT_COLUMNS
        )
        return graph.with_edges(edges.filter(src_known & dst_known))
    valid_edges = _filter_arcs_by_ids(
        edges, graph.vertices.select("id"), id_stats.count
    ).select(edges.columns)
    return graph.with_edges(valid_edges if read_once else materialize(valid_edges))


def _filter_arcs_by_ids(edges: DataFrame, ids: DataFrame, id_count: int) -> DataFrame:
    """Keep arcs with both endpoints in `ids`, packing attribute-free arcs if they need shuffling."""
    is_packable = [dtype for _, dtype in (*edges.dtypes, *ids.dtypes)] == ["bigint"] * 3
    if fits_broadcast(ids, id_count) or not is_packable:
        return join_endpoints(edges, ids, id_count, "semi")
    valid_edges = edges
    reverse_exprs = ("dst AS src", "src AS dst")
    for _ in ENDPOINT_COLUMNS:
        valid_edges = PackedArcs.of(valid_edges, id_count, keys_from=edges).starting_at(
            ids.toDF("src")
        )
        valid_edges, edges = valid_edges.selectExpr(*reverse_exprs), edges.selectExpr(
            *reverse_exprs
        )
    return valid_edges


def flag_invalid_arcs(graph: Graph) -> DataFrame:
    """Return all edge rows with a `reason`: 'null_end', 'unknown_end', or null for a valid arc."""
    known_vertices = graph.vertices.select("id", F.lit(True).alias("known"))
    edges = join_endpoints(graph.edges, known_vertices, graph.ids.count, "left")
    reason = F.when(F.isnull("src") | F.isnull("dst"), "null_end").when(
        F.isnull("src_known") | F.isnull("dst_known"), "unknown_end"
    )
    return edges.select(*graph.edges.columns, reason.alias("reason"))


def remap_endpoints(
    edges: DataFrame, id_mapping: DataFrame, mapping_rows: int
) -> DataFrame:
    """Remap both endpoints of each arc using `id_mapping`, a table of (old id, new id) pairs.

    Arcs with an endpoint missing from `id_mapping` are dropped.
    """
    joined = join_endpoints(
        drop_null_endpoints(edges), id_mapping.toDF("id", "name"), mapping_rows, "inner"
    )
    return joined.selectExpr("src_name AS src", "dst_name AS dst")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return `id` and `out_degree` for every source of an arc."""
    sources = drop_null_endpoints(edges).groupBy(F.col("src").alias("id"))
    return sources.agg(F.count("*").alias("out_degree"))


def in_degrees(edges: DataFrame, vertex_count: int | None = None) -> DataFrame:
    """Return `id` and `in_degree` for every destination of an arc.

    Passing `vertex_count` greatly reduces shuffle volume on large graphs.
    """
    if vertex_count is not None:
        return count_by_id(drop_null_endpoints(edges), "dst", "in_degree", vertex_count)
    destinations = drop_null_endpoints(edges).groupBy(F.col("dst").alias("id"))
    return destinations.agg(F.count("*").alias("in_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return `id` and `degree` (in-degree plus out-degree) per endpoint. A self-loop adds 2."""
    return arc_endpoints(edges).groupBy("id").agg(F.count("*").alias("degree"))


def arc_endpoints(edges: DataFrame) -> DataFrame:
    """Return two rows per arc: each endpoint's `id` and `out_degree`, `in_degree` increments."""
    return drop_null_endpoints(edges).selectExpr(
        "stack(2, src, 1L, 0L, dst, 0L, 1L) AS (id, out_degree, in_degree)"
    )


def with_out_degree(graph: Graph) -> Graph:
    """Replace the vertices with the out-degree table. Sinks are dropped; edges are unchanged."""
    return Graph(out_degrees(graph.edges), graph.edges, graph.directed)


def vertex_roles(vertices: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Aggregate `arc_endpoints` rows into each vertex's `out_degree`, `in_degree` and `role`.

    An arc counts even if its other endpoint is not a vertex. The role is 'isolated' with no arcs,
    'sink' with no outgoing arcs, 'source' with no incoming arcs, and 'inner' otherwise.
    """
    known_vertices = vertices.select("id", F.lit(True).alias("listed"))
    no_outgoing = F.col("out_degree") == 0
    no_incoming = F.col("in_degree") == 0
    role = (
        F.when(no_outgoing & no_incoming, "isolated")
        .when(no_outgoing, "sink")
        .when(no_incoming, "source")
    )
    return (
        union_by_name([endpoints, known_vertices])
        .groupBy("id")
        .agg(
            total("out_degree"), total("in_degree"), F.bool_or("listed").alias("listed")
        )
        .filter("listed")
        .select("id", "out_degree", "in_degree", role.otherwise("inner").alias("role"))
    )


def degree_histogram(vertices: DataFrame) -> DataFrame:
    """Count the vertices with exactly, and with at least, each 'out', 'in' and 'total' degree.

    The input comes from `vertex_roles`. Window partitions stay small because M arcs allow only
    about sqrt(2M) distinct degrees.
    """
    per_direction = vertices.selectExpr(
        "stack(3, 'out', out_degree, 'in', in_degree, 'total', out_degree + in_degree)"
        " AS (direction, degree)"
    )
    degree_desc_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return (
        per_direction.groupBy("direction", "degree")
        .agg(F.count("*").alias("vertices"))
        .withColumn("vertices_at_least", F.sum("vertices").over(degree_desc_window))
    )


def asymmetric_pairs(edges: DataFrame) -> DataFrame:
    """List the pairs of ids that have more arcs in one direction than in the other."""
    src, dst = F.col("src"), F.col("dst")
    return (
        edges.filter(src != dst)
        .groupBy(
            F.least(src, dst).alias("low_id"), F.greatest(src, dst).alias("high_id")
        )
        .agg(
            F.count_if(src < dst).alias("forward_arcs"),
            F.count_if(src > dst).alias("backward_arcs"),
        )
        .filter(F.col("forward_arcs") != F.col("backward_arcs"))
    )


def graph_counts(graph: Graph) -> DataFrame:
    """Return one row with `vertex_count` and `edge_count`."""
    return combine_summaries(
        graph.vertices.agg(F.count("*").alias("vertex_count")),
        graph.edges.agg(F.count("*").alias("edge_count")),
    )


def degree_summary(edges: DataFrame) -> DataFrame:
    """Return one row with the distinct endpoint count (`degree_count`) and their `degree_sum`."""
    return degrees(edges).agg(
        F.count("*").alias("degree_count"), total("degree", "degree_sum")
    )


def structure_summary(graph: Graph) -> DataFrame:
    """Count the arcs, self-loops, parallel arcs, sinks and isolated vertices of a valid graph."""
    pair_counts = graph.edges.groupBy(*ENDPOINT_COLUMNS).count()
    multiplicity = F.col("count")
    return combine_summaries(
        pair_counts.agg(
            total(multiplicity, "valid_arcs"),
            total(F.when(F.col("src") == F.col("dst"), multiplicity), "self_loops"),
            total(multiplicity - 1, "parallel_arcs"),
        ),
        vertex_roles(graph.vertices, arc_endpoints(graph.edges)).agg(
            F.count_if(F.col("out_degree") == 0).alias("sinks"),
            F.count_if(F.col("role") == "isolated").alias("isolated"),
        ),
    )
