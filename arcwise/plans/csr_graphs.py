"""Jobs that convert, validate, profile and rank a graph stored as CSR arrays.

`source` is a directory with `graph_metadata`, `csr_indptr` and `csr_indices`, or a database file.
For a database file, every job accepts `prefix` to select a graph, and a `memory_limit`.
Exported tables are written to `export_dir`, or to scratch space if it is not set. Ranking jobs
also save their result when given an `output_dir`; see `EngineRun.save`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from arcwise.operators import csr as arrays
from arcwise.operators import graph as graphs
from arcwise.operators import sketches
from arcwise.operators.csr_checks import count_violations, find_violations
from arcwise.operators.pagerank import DEFAULT_SETTINGS, RankSettings
from arcwise.operators.parcels import NUMERIC_ARROW_BATCH_CONF
from arcwise.operators.rank_bounds import estimate_top_vertices
from arcwise.plans.engines import Workload, run_engine
from arcwise.session import session_settings, create_small_df
from arcwise.sources.graph_files import (
    ReaderOptions,
    export_csr,
    read_csr,
    read_csr_part,
)
from arcwise.storage.snapshots import new_snapshot

DECLARED_FIELDS = {"n_nodes": "long", "n_edges": "long", "directed": "boolean"}


def read_graph_metadata(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Return the graph's declared `n_nodes`, `n_edges` and `directed` as one row."""
    return arrays.summarize_metadata(
        read_csr_part(spark, source, "metadata", **reader_options)
    )


def csr_vertices(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Return every vertex ID declared in the metadata, including isolated vertices."""
    vertices, _ = arrays.declared_vertices(
        read_csr_part(spark, source, "metadata", **reader_options)
    )
    return vertices


def csr_ranges(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Return the index range that holds the neighbors of each vertex (`src`)."""
    return arrays.csr_ranges(read_csr_part(spark, source, "indptr", **reader_options))


def csr_edges(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Decode the CSR arrays into one row per arc, without exporting any tables."""
    csr = read_csr(spark, source, **reader_options)
    return arrays.csr_to_edges(csr.indptr, csr.indices)


def csr_export_tables(
    spark: SparkSession,
    source: str,
    *,
    export_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Export vertex and edge tables with a manifest, and return the exported edge table."""
    graph, _ = export_csr(read_csr(spark, source, **reader_options), export_dir)
    return graph.edges


def graph_load_profile(
    spark: SparkSession,
    source: str,
    *,
    export_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Export and load the graph, and return its declared and measured sizes."""
    payload = run_engine(
        spark, "load", Workload(source, export_dir=export_dir, **reader_options)
    ).payload
    return _payload_row(
        spark, payload, "vertex_count", "edge_count", "degree_count", "degree_sum"
    )


def csr_pagerank_pregel(
    spark: SparkSession,
    source: str,
    *,
    settings: RankSettings = DEFAULT_SETTINGS,
    export_dir: str | None = None,
    output_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Export the graph and run Pregel PageRank on vertices with out-arcs until all vote to halt."""
    workload = Workload(source, settings, export_dir=export_dir, **reader_options)
    run = run_engine(spark, "pregel", workload, output_dir)
    return run.ranking.with_iterations("id", "rank")


def csr_pagerank_delta(
    spark: SparkSession,
    source: str,
    *,
    reset: float = DEFAULT_SETTINGS.reset,
    tol: float = DEFAULT_SETTINGS.tol,
    export_dir: str | None = None,
    output_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Export the graph and run PageRank on all vertices, propagating only deltas above `tol`."""
    workload = Workload(
        source, RankSettings(reset, tol), export_dir=export_dir, **reader_options
    )
    return run_engine(spark, "delta", workload, output_dir).ranking.with_iterations(
        "id", "rank"
    )


def csr_pagerank_fixed(
    spark: SparkSession,
    source: str,
    *,
    reset: float = DEFAULT_SETTINGS.reset,
    iterations: int = 10,
    export_dir: str | None = None,
    output_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Export the graph and run PageRank on all vertices for a fixed number of iterations."""
    settings = RankSettings(reset, max_iter=iterations)
    workload = Workload(source, settings, export_dir=export_dir, **reader_options)
    return run_engine(spark, "delta", workload, output_dir).ranking.ranks.select(
        "id", "rank"
    )


def csr_pagerank_probability(
    spark: SparkSession,
    source: str,
    *,
    settings: RankSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Rank all vertices directly from the CSR arrays, with scores that sum to 1."""
    run = run_engine(
        spark, "native", Workload(source, settings, **reader_options), output_dir
    )
    return run.ranking.with_iterations("id", "rank")


def pagerank_summary(
    spark: SparkSession,
    source: str,
    *,
    engine: str = "delta",
    settings: RankSettings = DEFAULT_SETTINGS,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Run PageRank with `engine` and return one row of graph size, iterations and output counts."""
    payload = run_engine(
        spark, engine, Workload(source, settings, **reader_options)
    ).payload
    return _payload_row(
        spark, payload, "iterations", "score_count", "result_edge_count"
    )


def pagerank_top_approx(
    spark: SparkSession,
    source: str,
    *,
    count: int = 20,
    relative_error: float = 0.1,
    absolute_error: float = 0.0005,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Estimate the top vertices within the error bounds, without waiting for full convergence."""
    graph = graphs.valid_subgraph(
        arrays.graph_from_csr(read_csr(spark, source, **reader_options))
    )
    with session_settings(spark, NUMERIC_ARROW_BATCH_CONF), graph.cached():
        return estimate_top_vertices(graph, count, relative_error, absolute_error)


def csr_vertex_roles(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Return every declared vertex with its degrees and role: isolated, sink, source or inner."""
    csr = read_csr(spark, source, **reader_options)
    vertices, _ = arrays.declared_vertices(csr.metadata)
    return graphs.vertex_roles(
        vertices, arrays.csr_arc_endpoints(csr.indptr, csr.indices)
    )


def degree_distribution(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Compute histograms of out-degree, in-degree and total degree over all vertices."""
    return graphs.degree_histogram(csr_vertex_roles(spark, source, **reader_options))


def csr_validate(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Write rows that fail CSR validation to `violations`, and return counts by rule."""
    csr = read_csr(spark, source, **reader_options)
    with new_snapshot(spark, output_dir) as snapshot:
        violations = snapshot.write("violations", find_violations(csr))
    return count_violations(violations)


def csr_transpose(
    spark: SparkSession, source: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Return the CSR array elements of the transposed graph (every arc reversed)."""
    graph = arrays.graph_from_csr(read_csr(spark, source, **reader_options))
    indptr, indices = arrays.transposed_arrays(graph)
    return arrays.array_elements(indptr=indptr, indices=indices)


def degree_quantiles_approx(
    spark: SparkSession,
    source: str,
    *,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Estimate degree quantiles without decoding the CSR arrays.

    Out-degrees are the index range widths, and in-degrees are the arc counts per target.
    """
    out_degrees = csr_ranges(spark, source, **reader_options).selectExpr(
        "'out'", "stop_idx - start_idx"
    )
    in_degrees = (
        read_csr_part(spark, source, "indices", **reader_options)
        .groupBy("target")
        .count()
    )
    degrees = out_degrees.union(in_degrees.selectExpr("'in'", "count")).toDF(
        "direction", "degree"
    )
    return sketches.estimate_quantiles(
        degrees, "direction", "degree", quantiles, "vertices"
    )


def hub_targets_approx(
    spark: SparkSession,
    source: str,
    *,
    share: float = 0.001,
    **reader_options: Unpack[ReaderOptions],
) -> DataFrame:
    """Find the targets that receive at least `share` of all arcs."""
    return sketches.frequent_targets(
        read_csr_part(spark, source, "indices", **reader_options), share
    )


def _payload_row(spark: SparkSession, payload: dict, *count_fields: str) -> DataFrame:
    fields = {**DECLARED_FIELDS, **dict.fromkeys(count_fields, "long")}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return create_small_df(spark, [[payload.get(name) for name in fields]], schema)
