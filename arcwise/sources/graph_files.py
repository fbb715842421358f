"""Graphs on storage: as CSR tables, or as `vertices.parquet` and `edges.parquet`."""

from __future__ import annotations

import posixpath
from typing import NamedTuple, TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from arcwise.operators.csr import Csr, DeclaredSize, declared_size, graph_from_csr
from arcwise.operators.graph import Graph, graph_from_tables
from arcwise.operators.parcels import NUMERIC_ARROW_BATCH_CONF
from arcwise.session import session_settings
from arcwise.sources.csr_database import read_csr_database
from arcwise.sources.tables import read_table, table_path
from arcwise.storage.scratch import scratch_scope
from arcwise.storage.snapshots import current_snapshot, new_snapshot

CSR_TABLES = {
    "metadata": "graph_metadata",
    "indptr": "csr_indptr",
    "indices": "csr_indices",
}
DATABASE_SUFFIXES = (".duckdb", ".db")


class ReaderOptions(TypedDict, total=False):
    """Table prefix and memory limit for reading a database file; see `read_csr`."""

    prefix: str | None
    memory_limit: str | None


class Manifest(NamedTuple):
    """Declared size and table paths of an exported graph."""

    n_nodes: int
    n_edges: int
    directed: bool | None
    edge_path: str
    vertex_path: str


def read_csr(
    spark: SparkSession,
    source: str,
    prefix: str | None = None,
    memory_limit: str | None = None,
) -> Csr:
    """Read CSR arrays from a database file, a directory of `CSR_TABLES`, or `write_csr` output.

    `prefix` and `memory_limit` apply to database files; see `read_csr_database`.
    """
    if source.endswith(DATABASE_SUFFIXES):
        return read_csr_database(spark, source, prefix, memory_limit)
    return Csr(*(read_csr_part(spark, source, part) for part in CSR_TABLES))


def read_csr_part(
    spark: SparkSession, source: str, part: str, **reader_options: Unpack[ReaderOptions]
) -> DataFrame:
    """Read the 'metadata', 'indptr' or 'indices' table from any source `read_csr` supports."""
    if source.endswith(DATABASE_SUFFIXES):
        return getattr(read_csr_database(spark, source, **reader_options), part)
    snapshot = current_snapshot(spark, source)
    return read_table(
        spark, snapshot.path("") if snapshot else source, CSR_TABLES[part]
    )


def write_csr(
    csr: Csr, mapping: DataFrame, output_dir: str | None
) -> tuple[Csr, DataFrame]:
    """Overwrite the CSR arrays and id mapping in `output_dir`, and return both as read back."""
    with new_snapshot(mapping.sparkSession, output_dir) as snapshot:
        tables = (
            snapshot.write(name, getattr(csr, part))
            for part, name in CSR_TABLES.items()
        )
        return Csr(*tables), snapshot.write("csr_mapping", mapping)


def write_graph_parquet(
    graph: Graph, output_dir: str | None, declared: DeclaredSize | None = None
) -> tuple[Graph, Manifest]:
    """Overwrite the graph in `output_dir`, read it back, and return it with its manifest.

    The manifest is stored with the tables and records the `declared` size if given, otherwise the
    actual row counts.
    """
    with new_snapshot(graph.spark, output_dir) as snapshot:
        vertices = snapshot.write("vertices", graph.vertices)
        edges = snapshot.write("edges", graph.edges)
        size = declared or DeclaredSize(vertices.count(), edges.count(), graph.directed)
        paths = snapshot.path("edges.parquet"), snapshot.path("vertices.parquet")
        manifest = Manifest(*size, *paths)
        snapshot.details.update(manifest._asdict())
    return Graph(vertices, edges, size.directed, graph.known_ids), manifest


def export_csr(csr: Csr, output_dir: str | None) -> tuple[Graph, Manifest]:
    """Decode CSR arrays into vertex and edge tables, and write them with `write_graph_parquet`."""
    size = declared_size(csr.metadata)
    with scratch_scope(), session_settings(
        csr.indices.sparkSession, NUMERIC_ARROW_BATCH_CONF
    ):
        return write_graph_parquet(graph_from_csr(csr, size.directed), output_dir, size)


def read_graph_parquet(spark: SparkSession, graph_dir: str) -> Graph:
    """Read `write_graph_parquet` output, or a plain directory with the vertex and edge tables."""
    snapshot = current_snapshot(spark, graph_dir)
    tables_dir = snapshot.path("") if snapshot else graph_dir
    directed = snapshot.details.get("directed", True) if snapshot else True
    paths = (
        posixpath.join(tables_dir, f"{name}.parquet") for name in ("vertices", "edges")
    )
    return graph_from_tables(*map(spark.read.parquet, paths), directed)


def read_member_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read all columns of `graph_vertices` and `graph_edges`, and validate their key columns."""
    paths = (table_path(data_dir, name) for name in ("graph_vertices", "graph_edges"))
    return graph_from_tables(*map(spark.read.parquet, paths))
