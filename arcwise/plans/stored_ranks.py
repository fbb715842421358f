"""Persisted PageRank jobs that resume from saved state or refresh when new arcs arrive."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators import pagerank
from arcwise.operators.graph import Graph, valid_subgraph
from arcwise.operators.messages import CachedArcs
from arcwise.operators.pagerank import DEFAULT_SETTINGS
from arcwise.operators.pregel import supersteps
from arcwise.operators.rank_bounds import pagerank_with_error_bound
from arcwise.plans.table_graphs import read_valid_member_graph
from arcwise.sources.graph_files import read_member_graph
from arcwise.sources.tables import SCHEMAS, read_table
from arcwise.storage.keyed_table import KeyedTable
from arcwise.storage.scratch import create_scratch_folder, scratch_scope
from arcwise.storage.snapshots import current_snapshot, new_snapshot


def resumable_pagerank(
    graph: Graph,
    state_dir: str,
    iterations: int,
    *,
    reset: float = DEFAULT_SETTINGS.reset,
    save_every: int = 5,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run PageRank, resuming from the last complete checkpoint in `state_dir`.

    `iterations` is the total across all restarts. Returns the written `ranks` table, normalized to
    sum to 1, or None if `stop_after` ends the job early. Raises ValueError if the checkpoint was
    created with different settings or a different graph.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    job_spec = {
        "reset": reset,
        "iterations": iterations,
        "vertices": fingerprint(graph.vertices.select("id")),
        "edges": fingerprint(graph.arcs),
    }
    checkpoint = current_snapshot(graph.spark, state_dir)
    if checkpoint and checkpoint.details.get("job") != job_spec:
        raise ValueError(
            f"{state_dir} was saved by {checkpoint.details.get('job')}, not by {job_spec}"
        )
    completed = checkpoint.details["iteration"] if checkpoint else 0
    if completed == iterations:
        return checkpoint.read("ranks")

    vertices = (
        checkpoint.read("values") if checkpoint else pagerank.all_out_degrees(graph)
    )
    initial_rank = F.col("rank") if checkpoint else None
    program = pagerank.power_iteration_program(
        reset, pagerank.uniform(graph), initial_rank
    )
    stop_at = (
        iterations
        if stop_after is None
        else min(iterations, max(stop_after, completed))
    )

    def save_checkpoint(table_name: str, df: DataFrame, iteration: int) -> DataFrame:
        with new_snapshot(graph.spark, state_dir) as snapshot:
            snapshot.details.update(job=job_spec, iteration=iteration)
            return snapshot.write(table_name, df)

    with CachedArcs(graph.arcs) as arcs:
        for step in supersteps(vertices, arcs, program, stop_at - completed):
            current = completed + step.number
            if completed < current < iterations and (
                current % save_every == 0 or current == stop_at
            ):
                save_checkpoint("values", step.state, current)
    if stop_at < iterations:
        return None
    ranking = replace(pagerank.rescale_ranks(step), iterations=iterations)
    return save_checkpoint("ranks", ranking.with_iterations("id", "rank"), iterations)


def fingerprint(df: DataFrame) -> list[int]:
    """Return the row count and a checksum that is independent of row order."""
    checksum_expr = F.sum(F.xxhash64(*df.columns).cast("decimal(28, 0)"))
    row_count, checksum = df.agg(F.count("*"), checksum_expr).first()
    return [row_count, int(checksum or 0)]


class RankedGraph:
    """A persisted graph and its ranks, loaded incrementally from named batches of arcs.

    The rank table contains `id`, `rank` and `old_rank` (the rank before the last refresh).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._graph_dir = posixpath.join(root, "graph")
        self._ranks = KeyedTable(
            spark,
            posixpath.join(root, "ranks"),
            "id long, old_rank double, rank double",
            ["id"],
        )

    def add_arcs(self, delivery: str, edges: DataFrame) -> None:
        """Append the arcs that are not already stored under the batch name `delivery`.

        A batch can be resubmitted unchanged or with additional arcs. Raises ValueError if it is
        missing any of its previously stored arcs, since its new arcs can then not be identified.
        """
        arcs = edges.select("src", "dst")
        prior_versions = self._deliveries().get(delivery, [])
        if prior_versions:
            existing_arcs = self._read_versions(prior_versions)
            if fingerprint(existing_arcs) == fingerprint(arcs):
                return
            if not existing_arcs.exceptAll(arcs).isEmpty():
                raise ValueError(
                    f"delivery {delivery!r} has lost arcs; give new arcs a new name"
                )
            arcs = arcs.exceptAll(existing_arcs)
        with new_snapshot(self.spark, self._graph_dir) as snapshot:
            snapshot.write("edges", arcs)
            updated_versions = {delivery: [*prior_versions, snapshot.name]}
            snapshot.details["deliveries"] = self._deliveries() | updated_versions

    def edges(self) -> DataFrame:
        """Return all stored arcs."""
        return self._read_versions(chain.from_iterable(self._deliveries().values()))

    def ranks(self) -> DataFrame:
        """Return the stored rank table."""
        return self._ranks.read()

    def refresh(self, vertices: DataFrame, max_error: float) -> None:
        """Recompute PageRank to an L1 error bound of `max_error`, and upsert the ranks by id.

        `vertices` must include both endpoints of every stored arc. Warm-starts from the stored
        ranks, and is a no-op if no arcs were added since the last refresh.
        """
        load_id = sum(map(len, self._deliveries().values()))
        if self._ranks.has_load(load_id):
            return
        previous_ranks = self.ranks().selectExpr("id", "rank AS old_rank")
        vertex_ranks = vertices.select("id").join(previous_ranks, "id", "left")
        (rank_sum,) = vertex_ranks.agg(F.sum("old_rank")).first()
        initial_rank = F.coalesce("old_rank", F.lit(0.0)) / (rank_sum or 1)
        graph = Graph(vertex_ranks.withColumn("start", initial_rank), self.edges())
        ranking = pagerank_with_error_bound(
            graph, max_error, start="start" if rank_sum else None
        )
        self._ranks.upsert(ranking.ranks.join(previous_ranks, "id", "left"), load_id)

    def _read_versions(self, versions: Iterable[str]) -> DataFrame:
        paths = (
            posixpath.join(self._graph_dir, name, "edges.parquet") for name in versions
        )
        return self.spark.read.schema(SCHEMAS["graph_edges"]).parquet(*paths)

    def _deliveries(self) -> dict[str, list[str]]:
        """Map each batch name to the snapshot versions that contain its arcs."""
        snapshot = current_snapshot(self.spark, self._graph_dir)
        return snapshot.details["deliveries"] if snapshot else {}


def pagerank_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 12,
    stop_after: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Run PageRank up to `stop_after`, then resume using only the inputs and the checkpoint."""
    state_dir = output_dir or create_scratch_folder(spark, "ranks")
    with scratch_scope():
        graph = read_valid_member_graph(spark, data_dir)
        resumable_pagerank(graph, state_dir, iterations, stop_after=stop_after)
    with scratch_scope():
        return resumable_pagerank(
            read_valid_member_graph(spark, data_dir), state_dir, iterations
        )


def pagerank_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str = "new_edges",
    max_error: float = 0.001,
    output_dir: str | None = None,
) -> DataFrame:
    """Store and rank the base graph if needed, then append `new_edges` and refresh the ranks.

    `delivery` names this batch of new arcs. Rerunning with the same name appends only the rows
    added to `new_edges` since the previous run.
    """
    store = RankedGraph(spark, output_dir or create_scratch_folder(spark, "ranks"))
    graph = read_member_graph(spark, data_dir)
    incremental_graph = graph.with_edges(read_table(spark, data_dir, "new_edges"))
    for batch_name, batch_graph in (
        ("graph_edges", graph),
        (delivery, incremental_graph),
    ):
        store.add_arcs(batch_name, valid_subgraph(batch_graph, read_once=True).edges)
        with scratch_scope():
            store.refresh(graph.vertices, max_error)
    return store.ranks()
