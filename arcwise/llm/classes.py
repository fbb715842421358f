"""Connected components, stored as a membership table that further edges can update."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.operators.graph import (
    add_reverse_arcs,
    degrees,
    distinct_undirected_edges,
    graph_from_edges,
    remap_endpoints,
)
from arcwise.operators.joins import lookup_join
from arcwise.operators.vertex_programs import weak_components
from arcwise.storage.scratch import materialize_with_count, scratch_scope, materialize


@dataclass(frozen=True)
class ConnectedComponents:
    """A `members` table (`id`, `component`) and an upper bound on its row count."""

    members: DataFrame | None
    max_members: int

    @classmethod
    def of(cls, edges_df: DataFrame) -> ConnectedComponents:
        """Compute the connected components of `edges_df` (`src`, `dst`).

        Duplicates mostly form pairs and stars, which are resolved in one pass by assigning each
        vertex to a local highest-degree hub. Only edges between hubs need the iterative algorithm.
        """
        with scratch_scope() as keep:
            undirected_df, num_edges = materialize_with_count(
                distinct_undirected_edges(edges_df)
            )
            if not num_edges:
                return cls(None, 0)
            hubs_df, num_vertices = materialize_with_count(
                _assign_hubs(undirected_df, 2 * num_edges)
            )
            hub_edges_df, num_hub_edges = materialize_with_count(
                distinct_undirected_edges(
                    remap_endpoints(undirected_df, hubs_df, num_vertices)
                )
            )
            if num_hub_edges:
                components = weak_components(graph_from_edges(hub_edges_df)).vertices
                components = cls(
                    components.select("id", "component"), 2 * num_hub_edges
                )
                hubs_df = materialize(
                    components.relabel(hubs_df, "component").select(hubs_df.columns)
                )
            return cls(keep(hubs_df), num_vertices)

    def relabel(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each id in `column` with its component id, leaving unmatched ids unchanged."""
        if self.members is None:
            return df
        members_df = self.members.toDF(column, "_class")
        joined_df = lookup_join(
            df, members_df, [column], "left", table_rows=self.max_members
        )
        return joined_df.withColumn(column, F.coalesce("_class", column)).drop("_class")


def _assign_hubs(edges_df: DataFrame, max_vertices: int) -> DataFrame:
    """Set each vertex's `component` to the highest-degree vertex among it and its neighbours."""
    degrees_df = degrees(edges_df).toDF("dst", "degree")
    neighbours_df = lookup_join(
        add_reverse_arcs(edges_df), degrees_df, ["dst"], table_rows=max_vertices
    )
    candidates_df = neighbours_df.unionByName(
        degrees_df.withColumn("src", F.col("dst"))
    )
    hub_id = F.max(F.struct("degree", "dst"))["dst"]
    return candidates_df.groupBy(F.col("src").alias("id")).agg(
        hub_id.alias("component")
    )
