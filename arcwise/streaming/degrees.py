"""A vertex degree table, updated incrementally from a stream of new arcs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators.graph import arc_endpoints
from arcwise.sources.tables import read_table, stream_table
from arcwise.streaming.maintained_table import StreamingUpsertTable

# Batch ID for the initial load of existing arcs, which precedes the first micro-batch.
INITIAL_LOAD = -1


class DegreeTable(StreamingUpsertTable):
    """Vertex degrees, initialized from `existing_arcs` and updated by each batch of `new_arcs`."""

    schema = "id long, out_degree long, in_degree long, degree long"
    keys = ("id",)

    def __init__(
        self, existing_arcs: DataFrame, new_arcs: DataFrame, root: str | None = None
    ):
        super().__init__(new_arcs, root)
        self.apply(existing_arcs, INITIAL_LOAD)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.merge(
            arc_endpoints(batch_df).withColumn("degree", F.lit(1)),
            _sum_degrees,
            batch_id,
        )


def _sum_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("id").agg(
        total("out_degree"), total("in_degree"), total("degree")
    )


def degrees_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the `DegreeTable` of `graph_edges` with all available `new_edges`, and return it."""
    existing_arcs = read_table(spark, data_dir, "graph_edges")
    return DegreeTable(
        existing_arcs, stream_table(spark, data_dir, "new_edges"), output_dir
    ).catch_up()
