"""Encode and decode graphs stored as compressed sparse row (CSR) arrays.

Each array is a table whose `pos` column holds the element index, so row order never matters.
The targets of vertex `v` run from position `ptr[v]` up to, but excluding, the next offset's `ptr`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators import ordering
from arcwise.operators.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    arc_endpoints,
    out_degrees,
    remap_endpoints,
    valid_subgraph,
)
from arcwise.operators.joins import union_by_name
from arcwise.operators.packed_sums import HOME_PARTITION, VertexPartitioner
from arcwise.operators.parcels import (
    PACKED_BATCH_COL,
    shuffle_packed_batches,
    unpack_batches,
)
from arcwise.operators.sizing import (
    FIELD_BYTES,
    ColumnStats,
    broadcast_budget,
    max_row_bytes,
    compute_column_stats,
    compute_column_stats_per_frame,
    choose_partition_count,
    shuffled_join_strategy,
)
from arcwise.session import create_small_df
from arcwise.storage.scratch import materialize_with_metrics

# Ranges and targets are joined on buckets of 2^6 positions, so each bucket fits a 64-bit mask.
BUCKET_BITS = 6

# Size of a bucket row excluding its source ids: header, bucket id, bitmask and an empty array.
BUCKET_BYTES = 6 * FIELD_BYTES

SPAN_STAT_EXPRS = (
    "count(first) AS count",
    "coalesce(sum(last - first + 1), 0) AS width_sum",
    "coalesce(max(last - first + 1), 0) AS widest",
    "min(first) AS low",
    "max(last) AS high",
    "bool_or(falls) AS any_falling",
)


@dataclass(frozen=True)
class Csr:
    """The three tables of a CSR graph.

    `metadata` has a row per block of vertex ids (`first_id`, `n_nodes`, `n_edges`, `directed`),
    `indptr` holds the offsets (`pos`, `ptr`) and `indices` holds the targets (`pos`, `target`).
    """

    metadata: DataFrame
    indptr: DataFrame
    indices: DataFrame


class DeclaredSize(NamedTuple):
    """Graph size and directedness declared in the metadata, which may not match the arrays."""

    n_nodes: int
    n_edges: int
    directed: bool | None


def summarize_metadata(metadata: DataFrame) -> DataFrame:
    """Return one row with total `n_nodes` and `n_edges`, and `directed` from the first block."""
    directed = F.min_by("directed", "first_id").alias("directed")
    return metadata.agg(total("n_nodes"), total("n_edges"), directed)


def declared_size(metadata: DataFrame) -> DeclaredSize:
    """Collect the result of `summarize_metadata` to the driver."""
    return DeclaredSize(*summarize_metadata(metadata).first())


def vertex_range(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """Generate vertex ids from `start` (inclusive) to `stop` (exclusive)."""
    return spark.range(
        start, stop, numPartitions=choose_partition_count(spark, stop - start)
    ).toDF("id")


def covered_ids(metadata: DataFrame) -> DataFrame:
    """Return a row with `first_id` and `id` for every id that a metadata block covers."""
    blocks = metadata.filter(F.col("n_nodes") > 0).select("first_id", "n_nodes")
    row_count, max_block_size = blocks.agg(total("n_nodes"), F.max("n_nodes")).first()
    first = F.col("first_id")
    last = F.col("first_id") + (F.col("n_nodes") - 1)
    ids = ordering.explode_span(
        blocks, first, last, "id", longest=max_block_size or 0, rows=row_count
    )
    return ids.drop("n_nodes")


def declared_vertices(metadata: DataFrame) -> tuple[DataFrame, ColumnStats | None]:
    """Return the distinct ids covered by the blocks, and their stats if known at no extra cost.

    Blocks are normally contiguous. Their inner boundaries then cancel out, leaving only the two
    outer ones, and the ids can be generated without a shuffle.
    """
    boundaries = (
        metadata.filter(F.col("n_nodes") > 0)
        .selectExpr("stack(2, first_id, 1, first_id + n_nodes, -1) AS (id, opened)")
        .groupBy("id")
        .agg(total("opened"))
        .filter(F.col("opened") != 0)
        .take(3)
    )
    if len(boundaries) != 2:
        return covered_ids(metadata).select("id").distinct(), None
    start, stop = sorted(row.id for row in boundaries)
    return vertex_range(metadata.sparkSession, start, stop), ColumnStats(
        stop - start, start, stop - 1
    )


def csr_ranges(
    indptr: DataFrame, position_stats: ColumnStats | None = None
) -> DataFrame:
    """Pair consecutive offsets into rows of `src`, `start_idx` and `stop_idx`.

    The last offset only ends a range. Empty and decreasing ranges are preserved.
    `position_stats` is computed from the `pos` column if not provided.
    """
    if (position_stats or compute_column_stats(indptr, "pos")).gap_free:
        indexed_offsets = indptr.withColumn("place", F.col("pos"))
    else:
        indexed_offsets = ordering.with_row_number(indptr, ["pos"], "place")
    next_offset = F.lead("ptr").over(Window.partitionBy(ordering.BLOCK).orderBy("pos"))
    return (
        ordering.split_into_overlapping_blocks(indexed_offsets, "place", ahead=1)
        .select("pos", "ptr", next_offset)
        .toDF("src", "start_idx", "stop_idx")
        .filter(F.col("stop_idx").isNotNull())
    )


def csr_to_edges(
    indptr: DataFrame, indices: DataFrame, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Decode the arrays into one `src`, `dst` row per arc.

    Spark would run a plain range join as a nested loop join. This uses an equi-join on position
    buckets, which is linear in the graph's size and spreads a hub's range over many buckets.
    A position yields one arc per range containing it, or none if it is outside all ranges.
    """
    return _VertexSpans.measure(indptr, indices).edges(bucket_bits)


def csr_arc_endpoints(indptr: DataFrame, indices: DataFrame) -> DataFrame:
    """Return rows that sum to the same degrees as `arc_endpoints` of the decoded arcs.

    Well-formed arrays do not need decoding: a range's width is its source's out-degree, and
    each target within the ranges is one incoming arc.
    """
    vertex_spans = _VertexSpans.measure(indptr, indices)
    if vertex_spans.any_falling or not vertex_spans.targets.gap_free:
        return arc_endpoints(vertex_spans.edges(BUCKET_BITS))
    targets_in_range = vertex_spans.indices.filter(
        F.col("pos").between(vertex_spans.low, vertex_spans.high)
    )
    return union_by_name(
        [
            vertex_spans.spans.selectExpr(
                "src AS id", "last - first + 1 AS out_degree"
            ),
            targets_in_range.selectExpr("target AS id", "1L AS in_degree"),
        ]
    )


@dataclass(frozen=True)
class _VertexSpans:
    """Non-empty per-vertex `spans` (`src`, `first`, `last`) of `indices`, with their statistics."""

    spans: DataFrame
    indices: DataFrame
    targets: ColumnStats
    count: int
    width_sum: int
    widest: int
    low: int | None
    high: int | None
    any_falling: bool | None

    @classmethod
    def measure(cls, indptr: DataFrame, indices: DataFrame) -> _VertexSpans:
        """Materialize the spans and compute `SPAN_STAT_EXPRS` in the same pass."""
        offset_stats, target_stats = compute_column_stats_per_frame(
            [indptr, indices], "pos"
        )
        if target_stats.high - target_stats.low > 2 * target_stats.count:
            indptr, indices = _compact_positions(indptr, indices)
            target_stats = ColumnStats(target_stats.count, 0, target_stats.count - 1)

        # Clip the ranges so a corrupt offset cannot extend beyond the target positions.
        start = F.col("start_idx")
        stop = F.col("stop_idx")
        overlaps_targets = (
            (start < stop) & (start <= target_stats.high) & (stop > target_stats.low)
        )
        first = F.when(overlaps_targets, F.greatest(start, F.lit(target_stats.low)))
        last = F.when(overlaps_targets, F.least(stop - 1, F.lit(target_stats.high)))
        ranges = csr_ranges(indptr, offset_stats).filter(start != stop)
        is_decreasing = (stop < start).alias("falls")
        ranges = ranges.select(
            "src", first.alias("first"), last.alias("last"), is_decreasing
        )
        ranges, metrics = materialize_with_metrics(
            ranges, list(map(F.expr, SPAN_STAT_EXPRS))
        )
        return cls(ranges.drop("falls").dropna(), indices, target_stats, **metrics)

    def edges(self, bucket_bits: int) -> DataFrame:
        """Join each target to the spans that contain its position."""
        num_buckets = ((self.targets.high - self.targets.low) >> bucket_bits) + 2
        # A span is replicated per bucket boundary it crosses; only overlapping spans share one.
        extra_rows = (
            self.count + (self.width_sum >> bucket_bits)
            if self.any_falling
            else num_buckets
        )
        span_rows = self.count + extra_rows
        size_bytes = num_buckets * BUCKET_BYTES + span_rows * FIELD_BYTES
        exceeds_broadcast_budget = size_bytes >= broadcast_budget(
            self.spans.sparkSession
        )
        if exceeds_broadcast_budget and self.count and not self.any_falling:
            return self._edges_by_stripe()
        spans = ordering.explode_span(
            self.spans,
            F.shiftright("first", bucket_bits),
            F.shiftright("last", bucket_bits),
            "bucket",
            longest=(self.widest >> bucket_bits) + 2,
            rows=span_rows,
        )
        if self.any_falling or bucket_bits > BUCKET_BITS:
            joined = self._meet_targets(
                spans, span_rows * max_row_bytes(spans), bucket_bits
            )
            return joined.filter("pos BETWEEN first AND last").selectExpr(
                "src", "target AS dst"
            )

        # Non-decreasing offsets give contiguous spans, so each bucket is one row holding its
        # source ids and a bitmask of span starts. A popcount then finds each target's source.
        start_bit = f"greatest(first - shiftleft(bucket, {bucket_bits}), 0)"
        by_bucket = spans.groupBy("bucket").agg(
            F.expr(f"bit_or(shiftleft(1L, int({start_bit}))) AS starts"),
            F.sort_array(F.collect_list("src")).alias("owners"),
        )
        span_rank = (
            f"bit_count(shiftleft(starts, 63 - int(pos & {(1 << bucket_bits) - 1})))"
        )
        return (
            self._meet_targets(by_bucket, size_bytes, bucket_bits)
            .filter(F.col("pos").between(self.low, self.high))
            .selectExpr(f"owners[{span_rank} - 1] AS src", "target AS dst")
        )

    def _edges_by_stripe(self) -> DataFrame:
        """Decode contiguous spans by range-partitioning positions into one stripe per task."""
        spark = self.spans.sparkSession
        num_positions = self.high - self.low + 1
        num_stripes = choose_partition_count(spark, num_positions + self.count)
        stripe_width = math.ceil(num_positions / num_stripes)
        partition_key = (
            VertexPartitioner.plan(spark, num_stripes)
            .numbered("stripe")
            .alias(HOME_PARTITION)
        )

        def get_stripe_id(position_col: str) -> Column:
            return F.expr(f"({position_col} - {self.low}L) div {stripe_width}")

        def decode(spans: pa.Table, targets: pa.Table) -> pa.Table:
            if not len(spans) or not len(targets):
                return pa.table({})
            spans, targets = (
                pa.concat_tables(unpack_batches(side[PACKED_BATCH_COL]))
                for side in (spans, targets)
            )
            spans = spans.sort_by("first")
            targets = targets.take(np.argsort(targets["pos"].to_numpy(), kind="stable"))
            span_ranks = np.searchsorted(
                spans["first"].to_numpy(), targets["pos"].to_numpy(), "right"
            )
            return pa.table(
                {"src": spans["src"].take(span_ranks - 1), "dst": targets["target"]}
            )

        spans = ordering.explode_span(
            self.spans,
            get_stripe_id("first"),
            get_stripe_id("last"),
            "stripe",
            longest=self.widest // stripe_width + 2,
            rows=self.count + num_stripes,
        )
        spans = shuffle_packed_batches(
            spans.select(partition_key, "first", "src"),
            HOME_PARTITION,
            "first",
            num_stripes,
        )
        targets_in_range = self.indices.filter(
            F.col("pos").between(self.low, self.high)
        )
        targets_in_range = targets_in_range.withColumn("stripe", get_stripe_id("pos"))
        targets = shuffle_packed_batches(
            targets_in_range.select(partition_key, "pos", "target"),
            HOME_PARTITION,
            "pos",
            num_stripes,
        )
        dtypes = dict(self.spans.dtypes + self.indices.dtypes)
        cogrouped = spans.groupBy(HOME_PARTITION).cogroup(
            targets.groupBy(HOME_PARTITION)
        )
        return cogrouped.applyInArrow(
            decode, f"src {dtypes['src']}, dst {dtypes['target']}"
        )

    def _meet_targets(
        self, table: DataFrame, size_bytes: float, bucket_bits: int
    ) -> DataFrame:
        """Join the targets on `bucket` to a table no larger than `size_bytes`."""
        spark = table.sparkSession
        targets = self.indices.withColumn("bucket", F.shiftright("pos", bucket_bits))
        if size_bytes < broadcast_budget(spark):
            return targets.join(F.broadcast(table), "bucket")
        num_partitions = choose_partition_count(
            spark, self.targets.count + int(size_bytes) // FIELD_BYTES
        )
        strategy = (
            "merge"
            if self.any_falling
            else shuffled_join_strategy(spark, size_bytes, num_partitions)
        )
        targets, table = (
            side.repartition(num_partitions, "bucket") for side in (targets, table)
        )
        return targets.join(table.hint(strategy), "bucket")


def _compact_positions(
    indptr: DataFrame, indices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reindex sparse target positions consecutively from 0 and adjust the offsets to match."""
    merged = union_by_name(
        [
            indptr.selectExpr("ptr AS place", "0 AS targets", "pos AS value"),
            indices.selectExpr("pos AS place", "1 AS targets", "target AS value"),
        ]
    )
    prefix_sums = ordering.with_exclusive_prefix_sum(
        merged, merged.columns, "targets", "earlier"
    )
    return (
        prefix_sums.filter("targets = 0").selectExpr("value AS pos", "earlier AS ptr"),
        prefix_sums.filter("targets = 1").selectExpr(
            "earlier AS pos", "value AS target"
        ),
    )


def graph_from_csr(csr: Csr, directed: bool | None = True) -> Graph:
    """Build a graph from CSR arrays without adding reverse arcs or dropping arcs to unknown ids."""
    vertices, id_stats = declared_vertices(csr.metadata)
    return Graph(vertices, csr_to_edges(csr.indptr, csr.indices), directed, id_stats)


def graph_to_csr(graph: Graph) -> tuple[Csr, DataFrame]:
    """Encode a graph's valid arcs as CSR arrays, reindexing arbitrary vertex ids from 0 to N-1.

    Also returns the mapping from index (`pos`) to `id`. Indices are assigned in ascending id order.
    """
    vertex_count = graph.ids.count
    mapping = ordering.with_row_number(graph.vertices.select("id"), ["id"], "pos")
    edges = remap_endpoints(graph.edges, mapping, vertex_count)
    indptr, indices = _encode_csr_arrays(
        vertex_range(graph.spark, 0, vertex_count + 1), edges
    )
    metadata = indices.agg(
        F.lit(0).cast("long").alias("first_id"),
        F.lit(vertex_count).cast("long").alias("n_nodes"),
        F.count("*").alias("n_edges"),
        F.lit(graph.directed).cast("boolean").alias("directed"),
    )
    return Csr(metadata, indptr, indices), mapping.select("pos", "id")


def transposed_arrays(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the offsets and targets listing each vertex's in-neighbors, preserving vertex ids."""
    reversed_arcs = valid_subgraph(graph).edges.selectExpr("dst AS src", "src AS dst")
    offset_ids = graph.vertices.select("id")
    if graph.ids.count:
        offset_ids = offset_ids.union(
            create_small_df(graph.spark, [(graph.ids.high + 1,)], "id long")
        )
    return _encode_csr_arrays(offset_ids, reversed_arcs)


def _encode_csr_arrays(
    offset_ids: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Index the sorted arcs and, for each of `offset_ids`, count the arcs from lower ids."""
    indexed_edges = ordering.with_row_number(edges, ENDPOINT_COLUMNS, "pos")
    widths = (
        union_by_name([offset_ids, out_degrees(indexed_edges)])
        .groupBy("id")
        .agg(total("out_degree"))
    )
    offsets = ordering.with_exclusive_prefix_sum(widths, ["id"], "out_degree", "ptr")
    return offsets.selectExpr("id AS pos", "ptr"), indexed_edges.selectExpr(
        "pos", "dst AS target"
    )


def array_elements(**arrays: DataFrame) -> DataFrame:
    """Union two-column array tables into rows of `array_name`, `pos` and `value`."""
    return union_by_name(
        [
            array.toDF("pos", "value").select(
                F.lit(name).alias("array_name"), "pos", "value"
            )
            for name, array in arrays.items()
        ]
    )
