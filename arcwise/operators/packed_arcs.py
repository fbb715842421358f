"""Arcs packed into batches and co-partitioned with their source vertices for local joins."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from arcwise.operators.joins import SALT, plan_salting
from arcwise.operators.packed_sums import (
    HOME_PARTITION,
    RUN_BITS,
    VertexPartitioner,
    shuffle_and_sum_packets,
    make_partial_sum_packer,
    packet_schema,
    sum_by_id,
)
from arcwise.operators.parcels import (
    PACKED_BATCH_COL,
    pack_batches,
    find_run_starts,
    unpack_batches,
)
from arcwise.operators.sizing import executor_heap, choose_partition_count

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND = "_band"

# A task unpacks one band of arcs at a time, so smaller executors get smaller bands.
ARCS_PER_BAND = 9_000_000
HEAP_BYTES_PER_ARC = 1024

# More arcs per partition means more map-side aggregation before the shuffle. This many packed
# bands use about as much memory as a single unpacked one.
BANDS_PER_PARTITION = 4


@dataclass(frozen=True)
class PackedArcs:
    """Packed arc batches (`parcels`), partitioned by source using the `homes` partitioner.

    Arcs from `hubs` are salted across all partitions. Within a partition, all arcs to the same
    destination share a `BAND`, so a partition too large to unpack at once still emits only one
    partial sum per destination.
    """

    parcels: DataFrame
    homes: VertexPartitioner
    hubs: DataFrame | None

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        vertex_count: int,
        *,
        max_bands: int = 1,
        keys_from: DataFrame | None = None,
    ) -> PackedArcs:
        """Pack arcs that have 64-bit endpoint ids, a non-null source and only numeric attributes.

        Multiple bands suit `sums`, but not the methods that return a partition's arcs.
        `keys_from` is an optional, cheaper DataFrame to sample for hubs.
        """
        spark = edges.sparkSession
        arcs_per_band = min(ARCS_PER_BAND, executor_heap(spark) // HEAP_BYTES_PER_ARC)
        keys_df = edges if keys_from is None else keys_from
        salting = plan_salting(keys_df, ["src"], arcs_per_band * max_bands)
        num_partitions = max(
            salting.partitions, choose_partition_count(spark, vertex_count)
        )
        num_bands = max(1, math.ceil(salting.rows / (num_partitions * arcs_per_band)))
        partitioner = VertexPartitioner.plan(spark, num_partitions)
        partition_label = partitioner.of("src", None if salting.hot is None else SALT)
        band_id = partition_label * num_bands + F.pmod(
            F.hash(F.shiftright("dst", RUN_BITS)), F.lit(num_bands)
        )
        packed_df = pack_batches(
            salting.split(edges).withColumn(BAND, band_id), BAND, "src"
        )
        packed_df = partitioner.move(packed_df, F.expr(f"int({BAND} div {num_bands})"))
        return cls(
            packed_df.sortWithinPartitions(HOME_PARTITION), partitioner, salting.hot
        )

    def weighted(self, edges: DataFrame) -> DataFrame:
        """Return `src`, `dst` and a `weight` of 1 / out-degree, or null if the out-degree is 0.

        Out-degrees are counted within each partition. The few hubs have arcs in several
        partitions, so their degrees are computed from the original `edges` instead.
        """
        hub_degrees = {}
        if self.hubs is not None:
            hub_edges_df = edges.join(F.broadcast(self.hubs), "src", "semi")
            hub_degrees = dict(
                hub_edges_df.groupBy("src").agg(F.count("dst")).collect()
            )

        def add_weights(packed_batches: pa.Table) -> pa.Table:
            src_ids, (counts,) = sum_by_id(
                pa.concat_tables(
                    map(
                        _count_out_degrees,
                        unpack_batches(packed_batches[PACKED_BATCH_COL]),
                    )
                )
            )
            degrees = counts.to_numpy().copy()
            for hub_index in np.flatnonzero(np.isin(src_ids, list(hub_degrees))):
                degrees[hub_index] = hub_degrees[src_ids[hub_index]]
            weights = pa.array(1 / np.maximum(degrees, 1), mask=degrees == 0)
            joined_tables = _join_packed_arcs(
                packed_batches, pa.table({"src": src_ids, "weight": weights})
            )
            return pa.concat_tables(
                table.select(["src", "dst", "weight"]) for table in joined_tables
            )

        return self.parcels.groupBy(HOME_PARTITION).applyInArrow(
            add_weights, "src long, dst long, weight double"
        )

    def starting_at(self, sources: DataFrame) -> DataFrame:
        """Return `src` and `dst` of arcs whose `src` is in `sources`, ignoring repeated sources."""

        def semi_join(packed_batches: pa.Table, local_sources: pa.Table) -> pa.Table:
            _, unique_indices = np.unique(
                local_sources["src"].to_numpy(), return_index=True
            )
            tables = [
                table.select(["src", "dst"])
                for table in _join_packed_arcs(
                    packed_batches, local_sources.take(unique_indices)
                )
            ]
            return pa.concat_tables(tables) if tables else pa.table({})

        return self._beside(sources).applyInArrow(semi_join, "src long, dst long")

    def sums(
        self, values_df: DataFrame, weight_cols: Mapping[str, str | None]
    ) -> DataFrame:
        """Send each `src`'s values along its arcs and sum them in each `id`'s home partition.

        `weight_cols` maps each value column to the arc attribute to multiply it by, or to None.
        """
        names = list(weight_cols)
        pack_partial_sums = make_partial_sum_packer(self.homes, names)

        def build_messages(arcs: pa.Table) -> list[pa.RecordBatch]:
            columns = {
                name: (
                    pc.multiply(arcs[name], arcs[weight_col])
                    if weight_col
                    else arcs[name]
                )
                for name, weight_col in weight_cols.items()
            }
            return pa.table({"dst": arcs["dst"], **columns}).to_batches()

        def compute_partial_sums(
            packed_batches: pa.Table, local_values: pa.Table
        ) -> pa.Table:
            packets = []
            band_ids = packed_batches[BAND].to_numpy()
            for band_id in np.unique(band_ids):
                joined_tables = _join_packed_arcs(
                    packed_batches.filter(band_ids == band_id), local_values
                )
                packets.extend(
                    pack_partial_sums(
                        batch
                        for arcs in joined_tables
                        for batch in build_messages(arcs)
                    )
                )
            return pa.Table.from_batches(packets) if packets else pa.table({})

        packets_df = self._beside(values_df).applyInArrow(
            compute_partial_sums, packet_schema(names)
        )
        return shuffle_and_sum_packets(packets_df, self.homes, names)

    def _beside(self, values_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup each partition's packed arcs with the values of its vertices and of all hubs."""
        partitioner = self.homes
        values_df = values_df.where(F.col("src").isNotNull())
        if HOME_PARTITION not in values_df.columns:
            values_df = partitioner.move(values_df, partitioner.of("src"))
        if self.hubs is not None:
            other_partitions = F.explode(
                F.array_remove(F.lit(list(partitioner.labels)), F.col(HOME_PARTITION))
            )
            hub_values_df = values_df.join(F.broadcast(self.hubs), "src", "semi")
            values_df = values_df.unionByName(
                partitioner.move(hub_values_df, other_partitions)
            )
        return self.parcels.groupBy(HOME_PARTITION).cogroup(
            values_df.groupBy(HOME_PARTITION)
        )


def _count_out_degrees(arcs: pa.Table) -> pa.Table:
    """Count a batch's arcs by `src`, excluding those with a null destination."""
    src_ids = arcs["src"].to_numpy()
    has_dst = arcs["dst"].is_valid().to_numpy()
    run_starts = find_run_starts(src_ids)
    counts = np.add.reduceat(has_dst, run_starts, dtype=np.int64)
    return pa.table({"src": src_ids[run_starts], "out_degree": counts})


def _join_packed_arcs(packed_batches: pa.Table, values: pa.Table) -> Iterator[pa.Table]:
    """Inner-join packed arcs to `values` on `src`, one batch at a time."""
    if not len(values):
        return
    values = values.take(np.argsort(values["src"].to_numpy()))
    value_ids = values["src"].to_numpy()
    values = values.select(
        [name for name in values.column_names if name not in ("src", HOME_PARTITION)]
    )
    for arcs in unpack_batches(packed_batches[PACKED_BATCH_COL]):
        src_ids = arcs["src"].to_numpy()
        low = np.searchsorted(value_ids, src_ids[0])
        high = np.searchsorted(value_ids, src_ids[-1], "right")
        if high - low < len(src_ids):
            value_indices, arc_indices = _find_matching_indices(
                value_ids[low:high], src_ids
            )
        else:
            arc_indices, value_indices = _find_matching_indices(
                src_ids, value_ids[low:high]
            )
        arcs = arcs.take(arc_indices)
        matched_values = values.take(low + value_indices)
        yield pa.table(
            [*arcs.columns, *matched_values.columns],
            [*arcs.column_names, *matched_values.column_names],
        )


def _find_matching_indices(
    probe_keys: np.ndarray, target_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all equal pairs in two sorted arrays, searching for each probe key."""
    match_starts = np.searchsorted(target_keys, probe_keys)
    counts = np.searchsorted(target_keys, probe_keys, "right") - match_starts
    target_indices = np.repeat(
        match_starts - (np.cumsum(counts) - counts), counts
    ) + np.arange(counts.sum())
    return np.repeat(np.arange(len(probe_keys)), counts), target_indices
