"""One-off and iterative message passing along arcs, with aggregation by destination."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.graph import Graph, drop_null_endpoints
from arcwise.operators.joins import SaltingPlan, lookup_join, plan_salting
from arcwise.operators.packed_arcs import BANDS_PER_PARTITION, PackedArcs
from arcwise.operators.packed_sums import HOME_PARTITION
from arcwise.operators.parcels import NUMERIC_ARROW_BATCH_CONF
from arcwise.operators.sizing import (
    ROWS_PER_TASK,
    max_row_bytes,
    repeated_broadcast_budget,
    max_rows_per_task,
    shuffled_join_strategy,
)
from arcwise.session import session_settings

# Maximum number of senders to list in a filter, which lets the cache scan skip other batches.
SPARSE_SENDER_THRESHOLD = 32
ARCS_PER_CACHED_BATCH = 10_000

PACKED_TYPES = {"int", "bigint", "float", "double"}


class Sender(Protocol):
    """A callable that sends and aggregates the messages of one superstep."""

    def __call__(self, senders: DataFrame, max_senders: int | None = None) -> DataFrame:
        """Send from up to `max_senders` vertices and return each `id`'s aggregated messages."""


@dataclass(frozen=True)
class Message:
    """A `value` computed from an arc's source, and the aggregate applied at its destination.

    A null value sends nothing. `reduce` may also read the arc's attributes, such as a weight.
    `max_bytes` bounds a variable-size value, which is never broadcast without it. `weight` names
    an arc attribute to multiply the value by before aggregation.
    """

    value: Column
    reduce: Callable[[Column], Column]
    max_bytes: int | None = None
    weight: str | None = None


def aggregate_messages(graph: Graph, messages: Mapping[str, Message]) -> DataFrame:
    """Send messages once along every arc, and return `id` and the aggregated values.

    Destinations that receive no messages are omitted.
    """
    outgoing_df = graph.vertices.select(_outgoing_columns(messages)).dropna(
        how="all", subset=list(messages)
    )
    joined_df = lookup_join(
        drop_null_endpoints(graph.edges),
        outgoing_df,
        ["src"],
        table_rows=graph.ids.count,
    )
    return joined_df.groupBy(F.col("dst").alias("id")).agg(
        *_message_aggregates(messages)
    )


def messages_fit_broadcast(
    messages: Mapping[str, Message], vertices: DataFrame, vertex_count: int
) -> bool:
    """Return whether messages from `vertex_count` vertices are guaranteed to fit in a broadcast."""
    budget = repeated_broadcast_budget(vertices.sparkSession)
    return vertex_count * _message_bytes(messages, vertices) < budget


class _ArcLayout(NamedTuple):
    arcs: DataFrame
    spread: SaltingPlan
    size: int

    def arcs_of(self, senders: DataFrame, sender_count: int) -> DataFrame:
        """Return the arcs, filtered by sender if that skips most cached batches."""
        batches_per_partition = (
            self.size / self.spread.partitions / ARCS_PER_CACHED_BATCH
        )
        if sender_count > min(SPARSE_SENDER_THRESHOLD, batches_per_partition / 2):
            return self.arcs
        predicates = (
            F.col("src") == row.id
            for row in senders.select("id").take(SPARSE_SENDER_THRESHOLD)
        )
        return self.arcs.filter(reduce(operator.or_, predicates, F.lit(False)))

    def join(self, values_df: DataFrame, size_bytes: float) -> DataFrame:
        """Join the arcs on `src` to values totalling `size_bytes`, shuffling only the values."""
        salting = self.spread
        strategy = shuffled_join_strategy(
            values_df.sparkSession, size_bytes, salting.partitions
        )
        replicated_df = salting.replicate(values_df).repartition(
            salting.partitions, *salting.columns
        )
        return self.arcs.join(replicated_df.hint(strategy), salting.columns)


class CachedArcs:
    """Context manager that partitions and caches arcs once, so supersteps never reshuffle them.

    If one message per vertex fits in a broadcast, arcs are partitioned by destination and sending
    needs no shuffle. Otherwise they are partitioned by source, and only the senders and partially
    aggregated messages are shuffled. In both cases a hub's arcs are salted across partitions, and
    each partition is sorted by source, so a small set of senders reads few cached batches.

    Sums of doubles, as in PageRank, shuffle the least data. Arcs are stored compressed in their
    source's `HOME_PARTITION`, vertices co-located with them by `placed` are not reshuffled either,
    and only packed partial sums are shuffled.

    If the arcs derive from a cached DataFrame, pass it as `replaces`. It serves the first
    superstep as is, and is unpersisted once a second superstep makes repartitioning worthwhile.
    """

    def __init__(self, edges: DataFrame, replaces: DataFrame | None = None):
        self._edges = drop_null_endpoints(edges)
        self._replaces = replaces
        self._sent = False
        self._layouts: dict[str, _ArcLayout] = {}
        self._packed: PackedArcs | None = None

    @classmethod
    def of(cls, graph: Graph) -> CachedArcs:
        """Build from a graph's arcs, taking ownership of its `Graph.cached` cache, if any."""
        return cls(graph.arcs, graph.edges if graph.edges.is_cached else None)

    def __enter__(self) -> CachedArcs:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for layout in self._layouts.values():
            layout.arcs.unpersist()
        self._layouts.clear()
        if self._packed is not None:
            self._packed.parcels.unpersist()
            self._packed = None

    def prepare(self, vertices: DataFrame, vertex_count: int) -> None:
        """Warm the cache for one numeric message from each of `vertex_count` vertices."""
        partition_key = self._key_for(
            {"number": Message(F.lit(0.0), F.sum)}, vertices, vertex_count
        )
        if partition_key == HOME_PARTITION:
            self._at_home(vertex_count)
        else:
            self._layout(partition_key)

    def placed(
        self, messages: Mapping[str, Message], vertices: DataFrame, vertex_count: int
    ) -> DataFrame:
        """Repartition vertices by `HOME_PARTITION` if their `messages` will be aggregated there.

        The aggregated messages then include `HOME_PARTITION` too; see `preserve_partitioning`.
        """
        if self._key_for(messages, vertices, vertex_count) != HOME_PARTITION:
            return vertices
        partitioner = self._at_home(vertex_count).homes
        return partitioner.move(vertices, partitioner.of("id"))

    def sender(
        self, messages: Mapping[str, Message], vertices: DataFrame, vertex_count: int
    ) -> Sender:
        """Return a function that sends `messages` from up to `vertex_count` rows like `vertices`.

        It chooses a join strategy on every call, based on the number of senders.
        """
        spark = vertices.sparkSession
        outgoing_cols = _outgoing_columns(messages)
        agg_exprs = _message_aggregates(messages)
        row_bytes = _message_bytes(messages, vertices)
        budget = repeated_broadcast_budget(spark)
        partition_key = self._key_for(messages, vertices, vertex_count)
        get_layout = partial(
            self._layout, partition_key, max_rows_per_task(spark, row_bytes)
        )

        def send_packed(
            senders: DataFrame, max_senders: int | None = None
        ) -> DataFrame:
            partition_cols = (
                [HOME_PARTITION] if HOME_PARTITION in senders.columns else []
            )
            weight_cols = {name: message.weight for name, message in messages.items()}
            sums_df = self._at_home(vertex_count).sums(
                senders.select(*outgoing_cols, *partition_cols), weight_cols
            )
            return sums_df.select("id", *messages, *partition_cols)

        def send(senders: DataFrame, max_senders: int | None = None) -> DataFrame:
            sender_count = vertex_count if max_senders is None else max_senders
            values_df = senders.select(outgoing_cols)
            is_first_superstep, self._sent = not self._sent, True
            if (
                partition_key == "dst"
                and is_first_superstep
                and self._replaces is not None
            ):
                joined_df = self._edges.join(F.broadcast(values_df), "src")
            elif sender_count * row_bytes < budget:
                joined_df = (
                    get_layout()
                    .arcs_of(senders, sender_count)
                    .join(F.broadcast(values_df), "src")
                )
            else:
                joined_df = get_layout().join(values_df, sender_count * row_bytes)
            return joined_df.groupBy(F.col("dst").alias("id")).agg(*agg_exprs)

        return send_packed if partition_key == HOME_PARTITION else send

    def _key_for(
        self, messages: Mapping[str, Message], vertices: DataFrame, vertex_count: int
    ) -> str:
        """Return the column to partition the arcs by for these messages."""
        if messages_fit_broadcast(messages, vertices, vertex_count):
            return "dst"
        dtypes = {
            **dict(self._edges.dtypes),
            **dict(vertices.select(_outgoing_columns(messages)).dtypes),
        }
        all_double_sums = all(
            m.reduce is F.sum and dtypes[name] == "double"
            for name, m in messages.items()
        )
        is_packable = (
            dtypes["src"] == dtypes["dst"] == "bigint"
            and set(dtypes.values()) <= PACKED_TYPES
        )
        return HOME_PARTITION if all_double_sums and is_packable else "src"

    def _layout(
        self, partition_key: str, arcs_per_task: int = ROWS_PER_TASK
    ) -> _ArcLayout:
        if partition_key not in self._layouts:
            salting = plan_salting(self._edges, [partition_key], arcs_per_task)
            arcs = salting.split(self._edges).repartition(
                salting.partitions, *salting.columns
            )
            arcs = arcs.sortWithinPartitions("src")
            self._layouts[partition_key] = _ArcLayout(
                arcs, salting, self._fill_cache(arcs)
            )
        return self._layouts[partition_key]

    def _at_home(self, vertex_count: int) -> PackedArcs:
        if self._packed is None:
            self._packed = PackedArcs.of(
                self._edges, vertex_count, max_bands=BANDS_PER_PARTITION
            )
            with session_settings(self._edges.sparkSession, NUMERIC_ARROW_BATCH_CONF):
                self._fill_cache(self._packed.parcels)
        return self._packed

    def _fill_cache(self, arcs: DataFrame) -> int:
        # The planner only knows a cache's partitioning once it has been materialized.
        row_count = arcs.persist().count()
        if self._replaces is not None:
            self._replaces.unpersist()
            self._replaces = None
        return row_count


def _message_bytes(messages: Mapping[str, Message], vertices: DataFrame) -> float:
    size_bounds = [message.max_bytes for message in messages.values()]
    value_bytes = None if None in size_bounds else max(size_bounds)
    return max_row_bytes(vertices.select(_outgoing_columns(messages)), value_bytes)


def _outgoing_columns(messages: Mapping[str, Message]) -> list[Column]:
    value_cols = (message.value.alias(name) for name, message in messages.items())
    return [F.col("id").alias("src"), *value_cols]


def _weighted_message(name: str, message: Message) -> Column:
    return (
        F.col(name) if message.weight is None else F.col(name) * F.col(message.weight)
    )


def _message_aggregates(messages: Mapping[str, Message]) -> list[Column]:
    return [
        message.reduce(_weighted_message(name, message)).alias(name)
        for name, message in messages.items()
    ]
