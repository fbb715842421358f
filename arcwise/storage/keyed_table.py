"""Merge-on-read upserts on plain Parquet.

Each load appends its rows as a new layer, and readers resolve each key to the latest layer that
contains it. Similarly sized layers are compacted, so the layer count stays logarithmic and a
small load never rewrites a large table.
"""

from __future__ import annotations

import operator
import posixpath
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from arcwise.operators.sizing import broadcast_if_small
from arcwise.storage.scratch import checkpoint, release
from arcwise.storage.snapshots import Snapshot, current_snapshot, discard, new_snapshot

MIN_LAYERS_TO_COMPACT = 4

# Maximum number of range predicates pushed down to the scan to cover the keys in a load.
KEY_RANGES = 128


def read_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current rows of a table maintained by another job, using its stored schema."""
    snapshot = current_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no job has completed a load in {root}")
    return KeyedTable(
        spark, root, snapshot.details["schema"], snapshot.details["keys"]
    ).read()


class KeyedTable:
    """A persistent table with one row per key, updated by a single writer in atomic loads.

    A load may have a monotonically increasing ID, such as a micro-batch ID. Loads at or below the
    last committed ID are skipped, which makes replays after a restart idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._layout = {"schema": schema, "keys": self.keys}
        snapshot = current_snapshot(spark, root)
        self._layers: dict[str, int] = snapshot.details["layers"] if snapshot else {}
        self._last_load: int | None = (
            snapshot.details["last_load"] if snapshot else None
        )
        self._written_here: dict[str, Snapshot] = {}

    def has_load(self, load_id: int | None) -> bool:
        """Return whether the given load has already been committed."""
        return (
            load_id is not None
            and self._last_load is not None
            and load_id <= self._last_load
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest_rows(list(self._layers))

    def matching(self, lookup_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the current rows that match `lookup_df` on the key `columns`.

        Range filters on the first column are pushed down to the scan. Layers are sorted by key, so
        pages between the ranges are skipped and one old key does not force a scan of all later keys.
        """
        if not self._layers:
            return self.read()
        row_count, range_filter = _build_key_range_filter(lookup_df, columns[0])
        keys_df = broadcast_if_small(lookup_df.select(*columns).distinct(), row_count)
        return self._newest_rows(
            list(self._layers),
            lambda df: df.filter(range_filter).join(keys_df, [*columns], "semi"),
        )

    def touched(self, columns: Sequence[str]) -> DataFrame:
        """Return all rows of the groups, keyed by `columns`, that the latest load updated."""
        latest_df = self._newest_rows(list(self._layers)[-1:])
        return self.matching(latest_df, columns) if len(self._layers) > 1 else latest_df

    def upsert(self, df: DataFrame, load_id: int | None = None) -> None:
        """Insert the rows of `df`, replacing existing rows by key. Keys in `df` must be unique."""
        if not self.has_load(load_id):
            self._fold_layers()
            self._add_layer(df, self._last_load if load_id is None else load_id)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Apply `combine` to `df` and the existing rows with the same keys, and upsert the result."""
        if self.has_load(load_id):
            return
        if not self._layers:
            self.upsert(combine(df), load_id)
            return
        updates_df = checkpoint(combine(df))
        self.upsert(
            combine(updates_df.unionByName(self.matching(updates_df, self.keys))),
            load_id,
        )
        release(updates_df)

    def _newest_rows(
        self,
        layers: list[str],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        paths = [posixpath.join(self.root, layer, "rows.parquet") for layer in layers]
        if len(paths) < 2:
            return filter_rows(reader.parquet(*paths)).select(self.schema.names)
        layer_dfs = (
            reader.parquet(p).withColumn("_layer", F.lit(i))
            for i, p in enumerate(paths)
        )
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
        return (
            filter_rows(reduce(DataFrame.unionByName, layer_dfs))
            .withColumn("_age", F.row_number().over(newest_first))
            .filter(F.col("_age") == 1)
            .select(self.schema.names)
        )

    def _add_layer(
        self, df: DataFrame, load_id: int | None, replaces: Sequence[str] = ()
    ) -> None:
        observation = Observation()
        sorted_df = df.to(self.schema).sortWithinPartitions(*self.keys)
        layers = {
            name: size for name, size in self._layers.items() if name not in replaces
        }
        with new_snapshot(self.spark, self.root) as snapshot:
            snapshot.write(
                "rows", sorted_df.observe(observation, F.count("*").alias("rows"))
            )
            layers[snapshot.name] = observation.get["rows"]
            snapshot.details.update(self._layout, layers=layers, last_load=load_id)
        self._layers, self._last_load = layers, load_id
        self._written_here[snapshot.name] = snapshot

    def _fold_layers(self) -> None:
        """Compact all layers starting at the oldest one no larger than its successors combined."""
        names = list(self._layers)
        sizes = list(self._layers.values())
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        layers_to_compact = names[next(start_indices, len(names)) :]
        if len(layers_to_compact) < MIN_LAYERS_TO_COMPACT:
            return
        # Cleanup of the previous compaction is deferred until now so in-flight readers can finish.
        for name in self._written_here.keys() - names:
            discard(self._written_here.pop(name))
        compacted_df = self._newest_rows(layers_to_compact).repartitionByRange(
            *self.keys
        )
        self._add_layer(compacted_df, self._last_load, replaces=layers_to_compact)


def _build_key_range_filter(lookup_df: DataFrame, column: str) -> tuple[int, Column]:
    """Return the row count of `lookup_df` and a range predicate covering all values of `column`."""
    key = F.col(column)
    row_count, min_key, max_key = lookup_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    if min_key == max_key or not isinstance(
        lookup_df.schema[column].dataType, IntegralType
    ):
        return row_count, key.between(min_key, max_key)
    bucket = F.floor(
        (key.cast("double") - float(min_key))
        / float(max_key - min_key)
        * (KEY_RANGES - 1)
    )
    ranges = lookup_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return row_count, reduce(
        operator.or_, (key.between(lower, upper) for _, lower, upper in ranges)
    )
