"""Base class for streaming jobs that upsert each micro-batch into a persistent table."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arcwise.storage.keyed_table import KeyedTable
from arcwise.storage.scratch import create_scratch_folder, scratch_scope


class StreamingUpsertTable(ABC):
    """A `result` table under `root`, upserted by every micro-batch of a stream.

    The streaming checkpoint, also under `root`, tracks source offsets, and each table records its
    last committed batch ID. A job restarted on the same `root` therefore applies every row
    exactly once, regardless of where it stopped.
    """

    schema: str
    keys: Sequence[str]

    def __init__(self, stream: DataFrame, root: str | None = None):
        self.stream = stream
        self.spark = stream.sparkSession
        self.root = root or create_scratch_folder(self.spark, "stream")
        self.result = self.table("result", self.schema, self.keys)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Open the keyed table `name` under the job's root folder."""
        return KeyedTable(self.spark, posixpath.join(self.root, name), schema, keys)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing any arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", posixpath.join(self.root, "progress"))
            .foreachBatch(self._apply_and_release)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result.read()

    def _apply_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
