"""Per-run memory metrics, updated incrementally from a stream of raw process samples.

A sample can arrive weeks late and attach a whole process subtree to its tick, so no watermark can
safely finalize a tick. Samples are therefore persisted in a table rather than the state store,
and each micro-batch recomputes totals only for the affected ticks.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators.process_trees import TICK_KEY, peak_rss, process_tree_rss
from arcwise.sources.tables import SCHEMAS, read_table, stream_table
from arcwise.streaming.maintained_table import StreamingUpsertTable

SAMPLE_KEY = [*TICK_KEY, "pid"]
WINDOW_LENGTH = "10 seconds"


class _TickTotals(StreamingUpsertTable):
    """Stores the total RSS per tick and re-aggregates the `keys` groups whose totals changed."""

    def __init__(self, samples: DataFrame, runs: DataFrame, root: str | None = None):
        super().__init__(samples, root)
        self.runs = runs
        self.samples = self.table("samples", SCHEMAS["process_samples"], SAMPLE_KEY)
        self.totals = self.table(
            "totals",
            "run_id long, window_start timestamp_ntz, tick long, rss_bytes long, root_bytes long",
            ["run_id", "window_start", "tick"],
        )

    @abstractmethod
    def summarize(self, totals: DataFrame) -> DataFrame:
        """Aggregate the per-tick totals of complete groups into result rows."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.samples.upsert(batch_df.dropDuplicates(SAMPLE_KEY), batch_id)
        totals = process_tree_rss(self.samples.touched(TICK_KEY), self.runs)
        totals = totals.withColumn(
            "window_start", F.window("sampled_at", WINDOW_LENGTH)["start"]
        )
        self.totals.upsert(totals, batch_id)
        self.result.upsert(self.summarize(self.totals.touched(self.keys)), batch_id)


class PeakMemory(_TickTotals):
    """Peak process tree RSS and number of sampled ticks so far for each run."""

    schema = "run_id long, peak_rss_bytes long, samples long"
    keys = ("run_id",)

    def summarize(self, totals: DataFrame) -> DataFrame:
        return peak_rss(totals)


class MemoryTimeline(_TickTotals):
    """Per-run memory usage in tumbling windows, based on the root process's sample time."""

    schema = (
        "run_id long, window_start timestamp_ntz, samples long, max_rss_bytes long,"
        " mean_rss_bytes double"
    )
    keys = ("run_id", "window_start")

    def summarize(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self.keys).agg(
            F.count("*").alias("samples"),
            F.max("rss_bytes").alias("max_rss_bytes"),
            F.avg("rss_bytes").alias("mean_rss_bytes"),
        )


def peak_rss_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update `PeakMemory` with all available `process_samples`, and return it."""
    samples = stream_table(spark, data_dir, "process_samples")
    return PeakMemory(
        samples, read_table(spark, data_dir, "bench_runs"), output_dir
    ).catch_up()


def memory_timeline_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update `MemoryTimeline` with all available `process_samples`, and return it."""
    samples = stream_table(spark, data_dir, "process_samples")
    return MemoryTimeline(
        samples, read_table(spark, data_dir, "bench_runs"), output_dir
    ).catch_up()
