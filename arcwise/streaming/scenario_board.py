"""A per-scenario summary of results, updated incrementally as result files are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwise.operators.results import scenario_board
from arcwise.sources.tables import stream_table
from arcwise.streaming.maintained_table import StreamingUpsertTable


class ScenarioBoard(StreamingUpsertTable):
    """`scenario_board` as a streaming aggregation, with one small state row per scenario."""

    schema = (
        "scenario string, files long, rejected_files long, ok_files long,"
        " best_total_seconds double, max_peak_gib double, last_written_at timestamp_ntz"
    )
    keys = ("scenario",)

    def __init__(self, result_files: DataFrame, root: str | None = None):
        super().__init__(scenario_board(result_files), root)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rewrite replayed batches instead of skipping them: Spark commits the aggregation state
        # only if the batch is consumed. The rows are running totals, so the upsert is idempotent.
        self.result.upsert(batch_df)


def scenario_board_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update `ScenarioBoard` with all available `result_files`, and return it."""
    return ScenarioBoard(
        stream_table(spark, data_dir, "result_files"), output_dir
    ).catch_up()
