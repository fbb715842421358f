"""The current status of each run, derived from streams of exit events and log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.functions.display import status_text
from arcwise.functions.payload import RESULT_MARKER, parse_payload
from arcwise.operators.joins import union_by_name
from arcwise.operators.run_records import payload_field
from arcwise.sources.tables import stream_table
from arcwise.streaming.maintained_table import StreamingUpsertTable


class RunStatus(StreamingUpsertTable):
    """Each run's status ('running', 'ok' or 'failed'), log line count and result.

    The streams are unioned rather than joined, so either may arrive first. To deduplicate log
    lines, each run's line numbers are tracked in a bitmap split into 64-bit pages.
    """

    schema = (
        "run_id long, engine string, status string, log_lines long, result_line_no long,"
        " total_seconds double"
    )
    keys = ("run_id",)

    def __init__(
        self, exit_events: DataFrame, logs: DataFrame, root: str | None = None
    ):
        super().__init__(
            union_by_name([_exit_pages(exit_events), _line_pages(logs)]), root
        )
        self.pages = self.table(
            "pages",
            "run_id long, page long, lines_seen long, engine string, returncode long,"
            " result_line_no long, total_seconds double",
            ["run_id", "page"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pages.merge(batch_df, _combine_pages, batch_id)
        line_count = F.sum(F.bit_count("lines_seen")).alias("log_lines")
        runs = (
            self.pages.touched(["run_id"])
            .groupBy("run_id")
            .agg(line_count, *_status_aggregates())
        )
        status = F.when(F.isnull("returncode"), "running")
        runs = runs.withColumn(
            "status", status.otherwise(status_text(F.col("returncode") == 0))
        )
        self.result.upsert(runs, batch_id)


def _exit_pages(exit_events: DataFrame) -> DataFrame:
    return exit_events.selectExpr(
        "run_id", "0L AS page", "0L AS lines_seen", "engine", "returncode"
    )


def _line_pages(logs: DataFrame) -> DataFrame:
    is_result = F.col("line").startswith(RESULT_MARKER)
    return logs.withColumn(
        "payload", F.when(is_result, parse_payload(F.col("line")))
    ).select(
        "run_id",
        F.expr("shiftright(line_no, 6) AS page"),
        F.expr("shiftleft(1L, int(line_no & 63)) AS lines_seen"),
        F.when(is_result, F.col("line_no")).alias("result_line_no"),
        payload_field("total_seconds"),
    )


def _combine_pages(pages: DataFrame) -> DataFrame:
    lines_seen = F.bit_or("lines_seen").alias("lines_seen")
    return pages.groupBy("run_id", "page").agg(lines_seen, *_status_aggregates())


def _status_aggregates() -> list[Column]:
    return [
        *(
            F.max(name).alias(name)
            for name in ("engine", "returncode", "result_line_no")
        ),
        F.max_by("total_seconds", "result_line_no").alias("total_seconds"),
    ]


def run_status_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update `RunStatus` with all available `bench_runs` and `run_logs`, and return it."""
    exit_events, logs = (
        stream_table(spark, data_dir, name) for name in ("bench_runs", "run_logs")
    )
    return RunStatus(exit_events, logs, output_dir).catch_up()
