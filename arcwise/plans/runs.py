"""Jobs over the raw benchmark trace tables: `bench_runs`, `process_samples` and `run_logs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators import process_trees, results, run_analysis
from arcwise.operators import run_records as records
from arcwise.operators.joins import lookup_join
from arcwise.operators.run_analysis import START_ORDER, succeeded
from arcwise.sources.result_files import read_csv_texts, write_csv, write_runs_csv
from arcwise.sources.tables import read_table
from arcwise.storage.scratch import checkpoint
from arcwise.storage.snapshots import new_snapshot


def read_peaks(spark: SparkSession, data_dir: str, runs: DataFrame) -> DataFrame:
    """Return the peak RSS of each run in `runs` that has process tree memory samples."""
    samples = read_table(spark, data_dir, "process_samples")
    return process_trees.peak_rss(process_trees.process_tree_rss(samples, runs))


def process_tree_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum resident memory (RSS) across each run's process tree at every tick."""
    totals = process_trees.process_tree_rss(
        read_table(spark, data_dir, "process_samples"),
        read_table(spark, data_dir, "bench_runs"),
    )
    return totals.select("run_id", "tick", "processes", "rss_bytes")


def peak_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's peak RSS, when it occurred, and its root/descendant process breakdown."""
    runs = read_table(spark, data_dir, "bench_runs")
    peaks = runs.select("run_id").join(
        read_peaks(spark, data_dir, runs), "run_id", "left"
    )
    return peaks.fillna(
        0, ["peak_rss_bytes", "samples", "root_bytes", "descendant_bytes"]
    )


def run_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed result fields from the last result line of every log."""
    graph_fields = ["n_nodes", "n_edges", "directed"]
    run_fields = ["iterations", "score_count", "total_seconds", "edge_path"]
    return records.payload_states(
        read_table(spark, data_dir, "run_logs"), graph_fields + run_fields
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed runs with their failure cause: out of memory, signal or other."""
    failed = read_table(spark, data_dir, "bench_runs").filter(~succeeded())
    classified = records.with_failure_cause(
        failed, read_table(spark, data_dir, "run_logs")
    )
    return classified.select(
        "run_id", "batch_id", "engine", "returncode", "cause", "oom_line_no"
    )


def run_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one result record per run, and return the records' main fields.

    The `records` table contains all fields; `malformed` contains result lines that failed to parse.
    """
    assembled = records.assemble_runs(*_read_trace_tables(spark, data_dir))
    with new_snapshot(spark, output_dir) as snapshot:
        records_df = snapshot.write("records", records.typed_records(assembled))
        malformed = records_df.filter(F.col("malformed_line").isNotNull())
        snapshot.write(
            "malformed", malformed.select("run_id", "result_line_no", "malformed_line")
        )
    base_columns = ["run_id", "engine", "returncode", "peak_rss_bytes", "samples"]
    return records_df.select(
        *base_columns, "n_edges", "score_count", "total_seconds", "error"
    )


def run_records_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all result records to `records.csv` with one header, and return a column summary."""
    assembled = records.assemble_runs(*_read_trace_tables(spark, data_dir))
    with new_snapshot(spark, output_dir) as snapshot:
        path = snapshot.path("records.csv")
        return write_runs_csv(records.text_records(assembled), START_ORDER, path)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's status, formatted peak memory and duration, and batch exit code."""
    runs, samples, logs = _read_trace_tables(spark, data_dir)
    assembled = records.assemble_runs(
        run_analysis.with_batch_exit_code(runs), samples, logs
    )
    summary = records.with_summary_text(assembled)
    text_columns = ["status", "peak_rss_human", "total_text"]
    return summary.select(
        "run_id", "batch_id", "engine", *text_columns, "batch_exit_code"
    )


def benchmark_publish(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish metrics for the latest run of each engine on each graph.

    Writes the run records to `records.csv` and builds the `published` table from that file. Both
    replace the previous snapshot atomically. Measured memory and exit code always take precedence
    over values in the payload.
    """
    runs, *traces = _read_trace_tables(spark, data_dir)
    latest = checkpoint(run_analysis.latest_runs(runs))
    samples, logs = (
        lookup_join(df, latest.select("run_id"), ["run_id"], "semi") for df in traces
    )
    assembled = records.assemble_runs(latest, samples, logs)
    measured_fields = {
        name: F.col(name) for name in (*records.BASE_FIELDS, "db", "run_id")
    }
    fields = {name: records.payload_field(name) for name in records.FIELD_TYPES}
    fields |= {**measured_fields, "error": records.error_field()}
    with new_snapshot(spark, output_dir) as snapshot:
        write_csv(assembled, fields, snapshot.path("records.csv"))
        rows = results.data_rows(read_csv_texts(spark, snapshot.path("records.csv")))
        cells = results.pick_cells(rows, [*results.REPORT_CELLS, "db", "run_id"])
        metrics = results.normalize_runs(cells).select(
            "db",
            F.coalesce("engine", F.lit("")).alias("engine"),
            F.col("run_id").cast("long"),
            "status",
            "peak_rss_gib",
            "prepare_seconds",
            "total_seconds",
        )
        return snapshot.write("published", metrics)


def _read_trace_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("bench_runs", "process_samples", "run_logs")
    return [read_table(spark, data_dir, name) for name in table_names]
