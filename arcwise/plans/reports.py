"""Jobs that process uploaded result files with varying headers.

They read the `result_files` table, or the CSV files under `csv_folder` if it is set.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators import results
from arcwise.operators.sizing import compute_column_stats
from arcwise.sources.result_files import read_result_folder, write_markdown_table
from arcwise.sources.tables import read_table
from arcwise.storage.keyed_table import KeyedTable
from arcwise.storage.scratch import create_scratch_folder
from arcwise.storage.snapshots import new_snapshot

# Maps each comparison table column to its display title.
COMPARISON_TITLES = {
    "scenario": "Scenario",
    "status": "Status",
    "peak_rss_human": "Peak RSS",
    "prepare_text": "Prepare Time (s)",
    "total_text": "Total Time (s)",
}
CHART_COLUMNS = ("chart_gib", "chart_prepare", "chart_total")


def result_file_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Unpivot all files to one row per non-empty cell; write files without rows to `errors`."""
    files = _read_files(spark, data_dir, csv_folder)
    with new_snapshot(spark, output_dir) as snapshot:
        snapshot.write("errors", results.rejected_files(files))
    cells = results.named_cells(results.data_rows(files))
    return cells.select("file_id", "scenario", "row_no", "column_name", "value")


def normalized_results(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Parse every data row of every file into typed run metrics."""
    rows = results.data_rows(_read_files(spark, data_dir, csv_folder))
    metric_columns = [
        "peak_rss_bytes",
        "peak_rss_gib",
        "prepare_seconds",
        "total_seconds",
    ]
    runs = results.normalize_runs(results.pick_cells(rows))
    return runs.select("file_id", "row_no", "engine", "status", *metric_columns)


def results_report(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a comparison of the first run in each file; see `publish_comparison`."""
    return publish_comparison(_read_files(spark, data_dir, csv_folder), output_dir)


def publish_comparison(files: DataFrame, output_dir: str | None) -> DataFrame:
    """Write and return the `comparison` table, with its chart values, from each file's first run.

    Also write the table as Markdown to `comparison.md`, and files with no data rows to `errors`.
    """
    report = results.run_report(results.first_runs(files))
    report = report.select("file_id", *COMPARISON_TITLES, *CHART_COLUMNS)
    with new_snapshot(files.sparkSession, output_dir) as snapshot:
        snapshot.write("errors", results.rejected_files(files))
        report = snapshot.write("comparison", report)
        sorted_report = report.sortWithinPartitions("file_id")
        write_markdown_table(
            sorted_report, COMPARISON_TITLES, snapshot.path("comparison.md")
        )
    return report


class ScenarioResults:
    """Persistent tables of each scenario's latest result (`current`) and rejected files (`errors`).

    The latest upload takes precedence, so loads are idempotent and can run in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.current = KeyedTable(
            spark,
            posixpath.join(root, "current"),
            "scenario string, file_id long, written_at timestamp_ntz, status string,"
            " peak_rss_bytes double, total_seconds double",
            ["scenario"],
        )
        self.errors = KeyedTable(
            spark,
            posixpath.join(root, "errors"),
            "file_id long, scenario string, error string",
            ["file_id"],
        )

    def load(self, files: DataFrame) -> None:
        """Merge result files into the tables."""
        self.errors.upsert(results.rejected_files(files))
        candidates = results.first_runs(files).select(self.current.schema.names)
        self.current.merge(candidates, results.latest_per_scenario)


def scenario_results_upsert(
    spark: SparkSession, data_dir: str, *, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Backfill `ScenarioResults` in batches of consecutive file IDs and return the current rows."""
    table = ScenarioResults(
        spark, output_dir or create_scratch_folder(spark, "scenarios")
    )
    files = read_table(spark, data_dir, "result_files")
    id_stats = compute_column_stats(files, "file_id")
    ids_per_load = max(id_stats.high - id_stats.low, 0) // loads + 1
    for first_id in range(id_stats.low, id_stats.high + 1, ids_per_load):
        last_id = min(first_id + ids_per_load - 1, id_stats.high)
        table.load(files.filter(F.col("file_id").between(first_id, last_id)))
    return table.current.read()


def _read_files(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    if csv_folder:
        return read_result_folder(spark, csv_folder)
    return read_table(spark, data_dir, "result_files")
