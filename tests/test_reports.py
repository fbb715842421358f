"""Test result file parsing and reports, using Python's CSV reader as the reference."""

import csv
import io
import random
from pathlib import Path
from arcwise.plans import reports
from arcwise.sources.tables import read_table
from arcwise.storage.snapshots import current_snapshot, read_output
from tests.brute_force import parse_csv_rows, figures
from tests.support import assert_same_rows, to_row_tuples, run_sql

GIB = 1024**3


def read_uploads(data_dir: str) -> list[tuple]:
    files = to_row_tuples(
        run_sql(data_dir, "FROM result_files ORDER BY written_at, file_id")
    )
    return [(*metadata, parse_csv_rows(text)) for *metadata, text in files]


def get_latest_results(data_dir: str) -> list[tuple]:
    latest = {}
    for file_id, scenario, written_at, rows in read_uploads(data_dir):
        for run in map(figures, rows[:1]):
            latest[scenario] = (
                file_id,
                written_at,
                run["status"],
                run["peak"],
                run["total"],
            )
    return [(scenario, *result) for scenario, result in latest.items()]


def test_all_nonempty_cells_are_preserved(spark, any_tables):
    expected = [
        (file_id, scenario, row_no, name, value)
        for file_id, scenario, _, rows in read_uploads(any_tables)
        for row_no, row in enumerate(rows, 1)
        for name, value in row.items()
        if value
    ]
    assert_same_rows(reports.result_file_cells(spark, any_tables), expected)


def test_all_rows_are_normalized(spark, any_tables):
    expected = []
    for file_id, _, _, rows in read_uploads(any_tables):
        for row_no, row in enumerate(rows, 1):
            status, peak, prepare, total = figures(row).values()
            engine = row.get("engine") or None
            expected.append(
                (file_id, row_no, engine, status, peak, peak / GIB, prepare, total)
            )
    assert_same_rows(reports.normalized_results(spark, any_tables), expected)


def test_report_uses_first_row_and_rejects_files_without_rows(
    spark, any_tables, tmp_path
):
    expected, rejected = [], []
    for file_id, scenario, _, rows in read_uploads(any_tables):
        if not rows:
            rejected.append((file_id,))
            continue
        status, peak, *times = figures(rows[0]).values()
        formatted_times = [
            "n/a" if seconds is None else f"{seconds:.2f}" for seconds in times
        ]
        chart_values = [peak / GIB, *(seconds or 0.0 for seconds in times)]
        formatted_peak = rows[0].get("peak_rss_human", "n/a")
        expected.append(
            (file_id, scenario, status, formatted_peak, *formatted_times, *chart_values)
        )
    assert_same_rows(
        reports.results_report(spark, any_tables, output_dir=str(tmp_path)), expected
    )
    assert_same_rows(
        read_output(spark, str(tmp_path), "errors").select("file_id"), rejected
    )


def test_report_accepts_csv_folder_as_input(spark, tmp_path):
    input_dir = tmp_path / "uploads"
    output_dir = str(tmp_path / "report")
    input_dir.mkdir()
    (input_dir / "a+b|100% é.csv").write_text("returncode,total_seconds\n0,1.5\n1,9\n")
    (input_dir / "other.csv").write_text("load_seconds,peak_rss_human\n2,1.00 GiB\n")
    (input_dir / "header.csv").write_text("returncode\n")
    (input_dir / "nothing.csv").write_text("")
    (input_dir / "notes.txt").write_text("a\nb\n")

    reports.results_report(spark, "", csv_folder=str(input_dir), output_dir=output_dir)
    errors = read_output(spark, output_dir, "errors").select("scenario", "error")
    assert_same_rows(errors, [("header", "header only"), ("nothing", "empty")])
    (report_file,) = Path(
        current_snapshot(spark, output_dir).path("comparison.md")
    ).glob("part-*")
    header, _, *lines = report_file.read_text().splitlines()
    assert (
        header == "| Scenario | Status | Peak RSS | Prepare Time (s) | Total Time (s) |"
    )
    assert sorted(lines) == [
        "| a+b\\|100% é | ok | n/a | n/a | 1.50 |",
        "| other | failed | 1.00 GiB | 2.00 | n/a |",
    ]


def test_upsert_keeps_latest_upload_per_scenario(spark, any_tables):
    actual = reports.scenario_results_upsert(spark, any_tables)
    assert_same_rows(actual, get_latest_results(any_tables))


def test_loads_are_idempotent_and_order_independent(spark, awkward_tables, tmp_path):
    files = read_table(spark, awkward_tables, "result_files")
    for batch_id in (2, 0, 2, 1):
        table = reports.ScenarioResults(spark, str(tmp_path))
        table.load(files.filter(f"file_id % 3 = {batch_id}"))
    assert_same_rows(table.current.read(), get_latest_results(awkward_tables))
    assert table.errors.read().count() == 8
