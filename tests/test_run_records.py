"""Test process tree aggregation, payload parsing and run record output."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from arcwise.functions.payload import (
    VALUE_PATTERNS,
    parse_payload,
    cast_payload_value,
    format_payload_value,
)
from arcwise.operators.process_trees import process_tree_rss
from arcwise.operators.run_records import payload_states
from arcwise.plans import runs
from arcwise.session import create_small_df
from arcwise.sources.tables import SCHEMAS, read_table
from arcwise.storage.snapshots import current_snapshot, read_output
from tests.support import assert_same_rows, to_row_tuples

# Synthetic payloads: valid ones map to the expected `n_nodes`; the rest are deliberately malformed.
VALID_PAYLOADS = {
    "{}": None,
    '\t{"n_nodes": 1} \r': 1,
    '{"n_nodes": 1, "n_nodes": 2}': 2,
    '{"n_nodes": 1, "n_nodes": null}': None,
    '{"n_\\u006eodes": -3}': -3,
    '{"N_NODES": 1}': None,
    '{"n_nodes": 1.0}': None,
    '{"n_nodes": 1e2}': None,
    '{"n_nodes": "1"}': None,
    '{"n_nodes": true}': None,
    '{"n_nodes": 9223372036854775807}': 2**63 - 1,
    '{"n_nodes": 9223372036854775808}': None,
    '{"inner": {"n_nodes": 1}, "text": "\\"n_nodes\\": 2"}': None,
    '{"inner": {"twice": 1, "twice": 2}, "n_nodes": 4}': 4,
}
MALFORMED_PAYLOADS = [
    *[
        "",
        "null",
        "7",
        '"text"',
        "[{}]",
        '{"n_nodes": 1',
        '{"n_nodes": 1,}',
        "{'n_nodes': 1}",
    ],
    *[
        '{"n_nodes": NaN}',
        '{"n_nodes": 01}',
        "{n_nodes: 1}",
        "{} x",
        "{}{}",
        "{}}",
        "{}]",
    ],
    *["{},{}", '{}, "more": {}', '{}, "payload": {}'],
]


def test_payload_must_be_a_single_complete_json_object(spark):
    payloads = [*VALID_PAYLOADS, *MALFORMED_PAYLOADS]
    lines = [(run, 1, f"RESULT_JSON={text}") for run, text in enumerate(payloads)]
    actual = payload_states(
        create_small_df(spark, lines, SCHEMAS["run_logs"]), ["n_nodes"]
    )
    assert {
        payloads[run]: (state, n_nodes)
        for run, state, _, n_nodes in to_row_tuples(actual)
    } == {
        **{text: ("parsed", n_nodes) for text, n_nodes in VALID_PAYLOADS.items()},
        **{text: ("malformed", None) for text in MALFORMED_PAYLOADS},
    }


def generate_random_payload_text(rng: random.Random) -> str:
    """Generate a random JSON payload, inserting or replacing one character half of the time."""
    scalars = [
        0,
        -12,
        2.5,
        1e21,
        True,
        None,
        "",
        ":",
        "7",
        "true",
        'a": "b',
        "\\",
        "é\n",
    ]
    values = [
        *scalars,
        [rng.choice(scalars), ":"],
        {":": rng.choice(scalars), "b": "x"},
    ]
    fields = {rng.choice(["a", "b", ":", '"']): rng.choice(values) for _ in range(4)}
    text = json.dumps(fields, separators=rng.choice([(",", ":"), (" , ", " : ")]))
    index = rng.randrange(len(text) + 1)
    corrupted = (
        text[:index] + rng.choice('"{}[],: \\') + text[index + rng.randrange(2) :]
    )
    return rng.choice([text, corrupted])


def test_random_payload_parsing_matches_json_module(spark):
    rng = random.Random(11)
    lines = [(f"RESULT_JSON={generate_random_payload_text(rng)}",) for _ in range(4000)]
    payload = parse_payload(F.col("line"))
    typed_cols = (
        cast_payload_value(payload["a"], data_type) for data_type in VALUE_PATTERNS
    )
    actual = create_small_df(spark, lines, "line string").select(
        "line", F.map_keys(payload), format_payload_value(payload["a"]), *typed_cols
    )
    for line, keys, text, integer, number, boolean, string in to_row_tuples(actual):
        try:
            fields = json.loads(line.removeprefix("RESULT_JSON="))
        except json.JSONDecodeError:
            assert keys is None, line
            continue
        value = fields.get("a")
        assert keys == list(fields), line
        assert integer == (value if type(value) is int else None), line
        assert number == (value if type(value) in (int, float) else None), line
        assert boolean == (value if type(value) is bool else None), line
        assert string == (value if type(value) is str else None), line
        assert type(value) not in (list, dict) or json.loads(text) == value, line


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("small_tick", [0, 3])
def test_join_and_array_strategies_give_same_tick_totals(
    spark, awkward_tables, small_tick
):
    tables = [
        read_table(spark, awkward_tables, name)
        for name in ("process_samples", "bench_runs")
    ]
    assert_same_rows(
        process_tree_rss(*tables, small_tick=small_tick), process_tree_rss(*tables)
    )


def test_aggregates_large_deep_process_tree_in_single_tick(spark):
    # A chain of 1,000 processes from the root; all remaining processes are children of the last.
    samples = spark.range(200_000).selectExpr(
        "1L AS run_id",
        "0L AS tick",
        "id AS pid",
        "least(id - 1, 1000) AS ppid",
        "2L AS rss_bytes",
        "timestamp_ntz'2025-01-01' AS sampled_at",
    )
    totals = process_tree_rss(samples, spark.sql("SELECT 1L AS run_id, 1L AS root_pid"))
    assert to_row_tuples(totals.select("processes", "rss_bytes")) == [
        (199_999, 399_998)
    ]


def test_records_keep_all_fields_and_report_malformed_lines(
    spark, awkward_tables, tmp_path
):
    runs.run_records(spark, awkward_tables, output_dir=str(tmp_path))
    record = read_output(spark, str(tmp_path), "records").filter("run_id = 9").first()
    assert json.loads(record.payload) == {
        "note": 'a, "b"\né',
        "error": "slow",
        "total_seconds": 30,
    }
    assert_same_rows(
        read_output(spark, str(tmp_path), "malformed"),
        [
            (8, 2, 'RESULT_JSON={"total_seconds": 3, "n_no'),
            (10, 1, "RESULT_JSON=[1, 2]"),
            (14, 1, "RESULT_JSON="),
        ],
    )


def read_csv_folder(path: str) -> list[list[dict]]:
    tables = []
    for csv_path in Path(path).glob("*.csv"):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            tables.append(list(csv.DictReader(csv_file)))
    return tables


def test_records_round_trip_through_csv(spark, awkward_tables, tmp_path):
    columns = runs.run_records_csv(spark, awkward_tables, output_dir=str(tmp_path))
    files = read_csv_folder(current_snapshot(spark, str(tmp_path)).path("records.csv"))
    records = [record for file in files for record in file]

    assert len(records) == 14
    assert list(records[0]) == [
        row.column_name for row in columns.orderBy("column_no").collect()
    ]
    assert {"note", "Note"} <= set(records[0])
    (note_row,) = (record for record in records if record["note"])
    assert (note_row["note"], note_row["error"], note_row["n_edges"]) == (
        'a, "b"\né',
        "slow",
        "",
    )
    assert note_row["peak_rss_human"] == "1024.00 TiB"
    assert {record["directed"] for record in records} == {"", "False", "true"}
    assert [json.loads(record["x"]) for record in records if record["x"]] == [{"y": 1}]
    assert sum(record["error"] == "child process failed" for record in records) == 3
