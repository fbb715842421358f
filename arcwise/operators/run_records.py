"""From a run's exit code, peak memory and log to its result record."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.functions.display import bytes_text, seconds_text, status_text
from arcwise.functions.payload import (
    RESULT_MARKER,
    parse_payload,
    extract_payload_json,
    cast_payload_value,
    format_payload_value,
)
from arcwise.operators.process_trees import peak_rss, process_tree_rss

# The fields that every record starts with, in the order of a result file's header.
BASE_FIELDS = {
    "engine": "string",
    "returncode": "long",
    "peak_rss_bytes": "long",
    "peak_rss_human": "string",
    "samples": "long",
}

PHASES = ("load", "prepare", "build", "pagerank", "count", "degree")
COUNT_PREFIXES = ("score", "result_edge", "vertex", "edge", "degree")

# Every field that the engines report, with its type.
FIELD_TYPES = {
    **BASE_FIELDS,
    "n_nodes": "long",
    "n_edges": "long",
    "directed": "boolean",
    "iterations": "long",
    **{f"{name}_count": "long" for name in COUNT_PREFIXES},
    "degree_sum": "long",
    **{f"{phase}_seconds": "double" for phase in (*PHASES, "materialize", "total")},
    "edge_path": "string",
    "vertex_path": "string",
    "error": "string",
}

# The error of every run with a non-zero exit code, and what the JVM logs when its heap is full.
FAILURE_TEXT = "child process failed"
OUT_OF_MEMORY_TEXT = "OutOfMemoryError"


def payload_field(name: str) -> Column:
    """Read one of `FIELD_TYPES` from the `payload` column; null if absent or of the wrong type."""
    return cast_payload_value(F.col("payload")[name], FIELD_TYPES[name]).alias(name)


def error_field() -> Column:
    """Return a record's error: `FAILURE_TEXT` for a failed run, else what its payload says."""
    return F.when(_failed(), FAILURE_TEXT).otherwise(payload_field("error"))


def extract_run_results(logs: DataFrame) -> DataFrame:
    """Return each run's last result line, its number and its `payload`, null if malformed.

    An earlier line never stands in for a malformed one. A run without a result line gets no row.
    """
    return (
        logs.filter(F.col("line").startswith(RESULT_MARKER))
        .groupBy("run_id")
        .agg(
            F.max("line_no").alias("result_line_no"),
            F.max_by("line", "line_no").alias("result_line"),
        )
        .withColumn("payload", parse_payload(F.col("result_line")))
    )


def with_payload_fields(
    runs: DataFrame, logs: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Add typed payload fields to a table with one row per `run_id`."""
    fields = extract_run_results(logs).select("run_id", *map(payload_field, names))
    return runs.join(fields, "run_id", "left")


def payload_states(logs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Tell of every logged run whether its payload is 'parsed', 'malformed' or 'missing'."""
    state = (
        F.when(F.col("payload").isNull(), "malformed")
        .otherwise("parsed")
        .alias("state")
    )
    results = extract_run_results(logs)
    results = results.select(
        "run_id", state, "result_line_no", *map(payload_field, names)
    )
    logged = logs.select("run_id").distinct()
    return logged.join(results, "run_id", "left").fillna({"state": "missing"})


def assemble_runs(runs: DataFrame, samples: DataFrame, logs: DataFrame) -> DataFrame:
    """Put each run's exit code, measured memory and payload side by side.

    An unsampled run has a peak of 0. `typed_records` and `text_records` merge the parts: a payload
    key overrides the field of the same name, even with a null, and a non-zero exit code then
    overrides `error`.
    """
    peaks = peak_rss(process_tree_rss(samples, runs)).select(
        "run_id", "peak_rss_bytes", "samples"
    )
    measured = runs.join(peaks, "run_id", "left").fillna(
        {"peak_rss_bytes": 0, "samples": 0}
    )
    return with_run_results(measured, logs)


def with_run_results(measured: DataFrame, logs: DataFrame) -> DataFrame:
    """Complete runs that have their `peak_rss_bytes` and `samples`, or nulls, as assembled ones."""
    peak = F.col("peak_rss_bytes")
    described = measured.withColumn(
        "peak_rss_human", F.when(peak.isNotNull(), bytes_text(peak))
    )
    return described.join(extract_run_results(logs), "run_id", "left")


def typed_records(assembled: DataFrame) -> DataFrame:
    """Merge assembled runs into a column for each of `FIELD_TYPES`.

    `payload` keeps all reported fields as JSON, and `malformed_line` a line that did not parse.
    """
    fields = {name: payload_field(name) for name in FIELD_TYPES}
    for name in BASE_FIELDS:
        fields[name] = F.when(_payload_has_key(name), fields[name]).otherwise(
            F.col(name)
        )
    fields["error"] = error_field()
    parsed = F.col("payload").isNotNull()
    line = F.col("result_line")
    return assembled.select(
        "run_id",
        *(value.alias(name) for name, value in fields.items()),
        F.when(parsed, extract_payload_json(line)).alias("payload"),
        "result_line_no",
        F.when(~parsed, line).alias("malformed_line"),
    )


def text_records(assembled: DataFrame) -> DataFrame:
    """Add `cells`, each run's merged record as an ordered map of text.

    Its keys are the base fields, then the payload's keys as written, then `error` if it failed.
    """
    base = F.create_map(
        *(
            part
            for name in BASE_FIELDS
            for part in (F.lit(name), F.col(name).cast("string"))
        )
    )
    keys = F.concat(
        F.map_keys(base),
        F.coalesce(F.map_keys("payload"), F.array()),
        F.when(_failed(), F.lit(["error"])).otherwise(F.array()),
    )

    def cell(key: Column) -> Column:
        text = (
            F.when(_failed() & (key == "error"), FAILURE_TEXT)
            .when(_payload_has_key(key), format_payload_value(F.col("payload")[key]))
            .otherwise(base[key])
        )
        return F.struct(key, text)

    cells = F.map_from_entries(F.transform(F.array_distinct(keys), cell))
    return assembled.withColumn("cells", cells)


def with_summary_text(assembled: DataFrame) -> DataFrame:
    """Add `status` and `total_text`, like '12.30s', which a summary shows beside the peak."""
    total_text = seconds_text(payload_field("total_seconds"), "s")
    return assembled.withColumns(
        {"status": status_text(~_failed()), "total_text": total_text}
    )


def with_failure_cause(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Add `oom_line_no`, the first log line that tells of a full heap, and the failure's `cause`.

    The cause is 'out_of_memory', else 'signal' for a negative exit code, else 'other'. It is null
    for a run that succeeded, whatever its log says.
    """
    heap_errors = (
        logs.filter(F.col("line").contains(OUT_OF_MEMORY_TEXT))
        .groupBy("run_id")
        .agg(F.min("line_no").alias("oom_line_no"))
    )
    cause = (
        F.when(F.col("oom_line_no").isNotNull(), "out_of_memory")
        .when(F.col("returncode") < 0, "signal")
        .otherwise("other")
    )
    return runs.join(heap_errors, "run_id", "left").withColumn(
        "cause", F.when(_failed(), cause)
    )


def ran_out_of_memory() -> Column:
    """After `with_failure_cause`, tell whether a run failed for lack of heap."""
    return F.col("cause").eqNullSafe("out_of_memory")


def _failed() -> Column:
    return F.col("returncode") != 0


def _payload_has_key(key: Column | str) -> Column:
    return F.map_contains_key("payload", key)
