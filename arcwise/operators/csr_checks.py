"""Validation rules and violation reporting for CSR arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators.csr import Csr, covered_ids, csr_ranges, declared_vertices
from arcwise.operators.joins import lookup_join, union_by_name
from arcwise.session import create_small_df

RULES = {
    "first_offset": "the first offset is 0",
    "last_offset": "the last offset is the number of targets",
    "falling_offset": "no offset is above the next one",
    "missing_offset": "every vertex has an offset, and another one after it",
    "stray_position": "target positions run from 0 to below the number of targets",
    "unknown_target": "every target is a vertex",
    "declared_edges": "a block's n_edges is the summed width of its vertices' ranges",
}

# Avoids overflow in differences and sums of 64-bit offsets, even corrupt ones.
EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def find_violations(csr: Csr) -> DataFrame:
    """Return one row per violation of `RULES`.

    `position` is the offending array position, vertex id or block's `first_id`. `found` and
    `expected` hold the actual and expected values, where applicable.
    """
    target_count = csr.indices.count()
    ranges = csr_ranges(csr.indptr)
    vertices, id_stats = declared_vertices(csr.metadata)

    first_offset = csr.indptr.agg(
        F.min("pos").alias("pos"), F.min_by("ptr", "pos").alias("ptr")
    )
    last_offset = csr.indptr.agg(
        F.max("pos").alias("pos"), F.max_by("ptr", "pos").alias("ptr")
    )
    decreasing_ranges = ranges.filter(F.col("stop_idx") < F.col("start_idx"))
    vertices_without_range = vertices.join(
        _prevent_broadcast(ranges.selectExpr("src AS id")), "id", "anti"
    )
    out_of_bounds = csr.indices.filter(
        (F.col("pos") < 0) | (F.col("pos") >= target_count)
    )
    if id_stats:
        unknown_targets = csr.indices.filter(
            ~F.col("target").between(id_stats.low, id_stats.high)
        )
    else:
        unknown_targets = lookup_join(
            csr.indices, _prevent_broadcast(vertices.toDF("target")), ["target"], "anti"
        )
    mismatched_blocks = _block_widths(csr.metadata, ranges).filter(
        F.col("n_edges") != F.col("width")
    )

    ptr = F.col("ptr")
    return union_by_name(
        [
            _report_violations(
                "first_offset", first_offset.filter(~ptr.eqNullSafe(0)), "pos", "ptr", 0
            ),
            _report_violations(
                "last_offset",
                last_offset.filter(~ptr.eqNullSafe(target_count)),
                "pos",
                "ptr",
                target_count,
            ),
            _report_violations(
                "falling_offset", decreasing_ranges, "src", "start_idx", "stop_idx"
            ),
            _report_violations("missing_offset", vertices_without_range, "id"),
            _report_violations("stray_position", out_of_bounds, "pos", "target"),
            _report_violations("unknown_target", unknown_targets, "pos", "target"),
            _report_violations(
                "declared_edges", mismatched_blocks, "first_id", "n_edges", "width"
            ),
        ]
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Return the number of `violations` per `rule`, including rules with none."""
    rules = create_small_df(
        violations.sparkSession, [(rule,) for rule in RULES], "rule string"
    )
    occurrences = violations.select("rule", F.lit(1).alias("violations"))
    return union_by_name([rules, occurrences]).groupBy("rule").agg(total("violations"))


def _block_widths(metadata: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each block's `first_id`, declared `n_edges` and the total `width` of its ranges."""
    width = F.col("stop_idx").cast(EXACT_DECIMAL_TYPE) - F.col("start_idx")
    widths = ranges.select(F.col("src").alias("id"), width.alias("width"))
    combined = union_by_name(
        [_prevent_broadcast(covered_ids(metadata)).join(widths, "id"), metadata]
    )
    return combined.groupBy("first_id").agg(total("n_edges"), total("width"))


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Avoid broadcasting per-vertex data, whose size Spark estimates from its small source."""
    return df.hint("merge")


def _report_violations(
    rule: str,
    invalid_rows: DataFrame,
    position_col: str,
    found_col: str | None = None,
    expected: str | int | None = None,
) -> DataFrame:
    values = (
        F.col(v) if isinstance(v, str) else F.lit(v) for v in (found_col, expected)
    )
    report = invalid_rows.select(
        F.lit(rule), position_col, *(value.cast(EXACT_DECIMAL_TYPE) for value in values)
    )
    return report.toDF("rule", "position", "found", "expected")
