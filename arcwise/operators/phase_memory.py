"""Aggregate each run's memory usage by phase."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.joins import lookup_join
from arcwise.operators.run_records import PHASES
from arcwise.storage.scratch import materialize_with_count

PHASE_END_COLUMNS = [f"{phase}_end" for phase in PHASES]


def memory_by_phase(runs: DataFrame, rss_totals: DataFrame) -> DataFrame:
    """Return RSS statistics for each phase for which a run reports a duration.

    `runs` has `engine` and `<phase>_seconds`; `rss_totals` comes from `process_tree_rss` and has
    `started_at`. Phases run consecutively from that timestamp in `PHASES` order, each covering the
    interval [start, end) at microsecond precision. Negative durations are treated as missing.
    `holds_peak` indicates whether a phase reached the run's overall peak RSS.
    """
    durations = [
        F.when(F.col(f"{name}_seconds") >= 0, F.col(f"{name}_seconds"))
        for name in PHASES
    ]
    cumulative_seconds = accumulate(
        F.coalesce(duration, F.lit(0.0)) for duration in durations
    )
    end_offsets = (
        F.when(duration.isNotNull(), F.rint(end * 1e6))
        for duration, end in zip(durations, cumulative_seconds)
    )
    phase_ends = runs.select(
        "run_id",
        "engine",
        *(end.alias(name) for end, name in zip(end_offsets, PHASE_END_COLUMNS)),
    )
    phase_ends, run_count = materialize_with_count(phase_ends)

    elapsed = F.timestamp_diff("MICROSECOND", "started_at", "sampled_at")
    sample_phase = F.coalesce(
        *(
            F.when(elapsed < F.col(end), name)
            for name, end in zip(PHASES, PHASE_END_COLUMNS)
        )
    )

    def aggregate_phase(phase: str) -> Column:
        rss = F.when(F.col("phase") == phase, F.col("rss_bytes"))
        peak = F.max(rss).alias("peak")
        mean = F.avg(rss).alias("mean")
        return F.struct(F.count(rss).alias("samples"), peak, mean).alias(phase)

    rss_stats = (
        lookup_join(
            rss_totals, phase_ends.drop("engine"), ["run_id"], table_rows=run_count
        )
        .withColumn("phase", F.when(elapsed >= 0, sample_phase))
        .groupBy("run_id")
        .agg(F.max("rss_bytes").alias("run_peak"), *map(aggregate_phase, PHASES))
    )
    stack_args = (
        arg
        for name, end in zip(PHASES, PHASE_END_COLUMNS)
        for arg in (F.lit(name), end, name)
    )
    unpivoted_phases = F.stack(F.lit(len(PHASES)), *stack_args).alias(
        "phase", "end", "own"
    )
    return (
        phase_ends.join(rss_stats, "run_id", "left")
        .select("run_id", "engine", "run_peak", unpivoted_phases)
        .dropna(subset="end")
        .selectExpr(
            *("run_id", "phase", "engine", "coalesce(own.samples, 0) AS samples"),
            *("own.peak AS peak_rss_bytes", "own.mean AS mean_rss_bytes"),
            "(own.peak = run_peak) IS TRUE AS holds_peak",
        )
    )
