"""Comparisons across many benchmark runs.

Each function takes a DataFrame with one row per run, already enriched with the columns it needs:
`peak_rss_bytes` from the memory samples, payload fields such as `total_seconds`, or the failure
`cause`. Missing metrics are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcwise.functions.numbers import parse_heap_bytes
from arcwise.operators import ordering
from arcwise.operators.joins import lookup_join, union_by_name
from arcwise.operators.run_records import PHASES, ran_out_of_memory
from arcwise.storage.scratch import checkpoint

BASELINE_ENGINE = "native"
NO_MEMORY_LIMIT = "default"
START_ORDER = ["started_at", "run_id"]
SCENARIO_KEY = ["db", "engine"]

# Runs that match on all of these columns are reruns of the same configuration.
SERIES_KEY = [
    "engine",
    "db",
    "reset_probability",
    "tol",
    "max_iter",
    "db_memory_limit",
    "driver_memory",
    "shuffle_partitions",
]

# Expected value of each reported count, as a SQL expression over the declared graph size.
EXPECTED_COUNTS = {
    "vertex_count": "n_nodes",
    "score_count": "n_nodes",
    "edge_count": "n_edges",
    "result_edge_count": "n_edges",
    "degree_sum": "2 * n_edges",
}


def succeeded() -> Column:
    """Return a predicate that is true for runs with exit code 0."""
    return F.col("returncode") == 0


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each graph and engine, even if it failed."""
    value_cols = [
        name for name in runs.columns if name not in SCENARIO_KEY + START_ORDER
    ]
    latest = runs.groupBy(*SCENARIO_KEY).agg(
        F.max(F.struct(*START_ORDER, *value_cols)).alias("run")
    )
    return latest.select(*SCENARIO_KEY, "run.*")


def with_batch_exit_code(runs: DataFrame) -> DataFrame:
    """Add `batch_exit_code`: 1 if any run in the same batch failed, else 0."""
    exit_code = F.max((~succeeded()).cast("int")).alias("batch_exit_code")
    batches = runs.groupBy("batch_id").agg(exit_code)
    return lookup_join(runs, batches, ["batch_id"], "left", table_rows=runs.count())


def engine_statistics(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, failure counts, peak memory and runtime per graph and engine.

    The maximum peak covers all runs; the medians cover successful runs only.
    """
    runs = checkpoint(
        runs.select(*SCENARIO_KEY, "returncode", "peak_rss_bytes", "total_seconds")
    )
    counts = runs.groupBy(*SCENARIO_KEY).agg(
        F.count("*").alias("runs"),
        F.count_if(~succeeded()).alias("failures"),
        F.max("peak_rss_bytes").alias("max_peak_bytes"),
    )
    aliases = {"peak_rss_bytes": "median_peak_bytes", "total_seconds": "median_seconds"}
    unpivoted = runs.filter(succeeded()).unpivot(
        SCENARIO_KEY, list(aliases), "figure", "value"
    )
    medians = ordering.exact_medians(
        unpivoted, [*SCENARIO_KEY, "figure"], "value"
    ).select(
        *SCENARIO_KEY,
        *(
            F.when(F.col("figure") == metric, F.col("median")).alias(alias)
            for metric, alias in aliases.items()
        ),
    )
    combined = union_by_name([counts, medians])
    metric_cols = combined.drop(*SCENARIO_KEY).columns
    return combined.groupBy(*SCENARIO_KEY).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def compare_to_baseline(
    runs: DataFrame, baseline_engine: str = BASELINE_ENGINE
) -> DataFrame:
    """Compute peak memory and runtime ratios for each successful non-baseline run.

    Ratios are relative to the first successful baseline run in the same batch.
    """
    metric_cols = ["peak_rss_bytes", "total_seconds"]
    runs = checkpoint(
        runs.filter(succeeded()).select(
            "batch_id", "engine", *START_ORDER, *metric_cols
        )
    )
    is_baseline = F.col("engine") == baseline_engine
    baselines = (
        runs.filter(is_baseline)
        .groupBy("batch_id")
        .agg(F.min(F.struct(*START_ORDER, *metric_cols)).alias("first"))
        .selectExpr(
            "batch_id",
            *(f"first.{c} AS baseline_{c}" for c in ["run_id", *metric_cols]),
        )
    )
    joined = lookup_join(
        runs.filter(~is_baseline), baselines, ["batch_id"], table_rows=runs.count()
    )
    return joined.select(
        "run_id",
        "batch_id",
        "engine",
        "baseline_run_id",
        F.try_divide("peak_rss_bytes", "baseline_peak_rss_bytes").alias("memory_ratio"),
        F.try_divide("total_seconds", "baseline_total_seconds").alias("time_ratio"),
    )


def memory_limit_tradeoff(runs: DataFrame) -> DataFrame:
    """Compare mean peak memory and load time per graph and reader memory limit to no limit."""
    limit = F.coalesce(
        F.nullif(F.lower("db_memory_limit"), F.lit("")), F.lit(NO_MEMORY_LIMIT)
    )

    def ratio_to_unlimited(mean_col: str) -> Column:
        unlimited_mean = F.when(
            F.col("memory_limit") == NO_MEMORY_LIMIT, F.col(mean_col)
        )
        return F.try_divide(
            mean_col, F.max(unlimited_mean).over(Window.partitionBy("db"))
        )

    return (
        runs.dropna(subset=["peak_rss_bytes", "load_seconds"])
        .groupBy("db", limit.alias("memory_limit"))
        .agg(
            F.count("*").alias("runs"),
            F.avg("peak_rss_bytes").alias("mean_peak_bytes"),
            F.avg("load_seconds").alias("mean_load_seconds"),
        )
        .select(
            "*",
            ratio_to_unlimited("mean_peak_bytes").alias("peak_ratio"),
            ratio_to_unlimited("mean_load_seconds").alias("load_ratio"),
        )
    )


def find_heap_requirements(runs: DataFrame) -> DataFrame:
    """Find the smallest successful and largest out-of-memory (OOM) heap per graph and engine.

    `safe_bytes` is the smallest successful heap size that exceeds every heap size with an OOM
    failure. Runs whose heap setting cannot be parsed as a size are excluded.
    """
    per_heap = (
        runs.withColumn("heap", parse_heap_bytes(F.col("driver_memory")))
        .filter(F.col("heap").isNotNull())
        .groupBy(*SCENARIO_KEY, "heap")
        .agg(
            F.count_if(succeeded()).alias("ok"),
            F.count_if(ran_out_of_memory()).alias("oom"),
        )
    )
    ok_heap, oom_heap = (
        F.when(F.col(outcome) > 0, F.col("heap")) for outcome in ("ok", "oom")
    )
    above_largest_oom = F.col("largest_oom").isNull() | (
        F.col("heap") > F.col("largest_oom")
    )
    return (
        per_heap.withColumn(
            "largest_oom", F.max(oom_heap).over(Window.partitionBy(*SCENARIO_KEY))
        )
        .groupBy(*SCENARIO_KEY)
        .agg(
            F.sum("ok").alias("ok_runs"),
            F.sum("oom").alias("oom_runs"),
            F.min(ok_heap).alias("smallest_ok_bytes"),
            F.max(oom_heap).alias("largest_oom_bytes"),
            F.min(F.when(above_largest_oom, ok_heap)).alias("safe_bytes"),
        )
    )


def phase_breakdown(runs: DataFrame) -> DataFrame:
    """Sum `<phase>_seconds` per engine and compute each phase's share of the engine's total."""
    phase_cols = [F.col(f"{phase}_seconds").alias(phase) for phase in PHASES]
    engine_seconds = F.sum("sum_seconds").over(Window.partitionBy("engine"))
    return (
        runs.unpivot("engine", phase_cols, "phase", "seconds")
        .groupBy("engine", "phase")
        .agg(
            F.count("seconds").alias("runs"),
            F.sum("seconds").alias("sum_seconds"),
            F.avg("seconds").alias("mean_seconds"),
        )
        .filter(F.col("runs") > 0)
        .withColumn("time_share", F.try_divide("sum_seconds", engine_seconds))
    )


def rerun_regressions(runs: DataFrame, history: int, slower_above: float) -> DataFrame:
    """Compare each run's `total_seconds` with the median of its series' previous `history` runs.

    A single series can contain most runs, so partitioning the window by series alone would cause
    skew. Instead, runs get a global row number and the window operates on small overlapping blocks.
    """
    timed_runs = runs.select(*SERIES_KEY, *START_ORDER, "total_seconds").filter(
        F.col("total_seconds") > 0
    )
    numbered_runs = ordering.with_row_number(
        timed_runs, SERIES_KEY + START_ORDER, "number"
    )
    history_window = (
        Window.partitionBy(ordering.BLOCK, *SERIES_KEY)
        .orderBy("number")
        .rowsBetween(-history, -1)
    )
    count = F.size("earlier")
    median_low, median_high = (
        F.get("earlier", F.shiftright(n, 1)) for n in (count - 1, count)
    )
    return (
        ordering.split_into_overlapping_blocks(numbered_runs, "number", behind=history)
        .withColumn(
            "earlier",
            F.sort_array(F.collect_list("total_seconds").over(history_window)),
        )
        .filter(F.col(ordering.IS_PRIMARY_BLOCK) & (count > 0))
        .select(
            "run_id",
            "total_seconds",
            count.cast("long").alias("baseline_runs"),
            ((median_low + median_high) / 2).alias("baseline_seconds"),
        )
        .withColumn("ratio", F.col("total_seconds") / F.col("baseline_seconds"))
        .withColumn("slower", F.col("ratio") > slower_above)
    )


def count_mismatches(runs: DataFrame) -> DataFrame:
    """Return the reported counts that differ from those expected from `n_nodes` and `n_edges`.

    The 'pregel' engine does not score sinks, so it may report fewer scores than vertices.
    """
    stack_args = ", ".join(
        f"'{name}', {name}, {expr}" for name, expr in EXPECTED_COUNTS.items()
    )
    reported = F.col("reported")
    expected = F.col("expected")
    skips_sinks = (F.col("engine") == "pregel") & (F.col("metric") == "score_count")
    return (
        runs.selectExpr(
            "run_id",
            "engine",
            f"stack({len(EXPECTED_COUNTS)}, {stack_args}) AS (metric, reported, expected)",
        )
        .filter(
            F.when(skips_sinks, reported > expected).otherwise(reported != expected)
        )
        .drop("engine")
    )
