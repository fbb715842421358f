"""Jobs that compare engines and settings across benchmark runs, and fit models to those runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.operators import run_analysis, run_models
from arcwise.operators import run_records as records
from arcwise.operators.joins import lookup_join
from arcwise.operators.phase_memory import memory_by_phase
from arcwise.operators.process_trees import process_tree_rss
from arcwise.operators.run_analysis import succeeded
from arcwise.operators.sketches import estimate_quantiles
from arcwise.plans.runs import read_peaks
from arcwise.sources.tables import read_table

# Models are trained on runs that started before this cutoff and applied to later runs.
TRAINING_END = "2025-10-01"


def engine_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failure counts, peak memory and runtime per graph and engine."""
    runs = _with_peak(data_dir, read_table(spark, data_dir, "bench_runs"))
    return run_analysis.engine_statistics(_with_fields(data_dir, runs, "total_seconds"))


def engine_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engine's peak memory and runtime ratios to the native engine, per batch."""
    runs = _with_peak(data_dir, _read_successful_runs(spark, data_dir))
    return run_analysis.compare_to_baseline(
        _with_fields(data_dir, runs, "total_seconds")
    )


def memory_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak memory and load time across the native engine's reader memory limits."""
    native_runs = _read_successful_runs(spark, data_dir).filter(
        F.col("engine") == run_analysis.BASELINE_ENGINE
    )
    runs = _with_fields(data_dir, _with_peak(data_dir, native_runs), "load_seconds")
    return run_analysis.memory_limit_tradeoff(runs)


def smallest_sufficient_heap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest heap that succeeded and the largest that hit OOM, per graph and engine."""
    runs, logs = (
        read_table(spark, data_dir, name) for name in ("bench_runs", "run_logs")
    )
    return run_analysis.find_heap_requirements(records.with_failure_cause(runs, logs))


def phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the runtime of each engine's successful runs by phase."""
    fields = [f"{phase}_seconds" for phase in records.PHASES]
    runs = _with_fields(data_dir, _read_successful_runs(spark, data_dir), *fields)
    return run_analysis.phase_breakdown(runs)


def phase_peak_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each run's memory samples to its phases, to find which phase causes the peak."""
    runs = read_table(spark, data_dir, "bench_runs")
    rss_totals = process_tree_rss(
        read_table(spark, data_dir, "process_samples"), runs, ["started_at"]
    )
    fields = [f"{phase}_seconds" for phase in records.PHASES]
    return memory_by_phase(_with_fields(data_dir, runs, *fields), rss_totals)


def rerun_regressions(
    spark: SparkSession, data_dir: str, *, history: int = 5, slower_above: float = 1.25
) -> DataFrame:
    """Compare each rerun to the latest successful runs with the same settings; flag slowdowns."""
    runs = _with_fields(
        data_dir, _read_successful_runs(spark, data_dir), "total_seconds"
    )
    return run_analysis.rerun_regressions(runs, history, slower_above)


def payload_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts reported by runs that do not match their graph's declared size."""
    runs = _with_graph_size(data_dir, read_table(spark, data_dir, "bench_runs"))
    runs = _with_fields(data_dir, runs, *run_analysis.EXPECTED_COUNTS)
    return run_analysis.count_mismatches(runs)


def rss_quantiles_approx(
    spark: SparkSession, data_dir: str, *, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Estimate RSS quantiles for each engine over all samples from all its runs."""
    runs = read_table(spark, data_dir, "bench_runs")
    rss_totals = process_tree_rss(
        read_table(spark, data_dir, "process_samples"), runs, ["engine"]
    )
    return estimate_quantiles(rss_totals, "engine", "rss_bytes", quantiles, "samples")


def runtime_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each engine's runtime as a power law of the number of arcs."""
    runs = _with_graph_size(data_dir, _read_successful_runs(spark, data_dir))
    return run_models.fit_time_scaling(_with_fields(data_dir, runs, "total_seconds"))


def peak_memory_forecast(
    spark: SparkSession, data_dir: str, *, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict peak memory from settings and graph size for successful runs after the cutoff."""
    successful_runs = _read_successful_runs(spark, data_dir)
    peaks = read_peaks(spark, data_dir, successful_runs)
    runs = _with_graph_size(data_dir, successful_runs).join(peaks, "run_id")
    return run_models.forecast_peak_memory(runs, _started_before(training_end))


def heap_failure_risk(
    spark: SparkSession, data_dir: str, *, training_end: str = TRAINING_END
) -> DataFrame:
    """Estimate heap OOM probability for runs after the cutoff, using features known at launch."""
    runs = read_table(spark, data_dir, "bench_runs").filter(
        F.col("driver_memory").isNotNull()
    )
    logs = read_table(spark, data_dir, "run_logs")
    runs = records.with_failure_cause(_with_graph_size(data_dir, runs), logs)
    runs = runs.withColumn("out_of_memory", records.ran_out_of_memory())
    return run_models.estimate_heap_risk(runs, _started_before(training_end))


def _read_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bench_runs").filter(succeeded())


def _with_peak(data_dir: str, runs: DataFrame) -> DataFrame:
    return runs.join(read_peaks(runs.sparkSession, data_dir, runs), "run_id", "left")


def _with_fields(data_dir: str, runs: DataFrame, *field_names: str) -> DataFrame:
    logs = read_table(runs.sparkSession, data_dir, "run_logs")
    return records.with_payload_fields(runs, logs, field_names)


def _with_graph_size(data_dir: str, runs: DataFrame) -> DataFrame:
    catalog = read_table(runs.sparkSession, data_dir, "graph_catalog")
    return lookup_join(runs, catalog.select("db", "n_nodes", "n_edges"), ["db"])


def _started_before(cutoff: str) -> Column:
    return F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")
