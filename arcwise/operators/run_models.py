"""Regression models for runtime, peak memory and failure risk, trained on historical runs.

Inputs have one row per run, with its settings and its graph's `n_nodes` and `n_edges`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.functions.numbers import GIB, parse_heap_bytes, zero_if_negligible
from arcwise.operators.grouped_regression import fit_and_score, sigmoid

FIT_EPSILON = 1e-6

# Sizes are divided by these reference values before the log transform to centre the features.
TYPICAL_EDGES = 1e7
TYPICAL_NODES = 1e6
TYPICAL_HEAP = 8 * GIB

# Upper bound on the natural logarithm of a predicted byte count.
MAX_LOG_BYTES = 43.0


def fit_time_scaling(runs: DataFrame) -> DataFrame:
    """Fit ln(total_seconds) = intercept + exponent * ln(n_edges) per engine by least squares.

    The closed-form fit takes a single aggregation. It requires at least two distinct graph sizes.
    """
    y, x = F.ln("total_seconds"), F.ln("n_edges")
    squared_error = F.regr_syy(y, x) - F.regr_slope(y, x) * F.regr_sxy(y, x)
    rmse = F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.count("*"))
    return (
        runs.filter((F.col("total_seconds") > 0) & (F.col("n_edges") > 0))
        .groupBy("engine")
        .agg(
            F.count("*").alias("runs"),
            zero_if_negligible(F.regr_intercept(y, x), FIT_EPSILON).alias("intercept"),
            zero_if_negligible(F.regr_slope(y, x), FIT_EPSILON).alias("exponent"),
            zero_if_negligible(rmse, FIT_EPSILON).alias("rmse"),
            (F.min("n_edges") < F.max("n_edges")).alias("sizes_differ"),
        )
        .filter("sizes_differ")
        .drop("sizes_differ")
    )


def forecast_peak_memory(runs: DataFrame, is_training: Column) -> DataFrame:
    """Train on the runs matching `is_training` and predict `peak_rss_bytes` for the rest.

    Fits a ridge regression of log peak memory per engine, with a quadratic graph size term because
    fixed overhead dominates on small graphs. Returns `run_id`, `actual_bytes`, `predicted_bytes`.
    """
    log_edges, log_heap = _log_edges(), _log_heap()
    reader_limit = parse_heap_bytes(F.regexp_replace("db_memory_limit", "[bB]$", ""))
    features = [
        log_edges,
        log_edges * log_edges,
        F.ln(F.greatest("n_nodes", F.lit(1)) / TYPICAL_NODES),
        log_heap,
        log_heap * log_edges,
        reader_limit.isNull().cast("double"),
        F.ln(reader_limit / GIB),
    ]
    measured_runs = runs.filter(F.col("peak_rss_bytes") > 0)
    measured_runs = measured_runs.withColumn("label", F.ln("peak_rss_bytes"))
    scored = fit_and_score(
        measured_runs,
        "engine",
        features,
        is_training,
        keep=["run_id", "peak_rss_bytes"],
    )
    log_bytes = F.least(F.greatest("score", F.lit(0.0)), F.lit(MAX_LOG_BYTES))
    return scored.select(
        "run_id",
        F.col("peak_rss_bytes").alias("actual_bytes"),
        F.exp(log_bytes).alias("predicted_bytes"),
    )


def estimate_heap_risk(runs: DataFrame, is_training: Column) -> DataFrame:
    """Train on the runs matching `is_training` and predict the OOM `risk` for the rest.

    Fits a logistic regression of `out_of_memory` on log arcs per byte of heap for each engine.
    """
    log_heap = _log_heap()
    features = [_log_edges() - log_heap, log_heap.isNull().cast("double")]
    labelled = runs.withColumn("label", F.col("out_of_memory"))
    keep_cols = ["run_id", "out_of_memory"]
    scored = fit_and_score(
        labelled, "engine", features, is_training, keep=keep_cols, logistic=True
    )
    return scored.select(*keep_cols, sigmoid(F.col("score")).alias("risk"))


def _log_edges() -> Column:
    return F.ln(F.greatest("n_edges", F.lit(1)) / TYPICAL_EDGES)


def _log_heap() -> Column:
    return F.ln(parse_heap_bytes(F.col("driver_memory")) / TYPICAL_HEAP)
