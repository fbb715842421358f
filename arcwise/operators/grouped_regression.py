"""Per-group linear or logistic regression for any number of groups.

A Newton step needs only sums over a group's rows, so one aggregation computes it for all groups,
regardless of their size. Each group is regularized towards a pooled model fitted on all training
rows: small groups stay close to that model, and groups without training rows use it unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import checkpoint_with_metrics, release, scratch_scope

# Strength of the regularization towards the prior, in units of one row's curvature.
L2_PENALTY = 0.2

# Iteration stops when every coefficient in every group changes by less than this.
CONVERGENCE_TOLERANCE = 0.05

# Newton's method can diverge on a logistic fit, so step n is capped at INITIAL_STEP / n.
INITIAL_STEP = 16.0


def sigmoid(score: Column) -> Column:
    """Convert a logistic regression score to a probability."""
    return 1 / (1 + F.exp(-score))


def fit_and_score(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[Column],
    is_training: Column,
    *,
    keep: Sequence[str],
    logistic: bool = False,
) -> DataFrame:
    """Fit `label` on rows where `is_training` is true and return a `score` for rows where false.

    The features are an intercept and `feature_cols`, with nulls treated as 0. Columns in `keep`
    are passed through. The result is empty if there are no training rows.
    """
    features = F.array(
        F.lit(1.0), *(F.coalesce(feature, F.lit(0.0)) for feature in feature_cols)
    )
    df = df.select(
        *keep,
        F.xxhash64(group_col),
        features,
        F.col("label").cast("double"),
        is_training,
    )
    df, metrics = checkpoint_with_metrics(
        df.toDF(*keep, "group", "x", "label", "trains"),
        [F.count_if("trains").alias("training")],
    )
    if not metrics["training"]:
        return df.filter(F.lit(False)).select(*keep, F.lit(0.0).alias("score"))

    training_df = df.filter("trains")
    zero_prior = [0.0] * (len(feature_cols) + 1)
    with scratch_scope():
        pooled_model, _ = _fit_coefficients(
            training_df.withColumn("group", F.lit(0)), zero_prior, logistic
        )
        pooled_weights = list(pooled_model.drop("group").first())
    coefficients, group_count = _fit_coefficients(training_df, pooled_weights, logistic)
    scoring_df = lookup_join(
        df.filter("NOT trains"), coefficients, ["group"], "left", table_rows=group_count
    )
    scoring_df = scoring_df.fillna(
        {f"w{i}": weight for i, weight in enumerate(pooled_weights)}
    )
    return scoring_df.select(*keep, _linear_score(len(pooled_weights)).alias("score"))


def _linear_score(num_features: int) -> Column:
    return F.expr(" + ".join(f"w{i} * x[{i}]" for i in range(num_features)))


def _fit_coefficients(
    df: DataFrame, prior: list[float], logistic: bool
) -> tuple[DataFrame, int]:
    """Return the coefficients `w0`, `w1`, ... of each `group`, and the number of groups."""
    indices = range(len(prior))
    weight_cols = [f"w{i}" for i in indices]
    prediction = (
        sigmoid(_linear_score(len(prior))) if logistic else _linear_score(len(prior))
    )
    curvature = prediction * (1 - prediction) if logistic else F.lit(1)
    row_exprs = {"error": F.col("label") - prediction, "bend": curvature}
    gradient_terms = (
        f"sum(error * x[{i}]) + {L2_PENALTY}D * ({prior[i]!r}D - w{i})" for i in indices
    )
    hessian_terms = (
        f"sum(bend * x[{i}] * x[{j}])"
        for i, j in combinations_with_replacement(indices, 2)
    )
    agg_exprs = [
        F.expr(f"array({', '.join(gradient_terms)}) AS slopes"),
        F.expr(f"array({', '.join(hessian_terms)}) AS bends"),
    ]
    step_norm = F.array_max(F.transform("step", lambda x: F.abs(x)))
    metric_exprs = [F.count("*").alias("groups"), F.max(step_norm).alias("moved")]

    coefficients = None
    with_weights = df.withColumns(dict.fromkeys(weight_cols, F.lit(0.0)))
    for iteration in count(1):
        max_step = INITIAL_STEP / iteration
        step_scale = (
            max_step / F.greatest(step_norm, F.lit(max_step)) if logistic else 1
        )
        updated_weights = [
            (F.col(f"w{i}") + step_scale * F.col("step")[i]).alias(f"w{i}")
            for i in indices
        ]
        aggregated = (
            with_weights.withColumns(row_exprs)
            .groupBy("group", *weight_cols)
            .agg(*agg_exprs)
        )
        with_step = aggregated.withColumn("step", _newton_step(len(prior)))
        previous_coefficients = coefficients
        coefficients, metrics = checkpoint_with_metrics(
            with_step, metric_exprs, [F.col("group"), *updated_weights]
        )
        if previous_coefficients is not None:
            release(previous_coefficients)
        if not logistic or metrics["moved"] < CONVERGENCE_TOLERANCE:
            return coefficients, metrics["groups"]
        with_weights = lookup_join(
            df, coefficients, ["group"], table_rows=metrics["groups"]
        )


def _newton_step(num_features: int) -> Column:
    """Compute each group's step from its gradient (`slopes`) and Hessian upper triangle (`bends`)."""
    penalty = L2_PENALTY * np.eye(num_features)

    # This UDF does not reference the package, so executors do not need it installed.
    def solve(gradients: pa.Array, packed_hessians: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(num_features)
        hessians = np.zeros((len(packed_hessians), num_features, num_features))
        upper_triangles = (
            packed_hessians.flatten().to_numpy().reshape(len(packed_hessians), -1)
        )
        hessians[:, row_idx, col_idx] = hessians[:, col_idx, row_idx] = upper_triangles
        gradient_vectors = gradients.flatten().to_numpy().reshape(-1, num_features, 1)
        return pa.array(
            np.linalg.solve(hessians + penalty, gradient_vectors)[:, :, 0].tolist()
        )

    return F.arrow_udf(solve, "array<double>")("slopes", "bends")
