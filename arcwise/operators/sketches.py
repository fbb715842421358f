"""Approximate aggregations that scan their input and shuffle only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.graph import ENDPOINT_COLUMNS, drop_null_endpoints

# A KLL sketch of this size has a rank error of about 0.015% of the group size. Unlike
# `percentile_approx`, it preserves 64-bit integers exactly.
QUANTILE_SKETCH_SIZE = 20_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14


def estimate_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    quantiles: Sequence[float],
    count_col: str,
) -> DataFrame:
    """Return one row per key and `quantile`, with the exact count and the approximate quantile.

    Each estimate is a value that occurs in the group.
    """
    ranks = F.lit(list(quantiles))
    sketch = F.kll_sketch_agg_bigint(value_col, QUANTILE_SKETCH_SIZE)
    summaries = df.groupBy(key_col).agg(
        F.count(value_col).alias(count_col),
        F.kll_sketch_get_quantile_bigint(sketch, ranks).alias(value_col),
        ranks.alias("quantile"),
    )
    exploded = summaries.select(
        key_col, count_col, F.inline(F.arrays_zip("quantile", value_col))
    )
    return exploded.select(key_col, "quantile", count_col, value_col)


def estimate_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row: exact `arcs`, and estimated `sources`, `vertices`, `distinct_arcs`, `ties`.

    `ties` counts distinct undirected edges, excluding self-loops.
    """

    def build_sketch(column: Column | str) -> Column:
        return F.hll_sketch_agg(column, DISTINCT_PRECISION)

    undirected_hash = F.when(
        F.col("src") != F.col("dst"),
        F.xxhash64(F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS)),
    )
    sketches = {
        "sources": build_sketch("src"),
        "vertices": F.hll_union(build_sketch("src"), build_sketch("dst")),
        "distinct_arcs": build_sketch(F.xxhash64(*ENDPOINT_COLUMNS)),
        "ties": build_sketch(undirected_hash),
    }
    return drop_null_endpoints(edges).agg(
        F.count("*").alias("arcs"),
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ),
    )


def frequent_targets(indices: DataFrame, min_share: float) -> DataFrame:
    """Return targets with at least `min_share` of all arcs, with per-target and total arc counts.

    A frequent-items pass yields a bounded candidate set with no false negatives, and a second
    scan counts only those candidates. This avoids shuffling counts for every target.
    """
    (candidates,) = indices.freqItems(["target"], min_share / 2).first()
    total_arcs = indices.count()
    candidates_sql = ", ".join(f"{target}L" for target in candidates) or "NULL"
    return (
        indices.filter(f"target IN ({candidates_sql})")
        .groupBy("target")
        .agg(F.count("*").alias("arcs_estimate"))
        .filter(F.col("arcs_estimate") / total_arcs >= min_share)
        .withColumn("total_arcs", F.lit(total_arcs).cast("long"))
    )
