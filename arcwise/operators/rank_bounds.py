"""PageRank that stops on a guaranteed error bound rather than a tolerance on the last change.

The target is the fixed point of `pagerank_probability`. Here, the rank mass of sinks is
redistributed over all vertices in every iteration, which converges faster to the same ranks. With
damping factor d, the remaining error after a change r is the sum of (dS)^k r over k >= 1 for a
stochastic matrix S, so its L1 norm is at most |r| d / (1 - d).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.operators import pagerank
from arcwise.operators.graph import Graph
from arcwise.operators.pagerank import DEFAULT_SETTINGS, Ranking


def pagerank_with_error_bound(
    graph: Graph,
    abs_tol: float,
    rel_tol: float = 0.0,
    *,
    reset: float = DEFAULT_SETTINGS.reset,
    start: str | None = None,
) -> Ranking:
    """Iterate until errors in excess of `rel_tol` times the true rank sum to at most `abs_tol`.

    `start` names a vertex attribute holding previous ranks that sum to 1. This warm start saves
    iterations when the graph has changed only slightly.
    """
    damping = 1 - reset
    preference = pagerank.uniform(graph)
    # The true ranks are the same series applied to reset/N, so a change of up to
    # `rel_tol * reset / N` shifts a rank by at most `rel_tol` times its true value.
    excess_change = F.greatest(
        pagerank.rank_change() - rel_tol * reset * preference, F.lit(0.0)
    )
    redistributed_mass = 1 - damping * F.col("moving")
    program = replace(
        pagerank.power_iteration_program(
            reset, preference, F.col(start) if start else None
        ),
        update={
            "rank": damping * pagerank.sum_received("inflow")
            + redistributed_mass * preference
        },
        metrics={
            "rank_sum": F.sum("rank"),
            "moving": F.sum(
                F.when(F.col("out_degree") > 0, F.col("rank")).otherwise(0.0)
            ),
            "error": F.sum(excess_change) * damping / reset,
        },
        shared=["moving"],
        halt=lambda metrics: metrics["error"] <= abs_tol,
    )
    keep_cols = [start] if start else []
    return pagerank.rescale_ranks(
        pagerank.run_on_all_vertices(graph, program, None, *keep_cols)
    )


def estimate_top_vertices(
    graph: Graph, k: int, rel_tol: float, abs_tol: float
) -> DataFrame:
    """Return `id` and `rank_estimate` for the top `k` vertices, without full convergence.

    Each estimate's error is at most `rel_tol` times its true rank or `abs_tol`, whichever is
    larger. No omitted vertex's true rank exceeds that of a returned vertex by more than the two
    margins combined.
    """
    # Split each margin between the two estimates in a comparison.
    per_estimate_rel_tol = rel_tol / (2 + rel_tol)
    ranks = pagerank_with_error_bound(graph, abs_tol / 2, per_estimate_rel_tol).ranks
    top_k = ranks.orderBy(F.desc("rank"), "id").limit(k)
    return top_k.select("id", F.col("rank").alias("rank_estimate"))
