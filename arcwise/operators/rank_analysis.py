"""PageRank analysis: top-k vertices, convergence diagnostics and variant comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcwise.functions.numbers import power_of_two_floor, zero_if_negligible
from arcwise.operators import pagerank
from arcwise.operators.graph import Graph, in_degrees
from arcwise.operators.joins import union_by_name
from arcwise.operators.messages import CachedArcs
from arcwise.operators.packed_sums import preserve_partitioning, vertex_key
from arcwise.operators.pagerank import NORMS, RankSettings
from arcwise.operators.pregel import Superstep, supersteps
from arcwise.operators.sizing import broadcast_if_small
from arcwise.session import create_small_df

# Floating-point noise thresholds for a single value and for a sum over all values, respectively.
CHANGE_EPSILON = 1e-15
DISTANCE_EPSILON = 1e-12

# Ranks that are equal when rounded to this many decimal places are tied.
TIE_DECIMALS = 12


def with_in_degree(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Add each ranked vertex's `in_degree`, which is 0 if it has no incoming arcs."""
    degrees = in_degrees(graph.edges, graph.ids.count)
    return ranks.join(degrees, "id", "left").fillna({"in_degree": 0})


def top_vertices(graph: Graph, ranks: DataFrame, k: int) -> DataFrame:
    """Return the top `k` vertices with `place`, `rank`, `in_degree` and their attributes.

    Ties are broken by ascending id. In-degrees are computed only for the returned vertices.
    """
    sort_order = [F.round("rank", TIE_DECIMALS).desc(), F.col("id")]
    top_k = ranks.select("id", "rank").orderBy(*sort_order).limit(k)
    top_k = top_k.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    )
    top_k = broadcast_if_small(top_k, k)
    incoming_arcs = graph.edges.join(top_k, F.col("dst") == F.col("id"), "semi")
    return with_in_degree(
        graph.with_edges(incoming_arcs), graph.vertices.join(top_k, "id")
    )


def rank_by_degree_bucket(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Aggregate vertices, incoming arcs and rank by in-degree buckets starting at 0, 1, 2, 4..."""
    return (
        with_in_degree(graph, ranks)
        .groupBy(power_of_two_floor(F.col("in_degree")).alias("degree_from"))
        .agg(
            F.count("*").alias("vertices"),
            F.sum("in_degree").alias("in_arcs"),
            F.sum("rank").alias("rank_share"),
            F.max("rank").alias("max_rank"),
        )
    )


def convergence_trace(graph: Graph, settings: RankSettings) -> DataFrame:
    """Run `max_iter` iterations without rescaling and return one row of metrics per iteration.

    The metrics show how much the ranks change, how many change by more than `tol`, and how much
    of the total rank mass (`rank_sum`) is held by sinks (`sink_sum`) and is about to be lost.
    """
    change = zero_if_negligible(pagerank.rank_change(), CHANGE_EPSILON)
    metric_exprs = {
        "max_change": NORMS["max"](change),
        "l2_change": NORMS["l2"](change),
        "active_vertices": F.count_if(change > settings.tol + CHANGE_EPSILON),
        "rank_sum": F.sum("rank"),
        "sink_sum": F.sum(
            F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(0.0)
        ),
    }
    program = pagerank.power_iteration_program(settings.reset, pagerank.uniform(graph))
    program = replace(program, metrics=metric_exprs)
    with CachedArcs(graph.arcs) as arcs:
        steps = supersteps(
            pagerank.all_out_degrees(graph), arcs, program, settings.max_iter
        )
        rows = [
            (step.number, *map(step.metrics.get, metric_exprs))
            for step in steps
            if step.number
        ]
    return create_small_df(
        graph.spark,
        rows,
        "iteration long, max_change double, l2_change double, active_vertices long,"
        " rank_sum double, sink_sum double",
    )


def measure_top_k_stability(
    graph: Graph, k_values: Sequence[int], settings: RankSettings
) -> DataFrame:
    """Run PageRank to convergence in the L2 norm and report when each top-k set stabilized.

    Returns one row per value in `k_values`, reported as `top_k`. `stable_iteration` is the first
    iteration from which the set no longer changes. `first_repeat` is the first iteration that
    leaves the set unchanged, or the last iteration if none does. `missed_leaders` counts the final
    top-k vertices that stopping at `first_repeat` would miss.
    """
    program = pagerank.convergence_program(graph, settings)
    sort_order = [F.round("rank", TIE_DECIMALS).desc(), F.col("id")]
    top_ids = {}
    with CachedArcs(graph.arcs) as arcs:
        for step in supersteps(
            pagerank.all_out_degrees(graph), arcs, program, settings.max_iter
        ):
            if step.number:
                top_rows = step.state.orderBy(*sort_order).take(max(k_values))
                top_ids[step.number] = [row.id for row in top_rows]

    rows, last_iter = [], len(top_ids)
    for k in k_values if top_ids else ():
        top_k = {i: set(ids[:k]) for i, ids in top_ids.items()}
        stable_iter = 1 + max(
            (i for i in top_k if top_k[i] != top_k[last_iter]), default=0
        )
        first_repeat = min(
            (i for i in top_k if top_k[i] == top_k.get(i - 1)), default=last_iter
        )
        rows.append(
            (
                k,
                last_iter,
                stable_iter,
                first_repeat,
                len(top_k[last_iter] - top_k[first_repeat]),
            )
        )
    columns = (
        "top_k",
        "iterations",
        "stable_iteration",
        "first_repeat",
        "missed_leaders",
    )
    return create_small_df(
        graph.spark, rows, ", ".join(f"{name} long" for name in columns)
    )


def tolerance_sweep(
    graph: Graph, tolerances: Sequence[float], max_iter: int, reset: float
) -> DataFrame:
    """Report the stopping iteration and L1 error for each combination of norm and tolerance.

    Errors are measured against the ranks at `max_iter`. Stop conditions do not affect the values,
    so a single run of `max_iter` iterations covers every combination.
    """
    norms = {name: norm(pagerank.rank_change()) for name, norm in NORMS.items()}
    program = replace(
        pagerank.power_iteration_program(reset, pagerank.uniform(graph)), metrics=norms
    )
    stop_rules = list(product(NORMS, tolerances))
    stop_steps: dict[tuple[str, float], Superstep] = {}
    with CachedArcs(graph.arcs) as arcs:
        for last_step in supersteps(
            pagerank.all_out_degrees(graph), arcs, program, max_iter
        ):
            for norm, tol in stop_rules:
                if (
                    last_step.number
                    and last_step.metrics[norm] <= tol
                    and (norm, tol) not in stop_steps
                ):
                    stop_steps[norm, tol] = last_step.keep()

    states = {step.number: step.placed for step in [*stop_steps.values(), last_step]}
    pivoted_ranks = _pivot_ranks({f"after_{i}": state for i, state in states.items()})
    abs_diffs = (
        F.abs(F.col(f"after_{i}") - F.col(f"after_{last_step.number}")) for i in states
    )
    distances = pivoted_ranks.agg(
        *(zero_if_negligible(F.sum(diff), DISTANCE_EPSILON) for diff in abs_diffs)
    )
    with preserve_partitioning(pivoted_ranks):
        errors = dict(zip(states, distances.first()))
    stop_iters = {
        rule: stop_steps.get(rule, last_step).number
        for rule in stop_rules
        if graph.ids.count
    }
    return create_small_df(
        graph.spark,
        [(*rule, i, rule in stop_steps, errors[i]) for rule, i in stop_iters.items()],
        "norm string, tol double, iterations long, converged boolean, l1_error double",
    )


def compute_normalized_variant_ranks(
    graph: Graph, settings: RankSettings, iterations: int
) -> dict[str, DataFrame]:
    """Compute all four PageRank variants, each normalized to sum to 1.

    The 'fixed' variant runs for `iterations`. Up to scaling, three of the variants differ only in
    when they stop, so they share a single run. 'delta' then reuses the cached arcs. The
    `HOME_PARTITION` column is retained if present, so that `ranking_distances` can avoid a shuffle.
    """
    change = pagerank.rank_change()
    is_source = F.col("out_degree") > 0
    program = replace(
        pagerank.power_iteration_program(settings.reset, pagerank.uniform(graph)),
        metrics={
            "rank_sum": F.sum("rank"),
            "source_sum": F.sum(F.when(is_source, F.col("rank"))),
            "pregel": NORMS["max"](F.when(is_source, change).otherwise(0.0)),
            "probability": NORMS["l2"](change),
        },
    )

    def should_stop(variant: str, step: Superstep) -> bool:
        if variant == "fixed":
            return step.number == iterations
        converged = step.number and step.metrics[variant] <= settings.tol
        return converged or step.number == settings.max_iter

    variants = ("fixed", "pregel", "probability")
    stop_steps: dict[str, Superstep] = {}
    with CachedArcs(pagerank.pagerank_edge_weights(graph)) as arcs:
        for step in supersteps(pagerank.all_out_degrees(graph), arcs, program):
            for variant in variants:
                if variant not in stop_steps and (
                    step.converged or should_stop(variant, step)
                ):
                    stop_steps[variant] = step.keep()
            if len(stop_steps) == len(variants):
                break
        delta_ranks = pagerank.rank_by_deltas(graph, arcs, settings).placed

    pregel_step = stop_steps["pregel"]
    source_metrics = {
        **pregel_step.metrics,
        "rank_sum": pregel_step.metrics["source_sum"],
    }
    stop_steps["pregel"] = replace(
        pregel_step, placed=pregel_step.placed.filter(is_source), metrics=source_metrics
    )
    normalized_ranks = {
        variant: pagerank.rescale_ranks(step).placed
        for variant, step in stop_steps.items()
    }
    return {
        **normalized_ranks,
        "delta": delta_ranks.withColumn(
            "rank", F.col("rank") * pagerank.uniform(graph)
        ),
    }


def ranking_distances(rankings: dict[str, DataFrame]) -> DataFrame:
    """Compute pairwise distances between named rankings, treating missing ranks as 0."""
    pivoted_ranks = _pivot_ranks(rankings)
    comparisons = []
    for a, b in combinations(sorted(rankings), 2):
        abs_diff = F.abs(F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0)))
        comparisons.append(
            F.struct(
                F.lit(a).alias("variant_a"),
                F.lit(b).alias("variant_b"),
                F.count(F.col(a) + F.col(b)).alias("scored_by_both"),
                zero_if_negligible(F.sum(abs_diff), DISTANCE_EPSILON).alias(
                    "l1_distance"
                ),
                zero_if_negligible(F.max(abs_diff), DISTANCE_EPSILON).alias(
                    "max_difference"
                ),
            )
        )
    return pivoted_ranks.agg(F.array(*comparisons).alias("pairs")).select(
        F.inline("pairs")
    )


def _pivot_ranks(rankings: dict[str, DataFrame]) -> DataFrame:
    """Pivot named rankings into one row per `id`, with a column named after each ranking.

    This takes one shuffle, or none if all inputs are co-partitioned by `HOME_PARTITION`.
    """
    key_cols = min(map(vertex_key, rankings.values()), key=len)
    all_ranks = union_by_name(
        [
            df.select(*key_cols, F.col("rank").alias(name))
            for name, df in rankings.items()
        ]
    )
    return all_ranks.groupBy(key_cols).agg(
        *(F.max(name).alias(name) for name in rankings)
    )
