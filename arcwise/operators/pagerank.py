"""Four PageRank variants (Page et al., 1999), plus personalized PageRank and a reset sweep.

Every variant sends `(1 - reset) * value / out_degree` along each arc, but their scores differ. None
redistributes the rank mass of sinks (vertices without outgoing arcs) during iteration.

| variant     | scored vertices | stop condition                     | ranks sum to   |
|-------------|-----------------|------------------------------------|----------------|
| pregel      | arc sources     | no rank changes by more than `tol` | remaining mass |
| fixed       | all vertices    | `max_iter` iterations have run     | N              |
| delta       | all vertices    | no delta above `tol` remains       | N              |
| probability | all vertices    | the norm of the changes <= `tol`   | 1              |

All but `pagerank_pregel` require every arc endpoint to be a listed vertex; see `valid_subgraph`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators.graph import Graph, out_degrees, with_out_degree
from arcwise.operators.joins import lookup_join, union_by_name
from arcwise.operators.messages import CachedArcs, Message
from arcwise.operators.packed_arcs import PackedArcs
from arcwise.operators.packed_counts import count_by_id
from arcwise.operators.packed_sums import (
    HOME_PARTITION,
    preserve_partitioning,
    vertex_key,
)
from arcwise.operators.pregel import Superstep, VertexProgram, previous, run_program
from arcwise.operators.sizing import fits_broadcast
from arcwise.storage.scratch import checkpoint_with_metrics, release

# Default iteration limit, part of the definition of `pagerank_pregel`. No other variant has one.
PREGEL_MAX_ITER = 100_000

# Keeps floating-point error from pushing a delta that equals the tolerance above it.
DELTA_SLACK = 1e-12

# Number of per-iteration deltas to accumulate before summing them into the ranks in one pass.
GAINS_PER_COMPACTION = 16

NORMS = {
    "max": F.max,
    "l1": F.sum,
    "l2": lambda change: F.sqrt(F.sum(change * change)),
}


@dataclass(frozen=True)
class RankSettings:
    """The reset (teleport) probability, convergence tolerance and iteration limit."""

    reset: float = 0.15
    tol: float = 0.01
    max_iter: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.reset <= 1:
            raise ValueError(
                f"the reset probability must be in (0, 1], not {self.reset}"
            )
        if not self.tol >= 0:
            raise ValueError(f"the tolerance must not be negative, as {self.tol} is")
        if self.max_iter is not None and self.max_iter < 0:
            raise ValueError(f"max_iter must not be negative, as {self.max_iter} is")


DEFAULT_SETTINGS = RankSettings()


@dataclass(frozen=True)
class Ranking:
    """A PageRank result: `score_count` rows of `id` and `rank`, plus convergence status.

    Variants that use each vertex's `out_degree` also include it in `ranks`. Variants that rescale
    also expose the same rows as `placed`, including the `HOME_PARTITION` column if there is one.
    """

    ranks: DataFrame
    score_count: int
    iterations: int
    converged: bool
    placed: DataFrame | None = None

    @property
    def figures(self) -> dict[str, int | bool]:
        """Summary metrics for the result line. `converged` is false if `max_iter` ended the run."""
        return {
            "iterations": self.iterations,
            "score_count": self.score_count,
            "converged": self.converged,
        }

    def with_iterations(self, *columns: str | Column) -> DataFrame:
        """Select `columns` from the ranks and add a constant `iterations` column."""
        return self.ranks.select(
            *columns, F.lit(self.iterations).cast("long").alias("iterations")
        )


def rank_change() -> Column:
    """Return a vertex's absolute rank change in this superstep, for use in a vote or metric."""
    return F.abs(F.col("rank") - previous("rank"))


def split_evenly_message(column: str) -> Message:
    """Build a message that splits a vertex's value evenly among its outgoing arcs."""
    return Message(F.try_divide(column, "out_degree"), F.sum)


def sum_received(message_col: str) -> Column:
    """Return the sum of incoming messages, or 0 if there are none, for use in an update."""
    return F.coalesce(message_col, F.lit(0.0))


def power_iteration_program(
    reset: float, preference: Column, initial_rank: Column | None = None
) -> VertexProgram:
    """Build the program `rank = reset * preference + (1 - reset) * inflow`, with no halt rule."""
    return VertexProgram(
        initial={
            "out_degree": F.col("out_degree"),
            "rank": preference if initial_rank is None else initial_rank,
        },
        messages={"inflow": split_evenly_message("rank")},
        update={"rank": reset * preference + (1 - reset) * sum_received("inflow")},
        metrics={"rank_sum": F.sum("rank")},
    )


def uniform(graph: Graph) -> Column:
    """Return the uniform preference 1/N as a literal column."""
    return F.lit(1 / max(graph.ids.count, 1))


def all_out_degrees(graph: Graph, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return every vertex's `out_degree` (0 for sinks) and the attributes in `keep_cols`."""
    source_degrees = count_by_id(graph.edges, "src", "out_degree", graph.ids.count)
    return (
        union_by_name([graph.vertices.select("id", *keep_cols), source_degrees])
        .groupBy("id")
        .agg(total("out_degree"), *(F.max(name).alias(name) for name in keep_cols))
    )


def rescale_ranks(step: Superstep, rank_sum: float = 1.0) -> Ranking:
    """Rescale a superstep's ranks so that they sum to `rank_sum`."""
    rank = F.col("rank") / (step.metrics["rank_sum"] or 1.0) * rank_sum
    partitioned_ranks = step.placed.select(
        *vertex_key(step.placed), "out_degree", rank.alias("rank")
    )
    return Ranking(
        partitioned_ranks.drop(HOME_PARTITION),
        step.vertex_count,
        step.number,
        step.converged,
        partitioned_ranks,
    )


def run_on_all_vertices(
    graph: Graph, program: VertexProgram, max_iter: int | None, *keep_cols: str
) -> Superstep:
    """Run a program on all vertices, with `out_degree` and `keep_cols` as input attributes."""
    with CachedArcs.of(graph) as arcs:
        return run_program(all_out_degrees(graph, keep_cols), arcs, program, max_iter)


def pagerank_pregel(graph: Graph, settings: RankSettings = DEFAULT_SETTINGS) -> Ranking:
    """Rank arc sources by message passing until all of them vote to halt.

    A source is scored even if it is missing from the vertex table, but N counts only listed
    vertices. Rank mass sent to sinks is lost, and the ranks are not rescaled.
    """
    with CachedArcs.of(graph) as arcs:
        return rank_sources(graph, arcs, settings)


def rank_sources(graph: Graph, arcs: CachedArcs, settings: RankSettings) -> Ranking:
    """Run `pagerank_pregel` over the graph's cached arcs."""
    if settings.max_iter is None:
        settings = replace(settings, max_iter=PREGEL_MAX_ITER)
    return rank_until_halted(
        with_out_degree(graph).vertices, arcs, graph.ids.count, settings
    )


def rank_until_halted(
    sources: DataFrame, arcs: CachedArcs, vertex_count: int, settings: RankSettings
) -> Ranking:
    """Run the `pagerank_pregel` program on `sources`, which must have an `out_degree` column."""
    if vertex_count == 0:
        zero_ranks = sources.select("id", "out_degree", F.lit(0.0).alias("rank"))
        return Ranking(zero_ranks.filter(F.lit(False)), 0, 0, True)
    program = power_iteration_program(settings.reset, F.lit(1 / vertex_count))
    program = replace(program, active=rank_change() > settings.tol)
    last_step = run_program(sources, arcs, program, settings.max_iter)
    return Ranking(
        last_step.state, last_step.vertex_count, last_step.number, last_step.converged
    )


def pagerank_fixed(graph: Graph, settings: RankSettings) -> Ranking:
    """Rank all vertices for exactly `max_iter` iterations, ignoring the tolerance."""
    with CachedArcs.of(graph) as arcs:
        return rank_for_iterations(graph, arcs, settings)


def rank_for_iterations(
    graph: Graph, arcs: CachedArcs, settings: RankSettings
) -> Ranking:
    """Run `pagerank_fixed` over the graph's cached arcs."""
    if settings.max_iter is None:
        raise ValueError("a fixed number of iterations needs max_iter")
    program = power_iteration_program(settings.reset, F.lit(1.0))
    last_step = run_program(all_out_degrees(graph), arcs, program, settings.max_iter)
    return rescale_ranks(last_step, graph.ids.count)


def pagerank_delta(graph: Graph, settings: RankSettings = DEFAULT_SETTINGS) -> Ranking:
    """Rank all vertices by propagating deltas. Only iterations that send messages are counted."""
    with CachedArcs(pagerank_edge_weights(graph)) as arcs:
        return rank_by_deltas(graph, arcs, settings)


def rank_by_deltas(
    graph: Graph, weighted_arcs: CachedArcs, settings: RankSettings
) -> Ranking:
    """Run `pagerank_delta` over cached arcs from `pagerank_edge_weights`.

    A vertex's messages depend only on its latest delta (`gain`), not on its rank. Each iteration
    therefore processes only the shrinking set of updated vertices, and the deltas are summed into
    ranks later.
    """
    damping = 1 - settings.reset
    threshold = settings.tol + DELTA_SLACK
    is_sender = F.col("gain") > threshold
    count_exprs = [
        F.count("*").alias("receivers"),
        F.count_if(is_sender).alias("senders"),
    ]
    messages = {"gain": Message(F.col("gain"), F.sum, weight="weight")}

    deltas = graph.vertices.select("id", F.lit(float(settings.reset)).alias("gain"))
    deltas = weighted_arcs.placed(messages, deltas, graph.ids.count)
    send = weighted_arcs.sender(messages, deltas, graph.ids.count)
    delta_history, iterations = [], 0
    with preserve_partitioning(deltas):
        deltas, counts = checkpoint_with_metrics(deltas, count_exprs)
        while counts["senders"] and iterations != settings.max_iter:
            if len(delta_history) == GAINS_PER_COMPACTION:
                delta_history = [_compact_gains(delta_history)[0]]
            delta_history.append(deltas)
            inflow = send(deltas.filter(is_sender), counts["senders"])
            next_deltas = inflow.withColumn("gain", damping * F.col("gain"))
            deltas, counts = checkpoint_with_metrics(next_deltas, count_exprs)
            iterations += counts["receivers"] > 0
        raw_ranks, rank_sum = _compact_gains([*delta_history, deltas])

    rank = F.col("gain") / rank_sum * graph.ids.count
    partitioned_ranks = raw_ranks.select(*vertex_key(raw_ranks), rank.alias("rank"))
    return Ranking(
        partitioned_ranks.drop(HOME_PARTITION),
        graph.ids.count,
        iterations,
        counts["senders"] == 0,
        partitioned_ranks,
    )


def _compact_gains(delta_dfs: list[DataFrame]) -> tuple[DataFrame, float]:
    """Sum deltas per vertex, release their checkpoints, and return the sums and the grand total."""
    sums = union_by_name(delta_dfs).groupBy(vertex_key(delta_dfs[0])).agg(total("gain"))
    sums, metrics = checkpoint_with_metrics(sums, [total("gain")])
    release(*delta_dfs)
    return sums, metrics["gain"]


def pagerank_probability(
    graph: Graph, settings: RankSettings = DEFAULT_SETTINGS, norm: str = "l2"
) -> Ranking:
    """Rank all vertices with scores that sum to 1, stopping at convergence or `max_iter`.

    `norm` is the key in `NORMS` used to compare each iteration's changes with the tolerance.
    """
    return rescale_ranks(
        run_on_all_vertices(
            graph, convergence_program(graph, settings, norm), settings.max_iter
        )
    )


def convergence_program(
    graph: Graph, settings: RankSettings, norm: str = "l2"
) -> VertexProgram:
    """Build the `pagerank_probability` program, which halts once the change norm is <= `tol`."""
    program = power_iteration_program(settings.reset, uniform(graph))
    return replace(
        program,
        metrics={**program.metrics, "change": NORMS[norm](rank_change())},
        halt=lambda metrics: metrics["change"] <= settings.tol,
    )


def pagerank_personalized(
    graph: Graph, is_seed: Column, iterations: int, reset: float
) -> Ranking:
    """Compute personalized PageRank, teleporting only to vertices where `is_seed` is true.

    The ranks sum to 1. The result is empty if there are no seeds. A vertex sends no messages
    until it has been reached from a seed.
    """
    # Each seed has weight 1 rather than 1/K; the factor cancels when the ranks are rescaled.
    preference = F.col("preference")
    weighted_vertices = graph.vertices.withColumn(
        "preference", F.when(is_seed, 1.0).otherwise(0.0)
    )
    program = power_iteration_program(reset, preference)
    is_reached = F.col("rank") != 0
    program = replace(
        program,
        initial={**program.initial, "preference": preference},
        active=is_reached,
        initially_active=is_reached,
        skip_inactive=True,
    )
    last_step = run_on_all_vertices(
        Graph(weighted_vertices, graph.edges), program, iterations, "preference"
    )
    ranking = rescale_ranks(last_step)
    if last_step.metrics["rank_sum"]:
        return ranking
    return replace(
        ranking, ranks=ranking.ranks.filter(F.lit(False)), score_count=0, placed=None
    )


def pagerank_by_reset(
    graph: Graph, resets: Sequence[float], iterations: int
) -> DataFrame:
    """Return `reset_probability`, `id` and `rank`, with ranks summing to 1 for each of `resets`.

    All reset probabilities share one random walk without resets, so each message is a single value
    however many there are. If `w(j)` is that walk after j steps and `d = 1 - reset`, the rank after
    k iterations is `d^k * w(k)` plus the sum of `reset * d^j * w(j)` over j < k. Each vertex
    accumulates that sum in its state.
    """
    reset_by_col = {f"kept_{index}": float(reset) for index, reset in enumerate(resets)}
    damped_walks = {
        name: F.pow(1 - reset, "steps") * F.col("walk")
        for name, reset in reset_by_col.items()
    }
    rank_exprs = {name: F.col(name) + damped_walks[name] for name in reset_by_col}
    program = VertexProgram(
        initial={
            "out_degree": F.col("out_degree"),
            "steps": F.lit(0),
            "walk": uniform(graph),
            **dict.fromkeys(reset_by_col, F.lit(0.0)),
        },
        messages={"inflow": split_evenly_message("walk")},
        update={
            "steps": F.col("steps") + 1,
            "walk": sum_received("inflow"),
            **{
                name: F.col(name) + reset * damped_walks[name]
                for name, reset in reset_by_col.items()
            },
        },
        metrics={name: F.sum(rank) for name, rank in rank_exprs.items()},
    )
    last_step = run_on_all_vertices(graph, program, iterations)
    rank_structs = [
        F.struct(
            F.lit(reset).alias("reset_probability"),
            "id",
            (rank_exprs[name] / (last_step.metrics[name] or 1.0)).alias("rank"),
        )
        for name, reset in reset_by_col.items()
    ]
    return last_step.state.select(F.inline(F.array(*rank_structs)))


def pagerank_edge_weights(graph: Graph) -> DataFrame:
    """Add a `weight` to each arc, equal to 1 / the out-degree of its source."""
    weights = out_degrees(graph.edges).selectExpr(
        "id AS src", "1 / out_degree AS weight"
    )
    arcs, vertex_count = graph.arcs, graph.ids.count
    if fits_broadcast(weights, vertex_count) or any(
        dtype != "bigint" for _, dtype in arcs.dtypes
    ):
        # Use a left join so the optimizer can eliminate it when a query does not read the weight.
        return lookup_join(arcs, weights, ["src"], "left", table_rows=vertex_count)
    arcs_with_src = arcs.filter(F.isnotnull("src"))
    return union_by_name(
        [
            PackedArcs.of(arcs_with_src, vertex_count).weighted(arcs_with_src),
            arcs.filter(F.isnull("src")),
        ]
    )
