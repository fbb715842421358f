"""Vertex programs that run in synchronous supersteps (Malewicz et al., 2010).

Each superstep is one query: send messages over the cached arcs, join them to the vertex state,
update the state, and write it as a reliable checkpoint. A lost executor therefore costs at most one
superstep. Votes and metrics are observed during that write, so they need no extra pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.graph import Graph
from arcwise.operators.messages import CachedArcs, Message, messages_fit_broadcast
from arcwise.operators.packed_sums import (
    HOME_PARTITION,
    preserve_partitioning,
    vertex_key,
)
from arcwise.storage.scratch import checkpoint_with_metrics, release

ACTIVE = "_active"
VERTEX_COUNT = "vertex_count"
ACTIVE_COUNT = "active_count"


@dataclass(frozen=True)
class VertexProgram:
    """The per-vertex computation of a superstep, defined as column expressions.

    Attributes:
        initial: The state columns and their initial values, computed from vertex attributes.
        messages: The messages sent along each arc, computed from the source vertex's state. Each
            is aggregated into a column of the same name, which is null if none was received.
        update: New state values, computed from the old state and the aggregated messages.
        active: A vertex's vote to continue, computed from its new state and `previous` values.
            The program halts when no vertex is active.
        initially_active: The vote before the first superstep. All vertices are active by default.
        skip_inactive: Whether inactive vertices stop sending messages.
        metrics: Aggregates of the new state and `previous` values over all vertices.
        halt: A predicate on a superstep's metrics that stops the program when true.
        shared: Names of metrics whose latest values are available to `update` as columns.
    """

    initial: Mapping[str, Column]
    messages: Mapping[str, Message]
    update: Mapping[str, Column]
    active: Column | None = None
    initially_active: Column | None = None
    skip_inactive: bool = False
    metrics: Mapping[str, Column] = field(default_factory=dict)
    halt: Callable[[Mapping[str, Any]], bool] | None = None
    shared: Sequence[str] = ()


@dataclass
class Superstep:
    """The vertex `state` and its metrics after `number` supersteps.

    `placed` is the same state including the `HOME_PARTITION` column, if there is one; see
    `preserve_partitioning`.
    """

    number: int
    state: DataFrame
    metrics: Mapping[str, Any]
    converged: bool
    placed: DataFrame
    kept: bool = False

    @property
    def vertex_count(self) -> int:
        """The number of rows in `state`."""
        return self.metrics[VERTEX_COUNT]

    def keep(self) -> Superstep:
        """Retain this state's checkpoint, which the next superstep would otherwise release."""
        self.kept = True
        return self


def previous(name: str) -> Column:
    """Return a state column's value from before the update, for use in a vote or metric."""
    return F.col(f"_previous_{name}")


def pregel(
    graph: Graph, program: VertexProgram, max_iter: int | None = None
) -> Superstep:
    """Run a program until it halts or completes `max_iter` supersteps.

    Messages to ids missing from the vertex table are dropped. The returned state also includes
    the remaining vertex attributes.
    """
    with CachedArcs(graph.edges) as arcs:
        last_step = run_program(graph.vertices, arcs, program, max_iter)
    attributes = graph.vertices.drop(*program.initial)
    if attributes.columns == ["id"]:
        return last_step
    state = attributes.join(last_step.state, "id")
    return replace(last_step, state=state, placed=state)


def run_program(
    vertices: DataFrame,
    arcs: CachedArcs,
    program: VertexProgram,
    max_iter: int | None = None,
) -> Superstep:
    """Run a program to completion and return its final superstep."""
    if max_iter is None and program.active is None and program.halt is None:
        raise ValueError("a program without a vote or a halt rule needs max_iter")
    return deque(supersteps(vertices, arcs, program, max_iter), maxlen=1).pop()


def supersteps(
    vertices: DataFrame,
    arcs: CachedArcs,
    program: VertexProgram,
    max_iter: int | None = None,
) -> Iterator[Superstep]:
    """Yield the initial state as superstep 0, then each superstep until a halt or `max_iter`."""
    initialize = _build_transition(program, {}, program.initially_active, ["id"])
    state, metrics = initialize(vertices.select("id", *_alias_columns(program.initial)))
    initial_state = state.drop(ACTIVE)
    step = Superstep(
        0, initial_state, metrics, metrics[ACTIVE_COUNT] == 0, initial_state
    )
    yield step
    if step.converged or max_iter == 0:
        return

    send = arcs.sender(program.messages, state, step.vertex_count)
    # A hash join is faster, but only a sort-merge join can spill to disk.
    fits_in_memory = messages_fit_broadcast(program.messages, state, step.vertex_count)
    join_strategy = "shuffle_hash" if fits_in_memory else "merge"
    last_checkpoint = state
    state = arcs.placed(program.messages, state, step.vertex_count)
    join_keys = vertex_key(state)
    advance = _build_transition(program, program.update, program.active, join_keys)
    skip_inactive = program.skip_inactive
    while not step.converged and step.number != max_iter:
        messages = (
            send(state.filter(ACTIVE), metrics[ACTIVE_COUNT])
            if skip_inactive
            else send(state)
        )
        joined_state = state.join(messages.hint(join_strategy), join_keys, "left")
        for name in program.shared:
            joined_state = joined_state.withColumn(
                name, _parameterized_literal(metrics[name])
            )
        with preserve_partitioning(state):
            state, metrics = advance(joined_state)
        if not step.kept:
            release(last_checkpoint)
        last_checkpoint = state
        converged = metrics[ACTIVE_COUNT] == 0 or bool(
            program.halt and program.halt(metrics)
        )
        partitioned_state = state.drop(ACTIVE)
        step = Superstep(
            step.number + 1,
            partitioned_state.drop(HOME_PARTITION),
            metrics,
            converged,
            partitioned_state,
        )
        yield step


def _build_transition(
    program: VertexProgram,
    update: Mapping[str, Column],
    vote: Column | None,
    key_cols: Sequence[str],
) -> Callable[[DataFrame], tuple[DataFrame, Mapping[str, Any]]]:
    """Build a function that applies `update` and `vote`, then checkpoints and collects metrics."""
    projection = [
        *map(F.col, key_cols),
        *(update.get(name, F.col(name)).alias(name) for name in program.initial),
        *(F.col(name).alias(f"_previous_{name}") for name in program.initial),
    ]
    is_active = F.lit(True) if vote is None else vote.eqNullSafe(True)
    count_exprs = {VERTEX_COUNT: F.count("*"), ACTIVE_COUNT: F.count_if(is_active)}
    metric_exprs = _alias_columns({**program.metrics, **count_exprs})
    checkpoint_cols = [
        *map(F.col, (*key_cols, *program.initial)),
        is_active.alias(ACTIVE),
    ]
    return lambda state: checkpoint_with_metrics(
        state.select(projection), metric_exprs, checkpoint_cols
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _parameterized_literal(value: float) -> Column:
    """Return a constant that Spark passes to generated code by reference instead of inlining it.

    With a plain literal, each superstep would compile and warm up a new class.
    """
    unfoldable_zero = F.col("id").bitwiseAND(0).cast("int")
    return F.get(F.lit([value]), unfoldable_zero)
