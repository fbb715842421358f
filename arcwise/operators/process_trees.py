"""Aggregate per-process samples into the memory usage of each run's process tree.

At a given tick, a run's tree consists of its root process and every process whose `ppid` chain
reaches the root through samples from that tick. Ticks without a root sample are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import checkpoint_with_metrics, release

TICK_KEY = ["run_id", "tick"]

# Ticks with at most this many rows are traversed within a single array; larger ones use joins.
SMALL_TICK_THRESHOLD = 256


def process_tree_rss(
    samples: DataFrame,
    runs: DataFrame,
    keep_cols: Sequence[str] = (),
    small_tick: int = SMALL_TICK_THRESHOLD,
) -> DataFrame:
    """Return the total RSS per `run_id` and `tick` for the given runs (`run_id`, `root_pid`).

    `processes` counts the tree's pids and `rss_bytes` sums their memory, treating nulls as 0.
    `root_bytes` and `sampled_at` come from the root process. Samples are deduplicated.
    The `runs` columns listed in `keep_cols` are passed through.
    """
    roots = runs.select("run_id", "root_pid", *keep_cols)
    group_cols = [*TICK_KEY, *keep_cols]

    def join_roots(df: DataFrame) -> DataFrame:
        return lookup_join(df, roots, ["run_id"], keys_from=samples).fillna(
            {"rss_bytes": 0}
        )

    large_ticks = (
        samples.groupBy(*TICK_KEY)
        .count()
        .filter(F.col("count") > small_tick)
        .select(*TICK_KEY)
    )
    large_ticks, counts = checkpoint_with_metrics(
        large_ticks, [F.count("*").alias("ticks")]
    )
    if counts["ticks"] == 0:
        release(large_ticks)
        return _sum_trees_by_bfs(join_roots(samples), group_cols)
    small_tick_samples, large_tick_samples = (
        join_roots(
            lookup_join(samples, large_ticks, TICK_KEY, how, table_rows=counts["ticks"])
        )
        for how in ("anti", "semi")
    )
    return _sum_trees_by_bfs(small_tick_samples, group_cols).unionByName(
        _sum_trees_by_pointer_jumping(large_tick_samples, group_cols)
    )


def peak_rss(rss_totals: DataFrame) -> DataFrame:
    """Return each run's peak total RSS, which is not the sum of its per-process peaks.

    `samples` counts the run's totals. `peak_tick` is the first tick that reaches the peak, which
    is split into `root_bytes` for the root process and `descendant_bytes` for its descendants.
    """
    peak_sample = F.max(
        F.struct("rss_bytes", F.bitwise_not("tick"), "tick", "root_bytes")
    )
    return rss_totals.groupBy("run_id").agg(
        F.max("rss_bytes").alias("peak_rss_bytes"),
        F.count("*").alias("samples"),
        peak_sample["tick"].alias("peak_tick"),
        peak_sample["root_bytes"].alias("root_bytes"),
        (peak_sample["rss_bytes"] - peak_sample["root_bytes"]).alias(
            "descendant_bytes"
        ),
    )


def _is_root() -> Column:
    return F.col("pid") == F.col("root_pid")


def _root_aggregates() -> list[Column]:
    return [
        F.max(F.when(_is_root(), F.col("rss_bytes"))).alias("root_bytes"),
        F.min(F.when(_is_root(), F.col("sampled_at"))).alias("sampled_at"),
    ]


def _sum_trees_by_bfs(samples: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum tree RSS for small ticks in one shuffle, using breadth-first search.

    The search cannot enter a cycle: each process has one parent, and the root is excluded from
    the candidate children.
    """

    def expand_frontier(acc: Column, _: Column) -> Column:
        children = F.filter(
            "others", lambda p: F.array_contains(acc["newest"], p["ppid"])
        )
        expanded = F.struct(
            children["pid"].alias("newest"),
            F.concat(acc["sizes"], children["rss_bytes"]).alias("sizes"),
        )
        return F.when(F.size(acc["newest"]) > 0, expanded).otherwise(acc)

    non_root_processes = F.collect_set(
        F.when(~_is_root(), F.struct("pid", "ppid", "rss_bytes"))
    )
    initial_state = F.struct(
        F.array("root_pid").alias("newest"), F.array("root_bytes").alias("sizes")
    )
    return (
        samples.groupBy(*group_cols, "root_pid")
        .agg(non_root_processes.alias("others"), *_root_aggregates())
        .filter(F.col("root_bytes").isNotNull())
        .withColumn(
            "sizes", F.aggregate("others", initial_state, expand_frontier)["sizes"]
        )
        .select(
            *group_cols,
            F.size("sizes").cast("long").alias("processes"),
            F.expr("aggregate(sizes, 0L, (so_far, size) -> so_far + size)").alias(
                "rss_bytes"
            ),
            "root_bytes",
            "sampled_at",
        )
    )


def _sum_trees_by_pointer_jumping(
    samples: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Sum tree RSS for ticks of any size, using pointer jumping.

    Each pass doubles the distance of every ancestor pointer, up to the root. Iteration stops once
    a pass connects no new process to the root, since no deeper descendants can exist.
    """
    is_in_tree = F.col("ancestor") == F.col("root_pid")
    processes = samples.dropDuplicates([*TICK_KEY, "pid"]).withColumn(
        "ancestor", F.when(_is_root(), F.col("pid")).otherwise(F.col("ppid"))
    )
    count_exprs = [F.count("*").alias("rows"), F.count_if(is_in_tree).alias("members")]
    state, counts = checkpoint_with_metrics(
        processes.dropna(subset="ancestor"), count_exprs
    )
    previous_member_count = 0
    while previous_member_count < counts["members"] < counts["rows"]:
        ancestors = state.selectExpr(
            *TICK_KEY, "pid AS ancestor", "ancestor AS further"
        )
        next_state = lookup_join(
            state, ancestors, [*TICK_KEY, "ancestor"], table_rows=counts["rows"]
        )
        next_state = next_state.drop("ancestor").withColumnRenamed(
            "further", "ancestor"
        )
        previous_state = state
        previous_member_count = counts["members"]
        state, counts = checkpoint_with_metrics(next_state, count_exprs)
        release(previous_state)
    agg_exprs = [F.count("*").alias("processes"), F.sum("rss_bytes").alias("rss_bytes")]
    return (
        state.filter(is_in_tree)
        .groupBy(*group_cols)
        .agg(*agg_exprs, *_root_aggregates())
    )
