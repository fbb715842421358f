"""Jobs that run PageRank on a graph stored in tables and analyze its behavior."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.functions.payload import format_result_line
from arcwise.operators import pagerank, rank_analysis
from arcwise.operators.baskets import pagerank_baskets
from arcwise.operators.graph import add_reverse_arcs, distinct_undirected_edges
from arcwise.operators.pagerank import DEFAULT_SETTINGS, Ranking, RankSettings
from arcwise.plans.table_graphs import read_valid_member_graph
from arcwise.sources.graph_files import read_member_graph
from arcwise.sources.tables import read_table
from arcwise.storage.scratch import leaves_only_result, materialize

RESET = DEFAULT_SETTINGS.reset

# Ranks are near 1/N, so the default tolerance stops a run on a large graph immediately. These
# tolerances, on the per-vertex change and on the norm of all changes, give meaningful ranks.
PER_VERTEX_TOL_SETTINGS = RankSettings(tol=1e-6)
NORM_TOL_SETTINGS = RankSettings(tol=1e-4)


def tables_pagerank_pregel(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RankSettings = PER_VERTEX_TOL_SETTINGS,
) -> DataFrame:
    """Run Pregel PageRank on vertices with out-arcs until all vote to halt."""
    ranking = pagerank.pagerank_pregel(read_member_graph(spark, data_dir), settings)
    return _report_ranking(ranking).with_iterations("id", "out_degree", "rank")


def pagerank_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid arc with its transition weight, 1 / out-degree of its source."""
    return pagerank.pagerank_edge_weights(read_valid_member_graph(spark, data_dir))


@leaves_only_result
def pagerank_top_vertices(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 100,
    settings: RankSettings = NORM_TOL_SETTINGS,
) -> DataFrame:
    """Return the highest-ranked members with their handles and in-degrees."""
    graph = read_valid_member_graph(spark, data_dir)
    ranks = _report_ranking(pagerank.pagerank_probability(graph, settings)).ranks
    top_vertices = rank_analysis.top_vertices(graph, ranks, count)
    return top_vertices.select("place", "id", "handle", "in_degree", "rank")


@leaves_only_result
def pagerank_undirected(
    spark: SparkSession, data_dir: str, *, settings: RankSettings = NORM_TOL_SETTINGS
) -> DataFrame:
    """Rank members on the undirected graph, counting each distinct edge once in each direction."""
    graph = read_valid_member_graph(spark, data_dir, read_once=True)
    undirected_edges = materialize(distinct_undirected_edges(graph.edges))
    ranking = pagerank.pagerank_probability(
        graph.with_edges(add_reverse_arcs(undirected_edges)), settings
    )
    return _report_ranking(ranking).with_iterations(
        "id", F.col("out_degree").alias("neighbors"), "rank"
    )


@leaves_only_result
def pagerank_copurchase(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RankSettings = PER_VERTEX_TOL_SETTINGS,
) -> DataFrame:
    """Rank products in the co-purchase graph, which links products bought in the same order."""
    line_items = read_table(spark, data_dir, "lineitem")
    line_items = line_items.selectExpr("l_orderkey AS basket", "l_partkey AS item")
    ranking = pagerank_baskets(
        line_items, read_table(spark, data_dir, "part").count(), settings
    )
    return _report_ranking(ranking).with_iterations("id", "rank")


@leaves_only_result
def pagerank_personalized(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, reset: float = RESET
) -> DataFrame:
    """Run personalized PageRank with the verified members as seeds."""
    graph = read_valid_member_graph(spark, data_dir)
    ranking = pagerank.pagerank_personalized(
        graph, F.col("verified"), iterations, reset
    )
    return ranking.ranks.select("id", "rank")


@leaves_only_result
def pagerank_reset_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    resets: Sequence[float] = (0.05, 0.15, 0.3, 0.5),
    iterations: int = 10,
) -> DataFrame:
    """Run PageRank with several reset probabilities to measure sensitivity to that setting."""
    return pagerank.pagerank_by_reset(
        read_valid_member_graph(spark, data_dir), resets, iterations
    )


@leaves_only_result
def pagerank_by_degree(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, reset: float = RESET
) -> DataFrame:
    """Aggregate rank by in-degree bucket to compare hubs with ordinary vertices."""
    graph = read_valid_member_graph(spark, data_dir)
    ranks = pagerank.pagerank_by_reset(graph, [reset], iterations)
    return rank_analysis.rank_by_degree_bucket(graph, ranks)


@leaves_only_result
def pagerank_variant_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RankSettings = DEFAULT_SETTINGS,
    fixed_iterations: int = 10,
) -> DataFrame:
    """Compare the four variants' ranks pairwise, to check that their timings are comparable."""
    graph = read_valid_member_graph(spark, data_dir)
    normalized_ranks = rank_analysis.compute_normalized_variant_ranks(
        graph, settings, fixed_iterations
    )
    return rank_analysis.ranking_distances(normalized_ranks)


@leaves_only_result
def pagerank_convergence_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 15,
    active_above: float = PER_VERTEX_TOL_SETTINGS.tol,
    reset: float = RESET,
) -> DataFrame:
    """Report the rank change and the rank mass lost to sinks in each iteration."""
    settings = RankSettings(reset, active_above, iterations)
    return rank_analysis.convergence_trace(
        read_valid_member_graph(spark, data_dir), settings
    )


@leaves_only_result
def pagerank_tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerances: Sequence[float] = (0.01, 0.001, 0.0001),
    cap: int = 25,
    reset: float = RESET,
) -> DataFrame:
    """Report the iteration count and remaining error for each stopping criterion and tolerance."""
    graph = read_valid_member_graph(spark, data_dir)
    return rank_analysis.tolerance_sweep(graph, tolerances, cap, reset)


@leaves_only_result
def pagerank_top_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (10, 100, 1000),
    settings: RankSettings = PER_VERTEX_TOL_SETTINGS,
) -> DataFrame:
    """Find the iteration at which the top-k members stabilize, as a cheaper stopping criterion."""
    return rank_analysis.measure_top_k_stability(
        read_valid_member_graph(spark, data_dir), sizes, settings
    )


def _report_ranking(ranking: Ranking) -> Ranking:
    print(format_result_line(ranking.figures), flush=True)
    return ranking
