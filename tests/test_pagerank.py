"""Test PageRank variants against known values, GraphX and a reference power iteration."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from arcwise.operators import pagerank
from arcwise.operators.baskets import (
    MAX_SMALL_BASKET_SIZE,
    _ItemClasses,
    pagerank_baskets,
)
from arcwise.operators.pagerank import RankSettings
from arcwise.operators.rank_bounds import pagerank_with_error_bound
from arcwise.session import create_small_df
from tests.brute_force import reference_pagerank
from tests.support import (
    assert_same_rows,
    make_graph,
    to_row_tuples,
    list_scratch_entries,
)

# Covers a parallel arc, a self-loop, a sink (2), an isolated vertex (4) and a source (5).
ARCS = [(0, 1), (0, 1), (0, 2), (1, 3), (3, 0), (3, 2), (3, 3), (5, 0)]

EXPECTED_RANKS = {
    "pregel, capped": (
        pagerank.pagerank_pregel,
        RankSettings(max_iter=1),
        (1, False),
        [0.213888889, 0.119444444, None, 0.213888889, None, 0.025],
    ),
    "pregel": (
        pagerank.pagerank_pregel,
        RankSettings(),
        (6, True),
        [0.085347508, 0.076099805, None, 0.135231995, None, 0.025],
    ),
    "fixed": (
        pagerank.pagerank_fixed,
        RankSettings(tol=100, max_iter=3),
        (3, False),
        [1.092065055, 0.941124542, 1.191345240, 2.225417629, 0.275023767, 0.275023767],
    ),
    "delta": (
        pagerank.pagerank_delta,
        RankSettings(),
        (7, True),
        [1.209874869, 1.050154725, 1.210636011, 1.752569624, 0.388382385, 0.388382385],
    ),
    "delta, nothing to send": (
        pagerank.pagerank_delta,
        RankSettings(tol=0.15),
        (0, True),
        [1] * 6,
    ),
    "probability, capped": (
        pagerank.pagerank_probability,
        RankSettings(max_iter=3),
        (3, False),
        [0.182010843, 0.156854090, 0.198557540, 0.370902938, 0.045837295, 0.045837295],
    ),
    "probability": (
        pagerank.pagerank_probability,
        RankSettings(),
        (7, True),
        [0.199717188, 0.173261310, 0.206641147, 0.302296361, 0.059041997, 0.059041997],
    ),
}


def collect_ranks_by_id(ranking: pagerank.Ranking) -> dict[int, float]:
    return dict(to_row_tuples(ranking.ranks.select("id", "rank")))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("case", EXPECTED_RANKS)
def test_variants_return_expected_ranks(spark, case):
    variant, settings, expected_convergence, ranks = EXPECTED_RANKS[case]
    ranking = variant(make_graph(spark, range(6), ARCS), settings)
    expected = {vertex: rank for vertex, rank in enumerate(ranks) if rank is not None}
    assert collect_ranks_by_id(ranking) == pytest.approx(expected, abs=1e-9)
    assert (ranking.iterations, ranking.converged) == expected_convergence
    assert ranking.score_count == len(expected)


def test_fixed_and_delta_match_graphx(spark, tmp_path):
    edge_list_path = tmp_path / "arcs.txt"
    edge_list_path.write_text("".join(f"{src} {dst}\n" for src, dst in ARCS))
    jvm = spark._jvm.org.apache.spark
    memory_only = jvm.storage.StorageLevel.MEMORY_ONLY()
    load = jvm.graphx.GraphLoader.edgeListFile
    graphx = load(
        spark._jsc.sc(), str(edge_list_path), False, 1, memory_only, memory_only
    ).ops()

    graph = make_graph(spark, [0, 1, 2, 3, 5], ARCS)
    for ranking, graphx_result in (
        (
            pagerank.pagerank_fixed(graph, RankSettings(0.2, 0, 7)),
            graphx.staticPageRank(7, 0.2),
        ),
        (
            pagerank.pagerank_delta(graph, RankSettings(0.2, 0.02)),
            graphx.pageRank(0.02, 0.2),
        ),
    ):
        expected = {pair._1(): pair._2() for pair in graphx_result.vertices().collect()}
        assert collect_ranks_by_id(ranking) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "bad", [{"reset": 0}, {"reset": 1.5}, {"tol": -1}, {"max_iter": -1}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        RankSettings(**bad)


def test_personalized_ranking_without_a_seed_is_empty(spark):
    graph = make_graph(spark, range(6), ARCS)
    assert pagerank.pagerank_personalized(
        graph, F.col("id") > 9, 2, 0.15
    ).ranks.isEmpty()


def test_error_bound_holds_with_closed_cycles(spark):
    cycles = [(10, 11), (11, 12), (12, 13), (13, 10), (20, 21), (21, 22), (22, 20)]
    arcs = [*ARCS, *cycles, (5, 10), (3, 20), (1, 30), (30, 31), (31, 30)]
    ids = sorted({4, *(vertex for arc in arcs for vertex in arc)})
    ranks = collect_ranks_by_id(
        pagerank_with_error_bound(make_graph(spark, ids, arcs), 0.01)
    )
    assert (
        sum(
            abs(ranks[vertex] - rank)
            for vertex, rank in reference_pagerank(ids, arcs).items()
        )
        <= 0.01
    )
    assert sum(ranks.values()) == pytest.approx(1) and min(ranks.values()) > 0


@pytest.mark.parametrize("small_basket", [1, 4])
def test_large_basket_ranks_match_expanded_graph(spark, small_basket):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(40), size)
        for size in (25, 12, 9, 6, 6, 5, 5, 4, 3, 3, 2, 2, 1)
    ]
    baskets += [[50, 51], [52], [0, 53]]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ] * 2
    arcs = {arc for items in baskets for arc in permutations(items, 2)}
    settings = RankSettings(tol=0, max_iter=3)

    basket_items = create_small_df(
        spark, [*basket_items, (0, None)], "basket long, item long"
    )
    actual = pagerank_baskets(basket_items, 60, settings, small_basket)
    expected = pagerank.pagerank_pregel(make_graph(spark, range(60), arcs), settings)
    assert_same_rows(actual.ranks, expected.ranks)


def test_huge_basket_is_ranked_without_materializing_arcs(spark):
    basket_items = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    ranks = pagerank_baskets(basket_items, 100_000, RankSettings()).ranks
    summary = ranks.selectExpr("count(*)", "min(out_degree)", "min(rank)", "max(rank)")
    assert_same_rows(summary, [(100_000, 99_999, 1e-5, 1e-5)])


def test_huge_basket_with_many_overlaps_creates_no_class_links(spark):
    huge_basket = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    overlapping = spark.range(600 * 300).selectExpr(
        "id div 300", "pmod(xxhash64(id), 100000)"
    )
    classes = _ItemClasses.of(huge_basket.union(overlapping), MAX_SMALL_BASKET_SIZE)
    assert classes.links.isEmpty()

    ones = classes.members.selectExpr("id", "1 AS value")
    classes.neighbor_sums(ones)
    baseline_scratch_count = len(list_scratch_entries(spark))
    assert to_row_tuples(classes.neighbor_sums(ones).groupBy("sum").count()) == [
        (99_999, 100_000)
    ]
    assert len(list_scratch_entries(spark)) <= baseline_scratch_count
