"""Test that graphs too large to broadcast get the same ranks while shuffling only packed sums."""

import pytest
from pyspark.sql import functions as F

from arcwise.operators import packed_sums, pagerank
from arcwise.operators.graph import Graph
from arcwise.operators.messages import Message, messages_fit_broadcast
from arcwise.operators.packed_sums import HOME_PARTITION, VertexPartitioner, sum_at_home
from arcwise.operators.pagerank import RankSettings
from arcwise.operators.sizing import BROADCAST_SETTING
from arcwise.session import session_settings, create_small_df
from arcwise.storage import scratch
from tests.support import assert_same_rows, to_row_tuples

NO_BROADCAST = {BROADCAST_SETTING: "0"}


@pytest.fixture
def shuffles(monkeypatch) -> list[list[int]]:
    """Record the number of rows written by each shuffle at every iteration checkpoint."""

    def get_shuffle_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_shuffle_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(node.plan())
        children = node.children()
        counts = [
            n
            for i in range(children.size())
            for n in get_shuffle_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_counts.append(
            get_shuffle_counts(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    shuffle_counts = []
    original_checkpoint = scratch.checkpoint
    monkeypatch.setattr(scratch, "checkpoint", checkpoint_and_record)
    return shuffle_counts


def build_sparse_graph(spark, n_edges: int, src_expr: str = "id % 2900") -> Graph:
    edges = spark.range(n_edges).selectExpr(
        f"{src_expr} AS src", "pmod(xxhash64(id), 2950) AS dst"
    )
    return Graph(spark.range(3000), edges)


def test_packed_sums_match_group_by_for_extreme_ids_and_null_values(spark, monkeypatch):
    monkeypatch.setattr(packed_sums, "IDS_PER_PACKET", 2)
    monkeypatch.setattr(packed_sums, "BUFFER_BYTES", 300)
    ids = [-(2**63), -257, -1, 0, 127, 128, 255, 256, 2**40 + 200, 2**63 - 1]
    rows = [
        (n, x, x if n % 2 else None)
        for n in ids
        for x in (0.5, None, -2.0, float(n % 7))
    ]
    df = create_small_df(spark, rows, "id long, low double, high double").coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_row_tuples(
            sum_at_home(df, VertexPartitioner.plan(spark, 3)).drop(HOME_PARTITION)
        )
    assert_same_rows(actual, df.groupBy("id").sum("low", "high"))


def test_large_state_is_not_broadcast_in_every_superstep(spark):
    messages = {"share": Message(F.lit(0.0), F.sum)}
    assert not messages_fit_broadcast(messages, spark.range(1), 1_000_000)


@pytest.mark.parametrize("source", ["id % 2900", "if(id % 4 > 0, 0, id % 2900)"])
def test_superstep_shuffles_few_records_with_or_without_skew(spark, shuffles, source):
    graph = build_sparse_graph(spark, 80_000, source)
    expected = pagerank.pagerank_by_reset(graph, [0.15, 0.5], 2)
    with session_settings(spark, NO_BROADCAST):
        assert_same_rows(pagerank.pagerank_by_reset(graph, [0.15, 0.5], 2), expected)
    assert 0 < sum(shuffles[-1]) <= 16


def test_delta_pagerank_shuffles_only_packed_deltas(spark, shuffles):
    graph = build_sparse_graph(spark, 80_000)
    settings = RankSettings(tol=0.12)
    expected = pagerank.pagerank_delta(graph, settings).with_iterations("id", "rank")
    shuffles.clear()
    with session_settings(spark, {BROADCAST_SETTING: "30000"}):
        ranking = pagerank.pagerank_delta(graph, settings)
    assert_same_rows(ranking.with_iterations("id", "rank"), expected)
    assert 0 < max(map(sum, shuffles[1:])) <= 16
