"""Test that edges of large graphs are compressed losslessly for the shuffle."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcwise.operators import packed_sums, parcels
from arcwise.operators.messages import CachedArcs, Message
from arcwise.operators.packed_sums import VertexPartitioner
from arcwise.session import create_small_df
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    to_row_tuples,
    count_scanned_rows,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")

EXTREME_IDS = [-(2**63), -257, -1, 0, 255, 256, 2**40 + 200, 2**63 - 1]


def test_partitioning_is_balanced_and_matches_in_numpy_and_sql(spark):
    ids = [*EXTREME_IDS, *range(0, 1 << 20, 1 << 10)]
    partitioner = VertexPartitioner.plan(spark, 7)
    sql_labels = create_small_df(spark, zip(ids), "id long").select(
        "id", partitioner.of("id")
    )
    numpy_labels = partitioner.of_ids(np.array(ids)).tolist()
    assert_same_rows(sql_labels, zip(ids, numpy_labels))
    assert max(map(numpy_labels.count, partitioner.labels)) < 1.2 * len(ids) / 7


def test_packed_messages_match_join_for_extreme_duplicate_and_null_inputs(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_PER_PARCEL", 3)
    monkeypatch.setattr(packed_sums, "BUFFER_BYTES", 100)
    ids = [*EXTREME_IDS, None]
    edge_rows = [
        (src, dst, weight)
        for src in ids
        for dst in ids[3:]
        for weight in (0.5, 0.5, None)
    ]
    edges = create_small_df(
        spark, [*edge_rows, (0, 9, None)], "src long, dst long, weight double"
    )
    sender_rows = [
        (-(2**63), 1.0),
        (0, 2.0),
        (0, 4.0),
        (255, None),
        (77, 8.0),
        (None, 3.0),
    ]
    senders = create_small_df(spark, sender_rows, "id long, value double")
    joined = edges.join(senders, F.col("src") == F.col("id")).dropna(subset="dst")
    with CachedArcs(edges) as cached:
        send = cached.sender(
            {"heard": Message(F.col("value"), F.sum, weight="weight")}, senders, 6
        )
        assert_same_rows(
            send(senders), joined.groupBy("dst").agg(F.expr("sum(value * weight)"))
        )
        assert_same_rows(send(senders.filter("id = 77")), [])


def test_packed_edges_limit_shuffle_bytes_and_scanned_rows(spark):
    edges = spark.range(300_000).selectExpr(
        "id div 10 AS src", "pmod(xxhash64(id), 30000) AS dst"
    )
    vertices = spark.range(30_000)
    messages = {"heard": Message(F.sqrt("id"), F.sum)}
    with CachedArcs(edges) as cached:
        assert (
            measure_shuffle_bytes(spark, lambda: cached.prepare(vertices, 30_000))
            < 4 * 300_000
        )
        aggregated_messages = cached.sender(messages, vertices, 30_000)(vertices)
        assert 0 < count_scanned_rows(aggregated_messages) < 3000
