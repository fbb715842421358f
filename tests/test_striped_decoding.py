"""CSR arrays too large to broadcast decode to the same arcs with low shuffle volume."""

import pytest

from arcwise.operators.csr import csr_to_edges
from arcwise.session import create_small_df
from tests.support import assert_same_rows, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_handles_missing_duplicate_null_and_out_of_range_entries(spark):
    indptr = create_small_df(spark, enumerate([-2, 0, 0, 3, 5]), "pos long, ptr long")
    targets = [(4, 14), (-3, 7), (-2, 8), (0, None), (2, 12), (2, 12), (3, 13), (5, 15)]
    edges_df = csr_to_edges(
        indptr, create_small_df(spark, targets, "pos long, target long")
    )
    assert_same_rows(edges_df, [(0, 8), (2, None), (2, 12), (2, 12), (3, 13), (3, 14)])


def test_unsorted_skewed_input_shuffles_under_four_bytes_per_target(spark):
    indptr = spark.range(1002).selectExpr(
        "id AS pos", "if(id = 0, 0, 99900 + id * 100) AS ptr"
    )
    indices = spark.range(200_000).selectExpr(
        "id * 7919 % 200000 AS pos", "id % 1001 AS target"
    )
    edges_df = csr_to_edges(indptr, indices)
    assert measure_shuffle_bytes(spark, edges_df.toArrow) < 4 * 200_000
    assert_same_rows(
        edges_df, indices.selectExpr("greatest((pos - 99900) div 100, 0)", "target")
    )
