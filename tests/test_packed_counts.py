"""Test that packed counts match a standard count aggregation."""

import pytest

from arcwise.operators import packed_counts, parcels
from arcwise.operators.packed_counts import count_by_id
from arcwise.session import create_small_df
from tests.support import assert_same_rows


@pytest.mark.usefixtures("either_join")
def test_counts_are_exact_for_extreme_duplicate_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_PER_PARCEL", 2)
    monkeypatch.setattr(packed_counts, "BUFFER_BYTES", 50)
    counts = {-(2**63): 1, -1: 3, 0: 2, 256: 700, 2**63 - 1: 1, None: 2}
    df = create_small_df(
        spark, [(dst,) for dst, n in counts.items() for _ in range(n)], "dst long"
    )
    expected = [(dst, 2 * n) for dst, n in counts.items() if dst is not None]
    assert_same_rows(count_by_id(df.union(df), "dst", "arcs", 100_000), expected)
    assert_same_rows(count_by_id(df.filter("dst = 5"), "dst", "arcs", 0), [])
