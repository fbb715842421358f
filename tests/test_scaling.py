"""Test the scaling utilities: size-checked broadcasts, key salting and distributed ordering."""

import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from arcwise.operators import joins, ordering, sizing
from arcwise.operators.joins import lookup_join, plan_salting, tiled_join
from arcwise.operators.run_analysis import SERIES_KEY, rerun_regressions
from arcwise.plans import runs, table_graphs
from arcwise.session import session_settings
from tests.support import assert_same_rows, physical_plan, to_row_tuples


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which about half of the rows share one hot key."""
    return spark.range(0, 600_000, 1, 24).selectExpr(
        "if(id % 2 = 0, 7, id % 5000) AS key"
    )


def get_max_partition_fraction(df) -> float:
    sizes = [
        count for _, count in to_row_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_broadcast_requires_known_size_within_threshold(spark):
    numbers = spark.range(10)
    strings = numbers.selectExpr("repeat('x', int(id * 20)) AS text")
    with session_settings(spark, {sizing.BROADCAST_SETTING: "1000"}):
        assert sizing.fits_broadcast(numbers, 10)
        assert not sizing.fits_broadcast(numbers, 100)
        assert not sizing.fits_broadcast(strings, 1)
        assert sizing.scan_fits_broadcast(strings.limit(2))
        assert not sizing.scan_fits_broadcast(strings)


def test_salting_distributes_hot_key_across_partitions(skewed):
    salting = plan_salting(skewed, ["key"])
    assert [row.key for row in salting.hot.collect()] == [7]
    assert (
        get_max_partition_fraction(
            salting.split(skewed).repartition(8, *salting.columns)
        )
        < 0.3
    )


def test_salting_distributes_hot_null_key_across_partitions(skewed):
    nulls = skewed.selectExpr("nullif(key, 7) AS key")
    salting = plan_salting(nulls, ["key"])
    assert (
        get_max_partition_fraction(
            salting.split(nulls).repartition(8, *salting.columns)
        )
        < 0.3
    )


def test_detects_all_hot_keys_when_count_exceeds_expected(spark, monkeypatch):
    monkeypatch.setattr(joins, "USUAL_HOT_KEYS", 1)
    salting = plan_salting(spark.range(600_000).selectExpr("id % 2 AS key"), ["key"])
    assert sorted(row.key for row in salting.hot.collect()) == [0, 1]


def test_shuffle_hash_join_is_chosen_only_for_small_partitions(spark):
    assert sizing.shuffled_join_strategy(spark, 10**12, 10**6) == "shuffle_hash"
    assert sizing.shuffled_join_strategy(spark, 10**12, 10**3) == "merge"
    assert sizing.choose_partition_count(spark, 10**12) >= 10**12 / sizing.ROWS_PER_TASK


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(300).selectExpr("least(id, 3) AS key", "id AS a")
    right = spark.range(1, 200).selectExpr("least(id, 3) AS key", "id AS b")
    joined = tiled_join(left, right, ["key"], tile_rows=50)
    assert_same_rows(joined, left.join(right, "key"))
    assert get_max_partition_fraction(joined) < 0.35


def test_tiled_join_balances_narrow_tiles_without_extra_partitions(spark):
    left = spark.range(2000).selectExpr("id DIV 2000 AS key", "id AS a")
    joined = tiled_join(left, spark.range(1).toDF("key"), ["key"], tile_rows=20)
    assert_same_rows(joined, left)
    assert joined.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert get_max_partition_fraction(joined) < 0.35


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup = spark.range(2500).selectExpr("id AS key", "-id AS value")
    salted = lookup_join(skewed, lookup, ["key"], how)
    plain = skewed.join(lookup, "key", how)
    assert "_salt" in physical_plan(salted)
    assert_same_rows(
        salted.groupBy(salted.columns).count(), plain.groupBy(plain.columns).count()
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    values = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id % 2 = 0, 50, id * 37 % 101) AS value"
    )
    numbered = ordering.with_row_number(values, ["value"], "number").select(
        "number", "value"
    )
    assert_same_rows(
        numbered, enumerate(sorted(value for (value,) in to_row_tuples(values)))
    )
    assert "SinglePartition" not in physical_plan(numbered)


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_accumulate_across_partitions(spark):
    weights = spark.range(500).selectExpr("-id AS key", "id % 7 AS weight")
    totals = ordering.with_exclusive_prefix_sum(weights, ["key"], "weight", "before")
    sorted_rows = sorted(to_row_tuples(weights))
    prefix_sums = accumulate((weight for _, weight in sorted_rows), initial=0)
    assert_same_rows(
        totals, [(*row, total) for row, total in zip(sorted_rows, prefix_sums)]
    )


@pytest.mark.parametrize("fan_out", [ordering.FAN_OUT, 30])
def test_long_span_is_exploded_across_partitions(spark, monkeypatch, fan_out):
    monkeypatch.setattr(ordering, "FAN_OUT", fan_out)
    spans = spark.sql("VALUES (-5L, 999994L), (3L, 3L), (9L, 8L) AS spans(first, last)")
    first, last = F.col("first"), F.col("last")
    exploded = ordering.explode_span(
        spans, first, last, "n", longest=10**6, rows=10**6 + 1
    )
    summary = exploded.groupBy("first").agg(
        F.count("n"), F.count_distinct("n"), F.max("n")
    )
    assert_same_rows(summary, [(-5, 10**6, 10**6, 999_994), (3, 1, 1, 3)])
    assert (
        get_max_partition_fraction(exploded) < 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.usefixtures("many_partitions")
def test_medians_are_exact_for_odd_and_even_group_sizes(spark):
    values = spark.range(1001).selectExpr(
        "least(id % 9, 3) AS g", "nullif(id * id % 83, 1) AS v"
    )
    non_null = [row for row in to_row_tuples(values) if row[1] is not None]
    medians = [
        (g, float(statistics.median(v for k, v in non_null if k == g)))
        for g in range(4)
    ]
    assert_same_rows(ordering.exact_medians(values, ["g"], "v"), medians)


@pytest.mark.usefixtures("many_partitions")
def test_rerun_baselines_are_correct_across_block_boundaries(spark):
    series = spark.range(10_000).selectExpr(
        *(f"'same' AS {name}" for name in SERIES_KEY),
        "id div 3 AS started_at",
        "id AS run_id",
        "double(1 + id * id % 17) AS total_seconds",
    )
    times = [float(1 + n * n % 17) for n in range(10_000)]
    expected = [
        (n, statistics.median(times[max(n - 5, 0) : n])) for n in range(1, 10_000)
    ]
    actual = rerun_regressions(series, history=5, slower_above=1.25)
    assert_same_rows(actual.select("run_id", "baseline_seconds"), expected)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "StringStartsWith(line" in physical_plan(
            runs.run_payloads(spark, small_tables)
        )
        assert "StringContains(line" in physical_plan(
            runs.failed_runs(spark, small_tables)
        )
        assert "sampled_at" not in physical_plan(runs.peak_rss(spark, small_tables))
        assert "handle" not in physical_plan(
            table_graphs.neighbor_messages(spark, small_tables)
        )


def test_overlapping_blocks_fit_in_memory_window_buffer(spark):
    blocks = ordering.split_into_overlapping_blocks(
        spark.range(20_000), "id", behind=5, ahead=1
    )
    max_block_rows = max(
        count for _, count in to_row_tuples(blocks.groupBy(ordering.BLOCK).count())
    )
    assert max_block_rows < int(
        spark.conf.get("spark.sql.windowExec.buffer.in.memory.threshold")
    )
