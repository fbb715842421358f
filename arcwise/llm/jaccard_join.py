"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning.

The global shingle order is partitioned into fragments, which splits each document's shingle set
into segments. The overlap of a pair is computed per fragment and then summed (Rong et al., Fast
and Scalable Distributed Set Similarity Joins for Big Data Analytics, 2017).

Four lossless filters prune the candidate pairs:

1. Documents with too many unshared shingles to reach the threshold are skipped.
2. Identical sets are deduplicated.
3. Prefix filter: similar sets must share one of their rarest shingles, within a prefix whose
   length depends on their sizes.
4. Pairs already in the same connected component are skipped. To exploit this, each set is first
   compared with a few likely matches, which connects a cluster of near duplicates in linear time.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcwise.llm.classes import ConnectedComponents
from arcwise.llm.columns import ROW, array_sum, fingerprint, pack_row
from arcwise.llm.shingles import shingle_segments
from arcwise.llm.unshared_shingles import count_unshared
from arcwise.operators.graph import ENDPOINT_COLUMNS
from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import materialize_with_count, scratch_scope, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
NUM_FRAGMENTS = 8
SET_KEY = ["key_a", "key_b"]


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster documents by linking pairs whose full-text Jaccard similarity meets `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id`
    in the row's connected component) and `component_size` (in rows).

    A text with fewer than `width` words forms a single shingle. Texts that are null or have no
    words are never linked. The threshold is inclusive. Links depend only on the text, so rows
    with a duplicate or null `doc_id` are clustered like any others; `component_id` is null only
    if every id in the component is null. Other columns are ignored.
    """
    with scratch_scope() as keep:
        clustered = _assign_components(docs, _as_ratio(threshold), width)
        columns = ("doc_id", "n_shingles", "component_id", "component_size")
        return keep(materialize(clustered.select(*columns)))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the smallest `doc_id` is kept. Rows with the same `doc_id` and `text` are
    deduplicated.
    """
    with scratch_scope() as keep:
        clustered = _assign_components(docs, _as_ratio(threshold), width)
        duplicates = clustered.filter(F.col("row_key") != F.col("first_row_key"))
        duplicate_keys, num_duplicates = materialize_with_count(
            duplicates.select("owner", "row_key").distinct()
        )
        keep(duplicate_keys)
    join_keys = duplicate_keys.columns
    rows = docs.select(pack_row(), *_row_key_columns())
    representatives = lookup_join(
        rows, duplicate_keys, join_keys, "anti", table_rows=num_duplicates
    )
    return representatives.dropDuplicates(join_keys).select(f"{ROW}.*")


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return all similar pairs of distinct sets: `doc_a`, `doc_b`, `overlap` and `similarity`.

    Documents with identical sets are represented by their smallest `doc_id`. The number of pairs
    is quadratic in cluster size, so prefer `cluster_near_duplicates` if clusters are enough.
    """
    ratio = _as_ratio(threshold)
    with scratch_scope() as keep:
        sets, num_sets = _deduplicate_sets(_prefilter_rows(docs, ratio, width))
        candidates = _prefix_candidates(
            sets.withColumn("component", F.col("node")), ratio
        )
        matches = _verify_candidates(candidates, sets, ratio)
        for side in ENDPOINT_COLUMNS:
            doc_ids = sets.select(
                F.col("node").alias(side), F.col("doc_id").alias(f"{side}_doc")
            )
            matches = lookup_join(
                materialize(matches), doc_ids, [side], table_rows=num_sets
            )
        pairs = matches.select(
            F.least("src_doc", "dst_doc").alias("doc_a"),
            F.greatest("src_doc", "dst_doc").alias("doc_b"),
            "overlap",
            (F.col("overlap") / F.col("union")).alias("similarity"),
        )
        return keep(materialize(pairs))


def _as_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _meets_threshold(overlap: Column, total: Column, ratio: Fraction) -> Column:
    return overlap * ratio.denominator >= total * ratio.numerator


def _row_key_columns() -> list[Column]:
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [owner.alias("owner"), F.xxhash64("doc_id", "text").alias("row_key")]


def _assign_components(docs: DataFrame, ratio: Fraction, width: int) -> DataFrame:
    """Return every row with its cluster's `component_id`, `component_size` and `first_row_key`."""
    rows = _prefilter_rows(docs, ratio, width)
    sets, num_sets = _deduplicate_sets(rows)
    clustered = sets.withColumn("component", F.col("node"))
    for find_candidates in (_minhash_candidates, _prefix_candidates):
        matches = _verify_candidates(find_candidates(clustered, ratio), sets, ratio)
        component_edges = matches.selectExpr(
            "src_component AS src", "dst_component AS dst"
        )
        clustered = ConnectedComponents.of(component_edges).relabel(
            clustered, "component"
        )

    clustered = materialize(
        clustered.select(*SET_KEY, "component", "doc_id", "first_row", "copies")
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.min("first_row")["row_key"].alias("first_row_key"),
    )
    set_components = clustered.select(*SET_KEY, "component")
    set_components = lookup_join(
        set_components, component_stats, ["component"], table_rows=num_sets
    )
    joined = lookup_join(
        rows.drop("segments"), set_components, SET_KEY, "left", table_rows=num_sets
    )
    singleton_defaults = {
        "component_id": "doc_id",
        "component_size": F.lit(1),
        "first_row_key": "row_key",
    }
    return joined.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in singleton_defaults.items()
        }
    )


def _prefilter_rows(docs: DataFrame, ratio: Fraction, width: int) -> DataFrame:
    """Materialize each row's set size and key, plus `segments` if enough shingles are shared."""
    rows = docs.select("doc_id", "text", *_row_key_columns())
    unshared_counts, row_count = materialize_with_count(count_unshared(rows, width))
    segments = shingle_segments(docs.sparkSession, "text", width, NUM_FRAGMENTS)
    shingled = (
        lookup_join(rows, unshared_counts, ["owner"], "left", table_rows=row_count)
        .select("doc_id", "owner", "row_key", "unshared", segments.alias("segments"))
        .fillna({"unshared": 0})
        .withColumn(
            "n_shingles",
            array_sum(F.transform("segments", lambda segment: F.size(segment))),
        )
    )
    size = F.col("n_shingles")
    is_candidate = (size > 0) & _meets_threshold(size - F.col("unshared"), size, ratio)
    keyed = shingled.select("*", *fingerprint("segments"))
    prefiltered = keyed.withColumn("segments", F.when(is_candidate, F.col("segments")))
    return materialize(prefiltered.withColumn("node", F.monotonically_increasing_id()))


def _deduplicate_sets(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one `node` per distinct shingle set that passed the prefilter."""
    row_sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    return materialize_with_count(
        rows.filter(F.isnotnull("segments"))
        .groupBy(*SET_KEY, F.col("n_shingles").alias("size"))
        .agg(
            *(F.min(name).alias(name) for name in ("node", "doc_id", "unshared")),
            F.min(row_sort_key).alias("first_row"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )


def _alias_pair_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select `shingle` and `columns`, renaming `node` to `side` and prefixing the other columns."""
    aliased = (
        F.col(name).alias(side if name == "node" else f"{side}_{name}")
        for name in columns
    )
    return df.select("shingle", *aliased)


def _minhash_candidates(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each set with a representative of the sets that start a segment with the same shingle.

    A segment's first shingle is a MinHash value, so near duplicates share most of them. The
    representative has the lowest fraction of unshared shingles, so it is likely the original.
    """
    minhashes = F.array_compact(
        F.transform("segments", lambda segment: F.get(segment, 0))
    )
    rank_key = F.struct(
        F.col("unshared") / F.col("size"), -F.col("copies"), "doc_id", "node"
    )
    columns = ("node", "component", "size")
    postings = materialize(
        sets.select(
            F.explode(minhashes).alias("shingle"), *columns, rank_key.alias("oddness")
        )
    )
    representative_aggs = (F.min_by(name, "oddness").alias(name) for name in columns)
    representatives, row_count = materialize_with_count(
        postings.groupBy("shingle")
        .agg(*representative_aggs, F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = _alias_pair_side(postings, "src", *columns)
    representatives = _alias_pair_side(representatives, "dst", *columns)
    size_columns = ("src_size", "dst_size")
    return lookup_join(
        members, representatives, ["shingle"], table_rows=row_count
    ).filter(
        (F.col("src") != F.col("dst"))
        & _meets_threshold(F.least(*size_columns), F.greatest(*size_columns), ratio)
    )


def _prefix_candidates(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return all pairs of sets from different components that pass the prefix filter.

    Components are joined before their members, so pairs within a component are never generated.
    The smaller set of a pair must satisfy `size <= reach`, which holds for few prefix shingles.
    """
    prefixes = materialize(_build_prefixes(sets, ratio))
    component_bounds = prefixes.groupBy("shingle", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    columns = ("component", "size", "reach")
    size_filter = F.expr("src_size <= dst_reach AND dst_size <= src_reach")
    pairs = (
        _alias_pair_side(component_bounds.filter("size <= reach"), "src", *columns)
        .join(_alias_pair_side(component_bounds, "dst", *columns), "shingle")
        .filter(size_filter & (F.col("src_component") != F.col("dst_component")))
    )
    for side, members in (("src", prefixes.filter("size <= reach")), ("dst", prefixes)):
        members = _alias_pair_side(members, side, "node", *columns)
        pairs = pairs.drop(f"{side}_size", f"{side}_reach")
        pairs = pairs.join(members, ["shingle", f"{side}_component"]).filter(
            size_filter
        )
    return pairs.filter("(src_size, src) < (dst_size, dst)")


def _build_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match.

    Only shingles that occur in multiple components are considered. If a shingle is the rarest
    shared one, the overlap is at most the number of shingles from that position onward. This
    gives an upper bound, `reach`, on the size of the other set.
    """
    postings = sets.select(
        "node", "component", "size", F.explode(F.flatten("segments")).alias("shingle")
    )
    spans_components = F.min("component") != F.max("component")
    shared_shingles, num_shared = materialize_with_count(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), spans_components.alias("is_contested"))
        .filter("is_contested")
        .drop("is_contested")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    max_combined_size = (
        f"remaining * {ratio.numerator + ratio.denominator} DIV {ratio.numerator}"
    )
    return (
        lookup_join(postings, shared_shingles, ["shingle"], table_rows=num_shared)
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(_meets_threshold(F.col("remaining"), F.col("size"), ratio))
        .selectExpr(
            "shingle",
            "node",
            "component",
            "size",
            f"{max_combined_size} - size AS reach",
        )
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
    pair_columns = [
        "src",
        "dst",
        "src_component",
        "dst_component",
        "src_size",
        "dst_size",
    ]
    fragments = F.explode(F.sequence(F.lit(0), F.lit(NUM_FRAGMENTS - 1)))
    pair_fragments = materialize(candidates.select(pair_columns).distinct()).withColumn(
        "fragment", fragments
    )
    segments = sets.select("node", F.posexplode("segments")).filter(F.size("col") > 0)
    joined = pair_fragments
    for side in ENDPOINT_COLUMNS:
        side_segments = segments.toDF(side, "fragment", f"{side}_segment")
        joined = lookup_join(
            joined, side_segments, [side, "fragment"], keys_from=pair_fragments
        )
    partial_overlap = F.size(F.array_intersect("src_segment", "dst_segment"))
    return (
        joined.groupBy(pair_columns)
        .agg(F.sum(partial_overlap).alias("overlap"))
        .withColumn("union", F.col("src_size") + F.col("dst_size") - F.col("overlap"))
        .filter(_meets_threshold(F.col("overlap"), F.col("union"), ratio))
    )
