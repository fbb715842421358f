"""Near-duplicate detection for embeddings using cross-polytope LSH and cosine verification.

Buckets hold only ids, and vectors are joined in only for buckets with multiple members. Large
buckets are split into tiles of bounded size. A pair that collides in several buckets is counted
only in the first, so a tile can emit link counts and a spanning forest instead of every pair.

Vectors within half the threshold angle of a common pivot are all linked to one another. Such a
clique is found in linear time, and only its pairs with outside vectors are verified in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.llm.batches import (
    to_list_array,
    make_arrow_udf,
    list_offsets,
    map_arrow_slices,
    lengths_to_parent_indices,
)
from arcwise.llm.classes import ConnectedComponents
from arcwise.llm.columns import fingerprint
from arcwise.llm.cross_polytope import (
    CrossPolytopeHash,
    normalize_rows,
    probes_home_bucket,
)
from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
    materialize,
)

VECTOR_KEY = ["key_a", "key_b"]
BUCKET_KEY = ["dimensions", "table", "bucket"]
MATCH_SCHEMA = "node long, links long, src long, dst long"

SMALL_TILE_SIZE = 8

# Stops fast paths from deciding pairs that rounding errors could put on either side of a threshold.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DedupSettings:
    """Settings for the near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Probability of finding a pair exactly at the threshold, at any corpus size.
        probes: Number of buckets a vector probes per hash table, including its home bucket.
        tile_vectors: Approximate maximum number of vectors on each side of a tile. Larger buckets
            are searched for cliques.
    """

    threshold: float = 0.95
    recall: float = 0.999
    probes: int = 8
    tile_vectors: int = 512


def deduplicate_embeddings(
    embeddings: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, in double precision, meets the threshold.

    Returns one row per input row: `vec_id`, `n_links` (the number of other directly linked rows),
    `component_id` (the smallest `vec_id` in the row's connected component) and `kept` (whether the
    two ids are equal).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical valid vectors are always linked, so
    duplicate rows link to each other. A row with a null `vec_id` is linked like any other, but is
    kept only if every id in its component is null. Other columns are ignored.
    """
    valid_embedding = F.when(_is_valid_vector(F.col("embedding")), F.col("embedding"))
    rows = embeddings.select(
        F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
    )
    rows = rows.select("*", *fingerprint("embedding"))
    with scratch_scope() as keep:
        distinct_vectors = (
            rows.dropna(subset="embedding")
            .groupBy(VECTOR_KEY)
            .agg(
                F.first("embedding").alias("embedding"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
        )
        vectors, metrics = materialize_with_metrics(
            distinct_vectors.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "dimensions": F.size("embedding"),
                }
            ),
            [F.count("*").alias("count"), F.max("dimensions").alias("dimensions")],
        )
        num_vectors = metrics["count"]
        hashing = CrossPolytopeHash.sized_for(
            num_vectors,
            metrics["dimensions"] or 1,
            settings.threshold,
            settings.recall,
            settings.probes,
        )
        verify = partial(_verify_tiles, hashing=hashing, threshold=settings.threshold)
        hash_udf = make_arrow_udf(
            rows.sparkSession, partial(_hash_to_buckets, hashing), "array<long>"
        )
        vectors = materialize(vectors.withColumn("buckets", hash_udf("embedding")))
        vectors = _with_cliques(vectors, hashing, settings)
        tiles = _build_tiles(
            vectors, _bucket_entries(vectors, hashing), settings.tile_vectors
        )
        matches = materialize(map_arrow_slices(tiles, verify, MATCH_SCHEMA))

        clustered = lookup_join(
            rows,
            _assign_components(vectors, num_vectors, matches),
            VECTOR_KEY,
            "left",
            table_rows=num_vectors,
        )
        component_id = F.coalesce("component_id", "vec_id")
        result = clustered.select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return keep(materialize(result))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _bucket_entries(
    vectors: DataFrame, hashing: CrossPolytopeHash, tables: int | None = None
) -> DataFrame:
    """Return each `node`'s probes in the first `tables` tables; `at_home` flags home buckets."""
    probed_buckets = F.slice("buckets", 1, (tables or hashing.tables) * hashing.probes)
    entries = vectors.select(
        "node", "clique", "dimensions", F.posexplode(probed_buckets)
    )
    entries = entries.withColumnsRenamed({"pos": "probe", "col": "bucket"})
    table = F.floor(F.col("probe") / hashing.probes)
    is_home_bucket = F.col("probe") % hashing.probes == 0
    return entries.withColumns({"table": table, "at_home": is_home_bucket}).drop(
        "probe"
    )


def _with_cliques(
    vectors: DataFrame, hashing: CrossPolytopeHash, settings: DedupSettings
) -> DataFrame:
    """Add a `clique` column holding the node id of each vector's pivot, or null if it has none.

    Each oversized bucket in the first table picks a pivot from the vectors that hash to it. A
    vector joins the clique of the largest bucket it probes whose pivot is similar enough.
    """
    unassigned = vectors.withColumn("clique", F.lit(None).cast("long"))
    first_table_entries = _bucket_entries(unassigned, hashing, tables=1).drop("clique")
    pivot = F.min(F.when(F.col("at_home"), F.col("node")))
    oversized_buckets, row_count = materialize_with_count(
        first_table_entries.groupBy(BUCKET_KEY)
        .agg(F.count("*").alias("members"), pivot.alias("clique"))
        .filter((F.col("members") > settings.tile_vectors) & F.isnotnull("clique"))
    )
    if not row_count:
        return unassigned

    pivots = oversized_buckets.join(
        vectors.selectExpr("node AS clique", "embedding AS pivot"), "clique"
    )
    cosine_udf = make_arrow_udf(
        vectors.sparkSession, partial(_cosine_similarities, hashing.width), "double"
    )
    min_pivot_similarity = math.cos(math.acos(settings.threshold) / 2) + ROUNDING_MARGIN
    assignments, row_count = materialize_with_count(
        lookup_join(first_table_entries, pivots, BUCKET_KEY)
        .join(vectors.select("node", "embedding"), "node")
        .filter(cosine_udf(F.struct("embedding", "pivot")) >= min_pivot_similarity)
        .groupBy("node")
        .agg(F.max(F.struct("members", "clique"))["clique"].alias("clique"))
    )
    return lookup_join(vectors, assignments, ["node"], "left", table_rows=row_count)


def _plan_candidate_buckets(entries: DataFrame, tile_vectors: int) -> DataFrame:
    """Return the buckets that contain candidate pairs, with their block counts.

    A bucket's `core` is its largest clique. Non-core members go in the first `loose_blocks`
    blocks, and core members go in the rest of its `blocks`.
    """
    cores = (
        entries.dropna(subset="clique")
        .groupBy(*BUCKET_KEY, "clique")
        .count()
        .groupBy(BUCKET_KEY)
        .agg(F.max(F.struct("count", "clique")).alias("core"))
    )
    core_size = F.coalesce("core.count", F.lit(0))
    non_core_blocks = F.ceil((F.col("members") - core_size) / tile_vectors)
    total_blocks = non_core_blocks + F.ceil(core_size / tile_vectors)
    return (
        entries.groupBy(BUCKET_KEY)
        .agg(F.count("*").alias("members"), F.bool_or("at_home").alias("inhabited"))
        .filter("members > 1 AND inhabited")
        .join(cores, BUCKET_KEY, "left")
        .select(*BUCKET_KEY, "core.clique", non_core_blocks, total_blocks)
        .toDF(*BUCKET_KEY, "core", "loose_blocks", "blocks")
        .filter("loose_blocks > 0")
    )


def _build_tiles(
    vectors: DataFrame, entries: DataFrame, tile_vectors: int
) -> DataFrame:
    """Return the `members` of each tile: two blocks of a bucket, or one paired with itself."""
    candidate_buckets, num_buckets = materialize_with_count(
        _plan_candidate_buckets(entries, tile_vectors)
    )
    non_core_blocks = F.col("loose_blocks")
    total_blocks = F.col("blocks")
    node_hash = F.xxhash64("node")
    in_core = F.col("clique") == F.col("core")
    block = F.when(
        in_core, non_core_blocks + F.pmod(node_hash, total_blocks - non_core_blocks)
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    blocks_to_compare = F.when(in_core, non_core_blocks).otherwise(total_blocks)
    tile_entries = (
        lookup_join(entries, candidate_buckets, BUCKET_KEY, table_rows=num_buckets)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
        .withColumn("clique", F.coalesce("clique", "node"))
        .join(vectors.select("node", "copies", "embedding"), "node")
    )
    members = F.collect_list(
        F.struct("node", "clique", "at_home", "block", "copies", "embedding")
    )
    low = F.least("block", "other").alias("low")
    high = F.greatest("block", "other").alias("high")
    tiles = tile_entries.groupBy(*BUCKET_KEY, low, high).agg(members.alias("members"))
    return tiles.select(
        "table", (F.col("low") == F.col("high")).alias("one_block"), "members"
    )


def _to_normalized_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows, zero-padded to `width`."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < np.diff(list_offsets(embeddings))[:, None]] = (
        embeddings.flatten()
    )
    return normalize_rows(matrix)


def _cosine_similarities(width: int, pairs: pa.StructArray) -> pa.Array:
    left, right = (_to_normalized_matrix(side, width) for side in pairs.flatten())
    return pa.array((left * right).sum(axis=1))


def _hash_to_buckets(hashing: CrossPolytopeHash, embeddings: pa.Array) -> pa.ListArray:
    buckets = hashing.buckets(_to_normalized_matrix(embeddings, hashing.width))
    return to_list_array(buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size)


def _verify_tiles(
    batch: pa.RecordBatch, hashing: CrossPolytopeHash, threshold: float
) -> Iterator[pa.Table]:
    """Yield each matched `node`, its `links` count, its clique (`src`) and its root's (`dst`)."""
    batch = batch.filter(_prefilter_tiles(batch["members"], hashing.width, threshold))
    if not len(batch):
        return
    *fields, embeddings = batch["members"].flatten().flatten()
    nodes, cliques, is_home_bucket, blocks, copies = map(np.asarray, fields)
    vectors = _to_normalized_matrix(embeddings, hashing.width)
    _, unique_indices, inverse_indices = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    buckets = hashing.buckets(vectors[unique_indices])[inverse_indices]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    offsets = list_offsets(batch["members"])
    tiles = zip(
        offsets, offsets[1:], batch["table"].to_pylist(), batch["one_block"].to_pylist()
    )
    for start, stop, table, is_single_block in tiles:
        home_indices = start + np.flatnonzero(is_home_bucket[start:stop])
        left, right = np.nonzero(
            vectors[home_indices] @ vectors[start:stop].T >= threshold
        )
        left, right = home_indices[left], start + right
        in_tile = is_single_block | (blocks[left] != blocks[right])
        in_tile &= cliques[left] != cliques[right]
        left, right = _deduplicate_candidate_pairs(
            left[in_tile], right[in_tile], nodes, buckets, table
        )
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots[start:stop] = start + _find_local_components(
            stop - start, left - start, right - start
        )

    matches = pa.table(
        {"node": nodes, "links": link_counts, "src": cliques, "dst": cliques[roots]}
    )
    yield matches.filter(link_counts > 0)


def _prefilter_tiles(tiles: pa.ListArray, width: int, threshold: float) -> np.ndarray:
    """Return a mask of tiles to verify, pruning in bulk the many small ones with no match."""
    sizes = np.diff(list_offsets(tiles))
    vectors = _to_normalized_matrix(tiles.flatten().field("embedding"), width)
    tile_ids = lengths_to_parent_indices(sizes)
    needs_verification = sizes > SMALL_TILE_SIZE
    for shift in range(1, SMALL_TILE_SIZE):
        left = np.flatnonzero(tile_ids[shift:] == tile_ids[:-shift])
        similarities = np.einsum("ij,ij->i", vectors[left], vectors[left + shift])
        needs_verification[
            tile_ids[left[similarities >= threshold - ROUNDING_MARGIN]]
        ] = True
    return needs_verification


def _deduplicate_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    nodes: np.ndarray,
    buckets: np.ndarray,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier table, and mirrored pairs in this one.

    Each `right` vector probes the home bucket of its `left` vector. If the reverse also holds,
    only the pair with the lower node id on the left is kept.
    """
    for earlier_table in range(table):
        left_buckets = buckets[left, earlier_table]
        right_buckets = buckets[right, earlier_table]
        is_new = ~(
            probes_home_bucket(right_buckets, left_buckets)
            | probes_home_bucket(left_buckets, right_buckets)
        )
        left, right = left[is_new], right[is_new]
        if not len(left):
            break
    is_canonical = (nodes[left] < nodes[right]) | ~probes_home_bucket(
        buckets[left, table], buckets[right, table]
    )
    return left[is_canonical], right[is_canonical]


def _find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _assign_components(
    vectors: DataFrame, num_vectors: int, matches: DataFrame
) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector."""
    members = vectors.drop("embedding", "buckets")
    members = members.withColumn("clique", F.coalesce("clique", "node"))
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("first_id").alias("first_id")
    )
    cliques = cliques.withColumn("component", F.col("clique"))
    cliques = materialize(ConnectedComponents.of(matches).relabel(cliques, "component"))
    component_ids = cliques.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    cliques = lookup_join(
        cliques.drop("first_id"), component_ids, ["component"], table_rows=num_vectors
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    members = lookup_join(members, cliques, ["clique"], table_rows=num_vectors)
    summary = members.join(link_counts, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("rows") - 1
    return summary.select(*VECTOR_KEY, n_links.alias("n_links"), "component_id")
