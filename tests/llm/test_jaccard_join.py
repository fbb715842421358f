"""Tests that the Jaccard join returns the same pairs and clusters as brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from arcwise.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from arcwise.llm.queries import jaccard_components
from arcwise.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS_SQL
from arcwise.llm.tables import read_corpus_table
from arcwise.llm.unshared_shingles import count_unshared
from tests.llm.corpus import (
    reference_components,
    make_documents,
    make_edge_case_documents,
    random_text,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_clusters(docs, threshold_pct=75, width=5):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(row.text, width) for row in rows]
    roots = reference_components(
        range(len(rows)), brute_force_similar_pairs(sets, threshold_pct)
    )
    for i, row in enumerate(rows):
        member_ids = [
            other.doc_id for j, other in enumerate(rows) if roots[j] == roots[i]
        ]
        component_id = min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        yield row.doc_id, len(sets[i]), component_id, len(member_ids)


def make_near_duplicate_texts(seed, count):
    """Generate texts by slightly mutating earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    footer = random_text(rng, 25).split()
    texts = [random_text(rng, size).split() + footer for size in (0, 3, 40, 90)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = random_text(
                rng, rng.randrange(4)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_clusters_match_brute_force(spark, either_join):
    docs = make_documents(spark, make_near_duplicate_texts(0, 300))
    assert_same_rows(cluster_near_duplicates(docs), brute_force_clusters(docs))


def test_pairs_match_brute_force_with_custom_threshold_and_width(spark):
    texts = make_near_duplicate_texts(1, 120)
    sets = [shingles(text, 3) for text in texts]
    expected = [
        (i, j, len(sets[i] & sets[j]), len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in brute_force_similar_pairs(sets, 60)
        if (sets.index(sets[i]), sets.index(sets[j])) == (i, j)
    ]
    assert_same_rows(find_similar_pairs(make_documents(spark, texts), 0.6, 3), expected)


def test_threshold_boundary_short_texts_and_ascii_case_folding(spark):
    texts = ["a b c d e f g h", "A B C D E F G", "p q r s t u v", "p q r s t u"]
    texts += ["é x", "É x", "é\tX "]
    clusters = cluster_near_duplicates(make_documents(spark, texts)).drop(
        "component_size"
    )
    expected = [
        (0, 4, 0),
        (1, 3, 0),
        (2, 3, 2),
        (3, 2, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 4),
    ]
    assert_same_rows(clusters, expected)


def test_unshared_shingles_are_counted_across_partitions(spark):
    texts = make_near_duplicate_texts(2, 60)
    sets = [shingles(text) for text in texts]
    doc_frequency = Counter(
        shingle for doc_shingles in sets for shingle in doc_shingles
    )
    counts = [
        sum(doc_frequency[shingle] == 1 for shingle in doc_shingles)
        for doc_shingles in sets
    ]
    docs = make_documents(spark, texts).withColumnRenamed("doc_id", "owner")
    assert_same_rows(
        count_unshared(docs, 5), [row for row in enumerate(counts) if row[1]]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(cluster_near_duplicates(docs), brute_force_clusters(docs))
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(3), 50)
    docs = make_documents(
        spark, [text, text, text + " x", text, "", ""], [9, 4, 2, None, 7, 8]
    )
    assert_same_rows(
        drop_near_duplicates(docs.union(docs)).select("doc_id"), [(2,), (7,), (8,)]
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(make_documents(spark, []), 0)


def test_query_matches_brute_force_and_reference_sql(spark, small_tables):
    docs = read_corpus_table(spark, small_tables, "documents")
    clusters = jaccard_components(spark, small_tables)
    assert_same_rows(clusters, brute_force_clusters(docs))
    assert_same_rows(
        clusters, run_corpus_sql(small_tables, "documents", NEAR_DUPLICATE_CLUSTERS_SQL)
    )
