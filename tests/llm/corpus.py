"""Small test corpora. All texts, labels and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 ... !!!",
    "two  spaces,\ttabs\n\nand trailing ones  ",
    "It's ÉCOLE İstanbul ΟΔΟΣ e\u0301 straße\u00a0nbsp\u2003em \u3000 wide \x85 next",
    "emoji 🙂🙂 and 漢字かな交じり文 привет мир \x00 nul \ufeff non\uffffcharacter",
    "a  <|endoftext|> b<|endoftext|><|startoftext|> <|endof",
    "a" * 5000,
    "very long text " * 20_000,
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "_row",
        "_salt",
        "key",
        "key_a",
        "node",
        "owner",
        "size",
        "results",
        "computed",
        "rule_0",
    ),
    *(
        "score",
        "ids",
        "length",
        "piece",
        "offset",
        "kept",
        "host",
        "secrets",
        "n_words",
    ),
    "segments",
    "with.dot",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba de fi go hu ka le mi no"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Iterable[str | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    nulls = [None] * len(texts)
    lengths = [text and len(text) or None for text in texts]
    ids = ids or range(len(texts))
    rows = zip(ids, texts, langs or nulls, sources or nulls, lengths, strict=True)
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("meta")
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_TEXTS` with a duplicate row, duplicate ID, null ID and conflicting columns."""
    ids = [*range(len(EDGE_CASE_TEXTS)), 6, 6, None]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[6],
        "another text under that id",
        "a text without an id",
    ]
    return with_conflicting_columns(make_documents(spark, texts, ids))


def run_corpus_sql(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).fetchall()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
