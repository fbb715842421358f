"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwise.llm import stages
from arcwise.llm.tables import read_corpus_table
from arcwise.storage.scratch import release, scratch_scope, materialize

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("language_id", stages.remove_unidentified),
    ("jaccard_join", stages.remove_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`, and return the packed chunks.

    Each stage's output is materialized as Parquet in the shared scratch folder, so losing an
    executor recomputes only part of one stage. At most two stage outputs exist at a time.
    """
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as keep:
            result_df = keep(materialize(stage(spark, docs, sf_dir)))
        if docs is not source_df:
            release(docs)
        docs = result_df
    return docs
