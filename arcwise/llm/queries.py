"""Queries that run each operator on its full input table with production settings.

Large outputs, such as token IDs, are reduced to digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.llm.bpe import ByteBpe, encode_and_decode
from arcwise.llm.embedding_dedup import deduplicate_embeddings
from arcwise.llm.jaccard_join import cluster_near_duplicates
from arcwise.llm.language import fit_languages, identify_languages
from arcwise.llm.packing import pack_pieces
from arcwise.llm.quality import evaluate_quality
from arcwise.llm.secret_scan import BASE_RULES, scan_secrets
from arcwise.llm.stages import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    build_training_pieces,
)
from arcwise.llm.tables import read_corpus_table, tokenizer_path
from arcwise.llm.token_counts import WordPieceCounter, count_tokens, read_word_pieces
from arcwise.llm.toxicity import fit_toxicity, score_toxicity
from arcwise.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

# Explicit allowlist and blocklist rules, by host suffix and path prefix.
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC32 of `doc_id`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. A quarter of the labels are `held_out` from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and keep one per cluster."""
    return deduplicate_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count and hash `BASE_RULES` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a verdict for every document, using `source` as the host."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "key_a", "key_b"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and hash the token IDs and decoded text."""
    tokenizer = ByteBpe(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return encode_and_decode(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using `URL_RULES` and the URL templates labeled by those rules."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A third of the documents are `held_out` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_languages(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the pieces of all documents into 2048-token sequences."""
    pieces = build_training_pieces(_read_texts(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and WordPiece tokens per document, using a 32,000-piece vocabulary."""
    vocab = read_word_pieces(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(_read_texts(spark, data_dir), WordPieceCounter(vocab)).drop(
        "text"
    )
