"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every
stage except the last returns exactly its input columns, regardless of their names. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwise.llm.columns import ROW, pack_row
from arcwise.llm.jaccard_join import drop_near_duplicates
from arcwise.llm.language import fit_languages, identify_languages
from arcwise.llm.packing import tokenize_into_pieces, pack_pieces
from arcwise.llm.secret_scan import redact, scan_secrets
from arcwise.llm.tables import read_corpus_table, tokenizer_path
from arcwise.llm.toxicity import fit_toxicity, score_toxicity
from arcwise.llm.word_tokenizer import WordTokenizer

TOXICITY_THRESHOLD = 0.3
MIN_LANGUAGE_SCORE = 0.5
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scoring at least `TOXICITY_THRESHOLD` under a model fit on the `labels` table.

    Null and empty texts get the lowest score. If there are no labels, nothing is dropped. A row's
    score depends only on its text, so duplicate rows get the same result.
    """
    model = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs.select(pack_row(), "text"), model)
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select(f"{ROW}.*")


def remove_unidentified(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose top language probability is below `MIN_LANGUAGE_SCORE`.

    The model is trained on the `lang` column. Texts that are null or have no letters are dropped.
    Predictions use only the text, so a row is not penalized for a null or incorrect `lang`. If no
    row has a `lang`, there is no training data and every text containing a letter is kept.
    """
    model = fit_languages(docs)
    if not len(model.languages):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(docs.select(pack_row(), "text"), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(f"{ROW}.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest `doc_id` per cluster.

    Texts with no words are not clustered and are kept. Identical rows are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret and recompute `n_chars` for rows whose text changed.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    scanned = scan_secrets(docs.select(pack_row(), "doc_id", "text"))
    redacted = scanned.select(
        ROW, redact(F.col("text"), F.col("secrets")).alias("text")
    )
    row = F.col(ROW).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(f"{ROW}.text"), F.length("text"))
        row = row.withField("n_chars", new_length.otherwise(F.col(f"{ROW}.n_chars")))
    return redacted.select(row.alias(ROW)).select(f"{ROW}.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the output of `build_training_pieces` into sequences, adding `sequence_id` and `offset`.

    Null or empty text yields a single token. Duplicate rows are each packed separately.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents with `tokenize_into_pieces` and add a checksum of each piece's token IDs."""
    tokenizer = WordTokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    pieces = tokenize_into_pieces(
        docs, tokenizer.encode, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "ids")
