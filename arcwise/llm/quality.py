"""Quality filtering: per-document metrics and per-host boilerplate line detection.

Uses only built-in Spark functions. The text is scanned once; cross-document aggregations then
run on line hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.llm.columns import (
    ROW,
    array_sum,
    unpack_row_with_fields,
    fingerprint,
    let,
    pack_row,
)
from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import materialize_with_count, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count, both before and after boilerplate removal.
        max_repeat_percent: Maximum percentage of words covered by repeated 5-grams.
        max_line_documents: A line is boilerplate if it appears in more than this many of a
            host's documents and also exceeds `max_line_share`.
        max_line_share: The same threshold, as a fraction of the host's documents.
        min_remaining_share: Minimum fraction of words remaining after boilerplate removal.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.005
    min_remaining_share: float = 0.3


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, boilerplate lines and a keep/drop verdict for each full `text`.

    Lines are compared after lowercasing and normalizing numbers and whitespace. Exact duplicates
    count as one document, so duplication alone never turns a text into boilerplate.

    Returns one row per input row, including duplicates and rows with a null `doc_id`:

    - `doc_id`, `n_words`, `word_chars` and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line in the text;
    - `n_repeat_words`: words covered by 5-grams that occur at least twice in the text;
    - `base_failed`: too few words, or too many repeated words;
    - `kept`: neither `base_failed` nor `depleted`;
    - `boilerplate_lines` (zero-based), `n_words_left` after removing them, and `depleted` if
      too few words remain;
    - `key_a` and `key_b`: the join keys used by `remove_boilerplate`.

    Null text is treated as empty and fails. Null hosts are grouped as one host. A value exactly
    at a threshold passes. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    metrics = materialize(
        docs.select(
            "doc_id",
            F.xxhash64(host_col).alias("host"),
            *_document_key(host_col),
            let(
                F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics
            ).alias("words"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            let(F.split(text, "\n"), _line_metrics).alias("lines"),
        ).select("doc_id", "host", "key_a", "key_b", "words.*", "n_symbols", "lines.*")
    )
    joined = lookup_join(
        metrics, _find_boilerplate(metrics, rules), ["key_a", "key_b"], "left"
    )

    n_words = F.col("n_words")
    remaining = n_words - F.coalesce("removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_depleted = (remaining < rules.min_words) | (
        remaining < rules.min_remaining_share * n_words
    )
    return joined.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        F.coalesce("removed_lines", F.array()).alias("boilerplate_lines"),
        remaining.alias("n_words_left"),
        is_depleted.alias("depleted"),
        *("key_a", "key_b"),
    )


def remove_boilerplate(
    docs: DataFrame, verdicts: DataFrame, host_col: str = "source"
) -> DataFrame:
    """Return the rows that passed `evaluate_quality`, with their boilerplate lines removed."""
    join_keys = ["key_a", "key_b"]
    passed = verdicts.filter("kept").select(*join_keys, "boilerplate_lines").distinct()
    rows = lookup_join(
        docs.select(pack_row(), *_document_key(host_col)), passed, join_keys
    )

    def drop_boilerplate_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "boilerplate_lines"
        )
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    cleaned = let(F.split(F.col(ROW)["text"], "\n"), drop_boilerplate_lines)
    return unpack_row_with_fields(rows, F.struct(cleaned.alias("text")))


def _document_key(host_col: str) -> list[Column]:
    """Build join keys from the host and text, the only columns a verdict depends on."""
    return fingerprint(F.struct(F.xxhash64(host_col), "text"))


def _find_boilerplate(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `removed_lines` and `removed_words` for each distinct document with boilerplate."""
    distinct_docs = materialize(
        metrics.select("host", "key_a", "key_b", "hashed_lines").dropDuplicates(
            ["key_a", "key_b"]
        )
    )
    lines = distinct_docs.select("host", "key_a", "key_b", F.inline("hashed_lines"))
    frequent_lines = materialize(
        distinct_docs.select(
            "host", F.explode(F.array_distinct("hashed_lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents)
    )
    host_counts = distinct_docs.groupBy("host").agg(
        F.count("*").alias("host_documents")
    )
    boilerplate, boilerplate_count = materialize_with_count(
        lookup_join(frequent_lines, host_counts, ["host"])
        .filter(F.col("documents") > rules.max_line_share * F.col("host_documents"))
        .select("host", "line")
    )
    return (
        lookup_join(
            lines, boilerplate, ["host", "line"], "semi", table_rows=boilerplate_count
        )
        .groupBy("key_a", "key_b")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Short-circuits to 0 if all n-gram hashes are distinct. Otherwise the n-grams are sorted by
    text so that duplicates are adjacent.
    """
    ngram_count = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(F.get(ngrams, i - 1).text, F.get(ngrams, i + 1).text)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return F.least(F.get(repeat_starts, i + 1) - start, F.lit(WINDOW_WORDS))

        return array_sum(F.transform(repeat_starts, count_until_next))

    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    )
    repeat_starts = let(
        F.sort_array(F.transform(starts, build_ngram_struct)), find_repeat_starts
    )
    may_repeat = (ngram_count > 1) & (F.size(hashes) < ngram_count)
    return F.when(may_repeat, let(repeat_starts, count_covered_words)).otherwise(0)


def _line_metrics(lines: Column) -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        normalized = F.trim(F.regexp_replace(F.lower(line), WHITE_SPACE_PATTERN, " "))
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.regexp_replace(normalized, "[0-9]+", "0")).alias("line"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
        )

    def count_duplicates(non_blank_lines: Column) -> Column:
        return (
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long")

    return F.struct(
        let(
            F.filter(lines, lambda line: line.rlike(WORD_PATTERN)), count_duplicates
        ).alias("n_dup_lines"),
        F.filter(F.transform(lines, hash_line), lambda line: line.words > 0).alias(
            "hashed_lines"
        ),
    )
