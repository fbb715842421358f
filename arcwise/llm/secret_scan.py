"""Secret detection and redaction using only built-in Spark functions.

Each rule's regex runs only on the candidate documents that its trigram query selects from an
inverted index. A rule with no required trigrams falls back to a full scan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.llm.columns import ROW, unpack_row_with_fields, let, prefix_scan, pack_row
from arcwise.llm.trigrams import (
    MATCH_ALL,
    posting_key,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import materialize_with_count


@dataclass(frozen=True)
class SecretRule:
    """A `kind` of secret and its regex `pattern`, in syntax supported by both Java and Python.

    The pattern must not match the empty string. A match is discarded if its capture `group` is
    shorter than `min_length` characters; scanning still resumes after the discarded match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common keys and tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column with the spans (`kind`, `start`, `end`) matched in each full `text`.

    Offsets are zero-based code points, and `end` is exclusive. Matches of one rule are leftmost
    and non-overlapping; matches of different rules may overlap. Spans are sorted by start, then by
    rule order. Null or empty text has no spans. Each row is verified against its own text, so null
    or duplicate `doc_id` values do not affect the result. An existing `secrets` column is
    replaced; all other columns are preserved.

    `index` is the precomputed `build_trigram_index` output for `docs`. If omitted, only the
    required postings are built.
    """
    queries = {
        f"rule_{rule_idx}": build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    selective_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    rows = docs.select(pack_row(), posting_key())
    if selective_queries:
        if index is None:
            trigrams = set().union(
                *(query.trigrams for query in selective_queries.values())
            )
            index = build_trigram_index(docs, trigrams)
        candidates, candidate_count = materialize_with_count(
            search_index(index, selective_queries)
        )
        rows = lookup_join(
            rows, candidates, ["doc_id"], "left", table_rows=candidate_count
        )

    spans_by_rule = []
    for rule_idx, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = F.col(name) if name in selective_queries else F.lit(True)
        spans_by_rule.append(
            F.when(is_candidate, _find_spans(F.col(ROW)["text"], rule, rule_idx))
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return unpack_row_with_fields(rows, F.struct(secrets.alias("secrets")))


def _find_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans matched by one rule, or null if its pattern does not match.

    Spark returns the matched strings but not their offsets. The text alternates between gaps and
    matches, so the cumulative sum of their lengths gives each match's end offset.
    """
    pattern = F.lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        groups = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        valid_spans = F.zip_with(
            spans,
            groups,
            lambda span, group: F.when(F.length(group) >= rule.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans))

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(rule_idx).alias("place"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace the spans from `scan_secrets` with `mask`, merging overlapping spans into one."""

    def mask_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def emit_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(mask)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(secrets, emit_gap_and_mask), ""), tail)

    redacted = let(
        F.split(text, ""),
        lambda characters: let(
            prefix_scan(secrets["end"], F.greatest),
            lambda ends: mask_spans(characters, ends),
        ),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)
