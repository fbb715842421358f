"""A trigram inverted index, and translation of regular expressions into Boolean index queries.

Follows Cox, Regular Expression Matching with a Trigram Index (2012). A query is a necessary
condition: every text that matches the regex satisfies it. Trigrams are lower-cased, so one index
supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.llm.columns import let

# Above these limits, enumerating the strings a subexpression can match costs more than it saves.
MAX_CLASS_SIZE = 8
MAX_SPELLINGS = 32


@dataclass(frozen=True)
class Query:
    """A Boolean AND (`all`) or OR (`any`) of terms, which are trigrams or nested queries."""

    needs: str
    terms: frozenset[Query | str]

    @property
    def trigrams(self) -> set[str]:
        """The trigrams whose postings the query reads."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams for term in self.terms
        )
        return set().union(*nested)

    def holds_for(self, trigrams: Column) -> Column:
        """Evaluate the query against an array of a document's trigrams."""
        conditions = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs == "all" else operator.or_, conditions
        )


MATCH_ALL = Query("all", frozenset())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query("all", frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    options = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in options else Query("any", options)


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a regex, or return `MATCH_ALL` if no trigram is required."""
    return _as_query(_describe_sequence(syntax.parse(pattern)))


# Result of analysing a subexpression: the exact set of strings it matches, or else a query.
Description = set[str] | Query


def _as_query(description: Description) -> Query:
    if isinstance(description, Query):
        return description
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in description
    )


def _describe_sequence(nodes: Iterable[tuple]) -> Description:
    """Concatenate the nodes' exact string sets, flushing to a query when they cannot be extended."""
    required, exact_strings = [], {""}
    for node in nodes:
        description = _describe(*node)
        if isinstance(description, Query):
            required += [_as_query(exact_strings), description]
            exact_strings = {""}
        elif len(exact_strings) * len(description) > MAX_SPELLINGS:
            required.append(_as_query(exact_strings))
            exact_strings = description
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in description
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _describe(opcode: object, argument) -> Description:
    if opcode is syntax.LITERAL and chr(argument).isascii():
        return {chr(argument).lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _describe_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _describe_options([_describe_sequence(branch) for branch in argument[1]])
    if opcode is syntax.IN and len(argument) <= MAX_CLASS_SIZE:
        return _describe_options([_describe(*member) for member in argument])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if min_repeats:
            return _as_query(_describe_sequence(body))
        if max_repeats == 1:
            return _describe_options([{""}, _describe_sequence(body)])
    return MATCH_ALL


def _describe_options(options: list[Description]) -> Description:
    if all(isinstance(option, set) for option in options):
        return set().union(*options)
    return _any_of(map(_as_query, options))


def posting_key() -> Column:
    """Return the id under which a row is indexed. Id collisions only produce extra candidates."""
    return F.coalesce("doc_id", F.lit(0)).alias("doc_id")


def build_trigram_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Return the postings (`trigram`, `doc_id`) for each document's full `text`.

    The full index is worth storing, sorted by trigram, when rules change more often than the
    corpus. For a single scan, pass `trigrams` to build postings for only those trigrams.
    """
    lower_text = F.lower("text")
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lower_text, F.lit("(?s)(?=(...))."), 1)
        )
    else:
        requested = F.lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lower_text, lambda text: F.filter(requested, lambda x: F.contains(text, x))
        )
    return docs.select(F.explode(doc_trigrams).alias("trigram"), posting_key())


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` that satisfies at least one query, with a Boolean column per query.

    Postings are grouped by document, so frequent trigrams do not cause data skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    flags = [
        query.holds_for(F.col("trigrams")).alias(name)
        for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", *flags)
        .filter(reduce(operator.or_, map(F.col, queries)))
    )
