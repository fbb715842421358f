"""URL classification by explicit rules and a path template tree, using only built-in functions.

Each host's paths form a tree of segments. Variable segments become wildcards, sibling branches
with statistically similar labels are merged, and a template is blocked when its smoothed bad-label
rate is high. This lets a few labelled pages classify every page with the same template.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwise.llm.columns import (
    ascii_lower,
    unpack_row_with_fields,
    fingerprint,
    prefix_scan,
    pack_row,
)
from arcwise.operators.joins import lookup_join
from arcwise.storage.scratch import materialize_with_count, scratch_scope, materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches numbers and long hexadecimal strings such as hashes and UUIDs.
IDENTIFIER_PATTERN = r"[0-9a-fA-F-]{16,}|[0-9]+"
ANY_ID = "{id}"
ANY_SEGMENT = "*"
ANY_BRANCH = "{any}"

PATH_KEY = ["key_a", "key_b"]
COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree.

    Attributes:
        min_segment_urls: Minimum number of a host's URLs that must share a segment at the same
            depth. Rarer segments are treated as variable.
        min_branch_labels: Minimum number of labels needed to merge a branch reliably.
        max_z: Maximum difference, in standard errors, for bad-label rates to count as similar.
        prior: Bad-label rate assumed when there are no labels.
        prior_weight: Weight of the prior, as a pseudo-count of labels.
        block_purity: Smoothed bad-label rate at or above which a template is blocked.
    """

    min_segment_urls: int = 3
    min_branch_labels: int = 3
    max_z: float = 1.96
    prior: float = 0.2
    prior_weight: float = 2.0
    block_purity: float = 0.8


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each `url`'s `host`, `path`, longest matching `rule` and `rule_verdict`.

    The host follows the first `://`, with ASCII letters lower-cased. A null URL or one without
    `://` has an empty host and path. Ties in length go to the first rule; if no rule matches, both
    rule columns are null. Existing columns with these four names are replaced.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})

    rule_names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        matches_rule = matches_host & F.col("path").startswith(rule.path)
        rule_names.append(F.when(matches_rule, rule.host + rule.path))
        verdicts.append(F.when(matches_rule, rule.verdict))
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(*rule_names, null_string),
            "rule_verdict": F.coalesce(*verdicts, null_string),
        }
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add `host`, `path` and `rule` as in `match_rules`, plus `verdict`, `template` and `purity`.

    `is_bad` is the page's label. Where it is null, the matching rule's verdict is used as the
    label. `verdict` comes from the matching rule, if any. Otherwise it is 'block' if the template's
    `purity` reaches the threshold and 'allow' if it does not, as for templates without labels.

    Every input row is counted and returned, including duplicates. Other columns are preserved
    unless named like an output column.
    """
    label = F.lit(None).cast("boolean") if is_bad is None else is_bad
    with_rules = match_rules(
        pages.select(pack_row(), "url", label.alias("is_bad")), rules
    )
    normalised = with_rules.withColumns(
        {
            "is_bad": F.coalesce("is_bad", F.col("rule_verdict") == BLOCK),
            "segments": F.split(
                F.regexp_replace("path", IDENTIFIER_PATTERN, ANY_ID), "/"
            ),
            "site": F.xxhash64("host"),
        }
    ).select("*", *fingerprint(F.struct("site", "segments")))
    with scratch_scope() as keep:
        paths, path_count = materialize_with_count(
            normalised.groupBy(*PATH_KEY, "site", "segments").agg(
                F.count("*").alias("urls"),
                F.count("is_bad").alias("labelled"),
                F.count_if("is_bad").alias("bad"),
            )
        )
        leaves = _generalise_rare_segments(paths, settings)
        merged = materialize(_merge_similar_branches(leaves, settings))
        purities = keep(
            materialize(_compute_template_purity(merged, path_count, settings))
        )
    scored = lookup_join(normalised, purities, PATH_KEY)

    template_verdict = F.when(
        F.col("purity") >= settings.block_purity, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("rule_verdict", template_verdict).alias("verdict")
    return unpack_row_with_fields(
        scored, F.struct("host", "path", "rule", verdict, "template", "purity")
    )


def _generalise_rare_segments(
    paths: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Add `leaf`: each path's segments, with rare ones replaced by a wildcard."""
    path_segments = paths.select(
        *PATH_KEY,
        "site",
        *COUNT_COLUMNS,
        F.posexplode("segments").alias("depth", "segment"),
    ).withColumn("step", F.xxhash64("site", "depth", "segment"))
    frequent, frequent_count = materialize_with_count(
        path_segments.groupBy("step")
        .agg(F.sum("urls").alias("support"))
        .filter(F.col("support") >= settings.min_segment_urls)
    )
    path_segments = lookup_join(
        path_segments, frequent, ["step"], "left", table_rows=frequent_count
    )
    is_variable = F.isnull("support") & (F.col("segment") != "")
    segment = F.when(is_variable, ANY_SEGMENT).otherwise(F.col("segment"))
    return path_segments.groupBy(*PATH_KEY, "site", *COUNT_COLUMNS).agg(
        _collect_by_depth(segment).alias("leaf")
    )


def _merge_similar_branches(leaves: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add `merged`: the leaf, with one wildcard for siblings consistent with their pooled labels.

    Nodes are keyed by a hash of the host and path prefix, so a single pass handles every depth.
    """
    hashes = F.transform(
        "leaf", lambda segment, depth: F.xxhash64("site", depth, segment)
    )
    nodes = F.col("nodes")

    def build_node(segment: Column, depth: Column) -> Column:
        parent = F.coalesce(F.get(nodes, depth - 1), "site")
        return F.struct(depth, segment, nodes[depth], parent)

    path_nodes = materialize(
        leaves.withColumn(
            "nodes", prefix_scan(hashes, lambda acc, x: acc.bitwiseXOR(x))
        ).select(
            *PATH_KEY,
            "site",
            *COUNT_COLUMNS,
            F.inline(F.transform("leaf", build_node)).alias(
                "depth", "segment", "node", "parent"
            ),
        )
    )
    branches, branch_count = materialize_with_count(
        path_nodes.groupBy("parent", "node")
        .agg(*_label_totals(""))
        .filter(F.col("labelled") >= settings.min_branch_labels)
    )
    pool_totals = branches.groupBy("parent").agg(*_label_totals("pool_"))
    mergeable = (
        lookup_join(branches, pool_totals, ["parent"], table_rows=branch_count)
        .filter(
            (F.col("labelled") < F.col("pool_labelled"))
            & _is_consistent_with_pool(settings)
        )
        .select("node", F.lit(True).alias("merges"))
    )
    segment = F.when(F.col("merges"), ANY_BRANCH).otherwise(F.col("segment"))
    return (
        lookup_join(path_nodes, mergeable, ["node"], "left", table_rows=branch_count)
        .groupBy(*PATH_KEY, "site", *COUNT_COLUMNS)
        .agg(
            _collect_by_depth(F.col("segment")).alias("leaf"),
            _collect_by_depth(segment).alias("merged"),
        )
    )


def _compute_template_purity(
    paths: DataFrame, path_count: int, settings: TemplateSettings
) -> DataFrame:
    """Return each path's `template` and `purity`, the template's smoothed bad-label rate.

    Branches that are similar in aggregate can still differ at deeper levels, so a leaf whose
    labels are inconsistent with its merged template keeps its own template.
    """
    keyed = paths.withColumns(
        {
            "leaf_key": F.xxhash64("site", "leaf"),
            "pool_key": F.xxhash64("site", "merged"),
        }
    )
    with_totals = keyed.drop(*COUNT_COLUMNS)
    for join_key, prefix in (("leaf_key", ""), ("pool_key", "pool_")):
        totals = keyed.groupBy(join_key).agg(*_label_totals(prefix))
        with_totals = lookup_join(
            with_totals, totals, [join_key], table_rows=path_count, keys_from=keyed
        )

    def score_template(segments_col: str, prefix: str) -> Column:
        smoothed_bad = F.col(f"{prefix}bad") + settings.prior * settings.prior_weight
        purity = F.try_divide(
            smoothed_bad, F.col(f"{prefix}labelled") + settings.prior_weight
        )
        return F.struct(
            F.array_join(segments_col, "/").alias("template"), purity.alias("purity")
        )

    leaf_template = score_template("leaf", "")
    merged_template = score_template("merged", "pool_")
    chosen = F.when(_is_consistent_with_pool(settings), merged_template).otherwise(
        leaf_template
    )
    return with_totals.select(*PATH_KEY, chosen.alias("chosen")).select(
        *PATH_KEY, "chosen.*"
    )


def _collect_by_depth(segment: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("depth", segment.alias("segment"))))[
        "segment"
    ]


def _label_totals(prefix: str) -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("labelled", "bad")]


def _is_consistent_with_pool(settings: TemplateSettings) -> Column:
    """Z-test whether `bad` out of `labelled` could be a random sample of the enclosing pool."""
    labelled = F.col("labelled")
    pool_size = F.greatest("pool_labelled", F.lit(1))
    pool_rate = F.col("pool_bad") / pool_size
    variance = labelled * pool_rate * (1 - pool_rate) * (1 - labelled / pool_size)
    within_max_z = (
        F.pow(F.col("bad") - labelled * pool_rate, 2) <= settings.max_z**2 * variance
    )
    return (labelled == pool_size) | within_max_z
