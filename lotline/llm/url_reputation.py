"""Allow or block URLs using explicit rules, falling back to host reputation.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a prior centred on
its registered domain's rate, the domain's on its public suffix's, and the suffix's on the global
rate. Each level's intraclass correlation is estimated from the labels by the method of moments.
Counts are aggregated bottom-up, discounted so that one large host cannot dominate its domain.
Priors are then propagated top-down, leaving out each node's own counts to avoid double counting.
"""

import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from lotline.llm.beta import beta_quantile
from lotline.llm.workers import ship_library
from lotline.operators.reshape import unique_column_name
from lotline.operators.skew import lookup_join
from lotline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("site", "domain", "suffix", "web")

# Common two-label public suffixes. For any other host, the last label is used as the suffix.
MULTI_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
    ),
)

# Intraclass correlation of a node's pages given its parent: bounds, and the default without data.
LEAST_CORRELATION = 0.005
USUAL_CORRELATION = 0.1
MOST_CORRELATION = 0.5


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    credibility: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` based on `url`.

    `is_bad` is the page label, or null if unlabelled. The longest matching rule applies, with ties
    going to the first listed. If none matches, a page is blocked when its host's lower bound
    exceeds `max_bad_share`. A URL that is null or lacks `://` has an empty host and path and no
    reputation, and is allowed. All rows are counted and returned, including duplicates.
    """
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    join_key, reputation_col, rule_col = (
        unique_column_name(pages, name) for name in ("site", "reputation", "fitting")
    )
    reputation = compute_host_reputation(
        pages, is_bad, credibility, multi_label_suffixes
    ).select(
        col("site").alias(join_key),
        struct("bad_share", "bad_share_bound").alias(reputation_col),
    )
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(
        join_key, _normalize_host(col("host"))
    )
    salt_cols = [name for name in ("url", "page_id") if name in pages.columns]
    with_reputation = lookup_join(
        parsed, reputation, [join_key], "left", spread_by=salt_cols
    )
    with_rule = with_reputation.withColumn(
        rule_col, _match_longest_rule(rules, col("host"), col("path"))
    )
    bound = col(reputation_col)["bad_share_bound"]
    reputation_verdict = when(bound > max_bad_share, BLOCK).otherwise(ALLOW)
    output_cols = {
        "rule": col(rule_col)["name"],
        "verdict": coalesce(col(rule_col)["verdict"], reputation_verdict),
        "bad_share": col(reputation_col)["bad_share"],
        "bad_share_bound": bound,
    }
    return with_rule.withColumns(output_cols).drop(join_key, reputation_col, rule_col)


def compute_host_reputation(
    pages: DataFrame,
    is_bad: Column,
    credibility: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each `site` (a host without user info or port).

    Each row has the site's `domain` and `suffix` and its `labelled` and `bad` page counts.
    `bad_share` is the posterior mean, and the true rate is at least `bad_share_bound` with
    probability `credibility`. A site without labels gets its prior. Empty input returns no rows.
    """
    ship_library(pages.sparkSession)
    outcomes = pages.select(
        _normalize_host(extract_host(col("url"))).alias("site"), is_bad.alias("bad")
    )
    counts = count("bad").alias("labelled"), count_if("bad").alias("bad")
    sites = outcomes.groupBy("site").agg(*counts).filter(col("site") != "")
    nodes = materialize(
        sites.withColumns(_ancestors(col("site"), multi_label_suffixes))
    )
    site_count = nodes.count()

    level_stats = []
    for height, (level, parent) in enumerate(pairwise(LEVELS), start=1):
        correlation = _estimate_intraclass_correlation(nodes, parent)
        level_stats.append((nodes, level, parent, correlation))
        sums = (
            F.sum(_effective_sample_size(name, correlation)).alias(name)
            for name in ("labelled", "bad")
        )
        nodes = nodes.groupBy(*LEVELS[height:]).agg(*sums)

    posterior = _with_posterior(nodes, mean=lit(0.5), strength=lit(2.0))
    for nodes, level, parent, correlation in reversed(level_stats):
        parents = posterior.select(parent, "alpha", "beta")
        nodes = lookup_join(
            nodes, parents, [parent], spread_by=[level], row_count=site_count
        )
        leave_one_out_total = (
            col("alpha") + col("beta") - _effective_sample_size("labelled", correlation)
        )
        mean = (
            col("alpha") - _effective_sample_size("bad", correlation)
        ) / leave_one_out_total
        dispersion = correlation + (1 - correlation) / (leave_one_out_total + 1)
        posterior = _with_posterior(nodes, mean, strength=1 / dispersion - 1)

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(1 - credibility, alpha.to_numpy(), beta.to_numpy())
        )

    return posterior.select(
        *LEVELS[:-1],
        "labelled",
        "bad",
        (col("alpha") / (col("alpha") + col("beta"))).alias("bad_share"),
        lower_bound("alpha", "beta").alias("bad_share_bound"),
    )


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _ancestors(site: Column, multi_label_suffixes: Sequence[str]) -> dict[str, Column]:
    suffix = substring_index(site, ".", -1)
    domain = substring_index(site, ".", -2)
    for label_count in sorted({entry.count(".") + 1 for entry in multi_label_suffixes}):
        candidate = substring_index(site, ".", -label_count)
        is_suffix = candidate.isin(*multi_label_suffixes)
        suffix = when(is_suffix, candidate).otherwise(suffix)
        domain = when(
            is_suffix, substring_index(site, ".", -label_count - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    return {
        "domain": when(is_ip_address, site).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "web": lit(""),
    }


def _estimate_intraclass_correlation(nodes: DataFrame, parent: str) -> float:
    """Estimate the intraclass correlation by ANOVA over nodes that share a parent."""
    pages = col("labelled").cast("double")
    bad = col("bad").cast("double")
    anova_terms = (
        nodes.filter(pages > 0)
        .groupBy(parent)
        .agg(
            (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias(
                "between"
            ),
            (count("*") - 1).alias("between_freedom"),
            F.sum(bad - bad * bad / pages).alias("within"),
            F.sum(pages - 1).alias("within_freedom"),
            (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("size"),
        )
    )
    sums = anova_terms.agg(
        *(F.sum(name).alias(name) for name in anova_terms.columns[1:])
    ).first()
    if not sums.between_freedom or sums.within_freedom < 1:
        return USUAL_CORRELATION
    ms_between = sums.between / sums.between_freedom
    ms_within = sums.within / sums.within_freedom
    denominator = ms_between + (sums.size / sums.between_freedom - 1) * ms_within
    estimate = (
        (ms_between - ms_within) / denominator
        if denominator > 1e-9
        else USUAL_CORRELATION
    )
    return min(max(estimate, LEAST_CORRELATION), MOST_CORRELATION)


def _effective_sample_size(count_col: str, correlation: float) -> Column:
    """Convert a node's count of correlated pages to the equivalent number of independent pages."""
    return col(count_col) / (1 + (col("labelled") - 1) * correlation)


def _with_posterior(nodes: DataFrame, mean: Column, strength: Column) -> DataFrame:
    bad = col("bad")
    good = col("labelled") - col("bad")
    return nodes.withColumns(
        {"alpha": mean * strength + bad, "beta": (1 - mean) * strength + good}
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        return when(host_matches & path.startswith(rule.path), rule_struct)

    matches = map(
        match_rule, sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
