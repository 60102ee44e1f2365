"""URL filtering with explicit allow and block rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centred on its registered
domain's rate, a domain's on its public suffix's, and a suffix's on the global rate. The prior strength at each level
is estimated from labelled pages (empirical Bayes). A host is blocked only if the lower credible bound of its rate
exceeds the threshold, so a few bad pages are not enough to block it, and a new host inherits its domain's reputation.

All logic uses native Spark expressions. Pages are pre-aggregated to one row per host before any shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    count_if,
    flatten,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from platewatch.functions.choices import collection_literal, evaluate_once
from platewatch.llm.batches import unique_column_name
from platewatch.llm.tables import quoted_column_names
from platewatch.operators.skew import join_measured
from platewatch.session import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw "
    "gov.uk net.au org.au org.uk".split()
)

LEVELS = ("site", "domain", "suffix", "all")

# Prior strength as a pseudo-count of pages: the fallback when it cannot be estimated, and its bounds.
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds `max_bad_share` with posterior probability `credibility`."""

    max_bad_share: float = 0.5
    credibility: float = 0.95
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end; empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from after the host to `?`, `#` or the end; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return an array of the host's suffixes with 1 to `max_labels` labels."""
    return array(
        *(
            substring_index(host, ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct with `rule` and `verdict`, or null. Block rules win ties.

    Rules are stored in a map keyed by host, so the expression does not grow with the number of rules.
    """
    rules_by_host: dict[str, list[dict]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule} must {ALLOW} or {BLOCK}")
        name = rule.host.lower() + rule.path
        entry = {
            "length": len(name),
            "verdict": rule.verdict,
            "rule": name,
            "path": rule.path,
        }
        rules_by_host.setdefault(rule.host.lower(), []).append(entry)
    rule_map = collection_literal(
        rules_by_host,
        "map<string, array<struct<length: int, verdict: string, rule: string, path: string>>>",
    )
    suffixes = _host_suffixes(
        host, max((rule_host.count(".") + 1 for rule_host in rules_by_host), default=1)
    )
    candidate_rules = flatten(
        array_compact(
            transform(suffixes, lambda suffix: try_element_at(rule_map, suffix))
        )
    )
    return array_max(
        F.filter(candidate_rules, lambda rule: path.startswith(rule["path"]))
    )


def _site(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot, none of which affect who operates the host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _with_parent_domains(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    site = col("site")
    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    n_suffix_labels = lit(1)
    for n_labels in range(2, max_labels + 1):
        candidate_suffixes = [
            suffix for suffix in suffixes if suffix.count(".") + 1 == n_labels
        ]
        n_suffix_labels = when(
            substring_index(site, ".", -n_labels).isin(candidate_suffixes), n_labels
        ).otherwise(n_suffix_labels)
    is_ip_address = site.rlike(r"\A([\d.]*|\[.*\])\z")

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    domain = when(is_ip_address, site).otherwise(last_labels(n_suffix_labels + 1))
    suffix = when(is_ip_address, "").otherwise(last_labels(n_suffix_labels))
    return sites.withColumns({"domain": domain, "suffix": suffix, "all": lit("")})


def estimate_prior_strength(groups: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the parent-level prior, in pages, from each group's `n` and `bad` page counts.

    This is the ANOVA ratio of within-group to between-group variance. Each parent is weighted by the information it
    provides about between-group differences, so a very large group with no siblings has no influence.
    """
    n, bad = col("n"), col("bad")
    n_pages, n_groups = F.sum(n), F.count("*")
    within_var = try_divide(
        F.sum(bad - bad * bad / n), when(n_pages - n_groups >= 1, n_pages - n_groups)
    )
    weighted_between = (
        F.sum(bad * bad / n) - F.sum(bad) ** 2 / n_pages - (n_groups - 1) * within_var
    )
    weighted_within = (n_pages - F.sum(n * n) / n_pages) * within_var
    parent_stats = (
        groups.filter(n > 0)
        .groupBy(parent_col)
        .agg(n_groups, weighted_within, weighted_between)
        .toDF(parent_col, "k", "noise", "spread")
    )
    total_within, total_between = (
        parent_stats.filter(col("k") > 1).agg(F.sum("noise"), F.sum("spread")).first()
    )
    if total_within is None:
        return DEFAULT_STRENGTH
    return (
        round(min(max(total_within / total_between, MIN_STRENGTH), MAX_STRENGTH), 6)
        if total_between > 1e-9
        else MAX_STRENGTH
    )


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """Approximate the `1 - credibility` quantile of a beta distribution to within about 0.01 (Paulson, 1942)."""
    z_squared = NormalDist().inv_cdf(credibility) ** 2
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    root = sqrt(
        greatest(
            z_squared * (a * (1 - b) ** 2 + b * (1 - a) ** 2 - z_squared * a * b),
            lit(0.0),
        )
    )
    ratio = (
        greatest((1 - a) ** 2 - z_squared * a, lit(0.0)) / ((1 - a) * (1 - b) + root)
    ) ** 3
    return evaluate_once(alpha * ratio, lambda scaled: scaled / (scaled + beta))


def compute_host_reputation(
    outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Compute `n_labelled`, `n_bad` and the posterior `bad_share` and `bad_bound` per `site` from (`url`, `is_bad`).

    A null `is_bad` marks an unlabelled page, whose host still appears in the output. Rows are not deduplicated. URLs
    without a host map to the empty site, whose labels are ignored. Each group contributes only its effective sample
    size to its parent, so one very large host cannot dominate its siblings' prior.
    """
    site = _site(url_host(col("url")))
    is_bad = when(site != "", col("is_bad"))
    site_counts = outcomes.groupBy(site.alias("site")).agg(
        F.count(is_bad).cast("double").alias("n"),
        count_if(is_bad).cast("double").alias("bad"),
    )
    level_counts = [materialize(_with_parent_domains(site_counts, settings.suffixes))]
    strengths = []
    n, bad = col("n"), col("bad")
    for depth, parent_col in enumerate(LEVELS[1:], 1):
        strengths.append(estimate_prior_strength(level_counts[-1], parent_col))
        page_weight = (strengths[-1] + 1) / (strengths[-1] + n)
        parent_counts = (
            level_counts[-1]
            .groupBy(*LEVELS[depth:])
            .agg(
                F.sum(n * page_weight).alias("n"), F.sum(bad * page_weight).alias("bad")
            )
        )
        level_counts.append(materialize(parent_counts))

    # A pseudo-count of 0.5 per class (Jeffreys prior) keeps every distribution proper.
    posterior = level_counts.pop().withColumn("bad_share", (bad + 0.5) / (n + 1))
    for groups, parent_col, strength in reversed(
        list(zip(level_counts, LEVELS[1:], strengths))
    ):
        priors = posterior.select(
            parent_col, (strength * col("bad_share")).alias("prior_bad")
        )
        alpha = bad + col("prior_bad")
        posterior = join_measured(groups, priors, [parent_col], "inner").withColumns(
            {
                "alpha": alpha + 0.5,
                "beta": n + strength - alpha + 0.5,
                "bad_share": alpha / (n + strength),
            }
        )
    lower_bound = beta_lower_bound(col("alpha"), col("beta"), settings.credibility)
    count_cols = n.cast("bigint").alias("n_labelled"), bad.cast("bigint").alias("n_bad")
    return posterior.select(
        "site",
        "domain",
        "suffix",
        *count_cols,
        "bad_share",
        lower_bound.alias("bad_bound"),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `bad_bound` and `verdict` for each `url`.

    A matching rule takes precedence over the host reputation learned from `outcomes` (`url`, `is_bad`). A null URL or
    one without `://` gets an empty host and path and is treated as an unknown host. If `outcomes` is empty, only
    rules can block. Returns one row per input row, including duplicates, and overwrites existing columns with the
    same names.
    """
    all_urls = outcomes.select("url", "is_bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    site_col, bound_col, match_col = (
        unique_column_name(pages, name) for name in ("_site", "_bound", "_fit")
    )
    site_bounds = (
        compute_host_reputation(all_urls, settings)
        .select("site", "bad_bound")
        .toDF(site_col, bound_col)
    )
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    matched = parsed.withColumns(
        {
            site_col: _site(col("host")),
            match_col: match_url_rule(col("host"), col("path"), rules),
        }
    )
    reputation_verdict = when(col(bound_col) > settings.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(col(match_col)["verdict"], reputation_verdict)
    joined = join_measured(matched, site_bounds, [site_col]).select(
        *quoted_column_names(parsed), bound_col, match_col
    )
    output_cols = {
        "rule": col(match_col)["rule"],
        "bad_bound": col(bound_col),
        "verdict": verdict,
    }
    return joined.withColumns(output_cols).drop(bound_col, match_col)
