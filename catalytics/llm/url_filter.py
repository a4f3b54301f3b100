"""Classify URLs with allow/block rules, falling back to empirical-Bayes host reputation.

A host's bad-page rate has a hierarchical beta prior: host, registered domain, public suffix, then
the global rate. The prior strength at each level is estimated from the variance between its groups.
Hosts with few labels are therefore shrunk toward their domain's rate, while hosts with many labels
are scored mostly on their own data. Implemented entirely in Spark SQL.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.llm.frames import join_lookup, stored

# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("suffix", "domain", "site")
# Minimum and maximum prior strength, in pseudo-counts of labelled pages.
_WEAKEST, _STRONGEST = 2.0, 1000.0


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, optionally limited to a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``max_bad_share`` at the given confidence."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES


def extract_host(url: str | Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def evaluate_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per row.

    ``pages_df`` must have ``page_id``, ``url`` and the label ``is_bad`` (null if unlabelled); other
    columns are ignored. The longest matching rule takes precedence, with ties broken by rule order.
    If no rule matches, the verdict is based on ``bad_share_low``, the lower posterior bound.

    A URL that is null or lacks ``://`` has an empty host and path, has no reputation and is
    allowed. If there are no labels, only rules can block. Rows and labels are not deduplicated.
    """
    parsed_df = pages_df.select(
        "page_id",
        "is_bad",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    ).withColumn("site", _normalize_host(F.col("host")))
    reputations_df = compute_site_reputations(parsed_df, settings).select(
        "site", "bad_share", "bad_share_low"
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > settings.max_bad_share, "block"
    )
    return (
        join_lookup(parsed_df, reputations_df, ["site"], "page_id")
        .withColumn("fit", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", reputation_verdict, F.lit("allow")).alias(
                "verdict"
            ),
            "bad_share",
            "bad_share_low",
        )
    )


def compute_site_reputations(
    labels_df: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """Compute ``is_bad`` label counts, the posterior mean and its lower bound for each ``site``."""
    sites_df = stored(
        labels_df.filter("site != ''")
        .groupBy("site")
        .agg(*to_aliased_columns(labelled="count(is_bad)", bad="count_if(is_bad)"))
        .withColumns(_extract_domain_hierarchy(settings.compound_suffixes))
    )
    n_labelled, n_bad = sites_df.agg(F.sum("labelled"), F.sum("bad")).first()
    global_prior = F.lit(((n_bad or 0) + 0.5) / ((n_labelled or 0) + 1))

    posterior_df = None
    for depth in range(len(_HOST_LEVELS)):
        counts_df = sites_df.groupBy(*_HOST_LEVELS[: depth + 1]).agg(
            *to_aliased_columns(labelled="sum(labelled)", bad="sum(bad)")
        )
        if posterior_df is None:
            posterior_df = _with_posterior(counts_df.withColumn("prior", global_prior))
        else:
            posterior_df = _with_posterior(
                _with_parent_prior(posterior_df, counts_df, depth)
            )

    # The log-odds of a beta variable are approximately normal.
    margin = F.sqrt(F.expr("1 / alpha + 1 / beta")) * NormalDist().inv_cdf(
        settings.confidence
    )
    return posterior_df.withColumn("spread", F.least(margin, F.lit(50.0))).selectExpr(
        *_HOST_LEVELS,
        "labelled",
        "bad",
        "round(alpha / (alpha + beta), 6) AS bad_share",
        "round(alpha / (alpha + beta * exp(spread)), 6) AS bad_share_low",
    )


def _with_parent_prior(
    parent_df: DataFrame, child_df: DataFrame, depth: int
) -> DataFrame:
    """Set each child's prior mean to its parent's posterior mean, excluding the child's labels."""
    join_keys = _HOST_LEVELS[:depth]
    joined_df = join_lookup(
        child_df,
        parent_df.select(*join_keys, "alpha", "beta"),
        join_keys,
        _HOST_LEVELS[depth],
    )
    prior_expr = (
        "greatest(least((alpha - bad) / (alpha + beta - labelled), 1 - 1e-9), 1e-9)"
    )
    return joined_df.withColumns(to_column_map(prior=prior_expr)).drop("alpha", "beta")


def _with_posterior(counts_df: DataFrame) -> DataFrame:
    """Add posterior ``alpha`` and ``beta``, estimating prior strength by the method of moments.

    With prior strength s, the variance of n labels is 1 + (n - 1) / (s + 1) times the binomial
    variance. Groups are weighted by label count, not its square, so a large group does not dominate.
    """
    counts_df = stored(counts_df)
    dispersion = "pow(bad - labelled * prior, 2) / (labelled * prior * (1 - prior))"
    estimate_df = counts_df.filter("labelled > 1").selectExpr(
        f"sum({dispersion} - 1) / sum(labelled - 1)"
    )
    correlation = max(estimate_df.first()[0] or 0.0, 1 / (_STRONGEST + 1))
    prior_strength = F.lit(round(max(1 / correlation - 1, _WEAKEST), 3))
    return counts_df.withColumns(
        {
            "alpha": prior_strength * F.col("prior") + F.col("bad"),
            "beta": prior_strength * (1 - F.col("prior")) + F.expr("labelled - bad"),
        }
    )


def _extract_url_part(url: str | Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_domain_hierarchy(compound_suffixes: Collection[str]) -> dict[str, Column]:
    """Extract the suffix and registered domain. An IP address is its own domain, with no suffix."""

    def last_labels(n_labels: int) -> Column:
        return F.substring_index("site", ".", -n_labels)

    suffix, domain = last_labels(1), last_labels(2)
    for n_labels in sorted({name.count(".") + 1 for name in compound_suffixes}):
        is_known_suffix = last_labels(n_labels).isin(*compound_suffixes)
        suffix = F.when(is_known_suffix, last_labels(n_labels)).otherwise(suffix)
        domain = F.when(is_known_suffix, last_labels(n_labels + 1)).otherwise(domain)
    is_ip_address = F.col("site").rlike(r"^(\[|[\d.]+\z)")
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, F.col("site")).otherwise(domain),
    }


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            host.endswith("." + rule.host) & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
