"""URL filtering with allow and block rules, falling back to host reputation when no rule matches.

Reputation is modelled as a hierarchical beta distribution over the share of bad pages. The global posterior gives
the prior for each public suffix, a suffix's posterior gives the prior for its registered domains, and a domain's
posterior gives the prior for its hosts. Prior strength is estimated per level from the variance between siblings.
A host with few labels is therefore shrunk towards its domain, a host with many determines its own estimate without
dominating its siblings, and an unlabelled host inherits the prior.

Uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.workspace import pin

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full public suffix list if complete coverage is needed.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

# Prior strength is a pseudo-count of pages. The default applies when no labelled siblings can be compared.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0

_LEVELS = ("host", "domain", "suffix", "web")
_COUNT_COLUMNS = ("labelled", "bad")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, bad_share and bad_share_bound for each row of `pages`.

    `labels` has a `url` and a boolean `bad` column; null labels are ignored and duplicates are counted. The longest
    matching rule applies, with ties resolved by rule order. If no rule matches, a page is blocked when its host's
    share of bad pages exceeds `max_bad_share` with the given `confidence`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and the path from
    there to `?` or `#`. URLs that are null or lack `://` have an empty host and path, and share that host's reputation.
    Without labels, only rules can block a page. Columns other than page_id and url are ignored.
    """
    parsed = pages.select(
        "page_id", _extract_host(), _extract_url_part(2).alias("path")
    )
    hosts = union_all([parsed.select("host"), labels.select(_extract_host(), "bad")])
    reputations = pin(
        compute_host_reputations(hosts, confidence, multi_label_suffixes).select(
            "host", "bad_share", "bad_share_bound"
        )
    )

    enriched = lookup_join(parsed, reputations, ["host"], ["page_id"]).withColumn(
        "ruling", _match_longest_rule(rules)
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("ruling.verdict", reputation_verdict).alias("verdict")
    return enriched.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict,
        "bad_share",
        "bad_share_bound",
    )


def compute_host_reputations(
    pages: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per host from pages with `host` and `bad` (null if unlabelled) columns.

    Each row has the host's domain and suffix, its `labelled` and `bad` page counts, the posterior mean `bad_share`,
    and `bad_share_bound`, the lower credible bound on that share at the given `confidence`.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    host_counts = pages.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    level_counts = pin(
        _with_domain_and_suffix(host_counts, multi_label_suffixes).withColumn(
            "web", F.lit("")
        )
    )
    hierarchy = []
    for depth, (child_key, parent_key) in enumerate(pairwise(_LEVELS), 1):
        strength = estimate_prior_strength(level_counts, parent_key)
        hierarchy.append((level_counts, child_key, parent_key, strength))
        # Each child contributes an effective sample size of at most `strength` + 1 pages to its parent.
        totals = (
            F.sum(F.col(name) * (strength + 1) / (strength + F.col("labelled"))).alias(
                name
            )
            for name in _COUNT_COLUMNS
        )
        level_counts = pin(level_counts.groupBy(*_LEVELS[depth:]).agg(*totals))

    # The root level uses a uniform prior.
    posteriors = level_counts.selectExpr(
        "web", "1 + bad AS alpha", "1 + labelled - bad AS beta"
    )
    for children, child_key, parent_key, strength in reversed(hierarchy):
        priors = pin(_compute_child_priors(posteriors, parent_key, strength))
        posteriors = lookup_join(
            children, priors, [parent_key], [child_key]
        ).withColumns(
            {"alpha": F.expr("alpha + bad"), "beta": F.expr("beta + (labelled - bad)")}
        )
    estimates = F.expr("alpha / (alpha + beta) AS bad_share"), _beta_lower_bound(
        confidence
    ).alias("bad_share_bound")
    return posteriors.select("host", "domain", "suffix", "labelled", "bad", *estimates)


def estimate_prior_strength(children: DataFrame, parent_key: str) -> float:
    """Estimate the beta prior's strength (alpha + beta) from overdispersion among siblings, using ANOVA."""
    group_stats = (
        children.filter("labelled > 0")
        .groupBy(parent_key)
        .agg(
            F.expr("count(*) AS members"),
            F.expr("double(sum(labelled)) AS pages"),
            F.expr("sum(pow(labelled, 2)) AS squares"),
            F.expr("sum(pow(bad, 2) / labelled) AS explained"),
            F.expr("sum(bad) AS bad"),
        )
    )
    moments = group_stats.filter("members > 1").selectExpr(
        "try_divide(sum(explained - pow(bad, 2) / pages), sum(members - 1))",
        "try_divide(sum(bad - explained), round(sum(pages - members), 6))",
        "try_divide(sum(pages - squares / pages), sum(members - 1))",
    )
    ms_between, ms_within, effective_size = moments.first()
    if ms_within is None:
        return DEFAULT_STRENGTH
    if ms_between <= ms_within:
        return MAX_STRENGTH
    return min(
        max(effective_size * ms_within / (ms_between - ms_within), MIN_STRENGTH),
        MAX_STRENGTH,
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_host() -> Column:
    return F.translate(_extract_url_part(1), _UPPER_CASE, _UPPER_CASE.lower()).alias(
        "host"
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_and_suffix(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add the public suffix and registered domain. An IP address is its own domain and has an empty suffix."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    depths = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )

    def extract_suffix(extra_labels: int) -> Column:
        suffix_matches = (
            F.when(
                F.substring_index(hostname, ".", -depth).isin(*multi_label_suffixes),
                F.substring_index(hostname, ".", -depth - extra_labels),
            )
            for depth in depths
        )
        return F.coalesce(
            *suffix_matches, F.substring_index(hostname, ".", -1 - extra_labels)
        )

    return hosts.withColumns(
        {
            "suffix": F.when(is_ip, "").otherwise(extract_suffix(0)),
            "domain": F.when(is_ip, hostname).otherwise(extract_suffix(1)),
        }
    )


def _compute_child_priors(
    posteriors: DataFrame, parent_key: str, strength: float
) -> DataFrame:
    """Derive a child prior from each parent's posterior, keeping its mean and adding between-sibling variance."""
    weight = f"{strength!r}D / ({strength!r}D + alpha + beta + 1)"
    return posteriors.selectExpr(
        parent_key, f"alpha * {weight} AS alpha", f"beta * {weight} AS beta"
    )


def _beta_lower_bound(confidence: float) -> Column:
    """Estimate a lower beta quantile with Paulson's approximation, which treats cube roots of gamma variables as normal.

    The approximation breaks down for very small alpha, where the quantile is about 0, and for very small beta, which
    is clamped to a minimum to keep the bound conservative.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = F.col("alpha")
    beta = F.greatest("beta", F.lit(0.25))
    bad_variance = 1 / (9 * alpha)
    good_variance = 1 / (9 * beta)
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    constant_term = bad_mean**2 - z**2 * bad_variance
    root = constant_term / (
        bad_mean * good_mean
        + z * F.sqrt(bad_variance * good_mean**2 + good_variance * constant_term)
    )
    return F.when(
        (bad_mean > 0) & (constant_term > 0), alpha / (alpha + beta / root**3)
    ).otherwise(0.0)
