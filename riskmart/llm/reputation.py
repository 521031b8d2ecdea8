"""Empirical Bayes estimation of web host reputation from labelled pages.

Bad-page rates follow a hierarchical beta model: a host's prior is centred on its registered domain's rate, a domain's
on its public suffix's rate, and a suffix's on the global rate. The prior strength at each level is estimated from the
data. As a result, two bad pages are not enough to flag a host in a good domain, while a new host in a spam domain
starts with a high estimated rate.
"""

from __future__ import annotations

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.frames import lookup
from riskmart.session import materialize

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = frozenset(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr gov.uk org.uk "
    "blogspot.com github.io".split()
)
_LEVELS = ("site", "domain", "suffix", "web")
# Prior strength in page pseudo-counts: the default when variance cannot be estimated, and the lower and upper bounds.
_DEFAULT_STRENGTH = 10.0
_LEAST_STRENGTH = 1.0
_MOST_STRENGTH = 100.0


def parse_host_hierarchy(
    host: Column, suffixes: Collection[str] = COMMON_SUFFIXES
) -> dict[str, Column]:
    """Parse a host into its ``site`` (no user info, port or trailing dot), registered ``domain`` and public ``suffix``.

    An IP address is its own domain, with the suffix "(ip)".
    """
    site = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_depths = (
        F.when(F.substring_index(site, ".", -depth).isin(sorted(suffixes)), depth)
        for depth in depths
    )
    suffix_depth = F.coalesce(*matched_depths, F.lit(1))
    suffix, domain = (
        F.call_function("substring_index", site, F.lit("."), -suffix_depth - offset)
        for offset in (0, 1)
    )
    is_ip_address = site.rlike(r"\A(\d+(\.\d+){3}|\[.*\])\z")
    return {
        "site": site,
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "suffix": F.when(is_ip_address, "(ip)").otherwise(suffix),
    }


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of Beta(a, b) at the given confidence (Abramowitz and Stegun, 26.5.22).

    The formula requires shape parameters of at least 1; below that, the bound is conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    b = F.greatest(b, F.lit(1.0))
    skew = (z * z - 3) / 6
    a_term, b_term = 1 / (2 * a - 1), 1 / (2 * b - 1)
    h = 2 / (a_term + b_term)
    w = z * F.sqrt(h + skew) / h - (b_term - a_term) * (skew + 5 / 6 - 2 / (3 * h))
    return F.when(a >= 1, a / (a + b * F.exp(2 * w))).otherwise(0.0)


def _estimate_prior_strength(children: DataFrame, parent_key: str) -> float:
    """Estimate the beta prior's a + b from the variance between siblings, using Kleinman's weighted method of moments.

    Weights saturate with sample size, so that one very large sibling does not dominate the estimate.
    """
    n = F.col("n")
    rate = F.col("bad") / F.col("n")
    weight = F.col("weight")
    max_excess_col = F.col("rest")
    weighted = children.filter(n > 0).withColumn("weight", n / (n + _DEFAULT_STRENGTH))

    def expected_sum_of_squares(variance: Column) -> Column:
        return F.sum(weight * variance) - F.sum(weight * weight * variance) / F.sum(
            weight
        )

    mean = F.sum(weight * rate) / F.sum(weight)
    parent_stats = weighted.groupBy(parent_key).agg(
        (F.sum(weight * rate * rate) - F.sum(weight) * mean * mean).alias("seen"),
        (mean * (1 - mean) * expected_sum_of_squares(1 / n)).alias("by_chance"),
        (mean * (1 - mean) * expected_sum_of_squares(1 - 1 / n)).alias("rest"),
    )
    excess_variance, max_excess = parent_stats.agg(
        F.sum("seen") - F.sum("by_chance"), F.sum(max_excess_col)
    ).first()
    if not max_excess or max_excess <= 1e-9:
        return _DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess_variance - 1, _LEAST_STRENGTH), _MOST_STRENGTH)
        if excess_variance > 0
        else _MOST_STRENGTH
    )


def _discount_evidence(
    n: Column, bad: Column, strength: float
) -> tuple[Column, Column]:
    """Discount counts for use at an adjacent level, keeping the effective sample size below the prior strength."""
    discount = strength / (strength + n)
    return n * discount, bad * discount


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute ``pages``, the posterior mean ``bad_rate`` and its lower bound ``bad_rate_low`` for each ``host``.

    ``outcomes`` must have a boolean ``bad`` column. Null outcomes add no evidence, but their hosts are still scored
    from related hosts. If all outcomes are null, every rate is 1/2. Counts are aggregated from hosts up to suffixes,
    then each level passes a leave-one-out prior down to each child, so no page is counted twice and a very large host
    cannot dominate its domain.
    """
    n, bad = F.col("n"), F.col("bad")
    host_counts = outcomes.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count(bad).cast("double").alias("n"),
        F.count_if(bad).cast("double").alias("bad"),
    )
    hosts = materialize(
        host_counts.withColumns(
            {**parse_host_hierarchy(F.col("host"), suffixes), "web": F.lit("")}
        )
    )

    level_dfs, strengths, level_df, evidence = [], [], hosts, (n, bad)
    for level in range(len(_LEVELS)):
        sums = (F.sum(value).alias(name) for name, value in zip(("n", "bad"), evidence))
        level_df = materialize(
            level_df.groupBy(*_LEVELS[level:]).agg(
                *sums, F.count("*").alias("children")
            )
        )
        level_dfs.append(level_df)
        if level + 1 < len(_LEVELS):
            strengths.append(_estimate_prior_strength(level_df, _LEVELS[level + 1]))
            evidence = _discount_evidence(n, bad, strengths[-1])

    # Use a uniform prior for the global rate.
    posteriors = level_dfs.pop().select(
        "web", "children", (n + 2).alias("all_n"), (bad + 1).alias("all_bad")
    )
    for level in reversed(range(len(level_dfs))):
        child_key, parent_key = _LEVELS[level : level + 2]
        prior_n, prior_bad = _discount_evidence(
            F.col("all_n") - n, F.col("all_bad") - bad, strengths[level]
        )
        joined = lookup(
            level_dfs[level], posteriors, parent_key, "children", spread=child_key
        )
        posterior_cols = (n + prior_n).alias("all_n"), (bad + prior_bad).alias(
            "all_bad"
        )
        posteriors = materialize(joined.select(child_key, "children", *posterior_cols))

    a = F.col("all_bad")
    b = F.col("all_n") - F.col("all_bad")
    return lookup(hosts, posteriors, "site", "children", spread="host").select(
        "host",
        "pages",
        (a / (a + b)).alias("bad_rate"),
        beta_lower_bound(a, b, confidence).alias("bad_rate_low"),
    )
