import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.llm import queries, reputation
from riskmart.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_sorted,
    add_conflicting_columns,
)


def judged(spark, urls, outcomes=(), rules=()):
    pages_df = add_conflicting_columns(
        create_small_df(spark, enumerate(urls), "page_id bigint, url string")
    ).withColumn("host", F.lit(1))
    rows = collect_sorted(
        filter_urls(
            pages_df, create_small_df(spark, outcomes, "url string, bad boolean"), rules
        ),
        "page_id",
    )
    assert all(
        row[name] == f"mine: {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def labelled(host, n_bad, n_good):
    return [(f"http://{host}/", i < n_bad) for i in range(n_bad + n_good)]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://É.org?to=http://x.com/de/": ("É.org", "", None, ALLOW),
        "x://com/de/"
        + "a" * 100_000: ("com", "/de/" + "a" * 100_000, "com/de/", BLOCK),
        "http://tied.test/": ("tied.test", "/", "tied.test/", BLOCK),
    }
    rules = [*queries.URL_RULES, Rule(ALLOW, "tied.test"), Rule(BLOCK, "tied.test")]
    rows = judged(spark, expected, rules=rules)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )
    assert [row.bad_rate for row in rows] == pytest.approx([0.5] * len(rows))


def test_host_bad_rates_shrink_towards_domain_and_suffix_priors(spark, either_join):
    outcomes = [
        *labelled("unlucky.good0.co.uk", 2, 0),
        *labelled("hacked.good1.co.uk", 900, 100),
        (None, None),
    ]
    for n in range(12):
        outcomes += labelled(f"h{n}.spam.co.uk", 45, 5)
        outcomes += [
            page
            for domain in range(6)
            for page in labelled(f"h{n}.good{domain}.co.uk", 5, 95)
        ]
    hosts = [
        "unlucky.good0.co.uk",
        "hacked.good1.co.uk",
        "new.good1.co.uk",
        "me@new.spam.co.uk.:80",
        "other.co.uk",
    ]
    urls = [f"https://{host}/page" for host in (*hosts, "h0.spam.co.uk", hosts[1])]
    rows = judged(spark, urls, outcomes, [Rule(ALLOW, "h0.spam.co.uk")])
    assert [row.verdict for row in rows[1:]] == [
        BLOCK,
        ALLOW,
        BLOCK,
        ALLOW,
        ALLOW,
        BLOCK,
    ]
    assert (
        rows[2].bad_rate
        < rows[0].bad_rate
        < rows[1].bad_rate
        == pytest.approx(0.9, abs=0.02)
    )


@pytest.mark.parametrize("strength", [4, 40])
def test_prior_strength_is_estimated_from_between_host_variance(spark, strength):
    rng = np.random.default_rng(strength)
    rates = rng.beta(0.2 * strength, 0.8 * strength, 600)
    pages = [
        (f"h{n}.site.test", bool(is_bad))
        for n, rate in enumerate(rates)
        for is_bad in rng.random(50) < rate
    ]
    outcomes_df = create_small_df(
        spark, [*pages, *[("two.site.test", True)] * 2], "host string, bad boolean"
    )
    host_row = (
        reputation.host_reputation(outcomes_df).filter("host = 'two.site.test'").first()
    )
    assert host_row.bad_rate == pytest.approx(
        (0.2 * strength + 2) / (strength + 2), abs=0.03
    )
    assert host_row.bad_rate_low < 0.25


def test_parses_domain_and_suffix_from_host(spark):
    expected = {
        "a.b.example.com": ("a.b.example.com", "example.com", "com"),
        "u:p@www.shop.co.uk:8080": ("www.shop.co.uk", "shop.co.uk", "co.uk"),
        "192.0.2.1:80": ("192.0.2.1", "192.0.2.1", "(ip)"),
        "[::1]": ("[::1]", "[::1]", "(ip)"),
        "localhost": ("localhost",) * 3,
        "": ("",) * 3,
    }
    parsed_df = create_small_df(spark, zip(expected), "host string").withColumns(
        reputation.parse_host_hierarchy(F.col("host"))
    )
    assert {row.host: row[1:] for row in parsed_df.collect()} == expected


def test_beta_lower_bound_approximates_simulated_quantile(spark):
    shape_params_df = create_small_df(
        spark,
        [(1.0, 1.0), (2.0, 8.0), (30.0, 2.5), (400.0, 900.0), (0.2, 3.0)],
        "a double, b double",
    )
    for a, b, bound in shape_params_df.withColumn(
        "low", reputation.beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    ).collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(1).beta(a, b, 400_000), 0.05), abs=0.015
        )
