from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.build import make_df, collect_sorted
from tests.compare import assert_same_rows, run_duckdb_sql
from wattline.llm.queries import URL_RULES, url_verdicts
from wattline.llm.reputation import beta_lower_bound, estimate_prior_strength
from wattline.llm.urls import (
    ReputationConfig,
    compute_host_reputation,
    is_symbol_spam,
    classify_urls,
    parse_public_suffixes,
)


def pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def make_page_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build synthetic labelled pages from a mapping of host to (bad, total) page counts."""
    rows = [
        (f"http://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return make_df(spark, "url string, is_bad boolean", rows)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://M.Example.ORG/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://Ä.com:80/de/\n": ("Ä.com:80", "/de/\n", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_df = pages(spark, cases).withColumns(
        dict.fromkeys(["host", "rule", "is_bad"], lit(1))
    )
    classified_df = classify_urls(
        conflicting_df.union(conflicting_df), make_page_outcomes(spark, {}), URL_RULES
    )
    expected = [(n, *case) for n, case in enumerate(cases.values()) for _ in range(2)]
    assert (
        collect_sorted(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


TYPICAL_HOSTS = {
    **{f"h{n}.good{d}.net": (n % 3, 30) for d in range(6) for n in range(6)},
    **{f"h{n}.large{d}.net": (40, 1_000) for d in range(3) for n in range(4)},
    **{f"h{n}.spam.net": (25 + n % 5, 30) for n in range(12)},
}


def assert_verdicts(
    spark, counts: dict[str, tuple[int, int]], verdicts: dict[str, str]
):
    pages_df = pages(spark, [f"http://{host}/" for host in verdicts])
    classified_df = classify_urls(
        pages_df, make_page_outcomes(spark, counts), URL_RULES
    )
    assert dict(collect_sorted(classified_df, "host", "verdict")) == verdicts
    return dict(collect_sorted(classified_df, "host", "bad_rate"))


def test_hosts_with_few_or_no_pages_inherit_domain_reputation(spark):
    counts = TYPICAL_HOSTS | {"unlucky.good0.net": (1, 1), "lucky.spam.net": (0, 1)}
    verdicts = {
        "unseen.spam.net": "block",
        "lucky.spam.net": "block",
        "unlucky.good0.net": "allow",
        "unseen.example": "allow",
    }
    assert_verdicts(spark, counts, verdicts)


def test_hosts_with_many_pages_use_own_reputation_unless_a_rule_matches(spark):
    outlier_hosts = {
        "hacked.good1.net": (900, 1_000),
        "ok.spam.net": (2, 200),
        "spam.org": (50, 50),
    }
    verdicts = {
        "h0.spam.net": "block",
        "ok.spam.net": "allow",
        "hacked.good1.net": "block",
        "unseen.good1.net": "allow",
        "spam.org": "allow",
        # One of this domain's 13 hosts is good, so an unseen host can't be blocked at 95% confidence.
        "unseen.spam.net": "allow",
    }
    bad_rates = assert_verdicts(spark, TYPICAL_HOSTS | outlier_hosts, verdicts)
    assert bad_rates["unseen.spam.net"] > 0.6 > 0.25 > bad_rates["unseen.good1.net"]


def test_registered_domain_handles_suffixes_ports_and_ip_addresses(
    spark, without_broadcasts
):
    expected = {
        "a.b.shop.co.uk": ("co.uk", "shop.co.uk"),
        "me@www.site.com.:8080": ("com", "site.com"),
        "10.0.0.1:80": ("", "10.0.0.1"),
        "[::1]": ("", "[::1]"),
        "localhost": ("localhost", "localhost"),
    }
    hosts = compute_host_reputation(
        make_page_outcomes(spark, dict.fromkeys(expected, (1, 2)))
    )
    assert {
        h: (s, d) for h, s, d in collect_sorted(hosts, "host", "suffix", "domain")
    } == expected
    assert hosts.filter(F.abs(col("bad_rate") - 0.5) > 1e-9).isEmpty()


def test_public_suffix_list_supports_wildcards_exceptions_and_idns(spark):
    suffix_list = "// A comment\n\njp\nco.jp remark\n*.kobe.jp\n!city.kobe.jp\n*.ck\n!www.ck\n公司.cn\n"
    expected = {
        "a.shop.co.jp": ("co.jp", "shop.co.jp"),
        "a.shop.ward.kobe.jp": ("ward.kobe.jp", "shop.ward.kobe.jp"),
        "a.city.kobe.jp": ("kobe.jp", "city.kobe.jp"),
        "a.shop.co.ck": ("co.ck", "shop.co.ck"),
        "a.www.ck": ("ck", "www.ck"),
        "a.shop.公司.cn": ("公司.cn", "shop.公司.cn"),
        "a.shop.xn--55qx5d.cn": ("xn--55qx5d.cn", "shop.xn--55qx5d.cn"),
        "a.shop.unlisted": ("unlisted", "shop.unlisted"),
    }
    config = ReputationConfig(public_suffixes=parse_public_suffixes(suffix_list))
    hosts = compute_host_reputation(
        make_page_outcomes(spark, dict.fromkeys(expected, (1, 2))), config
    )
    assert {
        h: (s, d) for h, s, d in collect_sorted(hosts, "host", "suffix", "domain")
    } == expected


@pytest.mark.parametrize("strength", [3, 40])
def test_recovers_prior_strength_from_simulated_hosts(spark, strength):
    rng = np.random.default_rng(strength)
    domains = np.arange(6_000) % 60
    trials = rng.integers(0, 80, 6_000)
    means = rng.uniform(0.1, 0.9, 60)[domains]
    bad_counts = rng.binomial(
        trials, rng.beta(strength * means, strength * (1 - means))
    )
    hosts = make_df(
        spark,
        "domain bigint, trials bigint, bad bigint",
        zip(domains, trials, bad_counts),
    )
    assert estimate_prior_strength(hosts, ["domain"]) == pytest.approx(
        strength, rel=0.15
    )


def test_beta_lower_bound_conservatively_approximates_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 2.0, 30.0, 1e6) for b in (0.01, 1.0, 9.0, 1e6)
    ]
    bound = beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        make_df(spark, "a double, b double", shapes).select("*", bound).collect()
    ):
        expected = np.quantile(np.random.default_rng(0).beta(a, b, 100_000), 0.05)
        assert actual <= expected + 0.01
        assert actual >= expected - 0.01 or b < 0.5


def test_symbol_spam_detection_uses_visible_text(spark):
    cases = {
        "<p>Plain words, no more.</p><script>$$$({});</script>": False,
        "<p>buy$$$ now!!!</p>": True,
        "word " * 200_000 + "<" * 1_000: False,
        "<br>": None,
        None: None,
    }
    html_df = make_df(spark, "n int, html string", enumerate(cases))
    assert collect_sorted(html_df.select("n", is_symbol_spam("html"))) == list(
        enumerate(cases.values())
    )


def test_empty_input_produces_no_verdicts(spark):
    assert classify_urls(pages(spark, []), make_page_outcomes(spark, {})).isEmpty()


def test_url_job_rules_match_reference_sql(spark, sample):
    sql = (resources.files("wattline.llm") / "sql" / "url_rule_matches.sql").read_text()
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    actual = url_verdicts(spark, sample).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_rows(actual, run_duckdb_sql(sample, sql))
