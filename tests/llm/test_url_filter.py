"""All URLs in these tests are synthetic."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import queries
from shoptrail.llm.beta import beta_quantiles
from shoptrail.llm.url_filter import UrlRule, compute_host_reputation, classify_urls
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import assert_same_rows, collect_dicts, run_sql, to_sorted_tuples


def make_pages_df(spark, urls):
    return create_dataframe(spark, [(url,) for url in urls], "url string")


def make_outcomes_df(spark, counts: dict):
    rows = [
        (f"http://{host}/{n}", n < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for n in range(page_count)
    ]
    return create_dataframe(spark, rows, "url string, is_bad boolean")


def test_url_verdicts_match_sql_and_rules(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule"),
        run_sql(data_dir, queries.URL_RULE_MATCHES_SQL),
    )
    rule_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert (
        set(to_sorted_tuples(result_df.dropna(subset="rule").select("rule", "verdict")))
        == rule_verdicts
    )
    assert result_df.select("bad_rate").distinct().count() > 10


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "HTTP://A.Example.NET/en/Ä?q=/de/#x": (
            "a.example.net",
            "/en/Ä",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "http://u@É.org:80/fr/": ("u@É.org:80", "/fr/", None, "allow"),
        "x\n://example.com/de/\nhttp://org/fr/": (
            "example.com",
            "/de/\nhttp://org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/", "block"),
        f"http://{'a.' * 50_000}org/fr/": (
            "a." * 50_000 + "org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    }
    rules = [
        *queries.URL_RULES,
        UrlRule("allow", "tie.test"),
        UrlRule("block", "tie.test"),
    ]
    pages_df = make_pages_df(spark, [*cases] * 2).withColumns(
        dict.fromkeys(("host", "site", "fit", "row"), lit("mine"))
    )
    classified_df = classify_urls(pages_df, make_outcomes_df(spark, {}), rules).filter(
        "site = 'mine' AND fit = site AND row = site"
    )
    expected = [(url, *result) for url, result in cases.items()] * 2
    assert to_sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_sorted_tuples(expected)


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    counts = {
        f"h{host}.d{domain}.test": (host % 3, 20)
        for domain in range(12)
        for host in range(5)
    }
    counts |= {f"h{host}.farm.co.uk": (9, 10) for host in range(8)} | {
        f"d{n}.co.uk": (1, 20) for n in range(8)
    }
    counts |= {f"d{domain}.invalid": (19, 20) for domain in range(15)}
    counts |= {"unlucky.d0.test": (1, 1)}
    expected = {
        "h2.d0.test": "allow",
        "unlucky.d0.test": "allow",
        "unseen.farm.co.uk": "block",
        "unseen.d0.co.uk": "allow",
        "unseen.d0.invalid": "block",
        "h0.farm.co.uk": "allow",
        "192.0.2.7": "allow",
    }
    pages_df = make_pages_df(
        spark, [f"https://{host}/" for host in [*expected, "new.invalid", "new.test"]]
    )
    rules = [UrlRule("allow", "h0.farm.co.uk")]
    rows_by_host = {
        row["host"]: row
        for row in collect_dicts(
            classify_urls(pages_df, make_outcomes_df(spark, counts), rules)
        )
    }
    assert {host: rows_by_host[host]["verdict"] for host in expected} == expected
    assert (
        rows_by_host["new.invalid"]["bad_rate"] > 0.7
        and rows_by_host["new.test"]["bad_rate"] < 0.2
    )


def test_high_volume_host_does_not_dominate_domain_reputation(spark):
    counts = {
        f"h{host}.d{domain}.test": (host % 3, 20)
        for domain in range(12)
        for host in range(5)
    }
    pages_df = make_pages_df(
        spark, ["http://me@huge.d1.test.:8080/", "http://unseen.d1.test/"]
    )
    classified_df = classify_urls(
        pages_df, make_outcomes_df(spark, counts | {"huge.d1.test": (3000, 3000)})
    )
    high_volume_row, unseen_row = sorted(
        collect_dicts(classified_df), key=lambda row: row["url"]
    )
    assert (high_volume_row["verdict"], unseen_row["verdict"]) == (
        "block",
        "allow",
    ) and unseen_row["bad_rate"] < 0.25


def test_estimated_prior_approximates_true_prior(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 30, 1500)
    bad_counts = rng.binomial(page_counts, rng.beta(2, 6, 1500))
    rows = [
        (f"h{host}.one.test", n < bad_counts[host])
        for host in range(1500)
        for n in range(page_counts[host])
    ]
    outcomes_df = create_dataframe(
        spark, [*rows, ("h0.one.test", None)], "host string, is_bad boolean"
    )
    rates = dict(
        to_sorted_tuples(
            compute_host_reputation(outcomes_df).select("site", "bad_rate")
        )
    )
    assert [rates[f"h{host}.one.test"] for host in range(1500)] == pytest.approx(
        (bad_counts + 2) / (page_counts + 8), abs=0.02
    )


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5])
def test_beta_quantiles_match_closed_forms(share):
    shapes = np.array([1e-9, 0.01, 0.3, 1, 7, 1e4, 1e10])
    ones = np.ones(7)
    assert beta_quantiles(shapes, ones, share) == pytest.approx(
        share ** (1 / shapes), abs=1e-3
    )
    assert beta_quantiles(ones, shapes, share) == pytest.approx(
        1 - (1 - share) ** (1 / shapes), abs=1e-3
    )
    (rate,) = beta_quantiles(np.array([9.0]), np.array([3.0]), share)
    binomial_tail = sum(
        math.comb(11, k) * rate**k * (1 - rate) ** (11 - k) for k in (9, 10, 11)
    )
    assert binomial_tail == pytest.approx(share, rel=0.01)
    normal_approximation = NormalDist(0.25, math.sqrt(0.25 * 0.75 / 4e8)).inv_cdf(share)
    assert beta_quantiles(np.array([1e8]), np.array([3e8]), share) == pytest.approx(
        [normal_approximation], abs=1e-7
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {})
    ).isEmpty()


def test_accepts_large_blocklist_as_dataframe(spark):
    blocklist_df = spark.range(100_000).selectExpr(
        "'block' AS verdict", "'spam' || id || '.test' AS host", "'' AS path"
    )
    pages_df = make_pages_df(spark, ["http://www.spam777.test", "http://ham.test/"])
    outcomes_df = make_outcomes_df(spark, {})
    classified_df = classify_urls(pages_df, outcomes_df, blocklist_df)
    assert to_sorted_tuples(classified_df.select("rule", "verdict")) == [
        ("spam777.test", "block"),
        (None, "allow"),
    ]
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, outcomes_df, [UrlRule("deny", "spam.test")])
