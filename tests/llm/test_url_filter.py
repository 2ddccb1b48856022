"""Test URL rules and host reputations on synthetic URLs."""

import numpy as np
import pytest

from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import (
    compute_host_reputations,
    classify_urls,
    estimate_prior_strength,
)

URL_RULE_CASES = {
    "https://Example.COM/en/a?x#y": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://blog.example.com/en/": (
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/x": (
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://É.net/fr/a://b\nc#d": ("É.net", "/fr/a://b\nc", "net/fr/", "block"),
    "http://planet/es/": ("planet", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def labelled(spark, counts):
    rows = [
        (host, n < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for n in range(page_count)
    ]
    return spark.createDataFrame(rows, "host string, bad boolean")


def test_rules_apply_without_labels(spark):
    urls = [*URL_RULE_CASES, None]
    pages = with_conflicting_columns(
        spark.createDataFrame(enumerate(urls), "page_id long, url string")
    )
    actual = sorted(
        classify_urls(
            pages, spark.createDataFrame([], "url string, bad boolean"), URL_RULES
        ).collect()
    )
    assert [row[1:5] for row in actual] == [URL_RULE_CASES[url] for url in urls]


def test_reputation_blocks_only_with_sufficient_evidence(spark, no_broadcasts):
    counts = {f"h{n}.site{n % 10}.org": (1 + n % 3, 30) for n in range(400)}
    counts |= {f"h{n}.spam.co.uk": (28, 30) for n in range(40)} | {
        f"shop{n}.co.uk": (2, 30) for n in range(5)
    }
    counts |= {
        "unlucky.site1.org": (1, 1),
        "hacked.site2.org": (195, 200),
        "awful.com": (50, 50),
    }
    labels = labelled(spark, counts).selectExpr("'http://' || host AS url", "bad")
    expected = {
        "h1.spam.co.uk": "block",
        "new.spam.co.uk": "block",
        "user@other.spam.co.uk:8080": "block",
        "hacked.site2.org": "block",
        "h2.site2.org": "allow",
        "unlucky.site1.org": "allow",
        "neighbour.co.uk": "allow",
        "never.seen": "allow",
        "10.0.0.1": "allow",
        "awful.com": "allow",
    }
    pages = spark.createDataFrame(
        enumerate(f"http://{host}/" for host in expected), "page_id long, url string"
    )
    assert {
        row.host: row.verdict
        for row in classify_urls(pages, labels, URL_RULES).collect()
    } == expected


def test_single_large_bad_host_does_not_dominate_domain_reputation(spark):
    counts = {f"h{n}.blogs.org": (0, 3) for n in range(30)} | {
        "farm.blogs.org": (5000, 5000)
    }
    pages = labelled(spark, counts).union(spark.sql("SELECT 'new.blogs.org', NULL"))
    assert (
        compute_host_reputations(pages)
        .where("host = 'new.blogs.org'")
        .first()
        .bad_share
        < 0.1
    )


def test_recovers_prior_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(5)
    true_rates = {
        f"h{n}.d{n % 20}.org": rng.beta(2 + n % 20 / 5, 18 - n % 20 / 5)
        for n in range(1500)
    }
    counts = {
        host: (int(rng.binomial(20, rate)), 20) for host, rate in true_rates.items()
    }
    hosts = compute_host_reputations(labelled(spark, counts))
    assert estimate_prior_strength(hosts, "domain") == pytest.approx(20, rel=0.2)

    rows = hosts.collect()
    shrinkage_mse = np.mean(
        [(row.bad_share - true_rates[row.host]) ** 2 for row in rows]
    )
    assert shrinkage_mse < 0.6 * np.mean(
        [(row.bad / row.labelled - true_rates[row.host]) ** 2 for row in rows]
    )
    assert np.mean(
        [true_rates[row.host] > row.bad_share_bound for row in rows]
    ) == pytest.approx(0.95, abs=0.025)


def test_classifies_sample_pages_without_python_udfs(spark, sample_folder):
    verdicts = url_verdicts(spark, sample_folder)
    assert not any(
        keyword in get_physical_plan(verdicts)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    rows = verdicts.collect()
    assert len(rows) == spark.read.parquet(f"{sample_folder}/pages.parquet").count()
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in rows)
