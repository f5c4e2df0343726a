"""Test URL rules against hand-written cases and reference SQL, and reputation on hosts with known bad-page rates."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import queries
from quoteflow.llm.reputation import Reputation, beta_quantile, host_hierarchy
from quoteflow.llm.urls import label_pages_by_content, with_url_verdicts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    run_reference_sql,
    with_conflicting_columns,
)

OUTCOMES = "host string, is_bad boolean"


@pytest.fixture(scope="module")
def unknown(spark) -> Reputation:
    return Reputation.fit(spark.createDataFrame([], OUTCOMES))


def test_longest_matching_rule_takes_precedence(spark, unknown):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        f"http://a.net/fr/{'x' * 500_000}": (
            "a.net",
            f"/fr/{'x' * 500_000}",
            "net/fr/",
            "block",
        ),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    rows = [(url, "old") for url in cases] * 2
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, host string")
    )
    result = collect_records(with_url_verdicts(pages, unknown, queries.URL_RULES))
    assert len(result) == 2 * len(cases) and conflicting_columns_preserved(result)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in result
    } == cases
    assert with_url_verdicts(pages.limit(0), unknown).collect() == []


def test_domain_prior_dominates_only_for_hosts_with_few_observations(strained):
    counts = {
        f"h{host}.site{site}.org": (20, 1) for site in range(100) for host in range(5)
    }
    counts |= {f"h{host}.farm.co.uk": (20, 19) for host in range(6)}
    counts |= {"lucky.farm.co.uk": (1, 0), "honest.farm.co.uk": (5000, 250)}
    counts |= {"unlucky.site0.org": (1, 1), "hacked.site1.org": (60, 57)}
    rows = [
        (host, page < num_bad)
        for host, (num_pages, num_bad) in counts.items()
        for page in range(num_pages)
    ]
    reputation = Reputation.fit(
        strained.createDataFrame(
            [*rows, (None, True), ("new.site2.org", None)], OUTCOMES
        )
    )

    hosts = [
        *counts,
        "new.farm.co.uk",
        "new.site2.org",
        "new.elsewhere",
        "me@h0.farm.co.uk.:8080",
    ]
    pages = strained.createDataFrame(
        [(f"http://{host}/",) for host in hosts], "url string"
    )
    verdicts = with_url_verdicts(pages, reputation, max_bad_rate=0.2, confidence=0.8)
    rows_by_host = {row["host"]: row for row in collect_records(verdicts)}
    blocked = {host for host, row in rows_by_host.items() if row["verdict"] == "block"}
    assert blocked == {
        "hacked.site1.org",
        *(host for host in hosts if "farm" in host and "honest" not in host),
    }
    assert (
        rows_by_host["unlucky.site0.org"]["bad_rate"]
        < 0.5
        < rows_by_host["lucky.farm.co.uk"]["bad_rate"]
    )
    assert all(
        0 <= row["bad_rate_floor"] < row["bad_rate"] < 1
        for row in rows_by_host.values()
    )


def test_host_hierarchy_returns_suffix_domain_and_host(spark):
    cases = {
        "a.b.co.uk": ["co.uk", "b.co.uk", "a.b.co.uk"],
        "me:pw@a.b.org.:80": ["org", "b.org", "a.b.org"],
        "10.0.0.1:80": ["", "10.0.0.1", "10.0.0.1"],
        "localhost": ["localhost"] * 3,
        None: [""] * 3,
    }
    hosts = spark.createDataFrame([(host,) for host in cases], "host string")
    assert dict(hosts.select("host", host_hierarchy(F.col("host"))).collect()) == cases


@pytest.mark.parametrize(
    ("alpha", "beta"), [(1, 1), (1, 30), (30, 1), (4, 9), (300, 500)]
)
def test_beta_quantile_inverts_exact_cdf(alpha, beta):
    (rate,) = beta_quantile(np.array([alpha], float), np.array([beta], float), 0.05)
    trials = alpha + beta - 1
    cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(alpha, trials + 1)
    )
    assert cdf == pytest.approx(0.05, abs=2e-4)


def test_pages_are_labelled_by_their_visible_text(spark):
    words = generate_words(random.Random(17), 80)
    good_page = (
        f"<script>var casino = '<p>';</script><!-- casino --><p>{' '.join(words)}</p>"
    )
    bad_pages = [
        "",
        f"{good_page} Casino!",
        good_page.upper(),
        " | ".join(words),
        "buy now " * 50,
    ]
    pages = spark.createDataFrame(
        [(None, html) for html in (good_page, None, *bad_pages)],
        "url string, html string",
    )
    assert [row.is_bad for row in label_pages_by_content(pages).collect()] == [
        False,
        None,
        *[True] * len(bad_pages),
    ]


def test_sample_rules_match_reference_sql(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir)
    rule_matches = verdicts.select(
        "page_id", "host", "path", "rule", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(rule_matches, run_reference_sql("url_rule_matches", medium_dir))
