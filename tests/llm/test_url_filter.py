"""Tests for URL rule matching and host reputation shrinkage towards domain and suffix priors. All hosts are fictional."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from platewatch.llm import queries
from platewatch.llm.queries_sql import URL_RULE_MATCHES
from platewatch.llm.url_filter import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
    estimate_prior_strength,
)
from platewatch.operators import skew
from tests.llm.support import run_corpus_sql, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    get_sample_dir,
    collect_sorted_tuples,
)

OUTCOMES_SCHEMA = "url string, is_bad boolean"

EDGE_CASE_URLS = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/A?b/#c",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net?x=/y", "a.net", "", None, "allow"),
    (
        "http://Ä.example.com/de/\nx",
        "Ä.example.com",
        "/de/\nx",
        "example.com/de/",
        "block",
    ),
    ("x://a.org/fr/?u=http://b.net/", "a.org", "/fr/", "org/fr/", "allow"),
    ("http://" + "a." * 5000 + "planet/", "a." * 5000 + "planet", "/", None, "allow"),
]


def make_host_pages(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/{i}", i < n_bad) for i in range(n_bad + n_good)]


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [
        row
        for n in range(12)
        for subdomain in "ab"
        for row in make_host_pages(f"{subdomain}.fine{n}.com", n % 3, 20)
    ]
    rows += [
        row
        for subdomain in "abcd"
        for row in make_host_pages(f"{subdomain}.farm.co.uk", 19, 1)
    ]
    rows += make_host_pages("shop.co.uk", 0, 30) + make_host_pages(
        "user@unlucky.fine0.com.:8080", 2, 0
    )
    return make_df(
        spark,
        OUTCOMES_SCHEMA,
        [
            *rows,
            *make_host_pages("huge.com", 900, 0),
            (None, True),
            ("http://unlabelled.com", None),
        ],
    )


def test_edge_case_urls_match_longest_rule(spark):
    pages_df = add_conflicting_columns(
        make_df(
            spark, "n int, url string", enumerate(url for url, *_ in EDGE_CASE_URLS)
        ),
        "host",
        "_site",
    )
    classified_df = classify_urls(
        pages_df, make_df(spark, OUTCOMES_SCHEMA, []), queries.URL_RULES
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "path",
        "rule",
        "bad_bound",
        "verdict",
    ]
    assert collect_sorted_tuples(
        classified_df, "n", "url", "host", "path", "rule", "verdict"
    ) == [(n, *c) for n, c in enumerate(EDGE_CASE_URLS)]


def test_unseen_hosts_inherit_reputation_and_low_count_hosts_are_allowed(
    spark, outcomes, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    blocked_hosts = {"a.farm.co.uk", "new.farm.co.uk", "huge.com"}
    hosts = blocked_hosts | {
        "unlucky.fine0.com",
        "other.co.uk",
        "new.com",
        "new.example",
        "",
    }
    pages_df = make_df(
        spark,
        "url string",
        [(f"http://{host}/",) for host in [*hosts, *["huge.com"] * 200]],
    )
    classified_df = classify_urls(pages_df, outcomes)
    assert set(collect_sorted_tuples(classified_df, "host", "verdict")) == {
        (host, "block" if host in blocked_hosts else "allow") for host in hosts
    }
    assert classified_df.count() == pages_df.count()
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_shrinkage_is_strongest_for_hosts_with_few_pages(outcomes):
    reputation_by_site = {
        row.site: row for row in compute_host_reputation(outcomes).collect()
    }
    assert reputation_by_site["unlucky.fine0.com"][1:5] == ("fine0.com", "com", 2, 2)
    assert reputation_by_site["a.farm.co.uk"][1:3] == ("farm.co.uk", "co.uk")
    assert (
        reputation_by_site[""].n_labelled
        == reputation_by_site["unlabelled.com"].n_labelled
        == 0
    )
    assert (
        reputation_by_site["unlucky.fine0.com"].bad_share
        < 0.5
        < 0.95
        < reputation_by_site["huge.com"].bad_share
    )
    assert reputation_by_site["unlabelled.com"].bad_share < 0.25


def test_recovers_prior_strength_from_simulated_hosts(spark):
    rng = np.random.default_rng(6)
    page_counts = rng.integers(1, 60, 4000)
    prior_means = rng.choice([0.1, 0.4], 4000)
    bad_counts = rng.binomial(
        page_counts, rng.beta(8 * prior_means, 8 * (1 - prior_means))
    )
    hosts_df = make_df(
        spark,
        "domain double, n double, bad double",
        zip(prior_means, page_counts * 1.0, bad_counts * 1.0),
    )
    assert estimate_prior_strength(hosts_df, "domain") == pytest.approx(8, rel=0.1)


def test_beta_lower_bound_approximates_empirical_quantile(spark):
    shape_params_df = make_df(
        spark,
        "a double, b double",
        [(0.5, 9.0), (1.5, 1.5), (3.0, 40.0), (20.0, 1.0), (900.0, 700.0)],
    )
    for a, b, bound in collect_sorted_tuples(
        shape_params_df, "a", "b", beta_lower_bound(col("a"), col("b"), 0.95)
    ):
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(7).beta(a, b, 200_000), 0.05), abs=0.01
        )


def test_rule_based_verdicts_match_reference_sql(spark):
    classified_df = queries.url_verdicts(spark, get_sample_dir("sf0.01"))
    rule_verdicts_df = classified_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    ).drop("bad_bound")
    assert_same_rows(
        rule_verdicts_df.toArrow(),
        run_corpus_sql(URL_RULE_MATCHES, get_sample_dir("sf0.01")),
    )
