"""Tests for URL rules and reputation propagation over synthetic link graphs."""

from random import Random

import numpy as np
import pytest

from hireloom.llm.queries import URL_RULES, url_verdicts
from hireloom.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    apply_rules,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, make_pages_df, with_conflicting_columns
from tests.plans import assert_scalable


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">there</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/1?q=/#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://x.com/de/": ("example.org", "", None, None),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, None),
        "://com/fr/\n": ("com", "/fr/\n", "com/fr/", "allow"),
        "http://tie.net/x": ("tie.net", "/x", "net/", "block"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules = [*URL_RULES, UrlRule("block", "net", "/"), UrlRule("allow", "net", "/")]
    result_df = apply_rules(
        make_pages_df(spark, [(n, url, "") for n, url in enumerate(cases)]), rules
    )
    assert_rows_equal(
        result_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = make_links_html("b.test", "B.test", "a.test") + (
        "<A class=x\nHREF = //c.test?q>c</A><a href='/local'></a><img href='http://d.test'>"
        "<a href='http://e.test' rel='ugc nofollow'></a><a data-href='http://f.test'> http://g.test"
    )
    links_df = extract_host_links(
        make_pages_df(spark, [(1, "http://a.test/", html), (2, None, html)])
    )
    assert_rows_equal(links_df, [("a.test", "b.test"), ("a.test", "c.test")])


def test_reputation_matches_personalized_pagerank(spark):
    rng = Random(1)
    edges = sorted({tuple(rng.sample(range(12), 2)) for _ in range(30)})
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*edges))] = 1

    def solve_pagerank(links, seed_node):
        transition_matrix = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(12) - 0.4 * transition_matrix.T, 0.6 * np.eye(12)[seed_node]
        )

    reputation_df = compute_host_reputation(
        create_inline_table(
            spark, [map(str, edge) for edge in edges], "source string, target string"
        ),
        create_inline_table(
            spark, [("0", "allow"), ("1", "block")], "host string, verdict string"
        ),
        PropagationConfig(damping=0.4),
    )
    actual = np.zeros((2, 12))
    for host, trust, distrust, _ in reputation_df.collect():
        actual[:, int(host)] = trust, distrust
    assert actual == pytest.approx(
        np.stack((solve_pagerank(adjacency, 0), solve_pagerank(adjacency.T, 1))),
        abs=2e-4,
    )


def test_block_propagates_to_linking_hosts_unless_trusted(spark):
    cases = [
        (1, "http://library.org/", make_links_html("paper.test"), "allow"),
        (2, "http://paper.test/", make_links_html("farm.test"), "allow"),
        (3, "http://feeder.test/", LONG_TEXT + make_links_html("farm.test"), "block"),
        (4, "http://farm.test/", make_links_html("big-casino.com"), "block"),
        (5, "http://big-casino.com/", make_links_html("victim.test"), "block"),
        (6, "http://big-casino.com/fr/", "", "allow"),
        (7, "http://victim.test/", None, "allow"),
        (7, "http://victim.test/", None, "allow"),
        (8, "http://roads.test/", "", "allow"),
        (None, None, make_links_html("big-casino.com"), "allow"),
    ]
    verdicts_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, [case[:3] for case in cases])),
        URL_RULES,
    )
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), [(case[0], case[3]) for case in cases]
    )


@pytest.mark.parametrize("crowd", [13, 400])
def test_link_farms_and_feeders_are_blocked_regardless_of_host_count(spark, crowd):
    farms, feeders = (
        [f"{kind}{n}.test" for n in range(crowd)] for kind in ("farm", "feeder")
    )
    benign_hosts = [f"site{n}.test" for n in range(20)]
    edges = [
        (farm, target) for farm in farms for target in ("casino.test", *benign_hosts)
    ]
    edges += [(feeder, farms[0]) for feeder in feeders]
    edges += [("directory.test", target) for target in (farms[0], *benign_hosts)]
    reputation_df = compute_host_reputation(
        create_inline_table(spark, edges, "source string, target string"),
        create_inline_table(
            spark, [("casino.test", "block")], "host string, verdict string"
        ),
    )
    blocked_df = reputation_df.filter("host_verdict = 'block'").select("host")
    assert_rows_equal(blocked_df, zip(["casino.test", *farms, *feeders]))


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_pages_df(spark, []), []).isEmpty()


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert_scalable(verdicts_df)
    expected = (
        spark.read.parquet(f"{sample_dir}/pages.parquet").select("page_id").collect()
    )
    assert_rows_equal(
        verdicts_df.filter("verdict IN ('allow', 'block')").select("page_id"), expected
    )
