import numpy as np
import pytest

from echoland.literals import literal_table
from echoland.llm.queries import URL_RULES
from echoland.llm.url_filter import PropagationConfig, classify_urls, rank_hosts
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows, to_tuples

# All URLs here are made up for the tests.
URL_CASES = {
    "https://A.Example.NET/en/x?q#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "https://a.example.net/EN/x": ("a.example.net", "/EN/x", "net/", "block"),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://example.net?/en/": ("example.net", "", None, "block"),
    "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://org/fr/://net/": ("org", "/fr/://net/", "org/fr/", "allow"),
    "http://É.test:80/a\nb": ("É.test:80", "/a\nb", None, "allow"),
    "http://big-casino.test/": ("big-casino.test", "/", None, "block"),
    "http://alphabets.test/": ("alphabets.test", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id or None, url, None) for page_id, url in enumerate(URL_CASES)] * 2
    classified_df = classify_urls(pages(spark, rows), URL_RULES).drop(
        "trust", "distrust"
    )
    assert_same_rows(
        classified_df, [(page_id, *URL_CASES[url]) for page_id, url, _ in rows]
    )


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    links = {
        "farm.test/": ["https://bad.example.net/x"],
        "feeder.test/": ["//FARM.test"],
        "bad.example.net/": ["http://victim.test"],
        "victim.test/": ["/about", "http://victim.test/"],
        "good.example.org/fr/": ["http://vouched.test"],
        "vouched.test/": ["http://bad.example.net"],
        "careless.test/": ["http://uncrawled.example.net"],
    }
    rows = [
        (
            1,
            f"http://{url}",
            "<a " * 50_000 + "".join(f"<A id=1 HREF='{href}'>" for href in targets),
        )
        for url, targets in links.items()
    ]
    blocked = (
        classify_urls(pages(spark, rows), URL_RULES)
        .filter("verdict = 'block'")
        .collect()
    )
    assert {row.host for row in blocked} == {
        "bad.example.net",
        "farm.test",
        "feeder.test",
        "careless.test",
    }


def test_isolated_seeds_do_not_affect_verdicts_or_ranks(spark):
    chain = [
        (1, "http://farm.test/", "<a href='http://bad.example.net'>"),
        (2, "http://feeder.test/", "<a href='http://farm.test'>"),
    ]
    isolated_seeds = [(3, f"http://host{n}.example.net/", "") for n in range(300)]
    baseline_df = classify_urls(pages(spark, chain), URL_RULES)
    result_df = classify_urls(pages(spark, chain + isolated_seeds), URL_RULES).filter(
        "page_id < 3"
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(1, "block"), (2, "block")]
    )
    assert_same_rows(result_df, to_tuples(baseline_df))


def test_cycle_converges_within_tolerance_with_many_seeds(spark):
    seeds = [(str(host), False) for host in range(300)]
    ranks_df = rank_hosts(
        literal_table(spark, [("0", "a"), ("a", "0")], "host string, target string"),
        literal_table(spark, seeds, "host string, trusted boolean"),
        PropagationConfig(damping=0.5),
    )
    distrust = dict(to_tuples(ranks_df.select("host", "distrust")))
    assert abs(distrust["0"] - 4 / 3) + abs(distrust["a"] - 2 / 3) <= 0.01 * 0.05


@pytest.mark.parametrize(
    "setting", [{"damping": 1}, {"tolerance": 0}, {"least_distrust": 0}]
)
def test_rejects_config_that_cannot_converge(setting):
    with pytest.raises(ValueError, match="settle"):
        PropagationConfig(**setting)


def test_ranks_solve_pagerank_equations(spark):
    adjacency = np.random.default_rng(0).random((40, 40)) < 0.06
    adjacency[::3, 0] = True
    links = [(str(host), str(target)) for host, target in zip(*np.nonzero(adjacency))]
    seeds = [("1", True), ("2", True), ("0", False)]
    ranks_df = rank_hosts(
        literal_table(spark, links, "host string, target string"),
        literal_table(spark, seeds, "host string, trusted boolean"),
        PropagationConfig(damping=0.5, tolerance=1e-3),
    )
    actual = np.zeros((40, 2))
    for host, *scores in to_tuples(ranks_df):
        actual[int(host)] = scores

    def solve_pagerank(edges: np.ndarray, seed_ids: list[int]) -> np.ndarray:
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(40) - 0.5 * transitions.T, np.isin(np.arange(40), seed_ids)
        )

    expected = np.column_stack(
        [solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [0])]
    )
    assert np.abs(actual - expected).sum() < 3e-3


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(pages(spark, []), URL_RULES).isEmpty()
    assert (
        classify_urls(pages(spark, [(1, "a://spam/", "")]), [], []).first().verdict
        == "allow"
    )
