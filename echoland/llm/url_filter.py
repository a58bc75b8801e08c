"""URL filtering based on rules and the host link graph, using only DataFrame operations.

A URL that matches a rule takes that rule's verdict. Rules also seed two personalised PageRanks
over the host graph: trust propagates forward from trusted hosts (Gyongyi, Garcia-Molina and
Pedersen, 2004), and distrust propagates backward from blocked hosts to the hosts that link to them
(Krishnan and Raj, 2006). Every other URL is classified by the two ranks of its host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.strings import extract_host, lower_ascii, extract_path
from echoland.operators.skew import salted_join
from echoland.storage.scratch import materialize

# Host name tokens that indicate gambling, adult, pill and spam sites.
SUSPECT_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LINKED_HOST = r"""<[aA]\s[^<>]*?(?i:href\s*=\s*["']?(?:https?:)?)//([^/?#"'\s<>]+)"""


class UrlRule(NamedTuple):
    """A rule that matches URLs by host, including subdomains, and by path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Rank propagation settings and the threshold for blocking a host.

    Each seed starts with rank 1, and each host splits a ``damping`` fraction of its incoming rank
    evenly among its neighbours. Iteration stops once the rank still to be propagated, summed over
    all hosts, is at most ``tolerance * least_distrust``, regardless of the number of seeds. A host
    is blocked if its distrust is at least ``least_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    least_distrust: float = 0.05

    def __post_init__(self):
        if not (
            0 < self.damping < 1 and self.tolerance > 0 and self.least_distrust > 0
        ):
            raise ValueError(
                f"ranks settle only with positive values and damping below 1: {self}"
            )

    def is_settled(self, residual: float) -> bool:
        """Return whether all future contributions of the residual rank sum to within tolerance."""
        return (
            residual * self.damping / (1 - self.damping)
            <= self.tolerance * self.least_distrust
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (the longest match, the first on a tie, or null), verdict, and
    the host's trust and distrust. A null URL, or one without ``://``, has an empty host and path
    and zero rank, and is allowed. Null html yields no links. Duplicate rows are preserved. Other
    input columns are ignored.

    A host is a trusted seed if the rules allow its root path, or allow more of its pages than they
    block. Otherwise it is a blocked seed if they block its root path or most of its pages, or if
    its name contains a suspect word. Hosts that appear only as link targets can also be seeds.
    """
    linked_hosts = F.transform(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST)), lower_ascii
    )
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        F.array_distinct(linked_hosts).alias("targets"),
    )
    urls = materialize(
        parsed.withColumn("ruling", _longest_matching_rule(rules)), "urls"
    )
    links = materialize(
        urls.select("host", F.explode("targets").alias("target"))
        .filter((F.col("host") != "") & (F.col("host") != F.col("target")))
        .distinct(),
        "host-links",
    )
    ranks = rank_hosts(
        links, _select_seed_hosts(urls, links, rules, suspect_words), propagation
    )

    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust >= propagation.least_distrust) & (distrust > trust)
    verdict = F.coalesce(
        "ruling.verdict", F.when(is_distrusted, "block").otherwise("allow")
    )
    return (
        salted_join(urls.drop("targets"), ranks, "host", F.struct("page_id", "path"))
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            "ruling.rule",
            verdict.alias("verdict"),
            trust,
            distrust,
        )
    )


def rank_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute trust and distrust for each host reached through the distinct (host, target) links.

    ``seeds`` has one (host, trusted) row per seed. Both ranks propagate in the same iterations.
    Rank at dangling nodes is not redistributed, which scales a PageRank by a constant.
    """
    directions = F.array(_edge(True, "host", "target"), _edge(False, "target", "host"))
    edges = links.select(F.inline(directions))
    weights = edges.groupBy("node").agg(
        (propagation.damping / F.count("*")).alias("share")
    )
    edges = materialize(salted_join(edges, weights, "node", "next"), "edges")

    initial = seeds.select(
        _node(F.col("trusted"), "host").alias("node"), F.lit(1.0).alias("rank")
    )
    deltas = [materialize(initial, "rank")]
    # Each delta sums to at most ``damping`` times the previous one, so no iteration cap is needed.
    while not propagation.is_settled(deltas[-1].agg(F.sum("rank")).first()[0] or 0):
        # Both sides are materialized, so Spark can split a high-degree node's edges across tasks.
        next_delta = (
            edges.join(deltas[-1], "node")
            .groupBy(F.col("next").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
        )
        deltas.append(materialize(next_delta, "rank"))

    def sum_rank(trusted: bool) -> Column:
        return F.sum(
            F.when(F.col("node.trusted") == trusted, F.col("rank")).otherwise(0.0)
        )

    by_host = reduce(DataFrame.unionByName, deltas).groupBy("node.host")
    return by_host.agg(sum_rank(True).alias("trust"), sum_rank(False).alias("distrust"))


def _node(trusted: Column, host: str) -> Column:
    return F.struct(trusted.alias("trusted"), F.col(host).alias("host"))


def _edge(trusted: bool, source: str, target: str) -> Column:
    is_trust = F.lit(trusted)
    return F.struct(
        _node(is_trust, source).alias("node"), _node(is_trust, target).alias("next")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule that matches the host and path."""

    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path).alias("rule")
        rule_struct = F.struct(name, F.lit(rule.verdict).alias("verdict"))
        return F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_match)


def _select_seed_hosts(
    urls: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str],
) -> DataFrame:
    verdict = F.col("ruling.verdict")
    pages = urls.filter(F.col("host") != "").select(
        "host", "ruling", F.lit(1).alias("page")
    )
    hosts = (
        pages.unionByName(
            links.select(F.col("target").alias("host")), allowMissingColumns=True
        )
        .groupBy("host")
        .agg(
            F.count("page").alias("pages"),
            F.count_if(verdict == "allow").alias("allowed"),
            F.count_if(verdict == "block").alias("blocked"),
        )
        .withColumn("path", F.lit("/"))
        .withColumn("ruling", _longest_matching_rule(rules))
    )
    words = F.array(*map(F.lit, suspect_words)).cast("array<string>")
    is_suspect = F.arrays_overlap(F.split("host", "[^a-z]+"), words)
    is_trusted = verdict.eqNullSafe("allow") | (F.col("allowed") > F.col("blocked"))
    is_blocked = (
        (verdict == "block") | (2 * F.col("blocked") > F.col("pages")) | is_suspect
    )
    return hosts.filter(is_trusted | is_blocked).select(
        "host", is_trusted.alias("trusted")
    )
