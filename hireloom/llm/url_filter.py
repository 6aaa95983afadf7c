"""Allow or block URLs by explicit rules and, where none fits, by the company that the host keeps.

Trust flows along links from trusted hosts, and distrust against links from blocked ones, each as a
personalised PageRank (Gyöngyi et al., 2004; Krishnan and Raj, 2006). It is all built-in functions.

Distrust is shared among all who link to a host, so a crowd could thin it out. Each host therefore
also has an exposure, which depends only on where its own links lead: it gets in full what a blocked
seed that it links to passes on, and the mean of what its targets pass on of their exposure.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from hireloom.functions.columns import is_true
from hireloom.operators.joins import lookup_join
from hireloom.sources.scratch import materialize, temporary_folder

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# The host of an absolute link, unless the page marks the link as no endorsement.
LINKED_HOST = (
    r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*["']?"""
    r"""(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Words in a host's name that mark gambling, pornography, advertising and spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)


class UrlRule(NamedTuple):
    """A `verdict` on the URLs of a `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """How reputation spreads. Every seed starts with a mass of 1, however large the graph is.

    Attributes:
        damping: The share of its mass that a host passes on.
        tolerance: Spreading ends once a pass brings no host this much.
        min_distrust: A host is blocked from this much distrust or exposure on, unless it has as
            much trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "Spreading ends only with a damping below 1 and a positive tolerance"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Each row's `page_id`, `host`, `path`, `rule` and `verdict`, and its host's reputation.

    The longest rule that fits the `url` decides, and of equally long ones a block. Otherwise the
    `host_verdict` does, from the links in the `html` of all pages. `seeds` gives hosts with their
    known `verdict`; by default they are those of `seed_hosts`.

    A null URL, or one without `://`, has an empty host and path and is allowed. A null or empty
    page has no links. Every row is judged, also with a null or repeated id, and a repeated link
    counts once. Other columns are ignored, and an empty table gives no rows.
    """
    ruled = apply_rules(pages, rules)
    seeds = find_seed_hosts(ruled) if seeds is None else seeds
    hosts = materialize(
        compute_host_reputation(extract_host_links(pages), seeds, propagation),
        "reputation",
    )
    judged = lookup_join(ruled, hosts, "host")
    judged = judged.fillna({"trust": 0.0, "distrust": 0.0, "host_verdict": ALLOW})
    return judged.withColumn("verdict", coalesce("verdict", "host_verdict"))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Each page's `host` and `path`, and the deciding `rule` with its `verdict`, or nulls."""
    host, path = col("host"), col("path")
    decision = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK)
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        outcome = struct(name.alias("rule"), verdict.alias("verdict"))
        decision = when(fits, outcome).otherwise(decision)
    split = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    return split.withColumn("decision", decision).select(*split.columns, "decision.*")


def find_seed_hosts(
    ruled: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """The hosts with a blocked word in their name, or one rule verdict on most of their pages."""

    def mostly(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    words = lit(list(blocked_words)).cast("array<string>")
    ill_named = arrays_overlap(F.split("host", "[^a-z]+"), words)
    verdict = when(ill_named | mostly(BLOCK), BLOCK).when(mostly(ALLOW), ALLOW)
    hosts = (
        ruled.filter(col("host") != "").groupBy("host").agg(verdict.alias("verdict"))
    )
    return hosts.dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """The distinct links from a `source` host to another, its `target`."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST)))
    links = pages.select(_host().alias("source"), explode(targets).alias("target"))
    links = links.withColumn("target", _lower(col("target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """The `trust`, `distrust` and `host_verdict` of every host that is, or is reached from, a seed.

    A seed keeps its own verdict, and is blocked if it has both.
    """
    damping = propagation.damping
    verdict = col("verdict")
    seeds = seeds.select("host", "verdict").dropna().distinct()
    with temporary_folder(links.sparkSession, "link-graph") as folder:
        channels = materialize(
            _propagation_edges(materialize(links, "links", folder)), "channels", folder
        )
        start = lit(1.0 - damping)
        wave = seeds.withColumns(
            {"mass": start, "exposure": when(verdict == BLOCK, start)}
        )
        wave = materialize(wave, "seeds", folder)
        waves = [wave.withColumn("is_seed", lit(True))]
        while not wave.filter(
            greatest("mass", "exposure") >= propagation.tolerance
        ).isEmpty():
            exposure = col("exposure") / (col("senders") if len(waves) > 1 else 1)
            passed = (
                lookup_join(channels, wave, ["host", "verdict"], "inner")
                .groupBy(col("receiver").alias("host"), "verdict")
                .agg(
                    (damping * F.sum(col("mass") / col("receivers"))).alias("mass"),
                    (damping * F.sum(exposure)).alias("exposure"),
                )
            )
            wave = materialize(passed, "wave", folder)
            waves.append(wave.withColumn("is_seed", lit(False)))

        received = reduce(DataFrame.unionByName, waves).groupBy("host")
        totals = received.agg(
            F.sum(when(verdict == ALLOW, col("mass")).otherwise(0.0)).alias("trust"),
            F.sum(when(verdict == BLOCK, col("mass")).otherwise(0.0)).alias("distrust"),
            F.sum("exposure").alias("exposure"),
            bool_or(when(col("is_seed"), verdict == BLOCK)).alias("blocked_seed"),
        )
        totals = materialize(totals, "host-ranks")

    suspicion = greatest("distrust", "exposure")
    tainted = (suspicion >= propagation.min_distrust) & (suspicion > col("trust"))
    outcome = when(is_true(coalesce("blocked_seed", tainted)), BLOCK).otherwise(ALLOW)
    return totals.select("host", "trust", "distrust", outcome.alias("host_verdict"))


def _propagation_edges(links: DataFrame) -> DataFrame:
    """Where each host's mass of each verdict goes, and among how many `receivers` it is shared.

    `senders` is the number of hosts from which that receiver can get such mass.
    """
    forward = links.select("source", lit(ALLOW), "target")
    backward = links.select("target", lit(BLOCK), "source")
    channels = forward.union(backward).toDF("host", "verdict", "receiver")
    degrees = channels.groupBy("host", "verdict").agg(count("*").alias("receivers"))
    sources = channels.groupBy("receiver", "verdict").agg(count("*").alias("senders"))
    channels = lookup_join(channels, degrees, ["host", "verdict"], "inner")
    return lookup_join(channels, sources, ["receiver", "verdict"], "inner")


def _host() -> Column:
    return _lower(_url_part(1))


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, group)


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
