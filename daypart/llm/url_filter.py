"""Allow or block pages by URL rules, falling back to the host's reputation in the link graph.

Trust propagates forward along links from trusted hosts, since good sites link to good sites. Distrust propagates
backward from blocked hosts, since a site controls its outbound links but not its inbound ones. Both are personalised
PageRank: trust is a host's rank starting from the trusted hosts, and distrust is the blocked hosts' rank starting from
that host.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.llm.columns import let, sanitize_text
from daypart.operators.key_joins import ReusableLookup
from daypart.session import checkpoint_to_shared_dir

# A host whose name contains one of these words becomes a blocked seed.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """A URL rule matching a path prefix on a host and its subdomains. The ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    damping: float = 0.85,
    min_distrust: float = 0.05,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return the ID, ``host``, ``path``, ``rule`` and ``verdict`` of each page (``page_id``, ``url``, ``html``).

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is blocked when its
    host's ``distrust`` is at least ``min_distrust`` and exceeds its ``trust``. ``seeds`` (``host``, ``is_trusted``)
    defaults to the result of ``derive_seeds``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; null HTML has no links. Pages are
    never truncated. Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    linked_hosts = F.transform(
        F.regexp_extract_all(sanitize_text("html"), F.lit(_LINK_PATTERN), 1),
        _ascii_lower,
    )
    parsed_pages = checkpoint_to_shared_dir(
        pages.select(
            "page_id",
            F.inline(F.array(_match_url_rule(rules))),
            F.array_distinct(linked_hosts).alias("targets"),
        )
    )
    edges = parsed_pages.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    ).filter("source != ''")
    scores = propagate_trust(
        edges,
        derive_seeds(parsed_pages) if seeds is None else seeds,
        damping,
        tolerance,
    )
    scored_pages = (
        ReusableLookup(scores, ["host"])
        .join(parsed_pages, "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    is_suspect = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_suspect, "block").otherwise("allow"))
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def derive_seeds(pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Derive seed hosts from pages with a ``host`` and a nullable rule ``verdict``.

    A host is blocked if its name contains one of ``spam_words`` or rules block most of its pages. Otherwise it is
    trusted if rules allow more of its pages than they block.
    """
    allowed_count, blocked_count = (
        F.count_if(F.col("verdict") == verdict) for verdict in ("allow", "block")
    )
    is_spam = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(spam_words)))
    is_trusted = F.when(is_spam | (2 * blocked_count > F.count("*")), False).when(
        allowed_count > blocked_count, True
    )
    return (
        pages.filter("host != ''")
        .groupBy("host")
        .agg(is_trusted.alias("is_trusted"))
        .dropna()
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` reachable from ``seeds`` via ``edges`` (``source``, ``target``).

    Each seed starts with a mass of 1, and a host's score is ``1 - damping`` times the mass it receives. In both
    directions, an edge's weight is ``damping`` divided by its source's out-degree. A host therefore splits its trust
    among the hosts it links to and inherits their mean distrust, regardless of their in-degree.

    Iteration stops when the total mass propagated in a step is at most ``tolerance``, which bounds the error of every
    score. Edge weights are precomputed, so each iteration is one join, salted for hubs, and one aggregation.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Scores settle only with a damping from 0 to below 1 and a positive tolerance."
        )
    bidirectional_edges = F.array(
        F.struct(
            F.lit(True).alias("is_trusted"),
            F.col("source").alias("host"),
            F.col("target").alias("neighbour"),
        ),
        F.struct(
            F.lit(False).alias("is_trusted"),
            F.col("target").alias("host"),
            F.col("source").alias("neighbour"),
        ),
    )
    join_key = ["host", "is_trusted"]
    distinct_edges = checkpoint_to_shared_dir(
        edges.filter("source != target").select("source", "target").distinct()
    )
    weights = ReusableLookup(
        distinct_edges.groupBy("source").agg((damping / F.count("*")).alias("share")),
        ["source"],
    )
    weighted_edges = checkpoint_to_shared_dir(
        weights.join(distinct_edges, "inner").select(
            F.inline(bidirectional_edges), "share"
        )
    )

    frontier = ReusableLookup(
        seeds.select(join_key).dropna().distinct().withColumn("mass", F.lit(1.0)),
        join_key,
    )
    contributions = [frontier.rows]
    while (frontier.rows.agg(F.sum("mass")).first()[0] or 0) > tolerance:
        by_receiver = frontier.join(weighted_edges, "inner").groupBy(
            F.col("neighbour").alias("host"), "is_trusted"
        )
        frontier = ReusableLookup(
            by_receiver.agg(F.sum(F.col("mass") * F.col("share")).alias("mass")),
            join_key,
        )
        contributions.append(frontier.rows)

    def compute_score(condition: Column) -> Column:
        return (1 - damping) * F.sum(F.when(condition, F.col("mass")).otherwise(0.0))

    by_host = reduce(DataFrame.unionByName, contributions).groupBy("host")
    return by_host.agg(
        compute_score(F.col("is_trusted")).alias("trust"),
        compute_score(~F.col("is_trusted")).alias("distrust"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_url_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the URL's ``host`` and ``path``, and the longest matching ``rule`` with its ``verdict``."""

    def apply_rules(url: Column) -> Column:
        def build_result(rule: str | None, verdict: str | None) -> Column:
            values = {"rule": rule, "verdict": verdict}
            rule_fields = (
                F.lit(value).cast("string").alias(name)
                for name, value in values.items()
            )
            return F.struct(
                url.host.alias("host"), url.path.alias("path"), *rule_fields
            )

        def matches(rule: Rule) -> Column:
            return (
                (url.host == rule.host) | url.host.endswith(f".{rule.host}")
            ) & url.path.startswith(rule.path)

        longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        results = (
            F.when(matches(rule), build_result(rule.host + rule.path, rule.verdict))
            for rule in longest_first
        )
        return F.coalesce(*results, build_result(None, None))

    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return let(
        F.struct(_ascii_lower(host).alias("host"), path.alias("path")), apply_rules
    )
