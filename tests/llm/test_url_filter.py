import random

import numpy as np
import pytest

from daypart.llm import queries
from daypart.llm.url_filter import filter_urls, propagate_trust
from tests.llm.corpus import collect_sorted
from tests.support import NO_BROADCASTS, make_df, read_table, settings

PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.example.net/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "HTTP://Example.NET/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://other.net": ("other.net", "", None, "allow"),
        "http://planet/#/fr/": ("planet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "http://casino.org/fr/http://a.net/": (
            "casino.org",
            "/fr/http://a.net/",
            "org/fr/",
            "allow",
        ),
        "http://casino.org?/fr/": ("casino.org", "", None, "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_df(
        spark, PAGE_SCHEMA, [(n, url, None) for n, url in enumerate(cases)] * 2
    )
    pages_with_conflicting_columns = pages.selectExpr(
        "*", "1 host", "2 verdict", "3 targets"
    )
    rows = collect_sorted(
        filter_urls(pages_with_conflicting_columns, queries.URL_RULES), "page_id"
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows[::2]
    ] == list(cases.values())
    assert rows[::2] == rows[1::2]


def test_distrust_propagates_backward_and_trust_forward(spark):
    # Synthetic link graph: each site maps to the hosts it links to.
    links = {
        "casino.com/": ["victim.com"],
        "feeder.com/": ["Casino.com", "feeder.com"],
        "backer.com/": ["feeder.com"],
        "victim.com/": [],
        "library.org/fr/": ["news.com"],
        "news.com/": ["casino.com", "victim.com"],
    }
    rows = [
        (
            n,
            f"https://{url}",
            "x" * 100_000 + "".join(f"<A class=x href='//{host}/p'>" for host in hosts),
        )
        for n, (url, hosts) in enumerate(links.items())
    ]
    result = filter_urls(make_df(spark, PAGE_SCHEMA, rows), queries.URL_RULES).filter(
        "verdict = 'block'"
    )
    assert {row.host for row in result.collect()} == {
        "casino.com",
        "feeder.com",
        "backer.com",
    }


@pytest.mark.parametrize(
    "feeders, target",
    [(2, "casino"), (3, "casino"), (20_000, "casino"), (20_000, "relay")],
)
def test_blocks_link_farm_regardless_of_size(spark, feeders, target):
    # Synthetic link graph: each site maps to the hosts it links to.
    links = {
        "casino": [],
        "relay": ["casino"],
        "directory": ["casino", "news", "maps", "weather"],
    }
    links |= {f"feeder{n}": [target] for n in range(feeders)}
    rows = [
        (
            n,
            f"https://{name}.com/",
            "".join(f"<a href='//{outlink}.com/'>" for outlink in outlinks),
        )
        for n, (name, outlinks) in enumerate(links.items())
    ]
    result_rows = collect_sorted(
        filter_urls(make_df(spark, PAGE_SCHEMA, rows), []), "page_id"
    )
    assert len(result_rows) == len(rows)
    assert [row["host"] for row in result_rows if row["verdict"] != "block"] == [
        "directory.com"
    ]


def test_scores_match_exact_pagerank_solution(spark):
    rng, size, damping = random.Random(0), 30, 0.3
    pairs = [
        (rng.randrange(size), rng.choice([0, rng.randrange(size)])) for _ in range(120)
    ]
    edges = make_df(
        spark,
        "source string, target string",
        [(str(a), str(b)) for a, b in pairs] + [(None, "1")],
    )
    seeds = make_df(
        spark,
        "host string, is_trusted boolean",
        [("1", True), ("2", True), ("2", True), ("0", False)],
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(edges, seeds, damping, tolerance=1e-3).collect()
    }

    adjacency = np.zeros((size, size))
    adjacency[tuple(zip(*pairs))] = 1
    np.fill_diagonal(adjacency, 0)
    weights = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    for name, transition, seed_ids in (
        ("trust", weights.T, [1, 2]),
        ("distrust", weights, [0]),
    ):
        expected = np.linalg.solve(
            np.eye(size) - damping * transition,
            (1 - damping) * np.isin(range(size), seed_ids),
        )
        assert [
            scores[n][name] if n in scores else 0 for n in range(size)
        ] == pytest.approx(expected, abs=1e-3)


def test_hub_propagates_full_distrust_without_broadcast_joins(spark):
    edges = spark.range(20_000).selectExpr("string(id) AS source", "'hub' AS target")
    seeds = make_df(spark, "host string, is_trusted boolean", [("hub", False)])
    with settings(spark, NO_BROADCASTS):
        scores = {
            row.host: row.distrust
            for row in propagate_trust(edges, seeds, damping=0.8).collect()
        }
    assert scores.pop("hub") == pytest.approx(0.2)
    assert list(scores.values()) == pytest.approx([0.2 * 0.8] * 20_000)


@pytest.mark.parametrize(
    "name, ends", [("trust", ("source", "target")), ("distrust", ("target", "source"))]
)
def test_host_two_hops_from_hub_gets_exact_score(spark, name, ends):
    neighbors = spark.range(20_000).selectExpr("string(id) AS host")
    edges = (
        neighbors.selectExpr("'hub'", "host")
        .union(neighbors.selectExpr("host", "'behind'"))
        .toDF(*ends)
    )
    seeds = make_df(
        spark, "host string, is_trusted boolean", [("hub", name == "trust")]
    )
    scores = {row.host: row[name] for row in propagate_trust(edges, seeds).collect()}
    assert scores.get("behind", 0) == pytest.approx(0.15 * 0.85**2)


@pytest.mark.parametrize("unending", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_convergent_settings(spark, unending):
    with pytest.raises(ValueError, match="settle"):
        filter_urls(make_df(spark, PAGE_SCHEMA, []), [], **unending)


def test_query_classifies_every_page(spark, corpus_dir):
    rows = collect_sorted(queries.url_filter(spark, corpus_dir), "page_id")
    assert [row["page_id"] for row in rows] == sorted(
        page["page_id"] for page in read_table(corpus_dir, "pages")
    )
    assert {row["verdict"] for row in rows} == {"allow", "block"}


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_df(spark, PAGE_SCHEMA, []), []).count() == 0
