import random
from collections import defaultdict

import pytest

from daypart.operators.components import connected_components
from daypart.plans.audience import households, queries
from tests import brute_force
from tests.support import (
    NO_COALESCING,
    assert_rows_equal,
    collect_dicts,
    get_executed_plan,
    make_df,
    read_table,
    settings,
)


def random_edges():
    rng = random.Random(5)
    return [(rng.randrange(1500), rng.randrange(1500)) for _ in range(900)]


@pytest.mark.parametrize(
    "pairs",
    [[(n, n + 1) for n in range(3000)], [(0, n) for n in range(2000)], random_edges()],
    ids=["chain", "star", "random"],
)
def test_connected_components_across_partitions(spark, pairs):
    edges = [(f"{a:05}", f"{b:05}") for a, b in pairs]
    with settings(spark, NO_COALESCING):
        rows = collect_dicts(
            connected_components(make_df(spark, "a string, b string", edges))
        )
    actual = defaultdict(set)
    for row in rows:
        actual[row["component"]].add(row["node"])
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert len(rows) == len(expected)
    assert all(
        members == expected[component_id] for component_id, members in actual.items()
    )


@pytest.mark.parametrize("max_logins", [2, 10])
def test_shared_address_groups_match_all_pairs_reference(spark, data_dir, max_logins):
    rows = [
        row
        for row in read_table(data_dir, "landed_logs")
        if row["user_login"] is not None
    ]
    logins_by_ip = defaultdict(set)
    for row in rows:
        if brute_force.address_number(row["ip_address"]) is not None:
            logins_by_ip[row["ip_address"]].add(row["user_login"])
    edges = [
        (a, b)
        for logins in logins_by_ip.values()
        if len(logins) <= max_logins
        for a in logins
        for b in logins
    ]
    groups = brute_force.components({row["user_login"] for row in rows}, edges)
    expected = [(login, min(group), len(group)) for login, group in groups.items()]
    assert_rows_equal(
        queries.shared_address_groups(spark, data_dir, max_logins), expected
    )


def test_addresses_exceeding_max_logins_are_excluded(spark):
    login_ip_pairs = [
        (f"{n}-{i}", f"10.0.0.{n}") for n in (10, 11, 200) for i in range(n)
    ]
    edges_df = households.build_shared_address_edges(
        make_df(spark, "user_login string, ip_address string", login_ip_pairs), 10
    )
    assert_rows_equal(edges_df, [(f"10-{i}", "10-0") for i in range(1, 10)])
    assert ", 11, Partial" in get_executed_plan(edges_df)
