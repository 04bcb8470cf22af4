"""Tests for imputing locations of events with no geolocation match. All logins, IPs and locations are synthetic."""

from datetime import timedelta

import pytest

from daypart.definitions import read_query_sql
from daypart.plans.enrichment.queries import recover_unlocated_events
from tests.support import (
    NO_BROADCASTS,
    NO_COALESCING,
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_exchange_metrics,
    landed,
    settings,
    write_tables,
)


def make_ip_location(first_octet, city, region=None, timezone="UTC"):
    bounds = {
        "start_ip_int": first_octet << 24,
        "end_ip_int": ((first_octet + 1) << 24) - 1,
    }
    return {**bounds, "city": city, "region": region, "timezone": timezone}


def make_events_per_minute(login, addresses, event="login"):
    start = at("2024-12-01 10:00")
    return [
        landed(login, str(start + timedelta(minutes=n)), event, address)
        for n, address in enumerate(addresses)
    ]


@pytest.fixture(
    params=[{}, NO_BROADCASTS | NO_COALESCING], ids=["broadcast", "shuffled"]
)
def either_join(spark, request):
    with settings(spark, request.param):
        yield


@pytest.mark.usefixtures("either_join")
def test_handles_ties_nulls_and_duplicates(spark, tmp_path):
    ranges = [
        make_ip_location(10, None),
        make_ip_location(11, "alta"),
        make_ip_location(12, "Alta"),
        make_ip_location(13, "Oslo", timezone="Nowhere"),
    ]
    ranges += [
        make_ip_location(14, "Alta", "Troms"),
        make_ip_location(14, "Alta", "Troms"),
        make_ip_location(14, "Bodo"),
    ]
    events = [
        landed("tied", address=f"{octet}.0.0.1") for octet in (10, 11, 12, 13, 14)
    ]
    events += [
        landed("tied", "2024-12-01 09:59", address=None),
        *[landed("tied", "2025-01-01", None, "::1")] * 2,
    ]
    events += [
        landed(""),
        landed("", address=""),
        landed(None, address=None),
        landed("tied", None, address=None),
    ]
    result = recover_unlocated_events(
        spark, write_tables(tmp_path, landed_logs=events, ip_locations=ranges)
    )
    sighted_utc = at("2024-12-01 10:00")
    assert_rows_equal(
        result.select(
            "user_login",
            "user_event",
            "ip_address",
            "sighted_utc",
            "city",
            "region",
            "gamer_ltz_name",
        ),
        [
            ("tied", "login", None, None, None, None, None),
            ("tied", "login", "13.0.0.1", sighted_utc, "Alta", "Troms", "UTC"),
            *[("tied", None, "::1", sighted_utc, "Alta", "Troms", "UTC")] * 2,
            ("", "login", "", sighted_utc, None, None, "UTC"),
        ],
    )


def test_empty_ip_lookup_returns_all_events_without_location(spark, tmp_path):
    result = recover_unlocated_events(
        spark, write_tables(tmp_path, landed_logs=[landed("moth")] * 2)
    )
    assert_rows_equal(
        result.select("user_login", "ip_address", "sighted_utc"),
        [("moth", "10.0.0.1", None)] * 2,
    )


def test_event_and_location_strings_of_geolocated_events_are_not_shuffled(
    spark, tmp_path_factory
):
    def measure_shuffle_bytes(text):
        events = [
            *make_events_per_minute("moth", ["10.0.0.1"] * 50, text),
            landed("moth", address=None),
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("texts"),
            landed_logs=events,
            ip_locations=[make_ip_location(10, text)],
        )
        return sum(
            shuffle.raw_bytes
            for shuffle in get_exchange_metrics(
                recover_unlocated_events(spark, data_dir)
            )
        )

    assert 0 < measure_shuffle_bytes("x") == measure_shuffle_bytes("x" * 1000)


@pytest.mark.parametrize("busy_events", [0, 8000])
def test_non_skewed_logins_are_shuffled_once(spark, tmp_path, busy_events):
    events = [
        landed(f"moth{n}", address=address)
        for n in range(500)
        for address in ("10.0.0.1", None)
    ]
    events += [landed("guest")] * busy_events
    data_dir = write_tables(
        tmp_path, landed_logs=events, ip_locations=[make_ip_location(10, "Alta")]
    )
    shuffled_rows = sum(
        shuffle.rows
        for shuffle in get_exchange_metrics(recover_unlocated_events(spark, data_dir))
    )
    assert len(events) <= shuffled_rows < len(events) + 10


@pytest.mark.usefixtures("either_join")
def test_skewed_login_location_is_forward_filled_across_time_slices(spark, tmp_path):
    addresses = [f"{10 + n % 3}.0.0.1" if n % 47 == 20 else None for n in range(8000)]
    events = make_events_per_minute("guest", addresses) + make_events_per_minute(
        "moth", addresses[5:200]
    )
    ranges = [
        make_ip_location(10, "Oslo"),
        make_ip_location(11, None),
        make_ip_location(12, "Alta", timezone="Europe/Oslo"),
    ]
    data_dir = write_tables(tmp_path, landed_logs=events, ip_locations=ranges)
    assert_matches_sql(
        recover_unlocated_events(spark, data_dir),
        read_query_sql(recover_unlocated_events),
        data_dir,
    )
