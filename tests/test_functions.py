import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypart.functions import clock, ip
from tests import brute_force
from tests.odd_tables import INVALID_ADDRESSES, VALID_ADDRESSES
from tests.support import at, evaluate_expression, instant

ADDRESS_LIKE = st.one_of(
    st.ip_addresses().map(str),
    st.lists(st.text("0123456789", max_size=4), min_size=3, max_size=5).map(".".join),
    st.text("0125. \n+-", max_size=12),
)


@given(st.lists(ADDRESS_LIKE, min_size=50, max_size=100))
@settings(max_examples=10, deadline=None, database=None)
def test_ip_to_int_matches_standard_library(spark, addresses):
    assert evaluate_expression(
        spark, "string", addresses, ip.ip_to_int("value")
    ) == list(map(brute_force.address_number, addresses))


def test_sql_functions_match_column_functions(spark):
    addresses = (
        VALID_ADDRESSES
        + INVALID_ADDRESSES
        + ["9223372036854775807.9223372036854775807.1.1"]
    )
    expected_ints = [brute_force.address_number(address) for address in addresses]
    expected_join_keys = [
        None if ip_int is None else ip_int // 65536 for ip_int in expected_ints
    ]
    ip.register_ip_functions(spark)
    for expression in (ip.ip_to_int("value"), F.expr("ip_to_int(value)")):
        assert (
            evaluate_expression(spark, "string", addresses, expression) == expected_ints
        )
    for expression in (ip.ip_to_join_key("value"), F.expr("ip_to_join_key(value)")):
        assert (
            evaluate_expression(spark, "string", addresses, expression)
            == expected_join_keys
        )


def test_parse_ip(spark):
    parsed = evaluate_expression(
        spark, "string", ["255.255.255.255", "::1"], ip.parse_ip("value")
    )
    assert parsed == [
        {"host": "255.255.255.255", "family": 4, "ipv4": 4294967295},
        None,
    ]


def test_parse_event_time_drops_offset_and_returns_null_for_invalid_input(spark):
    cases = {
        "2024-03-01T10:00:00Z": at("2024-03-01 10:00"),
        "2024-03-01T10:00:00+05:00": at("2024-03-01 10:00"),
        "2024-03-10 02:30:00.123456": at("2024-03-10 02:30:00.123456"),
        "2024-02-29 00:00:00.5-08:00": at("2024-02-29 00:00:00.5"),
        "2023-02-29 00:00:00": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 23:59:60": None,
        "0000-01-01 00:00:00": None,
        "2024-03-01 10:00:00.": None,
        "2024-03-01 10:00:00+0500": None,
        " 2024-03-01 10:00:00": None,
        "2024-03-01 10:00:00\n": None,
        "2024-3-1 10:00:00": None,
        "1727000000": None,
    }
    assert evaluate_expression(
        spark, "string", cases, clock.parse_event_time("value")
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("zone", "utc", "local"),
    [
        ("America/Denver", "2024-03-10 08:59:59", "2024-03-10 01:59:59"),
        ("America/Denver", "2024-03-10 09:00:00", "2024-03-10 03:00:00"),
        ("America/Denver", "2024-11-03 07:30", "2024-11-03 01:30"),
        ("America/Denver", "2024-11-03 08:30", "2024-11-03 01:30"),
        ("Asia/Kathmandu", "2024-01-01 00:15", "2024-01-01 06:00"),
        ("Pacific/Funafuti", "2024-01-01 12:00", "2024-01-02 00:00"),
        ("ROC", "2024-01-01 00:00", "2024-01-01 08:00"),
    ],
)
def test_local_time(spark, zone, utc, local):
    assert evaluate_expression(
        spark, "timestamp_ntz", [at(utc)], clock.local_time("value", F.lit(zone))
    ) == [at(local)]


def test_try_local_time_converts_only_known_zones(spark):
    unknown_zones = [
        None,
        "",
        "utc",
        "america/denver",
        "UTC ",
        "+05:00",
        "GMT+5",
        "PST",
        "Z",
        "SystemV/EST5",
    ]
    noon = F.lit("2024-06-01 12:00:00").cast("timestamp_ntz")
    is_converted = clock.try_local_time(noon, "value").isNotNull()
    assert all(evaluate_expression(spark, "string", clock.known_zones(), is_converted))
    assert not any(evaluate_expression(spark, "string", unknown_zones, is_converted))


def test_to_utc_ntz_is_unambiguous_during_session_zone_dst_overlap(spark):
    timestamps = ["2024-11-03 07:30", "2024-11-03 08:30", "1969-12-31 23:59:59.999999"]
    assert evaluate_expression(
        spark, "timestamp", map(instant, timestamps), clock.to_utc_ntz("value")
    ) == list(map(at, timestamps))


def test_timestamp_arithmetic_ignores_session_zone_dst_gap(spark):
    def evaluate_in_dst_gap(expression):
        return evaluate_expression(
            spark, "timestamp_ntz", [at("2024-03-10 02:30:00.5")], expression
        )[0]

    four_am = F.lit("2024-03-10 04:00:00").cast("timestamp_ntz")
    assert evaluate_in_dst_gap(clock.start_of_hour("value")) == at("2024-03-10 02:00")
    assert evaluate_in_dst_gap(clock.start_of_week("value")) == at("2024-03-04").date()
    assert evaluate_in_dst_gap(clock.seconds_between("value", four_am)) == 5399
    assert evaluate_in_dst_gap(clock.seconds_between(four_am, "value")) == -5400
