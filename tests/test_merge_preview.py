"""Tests for the merge preview (dry run). All logins and IP addresses are synthetic."""

from datetime import date

import pytest

from daypart.plans.refresh.queries import merge_preview
from tests.support import (
    assert_rows_equal,
    at,
    get_exchange_metrics,
    landed,
    write_tables,
)


def stored(login, event_time="2024-12-01 10:00", event="login"):
    return {
        "gamer_name": login,
        "game_event_utc": event_time and at(event_time),
        "game_event_name": event,
    }


@pytest.fixture
def preview(spark, tmp_path):
    def run_preview(source, target):
        ip_ranges = [
            {
                "start_ip_int": 10 << 24,
                "end_ip_int": (11 << 24) - 1,
                "timezone": "Asia/Tokyo",
            }
        ]
        hour_labels = [(hour, "any") for hour in range(24)]
        data_dir = write_tables(
            tmp_path,
            landed_logs=source,
            logs_enhanced=target,
            ip_locations=ip_ranges,
            time_of_day_lu=hour_labels,
        )
        return merge_preview(spark, data_dir)

    return run_preview


def test_handles_null_keys_duplicates_and_day_boundaries(preview):
    day_end = "2024-12-01 23:59:59.999999"
    day_start = "2024-12-03 00:00"
    source = [
        *[landed("moth", day_end)] * 2,
        *[landed("otter")] * 3,
        landed("moth", day_start),
    ]
    source += [*[landed(None)] * 2, landed("moth", event=None), landed("moth", None)]
    source += [
        landed("moth", "2024-12-04", address=None),
        landed(None, "1969-12-31 23:59"),
    ]
    target = [
        *[stored("moth", day_end)] * 3,
        stored("moth", day_start),
        stored("moth", "2024-12-02"),
        stored("Otter"),
    ]
    target += [
        stored(None),
        stored("moth", event=None),
        stored("moth", None),
        stored("moth", "2024-12-04"),
    ]
    assert_rows_equal(
        preview(source, target),
        [
            (date(1969, 12, 31), 1, 1, 0, 0, 0, 0),
            (date(2024, 12, 1), 8, 3, 2, 3, 1, 3),
            (date(2024, 12, 3), 1, 0, 1, 0, 0, 1),
        ],
    )


def test_composite_keys_with_same_concatenation_do_not_collide(preview):
    texts = ["", "1:a:1", "1" * 12, "\u661f\0:"]
    pairs = [
        (text[:split_index], text[split_index:])
        for text in texts
        for split_index in range(len(text) + 1)
    ]
    source = [landed(login, event=event) for event, login in pairs]
    target = [stored(login, event=event) for event, login in pairs[::2]]
    assert_rows_equal(
        preview(source, target), [(date(2024, 12, 1), 24, 0, 12, 12, 0, 12)]
    )


def test_empty_source_returns_no_rows(preview):
    assert_rows_equal(preview([], [stored("moth")]), [])


def test_target_rows_outside_source_dates_are_not_shuffled(preview):
    source = [
        landed("moth", f"{day} 10:{minute:02}")
        for day in ("2021-01-01", "2024-12-01")
        for minute in range(10)
    ]
    result_df = preview(
        source,
        [stored("moth"), *(stored(f"otter{n}", "2024-06-01") for n in range(500))],
    )
    assert (
        max(shuffle.rows for shuffle in get_exchange_metrics(result_df))
        == len(source) + 1
    )
    assert [
        broadcast.rows
        for broadcast in get_exchange_metrics(result_df, "BroadcastExchange")
        if broadcast.columns == ["_day"]
    ] == [2]


def test_duplicates_and_null_keys_are_aggregated_before_shuffle(preview):
    source = [landed("guest")] * 500 + [
        landed(f"otter{n}", event=None) for n in range(500)
    ]
    result_df = preview(source, [stored("guest")] * 300)
    assert_rows_equal(result_df, [(date(2024, 12, 1), 1000, 500, 500, 0, 0, 300)])
    assert max(shuffle.rows for shuffle in get_exchange_metrics(result_df)) == 3
