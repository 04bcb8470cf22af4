"""Tests for reports with no reference SQL: approximations, non-deterministic orderings and staged file reads."""

import math
from collections import defaultdict
from datetime import timedelta

from daypart.plans.audience import queries as audience
from daypart.plans.monitoring import queries as monitoring
from tests import brute_force
from tests.support import assert_rows_equal, collect_dicts, read_table


def read_timestamped_rows(data_dir):
    return [
        row for row in read_table(data_dir, "landed_logs") if row["datetime_iso8601"]
    ]


def test_order_by_player_sorts_by_name_with_nulls_last(spark, data_dir):
    result = audience.order_by_player(spark, data_dir)
    rows = collect_dicts(result)
    names = [row["gamer_name"] for row in rows]
    assert [row["sort_position"] for row in rows] == list(range(1, len(rows) + 1))
    assert names == sorted(names, key=lambda name: (name is None, name))
    assert_rows_equal(
        result.drop("sort_position"), read_table(data_dir, "logs_enhanced")
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_timestamped_rows(data_dir):
        day = row["datetime_iso8601"].date().isoformat()
        for period in (day, day[:7], "all"):
            rows_by_period[period].append(row)
    estimates = collect_dicts(audience.approx_distinct_gamers(spark, data_dir))
    assert sorted((e["period"], e["events"]) for e in estimates) == sorted(
        (p, len(r)) for p, r in rows_by_period.items()
    )
    for estimate in estimates:
        for metric, column in {
            "gamers": "user_login",
            "addresses": "ip_address",
        }.items():
            exact_count = len(
                {row[column] for row in rows_by_period[estimate["period"]]} - {None}
            )
            assert abs(estimate[metric] - exact_count) <= 0.03 * exact_count


def test_approx_lag_percentiles_are_within_tolerance(spark, data_dir):
    lags_by_date = defaultdict(list)
    for row in read_timestamped_rows(data_dir):
        loaded_at = row["load_ltz"].replace(tzinfo=None)
        lags_by_date[loaded_at.date()].append(
            (loaded_at - row["datetime_iso8601"]) // timedelta(seconds=1)
        )
    daily_stats = collect_dicts(monitoring.approx_ingest_lag(spark, data_dir))
    assert sorted(stats["load_date"] for stats in daily_stats) == sorted(lags_by_date)
    for stats in daily_stats:
        sorted_lags = sorted(lags_by_date[stats["load_date"]])
        n = len(sorted_lags)
        assert (stats["events"], stats["max_seconds"]) == (n, sorted_lags[-1])
        for percentile in (50, 95, 99):
            min_rank = max(1, math.floor((percentile - 0.5) * n / 100))
            max_rank = min(n, math.ceil((percentile + 0.5) * n / 100))
            assert (
                sorted_lags[min_rank - 1]
                <= stats[f"p{percentile}_seconds"]
                <= sorted_lags[max_rank - 1]
            )


def test_layer_reconciliation_counts_stored_rows(spark, data_dir):
    files = [
        file
        for file in read_table(data_dir, "stage_files")
        if file["file_path"].startswith("live/")
    ]
    raw_rows = brute_force.parse_typed_records(files)
    view_rows = brute_force.filter_v2_records(raw_rows)
    lookups = read_table(data_dir, "ip_locations"), read_table(
        data_dir, "time_of_day_lu"
    )
    enriched_rows = brute_force.enrich(view_rows, *lookups)
    expected_count = 10 * len(files)
    checks = (
        len(raw_rows) == expected_count,
        len(view_rows) == expected_count,
        len(enriched_rows) <= expected_count,
    )
    expected = (
        len(files),
        expected_count,
        len(raw_rows),
        len(view_rows),
        len(enriched_rows),
        *checks,
    )
    assert_rows_equal(monitoring.layer_reconcile(spark, data_dir), [expected])


def test_ingest_status_reflects_stage_and_load_history(spark, data_dir):
    staged_files = {
        f["file_path"]: f
        for f in read_table(data_dir, "stage_files")
        if f["file_path"].startswith("live/")
    }
    loads_by_path = defaultdict(list)
    for load in read_table(data_dir, "file_loads"):
        loads_by_path[load["log_file_name"]].append(load)

    def build_expected_row(path):
        file = staged_files.get(path)
        file_loads = loads_by_path[path]
        if file_loads:
            status = "loaded" if file else "cleared"
        else:
            status = (
                "pending"
                if brute_force.parse_file(path, file["content"])[0] == "ok"
                else "malformed"
            )
        last_load = max((load["load_ltz"] for load in file_loads), default=None)
        return (
            path,
            status,
            len(file_loads),
            sum(load["row_count"] for load in file_loads),
            last_load,
            file and file["modified_at"],
        )

    assert_rows_equal(
        monitoring.ingest_status(spark, data_dir),
        map(build_expected_row, {*staged_files, *loads_by_path}),
    )
