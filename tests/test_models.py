"""Compare the models with simple baselines and evaluate their predictions on held-out outcomes."""

from collections import Counter, defaultdict
from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from daypart.plans.models import offsets, queries, returns
from daypart.sources.inputs import InputTables
from tests import brute_force
from tests.support import assert_rows_equal, at, collect_dicts, read_table

CUTOFF = at("2024-11-15")
HORIZON = timedelta(days=14)


def read_times_by_gamer(data_dir, table_name, gamer_col, time_col):
    times_by_gamer = defaultdict(list)
    for row in read_table(data_dir, table_name):
        if row[gamer_col] is not None and row[time_col]:
            times_by_gamer[row[gamer_col]].append(row[time_col])
    return times_by_gamer


def area_under_curve(rows, score_col):
    ranks = {
        value: rank
        for rank, value in enumerate(sorted({row[score_col] for row in rows}))
    }
    positive_ranks, negative_ranks = (
        [ranks[row[score_col]] for row in rows if row["returned"] == label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive_ranks, negative_ranks)).mean() + 1) / 2


def mean_circular_error(actual, predicted):
    diff_minutes = np.abs(np.subtract(actual, predicted)) % 1440
    return np.minimum(diff_minutes, 1440 - diff_minutes).mean()


def test_every_gamer_is_assigned_a_segment(spark, data_dir):
    times_by_gamer = read_times_by_gamer(
        data_dir, "logs_enhanced", "gamer_name", "game_event_ltz"
    )
    result_df = queries.play_time_segments(spark, data_dir).withColumn(
        "segment", F.col("segment").between(0, 3)
    )
    assert_rows_equal(
        result_df,
        [
            (gamer, len(event_times), True)
            for gamer, event_times in times_by_gamer.items()
        ],
    )


def test_segment_inertia_is_no_worse_than_quarter_day_baseline(spark, sample_dir):
    times_by_gamer = read_times_by_gamer(
        sample_dir, "logs_enhanced", "gamer_name", "game_event_ltz"
    )
    rows = [
        row
        for row in collect_dicts(queries.play_time_segments(spark, sample_dir))
        if row["events"] >= 10
    ]
    hours_per_gamer = [
        [time.hour for time in times_by_gamer[row["gamer_name"]]] for row in rows
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in hours_per_gamer]
    )

    def compute_centroid_distances(labels):
        squared_distances = np.array(
            [
                ((profiles - profiles[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(4)
            ]
        )
        return squared_distances[labels, np.arange(len(labels))], squared_distances.min(
            axis=0
        )

    assigned_distances, nearest_distances = compute_centroid_distances(
        np.array([row["segment"] for row in rows])
    )
    baseline_distances, _ = compute_centroid_distances(
        profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert assigned_distances.sum() <= baseline_distances.sum()
    assert np.isclose(assigned_distances, nearest_distances).mean() >= 0.99


def test_every_gamer_active_before_cutoff_is_scored(spark, data_dir):
    expected = []
    for login, event_times in read_times_by_gamer(
        data_dir, "landed_logs", "user_login", "datetime_iso8601"
    ).items():
        if pre_cutoff_times := [time for time in event_times if time < CUTOFF]:
            returned = any(CUTOFF <= time < CUTOFF + HORIZON for time in event_times)
            expected.append(
                (login, len(pre_cutoff_times), max(pre_cutoff_times), returned, True)
            )
    result_df = queries.gamer_return_model(spark, data_dir)
    assert_rows_equal(
        result_df.withColumn("score", F.col("score").between(0, 1)), expected
    )


def test_return_score_auc_is_no_worse_than_recency_baseline(spark, sample_dir):
    rows = collect_dicts(queries.gamer_return_model(spark, sample_dir))
    assert (
        area_under_curve(rows, "score")
        >= area_under_curve(rows, "last_seen_utc") - 0.01
    )


def test_post_cutoff_events_do_not_leak_into_return_scores(spark, sample_dir):
    def predict_scores(events_df):
        return {
            row["user_login"]: row["score"]
            for row in collect_dicts(
                returns.predict_return_scores(events_df, CUTOFF, HORIZON)
            )
        }

    landed_df = InputTables(spark, sample_dir)["landed_logs"]
    pre_cutoff_df = landed_df.filter(
        "datetime_iso8601 < TIMESTAMP_NTZ '2024-11-15 00:00:00'"
    )
    assert predict_scores(pre_cutoff_df) == pytest.approx(
        predict_scores(landed_df), abs=1e-9
    )


def test_offset_model_returns_predicted_and_known_offset_per_login(spark, data_dir):
    offset_counts = defaultdict(Counter)
    for row in read_table(data_dir, "logs_enhanced"):
        if row["game_event_utc"] and row["gamer_ltz_name"] in brute_force.ZONES:
            local_time = (
                row["game_event_utc"]
                .replace(tzinfo=UTC)
                .astimezone(ZoneInfo(row["gamer_ltz_name"]))
            )
            offset_counts[row["gamer_name"]][
                local_time.utcoffset() // timedelta(minutes=1)
            ] += 1
    known_offsets = {
        gamer: max(sorted(counts), key=counts.get)
        for gamer, counts in offset_counts.items()
    }
    times_by_gamer = read_times_by_gamer(
        data_dir, "landed_logs", "user_login", "datetime_iso8601"
    )
    in_range = F.col("predicted_offset_minutes").between(-720, 840)
    result_df = queries.utc_offset_model(spark, data_dir).withColumn(
        "predicted_offset_minutes", in_range
    )
    assert_rows_equal(
        result_df,
        [
            (login, len(event_times), known_offsets.get(login), True)
            for login, event_times in times_by_gamer.items()
        ],
    )


def test_estimated_offsets_outperform_best_constant_baseline(spark, sample_dir):
    estimates_df = queries.utc_offset_model(spark, sample_dir)
    rows = collect_dicts(
        estimates_df.filter("events >= 20 AND known_offset_minutes IS NOT NULL")
    )
    known_offsets = [row["known_offset_minutes"] for row in rows]
    baseline_error = min(
        mean_circular_error(known_offsets, offset) for offset in set(known_offsets)
    )
    assert (
        mean_circular_error(
            known_offsets, [row["predicted_offset_minutes"] for row in rows]
        )
        <= 0.8 * baseline_error
    )


def test_gamer_time_zone_does_not_leak_into_own_offset_estimate(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    guest_df = inputs["logs_enhanced"].filter("gamer_name = 'guest'")

    def estimate_guest_offset(zone):
        relabeled_df = guest_df.withColumn("gamer_ltz_name", F.lit(zone))
        return (
            offsets.estimate_offsets(inputs["landed_logs"], relabeled_df)
            .filter("user_login = 'guest'")
            .first()
        )

    tokyo_estimate = estimate_guest_offset("Asia/Tokyo")
    bogota_estimate = estimate_guest_offset("America/Bogota")
    assert (
        tokyo_estimate.known_offset_minutes,
        bogota_estimate.known_offset_minutes,
    ) == (540, -300)
    assert (
        tokyo_estimate.predicted_offset_minutes
        == bogota_estimate.predicted_offset_minutes
    )
