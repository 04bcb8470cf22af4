"""Estimate a gamer's UTC offset from hourly activity alone.

Local play times are similar across time zones. The model learns that daily distribution and a prior over offsets
from gamers with a known time zone. A gamer's UTC activity then gives a likelihood for each shift of the
distribution, and the prediction is the offset that minimises the expected circular error.

Gamers are assigned to folds by a hash of their hourly profile, and each fold is scored by a model trained on the
others. These out-of-fold predictions prevent target leakage, so errors on labelled gamers are out-of-sample.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from daypart.functions.clock import is_known_zone, local_time, seconds_between
from daypart.operators.frames import all_not_null, never_broadcast
from daypart.plans.models.hours import HOURS, build_hourly_profiles, weighted_share_sum
from daypart.session import checkpoint_to_shared_dir

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_FOLDS = 10
_MINUTES_PER_DAY = 1440
_STEP_MINUTES = 15

# Candidate offsets in minutes, covering a full day from UTC-10:45 to UTC+13:00.
_OFFSETS = np.arange(-645, 781, _STEP_MINUTES)

# Events are bursty, so roughly this many count as one independent observation.
_EVENTS_PER_OBSERVATION = 7

# Cap each gamer's weight at this many events so that shared logins cannot dominate the learned distribution.
_MAX_WEIGHT = 100


class _Model(NamedTuple):
    log_prior: np.ndarray
    log_hour_given_offset: np.ndarray


def get_known_offsets(enriched_df: DataFrame) -> DataFrame:
    """Return each gamer's most frequent UTC offset in minutes (positive east of UTC), taking the smallest on ties."""
    utc_column = "game_event_utc"
    valid_df = enriched_df.filter(
        all_not_null(["gamer_name", utc_column]) & is_known_zone("gamer_ltz_name")
    )
    offset_minutes = (
        (seconds_between(utc_column, local_time(utc_column, "gamer_ltz_name")) / 60)
        .cast("int")
        .alias("minutes")
    )
    most_frequent_offset = F.min(F.struct(-F.col("count"), "minutes"))["minutes"].alias(
        "known_offset_minutes"
    )
    counts_df = valid_df.groupBy(
        F.col("gamer_name").alias("user_login"), offset_minutes
    ).count()
    return counts_df.groupBy("user_login").agg(most_frequent_offset)


def estimate_offsets(events: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Return the known offset, if any, and the predicted offset for each login with timestamped events."""
    profiles_df = build_hourly_profiles(events, "user_login", "datetime_iso8601")
    gamers_df = checkpoint_to_shared_dir(
        profiles_df.join(
            never_broadcast(get_known_offsets(enriched_df)), "user_login", "left"
        )
    )
    gamers_df = gamers_df.withColumn(
        "fold", F.pmod(F.xxhash64("shares"), F.lit(_NUM_FOLDS))
    )
    # Safe to collect: at most one row per fold and minute of the day.
    training_stats = (
        gamers_df.filter(F.col("known_offset_minutes").isNotNull())
        .groupBy("fold", F.col("known_offset_minutes").alias("minutes"))
        .agg(
            F.count("*").alias("gamers"),
            weighted_share_sum(F.least("events", F.lit(_MAX_WEIGHT))).alias("hours"),
        )
        .collect()
    )
    models = [
        _fit([row for row in training_stats if row.fold != fold])
        for fold in range(_NUM_FOLDS)
    ]

    @F.arrow_udf("int")
    def predict(folds: pa.Array, event_counts: pa.Array, shares: pa.Array) -> pa.Array:
        return _predict(models, folds, event_counts, shares)

    predicted_offset = predict("fold", "events", "shares").alias(
        "predicted_offset_minutes"
    )
    return gamers_df.select(
        "user_login", "events", "known_offset_minutes", predicted_offset
    )


def _circular_distance(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Return the shortest distance in minutes between offsets, wrapping at 24 hours."""
    return np.abs(
        (a - b + _MINUTES_PER_DAY // 2) % _MINUTES_PER_DAY - _MINUTES_PER_DAY // 2
    )


def _fit(training_stats: list[Row]) -> _Model:
    steps_per_hour = 60 // _STEP_MINUTES
    prior, local_histogram = np.full(len(_OFFSETS), 0.1), np.ones(len(_OFFSETS))
    for row in sorted(training_stats):
        nearest_index = _circular_distance(_OFFSETS, row.minutes).argmin()
        prior[nearest_index] += row.gamers
        local_histogram += np.roll(
            np.repeat(row.hours, steps_per_hour),
            _OFFSETS[nearest_index] // _STEP_MINUTES,
        )
    utc_histograms = np.stack(
        [np.roll(local_histogram, -offset // _STEP_MINUTES) for offset in _OFFSETS]
    )
    hourly_histograms = utc_histograms.reshape(
        len(_OFFSETS), len(HOURS), steps_per_hour
    ).sum(axis=2)
    return _Model(np.log(prior), np.log(hourly_histograms / local_histogram.sum()).T)


def _predict(
    models: list[_Model], folds: pa.Array, event_counts: pa.Array, shares: pa.Array
) -> pa.Array:
    shares_per_hour = shares.flatten().to_numpy().reshape(-1, len(HOURS))
    observations = (
        shares_per_hour * event_counts.to_numpy()[:, None] / _EVENTS_PER_OBSERVATION
    )
    # The small second term breaks ties in favour of the offset nearest to UTC.
    loss_matrix = _circular_distance(_OFFSETS[:, None], _OFFSETS) + 1e-6 * np.abs(
        _OFFSETS - 1
    )
    predictions = np.zeros(len(folds), dtype=np.int32)
    for fold, model in enumerate(models):
        fold_mask = folds.to_numpy() == fold
        log_posterior = (
            observations[fold_mask] @ model.log_hour_given_offset + model.log_prior
        )
        posterior_weights = np.exp(
            log_posterior - log_posterior.max(axis=1, keepdims=True)
        )
        predictions[fold_mask] = _OFFSETS[
            (posterior_weights @ loss_matrix).argmin(axis=1)
        ]
    return pa.array(predictions)
