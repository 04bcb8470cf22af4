"""Audience segmentation by local hourly activity, using k-means initialised from the four quarters of the day.

Every k-means iteration lowers the cost, so the result is never worse than grouping gamers by their busiest
quarter, and segment labels (0 night, 1 morning, 2 afternoon, 3 evening) are stable across runs.
Spark ML's ``KMeans`` does not accept initial centroids, so each iteration is implemented as one aggregation.
"""

import json
import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daypart.plans.models.hours import HOURS, build_hourly_profiles, weighted_share_sum
from daypart.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)

NUM_SEGMENTS = 4

# Training stops once an iteration reassigns at most this fraction of gamers.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_ITERATIONS = 100


class _LinearScore(NamedTuple):
    """A linear scoring function over the 24 hourly shares. Gamers are assigned to the highest-scoring segment."""

    segment: int
    weights: list[float]
    constant: float


def assign_play_time_segments(enriched_df: DataFrame, min_events: int) -> DataFrame:
    """Assign each gamer a ``segment``, training only on gamers with at least ``min_events`` events."""
    profiles_df = checkpoint_to_shared_dir(
        build_hourly_profiles(enriched_df, "gamer_name", "game_event_ltz")
    )
    scores = _fit_kmeans(profiles_df.filter(F.col("events") >= min_events))
    return profiles_df.select(
        "gamer_name", "events", _best_segment(scores).alias("segment")
    )


def _fit_kmeans(profiles_df: DataFrame) -> list[_LinearScore]:
    previous_scores = scores = [
        _initial_segment_score(segment) for segment in range(NUM_SEGMENTS)
    ]
    for iteration in range(_MAX_ITERATIONS):
        assigned_df = profiles_df.withColumns(
            {"segment": _best_segment(scores), "was": _best_segment(previous_scores)}
        )
        reassigned_count = F.count_if(F.col("segment") != F.col("was")).alias("moved")
        aggregates = (
            F.count("*").alias("gamers"),
            weighted_share_sum().alias("total"),
            reassigned_count,
        )
        segment_stats = assigned_df.groupBy("segment").agg(*aggregates).collect()
        gamer_count = sum(stats.gamers for stats in segment_stats)
        if not gamer_count or (
            iteration
            and sum(stats.moved for stats in segment_stats)
            <= _CONVERGENCE_THRESHOLD * gamer_count
        ):
            return previous_scores
        previous_scores = scores
        scores = [_centroid_score(stats) for stats in segment_stats]
    log.warning(
        "The segments have not settled in %d steps; those of the last step are used",
        _MAX_ITERATIONS,
    )
    return scores


def _initial_segment_score(segment: int) -> _LinearScore:
    return _LinearScore(
        segment,
        [float(hour * NUM_SEGMENTS // len(HOURS) == segment) for hour in HOURS],
        0.0,
    )


def _centroid_score(stats: Row) -> _LinearScore:
    centroid = np.divide(stats.total, stats.gamers)
    return _LinearScore(
        stats.segment, centroid.tolist(), -float(centroid @ centroid) / 2
    )


def _best_segment(scores: list[_LinearScore]) -> Column:
    # A single literal keeps the weights out of the generated code, so Spark can reuse that code across iterations.
    segments = F.from_json(
        F.lit(json.dumps([score._asdict() for score in scores])),
        "array<struct<segment: int, weights: array<double>, constant: double>>",
    )

    def build_sort_key(segment: Column) -> Column:
        products = F.zip_with(
            "shares", segment.weights, lambda share, weight: share * weight
        )
        score = F.aggregate(
            products, segment.constant, lambda acc, product: acc + product
        )
        return F.struct(-score, segment.segment.alias("segment"))

    return F.array_min(F.transform(segments, build_sort_key)).segment
