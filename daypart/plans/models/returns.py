"""Predict the probability that a gamer returns within a given horizon.

The model is a logistic regression on recency (time since the last event) and frequency (recent active days).
It is trained on features as of one horizon before the cutoff, labelled by whether the gamer returned by the cutoff.
No data after the cutoff leaks into training or scoring.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import seconds_between
from daypart.operators.frames import all_not_null
from daypart.session import checkpoint_to_shared_dir

_SECONDS_PER_DAY = 86_400

# The two features are strongly correlated; regularisation stabilises their coefficients on small datasets.
_REGULARISATION = 0.02


def predict_return_scores(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the probability of an event within ``horizon`` for each login seen before ``cutoff`` (UTC).

    ``returned`` holds the actual outcome, for evaluating ``score``.
    """
    gamers_df = checkpoint_to_shared_dir(
        _build_login_histories(events, cutoff, horizon)
    )
    training_df = gamers_df.filter(F.col("then.events") > 0).select(
        array_to_vector(F.array(*_build_features("then", cutoff - horizon))).alias(
            "features"
        ),
        (F.col("now.events") > F.col("then.events")).cast("double").alias("label"),
    )
    score = _fit_return_probability(training_df, _build_features("now", cutoff)).alias(
        "score"
    )
    return gamers_df.select(
        "user_login", "now.events", "now.last_seen_utc", "returned", score
    )


def _fit_return_probability(training_df: DataFrame, features: list[Column]) -> Column:
    total_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(training_df)
    # Round for reproducible scores: the last digits depend on the order in which task results are summed.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _build_login_histories(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build per-login activity snapshots one horizon before the cutoff (``then``) and at the cutoff (``now``)."""
    event_time = F.col("datetime_iso8601")
    first_event_time = F.col("first")
    filtered_df = events.filter(
        all_not_null(["user_login"])
        & (event_time < _timestamp_ntz_literal(cutoff + horizon))
    )
    # Split days at the window boundaries so that no aggregated row spans a boundary.
    boundary_flags = (
        event_time < _timestamp_ntz_literal(cutoff - lag * horizon) for lag in range(3)
    )
    daily_df = filtered_df.groupBy(
        "user_login", event_time.cast("date"), *boundary_flags
    ).agg(
        F.count("*").alias("events"),
        F.min(event_time).alias("first"),
        F.max(event_time).alias("last"),
    )

    def build_snapshot(as_of: datetime) -> Column:
        is_past = first_event_time < _timestamp_ntz_literal(as_of)
        return F.struct(
            F.sum(F.when(is_past, F.col("events"))).alias("events"),
            F.count_if(
                is_past & (first_event_time >= _timestamp_ntz_literal(as_of - horizon))
            ).alias("recent_days"),
            F.max(F.when(is_past, F.col("last"))).alias("last_seen_utc"),
        )

    returned = F.bool_or(first_event_time >= _timestamp_ntz_literal(cutoff)).alias(
        "returned"
    )
    aggregates = (
        build_snapshot(cutoff - horizon).alias("then"),
        build_snapshot(cutoff).alias("now"),
        returned,
    )
    return (
        daily_df.groupBy("user_login").agg(*aggregates).filter(F.col("now.events") > 0)
    )


def _build_features(snapshot_column: str, as_of: datetime) -> list[Column]:
    snapshot = F.col(snapshot_column)
    days_inactive = (
        seconds_between(snapshot.last_seen_utc, _timestamp_ntz_literal(as_of))
        / _SECONDS_PER_DAY
    )
    return [F.log1p(days_inactive), F.log1p(snapshot.recent_days)]
