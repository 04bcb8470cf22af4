"""Play sessions. Each login starts a session, which is closed if the gamer's next login or logoff event is a logoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import seconds_between, time_bucket
from daypart.operators.frames import all_not_null, never_broadcast
from daypart.operators.ordered import (
    SLICE_SECONDS,
    count_sum_median,
    with_next_row,
    with_running_totals,
)
from daypart.schemas import EVENT_KEY, MERGE_KEY


def play_sessions(events: DataFrame) -> DataFrame:
    """Return one session per distinct login event. ``logoff_utc`` and the duration are null if it was never closed.

    On equal timestamps the logoff sorts first, so it closes the previous session rather than the new one.
    """
    auth_events = (
        events.filter(
            all_not_null(EVENT_KEY) & F.col("user_event").isin("login", "logoff")
        )
        .select("user_login", "datetime_iso8601", F.col("user_event") == "login")
        .toDF("user_login", "at", "is_login")
    )
    with_next = with_next_row(
        auth_events,
        ["user_login"],
        ["at", "is_login"],
        time_bucket("at", SLICE_SECONDS),
        distinct=True,
    )
    sessions = with_next.filter("is_login").select(
        "user_login",
        F.col("at").alias("login_utc"),
        F.when(~F.col("next.is_login"), F.col("next.at")).alias("logoff_utc"),
    )
    return sessions.withColumn(
        "duration_seconds", seconds_between("login_utc", "logoff_utc")
    )


def build_closed_sessions(events: DataFrame) -> DataFrame:
    """Return the play sessions that have a logoff."""
    return play_sessions(events).filter(F.col("logoff_utc").isNotNull())


def summarise_session_lengths(enriched: DataFrame) -> DataFrame:
    """Compute session count and total, mean and exact median duration by local weekday and time of day of login."""
    group_cols = ["dow_name", "tod_name"]
    events = enriched.select(*MERGE_KEY, *group_cols).toDF(*EVENT_KEY, *group_cols)
    login_events = (
        events.filter(F.col("user_event") == "login")
        .select("user_login", F.col("datetime_iso8601").alias("login_utc"), *group_cols)
        .distinct()
    )
    sessions = build_closed_sessions(events).join(
        never_broadcast(login_events), ["user_login", "login_utc"]
    )
    return count_sum_median(sessions, group_cols, "duration_seconds").select(
        *group_cols,
        F.col("count").alias("sessions"),
        F.col("sum").alias("total_seconds"),
        (F.col("sum") / F.col("count")).alias("mean_seconds"),
        F.col("median").alias("median_seconds"),
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute, per UTC date, the sessions started, the peak concurrency at any session start, and the peak's time."""
    endpoints = F.array(
        F.struct(
            F.col("login_utc").alias("at"),
            F.lit(1).alias("starts"),
            F.lit(0).alias("ends"),
        ),
        F.struct(
            F.col("logoff_utc").alias("at"),
            F.lit(0).alias("starts"),
            F.lit(1).alias("ends"),
        ),
    )
    endpoint_counts = (
        build_closed_sessions(events)
        .select(F.inline(endpoints))
        .groupBy("at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    totals = {"started": "starts", "ended": "ends"}
    cumulative = with_running_totals(
        endpoint_counts, [], "at", time_bucket("at", SLICE_SECONDS), totals
    )
    peak_sort_key = F.struct(F.col("ended") - F.col("started"), "at")
    return (
        cumulative.filter(F.col("starts") > 0)
        .groupBy(F.col("at").cast("date").alias("event_date"))
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.max(F.col("started") - F.col("ended")).alias("peak_sessions"),
            F.min(peak_sort_key)["at"].alias("peak_utc"),
        )
    )
