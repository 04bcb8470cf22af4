"""Incremental aggregations over landed events."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypart.functions.clock import start_of_hour, time_bucket
from daypart.operators.frames import all_not_null
from daypart.plans.geo.lookup import IpGeolocator
from daypart.schemas import TIMESTAMP_LTZ, NUMBER, TEXT, TIMESTAMP_NTZ, build_schema
from daypart.streaming.running_table import SummarySpec

_HOURLY_AUDIENCE = build_schema(
    hour_utc=TIMESTAMP_NTZ, country=TEXT, events=NUMBER, logins=NUMBER
)

_SESSIONS = build_schema(
    user_login=TEXT, start_utc=TIMESTAMP_NTZ, end_utc=TIMESTAMP_NTZ, events=NUMBER
)

# Column order matters: the columns between user_login and events form the sort key that selects the latest row.
_LAST_SEEN = build_schema(
    user_login=TEXT,
    last_seen_utc=TIMESTAMP_NTZ,
    load_ltz=TIMESTAMP_LTZ,
    log_file_name=TEXT,
    log_file_row_id=NUMBER,
    last_event=TEXT,
    last_ip_address=TEXT,
    events=NUMBER,
)


def hourly_audience(ip_ranges: DataFrame) -> SummarySpec:
    """Count events and logins per UTC hour and country. An event counts once per matching IP range."""
    geolocator = IpGeolocator(ip_ranges, ["country"])

    def from_events(events: DataFrame) -> DataFrame:
        geolocated_events = geolocator.locate(
            events.filter(F.col("datetime_iso8601").isNotNull())
        )
        login_flag = F.col("user_event").eqNullSafe("login").cast("long")
        return geolocated_events.select(
            start_of_hour("datetime_iso8601"), "country", F.lit(1), login_flag
        )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_utc", "country").agg(F.sum("events"), F.sum("logins"))

    return SummarySpec(_HOURLY_AUDIENCE, from_events, combine)


def last_seen() -> SummarySpec:
    """Track each gamer's latest event, latest IP address and event count. Lineage columns break timestamp ties."""

    def from_events(events: DataFrame) -> DataFrame:
        ordering_columns = (
            "datetime_iso8601",
            "load_ltz",
            "log_file_name",
            "log_file_row_id",
        )
        return _filter_with_login_and_time(events).select(
            "user_login", *ordering_columns, "user_event", "ip_address", F.lit(1)
        )

    def combine(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*_LAST_SEEN.names[1:-1])).alias("latest")
        per_gamer = df.groupBy("user_login").agg(
            latest, F.sum("events").alias("events")
        )
        return per_gamer.select("user_login", "latest.*", "events")

    return SummarySpec(_LAST_SEEN, from_events, combine)


def build_session_summary(gap_seconds: int) -> SummarySpec:
    """Sessionize each gamer's events, ending a session after more than ``gap_seconds`` of inactivity.

    A late-arriving event can extend a stored session or merge two sessions.
    """

    def from_events(events: DataFrame) -> DataFrame:
        return _filter_with_login_and_time(events).select(
            "user_login", "datetime_iso8601", "datetime_iso8601", F.lit(1)
        )

    return SummarySpec(_SESSIONS, from_events, partial(_merge_sessions, gap_seconds))


def _filter_with_login_and_time(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null(["user_login", "datetime_iso8601"]))


def _merge_sessions(gap_seconds: int, sessions: DataFrame) -> DataFrame:
    session_aggs = (
        F.min("start_utc").alias("start_utc"),
        F.max("end_utc").alias("end_utc"),
        F.sum("events").alias("events"),
    )
    # Rows that start in the same gap-sized time bucket belong to one session. Pre-aggregating them before the
    # shuffle limits skew: even the busiest login has only one row per bucket in the window below.
    preaggregated = sessions.groupBy(
        "user_login", time_bucket("start_utc", gap_seconds)
    ).agg(*session_aggs)
    user_window = Window.partitionBy("user_login").orderBy("start_utc")
    inactivity_gap = F.col("start_utc") - F.max("end_utc").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        preaggregated.withColumn(
            "is_start", inactivity_gap > F.make_dt_interval(secs=F.lit(gap_seconds))
        )
        .withColumn("session_no", F.count_if("is_start").over(user_window))
        .groupBy("user_login", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )
