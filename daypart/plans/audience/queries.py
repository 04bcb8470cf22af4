"""Audience reports over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.operators.ordered import with_sorted_row_number
from daypart.plans.audience import activity, gamers, households, places, sessions
from daypart.plans.enrichment.enricher import Enricher
from daypart.sources.inputs import InputTables


def audience_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's events and gamers by local weekday and time of day."""
    inputs = InputTables(spark, data_dir)
    return places.aggregate_by_time_of_day(
        Enricher.from_inputs(inputs).enrich(inputs.spread("landed_logs"))
    )


def audience_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, gamers and addresses for every city, region and country, and worldwide."""
    return places.geo_rollup(InputTables(spark, data_dir)["logs_enhanced"])


def top_cities_by_time_of_day(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank the cities with the most gamers at each time of day."""
    return places.top_cities(InputTables(spark, data_dir)["logs_enhanced"], top_n)


def order_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the whole enriched table by gamer name, nulls last, and number the rows."""
    enriched = InputTables(spark, data_dir)["logs_enhanced"]
    return with_sorted_row_number(
        enriched, [F.asc_nulls_last("gamer_name")], "sort_position"
    )


def listagg_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the local hours at which each gamer has played, per time of day."""
    return gamers.aggregate_hours_played(InputTables(spark, data_dir)["logs_enhanced"])


def gamer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each gamer: first and last event, activity, and most frequent time zone and time of day."""
    return gamers.build_gamer_profiles(InputTables(spark, data_dir)["logs_enhanced"])


def country_hops(
    spark: SparkSession, data_dir: str, within_seconds: int = 3600
) -> DataFrame:
    """Flag impossible travel between countries, which indicates shared accounts or incorrect geolocation."""
    return gamers.country_hops(
        InputTables(spark, data_dir)["logs_enhanced"], within_seconds
    )


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each login with its logoff."""
    return sessions.play_sessions(InputTables(spark, data_dir)["landed_logs"])


def session_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise session durations by the local weekday and time of day at which the sessions start."""
    return sessions.summarise_session_lengths(
        InputTables(spark, data_dir)["logs_enhanced"]
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent sessions, for capacity planning."""
    return sessions.compute_daily_peak_concurrency(
        InputTables(spark, data_dir)["landed_logs"]
    )


def daily_active_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's active, new and seven-day active gamers."""
    return activity.count_daily_active_gamers(
        InputTables(spark, data_dir)["landed_logs"]
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new gamers."""
    return activity.weekly_retention(InputTables(spark, data_dir)["landed_logs"])


def approx_distinct_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store small daily sketches, and estimate distinct gamers and addresses for any period from them."""
    inputs = InputTables(spark, data_dir)
    sketches = activity.daily_sketches(inputs["landed_logs"])
    return activity.estimate_distinct_per_period(
        inputs.new_table("daily_sketches", sketches.schema, sketches).read()
    )


def shared_address_groups(
    spark: SparkSession, data_dir: str, max_logins: int = 10
) -> DataFrame:
    """Group gamers by shared IP address. Addresses with more than ``max_logins`` logins are ignored as public."""
    return households.group_logins_by_address(
        InputTables(spark, data_dir)["landed_logs"], max_logins
    )
