"""Per-gamer metrics computed from enriched events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import seconds_between, time_bucket
from daypart.operators.frames import all_not_null
from daypart.operators.ordered import SLICE_SECONDS, with_next_row


def build_gamer_profiles(enriched: DataFrame) -> DataFrame:
    """Build each gamer's profile: first and last event, activity, and most frequent time zone and time of day.

    A single scan counts each gamer's rows by day, country, time zone and time of day. A second aggregation, whose
    state has a fixed size regardless of the gamer's event count, reduces those counts to the profile.
    """
    dimensions = ["day", "country", "gamer_ltz_name", "tod_name"]
    counts = (
        enriched.filter(F.col("gamer_name").isNotNull())
        .withColumn("day", F.col("game_event_utc").cast("date"))
        .groupingSets(
            [["gamer_name", dimension] for dimension in dimensions],
            "gamer_name",
            *dimensions
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("game_event_utc").alias("first"),
            F.max("game_event_utc").alias("last"),
            (F.grouping("day") == 0).alias("is_by_day"),
        )
    )

    def most_frequent(dimension: str) -> Column:
        return F.min(
            F.when(F.col(dimension).isNotNull(), F.struct(-F.col("rows"), dimension))
        )[dimension]

    return counts.groupBy("gamer_name").agg(
        F.sum(F.when(F.col("is_by_day"), F.col("rows"))).alias("events"),
        F.min("first").alias("first_seen_utc"),
        F.max("last").alias("last_seen_utc"),
        F.count("day").alias("active_days"),
        F.count("country").alias("countries"),
        most_frequent("gamer_ltz_name").alias("usual_zone"),
        most_frequent("tod_name").alias("usual_tod_name"),
    )


def aggregate_hours_played(enriched: DataFrame) -> DataFrame:
    """Return the distinct local hours, in descending order, and the event count per gamer and time of day.

    Hours are aggregated as a 24-bit mask. Unlike ``listagg``'s buffer, it does not grow with the gamer's row count.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("game_event_ltz"))
    hour_masks = (
        enriched.filter(all_not_null(["gamer_name", "game_event_ltz"]))
        .groupBy("gamer_name", "tod_name")
        .agg(F.bit_or(hour_bit).alias("hours"), F.count("*").alias("events"))
    )
    hours_played = (
        F.when(F.bit_get("hours", F.lit(hour)) == 1, str(hour))
        for hour in reversed(range(24))
    )
    return hour_masks.withColumn("hours", F.concat_ws(",", *hours_played))


def country_hops(enriched: DataFrame, within_seconds: int) -> DataFrame:
    """Find each gamer's consecutive events that are in different countries and at most ``within_seconds`` apart."""
    required_cols = ["gamer_name", "game_event_utc", "country"]
    located = enriched.filter(all_not_null(required_cols)).select(*required_cols)
    slice_id = time_bucket("game_event_utc", SLICE_SECONDS)
    transitions = with_next_row(
        located, ["gamer_name"], ["game_event_utc", "country"], slice_id, distinct=True
    ).select(
        "gamer_name",
        F.col("game_event_utc").alias("from_utc"),
        F.col("country").alias("from_country"),
        F.col("next.game_event_utc").alias("to_utc"),
        F.col("next.country").alias("to_country"),
    )
    is_within_threshold = F.col("to_utc") - F.col("from_utc") <= F.make_dt_interval(
        secs=F.lit(within_seconds)
    )
    hops = transitions.filter(
        (F.col("from_country") != F.col("to_country")) & is_within_threshold
    )
    return hops.withColumn("gap_seconds", seconds_between("from_utc", "to_utc"))
