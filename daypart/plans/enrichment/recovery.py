"""Impute locations for the events that enrichment drops, using each gamer's last known location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import is_known_zone, local_time, time_bucket
from daypart.operators.frames import all_not_null, broadcast_if_small, nulls_last
from daypart.operators.intervals import flatten
from daypart.operators.ordered import (
    SLICE_SECONDS,
    with_running_totals,
    with_sorted_row_number,
)
from daypart.operators.range_join import RangeIndex
from daypart.operators.salting import HotKeySalter, sample_rows
from daypart.plans.enrichment.time_of_day import with_time_of_day
from daypart.plans.geo.lookup import (
    LOCATION_COLUMNS,
    STORED_LOCATION_COLUMNS,
    address_sampler,
    select_address_bounds,
    with_ip_number,
)
from daypart.session import checkpoint_to_shared_dir

_LOGIN_AND_TIME = ("user_login", "datetime_iso8601")


def impute_missing_locations(
    events: DataFrame, ranges: DataFrame, time_of_day: DataFrame
) -> DataFrame:
    """Return events with a login and timestamp but no matching range with a known time zone, with imputed locations.

    The location comes from the login's latest geolocated event at or before them, at ``sighted_utc``; ties go to the
    location that sorts first. If there is no such event, the location and local time are null. To avoid a self-join,
    locations are forward-filled in one ordered pass, which is split into time slices for hot logins. Geolocated
    events carry only their login, timestamp and location ID through that pass.
    """
    valid_ranges = select_address_bounds(
        ranges.filter(is_known_zone("timezone")),
        F.struct(*nulls_last(LOCATION_COLUMNS)).alias("_place"),
    )
    # Location IDs are assigned in sort order, so the smallest ID identifies the location that sorts first.
    locations = broadcast_if_small(
        with_sorted_row_number(
            valid_ranges.select("_place").distinct(), [F.col("_place")], "_place_no"
        )
    )
    ranges_with_ids = checkpoint_to_shared_dir(
        valid_ranges.join(locations, "_place").drop("_place")
    )
    index = RangeIndex(checkpoint_to_shared_dir(flatten(ranges_with_ids, "_place_no")))
    valid_events = events.filter(all_not_null(_LOGIN_AND_TIME))
    event_time = F.col("datetime_iso8601")
    joined = index.join(
        with_ip_number(valid_events),
        "_ip",
        "left",
        lambda: with_ip_number(address_sampler(valid_events)()),
    )

    is_unlocated = F.col("_place_no").isNull()
    payload_cols = (
        F.when(is_unlocated, F.col(name)).alias(name)
        for name in events.columns
        if name not in _LOGIN_AND_TIME
    )
    time_desc_key = F.expr("TIMESTAMP_NTZ '1970-01-01'") - event_time
    known_location = F.when(
        ~is_unlocated,
        F.struct(time_desc_key, event_time.alias("sighted_utc"), "_place_no"),
    )
    is_hot = HotKeySalter(
        sample_rows(valid_events.select("user_login")), F.xxhash64("user_login")
    ).is_hot(F.xxhash64("user_login"))
    forward_filled = with_running_totals(
        joined.select(*_LOGIN_AND_TIME, "_place_no", *payload_cols),
        ["user_login"],
        "datetime_iso8601",
        time_bucket(event_time, SLICE_SECONDS),
        {"_source": "_sighting"},
        F.min,
        derived={"_sighting": known_location},
        is_hot=is_hot,
    )
    location_cols = (
        F.col(f"_place.{source}").alias(target)
        for source, target in zip(
            LOCATION_COLUMNS, STORED_LOCATION_COLUMNS, strict=True
        )
    )
    imputed = (
        forward_filled.filter(is_unlocated)
        .select(*events.columns, "_source.sighted_utc", "_source._place_no")
        .join(locations, "_place_no", "left")
        .select(*events.columns, "sighted_utc", *location_cols)
        .withColumn("game_event_ltz", local_time(event_time, "gamer_ltz_name"))
        .withColumn("dow_name", F.dayname("game_event_ltz"))
    )
    return with_time_of_day(imputed, time_of_day, "game_event_ltz", "left")
