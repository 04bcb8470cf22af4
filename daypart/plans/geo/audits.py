"""Audits of the vendor's IP range table, where bad data silently drops, duplicates or mislocates events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import is_known_zone
from daypart.functions.ip import ip_bucket, ip_to_join_key
from daypart.operators.intervals import (
    split_into_disjoint_intervals,
    with_overlap_counts,
)
from daypart.operators.range_join import RangeIndex
from daypart.plans.geo.lookup import (
    LOCATION_COLUMNS,
    STORED_LOCATION_COLUMNS,
    IpGeolocator,
    has_valid_bounds,
    select_address_bounds,
    with_ip_number,
)
from daypart.plans.geo.traffic import count_events_per_address
from daypart.session import checkpoint_to_shared_dir


def audit_ranges(ranges: DataFrame) -> DataFrame:
    """Return each distinct range with its row count, data quality flags and number of overlapping ranges."""
    valid_bounds = has_valid_bounds()
    join_key = F.col("join_key")
    in_one_bucket = join_key.eqNullSafe(
        ip_bucket("start_ip_int")
    ) & join_key.eqNullSafe(ip_bucket("end_ip_int"))
    distinct_df = ranges.groupBy(*ranges.columns).agg(F.count("*").alias("copies"))
    flagged_df = distinct_df.withColumns(
        {
            "bad_bounds": ~valid_bounds,
            "bad_zone": ~is_known_zone("timezone"),
            "key_covers": valid_bounds & in_one_bucket,
            "low": F.when(valid_bounds, F.col("start_ip_int")),
            "high": F.when(valid_bounds, F.col("end_ip_int")),
        }
    )
    return with_overlap_counts(flagged_df, "overlapping_ranges").drop("low", "high")


def find_coverage_gaps(ranges: DataFrame, events: DataFrame) -> DataFrame:
    """Return each address interval not covered by any range, with its event and address counts."""
    intervals_df = split_into_disjoint_intervals(
        select_address_bounds(ranges), covered=F.lit(True)
    )
    gaps_df = checkpoint_to_shared_dir(
        intervals_df.filter(~F.col("covered")).drop("covered")
    )
    traffic_df = RangeIndex(gaps_df).join(
        with_ip_number(count_events_per_address(events)), "_ip"
    )
    return (
        traffic_df.unionByName(gaps_df, allowMissingColumns=True)
        .groupBy(F.col("low").alias("gap_start"), F.col("high").alias("gap_end"))
        .agg(
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
            F.count("_ip").alias("addresses"),
        )
    )


def find_bucket_key_losses(ranges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ranges that match events outside their ``join_key`` bucket, with total and lost match counts."""
    range_columns = ("start_ip_int", "end_ip_int", "join_key")
    key_matches = F.col("join_key").eqNullSafe(ip_to_join_key("ip_address"))
    lost_matches = F.sum(F.when(~key_matches, F.col("events"))).alias("lost_matches")
    matched_df = IpGeolocator(ranges, range_columns).locate(
        count_events_per_address(events)
    )
    return (
        matched_df.groupBy(*range_columns)
        .agg(F.sum("events").alias("matches"), lost_matches)
        .filter("lost_matches > 0")
    )


def audit_stored_locations(enriched_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Validate each stored address and location against the current ranges.

    ``status`` is ``invalid``, ``unlisted`` (no matching range), ``current`` (a matching range has the same
    location) or ``changed``.
    """
    stored_df = enriched_df.groupBy("ip_address", *STORED_LOCATION_COLUMNS).agg(
        F.count("*").alias("stored_rows")
    )
    lookup_df = select_address_bounds(
        ranges, *(F.col(name).alias(f"listed_{name}") for name in LOCATION_COLUMNS)
    )
    candidates_df = RangeIndex(lookup_df).join(with_ip_number(stored_df), "_ip", "left")
    location_matches = F.array(*STORED_LOCATION_COLUMNS) == F.array(
        *(f"listed_{name}" for name in LOCATION_COLUMNS)
    )
    status = (
        F.when(F.count("_ip") == 0, "invalid")
        .when(F.count("low") == 0, "unlisted")
        .when(F.bool_or(location_matches), "current")
        .otherwise("changed")
    )
    return candidates_df.groupBy(*stored_df.columns).agg(status.alias("status"))
