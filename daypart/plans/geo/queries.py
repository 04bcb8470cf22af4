"""IP address lookups, traffic reports and range audits over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from daypart import schemas
from daypart.functions.clock import try_local_time
from daypart.functions.ip import BUCKET_BITS
from daypart.operators.salting import sample_rows
from daypart.plans.geo import audits, lookup, traffic
from daypart.plans.logs.views import logs_v2
from daypart.sources.inputs import InputTables


def parse_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every address in the landing table, including invalid ones, and report their event counts."""
    return traffic.parse_addresses(InputTables(spark, data_dir)["landed_logs"])


def sql_ip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the IP address SQL functions and use them to report traffic per bucket."""
    return traffic.aggregate_traffic_per_bucket(
        InputTables(spark, data_dir)["landed_logs"]
    )


def heavy_hitter_addresses(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find gateways and other addresses that send more than a given share of all events."""
    heavy_hitters_df = traffic.find_heavy_hitters(
        InputTables(spark, data_dir)["landed_logs"], share
    )
    return heavy_hitters_df.withColumnRenamed("events", "estimated_events")


def ip_point_lookup(
    spark: SparkSession, data_dir: str, address: str = "100.64.7.255"
) -> DataFrame:
    """Look up the location and time zone of a single address."""
    return lookup.find_ranges_containing(
        InputTables(spark, data_dir)["ip_locations"], address
    ).drop("join_key")


def ip_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each version 2 record with the location and time zone of every range containing its address."""
    inputs = InputTables(spark, data_dir)
    raw_df = inputs.spread("game_logs")
    return lookup.IpGeolocator(inputs["ip_locations"]).locate(
        logs_v2(raw_df), lambda: logs_v2(sample_rows(raw_df))
    )


def ip_bucket_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate records by emulating a join on the vendor's bucket key, and add their local time.

    The vendor keys a range by its start address only, so this finds fewer matches than ``ip_range_join``.
    """
    inputs = InputTables(spark, data_dir)
    geolocator = lookup.IpGeolocator(
        lookup.clip_to_supplied_bucket(inputs["ip_locations"])
    )
    raw_df = inputs.spread("game_logs")
    logs_df = logs_v2(raw_df).select(
        "ip_address", "user_login", "user_event", "datetime_iso8601"
    )
    located_df = geolocator.locate(logs_df, lambda: logs_v2(sample_rows(raw_df)))
    return located_df.withColumn(
        "game_event_ltz", try_local_time("datetime_iso8601", "timezone")
    )


def geo_bucket_index(
    spark: SparkSession, data_dir: str, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Write each range once per bucket it spans, so that SQL joins on the bucket key find every match."""
    inputs = InputTables(spark, data_dir)
    exploded_df = lookup.explode_ranges_by_bucket(
        inputs["ip_locations"], bucket_bits
    ).sortWithinPartitions("join_key")
    return inputs.new_table("range_index", schemas.IP_LOCATIONS, exploded_df).read()


def geo_range_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write non-overlapping ranges, so that enrichment yields at most one location per event."""
    inputs = InputTables(spark, data_dir)
    disjoint_df = lookup.disjoint_ranges(inputs["ip_locations"])
    return inputs.new_table("disjoint_ranges", disjoint_df.schema, disjoint_df).read()


def geo_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ranges for invalid bounds, unknown time zones, incomplete bucket key coverage, duplicates and overlaps."""
    return audits.audit_ranges(InputTables(spark, data_dir)["ip_locations"])


def geo_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the vendor's address coverage and the unmatched landed traffic in each."""
    inputs = InputTables(spark, data_dir)
    return audits.find_coverage_gaps(inputs["ip_locations"], inputs["landed_logs"])


def bucket_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed events per range that a join on the vendor's bucket key fails to match."""
    inputs = InputTables(spark, data_dir)
    return audits.find_bucket_key_losses(inputs["ip_locations"], inputs["landed_logs"])


def stale_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored locations that no longer match the current ranges, since merges never update them."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_stored_locations(
        inputs["logs_enhanced"], inputs["ip_locations"]
    )
