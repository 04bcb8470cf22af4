"""Traffic reports by source IP address. Each aggregates first so that an address is parsed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.ip import ip_bucket, is_valid_ip, parse_ip, register_ip_functions
from daypart.session import checkpoint_to_shared_dir

_TRAFFIC_PER_BUCKET_SQL = """
    SELECT join_key, sum(events) AS events, count(ip_int) AS addresses,
           min(ip_int) AS lowest_ip_int, max(ip_int) AS highest_ip_int
    FROM (SELECT ip_to_join_key(ip_address) AS join_key, ip_to_int(ip_address) AS ip_int, events
          FROM {per_address})
    GROUP BY join_key
"""


def count_events_per_address(events: DataFrame) -> DataFrame:
    """Count the events for each distinct ``ip_address``, including invalid addresses."""
    return events.groupBy("ip_address").agg(F.count("*").alias("events"))


def parse_addresses(events: DataFrame) -> DataFrame:
    """Return each distinct address with its family, integer value and bucket (all null if invalid) and event count."""
    parsed_df = count_events_per_address(events).withColumn(
        "parsed", parse_ip("ip_address")
    )
    return parsed_df.select(
        "ip_address",
        "parsed.family",
        "parsed.ipv4",
        ip_bucket("parsed.ipv4").alias("join_key"),
        "events",
    )


def aggregate_traffic_per_bucket(events: DataFrame) -> DataFrame:
    """Count events and addresses per bucket using the registered IP address SQL functions."""
    register_ip_functions(events.sparkSession)
    return events.sparkSession.sql(
        _TRAFFIC_PER_BUCKET_SQL, per_address=count_events_per_address(events)
    )


def find_heavy_hitters(events: DataFrame, share: float) -> DataFrame:
    """Return valid addresses that send more than ``share`` of all events from valid addresses. Counts are exact."""
    counts_df = checkpoint_to_shared_dir(count_events_per_address(events)).filter(
        is_valid_ip("ip_address")
    )
    total_events = counts_df.agg(F.coalesce(F.sum("events"), F.lit(0))).first()[0]
    heavy_hitters_df = counts_df.filter(F.col("events") > share * total_events)
    return heavy_hitters_df.withColumn("total_events", F.lit(total_events).cast("long"))
