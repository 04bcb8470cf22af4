"""Report the events that enrichment silently drops, with the reason for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import is_known_zone
from daypart.operators.intervals import split_into_disjoint_intervals
from daypart.operators.range_join import RangeIndex
from daypart.plans.geo.lookup import (
    address_sampler,
    select_address_bounds,
    with_ip_number,
)
from daypart.session import checkpoint_to_shared_dir


def find_dropped_events(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the events that produce no enriched row, each with the first ``reason`` that applies.

    The ranges are first split into disjoint intervals. Each event then matches at most one, so
    overlapping ranges cause no join fan-out and the events do not need to be re-aggregated.
    """
    bounds = select_address_bounds(ranges, "timezone")
    intervals = split_into_disjoint_intervals(
        bounds, _listed=F.lit(True), _zoned=is_known_zone("timezone")
    ).filter("_listed")
    index = RangeIndex(checkpoint_to_shared_dir(intervals))
    sampler = address_sampler(events)
    joined = index.join(
        with_ip_number(events), "_ip", "left", lambda: with_ip_number(sampler())
    )
    reason = (
        F.when(F.col("ip_address").isNull(), "no_address")
        .when(F.col("_ip").isNull(), "invalid_address")
        .when(F.col("_listed").isNull(), "no_range")
        .when(~F.col("_zoned"), "no_zone")
        .when(F.col("datetime_iso8601").isNull(), "no_time")
    )
    return joined.select(*events.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
