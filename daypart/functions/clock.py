"""Event times, time zones and durations.

Event times are wall-clock timestamps (``timestamp_ntz``). Several Spark functions, such as ``date_trunc`` and
``timestampdiff``, convert them through the session time zone, shifting values that fall in a daylight saving
gap. The functions here avoid that conversion, so their results do not depend on the session time zone.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ISO_8601 = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)

# IANA names missing from Java's available zone IDs. Spark resolves all of them except ROC.
_EXTRA_TIME_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST", "ROC")


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring any UTC offset. Invalid input returns null."""
    return F.regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")


@cache
def known_zones() -> tuple[str, ...]:
    """Return the supported IANA time zone names, read from the JVM because it performs the conversions."""
    java = SparkSession.active().sparkContext._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return tuple(
        sorted(
            {
                *(zone for zone in zone_ids if not zone.startswith("SystemV/")),
                *_EXTRA_TIME_ZONES,
            }
        )
    )


def is_known_zone(column_name: str) -> Column:
    """Check whether the column exactly matches an IANA time zone name. Never returns null."""
    # Use a single SQL expression, because ``isin`` would make 600 calls to the JVM.
    zone_literals = ", ".join(f"'{zone}'" for zone in known_zones())
    return F.expr(f"coalesce(`{column_name}` IN ({zone_literals}), false)")


def local_time(utc_time: Column | str, zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time, accounting for daylight saving. ``zone`` must be a known time zone."""
    zone = _to_column(zone)
    return F.convert_timezone(
        F.lit("UTC"), F.when(zone == "ROC", "Asia/Taipei").otherwise(zone), utc_time
    )


def try_local_time(utc_time: Column | str, zone_column_name: str) -> Column:
    """Like ``local_time``, but return null for unknown time zones."""
    return F.when(
        is_known_zone(zone_column_name), local_time(utc_time, zone_column_name)
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two wall-clock timestamps, rounded towards negative infinity."""
    return F.floor((_to_column(end) - _to_column(start)).cast("decimal(18,6)")).cast(
        "long"
    )


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of length ``seconds`` that contains the timestamp."""
    return F.floor(seconds_between(_epoch(), timestamp) / seconds)


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp),
        _to_column(timestamp).cast("date").cast("timestamp_ntz"),
    )


def start_of_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a wall-clock timestamp."""
    day = _to_column(timestamp).cast("date")
    return F.date_sub(day, F.weekday(day))
