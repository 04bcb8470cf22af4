"""Find the supplier's ranges that hold an address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import is_known_zone
from daypart.functions.ip import BUCKET_BITS, MAX_IPV4_ADDRESS, ip_bucket, ip_to_int
from daypart.operators.frames import with_columns_evaluated_once, nulls_last
from daypart.operators.intervals import flatten
from daypart.operators.range_join import RangeIndex, clip_ranges
from daypart.operators.salting import Sampler, sample_rows

LOCATION_COLUMNS = ("city", "region", "country", "timezone")
STORED_LOCATION_COLUMNS = ("city", "region", "country", "gamer_ltz_name")


def has_valid_bounds() -> Column:
    """Whether a range's bounds are in order and inside the IPv4 address space; never null."""
    start = F.col("start_ip_int")
    end = F.col("end_ip_int")
    return F.coalesce(
        (start >= 0) & (start <= end) & (end <= MAX_IPV4_ADDRESS), F.lit(False)
    )


def select_address_bounds(ranges: DataFrame, *columns: Column | str) -> DataFrame:
    """The first and last address, ``low`` and ``high``, and ``columns`` of each range that holds any."""
    return clip_ranges(ranges, F.col("start_ip_int"), F.col("end_ip_int"), *columns)


class IpGeolocator:
    """Joins rows to ``columns`` of every range that holds their ``ip_address``; other rows drop out."""

    def __init__(self, ranges: DataFrame, columns: Sequence[str] = LOCATION_COLUMNS):
        self._index = RangeIndex(select_address_bounds(ranges, *columns))

    def locate(self, rows: DataFrame, sample: Sampler | None = None) -> DataFrame:
        """Where ``rows`` are costly to compute twice, ``sample`` their addresses at an earlier step."""
        sample = sample or address_sampler(rows)
        located = self._index.join(
            with_ip_number(rows), "_ip", sample=lambda: with_ip_number(sample())
        )
        return located.drop("_ip", "low", "high")


def address_sampler(rows: DataFrame) -> Sampler:
    """Samples the rows' addresses, reading no other column."""
    return lambda: sample_rows(rows.select("ip_address"))


def with_ip_number(rows: DataFrame) -> DataFrame:
    """Add ``_ip``, the number of the row's ``ip_address``."""
    return with_columns_evaluated_once(rows, _ip=ip_to_int("ip_address"))


def clip_to_supplied_bucket(ranges: DataFrame) -> DataFrame:
    """Each range cut to the bucket that its ``join_key`` names, which is all a join on that key can find."""
    start = F.col("start_ip_int")
    end = F.col("end_ip_int")
    first = F.shiftleft("join_key", BUCKET_BITS)
    last = first.bitwiseOR(2**BUCKET_BITS - 1)
    listed = ranges.filter(
        (start <= end) & F.col("join_key").between(0, MAX_IPV4_ADDRESS >> BUCKET_BITS)
    )
    return listed.withColumns(
        {"start_ip_int": F.greatest(start, first), "end_ip_int": F.least(end, last)}
    )


def explode_ranges_by_bucket(
    ranges: DataFrame, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Each well-bounded range once for every bucket it touches, with that bucket as its ``join_key``."""
    buckets = F.sequence(
        ip_bucket("start_ip_int", bucket_bits), ip_bucket("end_ip_int", bucket_bits)
    )
    return ranges.filter(has_valid_bounds()).withColumn("join_key", F.explode(buckets))


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """The well-bounded ranges with a known zone, without overlaps: the narrowest wins, then the first to start."""
    place = F.struct(*nulls_last(LOCATION_COLUMNS)).alias("place")
    usable = select_address_bounds(
        ranges.filter(has_valid_bounds() & is_known_zone("timezone")), place
    )
    runs = flatten(usable, "place", F.col("high") - F.col("low"), F.col("low"))
    return runs.select(
        "low", "high", *(f"place.{name}" for name in LOCATION_COLUMNS)
    ).toDF("start_ip_int", "end_ip_int", *LOCATION_COLUMNS)


def find_ranges_containing(ranges: DataFrame, address: str) -> DataFrame:
    """The ranges that hold one address. Its number folds to a constant, so both tests reach the scan."""
    number = ip_to_int(F.lit(address))
    return ranges.filter(
        (F.col("start_ip_int") <= number) & (F.col("end_ip_int") >= number)
    )
