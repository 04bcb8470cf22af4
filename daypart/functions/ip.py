"""Validate IPv4 addresses and convert them to integers and buckets.

A valid address is four dot-separated decimal octets from 0 to 255, with no leading zeros or surrounding
characters. Conversions return null rather than raising an error for any other input, including IPv6.
"""

from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_IPV4_ADDRESS = 2**32 - 1
BUCKET_BITS = 16

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = (
    rf"\A{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)


def is_valid_ip(address: Column | str) -> Column:
    """Check whether the string is a valid IPv4 address. Null input returns null."""
    return F.rlike(address, F.lit(_IPV4_PATTERN))


def ip_to_int(address: Column | str) -> Column:
    """Convert an IPv4 address to an integer from 0 to 4294967295."""
    octets = [
        F.substring_index(F.substring_index(address, ".", position), ".", -1).try_cast(
            "long"
        )
        for position in (1, 2, 3, 4)
    ]
    ip_int = reduce(lambda acc, octet: F.shiftleft(acc, 8).bitwiseOR(octet), octets)
    return F.when(is_valid_ip(address), ip_int)


def ip_bucket(ip_int: Column | str, bucket_bits: int = BUCKET_BITS) -> Column:
    """Return the bucket ID of an integer IP address, with ``2 ** bucket_bits`` addresses per bucket."""
    return F.shiftright(ip_int, bucket_bits)


def ip_to_join_key(address: Column | str, bucket_bits: int = BUCKET_BITS) -> Column:
    """Return the address's bucket ID, which IP range providers use as the join key in their tables."""
    return ip_bucket(ip_to_int(address), bucket_bits)


def parse_ip(address: Column | str) -> Column:
    """Parse an address into a struct of ``host``, ``family`` and ``ipv4``."""
    is_valid = is_valid_ip(address)
    family = F.when(is_valid, 4)
    parsed = F.named_struct(
        F.lit("host"),
        address,
        F.lit("family"),
        family,
        F.lit("ipv4"),
        ip_to_int(address),
    )
    return F.when(is_valid, parsed)


def register_ip_functions(spark: SparkSession) -> None:
    """Register ``ip_to_int``, ``ip_to_join_key`` and ``parse_ip`` as SQL functions, which Spark inlines."""
    ip_int_sql = " + ".join(
        f"shiftleft(try_cast(split_part(address, '.', {position}) AS BIGINT), {32 - 8 * position})"
        for position in (1, 2, 3, 4)
    )
    functions = {
        "ip_to_int": ip_int_sql,
        "ip_to_join_key": f"({ip_int_sql}) >> {BUCKET_BITS}",
        "parse_ip": f"named_struct('host', address, 'family', 4, 'ipv4', {ip_int_sql})",
    }
    for name, body in functions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(address STRING) "
            f"RETURN CASE WHEN address RLIKE r'{_IPV4_PATTERN}' THEN {body} END"
        )
