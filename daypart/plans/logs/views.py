"""Schema-on-read views over a raw table, whose single column stores each record as a variant or JSON text.

The feed has two schema versions: version 1 has an ``agent`` field, which version 2 replaces with ``ip_address``.
Both are stored in the same raw table, and a null ``agent`` identifies version 2.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import parse_event_time
from daypart.functions.strict_json import (
    json_text,
    text_field,
    strip_number_markers,
    with_parsed_json,
)
from daypart.schemas import TEXT

FIELDS = ("agent", "user_event", "user_login", "datetime_iso8601", "ip_address")
V2_COLUMNS = ("user_event", "user_login", "datetime_iso8601", "ip_address", "raw_log")


def stores_json_text(raw_df: DataFrame) -> bool:
    """Return whether the raw table stores records as JSON text rather than variants."""
    return raw_df.schema[0].dataType == TEXT


def record_text(raw_df: DataFrame) -> Column:
    """Return the raw record column as JSON text."""
    return (
        F.col(raw_df.columns[0])
        if stores_json_text(raw_df)
        else json_text(raw_df.columns[0])
    )


def typed_records(raw_df: DataFrame) -> DataFrame:
    """Extract each record's fields and parse its event time, keeping the original record as ``raw_log``."""
    records_df = raw_df.select(F.col(raw_df.columns[0]).alias("raw_log"))
    if stores_json_text(raw_df):
        schema = "struct<{}>".format(", ".join(f"{name}: string" for name in FIELDS))
        fields = (
            strip_number_markers(F.col(f"fields.{name}")).alias(name) for name in FIELDS
        )
        untyped_df = with_parsed_json(
            records_df, F.col("raw_log"), "fields", schema
        ).select(*fields, "raw_log")
    else:
        untyped_df = records_df.select(
            *(text_field("raw_log", name).alias(name) for name in FIELDS), "raw_log"
        )
    return untyped_df.withColumn(
        "datetime_iso8601", parse_event_time("datetime_iso8601")
    )


def logs_v1(raw_df: DataFrame) -> DataFrame:
    """Return all records in the version 1 schema, which includes ``agent``."""
    return typed_records(raw_df).drop("ip_address")


def logs_v2(raw_df: DataFrame) -> DataFrame:
    """Return only version 2 records in the current schema, which includes ``ip_address``."""
    return typed_records(raw_df).filter(F.col("agent").isNull()).drop("agent")


def create_view(
    name: str, df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Create or replace the temporary view ``name`` from ``df`` and return it."""
    (df.toDF(*column_names) if column_names else df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def search_logins(raw_df: DataFrame, substring: str) -> DataFrame:
    """Return the version 2 records whose login contains ``substring`` (case-sensitive)."""
    # Letters in a parsed login can only come from the same letters in the raw JSON, an escape sequence or
    # number formatting (the exponent "E"), so most records can be filtered out before parsing.
    if stores_json_text(raw_df) and substring.isalpha() and substring != "E":
        raw_df = raw_df.filter(
            record_text(raw_df).contains(substring) | record_text(raw_df).contains("\\")
        )
    return logs_v2(raw_df).filter(F.col("user_login").contains(substring))
