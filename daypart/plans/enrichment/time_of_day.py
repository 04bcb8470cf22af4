"""Lookup table that maps each hour to a time-of-day label."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from daypart.schemas import NUMBER, TEXT
from daypart.sources.table import MAX_LENGTH, Table

# The standard labels, each with the local hours it covers.
STANDARD_LABELS = {
    "Late at night": (0, 1, 2),
    "Toward morning": (3, 4, 5),
    "Early morning": (6, 7, 8),
    "Mid-morning": (9, 10),
    "Late morning": (11, 12),
    "Early afternoon": (13, 14),
    "Mid-afternoon": (15, 16),
    "Late afternoon": (17, 18),
    "Early evening": (19, 20),
    "Late evening": (21, 22, 23),
}

_LOOKUP_SCHEMA = StructType(
    [
        StructField("hour", NUMBER),
        StructField("tod_name", TEXT, metadata={MAX_LENGTH: 25}),
    ]
)


def build_lookup_df(
    spark: SparkSession, labels: Mapping[str, Sequence[int]] = STANDARD_LABELS
) -> DataFrame:
    """Build a DataFrame with one row per ``hour`` and its ``tod_name``."""
    entries = [
        F.struct(F.lit(hour).cast("long").alias("hour"), F.lit(label).alias("tod_name"))
        for label, hours in labels.items()
        for hour in hours
    ]
    return spark.tvf.inline(F.array(*entries))


def create_lookup(
    spark: SparkSession,
    path: str,
    labels: Mapping[str, Sequence[int]] = STANDARD_LABELS,
) -> Table:
    """Create or replace the lookup table. Labels longer than 25 characters are rejected."""
    return Table.create(
        spark, path, _LOOKUP_SCHEMA, build_lookup_df(spark, labels), if_exists="replace"
    )


def with_time_of_day(
    df: DataFrame,
    lookup: DataFrame,
    local_time_col: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add the ``tod_name`` of the local hour. An inner join drops rows whose hour is not in the lookup."""
    # The lookup has one row per hour, so at most 24 rows are broadcast.
    labels = F.broadcast(lookup.filter(F.col("hour").between(0, 23)))
    return df.join(labels, F.hour(local_time_col) == F.col("hour"), how).drop("hour")


def summarise_labels(lookup: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return each label's hours, in descending order, and the number of enriched events in those local hours."""
    hourly_counts = enriched.groupBy(F.hour("game_event_ltz").alias("hour")).count()
    return (
        lookup.join(hourly_counts, "hour", "left")
        .groupBy("tod_name")
        .agg(
            F.expr("listagg(hour, ',') WITHIN GROUP (ORDER BY hour DESC)").alias(
                "hours"
            ),
            F.coalesce(F.sum("count"), F.lit(0)).alias("events"),
        )
    )
