"""Hourly activity profiles per gamer, used as features by the UTC offset and segmentation models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.operators.frames import all_not_null

HOURS = range(24)


def build_hourly_profiles(
    df: DataFrame, gamer_column: str, time_column: str
) -> DataFrame:
    """Return each gamer's count of timestamped ``events`` and the fraction in each hour of the day (``shares``)."""
    hours_df = df.filter(all_not_null([gamer_column, time_column])).select(
        gamer_column, F.hour(time_column).alias("hour")
    )
    shares = F.array(
        *(F.count_if(F.col("hour") == hour) / F.count("*") for hour in HOURS)
    )
    return hours_df.groupBy(gamer_column).agg(
        F.count("*").alias("events"), shares.alias("shares")
    )


def weighted_share_sum(weight: Column | int = 1) -> Column:
    """Return an aggregate expression for the element-wise weighted sum of a group's ``shares``."""
    return F.array(*(F.sum(F.col("shares")[hour] * weight) for hour in HOURS))
