"""Queries that train and apply the models on the input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from daypart.plans.models import offsets, returns, segments
from daypart.sources.inputs import InputTables


def play_time_segments(
    spark: SparkSession, data_dir: str, min_events: int = 10
) -> DataFrame:
    """Cluster gamers into four audience segments by their hourly activity in local time."""
    return segments.assign_play_time_segments(
        InputTables(spark, data_dir)["logs_enhanced"], min_events
    )


def gamer_return_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-11-15 00:00:00",
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each gamer's return probability as of a UTC cutoff, alongside the actual outcome."""
    landed_df = InputTables(spark, data_dir)["landed_logs"]
    return returns.predict_return_scores(
        landed_df, datetime.fromisoformat(cutoff), timedelta(days=horizon_days)
    )


def utc_offset_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every gamer's UTC offset from hourly activity, as a fallback when IP geolocation fails."""
    inputs = InputTables(spark, data_dir)
    return offsets.estimate_offsets(inputs["landed_logs"], inputs["logs_enhanced"])
