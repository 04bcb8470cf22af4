"""Audience metrics by location and time of day, computed from enriched events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypart.operators.frames import all_not_null

_LOCATION_COLUMNS = ("country", "region", "city")
_ROLLUP_LEVELS = ("world", *_LOCATION_COLUMNS)


def aggregate_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Count events and gamers per country, local weekday and time of day, with the share of the country's events."""
    counts = enriched.groupBy("country", "dow_name", "tod_name").agg(
        F.count("*").alias("events"), F.count_distinct("gamer_name").alias("gamers")
    )
    country_events = F.sum("events").over(Window.partitionBy("country"))
    return counts.withColumn("country_share", F.col("events") / country_events)


def geo_rollup(enriched: DataFrame) -> DataFrame:
    """Compute exact counts of events, distinct gamers and distinct addresses per city, region, country and worldwide.

    Events are pre-aggregated to one row per city and gamer or address. Only those rows are expanded to the four
    levels, whereas a plain rollup with two distinct counts would replicate every event twelve times.
    """
    pre_aggregated = (
        enriched.unpivot(
            list(_LOCATION_COLUMNS), ["gamer_name", "ip_address"], "kind", "who"
        )
        .groupBy(
            *_LOCATION_COLUMNS, (F.col("kind") == "gamer_name").alias("is_gamer"), "who"
        )
        .agg(F.count("*").alias("events"))
    )
    level = F.col("level")
    rollup_cols = (
        F.when(level >= depth, F.col(name)).alias(name)
        for depth, name in enumerate(_LOCATION_COLUMNS, 1)
    )
    # Emit the world-level row even when the input is empty.
    world_row = enriched.sparkSession.range(1, numPartitions=1).select(
        F.lit("world").alias("geo_level")
    )
    is_gamer = F.col("is_gamer")
    has_identifier = F.col("who").isNotNull()
    return (
        pre_aggregated.select(
            "*",
            F.posexplode(F.array(*map(F.lit, _ROLLUP_LEVELS))).alias(
                "level", "geo_level"
            ),
        )
        .groupBy("geo_level", *rollup_cols, "is_gamer", "who")
        .agg(F.sum("events").alias("events"))
        .unionByName(world_row, allowMissingColumns=True)
        .groupBy("geo_level", *_LOCATION_COLUMNS)
        .agg(
            F.sum(F.when(is_gamer, F.col("events")).otherwise(0)).alias("events"),
            F.count_if(is_gamer & has_identifier).alias("gamers"),
            F.count_if(~is_gamer & has_identifier).alias("addresses"),
        )
    )


def top_cities(enriched: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` cities by gamer count for each time of day. Each task emits only its local top N."""
    city_counts = (
        enriched.filter(all_not_null(["tod_name", "city", "gamer_name"]))
        .groupBy("tod_name", *_LOCATION_COLUMNS)
        .agg(
            F.count_distinct("gamer_name").alias("gamers"), F.count("*").alias("events")
        )
    )
    rank_window = Window.partitionBy("tod_name").orderBy(
        F.desc("gamers"), *map(F.asc_nulls_last, _LOCATION_COLUMNS)
    )
    return (
        city_counts.withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top_n)
        .select("tod_name", "city_rank", *_LOCATION_COLUMNS, "gamers", "events")
    )
