"""Active gamer and retention metrics. Any event with a login and a timestamp counts as activity on its UTC date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypart.functions.clock import start_of_week
from daypart.operators.frames import all_not_null

# 2 ** 14 registers keep a sketch's standard error under 1%, in about 16 KB.
_SKETCH_BITS = 14


def _event_date() -> Column:
    return F.col("datetime_iso8601").cast("date")


def _active_periods(events: DataFrame, period: Column) -> DataFrame:
    """Return each login's distinct periods. The date range bounds their number, so a per-login window is safe."""
    valid_events = events.filter(all_not_null(["user_login", "datetime_iso8601"]))
    return valid_events.select("user_login", period).distinct()


def count_daily_active_gamers(events: DataFrame) -> DataFrame:
    """Compute exact counts of active, new and trailing seven-day active gamers per date."""
    day = F.col("day")
    login_window = Window.partitionBy("user_login").orderBy("day")
    # An active day also counts towards the next six days, but stops before the gamer's next active day.
    active_until = F.least(
        F.date_add(day, 6), F.date_sub(F.lead(day).over(login_window), 1)
    )
    active_days = _active_periods(events, _event_date().alias("day")).withColumns(
        {"is_first": F.lag(day).over(login_window).isNull(), "until": active_until}
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.datediff("until", day)))
    is_active_day = F.col("age") == 0
    return (
        active_days.withColumn("age", day_offsets)
        .groupBy(F.date_add(day, F.col("age")).alias("event_date"))
        .agg(
            F.count_if(is_active_day).alias("active_gamers"),
            F.count_if(is_active_day & F.col("is_first")).alias("new_gamers"),
            F.count("*").alias("active_7_days"),
        )
        .filter(F.col("active_gamers") > 0)
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active gamers and retention rate for each cohort of gamers first seen in the same week."""
    weeks = _active_periods(events, start_of_week("datetime_iso8601").alias("week"))
    weeks = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_login"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_counts = weeks.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_gamers")
    )
    # The whole cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_gamers").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_gamers"),
        "active_gamers",
        (F.col("active_gamers") / cohort_size).alias("retention"),
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and HyperLogLog sketches of gamers and IP addresses per date."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which are valid values here.
        return F.hll_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
        )

    return (
        events.filter(F.col("datetime_iso8601").isNotNull())
        .groupBy(_event_date().alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            build_sketch("user_login").alias("gamers"),
            build_sketch("ip_address").alias("addresses"),
        )
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and for ``all`` from daily sketches. A date may have several."""
    day = F.col("event_date").cast("string")
    periods = F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all")))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("gamers", "addresses")
    )
    by_period = sketches.withColumn("period", periods).groupBy("period")
    return by_period.agg(F.sum("events").alias("events"), *estimates)
