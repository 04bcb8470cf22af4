"""Queries over the input tables for enrichment, the time-of-day lookup and dropped events."""

from pyspark.sql import DataFrame, SparkSession

from daypart.plans.enrichment import time_of_day
from daypart.plans.enrichment.drops import find_dropped_events
from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.enrichment.recovery import impute_missing_locations
from daypart.session import new_work_dir
from daypart.sources.inputs import InputTables


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event in the raw table with location, time zone, local time, weekday and time of day."""
    inputs = InputTables(spark, data_dir)
    return Enricher.from_inputs(inputs).enrich_raw(inputs.spread("game_logs"))


def time_of_day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard time-of-day lookup, and report each label's hours and enriched event count as a check."""
    lookup = time_of_day.create_lookup(spark, new_work_dir(spark, "time_of_day"))
    return time_of_day.summarise_labels(
        lookup.read(), InputTables(spark, data_dir)["logs_enhanced"]
    )


def enrichment_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed rows that enrichment would drop to a quarantine table, each with the reason."""
    inputs = InputTables(spark, data_dir)
    dropped = find_dropped_events(inputs["landed_logs"], inputs["ip_locations"])
    return inputs.new_table("quarantine", dropped.schema, dropped).read()


def recover_unlocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the gamer's last known location for landed events that cannot be geolocated."""
    inputs = InputTables(spark, data_dir)
    return impute_missing_locations(
        inputs["landed_logs"].drop("load_ltz"),
        inputs["ip_locations"],
        inputs["time_of_day_lu"],
    )
