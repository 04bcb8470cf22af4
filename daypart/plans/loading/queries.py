"""Queries that load the staged files in ``stage_files`` into new tables in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.functions.strict_json import json_text
from daypart.operators.frames import never_broadcast
from daypart.plans.loading import jobs, repair
from daypart.plans.logs import views
from daypart.schemas import LINEAGE_COLUMNS
from daypart.session import new_work_dir
from daypart.sources.inputs import InputTables


def feed_upgrade_load(
    spark: SparkSession,
    data_dir: str,
    old_prefix: str = "launch/",
    new_prefix: str = "revised/",
) -> DataFrame:
    """Load both feed versions into one raw table and return its view after the schema upgrade."""
    inputs = InputTables(spark, data_dir)
    raw_table = jobs.load_raw(
        spark, inputs.stage(old_prefix), new_work_dir(spark, "raw")
    )
    views.create_view("logs", views.logs_v1(raw_table.read()))
    logs_df = jobs.upgrade_feed(raw_table, inputs.stage(new_prefix), "logs")
    return logs_df.withColumn("raw_log", json_text("raw_log"))


def live_logs_view(
    spark: SparkSession, data_dir: str, prefix: str = "live/"
) -> DataFrame:
    """Load the live feed into a dedicated raw table and create the ``live_logs`` view over it."""
    raw_table = jobs.load_raw(
        spark, InputTables(spark, data_dir).stage(prefix), new_work_dir(spark, "raw")
    )
    logs_df = views.create_view(
        "live_logs", views.logs_v2(raw_table.read()), views.V2_COLUMNS
    )
    return logs_df.withColumn("raw_log", json_text("raw_log"))


def landing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and backfill the landing table. ``copies`` is each record's row count before the repair."""
    inputs = InputTables(spark, data_dir)
    landing_table = inputs.working_copy("landed_logs")
    counts_df = (
        landing_table.read().groupBy(*LINEAGE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    repair.deduplicate_landing(landing_table)
    repair.backfill_missing_records(landing_table, inputs.stage(), inputs["file_loads"])
    return (
        landing_table.read()
        .drop("load_ltz")
        .join(never_broadcast(counts_df), list(LINEAGE_COLUMNS), "left")
        .fillna(0, ["copies"])
    )
