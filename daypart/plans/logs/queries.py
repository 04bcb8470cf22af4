"""Typed views over ``game_logs``."""

from pyspark.sql import DataFrame, SparkSession

from daypart.plans.logs import views
from daypart.sources.inputs import InputTables


def logs_view_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the version 1 ``logs`` view: all records, with the ``agent`` column."""
    return views.create_view(
        "logs", views.logs_v1(InputTables(spark, data_dir).spread("game_logs"))
    )


def logs_view_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the version 2 ``logs`` view: records whose ``agent`` is null, with the ``ip_address`` column."""
    raw_df = InputTables(spark, data_dir).spread("game_logs")
    return views.create_view("logs", views.logs_v2(raw_df), views.V2_COLUMNS)


def login_search(
    spark: SparkSession, data_dir: str, substring: str = "moth"
) -> DataFrame:
    """Find the events of every gamer whose login contains ``substring``."""
    return views.search_logins(InputTables(spark, data_dir)["game_logs"], substring)
