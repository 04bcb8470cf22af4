"""Reports over the stage backed by the ``stage_files`` table. Use ``scans`` directly for a stage directory."""

from pyspark.sql import DataFrame, SparkSession

from daypart.plans.logs.views import FIELDS
from daypart.plans.staging import scans
from daypart.sources.inputs import InputTables
from daypart.sql_access import register_sql_views

NEW_AND_NESTED_KEYS_SQL = f"""
    SELECT file_path, row_no, json_text(record) AS raw_log,
           concat_ws(',', sort_array(array_except(map_keys(members), array{FIELDS}))) AS new_keys,
           if(json_type(agent) = 'string', agent::string, NULL) AS device_agent,
           if(json_type(first_mod) = 'string', first_mod::string, NULL) AS first_mod,
           if(json_type(ping) = 'number', try_cast(json_text(ping) AS double), NULL) AS ping_ms
    FROM (SELECT *, try_cast(record AS map<string, variant>) AS members,
                 record:device.agent AS agent, record:mods[0] AS first_mod, record:ping_ms AS ping
          FROM stage)
"""


def stage_list(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """List staged files with their sizes and modification times, optionally filtered by prefix."""
    return scans.list_files(InputTables(spark, data_dir).stage(prefix))


def stage_json_scan(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Query the staged records in place, each with its file path and row number."""
    return scans.scan_json(InputTables(spark, data_dir).stage(prefix))


def stage_file_lineage(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Preview a load into the landing table, returning typed records with their source file and row number."""
    return scans.scan_typed(InputTables(spark, data_dir).stage(prefix)).drop("load_ltz")


def json_format_strict(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Validate each staged file as strict JSON and report the reason for any rejection."""
    return scans.validate(InputTables(spark, data_dir).stage(prefix))


def stage_text_scan(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Return the first comma-separated field of every staged line, whether or not the file is JSON."""
    return scans.scan_text(InputTables(spark, data_dir).stage(prefix))


def feed_schema_profile(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Profile each feed's JSON keys, their types and when they first appeared, to detect schema drift."""
    return scans.profile_fields(InputTables(spark, data_dir).stage(prefix))


def stage_record_sql(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "",
    statement: str = NEW_AND_NESTED_KEYS_SQL,
) -> DataFrame:
    """Run SQL over the full staged records in the ``stage`` view. The default query shows new and nested keys."""
    register_sql_views(spark, {"stage": InputTables(spark, data_dir).stage(prefix)})
    return spark.sql(statement)
