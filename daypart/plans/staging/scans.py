"""Reports over staged files, for inspecting a feed before loading it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.strict_json import json_type, text_field
from daypart.plans.loading.loader import landing_columns, current_load_timestamp
from daypart.plans.logs.views import FIELDS
from daypart.sources.formats import validate_files, read_lines, read_records
from daypart.sources.stage import Stage


def _extract_path_prefix() -> Column:
    path = F.col("file_path")
    return (
        F.when(path.contains("/"), F.substring_index(path, "/", 1))
        .otherwise("")
        .alias("prefix")
    )


def list_files(stage: Stage) -> DataFrame:
    """List each file with its top-level directory, stored size and modification time."""
    return stage.listing().select(
        "file_path", _extract_path_prefix(), "size_bytes", "modified_at"
    )


def scan_json(stage: Stage) -> DataFrame:
    """Read records from well-formed files, returning the file path, row number and fields as strings."""
    fields = (text_field("record", name).alias(name) for name in FIELDS)
    return read_records(stage.files()).select("file_path", "row_no", *fields)


def scan_whole(stage: Stage) -> DataFrame:
    """Read records from well-formed files, returning the file path, row number and full ``record`` as a variant."""
    return read_records(stage.files()).select("file_path", "row_no", "record")


def scan_typed(stage: Stage) -> DataFrame:
    """Return the rows that a load into a landing table would insert if it ran now."""
    return read_records(stage.files()).select(
        *landing_columns(current_load_timestamp())
    )


def validate(stage: Stage) -> DataFrame:
    """Return each file's strict JSON validation result, with a record count for valid files."""
    return validate_files(stage.files())


def scan_text(stage: Stage) -> DataFrame:
    """Read each line up to its first comma, matching a stage's default when no file format is specified."""
    first_field = F.substring_index("line", ",", 1).alias("first_field")
    return read_lines(stage.files()).select("file_path", "line_no", first_field)


def profile_fields(stage: Stage) -> DataFrame:
    """Count records and files per top-level directory, key and JSON type, with first and last modification times."""
    fields_df = read_records(stage.files()).select(
        "file_path",
        "modified_at",
        F.explode(F.col("record").try_cast("map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    return fields_df.groupBy(
        _extract_path_prefix(), "field_name", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct("file_path").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
