"""Schema definitions for the tables that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
NUMBER = LongType()
TIMESTAMP_LTZ = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STAGE_FILES = build_schema(
    file_path=TEXT, modified_at=TIMESTAMP_LTZ, content=BinaryType()
)

RAW = build_schema(raw_log=VariantType())

RAW_TEXT = build_schema(raw_log=TEXT)

LANDING = build_schema(
    log_file_name=TEXT,
    log_file_row_id=NUMBER,
    load_ltz=TIMESTAMP_LTZ,
    datetime_iso8601=TIMESTAMP_NTZ,
    user_event=TEXT,
    user_login=TEXT,
    ip_address=TEXT,
)

FILE_LOADS = build_schema(
    load_id=NUMBER, log_file_name=TEXT, load_ltz=TIMESTAMP_LTZ, row_count=NUMBER
)

# For a rejected file, ``row_count`` is null and ``verdict`` holds the rejection reason.
LOAD_HISTORY = build_schema(
    log_file_name=TEXT,
    load_ltz=TIMESTAMP_LTZ,
    row_count=NUMBER,
    verdict=TEXT,
    modified_at=TIMESTAMP_LTZ,
    load_batch_id=NUMBER,
)

IP_LOCATIONS = build_schema(
    start_ip=TEXT,
    end_ip=TEXT,
    start_ip_int=NUMBER,
    end_ip_int=NUMBER,
    city=TEXT,
    region=TEXT,
    country=TEXT,
    timezone=TEXT,
    join_key=NUMBER,
)

TIME_OF_DAY = build_schema(hour=NUMBER, tod_name=TEXT)

ENRICHED = build_schema(
    ip_address=TEXT,
    gamer_name=TEXT,
    game_event_name=TEXT,
    game_event_utc=TIMESTAMP_NTZ,
    city=TEXT,
    region=TEXT,
    country=TEXT,
    gamer_ltz_name=TEXT,
    game_event_ltz=TIMESTAMP_NTZ,
    dow_name=TEXT,
    tod_name=TEXT,
)

# An event's business key, mapping each log column name to its name in the enriched table.
BUSINESS_NAMES = {
    "user_login": "gamer_name",
    "datetime_iso8601": "game_event_utc",
    "user_event": "game_event_name",
}
EVENT_KEY = tuple(BUSINESS_NAMES)
MERGE_KEY = tuple(BUSINESS_NAMES.values())

LINEAGE_COLUMNS = ("log_file_name", "log_file_row_id")
