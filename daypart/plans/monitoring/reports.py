"""Monitoring reports on file arrival, load status and row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import local_time, seconds_between, time_bucket, to_utc_ntz
from daypart.operators.frames import all_not_null, never_broadcast
from daypart.operators.ordered import with_next_row
from daypart.plans.logs.views import logs_v2
from daypart.schemas import EVENT_KEY
from daypart.sources.formats import OK, validate_files
from daypart.sources.stage import Stage

# Number of records the live feed writes to each file.
RECORDS_PER_FILE = 10

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of row counts, with one column named after each layer."""
    spark = next(iter(layers.values())).sparkSession
    count_cols = (
        df.agg(F.count("*")).scalar().alias(name) for name, df in layers.items()
    )
    return spark.range(1, numPartitions=1).select(*count_cols)


def reconcile_layers(
    stage: Stage,
    raw_df: DataFrame,
    enriched_df: DataFrame,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Return a single row comparing each layer's row count with the count expected from the staged files.

    The enriched table may have fewer rows, since some events cannot be geolocated.
    """
    layers = {
        "file_count": stage.listing(),
        "raw_rows": raw_df,
        "view_rows": logs_v2(raw_df),
        "enhanced_rows": enriched_df,
    }
    expected_rows = F.col("file_count") * records_per_file
    return count_layer_rows(layers).select(
        "file_count",
        expected_rows.alias("expected_rows"),
        "raw_rows",
        "view_rows",
        "enhanced_rows",
        (F.col("raw_rows") == expected_rows).alias("raw_ok"),
        (F.col("view_rows") == expected_rows).alias("view_ok"),
        (F.col("enhanced_rows") <= expected_rows).alias("enhanced_ok"),
    )


def get_file_status(stage: Stage, file_loads_df: DataFrame) -> DataFrame:
    """Classify each staged or loaded file as ``loaded``, ``cleared``, ``pending`` or ``malformed``.

    A ``cleared`` file is no longer in the stage. In a stage directory, only files that were never loaded are read.
    """
    loads_df = file_loads_df.withColumnRenamed("log_file_name", "file_path")
    loaded_df = never_broadcast(loads_df.select("file_path").distinct())
    unloaded_df = validate_files(
        stage.files_at_least(lambda df: df.join(loaded_df, "file_path", "left_anti"))
    )
    file_metadata_df = (
        stage.listing()
        .select("file_path", "modified_at")
        .unionByName(
            unloaded_df.select("file_path", (F.col("verdict") == OK).alias("is_ok")),
            True,
        )
        .unionByName(loads_df.select("file_path", "load_ltz", "row_count"), True)
    )
    status = (
        F.when(F.count("modified_at") == 0, "cleared")
        .when(F.count("load_ltz") > 0, "loaded")
        .when(F.bool_or("is_ok"), "pending")
        .otherwise("malformed")
    )
    return file_metadata_df.groupBy("file_path").agg(
        status.alias("status"),
        F.count("load_ltz").alias("loads"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("loaded_rows"),
        F.max("load_ltz").alias("last_load_ltz"),
        F.max("modified_at").alias("modified_at"),
    )


def find_ingest_stalls(file_loads_df: DataFrame, threshold_minutes: int) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` between non-empty loads, and the backlog loaded after each."""
    load_totals_df = (
        file_loads_df.filter(F.col("row_count") > 0)
        .groupBy("load_ltz")
        .agg(
            F.count("*").alias("backlog_loads"),
            F.sum("row_count").alias("backlog_rows"),
        )
    )
    gap_start = F.col("load_ltz")
    gap_end = F.col("next.load_ltz")
    return (
        with_next_row(
            load_totals_df, [], ["load_ltz"], time_bucket(to_utc_ntz(gap_start), 3600)
        )
        .filter(
            F.unix_micros(gap_end) - F.unix_micros(gap_start)
            > threshold_minutes * 60_000_000
        )
        .select(
            gap_start.alias("silent_from"),
            gap_end.alias("silent_until"),
            seconds_between(to_utc_ntz(gap_start), to_utc_ntz(gap_end)).alias(
                "silent_seconds"
            ),
            "next.backlog_loads",
            "next.backlog_rows",
        )
    )


def audit_files(landed_df: DataFrame, file_loads_df: DataFrame) -> DataFrame:
    """Reconcile each file's landed rows with its load history.

    The verdict is ``unrecorded``, ``count_differs``, ``repeated`` or ``ok``.
    """
    history_df = file_loads_df.groupBy("log_file_name").agg(
        F.count("*").alias("loads"), F.max("row_count").alias("recorded_rows")
    )
    # Pack row IDs into 64-bit bitmaps, so a typical file shuffles as one row instead of one per record.
    row_id = F.col("log_file_row_id")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), row_id.bitwiseAND(63).cast("int")
    )
    counts_df = (
        landed_df.groupBy("log_file_name", F.shiftright(row_id, 6))
        .agg(F.count("*").alias("rows"), F.bit_or(bitmask).alias("positions"))
        .groupBy("log_file_name")
        .agg(
            F.sum("rows").alias("landed_rows"),
            F.sum(F.bit_count("positions")).alias("distinct_rows"),
        )
    )
    verdict = (
        F.when(F.col("loads") == 0, "unrecorded")
        .when(F.col("distinct_rows") != F.col("recorded_rows"), "count_differs")
        .when(F.col("landed_rows") > F.col("distinct_rows"), "repeated")
        .otherwise("ok")
    )
    audit_df = history_df.join(counts_df, "log_file_name", "full").fillna(
        0, ["loads", "landed_rows", "distinct_rows"]
    )
    return audit_df.withColumn("verdict", verdict)


def count_daily_resends(landed_df: DataFrame) -> DataFrame:
    """Count distinct and resent events per event date, and summarize how the duplicates differ."""

    def has_multiple_values(col_name: str) -> Column:
        return (F.min(col_name) != F.max(col_name)).alias(col_name)

    delay = seconds_between(
        to_utc_ntz(F.min("load_ltz")), to_utc_ntz(F.max("load_ltz"))
    ).alias("delay")
    event_stats_df = (
        landed_df.filter(all_not_null(EVENT_KEY))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            delay,
            has_multiple_values("log_file_name"),
            has_multiple_values("ip_address"),
        )
    )
    return event_stats_df.groupBy(
        F.col("datetime_iso8601").cast("date").alias("event_date")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("copies") > 1).alias("resent_events"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
        F.count_if("log_file_name").alias("in_several_files"),
        F.count_if("ip_address").alias("from_several_addresses"),
        F.max("delay").alias("longest_delay_seconds"),
    )


def estimate_daily_lag(landed_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of ingestion lag, in seconds, per UTC load date."""
    load_utc = to_utc_ntz("load_ltz")
    lag_df = landed_df.filter(F.col("datetime_iso8601").isNotNull()).select(
        load_utc.cast("date").alias("load_date"),
        seconds_between("datetime_iso8601", load_utc).alias("lag"),
    )
    percentiles = (50, 95, 99)
    daily_stats_df = lag_df.groupBy("load_date").agg(
        F.count("*").alias("events"),
        F.percentile_approx(
            "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("lags"),
        F.max("lag").alias("max_seconds"),
    )
    percentile_cols = (
        F.col("lags")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return daily_stats_df.select("load_date", "events", *percentile_cols, "max_seconds")


def add_local_time_columns(
    df: DataFrame, timestamp_col: str, zones: Mapping[str, str]
) -> DataFrame:
    """Add a local time column for each ``column: zone`` entry, independent of the session time zone."""
    local_time_cols = {
        name: local_time(to_utc_ntz(timestamp_col), F.lit(zone))
        for name, zone in zones.items()
    }
    return df.withColumns(local_time_cols)
