"""Streaming jobs over ``landed_logs``. Each processes all available data and returns its output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daypart import schemas
from daypart.plans.enrichment.enricher import Enricher
from daypart.sources.inputs import InputTables
from daypart.streaming import events, summaries
from daypart.streaming.job import create_exactly_once_job
from daypart.streaming.refresh import HistoryMerge
from daypart.streaming.running_table import IncrementalSummaryTable, SummarySpec

_LANDING_TABLE = "landed_logs"


def triggered_refresh(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Trigger the landing table's scheduled merge on demand. A run with no new rows is a no-op."""
    inputs = InputTables(spark, data_dir)
    target = inputs.working_copy("logs_enhanced")
    merge = HistoryMerge(
        inputs.working_copy(_LANDING_TABLE), target, Enricher.from_inputs(inputs)
    )
    for _ in range(runs):
        merge.job.run_once()
    return target.read()


def stream_static_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich landing rows as they arrive, preserving their file lineage."""
    inputs = InputTables(spark, data_dir)
    target = inputs.new_table(
        "enriched_stream", events.ENRICHED_WITH_LINEAGE, time_column="game_event_utc"
    )
    write_batch = events.make_enrichment_writer(target, Enricher.from_inputs(inputs))
    create_exactly_once_job(
        inputs.stream(_LANDING_TABLE).drop("load_ltz"),
        target,
        _LANDING_TABLE,
        write_batch,
    ).run_once()
    return target.read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landing events, regardless of how often or how late they are redelivered."""
    inputs = InputTables(spark, data_dir)
    target = inputs.new_table(
        "events", events.UNIQUE_EVENTS, time_column="datetime_iso8601"
    )
    write_batch = events.make_deduplication_writer(
        target, inputs.new_table("unidentified", schemas.LANDING)
    )
    create_exactly_once_job(
        inputs.stream(_LANDING_TABLE), target, _LANDING_TABLE, write_batch
    ).run_once()
    return target.read()


def stream_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly event and login counts per country."""
    inputs = InputTables(spark, data_dir)
    spec = summaries.hourly_audience(inputs["ip_locations"])
    return _run_summary_stream(
        inputs,
        "hourly_audience",
        spec,
        ["datetime_iso8601", "user_event", "ip_address"],
    )


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each gamer's events by inactivity gap, since logoff events can be missing."""
    spec = summaries.build_session_summary(gap_seconds)
    return _run_summary_stream(
        InputTables(spark, data_dir),
        "sessions",
        spec,
        ["user_login", "datetime_iso8601"],
    )


def stream_gamer_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest event and IP address for each gamer."""
    last_seen_df = _run_summary_stream(
        InputTables(spark, data_dir),
        "last_seen",
        summaries.last_seen(),
        schemas.LANDING.names,
    )
    return last_seen_df.drop("load_ltz", *schemas.LINEAGE_COLUMNS)


def _run_summary_stream(
    inputs: InputTables, table_name: str, spec: SummarySpec, columns: Sequence[str]
) -> DataFrame:
    summary = IncrementalSummaryTable(inputs.new_table(table_name, spec.schema), spec)
    # Select the columns explicitly, because Spark does not push column pruning through foreachBatch.
    create_exactly_once_job(
        inputs.stream(_LANDING_TABLE).select(*columns),
        summary.table,
        _LANDING_TABLE,
        summary.upsert,
    ).run_once()
    return summary.read()
