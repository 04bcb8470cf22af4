"""Load monitoring queries over the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from daypart import schemas
from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.loading.jobs import load_raw
from daypart.plans.monitoring import reports
from daypart.plans.refresh.jobs import merge_raw
from daypart.session import new_work_dir
from daypart.sources.inputs import InputTables

# Time zones used to display load times, keyed by output column name.
DISPLAY_TIMEZONES = {
    "in_utc": "UTC",
    "in_nairobi": "Africa/Nairobi",
    "in_funafuti": "Pacific/Funafuti",
    "in_shanghai": "Asia/Shanghai",
}


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored layer, for comparison before and after a refresh."""
    inputs = InputTables(spark, data_dir)
    layers = {
        "raw_rows": "game_logs",
        "landed_rows": "landed_logs",
        "enhanced_rows": "logs_enhanced",
    }
    return reports.count_layer_rows(
        {column: inputs[table] for column, table in layers.items()}
    )


def layer_reconcile(
    spark: SparkSession, data_dir: str, prefix: str = "live/"
) -> DataFrame:
    """Load and merge a feed into empty tables, then reconcile each layer's row count with the staged files."""
    inputs = InputTables(spark, data_dir)
    stage = inputs.stage(prefix)
    raw = load_raw(spark, stage, new_work_dir(spark, "raw"))
    enriched = inputs.new_table(
        "enriched", schemas.ENRICHED, time_column="game_event_utc"
    )
    merge_raw(enriched, raw.read(), Enricher.from_inputs(inputs))
    return reports.reconcile_layers(stage, raw.read(), enriched.read())


def ingest_status(
    spark: SparkSession, data_dir: str, prefix: str = "live/"
) -> DataFrame:
    """Report whether each file in a feed is loaded, pending, malformed or already cleared from the stage."""
    inputs = InputTables(spark, data_dir)
    return reports.get_file_status(inputs.stage(prefix), inputs["file_loads"])


def ingest_stalls(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Find ingestion gaps that suggest a stalled loader, and the backlog loaded after each gap."""
    return reports.find_ingest_stalls(
        InputTables(spark, data_dir)["file_loads"], minutes
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use file lineage to find duplicate, partial and unrecorded file loads."""
    inputs = InputTables(spark, data_dir)
    return reports.audit_files(inputs["landed_logs"], inputs["file_loads"])


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily resend counts and delays. A merge does not deduplicate events within a batch."""
    return reports.count_daily_resends(InputTables(spark, data_dir)["landed_logs"])


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ingestion lag for each load date."""
    return reports.estimate_daily_lag(InputTables(spark, data_dir)["landed_logs"])


def render_in_timezone(
    spark: SparkSession, data_dir: str, zones: Mapping[str, str] = DISPLAY_TIMEZONES
) -> DataFrame:
    """Convert each load timestamp to local time in the given time zones."""
    loads_df = InputTables(spark, data_dir)["file_loads"].select("load_id", "load_ltz")
    return reports.add_local_time_columns(loads_df, "load_ltz", zones)
