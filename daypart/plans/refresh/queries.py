"""Refresh, repair and preview queries. Changes are written to a working copy, which is read back and returned."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.operators import changes
from daypart.operators.key_joins import semi_join, anti_join
from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.logs.views import logs_v2, record_text
from daypart.plans.monitoring.reports import count_layer_rows
from daypart.plans.refresh import commands, jobs, repairs, trials
from daypart.schemas import BUSINESS_NAMES, ENRICHED, EVENT_KEY, MERGE_KEY
from daypart.session import new_work_dir
from daypart.sources.inputs import InputTables
from daypart.sources.table import Table

# Sentinel values: the login that identifies test records, and the text written to rows matched by an update.
TEST_LOGIN = "fake user"
UPDATE_MARKER = "Hey I updated matching rows!"


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the enriched table with an initial full load from the raw table."""
    inputs = InputTables(spark, data_dir)
    enriched_df = Enricher.from_inputs(inputs).enrich_raw(inputs.spread("game_logs"))
    return inputs.new_table("enriched", ENRICHED, enriched_df, "game_event_utc").read()


def append_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the entire raw table and append the result to the enriched table."""
    inputs = InputTables(spark, data_dir)
    enriched = inputs.working_copy("logs_enhanced")
    jobs.append_all(
        enriched, Enricher.from_inputs(inputs).enrich_raw(inputs.spread("game_logs"))
    )
    return enriched.read()


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically overwrite the enriched table from the raw table, so readers never see it empty."""
    inputs = InputTables(spark, data_dir)
    enriched = inputs.working_copy("logs_enhanced")
    enriched.overwrite(
        Enricher.from_inputs(inputs).enrich_raw(inputs.spread("game_logs"))
    )
    return enriched.read()


def clone_and_merge_update(
    spark: SparkSession, data_dir: str, marker: str = UPDATE_MARKER
) -> DataFrame:
    """Back up the enriched table, then set ``ip_address`` to ``marker`` in rows that match the raw logs.

    Returns the union of the updated table and the backup.
    """
    inputs = InputTables(spark, data_dir)
    enriched = inputs.working_copy("logs_enhanced")
    backup = enriched.clone(new_work_dir(spark, "backup"))
    logs_df = logs_v2(inputs.spread("game_logs"))
    changes.update_matched(
        enriched, logs_df, BUSINESS_NAMES, {"ip_address": F.lit(marker)}
    )
    current_df = enriched.read().select(F.lit("current").alias("table_name"), "*")
    return current_df.union(backup.read().select(F.lit("backup"), "*"))


def merge_insert_partial(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = jobs.COLUMNS_WITHOUT_LOCAL_TIME,
) -> DataFrame:
    """Merge new events from the raw table, writing only ``columns`` (by default, all but the local time)."""
    inputs = InputTables(spark, data_dir)
    enriched = inputs.working_copy("logs_enhanced")
    jobs.merge_raw(
        enriched, inputs.spread("game_logs"), Enricher.from_inputs(inputs), columns
    )
    return enriched.read()


def merge_insert_missing(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Merge the entire landing table ``runs`` times to simulate a schedule. Only null-key rows are reinserted."""
    inputs = InputTables(spark, data_dir)
    enriched = inputs.working_copy("logs_enhanced")
    enricher = Enricher.from_inputs(inputs)
    for _ in range(runs):
        jobs.merge_events(enriched, inputs["landed_logs"], enricher)
    return enriched.read()


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge of the landing table and report the counts per event date."""
    inputs = InputTables(spark, data_dir)
    landed_df = inputs.spread("landed_logs")
    source_df = Enricher.from_inputs(inputs).enrich(landed_df)
    return trials.preview_merge(
        source_df, trials.filter_to_event_dates(inputs["logs_enhanced"], landed_df)
    )


def key_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows whose event key is missing from the enriched table, with their file lineage."""
    inputs = InputTables(spark, data_dir)
    existing_keys_df = inputs["logs_enhanced"].select(*MERGE_KEY).toDF(*EVENT_KEY)
    return anti_join(inputs["landed_logs"], existing_keys_df, EVENT_KEY)


def key_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched rows that an update would match: those whose key is also in the raw table."""
    inputs = InputTables(spark, data_dir)
    logs_df = logs_v2(inputs.spread("game_logs")).withColumnsRenamed(BUSINESS_NAMES)
    return semi_join(inputs["logs_enhanced"], logs_df, MERGE_KEY)


def delete_raw_like(
    spark: SparkSession, data_dir: str, text: str = TEST_LOGIN
) -> DataFrame:
    """Delete the raw records that contain ``text`` anywhere, including in JSON keys."""
    raw = InputTables(spark, data_dir).working_copy("game_logs")
    changes.delete_where(raw, record_text(raw.read()).contains(text))
    return raw.read()


def delete_where(
    spark: SparkSession, data_dir: str, gamer_name: str = TEST_LOGIN
) -> DataFrame:
    """Delete one gamer's rows from the enriched table."""
    enriched = InputTables(spark, data_dir).working_copy("logs_enhanced")
    changes.delete_where(enriched, F.col("gamer_name") == gamer_name)
    return enriched.read()


def backfill_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the local times left null by merges that omitted the column."""
    enriched = InputTables(spark, data_dir).working_copy("logs_enhanced")
    repairs.backfill_local_time(enriched)
    return enriched.read()


def relocate_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows whose location no longer matches the current IP ranges, and recompute their local time."""
    inputs = InputTables(spark, data_dir)
    enriched = inputs.working_copy("logs_enhanced")
    repairs.update_stale_locations(
        enriched, inputs["ip_locations"], inputs["time_of_day_lu"]
    )
    return enriched.read()


def deduplicate_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by repeated appends, returning one row per event with its original row count."""
    return repairs.deduplicate(
        InputTables(spark, data_dir).working_copy("logs_enhanced")
    )


def stored_table_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone, update, delete from, truncate and restore the enriched table, reporting row counts after each step."""
    inputs = InputTables(spark, data_dir)
    path = inputs.working_copy("logs_enhanced").path
    backup = Table(spark, new_work_dir(spark, "backup"))
    logs_df = logs_v2(inputs.spread("game_logs"))
    assignments = {"ip_address": f"'{UPDATE_MARKER}'"}
    steps = {
        "clone": lambda: commands.clone(spark, path, backup.path),
        "update": lambda: commands.update_matched(
            spark, path, assignments, logs_df, BUSINESS_NAMES
        ),
        "delete": lambda: commands.delete(spark, path, f"gamer_name = '{TEST_LOGIN}'"),
        "truncate": lambda: commands.truncate(spark, path),
        "insert": lambda: commands.insert(spark, path, backup.read()),
    }
    reports = []
    for step_no, (name, command) in enumerate(steps.items(), start=1):
        affected_rows = F.lit(command()).cast("long").alias("affected_rows")
        table_df = Table(spark, path).read()
        counts_df = count_layer_rows(
            {"table_rows": table_df, "missing_rows": backup.read().exceptAll(table_df)}
        )
        reports.append(
            counts_df.select(
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("command"),
                affected_rows,
                "*",
            )
        )
    return reduce(DataFrame.union, reports)
