"""Merge validation: a dry run and an end-to-end smoke test with a synthetic record."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.strict_json import with_parsed_json
from daypart.operators.changes import delete_where
from daypart.operators.frames import all_not_null
from daypart.plans.enrichment.enricher import Enricher
from daypart.plans.logs.views import stores_json_text, record_text
from daypart.plans.refresh.jobs import merge_raw
from daypart.schemas import MERGE_KEY
from daypart.sources.table import Table


def preview_merge(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count what a merge would skip, insert and duplicate for each event date in the source.

    Both sides are counted by key in one aggregation, which avoids a join explosion on duplicate keys.
    """
    keys_df = source_df.select(*MERGE_KEY, F.lit(True).alias("is_source")).union(
        target_df.filter(all_not_null(MERGE_KEY)).select(*MERGE_KEY, F.lit(False))
    )
    # The names are only compared, so concatenate them to reduce shuffle size. The length prefix prevents
    # collisions between different pairs, and the result is null if either name is null.
    names_key = F.concat(
        F.octet_length("game_event_name"), F.lit(":"), "game_event_name", "gamer_name"
    )
    key_counts_df = keys_df.groupBy("game_event_utc", names_key.alias("names")).agg(
        F.count_if("is_source").alias("arriving"),
        F.count_if(~F.col("is_source")).alias("stored"),
    )
    source_count = F.col("arriving")
    target_count = F.col("stored")
    has_key = all_not_null(["game_event_utc", "names"])
    is_new = has_key & (target_count == 0)

    def count_source_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, source_count).otherwise(0))

    return (
        key_counts_df.filter(source_count > 0)
        .groupBy(F.col("game_event_utc").cast("date").alias("event_date"))
        .agg(
            F.sum(source_count).alias("source_rows"),
            count_source_rows_if(~has_key).alias("null_key_rows"),
            count_source_rows_if(target_count > 0).alias("matched_rows"),
            count_source_rows_if(is_new).alias("new_rows"),
            F.count_if(is_new & (source_count > 1)).alias("repeated_new_keys"),
            F.sum(target_count).alias("matched_target_rows"),
        )
    )


def filter_to_event_dates(target_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Filter the target to the event dates in ``events_df``, since rows from other dates cannot match."""

    def to_epoch_day(timestamp_col: str) -> Column:
        return F.unix_date(F.col(timestamp_col).cast("date"))

    # Safe to broadcast: one row per day regardless of event volume. Integers make a smaller hash table than dates.
    days_df = events_df.select(
        to_epoch_day("datetime_iso8601").alias("_day")
    ).distinct()
    return target_df.join(
        F.broadcast(days_df),
        to_epoch_day("game_event_utc") == F.col("_day"),
        "left_semi",
    )


def insert_json_record(raw: Table, json_text: str) -> None:
    """Append one record to a raw table. Raise ``ValueError`` unless the text is exactly one standard JSON value."""
    json_col = F.lit(json_text)
    record_df = with_parsed_json(
        raw.spark.range(1, numPartitions=1), json_col, "record"
    ).filter("record IS NOT NULL")
    if record_df.isEmpty():
        raise ValueError(f"Not well-formed JSON: {json_text!r}")
    raw.append(record_df.select(json_col if stores_json_text(raw.read()) else "record"))


def trace_record(
    raw: Table,
    enriched: Table,
    enricher: Enricher,
    json_text: str,
    test_login: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a synthetic record through the merge, then delete all rows matching ``test_login`` from both tables.

    Returns both tables' row counts after each step: (1) initial merge, (2) insert, (3) second merge, (4) cleanup.
    """
    is_raw_test_row = record_text(raw.read()).contains(test_login)
    is_enriched_test_row = F.col("gamer_name") == test_login
    step_counts = []

    def record_step_counts() -> None:
        step_no = F.lit(len(step_counts) + 1).alias("step_no")
        raw_counts_df = _count_total_and_test_rows(raw.read(), is_raw_test_row, "raw")
        enriched_counts_df = _count_total_and_test_rows(
            enriched.read(), is_enriched_test_row, "enhanced"
        )
        step_counts.append(
            raw_counts_df.unionByName(
                enriched_counts_df, allowMissingColumns=True
            ).select(step_no, "*")
        )

    merge_raw(enriched, raw.read(), enricher, columns)
    record_step_counts()
    insert_json_record(raw, json_text)
    record_step_counts()
    merge_raw(enriched, raw.read(), enricher, columns)
    record_step_counts()
    delete_where(raw, is_raw_test_row)
    delete_where(enriched, is_enriched_test_row)
    record_step_counts()

    counts_df = reduce(DataFrame.union, step_counts)
    return counts_df.groupBy("step_no").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )


def _count_total_and_test_rows(
    df: DataFrame, is_test_row: Column, layer: str
) -> DataFrame:
    return df.agg(
        F.count("*").alias(f"{layer}_rows"),
        F.count_if(is_test_row).alias(f"{layer}_test_rows"),
    )
