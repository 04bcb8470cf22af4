"""Data repairs for the enriched table: local time backfill, stale location updates and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.functions.clock import is_known_zone, local_time
from daypart.functions.ip import ip_to_int
from daypart.operators.changes import rewrite_affected_files, update_where
from daypart.operators.frames import all_not_null, nulls_last
from daypart.operators.key_joins import ReusableLookup
from daypart.operators.range_join import RangeIndex
from daypart.plans.enrichment.time_of_day import with_time_of_day
from daypart.plans.geo.audits import audit_stored_locations
from daypart.plans.geo.lookup import (
    LOCATION_COLUMNS,
    STORED_LOCATION_COLUMNS,
    select_address_bounds,
)
from daypart.schemas import ENRICHED, MERGE_KEY
from daypart.session import checkpoint_to_shared_dir
from daypart.sources.table import Table


def backfill_local_time(enriched: Table) -> int:
    """Backfill null local times where the UTC time and time zone are known, and return the updated row count."""
    needs_backfill = (
        F.col("game_event_ltz").isNull() & F.col("game_event_utc").isNotNull()
    )
    assignments = {"game_event_ltz": local_time("game_event_utc", "gamer_ltz_name")}
    return update_where(
        enriched, needs_backfill & is_known_zone("gamer_ltz_name"), assignments
    )


def update_stale_locations(
    enriched: Table, ip_ranges_df: DataFrame, time_of_day_df: DataFrame
) -> int:
    """Update rows whose location matches none of the ranges containing their IP, and return the updated row count.

    The new location comes from the narrowest containing range with a known time zone. The local time,
    day of week and time of day are recomputed to match.
    """
    location_key = F.struct("ip_address", *STORED_LOCATION_COLUMNS)
    stale_df = audit_stored_locations(enriched.read(), ip_ranges_df).filter(
        F.col("status") == "changed"
    )
    stale_ips_df = stale_df.select(
        location_key.alias("_stale"), ip_to_int("ip_address").alias("number")
    )
    index = RangeIndex(
        select_address_bounds(
            ip_ranges_df.filter(is_known_zone("timezone")), *LOCATION_COLUMNS
        )
    )
    narrowest_range = F.min(
        F.struct(F.col("high") - F.col("low"), *LOCATION_COLUMNS)
    ).alias("_new")
    corrections = ReusableLookup(
        index.join(stale_ips_df, "number").groupBy("_stale").agg(narrowest_range),
        ["_stale"],
    )

    def find_affected_rows(df: DataFrame) -> DataFrame:
        return corrections.join(df.withColumn("_stale", location_key), "left_semi")

    def apply_corrections(df: DataFrame) -> DataFrame:
        joined_df = corrections.join(
            df.withColumn("_stale", location_key), "left"
        ).select(
            F.struct(*df.columns).alias("_old"),
            "_new",
            local_time("game_event_utc", "_new.timezone").alias("_local"),
        )
        updates = dict(
            zip(
                STORED_LOCATION_COLUMNS,
                (F.col("_new")[name] for name in LOCATION_COLUMNS),
                strict=True,
            )
        )
        updates.update(
            game_event_ltz=F.col("_local"),
            dow_name=F.dayname("_local"),
            tod_name=F.col("tod_name"),
        )
        original_row = F.col("_old")
        updated_row = F.struct(
            *(updates.get(name, original_row[name]).alias(name) for name in df.columns)
        )
        output_row = (
            F.when(F.col("_new").isNull(), original_row)
            .otherwise(updated_row)
            .alias("row")
        )
        return (
            with_time_of_day(joined_df, time_of_day_df, "_local", "left")
            .select(output_row)
            .select("row.*")
        )

    return rewrite_affected_files(
        enriched, find_affected_rows, apply_corrections, "Relocated"
    )


def get_deduplicated_events(df: DataFrame) -> DataFrame:
    """Return one intact row per event, with the event's original row count in ``copies``.

    Rows with a local time are preferred. Ties are broken by the non-key columns in schema order, ascending
    with nulls last. Rows with a null in the merge key are duplicates only if all their columns are equal.
    """
    non_key_cols = [name for name in ENRICHED.names if name not in MERGE_KEY]
    sort_key = F.struct(F.col("game_event_ltz").isNull(), *nulls_last(non_key_cols))
    return (
        df.groupBy(
            *MERGE_KEY, F.when(~all_not_null(MERGE_KEY), F.struct(*non_key_cols))
        )
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("copies"))
        .select(
            *(name if name in MERGE_KEY else f"best.{name}" for name in ENRICHED.names),
            "copies",
        )
    )


def deduplicate(enriched: Table) -> DataFrame:
    """Overwrite the table with one row per event, and return those rows with their ``copies`` count."""
    deduplicated_df = checkpoint_to_shared_dir(get_deduplicated_events(enriched.read()))
    enriched.overwrite(deduplicated_df.drop("copies"))
    return deduplicated_df
