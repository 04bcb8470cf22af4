"""Repair a landing table using its file lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.operators.changes import insert, rewrite_affected_files
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup
from daypart.plans.loading.loader import landing_columns, current_load_timestamp
from daypart.schemas import LINEAGE_COLUMNS
from daypart.session import checkpoint_to_shared_dir
from daypart.sources.formats import read_records
from daypart.sources.stage import Stage
from daypart.sources.table import BATCH_ID_COLUMN, Table


def deduplicate_landing(landing_table: Table) -> int:
    """Keep the earliest loaded row per file and row ID, and return the number of rows that had a non-unique key."""
    duplicate_keys = ReusableLookup(
        landing_table.read()
        .groupBy(*LINEAGE_COLUMNS)
        .count()
        .filter("count > 1")
        .drop("count"),
        LINEAGE_COLUMNS,
    )

    def get_earliest_records(df: DataFrame) -> DataFrame:
        # Break ties by oldest batch, so a row that a change stream has already consumed is not emitted again.
        sort_columns = dict.fromkeys(
            name
            for name in ("load_ltz", BATCH_ID_COLUMN, *df.columns)
            if name not in LINEAGE_COLUMNS
        )
        return (
            df.groupBy(*LINEAGE_COLUMNS)
            .agg(F.min(F.struct(*sort_columns)).alias("kept"))
            .select(*LINEAGE_COLUMNS, "kept.*")
        )

    return rewrite_affected_files(
        landing_table,
        lambda df: duplicate_keys.join(df, "left_semi"),
        get_earliest_records,
        "Thinned out",
    )


def backfill_missing_records(
    landing_table: Table, stage: Stage, file_loads: DataFrame
) -> int:
    """Append missing records from previously loaded files that are still staged, and return the number inserted."""
    existing_keys_df = landing_table.read().select(*LINEAGE_COLUMNS)
    loaded_files_df = (
        existing_keys_df.select("log_file_name")
        .union(file_loads.select("log_file_name"))
        .distinct()
        .toDF("file_path")
    )
    files = stage.files(
        lambda listing_df: listing_df.join(
            never_broadcast(loaded_files_df), "file_path", "left_semi"
        )
    )
    records_df = read_records(files).select(*landing_columns(current_load_timestamp()))
    missing_df = checkpoint_to_shared_dir(
        records_df.join(
            never_broadcast(existing_keys_df), list(LINEAGE_COLUMNS), "left_anti"
        )
    )
    return 0 if missing_df.isEmpty() else insert(landing_table, missing_df)
