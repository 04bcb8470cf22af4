"""Merge, update and delete operations for stored tables, which Spark SQL does not support on Parquet.

Each operation returns the number of affected rows. Updates and deletes rewrite only the files containing those rows.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.operators.key_joins import (
    ReusableLookup,
    distinct_keys,
    prefilter_by_batch_keys,
    anti_join,
)
from daypart.sources.table import CommitMetadata, Table, Transform

log = logging.getLogger(__name__)

# Up to this size, shuffling all of a table's keys is cheaper than prefiltering them.
_LARGE_BYTES = 64 << 20


def find_new_rows(table: Table, source: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Return the source rows whose key is not in the table. ``on`` maps source key columns to target key columns.

    As in SQL's ``MERGE``, the source is not deduplicated: all rows sharing a new key are returned, as is
    every row with a null in its key.

    The source's keys are scanned several times, so it should be cheap to read. This enables partition pruning
    to the source's days when the table is partitioned by a time column in the key, and lets a small source
    prefilter the target keys before the shuffle.
    """
    if not table.size_bytes:
        return source
    key, source_count = list(on), None
    if (
        rows_per_day := _count_keys_per_day(table, _select_target_keys(source, on))
    ) is not None:
        source_count = sum(rows_per_day.values())
    elif table.size_bytes > _LARGE_BYTES:
        source_count = source.count()
    existing_keys = table.read(rows_per_day).select(
        *(F.col(target_col).alias(source_col) for source_col, target_col in on.items())
    )
    if source_count is not None:
        existing_keys = prefilter_by_batch_keys(
            existing_keys, source, source_count, key
        )
    return anti_join(source, existing_keys, key)


def insert(
    table: Table,
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    notes: CommitMetadata | None = None,
) -> int:
    """Insert rows by column name, populating only ``columns`` (all by default) and setting the rest to null."""
    table_columns = table.schema.names
    insert_columns = set(table_columns if columns is None else columns)
    if unknown_columns := insert_columns - set(table_columns):
        raise ValueError(
            f"{table.path} has no column {', '.join(sorted(unknown_columns))}"
        )
    values = (
        F.col(name) if name in insert_columns else F.lit(None).alias(name)
        for name in table_columns
    )
    inserted_count = table.append(rows.select(*values), notes).count()
    log.info("Inserted %d rows into %s", inserted_count, table.path)
    return inserted_count


def insert_missing(
    table: Table,
    source: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    notes: CommitMetadata | None = None,
) -> int:
    """Insert source rows whose key is not in the table (insert-only merge). Key names must match on both sides."""
    return insert(
        table,
        find_new_rows(table, source, {name: name for name in key}),
        columns,
        notes,
    )


def update_matched(
    table: Table,
    source: DataFrame,
    on: Mapping[str, str],
    assignments: Mapping[str, Column],
) -> int:
    """Apply ``assignments`` to the rows whose key occurs in the source.

    ``on`` maps source key columns to target key columns. Assignments can reference only the target row, so
    duplicate source keys cannot cause conflicting updates.
    """
    key = list(on.values())
    source_keys = ReusableLookup(
        distinct_keys(_select_target_keys(source, on), key).withColumn(
            "_matched", F.lit(True)
        ),
        key,
    )

    def update(rows: DataFrame) -> DataFrame:
        return _apply_assignments(
            source_keys.join(rows, "left"), F.col("_matched"), assignments
        ).select(*rows.columns)

    days = _count_keys_per_day(table, source_keys.rows)
    return rewrite_affected_files(
        table, lambda rows: source_keys.join(rows, "left_semi"), update, "Updated", days
    )


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Apply ``assignments`` to the rows that match the condition."""
    return rewrite_affected_files(
        table,
        lambda rows: rows.filter(condition),
        lambda rows: _apply_assignments(rows, condition, assignments),
        "Updated",
    )


def delete_where(table: Table, condition: Column) -> int:
    """Delete the rows that match the condition. Rows where it evaluates to null are kept."""
    return rewrite_affected_files(
        table,
        lambda rows: rows.filter(condition),
        lambda rows: rows.filter(~F.coalesce(condition, F.lit(False))),
        "Deleted",
    )


def rewrite_affected_files(
    table: Table,
    find_affected: Transform,
    transform: Transform,
    log_verb: str,
    days: Iterable[str] | None = None,
) -> int:
    """Apply ``transform`` to the files in which ``find_affected`` matches any row, scanning only ``days`` if given."""
    affected_count = table.rewrite(find_affected, transform, days)
    log.info("%s %d rows in %s", log_verb, affected_count, table.path)
    return affected_count


def _count_keys_per_day(table: Table, keys: DataFrame) -> dict[str, int] | None:
    """Count keys per day, or return None if the table is not partitioned by a time column in the key."""
    if table.grain and table.time_column in keys.columns:
        return dict(keys.groupBy(table.period("day")).count().collect())
    return None


def _select_target_keys(source: DataFrame, on: Mapping[str, str]) -> DataFrame:
    return source.select(
        *(F.col(source_col).alias(target_col) for source_col, target_col in on.items())
    )


def _apply_assignments(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    if unknown_columns := set(assignments) - set(rows.columns):
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}"
        )
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )
