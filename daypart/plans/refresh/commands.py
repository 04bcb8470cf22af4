"""Commands that modify the table at a given path. Each returns the number of affected rows.

Conditions and assigned values are Spark SQL expressions over the table's columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.operators import changes
from daypart.sources.table import Table


def clone(spark: SparkSession, path: str, backup_path: str) -> int:
    """Clone the table to ``backup_path``. The backup must not already exist."""
    return Table(spark, path).clone(backup_path).read().count()


def update(
    spark: SparkSession, path: str, values: Mapping[str, str], where: str
) -> int:
    """Update columns in the rows that match a condition."""
    return changes.update_where(
        Table(spark, path), F.expr(where), _build_assignments(values)
    )


def update_matched(
    spark: SparkSession,
    path: str,
    values: Mapping[str, str],
    source: DataFrame,
    on: Mapping[str, str],
) -> int:
    """Update the rows whose key exists in ``source``. ``on`` maps source join keys to target columns."""
    return changes.update_matched(
        Table(spark, path), source, on, _build_assignments(values)
    )


def delete(spark: SparkSession, path: str, where: str) -> int:
    """Delete the rows that match a condition."""
    return changes.delete_where(Table(spark, path), F.expr(where))


def truncate(spark: SparkSession, path: str) -> int:
    """Delete all rows from the table, preserving its schema."""
    table = Table(spark, path)
    deleted_count = table.read().count()
    table.truncate()
    return deleted_count


def insert(
    spark: SparkSession, path: str, source: DataFrame, merge_keys: Sequence[str] = ()
) -> int:
    """Append source rows by column name. With ``merge_keys``, skip rows whose key is already in the table."""
    table = Table(spark, path)
    if merge_keys:
        return changes.insert_missing(table, source, merge_keys, source.columns)
    return changes.insert(table, source, source.columns)


def _build_assignments(values: Mapping[str, str]) -> dict:
    return {name: F.expr(value) for name, value in values.items()}
