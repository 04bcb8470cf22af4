"""Small DataFrame helpers."""

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from daypart.session import checkpoint_to_shared_dir, fits_broadcast


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, including the null checks
    it infers from joins. A generator blocks this pushdown, so the columns are emitted by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def nulls_last(column_names: Iterable[str]) -> Iterator[Column]:
    """Yield the fields of a struct that sorts by these columns with nulls last."""
    for name in column_names:
        yield from (F.col(name).isNull(), F.col(name))


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a broadcast hash table."""

    def build_size_expr(value: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                [
                    "16",
                    *(
                        build_size_expr(f"{value}.`{field.name}`", field.dataType)
                        for field in data_type
                    ),
                ]
            )
        if isinstance(data_type, ArrayType):
            element_size = build_size_expr("element", data_type.elementType)
            return f"coalesce(aggregate({value}, 24L, (total, element) -> total + {element_size}), 8)"
        return (
            f"8 + coalesce(octet_length({value}), 0)"
            if isinstance(data_type, StringType | BinaryType)
            else "8"
        )

    return F.expr(
        " + ".join(
            [
                "32L",
                *(
                    build_size_expr(f"`{field.name}`", field.dataType)
                    for field in rows.schema
                ),
            ]
        )
    )


def estimate_broadcast_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of ``rows`` in a broadcast hash table."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins in which both sides grow with the data.

    By default, Spark broadcasts based on an estimate from compressed file sizes, which can be 25 times too low.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, then hint a broadcast join if their measured size fits and a sort-merge join otherwise."""
    rows = checkpoint_to_shared_dir(rows)
    size_bytes = estimate_broadcast_bytes(rows)
    return (
        F.broadcast(rows)
        if fits_broadcast(rows.sparkSession, size_bytes)
        else never_broadcast(rows)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows to be empty."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema.toDDL()}>>)) LIMIT 0"
    )
