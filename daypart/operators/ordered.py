"""Order-dependent operators for groups too large for one task.

A window sends a whole group to one task, and one login can account for a third of all rows. These operators split
the sort order into slices, such as ten-minute buckets, process each slice separately, and combine the results
using one or two rows per slice. A ``slice_id`` must be non-null and non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypart.operators.salting import HotKeySalter, sample_rows
from daypart.session import checkpoint_to_shared_dir

# Slice width for time-ordered data. A year has about 50,000 slices, few enough to combine in one task.
SLICE_SECONDS = 600

# Number of low bits in which ``monotonically_increasing_id`` stores the row's index within its partition.
_ROW_ID_BITS = 33


def with_next_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_id: Column,
    distinct: bool = False,
) -> DataFrame:
    """Add ``next``, a struct of the following row in the group, or null for the group's last row.

    With ``distinct``, each group is deduplicated on ``order_cols``. Rows are shuffled once. Only groups that a sample
    shows to be hot are sliced, and only the first and last rows of their slices are shuffled again.
    """
    is_sliced = True
    if group_cols:
        salter = HotKeySalter(
            sample_rows(df.select(*group_cols)), F.xxhash64(*group_cols)
        )
        is_sliced = salter.is_needed
        slice_id = F.when(salter.is_hot(F.xxhash64(*group_cols)), slice_id)
    values = F.struct(*(name for name in df.columns if name not in group_cols))
    sort_key = F.struct(*order_cols)
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    sliced = df.withColumn("_slice", slice_id).withColumn(
        "_previous", F.lag(sort_key).over(slice_window)
    )
    if distinct:
        sliced = sliced.filter(~F.col("_previous").eqNullSafe(sort_key))
    with_next = sliced.withColumn("next", F.lead(values).over(slice_window))
    if not is_sliced:
        return with_next.select(*df.columns, "next")
    # Use a predicate the optimizer cannot split, so nothing is pushed below the shuffle and both branches reuse it.
    is_first_or_last = F.col("_previous").isNull() | F.col("next").isNull()
    is_boundary = F.least(is_first_or_last, F.col("_slice").isNotNull())
    cross_slice_next = F.lead(values).over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    boundaries = with_next.filter(is_boundary).select(
        *df.columns, F.coalesce("next", cross_slice_next).alias("next")
    )
    return with_next.filter(~is_boundary).select(*df.columns, "next").union(boundaries)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    slice_id: Column,
    totals: Mapping[str, str],
    agg_func: Callable[[Column | str], Column] = F.sum,
    derived: Mapping[str, Column] | None = None,
    is_hot: Column | bool = True,
) -> DataFrame:
    """For each ``total: amount`` in ``totals``, add the running sum of ``amount``, including ties, as ``total``.

    ``order_col`` must not be null. ``agg_func`` may be any aggregate that can merge its own results, such as ``min``.
    ``derived`` defines amounts computed from existing columns. They are added only after the shuffle.
    Only groups matching ``is_hot``, a predicate on ``group_cols``, are sliced; the others need no slice offsets.
    """
    amounts, derived = list(totals.values()), derived or {}
    sliced = df.withColumn("_slice", F.when(F.lit(is_hot), slice_id))
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.filter(F.lit(is_hot))
        .groupBy(*group_cols, "_slice")
        .agg(
            *(agg_func(derived.get(amount, amount)).alias(amount) for amount in amounts)
        )
        .withColumns(
            {amount: agg_func(amount).over(preceding_slices) for amount in amounts}
        )
    )
    # Each slice gets one extra row with the aggregate of the preceding slices. Its sort key is null, so it sorts first.
    combined = sliced.unionByName(slice_offsets, allowMissingColumns=True)
    is_input = F.col(order_col).isNotNull()
    if derived:
        combined = combined.repartition(*group_cols, "_slice").withColumns(
            {
                amount: F.when(is_input, expr).otherwise(F.col(amount))
                for amount, expr in derived.items()
            }
        )
    running_window = Window.partitionBy(*group_cols, "_slice").orderBy(order_col)
    return (
        combined.withColumns(
            {
                total: agg_func(amount).over(running_window)
                for total, amount in totals.items()
            }
        )
        .filter(is_input)
        .drop("_slice")
    )


def count_sum_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``count``, ``sum`` and exact ``median`` of a non-null integer column for each group.

    Spark's built-in ``median`` holds all of a group's values in one task; this uses a cumulative histogram instead.
    """
    histogram = checkpoint_to_shared_dir(
        df.groupBy(F.struct(*group_cols).alias("_group"), value_col).agg(
            F.count("*").alias("_n")
        )
    )
    totals = histogram.groupBy("_group").agg(
        F.sum("_n").alias("count"), F.sum(F.col(value_col) * F.col("_n")).alias("sum")
    )
    cumulative = with_running_totals(
        histogram, ["_group"], value_col, F.shiftright(value_col, 16), {"_up_to": "_n"}
    )
    count_below = F.col("_up_to") - F.col("_n")
    cumulative_count = F.col("_up_to")
    total_count = F.col("count")
    return (
        cumulative.join(totals, "_group")
        .filter(
            (2 * count_below <= total_count) & (total_count <= 2 * cumulative_count)
        )
        .groupBy("_group", "count", "sum")
        .agg(F.avg(value_col).alias("median"))
        .select("_group.*", "count", "sum", "median")
    )


def with_sorted_row_number(
    df: DataFrame, order_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort globally and prepend a 1-based row number as ``output_col``. Ties are in no particular order.

    A hash of the input partition ID and the row is appended to the sort key. That lets the range partitioner split
    a run of equal keys, even of duplicate rows, and sends a row to the same partition if its task is retried.
    """
    sorted_df = df.withColumn(
        "_id", F.xxhash64(F.spark_partition_id(), *df.columns)
    ).orderBy(*order_cols, "_id")
    return with_row_number(sorted_df.drop("_id"), output_col)


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a 1-based row number as ``output_col``, in the existing row order and without shuffling the rows.

    The rows are checkpointed, because both passes over them must see the same partitions.
    """
    with_ids = checkpoint_to_shared_dir(
        df.withColumn("_id", F.monotonically_increasing_id())
    )
    with_ids = with_ids.withColumn("_part", F.shiftright("_id", _ROW_ID_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    # One row per shuffle partition, regardless of table size.
    offsets = (
        with_ids.groupBy("_part")
        .count()
        .select("_part", partition_offset.alias("_before"))
    )
    row_number = F.col("_before") + F.col("_id").bitwiseAND(2**_ROW_ID_BITS - 1) + 1
    return with_ids.join(F.broadcast(offsets), "_part").select(
        row_number.alias(output_col), *df.columns
    )
