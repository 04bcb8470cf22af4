"""Sweep-line operators over IP address ranges that compute overlaps without pairwise comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.ip import MAX_IPV4_ADDRESS, ip_bucket
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup
from daypart.operators.ordered import with_next_row, with_running_totals
from daypart.session import checkpoint_to_shared_dir


def split_into_disjoint_intervals(ranges: DataFrame, **conditions: Column) -> DataFrame:
    """Split the address space at every range boundary, so that each address falls in exactly one interval.

    Both ``ranges`` and the output intervals have inclusive bounds ``low`` and ``high`` within the address space.
    Each entry in ``conditions`` adds a boolean column: whether any range satisfying it covers the interval.
    """
    events = F.array(
        F.struct(F.col("low").alias("at"), F.lit(1).alias("step")),
        F.struct((F.col("high") + 1).alias("at"), F.lit(-1).alias("step")),
    )
    origin = ranges.sparkSession.range(1, numPartitions=1).toDF("at")
    deltas = (
        ranges.select(
            F.inline(events),
            *(condition.alias(name) for name, condition in conditions.items()),
        )
        .filter(F.col("at") <= MAX_IPV4_ADDRESS)
        .unionByName(origin, allowMissingColumns=True)
        .groupBy("at")
        .agg(
            *(
                F.sum(F.when(F.col(name), F.col("step")).otherwise(0)).alias(name)
                for name in conditions
            )
        )
    )
    coverage_counts = with_running_totals(
        deltas, [], "at", ip_bucket("at"), {name: name for name in conditions}
    )
    return with_next_row(coverage_counts, [], ["at"], ip_bucket("at")).select(
        F.col("at").alias("low"),
        F.coalesce(F.col("next.at") - 1, F.lit(MAX_IPV4_ADDRESS)).alias("high"),
        *((F.col(name) > 0).alias(name) for name in conditions),
    )


def flatten(ranges: DataFrame, value_col: str, *priority: Column) -> DataFrame:
    """Assign each address the ``value_col`` of its first covering range, ordered by ``priority`` and then by value.

    Returns maximal intervals (``low``, ``high``) of constant value. Each range is decomposed into at most two aligned
    blocks per power of two, and each block keeps its top-priority range. An address falls in one block of each size,
    so it is resolved in at most 33 lookups, however deeply the ranges nest.
    """
    size = F.col("size")
    start_block = F.expr("(low + size - 1) div size")
    stop_block = F.expr("(high + 1) div size")
    blocks = (
        ranges.withColumn(
            "size",
            F.explode(
                F.lit([2**bits for bits in range(MAX_IPV4_ADDRESS.bit_length() + 1)])
            ),
        )
        .filter(start_block < stop_block)
        .withColumn(
            "block",
            F.explode(
                F.array(
                    F.when(start_block % 2 == 1, start_block),
                    F.when(stop_block % 2 == 1, stop_block - 1),
                )
            ),
        )
        .filter(F.col("block").isNotNull())
    )
    join_key = ["size", "block"]
    block_lookup = ReusableLookup(
        blocks.groupBy(join_key).agg(
            F.min(F.struct(*priority, value_col)).alias("best")
        ),
        join_key,
    )
    sizes = F.lit(
        [row.size for row in block_lookup.rows.select("size").distinct().collect()]
    ).cast("array<long>")

    # The value can change only at a range's start or just past its end. The sentinel -1 is covered by no range.
    boundaries = ranges.select(
        F.explode(F.array(F.lit(-1), "low", F.col("high") + 1)).alias("at")
    ).distinct()
    probes = boundaries.withColumn("size", F.explode(sizes)).withColumn(
        "block", F.floor(F.col("at") / size)
    )
    resolved = checkpoint_to_shared_dir(
        block_lookup.join(probes, "left")
        .groupBy("at")
        .agg(F.min("best")[value_col].alias(value_col))
    )
    transitions = with_next_row(resolved, [], ["at"], ip_bucket("at")).filter(
        ~F.col(value_col).eqNullSafe(F.col("next")[value_col])
    )
    runs = with_next_row(
        checkpoint_to_shared_dir(transitions.select("next.*")),
        [],
        ["at"],
        ip_bucket("at"),
    )
    return (
        runs.filter(F.col(value_col).isNotNull())
        .select("at", F.col("next.at") - 1, value_col)
        .toDF("low", "high", value_col)
    )


def with_overlap_counts(ranges: DataFrame, output_col: str) -> DataFrame:
    """Add a column counting the other ranges that overlap each row, or 0 where ``low`` and ``high`` are null.

    The ranges overlapping a range are those starting at or before its end, minus those ending before its start.
    """
    events = F.array(
        F.struct(
            F.col("low").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")
        ),
        F.struct(
            F.col("high").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")
        ),
    )
    event_counts = (
        ranges.filter(F.col("low").isNotNull())
        .select(F.inline(events))
        .groupBy("at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    total_columns = {"_started": "starts", "_ended": "ends"}
    running_totals = never_broadcast(
        checkpoint_to_shared_dir(
            with_running_totals(event_counts, [], "at", ip_bucket("at"), total_columns)
        )
    )
    started = running_totals.select(F.col("at").alias("high"), "_started")
    ended_before = running_totals.select(
        F.col("at").alias("low"), (F.col("_ended") - F.col("ends")).alias("_ended")
    )
    return (
        ranges.join(started, "high", "left")
        .join(ended_before, "low", "left")
        .select(
            *ranges.columns,
            F.coalesce(F.col("_started") - F.col("_ended") - 1, F.lit(0)).alias(
                output_col
            ),
        )
    )
