import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypart.functions.ip import MAX_IPV4_ADDRESS
from daypart.operators.intervals import (
    split_into_disjoint_intervals,
    with_overlap_counts,
)
from daypart.operators.range_join import RangeIndex, clip_ranges
from daypart.operators.salting import sample_rows
from daypart.session import BROADCAST_LIMIT_SETTING
from tests.support import (
    NO_BROADCASTS,
    NO_COALESCING,
    assert_rows_equal,
    to_multiset,
    collect_dicts,
    get_executed_plan,
    make_df,
    settings,
)

# Values on and adjacent to the cell boundaries at every grid level.
BOUNDARY_VALUES = st.builds(
    lambda bits, cell, offset: (cell << bits) + offset,
    st.integers(0, 32),
    st.integers(0, 5),
    st.integers(-1, 1),
)


def joined(spark, bounds, values):
    ranges_df = make_df(
        spark, "id int, a long, b long", [(n, *pair) for n, pair in enumerate(bounds)]
    )
    index = RangeIndex(clip_ranges(ranges_df, F.col("a"), F.col("b"), "id"))
    return index.join(
        make_df(spark, "number long", [(n,) for n in values]), "number"
    ).select("number", "id")


def random_ranges(count):
    rng = random.Random(3)
    starts = [rng.randrange(400_000) for _ in range(count)]
    return [(start, start + rng.choice([0, 1, 100, 70_000])) for start in starts]


@pytest.mark.parametrize("uncrowded", [0, 128], ids=["cells", "buckets"])
@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"]
)
@given(
    st.lists(st.tuples(st.none() | BOUNDARY_VALUES, BOUNDARY_VALUES), max_size=60),
    st.lists(BOUNDARY_VALUES, max_size=40),
)
@hypothesis_settings(max_examples=10, deadline=None, database=None)
def test_range_join_matches_nested_loop_join(
    spark, session_settings, uncrowded, bounds, extra_values
):
    near_bounds = [
        b + offset
        for pair in bounds
        for b in pair
        if b is not None
        for offset in (-1, 0, 1)
    ]
    values = [n for n in near_bounds + extra_values if 0 <= n <= MAX_IPV4_ADDRESS]
    expected = [
        (n, i)
        for n in values
        for i, (a, b) in enumerate(bounds)
        if a is not None and a <= n <= b
    ]
    with settings(spark, session_settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("daypart.operators.range_join._UNCROWDED_RANGES", uncrowded)
        assert_rows_equal(joined(spark, bounds, [*values, None]), expected)


def test_index_over_size_limit_has_no_broadcast_hint(spark):
    def has_broadcast_hint():
        plan = (
            joined(spark, [(1, 5)], [3])
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
        (range_join,) = (
            line for line in plan.splitlines() if "Join" in line and "low#" in line
        )
        return "strategy=broadcast" in range_join

    assert has_broadcast_hint()
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        assert not has_broadcast_hint()


def test_aqe_splits_skewed_partition_without_sampling(spark):
    small_partition_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS number", "xxhash64(id)"
    )
    with settings(spark, NO_BROADCASTS | small_partition_settings):
        index = RangeIndex(make_df(spark, "low long, high long", [(0, 50_000)]))
        assert "skew=true" in get_executed_plan(index.join(skewed_df, "number"))


@pytest.mark.parametrize("hot", [7, 900_000_000], ids=["held", "in no range"])
def test_hot_key_is_salted_when_index_is_not_broadcast(spark, hot):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS number"
    )
    ranges_df = spark.range(0, 90_000, 10).selectExpr("id AS low", "id + 12 AS high")
    expected = collect_dicts(RangeIndex(ranges_df).join(skewed_df, "number", "left"))
    with settings(spark, NO_BROADCASTS | NO_COALESCING):
        salted_df = RangeIndex(ranges_df).join(
            skewed_df, "number", "left", lambda: sample_rows(skewed_df)
        )
        assert_rows_equal(salted_df, expected)
        assert (
            max(to_multiset(salted_df.select(F.spark_partition_id())).values())
            < len(expected) / 4
        )


def test_disjoint_intervals_cover_address_space_without_gaps_or_overlaps(spark):
    ranges = [(low, high, low % 2 == 0) for low, high in random_ranges(30)] + [
        (MAX_IPV4_ADDRESS,) * 2 + (True,)
    ]
    ranges_df = make_df(spark, "low long, high long, is_even boolean", ranges)
    intervals = collect_dicts(
        split_into_disjoint_intervals(
            ranges_df, by_any=F.lit(True), by_even=F.col("is_even")
        ).orderBy("low")
    )
    assert [row["low"] for row in intervals] + [MAX_IPV4_ADDRESS + 1] == [0] + [
        row["high"] + 1 for row in intervals
    ]
    for interval in intervals:
        for address in (interval["low"], interval["high"]):
            matching_flags = [
                is_even for low, high, is_even in ranges if low <= address <= high
            ]
            assert (interval["by_any"], interval["by_even"]) == (
                bool(matching_flags),
                any(matching_flags),
            )


def test_overlap_counts_match_pairwise_comparison(spark):
    ranges = [*random_ranges(200), (5, 9), (5, 9), (10, 12)]
    expected = [
        (a, b, sum(c <= b and a <= d for c, d in ranges) - 1) for a, b in ranges
    ]
    counts_df = with_overlap_counts(
        make_df(spark, "low long, high long", [*ranges, (None, None)]), "overlaps"
    )
    assert_rows_equal(counts_df, [*expected, (None, None, 0)])
