import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from daypart.operators.ordered import (
    count_sum_median,
    with_next_row,
    with_running_totals,
    with_sorted_row_number,
)
from tests.support import (
    NO_COALESCING,
    assert_rows_equal,
    collect_dicts,
    get_exchange_metrics,
    get_executed_plan,
    make_df,
    settings,
)


@pytest.fixture
def groups():
    rng = random.Random(1)
    return {
        key: sorted(rng.sample(range(-500, 500), n))
        for key, n in {"hot": 600, "one": 1, None: 9}.items()
    }


@pytest.mark.parametrize("slice_width", [1, 2, 50, 10_000])
def test_next_row_is_found_across_slices(spark, groups, slice_width):
    df = make_df(
        spark,
        "key string, at int",
        [(key, value) for key, values in groups.items() for value in values],
    )
    result_df = with_next_row(df, ["key"], ["at"], F.floor(F.col("at") / slice_width))
    expected = [
        (key, *pair)
        for key, values in groups.items()
        for pair in itertools.zip_longest(values, values[1:])
    ]
    assert_rows_equal(
        result_df.select("key", "at", F.col("next.at").alias("next_at")), expected
    )


def test_next_row_with_hot_key_matches_lead_and_reuses_shuffle(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id DIV 6 AS at"
    )
    with settings(spark, NO_COALESCING):
        with_next_df = with_next_row(
            df, ["key"], ["at"], F.expr("at DIV 100"), distinct=True
        )
        result_df = with_next_df.selectExpr("key", "at", "next.at n")
        assert_rows_equal(
            result_df,
            collect_dicts(
                df.distinct().selectExpr(
                    "*", "lead(at) OVER (PARTITION BY key ORDER BY at) n"
                )
            ),
        )
        assert "ReusedExchange" in get_executed_plan(result_df)


@pytest.mark.parametrize("slice_width", [1, 50, 10_000])
def test_running_totals_accumulate_across_slices(spark, groups, slice_width):
    rows = [
        (key, value, value % 7 - 3)
        for key, values in groups.items()
        for value in values
    ]
    amounts_df = make_df(spark, "key string, at int, amount long", rows)
    result_df = with_running_totals(
        amounts_df, ["key"], "at", F.floor(F.col("at") / slice_width), {"sum": "amount"}
    )
    assert_rows_equal(
        result_df,
        [
            (*row, sum(r[2] for r in rows if r[0] == row[0] and r[1] <= row[1]))
            for row in rows
        ],
    )


def test_running_totals_are_independent_of_hot_key_predicate(spark, groups):
    df = make_df(
        spark,
        "key string, at int, one int",
        [(key, value, 1) for key, values in groups.items() for value in values],
    )
    expected = [
        (key, value, 1, n)
        for key, values in groups.items()
        for n, value in enumerate(values, start=1)
    ]
    for is_hot in (F.col("key") == "hot", F.col("key").isNull(), False):
        result_df = with_running_totals(
            df, ["key"], "at", F.shiftright("at", 6), {"n": "one"}, is_hot=is_hot
        )
        assert_rows_equal(result_df, expected)


def test_running_totals_do_not_shuffle_derived_columns(spark, groups):
    df = make_df(
        spark,
        "key string, at int",
        [(key, value) for key, values in groups.items() for value in values],
    )
    result_df = with_running_totals(
        df,
        ["key"],
        "at",
        F.shiftright("at", 6),
        {"n": "one"},
        derived={"one": F.lit(1)},
    )
    assert_rows_equal(
        result_df,
        [
            (key, value, 1, n)
            for key, values in groups.items()
            for n, value in enumerate(values, start=1)
        ],
    )

    derived_cols = {"text": F.lpad("at", 1000, " ")}
    result_df = with_running_totals(
        df, ["key"], "at", F.shiftright("at", 9), {"most": "text"}, F.max, derived_cols
    )
    assert (
        sum(shuffle.raw_bytes for shuffle in get_exchange_metrics(result_df))
        < 100 * df.count()
    )


def test_median_is_exact(spark):
    values_by_key = {
        "odd": [5, 1, 9],
        "even": [1, 2, 900_000, 900_001],
        "tied": [4, 4, 4, 8],
        None: [-3],
    }
    df = make_df(
        spark,
        "key string, value long",
        [(key, value) for key, values in values_by_key.items() for value in values],
    )
    expected = [
        (key, len(values), sum(values), float(statistics.median(values)))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(count_sum_median(df, ["key"], "value"), expected)


def test_sorted_row_numbers_are_consecutive_and_ties_span_partitions(spark):
    name_expr = "CASE WHEN id % 2 = 0 THEN 'guest' WHEN id % 11 > 0 THEN hex(xxhash64(id)) END AS name"
    with settings(spark, NO_COALESCING):
        numbered_df = with_sorted_row_number(
            spark.range(8000).selectExpr(name_expr), [F.asc_nulls_last("name")], "place"
        )
        rows = collect_dicts(numbered_df.withColumn("part", F.spark_partition_id()))
    assert [row["place"] for row in rows] == list(range(1, 8001))
    names = [row["name"] for row in rows]
    assert names == sorted(names, key=lambda name: (name is None, name))
    assert len({row["part"] for row in rows if row["name"] == "guest"}) >= 3
