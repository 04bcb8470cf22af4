import pytest
from pyspark.sql import functions as F

from daypart.operators.key_joins import (
    ReusableLookup,
    prefilter_by_batch_keys,
    salted_join,
)
from tests.support import (
    NO_BROADCASTS,
    NO_COALESCING,
    assert_rows_equal,
    to_multiset,
    collect_dicts,
    settings,
)

NUM_ROWS = 60_000


def make_skewed_df(spark, hot_key, num_partitions=16):
    """Build a DataFrame in which a third of the rows are exact duplicates with key `hot_key`."""
    key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id")).cast("int")
    )
    return spark.range(NUM_ROWS, numPartitions=num_partitions).select(key.alias("key"))


@pytest.mark.parametrize("hot", [7, -7, None], ids=["matching", "not matching", "null"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, hot):
    skewed_df = make_skewed_df(spark, hot)
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], how),
        collect_dicts(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(("hot", "partitions"), [(7, 16), (None, 16), (7, 1)])
def test_hot_key_duplicates_are_distributed_across_partitions(spark, hot, partitions):
    with settings(spark, NO_BROADCASTS | NO_COALESCING):
        joined_df = ReusableLookup(spark.range(100).toDF("key"), ["key"]).join(
            make_skewed_df(spark, hot, partitions), "left"
        )
        rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert len(rows_per_partition) == 8
    assert max(rows_per_partition.values()) < NUM_ROWS / 4


def test_prefilter_keeps_all_matches_when_join_key_types_differ(spark):
    batch_df = spark.range(3).select(F.col("id").cast("int"))
    assert_rows_equal(
        prefilter_by_batch_keys(spark.range(1000), batch_df, 3, ["id"]),
        [(0,), (1,), (2,)],
    )
