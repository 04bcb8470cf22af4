"""Salting for skewed shuffle joins, where one key may account for a large share of one side's rows.

Adaptive query execution alone is not enough. It measures partitions by their compressed size, and duplicate
events compress to almost nothing.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Produces a sample lazily. It is only called if a join needs a shuffle.
Sampler = Callable[[], DataFrame]

_SAMPLED_SHARE = 0.01

# A key that occurs less often than this in the sample has too few rows to be worth salting.
_MIN_SAMPLE_COUNT = 30


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample only affects partitioning; every row is still joined."""
    return df.sample(_SAMPLED_SHARE, seed=0)


class HotKeySalter:
    """Builds an extra join key that salts only hot keys: those with more than one task's share of the rows.

    Keys are passed as 64-bit hashes. The number of hot keys is at most the number of shuffle partitions.
    """

    def __init__(self, sample: DataFrame, key_hash: Column):
        self._tasks = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_counts = sample.select(key_hash.alias("hash")).rollup("hash").count()
        frequent_keys = key_counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT).orderBy(
            F.desc("count")
        )
        counts = dict(frequent_keys.take(self._tasks + 1))
        sample_size = counts.pop(None, 0)
        self._hot = [
            key for key, count in counts.items() if count * self._tasks > sample_size
        ]

    @property
    def is_needed(self) -> bool:
        return bool(self._hot)

    def is_hot(self, key_hash: Column) -> Column:
        return key_hash.isin(self._hot)

    def deal(self, df: DataFrame, key_hash: Column, salt_col: str) -> DataFrame:
        """Salt the skewed side: assign salts round-robin to a hot key's rows, including adjacent duplicates.

        Rows are sorted first, as in Spark's own round-robin shuffle, so that a retried task assigns the same salts.
        """
        hashable = {
            name: not re.search("map<|variant", dtype) for name, dtype in df.dtypes
        }
        columns = (
            (F.col(f"`{name.replace('`', '``')}`"), is_hashable)
            for name, is_hashable in hashable.items()
        )
        row_hash = F.xxhash64(
            *(
                column if is_hashable else column.cast("string")
                for column, is_hashable in columns
            )
        )
        salt = (F.monotonically_increasing_id() + F.spark_partition_id()) % self._tasks
        sorted_df = df.sortWithinPartitions(F.when(self.is_hot(key_hash), row_hash))
        return sorted_df.withColumn(
            salt_col, F.when(self.is_hot(key_hash), salt.cast("int")).otherwise(0)
        )

    def every(self, key_hash: Column) -> Column:
        """Return the salt column for the non-skewed side, which replicates a hot key's rows once per salt value."""
        return F.explode(
            F.sequence(
                F.lit(0), F.when(self.is_hot(key_hash), self._tasks - 1).otherwise(0)
            )
        )
