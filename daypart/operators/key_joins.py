"""Skew-resistant many-to-one joins. A join key containing a null never matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.operators.frames import (
    all_not_null,
    estimate_broadcast_bytes,
    never_broadcast,
)
from daypart.operators.salting import HotKeySalter, sample_rows
from daypart.session import checkpoint_to_shared_dir, fits_broadcast

# Memory footprint of one 64-bit hash in a broadcast hash table.
_BYTES_PER_HASH = 64


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df``. Detecting them takes one extra scan of its key columns."""
    key, key_hash = list(key), _hash_join_key(df, key)
    salter = HotKeySalter(sample_rows(df.select(*key)), key_hash)
    if salter.is_needed:
        df = salter.deal(df, key_hash, "_salt")
        lookup_df = lookup_df.withColumn("_salt", salter.every(key_hash))
        key.append("_salt")
    return df.join(never_broadcast(lookup_df), key, how).drop("_salt")


class ReusableLookup:
    """A lookup table with one row per key, checkpointed for reuse. Joins are broadcast if it is small, else salted."""

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self.rows = checkpoint_to_shared_dir(lookup_df)
        self._key = list(key)
        size_bytes = estimate_broadcast_bytes(self.rows)
        self.is_empty = size_bytes == 0
        self._is_small = fits_broadcast(lookup_df.sparkSession, size_bytes)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return df.join(F.broadcast(self.rows), self._key, how)
        return salted_join(df, self.rows, self._key, how)


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys that contain no nulls. Hot keys are deduplicated map-side, before the shuffle."""
    return df.filter(all_not_null(key)).select(*key).distinct()


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``, preserving duplicates."""
    return salted_join(df, distinct_keys(other_df, key), key, "left_anti").select(
        *df.columns
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other_df``, preserving duplicates."""
    return salted_join(df, distinct_keys(other_df, key), key, "left_semi").select(
        *df.columns
    )


def prefilter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, batch_row_count: int, key: Sequence[str]
) -> DataFrame:
    """Drop target rows that cannot match ``batch_df`` at scan time, if its key hashes are small enough to broadcast.

    This avoids shuffling a table thousands of times larger than a five-minute batch.
    """
    if not fits_broadcast(target_df.sparkSession, batch_row_count * _BYTES_PER_HASH):
        return target_df
    key_hash = _hash_join_key(batch_df, key)
    batch_hashes = F.broadcast(batch_df.select(key_hash.alias("_hash")))
    return target_df.join(batch_hashes, key_hash == F.col("_hash"), "left_semi")


def _hash_join_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the join key, cast to the column types of ``df`` so that both sides of a join produce the same hash."""
    return F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in key))
