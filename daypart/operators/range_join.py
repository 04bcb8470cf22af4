"""Range join between integer IP addresses and IP ranges, implemented as an equi-join.

Spark plans a plain ``BETWEEN`` join as a nested loop. Joining on the 65,536-address bucket is not enough
either: a bucket can contain thousands of narrow ranges, and every address in it would be compared with them all.
Each bucket is therefore split into cells about as wide as its average range. On average a range then maps to
at most three cells per bucket, each cell contains few ranges, and each address has exactly one join key.
If no bucket exceeds the range count threshold, the buckets themselves are used as cells.
"""

from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.functions.ip import BUCKET_BITS, MAX_IPV4_ADDRESS, ip_bucket
from daypart.operators.frames import estimate_row_bytes, never_broadcast
from daypart.operators.salting import HotKeySalter, Sampler
from daypart.session import fits_broadcast

# Up to this many ranges per bucket, comparing an address with all of them costs no more than a cell lookup.
_UNCROWDED_RANGES = 128


def clip_ranges(
    ranges: DataFrame, low: Column, high: Column, *columns: Column | str
) -> DataFrame:
    """Select ``low`` and ``high``, clipped to the IPv4 address space, and ``columns``. Drop ranges left empty."""
    return ranges.filter(
        (low <= high) & (high >= 0) & (low <= MAX_IPV4_ADDRESS)
    ).select(
        F.greatest(low, F.lit(0)).alias("low"),
        F.least(high, F.lit(MAX_IPV4_ADDRESS)).alias("high"),
        *columns
    )


class _Index(NamedTuple):
    cell_widths: DataFrame | None
    cells: DataFrame
    is_small: bool


class RangeIndex:
    """A join index over inclusive ``low`` to ``high`` ranges, as returned by ``clip_ranges``.

    Ranges may be overlapping, nested or duplicated; each produces its own match.
    """

    def __init__(self, ranges: DataFrame):
        self._ranges = ranges

    def join(
        self,
        df: DataFrame,
        ip_col: str,
        how: Literal["inner", "left"] = "inner",
        sample: Sampler | None = None,
    ) -> DataFrame:
        """Join each row of ``df`` to every range that contains its ``ip_col``, keeping the columns of both sides.

        If the index's estimated size is small enough it is broadcast, and ``df`` is not shuffled. Otherwise
        this is a shuffle join, salted for the cells that are hot in a ``sample`` of the addresses. Input
        that is already grouped by address needs no sample.
        """
        cell_widths, cells, is_small = self._index

        def with_bucket_and_cell_width(ip_df: DataFrame) -> DataFrame:
            return _with_cell_width(
                ip_df.withColumn("_bucket", ip_bucket(ip_col)), cell_widths, how
            )

        probe_df = with_bucket_and_cell_width(df)
        cell_key = _cell_start(ip_col)
        join_condition = (cell_key == F.col("_cell")) & F.col(ip_col).between(
            F.col("low"), F.col("high")
        )
        if sample and not is_small and not df.isStreaming:
            salter = HotKeySalter(
                with_bucket_and_cell_width(sample()), F.xxhash64(cell_key)
            )
            if salter.is_needed:
                probe_df = salter.deal(probe_df, F.xxhash64(cell_key), "_probe_salt")
                cells = cells.withColumn("_salt", salter.every(F.xxhash64("_cell")))
                join_condition &= F.col("_probe_salt") == F.col("_salt")
        cells = F.broadcast(cells) if is_small else never_broadcast(cells)
        return probe_df.join(cells, join_condition, how).select(
            *df.columns, *self._ranges.columns
        )

    @cached_property
    def _index(self) -> _Index:
        spark = self._ranges.sparkSession
        buckets = F.explode(F.sequence(ip_bucket("low"), ip_bucket("high")))
        bucket_start = F.shiftleft("_bucket", BUCKET_BITS)
        bucket_end = bucket_start + (2**BUCKET_BITS - 1)
        segments = self._ranges.withColumn("_bucket", buckets).withColumns(
            {
                "_first": F.greatest("low", bucket_start),
                "_last": F.least("high", bucket_end),
            }
        )

        width = F.col("_last") - F.col("_first") + 1
        row_bytes = estimate_row_bytes(self._ranges)
        # One row per bucket: at most 65,536, regardless of the number of ranges.
        bucket_stats = segments.groupBy("_bucket").agg(
            F.pow(2, F.ceil(F.log2(F.avg(width)))).cast("long").alias("_cell_width"),
            (F.sum(row_bytes * width) / F.avg(width) + 2 * F.sum(row_bytes)).alias(
                "bytes_at_most"
            ),
            F.count("*").alias("ranges"),
        )
        stats_table = bucket_stats.toArrow()
        cell_widths = None
        if stats_table["ranges"].to_numpy().max(initial=0) > _UNCROWDED_RANGES:
            cell_widths = F.broadcast(
                spark.createDataFrame(stats_table.select(["_bucket", "_cell_width"]))
            )

        cell_keys = F.explode(
            F.sequence(_cell_start("_first"), _cell_start("_last"), "_cell_width")
        )
        cells = _with_cell_width(segments, cell_widths).select(
            *self._ranges.columns, cell_keys.alias("_cell")
        )
        is_small = fits_broadcast(spark, stats_table["bytes_at_most"].to_numpy().sum())
        return _Index(cell_widths, cells, is_small)


def _with_cell_width(
    df: DataFrame, cell_widths: DataFrame | None, how: str = "inner"
) -> DataFrame:
    if cell_widths is None:
        return df.withColumn("_cell_width", F.lit(2**BUCKET_BITS).cast("long"))
    return df.join(cell_widths, "_bucket", how)


def _cell_start(ip_col: str) -> Column:
    """Return the first address of the enclosing cell, which is its key. Cell widths are powers of two."""
    return F.col(ip_col).bitwiseAND(-F.col("_cell_width"))
