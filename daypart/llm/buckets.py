"""Compute exact connected components from pairwise comparisons within buckets of any size.

Tasks compare members one bounded tile at a time and emit only a spanning forest of the edges. A large bucket is
first split into partitions, and members are compared within each partition. That is enough to connect a large cluster
of near duplicates, so only members outside the bucket's largest component are then compared across partitions.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypart.operators.components import connected_components, find_component_roots
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup
from daypart.session import checkpoint_to_shared_dir

# Takes a tile's members and a count n, and returns the adjacency matrix of the first n members against all members.
Comparison = Callable[[pa.StructArray, int], np.ndarray]

# Bucket sizes are estimated from a 1-in-N sample of members. The estimate only affects how the work is partitioned.
_SAMPLING_STEP = 32


def find_bucket_components(
    members_df: DataFrame,
    compare: Comparison,
    load_payload: Callable[[DataFrame], DataFrame] = lambda tiles_df: tiles_df,
    tile_size: int = 512,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node in any bucket.

    ``members_df`` has a long ``bucket``, a ``member`` struct with a long ``node`` and any fields ``compare`` needs,
    and a ``weight`` of at least 1 that counts towards ``tile_size``. ``load_payload`` may add large fields to each
    tile's ``members`` array, so that they are fetched only for nodes that share a bucket.
    """
    sampled_df = members_df.filter(
        F.pmod(F.hash("bucket", "member.node"), F.lit(_SAMPLING_STEP)) < F.col("weight")
    )
    estimated_size = F.sum(F.greatest("weight", F.lit(_SAMPLING_STEP)))
    large_buckets = ReusableLookup(
        sampled_df.groupBy("bucket")
        .agg(F.ceil(estimated_size / tile_size).alias("parts"))
        .filter("parts > 1"),
        ["bucket"],
    )

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        return load_payload(tiles_df).mapInArrow(
            partial(_compute_spanning_edges, compare), "a long, b long"
        )

    candidates_df = (
        large_buckets.join(members_df, "left")
        .select("bucket", _part(F.coalesce("parts", F.lit(1))), "member")
        .withColumn("peers", F.count("*").over(Window.partitionBy("bucket", "part")))
        .filter("peers > 1")
    )
    components_df = connected_components(
        find_edges(
            _collect_members(candidates_df).select(
                "members", F.size("members").alias("n")
            )
        )
    )
    if large_buckets.is_empty:
        return components_df

    components_df = checkpoint_to_shared_dir(components_df)
    cross_tiles_df = checkpoint_to_shared_dir(
        _build_cross_part_tiles(
            large_buckets.join(members_df, "inner"), components_df, tile_size
        )
    )
    if cross_tiles_df.isEmpty():
        return components_df
    return connected_components(
        find_edges(cross_tiles_df).union(components_df.toDF("a", "b"))
    )


def _build_cross_part_tiles(
    members_df: DataFrame, components_df: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles pairing members outside a bucket's largest component (by weight) with each bucket partition."""
    labeled_df = checkpoint_to_shared_dir(
        members_df.withColumn("node", F.col("member.node"))
        .join(never_broadcast(components_df), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    largest_components_df = (
        labeled_df.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "weight").alias("main"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
    )
    remaining_df = (
        ReusableLookup(largest_components_df, ["bucket"])
        .join(labeled_df, "inner")
        .filter("component != main")
    )
    left_df = _collect_members(
        remaining_df.select(
            "bucket", _part(F.ceil(F.col("outside") / tile_size)), "member"
        )
    )
    right_df = _collect_members(
        labeled_df.select("bucket", _part(F.col("parts")), "member")
    )
    return (
        left_df.toDF("bucket", "strays")
        .join(never_broadcast(right_df), "bucket")
        .select(
            F.concat("strays", "members").alias("members"), F.size("strays").alias("n")
        )
        .repartition(F.xxhash64("members.node"))
    )


def _part(num_partitions: Column) -> Column:
    return (
        F.pmod(F.xxhash64("bucket", "member.node"), num_partitions)
        .cast("int")
        .alias("part")
    )


def _collect_members(members_df: DataFrame) -> DataFrame:
    return (
        members_df.groupBy("bucket", "part")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .drop("part")
    )


def _compute_spanning_edges(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile, n in zip(batch["members"], batch["n"].to_pylist(), strict=True):
            src, dst = np.nonzero(compare(tile.values, n))
            if (src != dst).any():
                nodes = tile.values.field("node").to_numpy()
                roots = nodes[find_component_roots(src, dst, len(nodes))]
                edges.append(np.stack([nodes, roots])[:, nodes != roots])
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])
