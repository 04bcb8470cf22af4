"""Group near-duplicates by SimHash, using pivot distance tables to prune candidate pairs before verification.

Each distinct fingerprint gets a table of its Hamming distances to fixed pivots. By the triangle inequality, the
difference between two tables in any coordinate is a lower bound on the distance between their fingerprints. To
distribute the work across tasks, fingerprints are bucketed by blocks of bits so that any pair within the distance
threshold shares a bucket.
"""

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.llm import arrays
from daypart.llm.buckets import find_bucket_components
from daypart.llm.columns import (
    document_key,
    let,
    sanitize_text,
    with_struct_fields,
    join_findings,
    words,
)
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup
from daypart.session import checkpoint_to_shared_dir

_FINGERPRINT_BITS = 64

# The bucket count grows until buckets shrink to about the target size or the per-fingerprint limit is reached.
_TARGET_BUCKET_SIZE = 64
_MAX_BUCKETS_PER_FINGERPRINT = 256


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(tokens, start + offset) for offset in range(shingle_words))
                )
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(tokens) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    lowercase_words = F.transform(words(sanitize_text()), _ascii_lower)
    hashed = with_struct_fields(
        docs, F.struct(let(lowercase_words, hash_shingles).alias("fingerprint"))
    )
    return hashed.withColumn(
        "fingerprint", F.arrow_udf(_majority_bits, "long")("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    tile_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. No matching pair is missed. Text is never truncated; null and empty texts
    have fingerprint zero and are matched as usual. Duplicate rows are preserved. Null ``doc_id`` values are skipped
    when choosing ``component_id``, so it is null only if the whole group has null IDs. Other columns are ignored, and
    empty input gives empty output.
    """
    groups = _assign_canonical_docs(
        docs, shingle_words, max_distance, pivots, tile_size
    )
    return groups.select(
        "doc_id", "version", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    tile_size: int = 512,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per near-duplicate group, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties on ``doc_id``, including null, are broken by the
    smallest text hash, and arbitrarily if the texts are identical.
    """
    groups = _assign_canonical_docs(
        docs, shingle_words, max_distance, pivots, tile_size
    )
    canonical_counts = groups.groupBy("doc_id", "version").agg(
        F.count_if(F.col("keeper") == _precedence()).alias("firsts")
    )
    canonical_counts = checkpoint_to_shared_dir(canonical_counts.filter("firsts != 1"))
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    with_counts = join_findings(
        packed,
        canonical_counts,
        lambda findings: F.struct(F.get(findings, 0).firsts.alias("firsts")),
    )
    deduplicated = with_counts.filter("firsts IS NULL")
    if not canonical_counts.filter("firsts > 1").isEmpty():
        deduplicated = deduplicated.unionByName(
            with_counts.filter("firsts > 1").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("row.*")


def _assign_canonical_docs(
    docs: DataFrame, shingle_words: int, max_distance: int, pivots: int, tile_size: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``keeper``, the minimum ``_precedence`` in its group."""
    keyed = with_fingerprints(docs.select(*document_key(), "text"), shingle_words)
    fingerprints = checkpoint_to_shared_dir(
        keyed.select("doc_id", "version", F.col("fingerprint").alias("node"))
    )
    fingerprint_stats = fingerprints.groupBy("node").agg(
        F.min(_precedence()).alias("first"), F.count("*").alias("copies")
    )
    nodes = checkpoint_to_shared_dir(fingerprint_stats)

    pivot_distances = F.array(
        *(
            F.bit_count(F.col("node").bitwiseXOR(_signed_long_literal(pivot))).cast(
                "byte"
            )
            for pivot in _hadamard_pivots(pivots)
        )
    )
    masks = map(_signed_long_literal, _bucket_masks(max_distance, nodes.count()))
    buckets = F.array(
        *(F.xxhash64(mask, F.col("member.node").bitwiseAND(mask)) for mask in masks)
    )
    with_distances = nodes.select(
        F.struct("node", pivot_distances.alias("distances")).alias("member")
    )
    members = with_distances.select(
        F.explode(buckets).alias("bucket"), "member", F.lit(1).alias("weight")
    )
    components = find_bucket_components(
        members, partial(_within_hamming_distance, max_distance), tile_size=tile_size
    )

    duplicate_nodes = checkpoint_to_shared_dir(
        nodes.join(never_broadcast(components), "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    canonical_by_component = ReusableLookup(
        duplicate_nodes.groupBy("component").agg(F.min("first").alias("keeper")),
        ["component"],
    )
    canonical_by_fingerprint = ReusableLookup(
        canonical_by_component.join(duplicate_nodes, "inner").select("node", "keeper"),
        ["node"],
    )
    return canonical_by_fingerprint.join(fingerprints, "left").select(
        "doc_id",
        "version",
        F.col("node").alias("fingerprint"),
        F.coalesce("keeper", _precedence()).alias("keeper"),
    )


def _precedence() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "version")


def _ascii_lower(word: Column) -> Column:
    """Lowercase only ASCII letters. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, uppercase, uppercase.lower())
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    sizes = hashes.value_lengths().to_numpy()
    bit_counts = np.zeros((len(sizes), 8, 8))
    for rows in arrays.slice_by_size(sizes + 256, 1 << 17):
        hash_bytes = hashes[rows].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = np.repeat(np.arange(len(sizes[rows])) * 256, sizes[rows])
        for byte_idx in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, byte_idx], minlength=len(sizes[rows]) * 256
            )
            bit_counts[rows, byte_idx] = histogram.reshape(-1, 256) @ byte_to_bits
    majority = 2 * bit_counts.reshape(-1, _FINGERPRINT_BITS) > sizes[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view(np.int64))


def _hadamard_pivots(count: int) -> list[int]:
    """Return Hadamard matrix rows as pivots. Any two differ in half their bits, so their distances are uncorrelated."""
    return [
        sum((row & bit).bit_count() % 2 << bit for bit in range(_FINGERPRINT_BITS))
        for row in range(min(count, _FINGERPRINT_BITS))
    ]


def _bucket_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return one bitmask for each way to omit ``max_distance`` blocks.

    For any ``max_distance`` differing bits, at least one mask excludes them all.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > _TARGET_BUCKET_SIZE
        * 2 ** (_FINGERPRINT_BITS * (1 - max_distance / num_blocks))
        and math.comb(num_blocks + 1, max_distance) <= _MAX_BUCKETS_PER_FINGERPRINT
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(subset)
        for subset in itertools.combinations(block_masks, num_blocks - max_distance)
    ]


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _within_hamming_distance(
    max_distance: int, members: pa.StructArray, n: int
) -> np.ndarray:
    fingerprints = members.field("node").to_numpy().view(np.uint64)
    pivot_distances = (
        members.field("distances")
        .flatten()
        .to_numpy()
        .reshape(len(fingerprints), -1)
        .T.copy()
    )
    is_match = (
        np.abs(pivot_distances[:, :n, None] - pivot_distances[:, None, :]).max(axis=0)
        <= max_distance
    )
    a, b = np.nonzero(is_match)
    is_match[a, b] = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    return is_match
