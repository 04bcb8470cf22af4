"""Exact substring deduplication: remove byte n-grams that occur in an earlier document, using sharded suffix arrays.

Identical n-grams are routed to the same shard, so the result matches that of one suffix array over the whole corpus:

1. Key each n-gram by its *anchor* (minimizer), the minimum hash of its substrings of about half its length. Adjacent
   n-grams usually share an anchor, so only about one entry per 14 bytes is shuffled.
2. Skip n-grams whose anchor occurs in only one document, as they cannot be duplicates. Route the rest by their anchor's
   first occurrence, so a copied passage is shuffled as one contiguous *piece* and co-located with its original.
3. Deduplicate identical pieces: only those from the earliest document proceed, and the rest are removed in full.
4. Build each shard's suffix array by induced sorting. Runs with a long enough common prefix are identical n-grams.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypart.llm import arrays
from daypart.llm.columns import between, document_key, let, merge_spans, join_findings
from daypart.llm.induced_sort import ScratchSpace, sort_suffixes
from daypart.operators.key_joins import ReusableLookup
from daypart.session import checkpoint_to_shared_dir, stored

_ENTRY_FIELDS = {
    "anchor": "int",
    "doc_id": "long",
    "version": "int",
    "start": "int",
    "strings": "short",
}
_SPANS_SCHEMA = "doc_id long, version int, start int, end int"

# N-grams are routed to the segment of this size where their anchor first occurs. Also caps the n-grams per piece.
_SEGMENT_LENGTH = 1024
_TEXT_BYTES_PER_BUCKET = 16 << 20

# Anchors that reach the threshold in a sample get their own route. This only reduces skew; results are unaffected.
_SAMPLED_SHARE = 1 / 64
_HOT_ANCHOR_THRESHOLD = 32
_MAX_HOT_ANCHORS = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 2 << 20,
    route_bytes: int = 16 << 20,
    scratch: ScratchSpace = ScratchSpace(),
) -> DataFrame:
    """Add ``removed``, the duplicate UTF-8 byte spans of each ``text``, and ``kept_bytes``, the remaining bytes.

    A byte is removed if it is part of a ``length``-byte n-gram that also occurs in a document with a smaller ``doc_id``.
    N-grams are matched on the original input and never cross documents. Spans are maximal runs and may split a
    character. Shards hold about ``shard_bytes``. Routes larger than ``route_bytes`` are redistributed by n-gram.

    Text is never truncated, and null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated
    against each other, and rows with a null ``doc_id`` are excluded from matching. Empty input gives empty output, and
    existing columns with the same names are overwritten.
    """
    texts = docs.where(
        F.col("doc_id").isNotNull() & (F.length(_text_as_binary()) >= length)
    ).select("doc_id", "text")
    routed = join_findings(
        texts,
        _route_candidate_runs(texts, length),
        lambda runs: F.struct(runs.alias("routes")),
        are_common=True,
    )
    pieces = let(
        _text_as_binary(), lambda data: _extract_pieces(data, F.col("routes"), length)
    )
    original_pieces, duplicate_spans = _split_duplicate_pieces(
        routed.select(*document_key(is_short=True), F.inline(pieces))
    )

    route_stats = original_pieces.groupBy("route").agg(
        F.sum(F.length("piece")).alias("load"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_contested"),
    )
    route_sizes = checkpoint_to_shared_dir(
        route_stats.where("is_contested").select("route", "load")
    )
    total_bytes, largest_route_bytes = route_sizes.agg(
        F.sum("load"), F.max("load")
    ).first()
    candidates = ReusableLookup(route_sizes, ["route"]).join(original_pieces, "inner")
    is_skewed = F.col("load") > route_bytes
    to_sort = candidates.where(~is_skewed).drop("load")
    if (largest_route_bytes or 0) > route_bytes:
        ngrams, duplicate_ngram_spans = _split_duplicate_pieces(
            _split_skewed_pieces(candidates.where(is_skewed), length)
        )
        to_sort = to_sort.unionByName(ngrams)
        duplicate_spans = duplicate_spans.union(duplicate_ngram_spans)
        total_bytes = to_sort.agg(F.sum(F.length("piece"))).first()[0]

    def find_shard_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _find_duplicate_spans(*_spill_shard(batches, scratch), length, scratch)

    num_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    shard_spans = (
        to_sort.withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(num_shards)))
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, _SPANS_SCHEMA)
    )
    return join_findings(
        docs,
        shard_spans.union(duplicate_spans),
        lambda spans: let(merge_spans(spans), _build_dedup_result),
        are_common=True,
    )


def _text_as_binary() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _build_dedup_result(removed: Column) -> Column:
    # Casts between binary and string do not validate UTF-8, so split characters pass through array_join unchanged.
    parts = let(_text_as_binary(), lambda data: between(data, removed)).cast(
        "array<string>"
    )
    return F.struct(
        removed.alias("removed"),
        F.array_join(parts, "").cast("binary").alias("kept_bytes"),
    )


def _route_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's runs of possibly duplicate n-grams: ``start``, n-gram count (``strings``) and ``route``."""
    keyed = texts.select(*document_key(is_short=True), _text_as_binary().alias("data"))
    sampled = keyed.sample(_SAMPLED_SHARE, seed=0)
    entries_schema = "bucket long, " + ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _ENTRY_FIELDS.items()
    )

    def build_entries(df: DataFrame, buckets: int, hot: np.ndarray) -> DataFrame:
        return df.mapInArrow(
            partial(_bucket_entries, length, buckets, hot), entries_schema
        )

    anchor_counts = (
        sampled.mapInArrow(partial(_extract_distinct_anchors, length), "anchor long")
        .groupBy("anchor")
        .count()
    )
    hot_anchor_rows = (
        anchor_counts.where(F.col("count") >= _HOT_ANCHOR_THRESHOLD)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_ANCHORS)
    )
    size_bytes = keyed.agg(F.sum(F.length("data"))).first()[0] or 0
    num_buckets = max(
        math.ceil(size_bytes / _TEXT_BYTES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shared_entries = (
        build_entries(
            keyed,
            num_buckets,
            np.array([row.anchor for row in hot_anchor_rows], np.int64),
        )
        .groupBy("bucket")
        .applyInArrow(_route_shared_entries, f"{_SPANS_SCHEMA}, route long")
    )

    doc_window = Window.partitionBy("doc_id", "version").orderBy("start")
    continues_run = (F.lag("route").over(doc_window) == F.col("route")) & (
        F.lag("end").over(doc_window) >= F.col("start")
    )
    runs = (
        shared_entries.withColumn(
            "opening", F.when(~F.coalesce(continues_run, F.lit(False)), F.col("start"))
        )
        .withColumn("first", F.max("opening").over(doc_window))
        .groupBy("doc_id", "version", "first", "route")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "start",
            F.explode(F.sequence("first", F.col("end") - 1, F.lit(_SEGMENT_LENGTH))),
        )
    )
    ngram_count = F.least(F.col("end") - F.col("start"), F.lit(_SEGMENT_LENGTH))
    return runs.select(
        "doc_id", "version", "start", ngram_count.alias("strings"), "route"
    )


def _extract_pieces(data: Column, routes: Column, length: int) -> Column:
    def extract_piece(run: Column) -> Column:
        content = F.substring(data, run.start + 1, run.strings + length - 1)
        return F.struct(
            run.start.alias("start"), run.route.alias("route"), content.alias("piece")
        )

    return F.transform(routes, extract_piece)


def _split_duplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pieces that occur in no earlier document, and the spans of the duplicates."""
    pieces = stored(
        pieces.withColumn("digest", F.substring(F.unhex(F.sha2("piece", 256)), 1, 16)),
        "pieces",
    )
    doc_id_ranges = pieces.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with_first_doc = ReusableLookup(
        doc_id_ranges.where("first < last").drop("last"), ["digest"]
    ).join(pieces, "left")
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    duplicate_spans = with_first_doc.where(is_duplicate).select(
        "doc_id", "version", "start", F.col("start") + F.length("piece")
    )
    return with_first_doc.where(~is_duplicate).drop("digest", "first"), duplicate_spans


def _split_skewed_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Explode the pieces of a skewed route into individual n-grams, each routed by its content hash."""
    exploded = pieces.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("piece") - length))
    )
    ngram = F.substring("piece", F.col("offset") + 1, length)
    start = F.col("start") + F.col("offset")
    return exploded.select(
        "doc_id",
        "version",
        start.alias("start"),
        F.xxhash64(ngram).alias("route"),
        ngram.alias("piece"),
    )


def _find_anchor_runs(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the anchor, row index, start offset and n-gram count for each run of n-grams that share an anchor."""
    anchor_width, chunk_runs = max(1, length // 2), []
    for rows in arrays.chunks(texts, 1 << 17):
        data, offsets = arrays.to_byte_buffer(texts[rows])
        anchors = arrays.rolling_min(
            arrays.rolling_hashes(data.astype(np.uint64), anchor_width),
            length - anchor_width + 1,
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[offsets[1:] - length + 1] = is_boundary[
            :: 16 * _SEGMENT_LENGTH
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(boundaries, offsets))
        )
        in_bounds = boundaries[:-1] + length <= offsets[row_indices + 1]
        starts = boundaries[:-1][in_bounds]
        row_indices = row_indices[in_bounds]
        chunk_runs.append(
            (
                arrays.mix64(anchors[starts]),
                row_indices + rows.start,
                starts - offsets[row_indices],
                np.diff(boundaries)[in_bounds],
            )
        )
    return [np.concatenate(column) for column in zip(*chunk_runs, strict=True)]


def _extract_distinct_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct anchors of each text."""
    for batch in filter(len, batches):
        anchors, rows, _, _ = _find_anchor_runs(batch["data"], length)
        distinct = (
            pa.table({"anchor": anchors.view(np.int64), "row": rows})
            .group_by(["anchor", "row"])
            .aggregate([])
        )
        yield from distinct.select(["anchor"]).to_batches()


def _bucket_entries(
    length: int, buckets: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row of lists per bucket. Hot anchors' entries are hashed by document to negative buckets."""
    hot_anchors = pd.Index(hot)
    for batch in batches:
        for chunk in arrays.chunks(batch["data"], 8 << 20):
            docs = batch[chunk]
            anchors, rows, starts, ngram_counts = _find_anchor_runs(
                docs["data"], length
            )
            doc_ids = docs["doc_id"].to_numpy()
            doc_buckets = -1 - (arrays.mix64(doc_ids.view(np.uint64)) % buckets).view(
                np.int64
            )
            is_hot = hot_anchors.get_indexer(anchors.view(np.int64)) >= 0
            bucket_ids = np.where(
                is_hot,
                doc_buckets[rows],
                ((anchors >> 32) * buckets >> 32).view(np.int64),
            )
            bucket_ids, order = arrays.stable_sort_with_indices(bucket_ids)
            bucket_offsets = arrays.run_bounds(bucket_ids)
            columns = (
                anchors[order].astype(np.int32),
                doc_ids[rows[order]],
                docs["version"].to_numpy()[rows[order]],
                starts[order].astype(np.int32),
                ngram_counts[order].astype(np.int16),
            )
            packed = [
                arrays.to_list_array(column, bucket_offsets) for column in columns
            ]
            yield pa.record_batch(
                [bucket_ids[bucket_offsets[:-1]], *packed],
                names=["bucket", *_ENTRY_FIELDS],
            )


def _route_shared_entries(bucket: pa.Table) -> pa.Table:
    """Return the entries whose anchor is hot or occurs in multiple documents, with their routes."""
    anchors, doc_ids, versions, starts, ngram_counts = (
        bucket[name].combine_chunks().flatten().to_numpy() for name in _ENTRY_FIELDS
    )
    if bucket["bucket"][0].as_py() < 0:
        indices, routes = np.arange(len(anchors)), anchors.astype(np.int64)
    else:
        anchors, indices = arrays.stable_sort_with_indices(anchors)
        sizes = np.diff(arrays.run_bounds(anchors))
        indices, sizes = indices[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        group_starts = arrays.bounds_of(sizes)[:-1]
        min_ids, max_ids = (
            ufunc.reduceat(doc_ids[indices], group_starts).repeat(sizes)
            for ufunc in (np.minimum, np.maximum)
        )
        first_positions = np.minimum.reduceat(
            np.where(
                doc_ids[indices] == min_ids, starts[indices], np.iinfo(np.int32).max
            ),
            group_starts,
        )
        routes = (
            arrays.mix64(min_ids.view(np.uint64)).view(np.int64)
            + first_positions.repeat(sizes) // _SEGMENT_LENGTH
        )
        indices, order = arrays.stable_sort_with_indices(indices[min_ids < max_ids])
        routes = routes[min_ids < max_ids][order]
    columns = [
        doc_ids[indices],
        versions[indices],
        starts[indices],
        starts[indices] + ngram_counts[indices],
        routes,
    ]
    return pa.table(columns, names=["doc_id", "version", "start", "end", "route"])


def _spill_shard(
    batches: Iterator[pa.RecordBatch], scratch: ScratchSpace
) -> tuple[np.ndarray, pa.Table]:
    """Spill a shard's pieces to disk as one sequence, keeping only their source locations and encoded ``size`` in memory.

    Byte values are shifted by 2, reserving 1 for the separator after each piece and 0 for the final sentinel.
    """
    metadata_batches = []

    def iter_blocks() -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = arrays.to_byte_buffer(batch["piece"])
            metadata_batches.append(
                batch.select(["doc_id", "version", "start"]).append_column(
                    "size", np.diff(offsets) + 1
                )
            )
            yield np.insert(data + np.uint16(2), offsets[1:], 1)
        yield np.zeros(1)

    return scratch.spooled(iter_blocks(), np.uint16), pa.Table.from_batches(
        metadata_batches
    )


def _find_duplicate_spans(
    symbols: np.ndarray, shard: pa.Table, length: int, scratch: ScratchSpace
) -> pa.RecordBatch:
    """Return the spans of a shard's pieces covered by n-grams that also occur in an earlier document."""
    doc_ids = shard["doc_id"].to_numpy()
    sizes = shard["size"].to_numpy()
    starts = arrays.bounds_of(sizes)
    position_to_piece = scratch.array(len(symbols))
    for chunk in arrays.slice_by_size(sizes, scratch.block):
        position_to_piece[starts[chunk.start] : starts[chunk.stop]] = np.repeat(
            np.arange(chunk.start, chunk.stop), sizes[chunk]
        )
    suffixes, lcp = sort_suffixes(symbols, scratch)

    def iter_ngram_blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of n-gram start positions, document IDs and group IDs. Identical n-grams share a group ID."""
        last_group_id = 0
        for block in scratch.blocks(len(suffixes)):
            group_ids = last_group_id + np.cumsum(lcp[block] < length)
            last_group_id = group_ids[-1]
            piece_indices = position_to_piece[suffixes[block]]
            in_bounds = np.flatnonzero(
                suffixes[block] + length < starts[piece_indices + 1]
            )
            yield suffixes[block][in_bounds], doc_ids[
                piece_indices[in_bounds]
            ], group_ids[in_bounds]

    min_doc_ids = scratch.array(len(suffixes) + 1, np.int64)
    is_duplicate = scratch.array(len(suffixes) + 1, bool)
    min_doc_ids.fill(np.iinfo(np.int64).max)
    for _, block_doc_ids, group_ids in iter_ngram_blocks():
        np.minimum.at(min_doc_ids, group_ids, block_doc_ids)
    for positions, block_doc_ids, group_ids in iter_ngram_blocks():
        is_duplicate[positions[block_doc_ids > min_doc_ids[group_ids]] + 1] = True

    blocks = scratch.blocks(len(suffixes))
    boundaries = np.concatenate(
        [
            np.flatnonzero(is_duplicate[1:][block] != is_duplicate[block]) + block.start
            for block in blocks
        ]
    )
    piece_indices = position_to_piece[boundaries[::2]]
    shifts = shard["start"].to_numpy()[piece_indices] - starts[piece_indices]
    return pa.record_batch(
        {
            "doc_id": doc_ids[piece_indices],
            "version": shard["version"].to_numpy()[piece_indices],
            "start": (boundaries[::2] + shifts).astype(np.int32),
            "end": (boundaries[1::2] + shifts + length - 1).astype(np.int32),
        }
    )
