"""Remove exact and near-duplicate paragraphs across a corpus using MinHash LSH.

Exact duplicates are collapsed first. Paragraphs that share a signature band become candidate pairs, which are verified
by the exact Jaccard similarity of their word shingles. Each connected component keeps its first paragraph.

Paragraph similarity misses a passage pasted into the middle of another paragraph. To catch these, excerpts are sampled
at content-defined positions (winnowing), and identical excerpts are clustered along with the paragraphs. If text
remains near a removed excerpt, all windows around it and its duplicates are compared to remove the full shared passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypart.llm import arrays
from daypart.llm.buckets import find_bucket_components
from daypart.llm.columns import (
    document_key,
    extract_spans,
    let,
    merge_spans,
    span,
    replace_spans,
    sanitize_text,
    join_findings,
)
from daypart.operators.frames import never_broadcast
from daypart.operators.key_joins import ReusableLookup, salted_join
from daypart.session import checkpoint_to_shared_dir, stored

_WINDOWS_SCHEMA = (
    "doc_id long, version int, start int, end int, digest long, opening int"
)
_UNITS_SCHEMA = (
    f"{_WINDOWS_SCHEMA}, before int, after int, is_paragraph boolean, bands array<long>"
)
_CONTENT_KEY = ["digest", "opening"]
_CHARS_PER_TILE_SLOT = 4096
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Duplicate detection settings. Word comparison ignores ASCII case.

    Every line with a word is a paragraph. Two match if the Jaccard similarity of their ``shingle_words``-word
    shingles is at least ``threshold``; a shorter line is a single shingle, so it only matches exact duplicates. A pair
    at the threshold is found with probability ``recall``, and more similar pairs with higher probability. A passage of
    at least ``passage_words`` words shared by two documents is always fully removed from the later one; set it to None
    to disable passage matching.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 64
    passage_words: int | None = 50

    @property
    def excerpt_words(self) -> int:
        return max(self.passage_words // 2 + 1, self.shingle_words)

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that achieves ``recall`` within ``max_hashes``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            band_miss_prob = 1 - self.threshold**rows_per_band
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - band_miss_prob**n_bands >= self.recall:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 512,
) -> DataFrame:
    """Add ``deduplicated_text``, the ``removed`` spans, ``n_removed_chars`` and ``copied_from`` to ``docs``.

    Each cluster keeps the earliest paragraph of its smallest ``doc_id``. ``copied_from`` lists the documents containing
    the retained copies of the removed text. Span offsets are in code points and include a line's trailing newline.

    Texts are never truncated. A null text stays null and has no removals. Rows with a null ``doc_id`` are excluded from
    matching, and duplicate rows are treated as one document and get the same result. Empty input gives empty output,
    and the added columns overwrite existing columns of the same name.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    keyed_texts = texts.select(
        *document_key(is_short=True), sanitize_text().alias("text")
    )
    extracted = keyed_texts.mapInArrow(
        partial(_extract_units, similarity), _UNITS_SCHEMA
    )
    units = stored(
        extracted.withColumn("unit", F.monotonically_increasing_id()), "paragraphs"
    )
    paragraphs = units.where("is_paragraph").withColumn("node", F.col("unit"))

    content_groups = units.groupBy(_CONTENT_KEY).agg(
        F.min("unit").alias("node"), F.count("*").alias("copies")
    )
    dup_keys = checkpoint_to_shared_dir(
        content_groups.where("copies > 1").drop("copies")
    )
    exact_dups = stored(
        salted_join(units.drop("bands"), dup_keys, _CONTENT_KEY, "inner").drop(
            *_CONTENT_KEY
        ),
        "equal-paragraphs",
    )
    redundant_units = ReusableLookup(
        exact_dups.where("is_paragraph AND unit != node").select("unit"), ["unit"]
    )
    members = redundant_units.join(paragraphs, "left_anti").select(
        F.explode("bands").alias("bucket"),
        F.struct("node").alias("member"),
        F.ceil((F.col("end") - F.col("start")) / _CHARS_PER_TILE_SLOT).alias("weight"),
    )
    load_texts = partial(_attach_paragraph_texts, texts, paragraphs)
    components = ReusableLookup(
        find_bucket_components(
            members, partial(_compare_jaccard, similarity), load_texts, tile_size
        ),
        ["node"],
    )

    position = F.struct("doc_id", "version", "start")
    matched = components.join(
        paragraphs.select(exact_dups.columns), "inner"
    ).unionByName(components.join(exact_dups, "left"))
    clustered = stored(
        matched.withColumn("component", F.coalesce("component", "node")),
        "paragraph-clusters",
    )
    first_occurrences = clustered.groupBy("component").agg(
        F.min(position).alias("keeper")
    )
    is_duplicate = F.when(F.col("is_paragraph"), position != F.col("keeper")).otherwise(
        F.expr("doc_id != keeper.doc_id")
    )
    duplicates = salted_join(
        clustered, first_occurrences, ["component"], "inner"
    ).where(is_duplicate)
    duplicates = stored(
        duplicates.withColumn("source", F.col("keeper.doc_id")).drop(
            "keeper", "component", "unit"
        ),
        "repeats",
    )
    removals = duplicates.select("doc_id", "version", "start", "end", "source")
    if similarity.passage_words:
        excerpts_to_extend = ReusableLookup(
            _find_excerpts_with_remaining_context(duplicates), ["node"]
        ).join(exact_dups, "left_semi")
        removals = removals.unionByName(
            _find_nearby_duplicates(texts, excerpts_to_extend, similarity)
        )
    return join_findings(docs, removals, _build_dedup_result, are_common=True)


def _context_span() -> list[Column]:
    """Return the span covering every passage that contains an excerpt."""
    return [
        (F.col("start") - F.col("before")).alias("start"),
        (F.col("end") + F.col("after")).alias("end"),
    ]


def _find_excerpts_with_remaining_context(duplicates: DataFrame) -> DataFrame:
    """Return the ``node`` of each removed excerpt whose context span is not yet fully removed."""
    by_document = duplicates.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"),
        F.collect_list(
            F.when(~F.col("is_paragraph"), F.struct(*_context_span(), "node"))
        ).alias("surroundings"),
    )
    removed_spans = F.transform(
        merge_spans(F.col("spans")),
        lambda s: span(s.start, s.end, node=F.lit(None).cast("long")),
    )
    doc_window = Window.partitionBy("doc_id", "version").orderBy("start")
    return (
        by_document.select(
            "doc_id", "version", F.inline(F.concat(removed_spans, "surroundings"))
        )
        .withColumn(
            "cut_until",
            F.max(F.when(F.col("node").isNull(), F.col("end")).otherwise(0)).over(
                doc_window
            ),
        )
        .where("end > cut_until")
        .select("node")
        .distinct()
    )


def _find_nearby_duplicates(
    texts: DataFrame, places: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the windows around the excerpts in ``places`` and return those shared with an earlier ``source`` document."""

    def extract_contexts(spans: Column) -> Column:
        return F.struct(
            spans.start.alias("start"),
            extract_spans(sanitize_text(), spans).alias("piece"),
        )

    contexts = join_findings(
        texts,
        places.select("doc_id", "version", *_context_span()),
        lambda spans: let(merge_spans(spans), extract_contexts),
    )
    keyed_contexts = contexts.select(
        *document_key(is_short=True), F.inline(F.arrays_zip("start", "piece"))
    )
    windows = stored(
        keyed_contexts.mapInArrow(
            partial(_extract_windows, similarity), _WINDOWS_SCHEMA
        ),
        "windows",
    )
    doc_id_ranges = windows.groupBy(_CONTENT_KEY).agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
    )
    dup_keys = checkpoint_to_shared_dir(
        doc_id_ranges.where("source < last").drop("last")
    )
    return (
        salted_join(windows, dup_keys, _CONTENT_KEY, "inner")
        .where("doc_id != source")
        .drop(*_CONTENT_KEY)
    )


def _build_dedup_result(removals: Column) -> Column:
    def build_struct(spans: Column) -> Column:
        text = F.when(
            F.col("text").isNotNull(),
            replace_spans(sanitize_text(), spans, lambda _: F.lit("")),
        )
        n_removed_chars = F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        )
        return F.struct(
            n_removed_chars.alias("n_removed_chars"),
            F.sort_array(F.array_distinct(removals.source)).alias("copied_from"),
            spans.alias("removed"),
            text.alias("deduplicated_text"),
        )

    return let(merge_spans(removals), build_struct)


def _attach_paragraph_texts(
    texts: DataFrame, places: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Join paragraph text onto tile members. Tiles are deduplicated, as the same members often share several bands."""
    unique_tiles = tiles.distinct().withColumn("tile", F.xxhash64("members", "n"))
    tile_members = checkpoint_to_shared_dir(
        unique_tiles.select(
            "tile", "n", F.posexplode("members.node").alias("seat", "node")
        )
    )
    candidate_nodes = ReusableLookup(tile_members.select("node").distinct(), ["node"])
    extracted = join_findings(
        texts,
        candidate_nodes.join(
            places.select("doc_id", "version", "start", "end", "node"), "left_semi"
        ),
        lambda spans: F.struct(
            spans.node.alias("node"),
            extract_spans(sanitize_text(), spans).alias("paragraph"),
        ),
    )
    paragraphs = extracted.select(F.inline(F.arrays_zip("node", "paragraph")))
    return (
        tile_members.join(never_broadcast(paragraphs), "node")
        .groupBy("tile", "n")
        .agg(
            F.sort_array(F.collect_list(F.struct("seat", "node", "paragraph"))).alias(
                "members"
            )
        )
    )


def _compare_jaccard(
    similarity: SimilarityConfig, members: pa.StructArray, n: int
) -> np.ndarray:
    """Compare the first ``n`` members with all members, flagging pairs whose exact Jaccard similarity meets the threshold.

    Intersection sizes come from multiplying the paragraph-by-shingle incidence matrix by its transpose.
    """
    shingle_ids: dict[tuple, int] = {}
    columns, sizes = [], []
    for paragraph in members.field("paragraph").cast(pa.binary()).to_pylist():
        words = paragraph.lower().split()
        shingles = set(
            zip(*(words[offset:] for offset in range(similarity.shingle_words)))
        )
        columns += [
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        ]
        sizes.append(len(shingles))
    columns = np.array(columns)
    sizes = np.array(sizes)
    is_shared = np.bincount(columns) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[columns]]
    blocks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]], _SHINGLE_BATCH_SIZE
    )

    intersections = np.zeros((n, len(sizes)))
    for block in range(math.ceil(is_shared.sum() / _SHINGLE_BATCH_SIZE)):
        in_block = blocks == block
        incidence = np.zeros((len(sizes), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        intersections += incidence[:n] @ incidence.T
    return (
        intersections / (sizes[:n, None] + sizes - intersections)
        >= similarity.threshold
    )


def _extract_units(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of paragraphs and excerpts, with ``digest`` and ``opening`` as their composite content key.

    Excerpts and lines shorter than a shingle only match exact duplicates, so they have no bands. The passages that
    contain an excerpt extend ``before`` code points to its left and ``after`` code points to its right.
    """
    for batch in batches:
        for rows in arrays.chunks(batch["text"], 1 << 20):
            yield _build_units_batch(batch[rows], similarity)


def _extract_windows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every sliding window of ``excerpt_words`` words in each ``piece``, whose document offset is ``start``."""
    width = similarity.excerpt_words
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in arrays.chunks(batch["piece"], 1 << 20)
    ):
        data, bounds = arrays.to_byte_buffer(chunk["piece"])
        words, hashes, shingles = _hash_words(data, bounds, similarity.shingle_words)
        counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
        first_words, rows = arrays.ranges(words.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
        base_offsets, starts, ends = _to_code_point_offsets(
            data,
            bounds[:-1],
            words.starts[first_words],
            words.ends[first_words + width - 1],
        )
        shifts = (chunk["start"].to_numpy() - base_offsets)[rows]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "start": (starts + shifts).astype(np.int32),
                "end": (ends + shifts).astype(np.int32),
                "digest": arrays.rolling_hashes(hashes, width)[first_words].view(
                    np.int64
                ),
                "opening": shingles[first_words].view(np.int32),
            }
        )


def _hash_words(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[arrays.TokenizedWords, np.ndarray, np.ndarray]:
    """Return the words, their 64-bit hashes, and a 32-bit hash of each shingle of ``width`` words."""
    words = arrays.split_words(np.frombuffer(data.tobytes().lower(), np.uint8), bounds)
    hashes = pd.util.hash_array(
        words.distinct.to_numpy(zero_copy_only=False), categorize=False
    )[words.codes]
    return words, hashes, (arrays.rolling_hashes(hashes, width) >> 32).astype(np.uint32)


def _to_code_point_offsets(
    data: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    continuation_bytes = arrays.find_continuation_bytes(data)
    return [
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in byte_offsets
    ]


def _build_units_batch(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    data, bounds = arrays.to_byte_buffer(docs["text"])
    words, hashes, shingles = _hash_words(data, bounds, similarity.shingle_words)

    line_bounds = np.union1d(bounds, np.flatnonzero(data == ord("\n")) + 1)
    first_words = np.searchsorted(words.starts, line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(first_words))
    first_words, word_counts = (
        first_words[nonblank_lines],
        np.diff(first_words)[nonblank_lines],
    )
    positions = arrays.ranges(0, word_counts)
    positional_hashes = hashes[
        positions + np.repeat(first_words, word_counts)
    ] + positions.view(np.uint64) * np.uint64(arrays.GOLDEN_RATIO_64)
    digests = np.add.reduceat(
        arrays.mix64(positional_hashes), arrays.bounds_of(word_counts)[:-1]
    )
    is_banded = word_counts >= similarity.shingle_words
    shingle_counts = word_counts[is_banded] - similarity.shingle_words + 1
    bands = _compute_minhash_bands(
        shingles[arrays.ranges(first_words[is_banded], shingle_counts)],
        shingle_counts,
        *similarity.banding(),
    )
    prefix_hashes = (hashes[first_words] >> 32).astype(np.uint32)
    prefix_hashes[is_banded] = shingles[first_words[is_banded]]
    starts, ends = context_starts, context_ends = (
        line_bounds[nonblank_lines],
        line_bounds[nonblank_lines + 1],
    )

    if similarity.passage_words:
        width = similarity.excerpt_words
        context_words = similarity.passage_words - similarity.excerpt_words
        window_hashes = arrays.rolling_hashes(hashes, width)
        passage_counts = np.diff(words.bounds) - similarity.passage_words + 1
        excerpt_idx = _winnow(
            window_hashes, context_words + 1, words.bounds[:-1], passage_counts
        )
        starts = np.append(starts, words.starts[excerpt_idx])
        ends = np.append(ends, words.ends[excerpt_idx + width - 1])
        prefix_hashes = np.append(prefix_hashes, shingles[excerpt_idx])
        digests = np.append(digests, window_hashes[excerpt_idx])
        next_doc_idx = np.searchsorted(words.bounds, excerpt_idx, "right")
        context_starts = np.append(
            context_starts,
            words.starts[
                np.maximum(excerpt_idx - context_words, words.bounds[next_doc_idx - 1])
            ],
        )
        context_ends = np.append(
            context_ends,
            words.ends[
                np.minimum(
                    excerpt_idx + width + context_words, words.bounds[next_doc_idx]
                )
                - 1
            ],
        )

    rows = np.searchsorted(bounds, starts, "right") - 1
    base_offsets, starts, ends, context_starts, context_ends = _to_code_point_offsets(
        data, bounds[rows], starts, ends, context_starts, context_ends
    )
    band_bounds = (
        arrays.bounds_of(np.pad(is_banded, (0, len(rows) - len(nonblank_lines))))
        * bands.shape[1]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(rows),
            "version": docs["version"].take(rows),
            "start": (starts - base_offsets).astype(np.int32),
            "end": (ends - base_offsets).astype(np.int32),
            "digest": digests.view(np.int64),
            "opening": prefix_hashes.view(np.int32),
            "before": (starts - context_starts).astype(np.int32),
            "after": (context_ends - ends).astype(np.int32),
            "is_paragraph": np.arange(len(rows)) < len(nonblank_lines),
            "bands": arrays.to_list_array(bands.ravel().view(np.int64), band_bounds),
        }
    )


def _compute_minhash_bands(
    shingles: np.ndarray, shingle_counts: np.ndarray, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return an LSH bucket key for each paragraph and band by hashing the band's MinHash values."""
    seeds = (
        arrays.mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(n_bands, rows_per_band, 2)
    )
    starts = arrays.bounds_of(shingle_counts)[:-1]
    keys = np.tile(
        arrays.mix64(np.arange(1, n_bands + 1, dtype=np.uint64)),
        (len(shingle_counts), 1),
    )
    for band in range(n_bands):
        for xor_mask, multiplier in seeds[band]:
            keys[:, band] = arrays.mix64(
                keys[:, band]
                + np.minimum.reduceat((shingles ^ xor_mask) * (multiplier | 1), starts)
            )
    return keys


def _winnow(
    hashes: np.ndarray, window_size: int, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the distinct indices of the minimum hash per sliding window, over ``counts`` windows from each of ``starts``."""
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minima = arrays.rolling_min(indexed_hashes, window_size)[
        arrays.ranges(starts, np.maximum(counts, 0))
    ]
    return (minima[arrays.run_bounds(minima)[:-1]] & 0xFFFFFFFF).view(np.int64)
