"""Detect exact and approximate matches of benchmark passages in documents using the q-gram lemma.

Benchmark items are split into overlapping probes. A substring within ``k`` edits of a probe of ``n`` characters
shares at least ``n + 1 - q * (k + 1)`` of its q-grams, and these lie on ``k + 1`` adjacent diagonals. Shared q-grams
are therefore counted in overlapping diagonal bands, and only bands that reach this threshold are aligned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.llm import arrays
from daypart.llm.columns import (
    document_key,
    let,
    sanitize_text,
    with_struct_fields,
    join_findings,
)
from daypart.session import checkpoint_to_shared_dir

_LEAKS_SCHEMA = "array<struct<start: int, end: int, item_id: long, edits: int>>"
_SPACE, _BORDER = ord(" "), 0
_HITS_AT_A_TIME = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LeakMatchConfig:
    """Matching thresholds for leak detection.

    Probes are ``probe_chars`` long, start every ``stride`` characters and allow ``edit_rate`` edits per character.
    Lengths refer to normalized text: lowercased, with each run of non-alphanumeric characters collapsed to one space.
    An item shorter than ``probe_chars`` is a single probe, with edits capped so that at least one q-gram stays intact.
    Items shorter than ``min_chars`` are skipped because they would match clean text by chance.
    """

    probe_chars: int = 64
    stride: int = 8
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 24


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakMatchConfig = LeakMatchConfig(),
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Search ``docs`` for ``benchmark`` (``item_id``, ``text``) and add ``contaminated``, ``item_ids`` and ``leaks``.

    A leak is a span, in code points, covered by overlapping probes of one item. Its bounds are accurate to within
    the probes' edit distances, and ``edits`` is the smallest of those distances. The benchmark is searched in blocks
    of about ``block_chars`` to limit the broadcast size. Each block takes one pass over the documents, and a single
    block needs no shuffle.

    Texts are never truncated. Null and empty texts are not contaminated, nor is any text if the benchmark is empty.
    Null items are ignored, duplicate rows get the same result, empty input gives empty output, and the added columns
    replace any with the same names.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text") + 8)).first()[0] or 0) / block_chars
        ),
    )

    def search(block: int) -> Column:
        block_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            )
            .distinct()
            .toArrow()
        )
        index = arrays.broadcast(
            docs.sparkSession, ProbeIndex(block_items.sort_by("item_id"), tolerance)
        )
        return arrays.batched_udf(partial(_search_leaks, index), _LEAKS_SCHEMA)(
            sanitize_text()
        )

    def summarize_leaks(leaks: Column) -> Column:
        item_ids = F.sort_array(F.array_distinct(leaks.item_id))
        return F.struct(
            (F.size(leaks) > 0).alias("contaminated"),
            item_ids.alias("item_ids"),
            leaks.alias("leaks"),
        )

    if num_blocks == 1:
        return with_struct_fields(docs, let(search(0), summarize_leaks))
    leak_dfs = (
        checkpoint_to_shared_dir(docs.select(*document_key(), F.inline(search(i))))
        for i in range(num_blocks)
    )
    return join_findings(docs, reduce(DataFrame.union, leak_dfs), summarize_leaks)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and concatenate the texts, with a separator before each.

    Return the normalized code points, the original offset of each one, and the original start offset of each text.
    """
    code_points, bounds = arrays.to_code_points(texts)
    folded = arrays.map_code_points(
        code_points, lambda c: ord(c.lower()[0]) if c.isalnum() else _SPACE, np.uint32
    )
    folded = np.insert(folded, bounds, _BORDER)
    is_space = folded == _SPACE
    offsets = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    return folded[offsets], offsets, bounds + np.arange(1, len(bounds) + 1)


class ProbeIndex:
    """An index of concatenated benchmark items, holding their probes and a hash table of q-gram positions."""

    def __init__(self, items: pa.Table, tolerance: LeakMatchConfig):
        self.item_ids = items["item_id"].combine_chunks()
        q = tolerance.q
        self.text = normalize_texts(items["text"].combine_chunks())[0]
        separators = np.flatnonzero(self.text == _BORDER)
        starts = separators[:-1] + 1 + (self.text[separators[:-1] + 1] == _SPACE)
        sizes = separators[1:] - (self.text[separators[1:] - 1] == _SPACE) - starts
        is_searchable = sizes >= max(tolerance.min_chars, q)

        max_offsets = np.maximum(sizes - tolerance.probe_chars, 0)
        counts = is_searchable * (1 - max_offsets // -tolerance.stride)
        self.item = np.repeat(np.arange(len(sizes)), counts)
        self.start = starts[self.item] + np.minimum(
            arrays.ranges(0, counts) * tolerance.stride, max_offsets[self.item]
        )
        self.size = (sizes - max_offsets)[self.item]
        self.edits = np.minimum(
            (self.size * tolerance.edit_rate).astype(int), self.size // q - 1
        )
        self.needed = self.size + 1 - q * (self.edits + 1)
        self.q, self.step = q, int(self.edits.max(initial=0)) + 1

        qgram_starts = arrays.ranges(starts, is_searchable * (sizes - q + 1))
        self.shift = 32 - min(22, (32 * len(qgram_starts) + 1).bit_length())
        slots = arrays.rolling_hashes(self.text, q)[qgram_starts] >> self.shift
        self.positions = qgram_starts[np.argsort(slots)].astype(np.int32)
        self.slot_bounds = arrays.bounds_of(
            np.bincount(slots, minlength=1 << 32 - self.shift)
        ).astype(np.int32)
        self.is_used = np.diff(self.slot_bounds) > 0

    def matches(self, text: np.ndarray) -> np.ndarray:
        """Return an (item, start, end, edits) row for each band in which a probe aligns within its edit limit."""
        results = [np.empty((0, 4), np.int64)]
        for text_pos, item_pos in self._hits(text):
            probes, diagonals = self._promising_bands(text_pos, item_pos)
            for batch_start in range(0, len(probes), _ALIGNMENT_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
                results.append(self._aligned(text, probes[batch], diagonals[batch]))
        return np.concatenate(results)

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams, in batches that overlap by a full match length."""
        slots = arrays.rolling_hashes(text, self.q) >> self.shift
        text_pos = np.flatnonzero(self.is_used[slots])
        starts = self.slot_bounds[slots[text_pos]]
        counts = self.slot_bounds[slots[text_pos] + 1] - starts
        for chunk in arrays.slice_by_size(counts, _HITS_AT_A_TIME):
            batch = slice(
                chunk.start,
                np.searchsorted(
                    text_pos, text_pos[chunk.stop - 1] + self.size.max() + self.step
                ),
            )
            yield np.repeat(text_pos[batch], counts[batch]), self.positions[
                arrays.ranges(starts[batch], counts[batch])
            ]

    def _promising_bands(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and lowest diagonal of each candidate band that meets the q-gram lemma's threshold."""
        width = len(self.text) + int(self.size.max())
        min_hits = int(self.needed.min())
        cells = (text_pos - item_pos) // self.step * width + item_pos
        cells = np.sort(np.concatenate([cells, cells - width]))
        ends = cells[min_hits - 1 :]
        bands, item_pos = np.divmod(
            cells[: len(ends)][ends - cells[: len(ends)] < self.size.max()], width
        )

        first = np.searchsorted(self.start + self.size, item_pos, "right")
        counts = np.searchsorted(self.start, item_pos, "right") - first
        bands, probes = np.divmod(
            np.unique(np.repeat(bands, counts) * width + arrays.ranges(first, counts)),
            width,
        )
        low = bands * width + self.start[probes]
        hit_counts = np.searchsorted(
            cells, low + self.size[probes] - self.q, "right"
        ) - np.searchsorted(cells, low)
        is_candidate = hit_counts >= self.needed[probes]
        return probes[is_candidate], bands[is_candidate] * self.step

    def _aligned(
        self, text: np.ndarray, probes: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run a banded semi-global alignment of each probe, which may start and end on any diagonal of its band."""
        starts = self.start[probes]
        sizes = self.size[probes]
        band_width = 2 * self.step
        probe_chars = self.text.take(
            starts + np.arange(sizes.max())[:, None], mode="clip"
        )
        text_chars = text.take(
            starts + diagonals + np.arange(sizes.max() + band_width)[:, None],
            mode="clip",
        )
        penalties = np.where(text_chars == _BORDER, band_width, 1).astype(np.int32)
        penalty_sums = penalties.cumsum(axis=0, dtype=np.int32)
        costs = np.zeros((band_width, len(probes)), np.int32)
        for row, char in enumerate(probe_chars):
            window = slice(row, row + band_width)
            next_costs = costs + (text_chars[window] != char) * penalties[window]
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - penalty_sums[window])
                + penalty_sums[window]
            )
            costs = np.where(row < sizes, next_costs, costs)
        edits = costs.min(axis=0)
        ends = starts + diagonals + sizes + costs.argmin(axis=0)
        return np.stack([self.item[probes], ends - sizes, ends, edits], axis=1)[
            edits <= self.edits[probes]
        ]


def _search_leaks(index: Broadcast, texts: pa.Array) -> pa.Array:
    text, offsets, bounds = normalize_texts(texts)
    matches = index.value.matches(text)
    items, starts, ends, edits = matches[np.lexsort((matches[:, 2], matches[:, 0]))].T
    rows = np.searchsorted(bounds, offsets[ends - 1], "right") - 1
    runs = arrays.run_bounds(items, rows, np.cumsum(starts > np.roll(ends, 1)))
    first, last = runs[:-1], runs[1:] - 1
    rows, starts = rows[first], np.maximum(
        offsets[np.maximum(starts[first], 0)], bounds[rows[first]]
    )
    leaks = arrays.to_struct_array(
        start=(starts - bounds[rows]).astype(np.int32),
        end=(offsets[ends[last] - 1] + 1 - bounds[rows]).astype(np.int32),
        item_id=index.value.item_ids.take(items[first]),
        edits=np.minimum.reduceat(edits, first).astype(np.int32),
    )
    order = np.lexsort((ends[last], starts))
    return arrays.to_list_array(
        leaks.take(order), arrays.bounds_of(np.bincount(rows, minlength=len(texts)))
    )
