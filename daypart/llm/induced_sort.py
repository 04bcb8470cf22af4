"""Build a shard's suffix array and longest common prefix (LCP) array by induced sorting, in bounded memory.

A suffix is *L-type* if it is larger than the next one and *S-type* otherwise. An S-type suffix that follows an L-type
one is a leftmost S-type (*LMS*) suffix, or seed. Given the sorted LMS suffixes, one pass through a priority queue
sorts the L-type suffixes and a second pass the S-type ones. The LMS suffixes are sorted by naming the substrings
between them and recursing on the reduced text, which is at most half as long (Nong, Zhang and Chan 2009; Bingmann,
Fischer and Osipov 2013).

The queues are always file-backed, and other arrays spill to disk when large. The files are memory-mapped, so the OS
caches as much as memory allows while the code itself only holds individual blocks.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daypart.llm import arrays

_UNSET = -1


@dataclass(frozen=True)
class ScratchSpace:
    """Per-task scratch space. Processes ``block`` entries at a time and spills arrays over ``in_memory`` to disk."""

    block: int = 1 << 16
    in_memory: int = 1 << 20

    def array(self, size: int, dtype: type = np.int32) -> np.ndarray:
        return (
            np.zeros(size, dtype)
            if size <= self.in_memory
            else self.disk_array(size, dtype)
        )

    def disk_array(self, size: int, dtype: type = np.int32) -> np.ndarray:
        with _create_spill_file() as file:
            file.truncate(max(1, size * np.dtype(dtype).itemsize))
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype, size)

    def spooled(self, blocks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate the blocks into a disk-backed array, holding only one in memory at a time."""
        with _create_spill_file() as file:
            file.writelines(block.astype(dtype).tobytes() for block in blocks)
            file.flush()
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )

    def bounds_of(self, sizes: np.ndarray) -> np.ndarray:
        bounds = self.array(len(sizes) + 1)
        np.cumsum(sizes, dtype=np.int32, out=bounds[1:])
        return bounds


def _create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in Spark's spill directory.

    The file is deleted when its array is released, and no other task ever needs it.
    """
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def sort_suffixes(
    symbols: np.ndarray, scratch: ScratchSpace = ScratchSpace()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of up to 2^30 symbols, which must end in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int32)
    level = _RecursionLevel(symbols, scratch)
    names, num_distinct = level.name_seeds()
    if num_distinct < len(names):
        order, lcp = sort_suffixes(names, scratch)
    else:
        order = scratch.array(len(names))
        lcp = scratch.array(len(names))
        for block in scratch.blocks(len(names)):
            order[names[block]] = np.arange(block.start, block.stop)
    suffixes, lcp = level.induce(level.ordered_seeds(order, lcp))
    level.count_in_symbols(suffixes, lcp)
    return suffixes, lcp


class DiskQueue:
    """A file-backed monotone priority queue of (suffix, LCP) tuples, FIFO among equal keys.

    The number of tuples per key is known in advance, so each key gets a fixed bucket in the file. Pushes append to
    the buckets and pops read the file sequentially. Once the queue is drained, the file holds the sorted output.
    """

    def __init__(self, counts: np.ndarray, scratch: ScratchSpace):
        self._next_slot = scratch.bounds_of(counts)
        self._head = 0
        self._block = scratch.block
        self.suffixes, self.shared = scratch.disk_array(
            2 * int(self._next_slot[-1])
        ).reshape(2, -1)
        self.suffixes.fill(_UNSET)
        self._lookahead = 1

    def push(
        self,
        keys: np.ndarray,
        group_bounds: np.ndarray,
        suffixes: np.ndarray,
        lcp: np.ndarray,
    ) -> None:
        """Enqueue tuples that are already grouped by key, with the groups delimited by ``group_bounds``."""
        starts = group_bounds[:-1]
        sizes = group_bounds[1:] - group_bounds[:-1]
        slots = np.arange(len(keys)) + (self._next_slot[keys[starts]] - starts).repeat(
            sizes
        )
        self.suffixes[slots], self.shared[slots] = suffixes, lcp
        self._next_slot[keys[starts]] += sizes

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pop blocks of tuples that no later push can precede, as (start rank, suffixes, LCPs)."""
        while (start := self._head) < len(self.suffixes):
            window = self.suffixes[start : start + self._lookahead]
            size = int((window == _UNSET).argmax()) or len(window)
            self._head, self._lookahead = start + size, min(
                self._block, 4 * size + 2048
            )
            yield start, window[:size], self.shared[start : start + size]


class _RecursionLevel:
    """The text and sort state for one level of the recursion.

    A position's key encodes its symbol, its suffix type and its remaining run length (``ahead``). Keys sort in suffix
    order, so a whole run of one symbol can be pushed at once. LCPs are measured in keys until the final step.
    """

    def __init__(self, symbols: np.ndarray, scratch: ScratchSpace):
        self.symbols = symbols
        self.scratch = scratch
        size = len(symbols)
        self.ahead = scratch.array(size)
        self.keys = scratch.array(size)
        # Length of the previous run, stored at the start of each run: positive for L-type, negative for S-type.
        self.behind = scratch.array(size)
        self.rises = scratch.array(size, bool)
        max_run_lengths = scratch.array(int(symbols.max()) + 1)

        end = size
        for block in reversed(list(scratch.blocks(size))):
            runs = arrays.run_bounds(symbols[block]) + block.start
            starts, ends = runs[:-1], runs[1:].copy()
            if block.stop < size and symbols[block.stop] == symbols[block.stop - 1]:
                ends[-1] = end
            s_type = symbols[starts] < symbols.take(ends, mode="clip")
            end = ends[0]
            self.ahead[block] = ends.repeat(np.diff(runs)) - np.arange(
                block.start, block.stop
            )
            self.rises[block] = s_type.repeat(np.diff(runs))
            self.behind[ends[ends < size]] = np.where(
                s_type, starts - ends, ends - starts
            )[ends < size]
            np.maximum.at(
                max_run_lengths, symbols[starts], (ends - starts).astype(np.int32)
            )

        offsets = scratch.bounds_of(max_run_lengths)
        self.counts, self.first_counts = (
            scratch.array(2 * int(offsets[-1])) for _ in range(2)
        )
        seeds, num_seeds = scratch.array(size // 2 + 1), 0
        for block in scratch.blocks(size):
            sym = symbols[block].astype(np.intp)
            s_type = self.rises[block]
            run_len = self.ahead[block]
            keys = self.keys[block] = np.where(
                s_type, 2 * offsets[sym + 1] - run_len, 2 * offsets[sym] + run_len - 1
            )
            is_seed = (s_type | (sym == 0)) & (self.behind[block] > 0)
            np.add.at(self.counts, keys, np.int32(1))
            np.add.at(self.first_counts, keys[is_seed | ~s_type], np.int32(1))
            positions = np.flatnonzero(is_seed) + block.start
            seeds[num_seeds : num_seeds + len(positions)], num_seeds = (
                positions,
                num_seeds + len(positions),
            )
        self.seeds = seeds[:num_seeds]

    def name_seeds(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank, and return the names and their distinct count."""
        return (
            self._name_by_sorting()
            if len(self.symbols) <= 4 * self.scratch.in_memory
            else self._name_by_induction()
        )

    def _name_by_sorting(self) -> tuple[np.ndarray, int]:
        """Sort the distinct LMS substrings directly. If they fit in memory, this is far cheaper than two more passes."""
        text = self.keys.astype(">u4")
        ends = np.append(self.seeds[1:], self.seeds[-1]).astype(np.int64)
        prefix_ids = (
            arrays.cut(text, 4 * np.append(self.seeds[0], ends))
            .dictionary_encode()
            .indices.to_numpy()
        )
        codes = (
            pa.array(prefix_ids.astype(np.int64) << 32 | self.keys[ends])
            .dictionary_encode()
            .indices.to_numpy()
        )
        distinct_idx = np.empty(codes.max() + 1, np.int64)
        distinct_idx[codes] = np.arange(len(codes))
        starts = self.seeds[distinct_idx]
        sizes = ends[distinct_idx] + 1 - self.seeds[distinct_idx]
        distinct = arrays.cut(
            text[arrays.ranges(starts, sizes)], 4 * arrays.bounds_of(sizes)
        )
        return (pc.rank(distinct).to_numpy().astype(np.int32) - 1)[codes], len(distinct)

    def _name_by_induction(self) -> tuple[np.ndarray, int]:
        scratch, seeds = self.scratch, self.seeds
        seed_id_by_pos = scratch.array(len(self.symbols))
        for block in scratch.blocks(len(seeds)):
            seed_id_by_pos[seeds[block]] = np.arange(block.start, block.stop) + 1
        suffixes, lcp = self.induce(self._seeds_by_first_key())

        names = scratch.array(len(seeds))
        num_distinct = 0
        carry_lcp = 0
        for block in scratch.blocks(len(suffixes)):
            seed_ids = seed_id_by_pos.take(suffixes[block])
            idx = np.flatnonzero(seed_ids)
            padded = np.concatenate([[carry_lcp], lcp[block], [len(suffixes)]])
            seed_lcp = np.minimum.reduceat(padded, np.append(0, idx + 2))
            seed_ids = seed_ids[idx] - 1
            carry_lcp = seed_lcp[-1]
            is_new = (
                seed_lcp[:-1] <= seeds.take(seed_ids + 1, mode="clip") - seeds[seed_ids]
            )
            names[seed_ids] = num_distinct + np.cumsum(is_new) - 1
            num_distinct += int(is_new.sum())
        return names, num_distinct

    def _seeds_by_first_key(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_seen = self.scratch.array(len(self.counts), bool)
        for block in self.scratch.blocks(len(self.seeds)):
            keys, order = arrays.stable_sort_with_indices(self.keys[self.seeds[block]])
            lcp = is_seen[keys]
            lcp[1:] |= keys[1:] == keys[:-1]
            is_seen[keys] = True
            yield self.seeds[block][order], lcp

    def ordered_seeds(
        self, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of LMS suffixes in their final order, with their LCPs.

        Each LCP covers the whole LMS substrings shared with the previous suffix, plus part of the next substring.
        """
        for block in self.scratch.blocks(len(order)):
            current, previous = (
                order[block],
                order[np.arange(block.start, block.stop) - 1],
            )
            a, b = (
                self.seeds.take(seed_ids + reduced_lcp[block]).astype(np.intp)
                for seed_ids in (current, previous)
            )
            active = np.flatnonzero(a != b)
            while len(
                active := active.compress(
                    self.keys.take(a[active]) == self.keys.take(b[active])
                )
            ):
                step = self.ahead.take(a[active])
                a[active] += step
                b[active] += step
            starts = self.seeds.take(current)
            yield starts, a - starts

    def induce(
        self, seeds: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        forward = DiskQueue(self.first_counts, self.scratch)
        for suffixes, lcp in seeds:
            keys = self.keys.take(suffixes)
            forward.push(keys, arrays.run_bounds(keys), suffixes, lcp)
        self._sweep(forward, is_downward=False)

        backward = DiskQueue(self.counts[::-1], self.scratch)
        for block in reversed(list(self.scratch.blocks(len(forward.suffixes)))):
            idx = (
                np.flatnonzero(~self.rises.take(forward.suffixes[block]))[::-1]
                + block.start
            )
            keys = len(self.counts) - 1 - self.keys.take(forward.suffixes[idx])
            backward.push(
                keys,
                arrays.run_bounds(keys),
                forward.suffixes[idx],
                forward.shared.take(idx + 1, mode="wrap"),
            )
        self._sweep(backward, is_downward=True)

        lcp = self.scratch.array(len(self.symbols))
        lcp[1:] = backward.shared[:0:-1]
        return backward.suffixes[::-1], lcp

    def _sweep(self, queue: DiskQueue, is_downward: bool) -> None:
        """Drain the queue, pushing each suffix's preceding run if it is L-type (S-type when ``is_downward``).

        The LCP of adjacent entries in a bucket is their run length plus the minimum LCP between the suffixes that
        induced them. ``min_ranks`` and ``min_lcps`` form a monotonic stack of the minimum LCP from each earlier rank
        to the current one.
        """
        last_push_ranks = self.scratch.array(len(self.counts))
        min_ranks = np.zeros(1, np.int64)
        min_lcps = np.zeros(1, np.int32)
        for start_rank, suffixes, lcp in queue:
            prev_run_len = self.behind.take(suffixes)
            idx = (prev_run_len < 0 if is_downward else prev_run_len > 0).nonzero()[0]
            if len(idx):
                sizes = np.abs(prev_run_len[idx])
                if len(long_runs := (sizes > 1).nonzero()[0]):
                    extra_counts = sizes[long_runs] - 1
                    idx = np.concatenate([idx, idx[long_runs].repeat(extra_counts)])
                    sizes = np.concatenate(
                        [np.ones_like(sizes), arrays.ranges(2, extra_counts)]
                    )
                induced = suffixes[idx] - sizes
                keys = self.keys.take(induced)
                keys, order = arrays.stable_sort_with_indices(
                    len(self.counts) - 1 - keys if is_downward else keys
                )
                idx = idx[order]
                group_bounds = arrays.run_bounds(keys)
                group_starts = group_bounds[:-1]

                induced_lcp = np.empty(len(idx), np.int32)
                induced_lcp[1:] = _range_minima(lcp, idx)
                prev_ranks = last_push_ranks[keys[group_starts]]
                induced_lcp[group_starts] = np.minimum.accumulate(lcp)[
                    idx[group_starts]
                ]
                carry_lcp = min_lcps.take(
                    min_ranks.searchsorted(prev_ranks), mode="clip"
                )
                np.minimum(induced_lcp[group_starts], carry_lcp, out=carry_lcp)
                induced_lcp[group_starts] = np.where(
                    prev_ranks < start_rank, carry_lcp, induced_lcp[group_starts]
                )
                induced_lcp += sizes[order]
                induced_lcp[group_starts[prev_ranks == 0]] = 0
                last_push_ranks[keys[group_starts]] = (
                    start_rank + 1 + idx[group_bounds[1:] - 1]
                )
                queue.push(keys, group_bounds, induced[order], induced_lcp)

            last_min_idx = len(lcp) - 1 - lcp[::-1].argmin()
            tail_minima = np.minimum.accumulate(lcp[last_min_idx:][::-1])[::-1]
            run_ends = arrays.run_bounds(tail_minima)[1:] - 1
            stack_size = min_lcps.searchsorted(tail_minima[0])
            min_ranks = np.concatenate(
                [min_ranks[:stack_size], start_rank + last_min_idx + run_ends]
            )
            min_lcps = np.concatenate([min_lcps[:stack_size], tail_minima[run_ends]])

    def count_in_symbols(self, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        """Convert LCPs from keys to symbols, in place.

        Where the first mismatching keys have the same symbol, add the length of the shorter run.
        """
        for block in self.scratch.blocks(len(suffixes) - 1):
            block_lcp = lcp[1:][block]
            a = suffixes[:-1][block] + block_lcp
            b = suffixes[1:][block] + block_lcp
            matching = np.flatnonzero(self.symbols.take(a) == self.symbols.take(b))
            block_lcp[matching] += np.minimum(
                self.ahead[a[matching]], self.ahead[b[matching]]
            )


def _range_minima(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[i + 1 : j + 1]`` for consecutive indices ``i``, ``j``. Valid only if ``i < j``."""
    return np.minimum.reduceat(np.concatenate([values[1:], values[:1]]), indices)[:-1]
