"""NumPy helpers for processing Arrow batches in tasks. Texts are represented as a flat buffer plus offsets."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 << 20)


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = 1 << 20
) -> Callable[..., Column]:
    """Create an Arrow UDF whose memory use scales with ``chunk_bytes`` of its first argument, not the batch size."""

    def run(*columns):
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results) if results else func(*columns)

    return F.arrow_udf(run, return_type)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, along with its code, to the Python workers, which cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = bounds_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = bounds_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit keys and their original indices. Several times faster than a stable ``argsort``."""
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, bounds_of(pc.utf8_length(texts).to_numpy())


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through ``func``, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points]


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at the given offsets into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` unsigned values by doubling the window size."""
    modulus = 1 << 8 * values.itemsize
    hashes, size = values, 1
    for bit in bin(width)[3:]:
        hashes = hashes[:-size] * pow(GOLDEN_RATIO_64, size, modulus) + hashes[size:]
        size = 2 * size
        if bit == "1":
            hashes = hashes[:-1] * (GOLDEN_RATIO_64 % modulus) + values[size:]
            size = size + 1
    return hashes * (GOLDEN_RATIO_64 % modulus)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size = size + step
    return values


class TokenizedWords(NamedTuple):
    """Tokenized texts: each word's byte span and index into ``distinct``, plus the offset of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedWords:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = cut(data[in_word], bounds_of(ends - starts)).dictionary_encode()
    return TokenizedWords(
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
    )


def find_continuation_bytes(data: np.ndarray) -> np.ndarray:
    """Return the indices of UTF-8 continuation bytes."""
    return np.flatnonzero((data & 0xC0) == 0x80)
