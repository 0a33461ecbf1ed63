"""Conversions between Arrow columns and flat NumPy arrays, and vectorised span operations.

A text column is represented as a contiguous byte buffer ``data`` and an ``offsets`` array: text
``i`` is ``data[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ROW_BYTES = 64
_LONG_SPAN_BYTES = 256
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)
# The odd numbers nearest to 2**32 and 2**64 divided by the golden ratio, which mix bits well.
_HASH_MULTIPLIER_32 = 0x9E3779B9
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose size exceeds ``limit`` by at most their last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return pairwise([*starts, len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each hold about ``target_bytes`` of the given text column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        for start, end in split_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``data`` and ``offsets`` of a string or binary column that has no nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one row per span of ``values``. The inverse of `flatten`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one row per span of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the flattened elements of a list column."""
    return np.asarray(pc.list_flatten(column))


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each row of a list column."""
    return np.asarray(pc.list_value_length(column), dtype=np.int64)


def to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous spans to an offsets array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every span into one array."""
    shifts = np.repeat(starts - lengths.cumsum() + lengths, lengths)
    return shifts + np.arange(len(shifts))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group, sorted by group and start."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    is_first = np.zeros(len(group_ids), bool)
    is_first[run_starts(group_ids)] = True
    group_offsets = np.cumsum(is_first) << 32
    is_first[1:] |= (group_offsets + starts)[1:] > np.maximum.accumulate(
        group_offsets + ends
    )[:-1]
    first_indices = np.flatnonzero(is_first)
    return (
        group_ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit polynomial hash of each ``width``-byte window (a power of two)."""
    hashes = data.astype(np.uint32) + np.uint32(1)
    window = 1
    while window < width:
        hashes = (
            hashes[:-window] * np.uint32(pow(_HASH_MULTIPLIER_32, window, 2**32))
            + hashes[window:]
        )
        window *= 2
    return hashes * np.uint32(_HASH_MULTIPLIER_32)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span, vectorised for short spans and looping over long ones."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = _update_hashes(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER_64, words[starts], lengths
    )
    pending, offset = np.flatnonzero(lengths > 8), 8
    is_long = lengths[pending] > _LONG_SPAN_BYTES
    for span in pending[is_long].tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    pending = pending[~is_long]
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = _update_hashes(
            hashes[pending], words[starts[pending] + offset], remaining
        )
        pending = pending[remaining > 8]
        offset = offset + 8
    return hashes


def _update_hashes(
    hashes: np.ndarray, words: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    hashes ^= words & _LOW_BYTES.take(remaining, mode="clip")
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER_64
        hashes ^= hashes >> np.uint64(32)
    return hashes
