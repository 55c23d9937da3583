"""Flat NumPy views of Arrow batches. Variable-length segments share one array, delimited by ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def whole(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a flat ``dtype`` array and row offsets. Nulls are treated as empty."""
    values = whole(values).cast(pa.large_binary())
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into a binary value, reversing :func:`unpack`. Spark transfers these much faster than arrays."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers. Empty segments sum to 0, and 64-bit sums wrap on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[offsets])


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive chunks. A chunk may exceed ``target_size`` by less than its last item's size."""
    for start, stop in pairwise(
        run_offsets(offsets_of(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def group_indices_by_bucket(
    buckets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of a stable sort by bucket, the distinct buckets, and their offsets in sorted order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order]
    offsets = run_offsets(sorted_buckets)
    return order, sorted_buckets[offsets[:-1]].astype(np.int64), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_windows(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_windows(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    steps = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, steps)
    tail_hashes = hash_windows(
        np.repeat(starts[long_spans], steps) + offsets,
        np.repeat(lengths[long_spans], steps) - offsets,
    )
    hashes[long_spans] += run_sums(tail_hashes, offsets_of(steps))
    return hashes


def find_words(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each ``word_mask`` run within a text, and the texts' offsets into these runs."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts,
        np.searchsorted(starts, offsets),
    )
