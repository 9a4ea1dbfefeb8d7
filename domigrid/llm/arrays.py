"""Utilities for ragged data stored in the Arrow layout: flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays use a small multiple of this.
CHUNK_BYTES = 2**19

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    boundaries = [*np.flatnonzero(is_first(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group texts into chunks of about ``chunk_bytes``.

    Texts are never split, so a chunk can exceed the limit by up to the size of its last text.
    """
    sizes = pc.binary_length(texts).to_numpy() + 1
    return find_runs(lengths_to_offsets(sizes)[:-1] // chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], chunk_bytes):
            yield batch[chunk]
        # Workers are reused across tasks and would otherwise retain Arrow's peak allocation.
        pa.default_memory_pool().release_unused()


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list column without nulls."""
    return np.asarray(pc.list_flatten(column)), np.asarray(pc.list_value_length(column))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of a byte array. Slices must be non-empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + GOLDEN_GAMMA
    )
    if (long_idx := np.flatnonzero(lengths > 8)).size:
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        slice_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_blocks)
        tail_blocks = (
            blocks[starts[slice_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - offsets, 8)]
        )
        tail_blocks = mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(n_tail_blocks)[:-1]
        )
    return hashes + lengths.astype(np.uint64)
