"""Slice Arrow batches by item count, since kernel memory scales with vertices rather than rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A union or overlay allocates one to two kilobytes of temporary arrays per vertex.
ITEMS_PER_SLICE = 20_000


def _contains_list_type(kind: pa.DataType) -> bool:
    child_types = (kind.field(i).type for i in range(kind.num_fields))
    return pa.types.is_list(kind) or any(map(_contains_list_type, child_types))


def _count_leaf_items(values: pa.Array) -> np.ndarray:
    """Count the items (vertices or edges) in each row's innermost lists."""
    if not len(values) or not _contains_list_type(values.type):
        return np.zeros(len(values), np.int64)
    if pa.types.is_struct(values.type):
        return sum(map(_count_leaf_items, values.flatten()))
    lengths = values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if not _contains_list_type(values.type.value_type):
        return lengths
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(_count_leaf_items(values.flatten()))]
    )
    return np.diff(cumulative_counts[np.cumsum(lengths)], prepend=0)


def iter_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row-aligned column slices of at most ``ITEMS_PER_SLICE`` items plus one row."""
    sizes = sum(map(_count_leaf_items, columns))
    slice_ids = (np.cumsum(sizes) - sizes) // ITEMS_PER_SLICE
    starts = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, stop in pairwise([0, *starts.tolist(), len(sizes)]):
        yield [column[start:stop] for column in columns]
