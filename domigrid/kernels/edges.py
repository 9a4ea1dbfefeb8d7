"""Flat-array representation of the polygons in an Arrow batch, and a spatial index for edges."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIRS_PER_CHUNK = 250_000
EDGE_HEIGHTS_PER_STRIP = 3


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Compute the 2D cross product, positive where ``v`` points to the left of ``u``."""
    return u.real * v.imag - u.imag * v.real


def distance_to_segment(point: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the distance from each point to the segment from ``a`` to ``b``."""
    direction = b - a
    fraction = ((point - a) / np.where(direction == 0, 1, direction)).real
    return np.abs(point - a - direction * np.clip(fraction, 0, 1))


def group_offsets(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's start offset in a sorted id array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.bincount(group_ids, minlength=n_groups))])


def to_list_array(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Build one list per group from values that are already sorted by group."""
    return pa.ListArray.from_arrays(
        group_offsets(group_ids, n_groups).astype(np.int32), values
    )


def max_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the maximum value per group, or 0 for an empty group."""
    result = np.zeros(n_groups)
    result[group_ids] = values
    np.maximum.at(result, group_ids, values)
    return result


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = stop - start
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(sizes))[range_idx]


def _expand_in_chunks(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    chunk_ids = np.cumsum(stop - start) // PAIRS_PER_CHUNK
    for ranges in np.split(
        np.arange(len(start)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        range_idx, values = expand_ranges(start[ranges], stop[ranges])
        yield ranges[range_idx], values


class Edges(NamedTuple):
    """Directed edges from ``a`` to ``b``.

    ``weight`` has one column per operand, holding the change in that operand's winding number when
    the edge is crossed from right to left.
    """

    row: np.ndarray
    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> "Edges":
        return Edges(*(column[indexer] for column in self))

    def in_rows(self, row_mask: np.ndarray) -> "Edges":
        return self.take(row_mask[self.row])

    def weighted(self, first: np.ndarray | int, second: np.ndarray | int) -> "Edges":
        weight = np.empty((len(self.row), 2), dtype=np.int64)
        weight[:, 0], weight[:, 1] = first, second
        return self._replace(weight=weight)

    def reversed_where(self, mask: np.ndarray) -> "Edges":
        a = np.where(mask, self.b, self.a)
        b = np.where(mask, self.a, self.b)
        return Edges(self.row, a, b, np.where(mask[:, None], -self.weight, self.weight))

    def upward(self) -> "Edges":
        """Return the edges oriented north, or east if they are horizontal."""
        direction = self.b - self.a
        return self.reversed_where(
            np.where(direction.imag == 0, direction.real, direction.imag) < 0
        )

    def plus(self, *others: "Edges") -> "Edges":
        return Edges(*(np.concatenate(columns) for columns in zip(self, *others)))


class Polygons(NamedTuple):
    """Flattened ``polygons`` of a batch, with point-to-ring, ring-to-part and part-to-row maps."""

    points: np.ndarray
    ring: np.ndarray
    part: np.ndarray
    row: np.ndarray
    n_rows: int

    @staticmethod
    def from_arrow(shapes: pa.ListArray) -> "Polygons":
        def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
            return np.repeat(
                np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
            )

        def safe_flatten(lists: pa.ListArray) -> pa.Array:
            # Spark omits the offsets of an empty nesting level, and Arrow crashes when reading it.
            values = lists.flatten()
            return values if len(values) else pa.array([], values.type)

        parts = safe_flatten(shapes).field("rings")
        rings = safe_flatten(parts)
        points = read_points(rings.flatten(), "x", "y")
        return Polygons(
            points,
            get_parent_indices(rings),
            get_parent_indices(parts),
            get_parent_indices(shapes),
            len(shapes),
        )

    def to_arrow(self) -> pa.ListArray:
        points = pa.StructArray.from_arrays(
            [self.points.real, self.points.imag], ["x", "y"]
        )
        rings = to_list_array(
            to_list_array(points, self.ring, len(self.part)), self.part, len(self.row)
        )
        return to_list_array(
            pa.StructArray.from_arrays([rings], ["rings"]), self.row, self.n_rows
        )

    def is_shell(self) -> np.ndarray:
        """Return a mask that selects the first ring of each part."""
        return np.diff(self.part, prepend=-1) > 0

    def signed_areas(self) -> np.ndarray:
        """Compute each ring's signed area, positive for counter-clockwise orientation."""
        origin = self.points[group_offsets(self.ring, len(self.part))[self.ring]]
        cross_products = cross(self.points - origin, self._next_points() - origin)
        return np.bincount(self.ring, cross_products, len(self.part)) / 2

    def edges(self) -> tuple[Edges, np.ndarray]:
        """Return the edges of non-zero length in ring order, and their start point indices."""
        next_points = self._next_points()
        start_idx = np.flatnonzero(self.points != next_points)
        row = self.row[self.part[self.ring[start_idx]]]
        return (
            Edges(row, self.points[start_idx], next_points[start_idx], None).weighted(
                1, 0
            ),
            start_idx,
        )

    def _next_points(self) -> np.ndarray:
        offsets = group_offsets(self.ring, len(self.part))
        next_idx = np.arange(1, len(self.ring) + 1)
        is_ring_end = next_idx == offsets[self.ring + 1]
        return self.points[np.where(is_ring_end, offsets[self.ring], next_idx)]


def read_points(structs: pa.StructArray, x_field: str, y_field: str) -> np.ndarray:
    """Read two fields of a struct array as complex-valued points."""
    return np.asarray(structs.field(x_field)) + 1j * np.asarray(structs.field(y_field))


class StripIndex:
    """Spatial index that buckets each row's edges into horizontal strips, sorted by maximum x.

    Strips are a few edge heights tall, so query cost is roughly proportional to the result size.
    """

    def __init__(self, edges: Edges, margin: np.ndarray | float = 0.0):
        self.edges = edges
        row, a, b, _ = edges
        self.west = np.minimum(a.real, b.real)
        self.east = np.maximum(a.real, b.real) + margin
        self.south = np.minimum(a.imag, b.imag)
        self.north = np.maximum(a.imag, b.imag) + margin

        counts = np.maximum(np.bincount(row), 1)
        self._left = -max_by_group(row, -self.west, len(counts))
        self._bottom = -max_by_group(row, -self.south, len(counts))
        width = max_by_group(row, self.east, len(counts)) - self._left
        height = max_by_group(row, self.north, len(counts)) - self._bottom
        scaled_height_sum = EDGE_HEIGHTS_PER_STRIP * np.bincount(
            row, self.north - self.south
        )
        self._width = np.where(width > 0, width, 1)
        self._strip_height = np.where(
            height > 0, np.maximum(scaled_height_sum, height) / counts, 1
        )
        n_strips = (height / self._strip_height).astype(np.int64) + 1
        self._first_strip = np.cumsum(n_strips) - n_strips

        self._lowest = self._strip_at(row, self.south)
        edge, strip = expand_ranges(self._lowest, self._strip_at(row, self.north) + 1)
        key = strip + self._across(row, self.east)[edge]
        order = np.argsort(key)
        self._edge = edge[order]
        self._strip = strip[order]
        self._key = key[order]

    def _strip_at(self, row: np.ndarray, y: np.ndarray) -> np.ndarray:
        strip_offset = (y - self._bottom[row]) / self._strip_height[row]
        return self._first_strip[row] + strip_offset.astype(np.int64)

    def _across(self, row: np.ndarray, x: np.ndarray) -> np.ndarray:
        return (x - self._left[row]) / (2 * self._width[row])

    def close_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return same-row edge pairs ``i < j`` with bounding boxes at most the margin apart."""
        min_key = self._strip + self._across(self.edges.row, self.west)[self._edge]
        pairs = []
        for entry, candidate in _expand_in_chunks(
            np.searchsorted(self._key, min_key), np.arange(len(min_key))
        ):
            i, j = self._edge[entry], self._edge[candidate]
            is_first_shared_strip = (
                np.maximum(self._lowest[i], self._lowest[j]) == self._strip[entry]
            )
            i = i[is_first_shared_strip]
            j = j[is_first_shared_strip]
            overlaps = (self.south[i] <= self.north[j]) & (
                self.south[j] <= self.north[i]
            )
            overlaps &= (self.west[i] <= self.east[j]) & (self.west[j] <= self.east[i])
            pairs.append((np.minimum(i, j)[overlaps], np.maximum(i, j)[overlaps]))
        return tuple(np.concatenate(chunks) for chunks in zip(*pairs))

    def eastward_hits(
        self, row: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Cast a ray east from each point and yield the (point, edge) crossings in chunks."""
        upward = self.edges.upward()
        strip = self._strip_at(row, points.imag)
        start = np.searchsorted(self._key, strip + self._across(row, points.real))
        for point, entry in _expand_in_chunks(
            start, np.searchsorted(self._key, strip + 1)
        ):
            edge, y = self._edge[entry], points.imag[point]
            spans_y = (upward.a.imag[edge] <= y) & (y < upward.b.imag[edge])
            point, edge = point[spans_y], edge[spans_y]
            is_hit = (
                cross(upward.b[edge] - upward.a[edge], points[point] - upward.a[edge])
                > 0
            )
            yield point[is_hit], edge[is_hit]
