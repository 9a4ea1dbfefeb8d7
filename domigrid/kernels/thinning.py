"""Douglas-Peucker simplification that restores vertices where a shape would become invalid."""

import numpy as np

from domigrid.kernels.edges import (
    Edges,
    Polygons,
    StripIndex,
    distance_to_segment,
    max_by_group,
)
from domigrid.kernels.validity import find_edge_errors, find_validity_errors

MIN_RING_VERTICES = 4


def _compute_deviations(
    shapes: Polygons, keep_mask: np.ndarray, dropped: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start index of each dropped point's simplified segment and the distance to it."""
    retained = np.flatnonzero(keep_mask)
    next_index = np.searchsorted(retained, dropped)
    start = retained[next_index - 1]
    end = retained[next_index]
    points = shapes.points
    return start, distance_to_segment(points[dropped], points[start], points[end])


def _refine(
    shapes: Polygons, keep_mask: np.ndarray, force_split: np.ndarray, tolerance: float
) -> None:
    """Split the segments starting at ``force_split`` points, then any exceeding ``tolerance``."""
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        start, deviation = _compute_deviations(shapes, keep_mask, pending)
        max_deviation = max_by_group(start, deviation, len(keep_mask))[start]
        is_degenerate = (
            np.bincount(shapes.ring[keep_mask])[shapes.ring[pending]]
            < MIN_RING_VERTICES
        )
        needs_split = (max_deviation > tolerance) | force_split[start] | is_degenerate
        farthest = np.flatnonzero(needs_split & (deviation == max_deviation))
        keep_mask[
            pending[farthest[np.unique(start[farthest], return_index=True)[1]]]
        ] = True
        pending = pending[needs_split & ~keep_mask[pending]]
        force_split = np.zeros_like(force_split)


def _select_points(shapes: Polygons, selection: np.ndarray) -> Polygons:
    return shapes._replace(points=shapes.points[selection], ring=shapes.ring[selection])


def _find_suspect_edges(
    edges: Edges, ring: np.ndarray, tolerance: float
) -> list[np.ndarray]:
    """Return progressively broader sets of edges that may make a simplified shape invalid.

    A simplified segment can leave an entire ring on the wrong side without intersecting it.
    """
    pairs = np.stack(StripIndex(edges, tolerance).close_pairs())
    near_other_ring = pairs[:, ring[pairs[0]] != ring[pairs[1]]].ravel()
    return [
        np.flatnonzero(find_edge_errors(edges, ring)),
        near_other_ring,
        np.arange(len(ring)),
    ]


def thin(
    shapes: Polygons, tolerance: float, preserve_validity: bool
) -> tuple[Polygons, np.ndarray]:
    """Return simplified shapes, optionally kept valid, and each row's maximum vertex deviation."""
    row = shapes.row[shapes.part[shapes.ring]]
    keep_mask = (np.diff(shapes.ring, prepend=-1) != 0) | (
        np.diff(shapes.ring, append=-1) != 0
    )
    force_split = np.zeros_like(keep_mask)
    unchecked = np.ones(shapes.n_rows, dtype=bool)
    while unchecked.any():
        _refine(shapes, keep_mask, force_split, tolerance)
        if not preserve_validity:
            break
        retained = np.flatnonzero(keep_mask & unchecked[row])
        simplified = _select_points(shapes, retained)
        edges, start = simplified.edges()
        can_split = (
            keep_mask
            & ~np.roll(keep_mask, -1)
            & (unchecked & (find_validity_errors(simplified) > 0))[row]
        )
        force_split = np.zeros_like(keep_mask)
        for candidates in _find_suspect_edges(edges, simplified.ring[start], tolerance):
            vertices = retained[start[candidates]]
            force_split[
                vertices[
                    can_split[vertices] & ~np.isin(row[vertices], row[force_split])
                ]
            ] = True
        unchecked = np.bincount(row[force_split], minlength=shapes.n_rows) > 0
    dropped = np.flatnonzero(~keep_mask)
    error = max_by_group(
        row[dropped], _compute_deviations(shapes, keep_mask, dropped)[1], shapes.n_rows
    )
    return _select_points(shapes, keep_mask), error
