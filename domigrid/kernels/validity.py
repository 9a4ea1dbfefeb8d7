"""Validate a batch of polygons against the Simple Features rules."""

from fractions import Fraction

import numpy as np

from domigrid.kernels.edges import Edges, Polygons, StripIndex
from domigrid.kernels.faces import (
    even_odd,
    polygonise,
    extract_boundary,
    split_at_intersections,
    compute_winding_numbers,
)

# Error codes index into this tuple. If a shape has several errors, the highest code is reported.
VALIDITY_ERRORS = (
    None,
    "holes or parts are misplaced, overlap or cut the interior apart",
    "a ring touches itself",
    "edges run along each other",
    "edges cross",
    "a ring has fewer than three distinct vertices",
)
SOUND, MISPLACED, SELF_TOUCH, RETRACED, CROSSING, COLLAPSED = range(
    len(VALIDITY_ERRORS)
)

# Relative rounding error of a 2 x 2 determinant of coordinate differences (Shewchuk 1997).
DETERMINANT_ERROR = 3.4e-16


def _side(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return a point's exact orientation to line ``a``-``b``: 1 left, -1 right, 0 collinear."""
    u, v = b - a, point - a
    left, right = u.real * v.imag, u.imag * v.real
    side = np.sign(left - right)
    is_ambiguous = np.abs(left - right) < DETERMINANT_ERROR * (
        np.abs(left) + np.abs(right)
    )
    # Differences that fit single precision, as on any snapping grid, multiply without rounding.
    may_round = (u.astype(np.complex64) != u) | (v.astype(np.complex64) != v)
    for k in np.flatnonzero(is_ambiguous & may_round & (point != b)):
        ax, ay, bx, by, x, y = (
            Fraction(v) for p in (a, b, point) for v in (p[k].real, p[k].imag)
        )
        determinant = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        side[k] = (determinant > 0) - (determinant < 0)
    return side


def find_edge_errors(edges: Edges, ring: np.ndarray) -> np.ndarray:
    """Return each edge's highest error code from intersections with other edges of its shape."""
    strips = StripIndex(edges)
    i, j = strips.close_pairs()
    a = edges.a[i]
    b = edges.b[i]
    c = edges.a[j]
    d = edges.b[j]
    c_side, d_side = _side(a, b, c), _side(a, b, d)
    straddle = np.maximum(c_side * d_side, _side(c, d, a) * _side(c, d, b))
    # Complex numbers sort by x and then y, which orders collinear points along their line.
    overlap_start = np.maximum(np.minimum(a, b), np.minimum(c, d))
    overlap_end = np.minimum(np.maximum(a, b), np.maximum(c, d))
    consecutive = (j - i == 1) | (j - i == np.bincount(ring)[ring[i]] - 1)
    pair_errors = np.select(
        [
            straddle < 0,
            (c_side == 0) & (d_side == 0) & (overlap_start < overlap_end),
            (straddle == 0) & (ring[i] == ring[j]) & ~consecutive,
        ],
        [CROSSING, RETRACED, SELF_TOUCH],
    )
    errors = np.zeros(len(ring), dtype=np.int64)
    np.maximum.at(errors, np.concatenate([i, j]), np.tile(pair_errors, 2))
    return errors


def _flag_changed_groups(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag at least one member of every group that differs between two labellings."""
    differs = np.zeros(len(before), dtype=bool)
    for source, target in ((before, after), (after, before)):
        label_map = np.zeros(source.max(initial=0) + 1, dtype=np.int64)
        label_map[source] = target
        differs |= label_map[source] != target
    return differs


def _find_rows_with_misplaced_rings(
    shapes: Polygons, edges: Edges, ring: np.ndarray
) -> np.ndarray:
    """Return rows where rebuilding changes a ring's role or part. Rings must be simple."""
    pieces = split_at_intersections(edges.weighted(1, ring))
    boundary = extract_boundary(pieces, compute_winding_numbers(pieces), even_odd)
    rebuilt, new_ring = polygonise(boundary, shapes.n_rows)
    old_ring = np.abs(boundary.weight[:, 1])
    changed = _flag_changed_groups(old_ring, new_ring) | _flag_changed_groups(
        shapes.part[old_ring], rebuilt.part[new_ring]
    )
    return boundary.row[
        changed | (shapes.is_shell()[old_ring] != rebuilt.is_shell()[new_ring])
    ]


def find_validity_errors(shapes: Polygons) -> np.ndarray:
    """Return each row's error code, or ``SOUND`` for valid, empty and null shapes."""
    edges, start = shapes.edges()
    ring = shapes.ring[start]
    ring_row = shapes.row[shapes.part]
    errors = np.zeros(shapes.n_rows, dtype=np.int64)
    np.maximum.at(errors, edges.row, find_edge_errors(edges, ring))
    errors[ring_row[np.bincount(ring, minlength=len(ring_row)) < 3]] = COLLAPSED
    has_several_rings = np.bincount(ring_row, minlength=shapes.n_rows) > 1
    needs_check = (has_several_rings & (errors == SOUND))[edges.row]
    errors[
        _find_rows_with_misplaced_rings(
            shapes, edges.take(needs_check), ring[needs_check]
        )
    ] = MISPLACED
    return errors
