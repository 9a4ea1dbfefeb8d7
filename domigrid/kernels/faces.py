"""Build valid polygons from edges: split at intersections, extract the boundary, assemble rings.

Repair, intersection, difference and union differ only in the fill rule, which determines the
winding numbers that count as interior.
"""

from collections.abc import Callable

import numpy as np

from domigrid.kernels.edges import (
    Edges,
    Polygons,
    StripIndex,
    cross,
    max_by_group,
    group_offsets,
)

FillRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Intersections are rounded to doubles, so points within this many ULPs are snapped together.
SNAP_ULPS = 16
MAX_SPLIT_PASSES = 40


def even_odd(first: np.ndarray, _: np.ndarray) -> np.ndarray:
    return first % 2 == 1


def any_cover(first: np.ndarray, _: np.ndarray) -> np.ndarray:
    return first > 0


def in_both(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first % 2 == 1) & (second % 2 == 1)


def in_first_only(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first % 2 == 1) & (second % 2 == 0)


def snap_tolerance(edges: Edges) -> np.ndarray:
    """Return each edge's snap tolerance, based on the floating-point precision of its row."""
    magnitude = np.maximum(np.abs(edges.a), np.abs(edges.b))
    n_rows = edges.row.max(initial=0) + 1
    return SNAP_ULPS * np.spacing(max_by_group(edges.row, magnitude, n_rows))[edges.row]


def _argsort_by_group(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    rank = np.empty(len(values), dtype=np.int64)
    rank[np.argsort(values)] = np.arange(len(values))
    return np.argsort(group * len(values) + rank)


def _index_vertices(
    edges: Edges, tolerance: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate endpoints and return each edge's tail and head ids and the vertex positions."""
    points = np.concatenate([edges.a, edges.b])
    vertex = np.tile(edges.row, 2)
    for axis in (points.imag, points.real):
        order = _argsort_by_group(vertex, axis)
        is_distinct = (
            np.diff(axis[order], prepend=-np.inf) > np.tile(tolerance, 2)[order]
        )
        vertex[order] = (
            np.cumsum(is_distinct | (np.diff(vertex[order], prepend=-1) > 0)) - 1
        )
    count = vertex.max(initial=0) + 1
    x = max_by_group(vertex, points.real, count)
    y = max_by_group(vertex, points.imag, count)
    return *np.split(vertex, 2), x + 1j * y


def _merge_coincident(edges: Edges, tolerance: np.ndarray) -> Edges:
    tail, head, position = _index_vertices(edges, tolerance)
    edges = edges._replace(a=position[tail], b=position[head]).reversed_where(
        tail > head
    )
    edge_key = np.minimum(tail, head) * len(position) + np.maximum(tail, head)
    _, first, inverse = np.unique(edge_key, return_index=True, return_inverse=True)
    edges = edges.take(first).weighted(
        *(np.bincount(inverse, w) for w in edges.weight.T)
    )
    return edges.take(edges.a != edges.b)


def _find_intersections(
    edges: Edges, tolerance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (edge, point) pairs where another edge ends on or crosses an edge's interior."""
    strips = StripIndex(edges, tolerance)
    i, j = strips.close_pairs()
    direction = edges.b - edges.a
    edge = np.stack([i, i, j, j])
    end = np.stack([edges.a[j], edges.b[j], edges.a[i], edges.b[i]])
    length = np.abs(direction)[edge]
    from_start = end - edges.a[edge]
    side = cross(direction[edge], from_start) / length
    touches = (
        (np.abs(side) <= tolerance[edge]) & (from_start != 0) & (end != edges.b[edge])
    )
    max_distance = np.maximum(
        np.abs(from_start[touches]), np.abs(end[touches] - edges.b[edge[touches]])
    )
    touches[touches] = max_distance < length[touches]

    crosses = (side[0] * side[1] < 0) & (side[2] * side[3] < 0) & ~touches.any(axis=0)
    i = i[crosses]
    j = j[crosses]
    side = side[:, crosses]
    intersection = edges.a[i] + direction[i] * (side[2] / (side[2] - side[3]))
    corners = np.stack([edges.a[j], edges.b[j]])
    x = np.clip(intersection.real, corners.real.min(axis=0), corners.real.max(axis=0))
    y = np.clip(intersection.imag, corners.imag.min(axis=0), corners.imag.max(axis=0))
    return np.concatenate([edge[touches], i, j]), np.concatenate(
        [end[touches], np.tile(x + 1j * y, 2)]
    )


def _split_edges(
    edges: Edges, indices: np.ndarray, split_edge: np.ndarray, split_point: np.ndarray
) -> Edges:
    edge = np.concatenate([indices, split_edge, indices])
    point = np.concatenate([edges.a[indices], split_point, edges.b[indices]])
    distance = np.abs(split_point - edges.a[split_edge])
    order = _argsort_by_group(
        edge, np.pad(distance, len(indices), constant_values=(-1, np.inf))
    )
    edge, point = edge[order], point[order]
    segment = np.flatnonzero(edge[:-1] == edge[1:])
    return edges.take(edge[segment])._replace(a=point[segment], b=point[segment + 1])


def split_at_intersections(edges: Edges) -> Edges:
    """Split edges until they meet only at endpoints, summing the weights of coincident segments.

    Rounding an intersection can introduce new ones. The snap tolerance is never increased, so
    failure to converge raises ``ArithmeticError``.
    """
    finished = []
    for _ in range(MAX_SPLIT_PASSES):
        edges = _merge_coincident(edges, snap_tolerance(edges))
        split_edge, split_point = _find_intersections(edges, snap_tolerance(edges))
        if not len(split_edge):
            return edges.plus(*finished)
        is_pending = np.isin(edges.row, edges.row[split_edge])
        finished.append(edges.take(~is_pending))
        edges = _split_edges(edges, np.flatnonzero(is_pending), split_edge, split_point)
    raise ArithmeticError("Edges still cross after repeated splitting")


def compute_winding_numbers(pieces: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return both operands' winding numbers on the left and right of each segment."""
    a, b = pieces.a, pieces.b
    upward, midpoint = pieces.upward(), (a + b) / 2
    winding = np.zeros_like(pieces.weight)
    for point, edge in StripIndex(upward).eastward_hits(pieces.row, midpoint):
        for operand in (0, 1):
            np.add.at(winding[:, operand], point, upward.weight[edge, operand])
    # The rounded midpoint lies on one side of its segment; the other side differs by the weight.
    is_left = (cross(upward.b - upward.a, midpoint - upward.a) > 0) | (a.imag == b.imag)
    left = np.where(
        (is_left == (upward.a == a))[:, None], winding, winding + pieces.weight
    )
    return left, left - pieces.weight


def extract_boundary(
    pieces: Edges, winding_numbers: tuple[np.ndarray, np.ndarray], rule: FillRule
) -> Edges:
    """Return the boundary segments, oriented with the interior on their left."""
    inside_left, inside_right = (rule(*side.T) for side in winding_numbers)
    return pieces.reversed_where(inside_right).take(inside_left != inside_right)


def _find_next_edges(boundary: Edges, tail: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Return each edge's successor: the sharpest left turn, to separate faces sharing a vertex."""
    out_angle = np.angle(boundary.b - boundary.a)
    in_angle = np.angle(boundary.a - boundary.b)
    outgoing = _argsort_by_group(tail, out_angle)
    incoming = _argsort_by_group(head, in_angle)
    vertex = tail[outgoing]
    if not np.array_equal(vertex, head[incoming]):
        raise ArithmeticError("The outline does not close")
    offsets = group_offsets(vertex, 0)
    first = offsets[vertex]
    degree = np.diff(offsets)[vertex]
    wraps = in_angle[incoming[first]] < out_angle[outgoing[first]]
    successor = np.empty_like(outgoing)
    successor[incoming] = outgoing[
        first + (np.arange(len(vertex)) - first - wraps) % degree
    ]
    return successor


def _trace_simple_rings(boundary: Edges) -> list[list[int]]:
    """Traverse the boundary, emitting a ring whenever the current path revisits a vertex."""
    tail, head, _ = _index_vertices(boundary, np.zeros(len(boundary.row)))
    successor = _find_next_edges(boundary, tail, head).tolist()
    tail, head = tail.tolist(), head.tolist()
    rings, visited = [], [False] * len(tail)
    for edge in range(len(tail)):
        path, path_index = [], {}
        while not visited[edge]:
            visited[edge] = True
            path_index[tail[edge]] = len(path)
            path.append(edge)
            if head[edge] in path_index:
                rings.append(path[path_index[head[edge]] :])
                del path[path_index[head[edge]] :]
                for ring_edge in rings[-1]:
                    del path_index[tail[ring_edge]]
            edge = successor[edge]
    return rings


def polygonise(boundary: Edges, n_rows: int) -> tuple[Polygons, np.ndarray]:
    """Return a boundary's polygons, with counter-clockwise shells, and each edge's ring index."""
    rings = _trace_simple_rings(boundary)
    edge = np.array([e for ring in rings for e in (*ring, ring[0])], dtype=np.int64)
    ring = np.repeat(np.arange(len(rings)), [len(ring) + 1 for ring in rings])
    first_edge = edge[group_offsets(ring, len(rings))[:-1]]
    row = boundary.row[first_edge]
    shell = np.arange(len(rings))
    area = Polygons(boundary.a[edge], ring, shell, row, n_rows).signed_areas()
    ring_of_edge = np.empty(len(boundary.row), dtype=np.int64)
    ring_of_edge[edge] = ring

    # Assign each hole to its smallest enclosing shell.
    holes = np.flatnonzero(area < 0)
    candidates = np.flatnonzero(np.isin(boundary.row, row[holes]))
    ray_origins = (boundary.a + boundary.b)[first_edge[holes]] / 2
    for ray, hit in StripIndex(boundary.take(candidates)).eastward_hits(
        row[holes], ray_origins
    ):
        pair = holes[ray] * len(rings) + ring_of_edge[candidates[hit]]
        pair, n_hits = np.unique(pair, return_counts=True)
        hole, enclosing = np.divmod(pair[n_hits % 2 == 1], len(rings))
        order = np.argsort(area[enclosing])
        order = order[area[enclosing[order]] > 0]
        matched_holes, smallest = np.unique(hole[order], return_index=True)
        shell[matched_holes] = enclosing[order[smallest]]

    order = np.lexsort((area < 0, shell, row))
    position = np.argsort(order)
    is_shell = shell[order] == order
    point = np.argsort(position[ring], kind="stable")
    part = np.cumsum(is_shell) - 1
    part_row = row[order[is_shell]]
    polygons = Polygons(
        boundary.a[edge[point]], position[ring[point]], part, part_row, n_rows
    )
    return polygons, position[ring_of_edge]


def rebuild_polygons(edges: Edges, rule: FillRule, n_rows: int) -> Polygons:
    """Build valid polygons by applying a fill rule to any set of closed rings."""
    pieces = split_at_intersections(edges)
    return polygonise(
        extract_boundary(pieces, compute_winding_numbers(pieces), rule), n_rows
    )[0]
