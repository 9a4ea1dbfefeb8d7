"""The Arrow-in, Arrow-out steps that the polygon operators run inside their tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from domigrid.kernels.edges import (
    Edges,
    Polygons,
    StripIndex,
    cross,
    distance_to_segment,
    max_by_group,
    group_offsets,
    read_points,
)
from domigrid.kernels.faces import (
    FillRule,
    any_cover,
    even_odd,
    in_both,
    in_first_only,
    polygonise,
    extract_boundary,
    rebuild_polygons,
    snap_tolerance,
    split_at_intersections,
    compute_winding_numbers,
)
from domigrid.kernels.thinning import thin
from domigrid.kernels.validity import VALIDITY_ERRORS, find_validity_errors

NON_CONVERGENCE_MESSAGE = "edges lie too close together to be told apart"


def _make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _run_with_bisection(
    kernel: Callable, polygons: pa.ListArray, if_alone: Callable
) -> pa.Array:
    """Narrow a batch that does not settle down to the shape that is the cause."""
    if len(polygons) == 1:
        return if_alone()
    middle = len(polygons) // 2
    return pa.concat_arrays([kernel(polygons[:middle]), kernel(polygons[middle:])])


def fault_batch(polygons: pa.ListArray) -> pa.Array:
    """Why each shape is invalid; null if it is not."""
    try:
        return pa.array(VALIDITY_ERRORS).take(
            find_validity_errors(Polygons.from_arrow(polygons))
        )
    except ArithmeticError:
        return _run_with_bisection(
            fault_batch, polygons, lambda: pa.array([NON_CONVERGENCE_MESSAGE])
        )


def repair_batch(polygons: pa.ListArray) -> pa.StructArray:
    """Whether each shape is valid and, if not, the region that its rings enclose oddly often."""
    shapes = Polygons.from_arrow(polygons)

    def result(
        is_valid: np.ndarray, region: Polygons, problem: str | None
    ) -> pa.StructArray:
        problems = pa.array([problem] * len(polygons), pa.string())
        return _make_struct_array(
            was_valid=is_valid, polygons=region.to_arrow(), problem=problems
        )

    try:
        invalid = find_validity_errors(shapes) > 0
        return result(
            ~invalid,
            rebuild_polygons(
                shapes.edges()[0].in_rows(invalid), even_odd, len(polygons)
            ),
            None,
        )
    except ArithmeticError:
        return _run_with_bisection(
            repair_batch,
            polygons,
            lambda: result(np.zeros(1, bool), shapes, NON_CONVERGENCE_MESSAGE),
        )


def union_batch(polygons: pa.ListArray) -> pa.ListArray:
    """The union of each row's valid, possibly overlapping polygons."""
    shapes = Polygons.from_arrow(polygons)
    edges, start = shapes.edges()
    sign = np.where((shapes.signed_areas() > 0) == shapes.is_shell(), 1, -1)
    return rebuild_polygons(
        edges.weighted(sign[shapes.ring[start]], 0), any_cover, shapes.n_rows
    ).to_arrow()


def combine_batch(
    first: pa.ListArray, second: pa.ListArray, rule: FillRule
) -> pa.ListArray:
    """The region that a rule picks from the two shapes of each row."""
    own, other = (Polygons.from_arrow(shapes).edges()[0] for shapes in (first, second))
    return rebuild_polygons(own.plus(other.weighted(0, 1)), rule, len(first)).to_arrow()


def thin_batch(
    polygons: pa.ListArray, tolerance: float, careful: bool
) -> pa.StructArray:
    """Each valid shape with fewer vertices, and the largest error that this makes."""
    thinned, error = thin(Polygons.from_arrow(polygons), tolerance, careful)
    return _make_struct_array(polygons=thinned.to_arrow(), max_error=error)


def _distinct_edges(lists: pa.ListArray) -> Edges:
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    a = read_points(lists.flatten(), "x1", "y1")
    b = read_points(lists.flatten(), "x2", "y2")
    order = np.lexsort((b, a, row))
    fresh = np.any(
        [np.diff(column[order], prepend=-1) != 0 for column in (row, a, b)], axis=0
    )
    return Edges(row, a, b, None).weighted(0, 1).take(order[fresh])


def _closing_edges(
    own: Edges, near: Edges, anchor: np.ndarray, inside: np.ndarray
) -> Edges:
    """Stand-ins, east of a polygon, for the distant edges of the zone that it is compared with.

    A chain of distant edges crosses an eastward ray as often, modulo two, as upright edges raised
    from its ends do. One more is needed if the anchor then comes out on the wrong side.
    """
    n_rows = len(anchor)
    east, top = (
        max_by_group(own.row, axis, n_rows) for axis in (own.a.real, own.a.imag)
    )
    bottom = -max_by_group(own.row, -own.a.imag, n_rows)

    def upright(row: np.ndarray, y: np.ndarray) -> Edges:
        x = east[row] + 1
        return Edges(
            row, x + 1j * y, x + 1j * (np.maximum(top[row], y) + 1), None
        ).weighted(0, 1)

    row, end = np.tile(near.row, 2), np.concatenate([near.a, near.b])
    ends, n_edges = np.unique(
        (row + 1j * end.imag)[end.real > east[row]], return_counts=True
    )
    loose = ends[n_edges % 2 == 1]
    raised = upright(loose.real.astype(np.int64), loose.imag)

    row, a, b, _ = near.plus(raised)
    level = (a.imag <= anchor.imag[row]) & (anchor.imag[row] < b.imag)
    n_hits = np.bincount(
        row[level & (cross(b - a, anchor[row] - a) > 0)], minlength=n_rows
    )
    wrong = np.intersect1d(np.flatnonzero((n_hits % 2 == 1) != inside), near.row)
    return raised.plus(upright(wrong, bottom[wrong] - 1))


def _rows_within_distance(edges: Edges, reach: float) -> np.ndarray:
    """The rows in which edges of the two operands end within ``reach`` of each other."""
    limit = reach + snap_tolerance(edges)
    i, j = StripIndex(edges, limit).close_pairs()
    mixed = edges.weight[i, 0] != edges.weight[j, 0]
    one = np.concatenate([i[mixed], j[mixed]])
    other = np.concatenate([j[mixed], i[mixed]])
    ends = np.stack([edges.a[one], edges.b[one]])
    gap = distance_to_segment(ends, edges.a[other], edges.b[other]).min(axis=0)
    return edges.row[one[gap <= limit[one]]]


def overlay_batch(
    polygons: pa.ListArray,
    nearby: pa.ListArray,
    inside: pa.Array,
    reach: float,
    with_shape: bool,
) -> pa.StructArray:
    """Compare each polygon with a zone of which only the edges near that polygon are known.

    ``nearby`` has at least the zone's edges that reach the polygon's padded box, pointing upwards.
    ``inside`` tells whether a ray from the polygon's first vertex crosses the zone oddly often.
    ``cut`` is the common region, if asked for and if that is less than the whole polygon.
    """
    shapes = Polygons.from_arrow(polygons)
    near = _distinct_edges(nearby)
    inside = np.asarray(inside)
    rows = np.arange(shapes.n_rows)
    ring_row = shapes.row[shapes.part]
    anchor = shapes.points[group_offsets(ring_row[shapes.ring], shapes.n_rows)[:-1]]
    ring_areas = np.abs(shapes.signed_areas()) * np.where(shapes.is_shell(), 1, -1)

    # A polygon with no zone edge nearby lies wholly on its first vertex's side.
    at_border = np.isin(rows, near.row)
    well_inside = inside & ~at_border
    own = shapes.edges()[0].in_rows(at_border)
    pieces = split_at_intersections(own.plus(near)).plus(
        _closing_edges(own, near, anchor, inside)
    )
    sides = compute_winding_numbers(pieces)
    common = extract_boundary(pieces, sides, in_both)
    outside = extract_boundary(pieces, sides, in_first_only)

    overlaps = well_inside | np.isin(rows, common.row)
    covered = overlaps & ~np.isin(rows, outside.row)
    swept = cross(common.a - anchor[common.row], common.b - anchor[common.row]) / 2
    whole = np.bincount(ring_row, ring_areas)
    cut = np.bincount(common.row, swept, len(rows))
    return _make_struct_array(
        meets=overlaps
        | np.isin(
            rows, _rows_within_distance(own.plus(near).in_rows(~overlaps), reach)
        ),
        covered=covered,
        area=np.where(covered, whole, cut),
        cut=polygonise(common.in_rows(~covered & with_shape), len(rows))[0].to_arrow(),
    )
