"""Tile a batch of shapes by tracing their boundaries through a grid."""

import numpy as np
import pyarrow as pa

from domigrid.kernels.edges import Edges, Polygons, expand_ranges, to_list_array

# A tile has 8 x 8 subcells, one for each bit of its masks.
SUBCELLS = 8
# Padding around each edge, as a fraction of the cell size, to absorb rounding error.
TRAVERSAL_MARGIN = 1e-6


def _cell_index(coordinate: np.ndarray, side: float) -> np.ndarray:
    return np.floor(coordinate / side).astype(np.int64)


def _traverse_cells(
    edges: Edges, side: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, cell y, cell x), edge index and exit flag for each cell an upward edge visits.

    An edge that crosses the top of a grid row is flagged in its westernmost cell of that grid row.
    """
    edge, y = expand_ranges(
        _cell_index(edges.a.imag, side), _cell_index(edges.b.imag, side) + 1
    )
    a, b = edges.a[edge], edges.b[edge]
    is_horizontal = a.imag == b.imag
    dy = np.clip(np.stack([y, y + 1]) * side, a.imag, b.imag) - a.imag
    x_bounds = a.real + (b - a).real * np.where(
        is_horizontal, [[0], [1]], dy / ((b - a).imag + is_horizontal)
    )
    first = _cell_index(x_bounds.min(axis=0) - side * TRAVERSAL_MARGIN, side)
    span, x = expand_ranges(
        first, _cell_index(x_bounds.max(axis=0) + side * TRAVERSAL_MARGIN, side) + 1
    )
    exits = (x == first[span]) & (b.imag >= (y + 1) * side)[span]
    return np.stack([edges.row[edge[span]], y[span], x]), edge[span], exits


def _deduplicate_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells, sorted by shape, grid row and column, and the inverse indices."""
    order = np.lexsort(cells[::-1])
    is_first = np.diff(cells[:, order], prepend=-1).any(axis=0)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return cells[:, order[is_first]], inverse


def _crossing_parity(
    cell_ids: np.ndarray, exits: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return the parity after each cell; rings always cross a grid line an even number of times."""
    return np.cumsum(np.bincount(cell_ids[exits], minlength=n_cells)) % 2 == 1


def _runs_to_bitmasks(
    starts: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert eastward runs of subcells to the cells they overlap and a bitmask for each."""
    run, x = expand_ranges(starts[2] // SUBCELLS, (stop - 1) // SUBCELLS + 1)
    row, y, start = starts[:, run]
    low, high = (np.clip(end - x * SUBCELLS, 0, SUBCELLS) for end in (start, stop[run]))
    return (
        np.stack([row, y // SUBCELLS, x]),
        ((1 << high) - (1 << low)) << y % SUBCELLS * SUBCELLS,
    )


def tile_batch(
    polygons: pa.ListArray, side: float
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each tile's (row, cell y, cell x) and content. ``side`` must be a power of two."""
    edges = Polygons.from_arrow(polygons).edges()[0].upward()
    subcells, _, exits = _traverse_cells(edges, side / SUBCELLS)
    subcells, cell_ids = _deduplicate_cells(subcells)
    run_starts = np.flatnonzero(_crossing_parity(cell_ids, exits, subcells.shape[1]))
    touched = _runs_to_bitmasks(subcells, subcells[2] + 1)
    filled = _runs_to_bitmasks(subcells[:, run_starts], subcells[2, run_starts + 1])

    visited, edge, exits = _traverse_cells(edges, side)
    cells, cell_ids = _deduplicate_cells(np.hstack([visited, touched[0], filled[0]]))
    tile, *mask_tiles = np.split(cell_ids, np.cumsum([len(edge), len(touched[1])]))
    n_tiles = cells.shape[1]
    masks = np.zeros((2, n_tiles), dtype=np.int64)
    for mask, tile_ids, (_, bits) in zip(masks, mask_tiles, (touched, filled)):
        np.bitwise_or.at(mask, tile_ids, bits)

    endpoints = np.stack([edges.a[edge], edges.b[edge]])
    is_east = (_cell_index(endpoints.real, side) > visited[2]) & (
        _cell_index(endpoints.imag, side) == visited[1]
    )
    odd_tiles = np.flatnonzero(_crossing_parity(tile, exits, n_tiles))
    step_tile = np.concatenate([np.stack([tile, tile])[is_east], odd_tiles])
    steps = np.concatenate([endpoints.imag[is_east], np.full(len(odd_tiles), np.inf)])[
        np.argsort(step_tile)
    ]
    a, b = endpoints[:, np.argsort(tile, kind="stable")]
    tile_edges = pa.StructArray.from_arrays(
        [a.real, a.imag, b.real, b.imag], ["x1", "y1", "x2", "y2"]
    )
    content = [
        *masks,
        to_list_array(pa.array(steps), step_tile, n_tiles),
        to_list_array(tile_edges, tile, n_tiles),
    ]
    return cells, pa.StructArray.from_arrays(
        content, ["touched", "filled", "steps", "edges"]
    )
