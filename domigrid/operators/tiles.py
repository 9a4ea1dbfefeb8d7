"""Split polygon layers into grid tiles, so that joins never have to carry a whole boundary.

A tile describes one shape within one cell, without moving or clipping any edge. Two bitmasks record
which subcells are ``touched`` by the boundary and which of the others are ``filled``, which is
enough to classify most points. The rest use ray casting: an eastward ray crosses the boundary an
odd number of times if and only if these counts sum to an odd number:

* the tile's own ``edges`` that the ray crosses;
* the ``steps`` above the point, which are the y coordinates at which the parity of all crossings
  further east changes.

A cell entirely inside a shape is a tile with no edges, and a cell entirely outside has no tile.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from domigrid.functions import shapes
from domigrid.kernels.slices import iter_slices
from domigrid.kernels.tiling import SUBCELLS, tile_batch
from domigrid.operators import grid
from domigrid.runtime import checkpoint_with_metrics

EDGES_ACROSS_CELL = 5
MAX_TILES_PER_RING = 500_000
SHAPES_PER_CALL = 1000
# Point-on-edge tolerance relative to the point's coordinates, a few ULPs. This keeps a point on an
# edge after repair has split that edge at a rounded intersection.
ON_EDGE_RELATIVE_TOLERANCE = 5e-16

TILE_TYPE = """struct<touched:bigint, filled:bigint, steps:array<double>,
    edges:array<struct<x1:double, y1:double, x2:double, y2:double>>>"""


class MeasuredLayer(NamedTuple):
    """A checkpointed polygon layer, with the statistics used to size its grid."""

    frame: DataFrame
    srid: int | None
    n_parts: int
    n_vertices: int
    box_perimeter: float
    box_area: float
    largest_box: float

    def tile_side(self) -> float:
        """Return a cell size that gives few edges per tile and no more tiles than vertices."""
        count = max(self.n_vertices, 1)
        min_area = max(self.box_area / count, self.largest_box / MAX_TILES_PER_RING)
        return max(EDGES_ACROSS_CELL * self.box_perimeter / count, math.sqrt(min_area))

    def part_side(self) -> float:
        """Return a cell size at which the average polygon's bounding box covers few cells."""
        count = max(self.n_parts, 1)
        min_area = max(self.box_area / count, self.largest_box / MAX_TILES_PER_RING)
        return max(self.box_perimeter / (4 * count), math.sqrt(min_area))

    def view(self, *columns: str, where: str = "true") -> "MeasuredLayer":
        """Filter and project the layer, reusing its statistics for grid sizing."""
        return self._replace(
            frame=self.frame.filter(where).selectExpr(*columns or ["*"])
        )


Layer = DataFrame | MeasuredLayer


def measure_layer(layer: Layer) -> MeasuredLayer:
    """Checkpoint a layer and collect its statistics if not already done; raise on mixed SRIDs."""
    if isinstance(layer, MeasuredLayer):
        return layer
    bbox = shapes.bounds("_ring")
    rings = shapes.rings("geom")
    width = f"({bbox['xmax']} - {bbox['xmin']})"
    height = f"({bbox['ymax']} - {bbox['ymin']})"
    perimeters = f"transform({rings}, _ring -> 2 * ({width} + {height}))"
    areas = f"transform({rings}, _ring -> {width} * {height})"
    df, metrics = checkpoint_with_metrics(
        layer,
        lowest_srid="min(geom.srid)",
        highest_srid="max(geom.srid)",
        n_parts=f"sum({shapes.n_parts('geom')})",
        n_vertices=f"sum({shapes.n_vertices('geom')})",
        box_perimeter=f"sum({shapes.total(perimeters)})",
        box_area=f"sum({shapes.total(areas)})",
        largest_box=f"max(array_max({areas}))",
    )
    srid = get_common_srid(metrics.pop("lowest_srid"), metrics.pop("highest_srid"))
    return MeasuredLayer(
        df, srid, **{name: value or 0 for name, value in metrics.items()}
    )


def get_common_srid(*srids: int | None) -> int | None:
    """Return the shared SRID, ignoring ``None`` (a layer without shapes); raise if they differ."""
    distinct_srids = sorted(set(srids) - {None})
    if len(distinct_srids) > 1:
        raise ValueError(
            f"Geometries are in different coordinate systems: SRIDs {distinct_srids}"
        )
    return distinct_srids[0] if distinct_srids else None


def round_to_power_of_two(side: float) -> float:
    """Round a cell size to the nearest power of two, so dividing coordinates by it is exact."""
    return 2.0 ** round(math.log2(side)) if side > 0 else 1.0


def get_attribute_columns(layer: DataFrame) -> list[str]:
    """Return the names of a layer's non-geometry columns."""
    return [name for name in layer.columns if name != "geom"]


def split_into_tiles(layer: DataFrame, side: float, attrs_col: str) -> DataFrame:
    """Split each shape into tiles, with its attribute columns in the struct ``attrs_col``."""

    def generate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SHAPES_PER_CALL):
                for attrs, polygons in iter_slices(
                    *batch.slice(start, SHAPES_PER_CALL).columns
                ):
                    (row_idx, y, x), tiles = tile_batch(polygons, side)
                    yield pa.record_batch([attrs.take(row_idx), x, y, tiles], names)

    names = [attrs_col, *grid.CELL_COLUMNS, "tile"]
    packed = layer.selectExpr(
        f"struct({', '.join(get_attribute_columns(layer))}) AS {attrs_col}",
        "geom.polygons",
    )
    dtypes = (packed.dtypes[0][1], "bigint", "bigint", TILE_TYPE)
    return packed.mapInArrow(
        generate_tiles,
        ", ".join(f"{name} {dtype}" for name, dtype in zip(names, dtypes)),
    )


def subcell_bit(x: str, y: str, side: float) -> str:
    """Return SQL for the mask bit of the subcell containing a point."""
    column, row = (
        f"({grid.cell_index_sql(coord, side / SUBCELLS)} & {SUBCELLS - 1})"
        for coord in (x, y)
    )
    return f"shiftleft(1L, int({row} * {SUBCELLS} + {column}))"


def _cross_product_sql(edge: str, x: str, y: str) -> str:
    """Return SQL for a point's signed distance left of an edge's line, times the edge's length."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    return f"{dx} * ({y} - {edge}.y1) - {dy} * ({x} - {edge}.x1)"


def _is_on_line(edge: str, x: str, y: str) -> str:
    length = f"(abs({edge}.x2 - {edge}.x1) + {edge}.y2 - {edge}.y1)"
    return f"abs({_cross_product_sql(edge, x, y)}) <= {ON_EDGE_RELATIVE_TOLERANCE} * (abs({x}) + abs({y})) * {length}"


def _count_steps_above(tile: str, y: str) -> str:
    return f"size(filter({tile}.steps, _step -> _step > {y}))"


def is_enclosed(tile: str, x: str, y: str) -> str:
    """Return SQL testing whether the shape encloses a point in the tile's cell.

    Points on the boundary may give either result.
    """
    is_crossed = f"_edge.y1 <= {y} AND {y} < _edge.y2 AND {_cross_product_sql('_edge', x, y)} > 0"
    return f"({_count_steps_above(tile, y)} + size(filter({tile}.edges, _edge -> {is_crossed}))) % 2 = 1"


def is_interior(tile: str, x: str, y: str, bit: str) -> str:
    """Return SQL testing whether a point in the tile's cell is strictly inside the repaired shape.

    Repair uses the even-odd rule, so a segment traced an even number of times, such as a spike, is
    not part of the boundary. Applying that rule here lets point joins run on unrepaired layers.
    """

    def is_on_edge(edge: str) -> str:
        return f"""{edge}.y1 <= {y} AND {y} <= {edge}.y2 AND {_is_on_line(edge, x, y)}
            AND ({edge}.y1 < {edge}.y2 OR ({edge}.x1 <= {x} AND {x} <= {edge}.x2))"""

    def has_odd_multiplicity(endpoint: int) -> str:
        is_collinear = _is_on_line(
            "_edge", f"_other.x{endpoint}", f"_other.y{endpoint}"
        )
        extends_past_point = f"(_other.x{endpoint} <> {x} OR _other.y{endpoint} <> {y})"
        overlaps = f"{is_on_edge('_other')} AND {extends_past_point} AND {is_collinear}"
        return f"size(filter({tile}.edges, _other -> {overlaps})) % 2 = 1"

    on_boundary = f"{is_on_edge('_edge')} AND ({has_odd_multiplicity(1)} OR {has_odd_multiplicity(2)})"
    fallback_test = f"{is_enclosed(tile, x, y)} AND NOT exists({tile}.edges, _edge -> {on_boundary})"

    # Count crossings in one pass. The count is null only if the point lies on an edge's line.
    next_count = f"""CASE WHEN {y} < _edge.y1 OR {y} > _edge.y2 THEN _count
        WHEN {x} > _edge.x1 AND {x} > _edge.x2 THEN _count
        WHEN {x} < _edge.x1 AND {x} < _edge.x2 THEN _count + int({y} < _edge.y2)
        WHEN NOT {_is_on_line("_edge", x, y)}
        THEN _count + int({y} < _edge.y2 AND {_cross_product_sql("_edge", x, y)} > 0) END"""
    crossings = f"aggregate({tile}.edges, {_count_steps_above(tile, y)}, (_count, _edge) -> {next_count})"
    ray_test = f"coalesce({crossings} % 2 = 1, {fallback_test})"
    return f"IF({tile}.touched & {bit} = 0, {tile}.filled & {bit} <> 0, {ray_test})"
