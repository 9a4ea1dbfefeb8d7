"""Construct, measure and serialise points and polygon shapes stored as plain nested columns.

A point is ``struct<srid, x, y>``. A shape is ``struct<srid, kind, polygons>``, where a polygon's
first ring is its shell and each ring repeats its first vertex. ``x`` is easting or longitude.
"""

from collections.abc import Callable

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
POLYGONS_TYPE = f"array<struct<rings:{RINGS_TYPE}>>"
POINT_TYPE = "struct<srid:int,x:double,y:double>"
SHAPE_TYPE = f"struct<srid:int,kind:string,polygons:{POLYGONS_TYPE}>"

# Typed nulls keep all fields nullable, which is required to read a null geometry as Arrow.
NULL_POINT = f"CAST(NULL AS {POINT_TYPE})"
NULL_SHAPE = f"CAST(NULL AS {SHAPE_TYPE})"
EMPTY_POLYGONS = f"CAST(array() AS {POLYGONS_TYPE})"


def point(x: str, y: str, srid: int | str) -> str:
    """Build a point, or return null if either coordinate is null."""
    fields = f"'srid', {srid}, 'x', {x}, 'y', {y}"
    return f"IF({x} IS NULL OR {y} IS NULL, {NULL_POINT}, named_struct({fields}))"


def multipolygon(polygons: str, srid: int | str) -> str:
    """Build a shape from an array of polygons, or return null if the SRID is null."""
    fields = f"'srid', {srid}, 'kind', 'MULTIPOLYGON', 'polygons', {polygons}"
    return f"IF({srid} IS NULL, {NULL_SHAPE}, named_struct({fields}))"


def make_polygon(*corners: tuple[str, str]) -> str:
    """Build a single-polygon array from the (x, y) corners of its shell."""
    ring = ", ".join(
        f"named_struct('x', {x}, 'y', {y})" for x, y in (*corners, corners[0])
    )
    return f"array(named_struct('rings', array(array({ring}))))"


def make_rectangle(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Build a single-polygon array holding an axis-aligned rectangle."""
    return make_polygon((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def has_polygons(shape: str) -> str:
    """Check whether a shape is non-empty; return null for a null shape."""
    return f"array_size({shape}.polygons) > 0"


def fingerprint(shape: str) -> str:
    """Return a 96-bit content hash, which is a much cheaper grouping key than the shape itself."""
    content = f"{shape}.srid, {shape}.polygons"
    return f"concat(hex(xxhash64({content})), '-', hex(hash({content})))"


def rings(shape: str) -> str:
    """Return all shells and holes as a flat array."""
    return f"flatten({shape}.polygons.rings)"


def vertices(shape: str) -> str:
    """Return all vertices as a flat array, including each ring's closing vertex."""
    return f"flatten({rings(shape)})"


def n_parts(shape: str) -> str:
    return f"array_size({shape}.polygons)"


def n_holes(shape: str) -> str:
    return f"array_size({rings(shape)}) - {n_parts(shape)}"


def n_vertices(shape: str) -> str:
    return f"array_size({vertices(shape)})"


def bounds(points: str) -> dict[str, str]:
    """Return ``xmin``, ``ymin``, ``xmax`` and ``ymax`` of a vertex array; null if it is empty."""
    return {
        f"{axis}{agg}": f"array_{agg}({points}.{axis})"
        for agg in ("min", "max")
        for axis in "xy"
    }


def total(values: str) -> str:
    """Sum an array of doubles, skipping nulls."""
    return f"aggregate({values}, 0D, (_sum, _term) -> _sum + coalesce(_term, 0D))"


def _sum_over_edges(ring: str, term: str) -> str:
    return total(
        f"zip_with({ring}, slice({ring}, 2, size({ring})), (_a, _b) -> {term})"
    )


def signed_area(ring: str) -> str:
    """Compute a ring's signed area, positive for counter-clockwise orientation.

    Coordinates are taken relative to the first vertex to avoid losing precision on large values.
    """
    return _sum_over_edges(ring, f"(_b.y - _a.y) * (_a.x + _b.x - 2 * {ring}[0].x) / 2")


def polygon_area(polygon: str, ring_area: Callable[[str], str] = signed_area) -> str:
    """Compute a polygon's shell area minus its hole areas, regardless of ring orientation."""
    term = f"IF(_index = 0, 1, -1) * abs({ring_area('_ring')})"
    return total(f"transform({polygon}.rings, (_ring, _index) -> {term})")


def area(shape: str) -> str:
    """Compute the planar area in square units of the shape's CRS."""
    return total(f"transform({shape}.polygons, _polygon -> {polygon_area('_polygon')})")


def area_within_bbox(shape: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Compute a valid shape's area inside a bounding box without building the clipped geometry.

    Upward edges add the area of the box to their west, and downward edges subtract it.
    """
    width = f"({xmax} - ({xmin}))"
    y1, y2 = (f"least(greatest({end}.y, {ymin}), {ymax})" for end in ("_a", "_b"))
    x1, x2 = (
        f"(_a.x - ({xmin}) + (_b.x - _a.x) * ({y} - _a.y) / (_b.y - _a.y))"
        for y in (y1, y2)
    )
    clamped_x1, clamped_x2 = (f"least(greatest({x}, 0D), {width})" for x in (x1, x2))
    inside_term = f"({clamped_x2} - {clamped_x1}) * ({clamped_x1} + {clamped_x2}) / 2"
    east_term = f"(greatest({x2}, {width}) - greatest({x1}, {width})) * {width}"
    mean_width = f"IF({clamped_x1} = {clamped_x2}, {clamped_x1}, ({inside_term} + {east_term}) / ({x2} - {x1}))"
    edge_area = f"""CASE WHEN _b IS NULL THEN 0D
        WHEN least(_a.x, _b.x) >= {xmin} AND greatest(_a.x, _b.x) <= {xmax}
            AND least(_a.y, _b.y) >= {ymin} AND greatest(_a.y, _b.y) <= {ymax}
        THEN (_b.y - _a.y) * ((_a.x - ({xmin})) + (_b.x - ({xmin}))) / 2
        WHEN {y1} = {y2} THEN 0D ELSE ({y2} - {y1}) * {mean_width} END"""
    clipped_area = polygon_area(
        "_polygon", lambda ring: _sum_over_edges(ring, edge_area)
    )
    return total(f"transform({shape}.polygons, _polygon -> {clipped_area})")


def length(paths: str) -> str:
    """Compute the total length of an array of rings or lines."""
    edge_length = "hypot(_b.x - _a.x, _b.y - _a.y)"
    return total(
        f"transform({paths}, _ring -> {_sum_over_edges('_ring', edge_length)})"
    )


def centroid(shape: str) -> dict[str, str]:
    """Return the centroid's ``x`` and ``y``; both are null if the shape has no area."""
    origin = f"{shape}.polygons[0].rings[0][0]"
    a, b = (
        {axis: f"({end}.{axis} - {origin}.{axis})" for axis in "xy"}
        for end in ("_a", "_b")
    )
    cross_product = f"({a['x']} * {b['y']} - {b['x']} * {a['y']})"
    sign = f"IF(_index = 0, 1, -1) * sign({signed_area('_ring')})"

    def compute_coordinate(axis: str) -> str:
        ring_moment = _sum_over_edges(
            "_ring", f"({a[axis]} + {b[axis]}) * {cross_product} / 6"
        )
        signed_moments = (
            f"transform(_polygon.rings, (_ring, _index) -> {sign} * {ring_moment})"
        )
        moment = total(
            f"flatten(transform({shape}.polygons, _polygon -> {signed_moments}))"
        )
        coordinate = f"{origin}.{axis} + try_divide({moment}, {area(shape)})"
        return f"IF({has_polygons(shape)}, {coordinate}, NULL)"

    return {axis: compute_coordinate(axis) for axis in "xy"}


def map_rings(shape: str, func: Callable[[str, str], str]) -> str:
    """Apply ``func(ring, index within its polygon)`` to each ring and return the polygons."""
    mapped_rings = f"transform(_each.rings, (_old, _place) -> {func('_old', '_place')})"
    return (
        f"transform({shape}.polygons, _each -> named_struct('rings', {mapped_rings}))"
    )


def to_wkt(shape: str) -> str:
    """Serialise a shape as multipolygon WKT with round-trip double precision."""

    def format_list(items: str, item_var: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({items}, {item_var} -> {item_expr}), ','), ')')"

    ring = format_list(
        "_ring", "_vertex", "concat(string(_vertex.x), ' ', string(_vertex.y))"
    )
    body = format_list(
        f"{shape}.polygons", "_polygon", format_list("_polygon.rings", "_ring", ring)
    )
    return f"concat('MULTIPOLYGON', IF({n_parts(shape)} = 0, ' EMPTY', {body}))"


def to_geojson(shape: str) -> str:
    """Serialise a shape as a GeoJSON MultiPolygon.

    Shells are oriented counter-clockwise and holes clockwise, as RFC 7946 requires.
    """
    oriented_ring = (
        f"IF(({signed_area('_ring')} > 0) = (_index = 0), _ring, reverse(_ring))"
    )
    ring = f"transform({oriented_ring}, _vertex -> array(_vertex.x, _vertex.y))"
    polygon = f"transform(_polygon.rings, (_ring, _index) -> {ring})"
    coordinates = f"to_json(transform({shape}.polygons, _polygon -> {polygon}))"
    return f"""concat('{{"type":"MultiPolygon","coordinates":', {coordinates}, '}}')"""
