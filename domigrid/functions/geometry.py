"""Expressions for geometries of any type, stored as ``struct<srid, kind, parts>``.

``kind`` is the top-level OGC type. ``parts`` is the flattened list of its non-empty points, lines
and polygons, each with its dimension and vertex lists.
"""

from domigrid.functions import shapes

PARTS_TYPE = f"array<struct<dim:int,rings:{shapes.RINGS_TYPE}>>"
NULL_GEOMETRY = f"CAST(NULL AS struct<srid:int,kind:string,parts:{PARTS_TYPE}>)"
POINTS, LINES, POLYGONS = range(3)

# The first five bytes of a WKB point, in little-endian and in big-endian order.
WKB_POINT_HEADERS = ("0101000000", "0000000001")


def filter_parts_by_dimension(geometry: str, dimension: int) -> str:
    """Return the parts with the given dimension."""
    return f"filter({geometry}.parts, _part -> _part.dim = {dimension})"


def extract_paths(geometry: str) -> str:
    """Return the vertex lists of all parts."""
    return f"flatten({geometry}.parts.rings)"


def vertices(geometry: str) -> str:
    """Return all vertices as a flat array."""
    return f"flatten({extract_paths(geometry)})"


def n_vertices(geometry: str) -> str:
    return f"array_size({vertices(geometry)})"


def first_vertex(geometry: str) -> str:
    """Return the first vertex, or null for an empty geometry."""
    return f"get({vertices(geometry)}, 0)"


def promote_to_multi(geometry: str) -> str:
    """Promote a single-part geometry to its multi-part type."""
    is_single = f"{geometry}.kind IN ('POINT', 'LINESTRING', 'POLYGON')"
    fields = f"'srid', {geometry}.srid, 'kind', 'MULTI' || {geometry}.kind, 'parts', {geometry}.parts"
    return f"IF({is_single}, named_struct({fields}), {geometry})"


def keep_polygon_parts(geometry: str) -> str:
    """Extract the polygon parts as a multipolygon, which is empty (not null) if there are none."""
    polygons = f"transform({filter_parts_by_dimension(geometry, POLYGONS)}, _part -> struct(_part.rings AS rings))"
    return shapes.multipolygon(polygons, f"{geometry}.srid")


def as_point(geometry: str) -> str:
    """Convert a point or single-member multipoint to a point struct.

    Returns null for an empty geometry and raises if there is more than one vertex.
    """
    vertex = first_vertex(geometry)
    point = shapes.point(f"{vertex}.x", f"{vertex}.y", f"{geometry}.srid")
    error = f"raise_error(concat('Expected one point, not a larger ', {geometry}.kind))"
    return f"IF({n_vertices(geometry)} > 1, {error}, {point})"


def parse_wkb_point(wkb: str) -> str:
    """Parse a complete, non-empty WKB point of either byte order to ``array(x, y)``, else null."""
    raw_hex = f"hex(substring({wkb}, _at, 8))"
    swapped_hex = f"regexp_replace({raw_hex}, '{'(..)' * 8}', '$8$7$6$5$4$3$2$1')"
    big_endian_hex = f"IF(substring({wkb}, 1, 1) = X'01', {swapped_hex}, {raw_hex})"
    bit_patterns = (
        f"transform(array(6, 14), _at -> bigint(conv({big_endian_hex}, 16, -10)))"
    )
    # IEEE 754 double: a sign bit, 11 exponent bits (all ones if not finite) and 52 fraction bits.
    exponent = "(shiftright(_bits, 52) & 2047)"
    significand = f"((_bits & {2**52 - 1}) + IF({exponent} = 0, 0, {2**52}))"
    value = f"IF(_bits < 0, -1D, 1D) * {significand} * pow(2, greatest({exponent}, 1) - 1075)"
    append_if_finite = f"IF({exponent} = 2047, NULL, concat(_xy, array({value})))"
    decoded = f"aggregate({bit_patterns}, CAST(array() AS array<double>), (_xy, _bits) -> {append_if_finite})"
    is_point = (
        f"length({wkb}) = 21 AND hex(substring({wkb}, 1, 5)) IN {WKB_POINT_HEADERS}"
    )
    return f"IF({is_point}, {decoded}, NULL)"
