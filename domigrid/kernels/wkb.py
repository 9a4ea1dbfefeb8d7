"""Convert 2D WKB of any geometry type and byte order to WKT or GeoJSON, and to and from shapes."""

import io
import json
import math
import struct
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from domigrid.kernels.edges import Polygons, group_offsets

# Geometry types keyed by WKB type code.
GEOMETRY_TYPES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}
_POLYGON, _MULTIPOLYGON = (struct.pack("<BI", 1, code) for code in (3, 6))
_RINGS_TYPE = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
_POLYGONS_TYPE = pa.list_(pa.struct({"rings": _RINGS_TYPE}))
_SHAPE_TYPE = pa.struct(
    {"srid": pa.int32(), "kind": pa.string(), "polygons": _POLYGONS_TYPE}
)


def _read(stream: io.BytesIO) -> dict:
    """Read the next geometry from a WKB stream as a GeoJSON object."""
    byte_order = {b"\x00": ">", b"\x01": "<"}[stream.read(1)]

    def read_uint32() -> int:
        return struct.unpack(f"{byte_order}I", stream.read(4))[0]

    def read_position(allow_empty: bool = False) -> tuple:
        x, y = struct.unpack(f"{byte_order}dd", stream.read(16))
        if allow_empty and math.isnan(x) and math.isnan(y):
            return ()
        if not (math.isfinite(x) and math.isfinite(y)):
            raise ValueError("coordinate is not finite")
        return x, y

    def read_path() -> list:
        return [read_position() for _ in range(read_uint32())]

    kind = GEOMETRY_TYPES[read_uint32()]
    if kind == "Point":
        return {"type": kind, "coordinates": read_position(allow_empty=True)}
    if kind == "LineString":
        return {"type": kind, "coordinates": read_path()}
    if kind == "Polygon":
        return {
            "type": kind,
            "coordinates": [read_path() for _ in range(read_uint32())],
        }
    members = [_read(stream) for _ in range(read_uint32())]
    if kind == "GeometryCollection":
        return {"type": kind, "geometries": members}
    if any(f"Multi{member['type']}" != kind for member in members):
        raise ValueError(f"{kind} has a member of another kind")
    return {"type": kind, "coordinates": [member["coordinates"] for member in members]}


def _format_wkt_coordinates(items: list | tuple | dict, bare_positions: bool) -> str:
    if isinstance(items, dict):
        return as_wkt(items)
    if not items:
        return "EMPTY"
    if isinstance(items, tuple):
        return ("{!r} {!r}" if bare_positions else "({!r} {!r})").format(*items)
    return (
        f"({','.join(_format_wkt_coordinates(item, bare_positions) for item in items)})"
    )


def as_wkt(geometry: dict) -> str:
    content = geometry.get("geometries", geometry.get("coordinates"))
    return f"{geometry['type'].upper()} {_format_wkt_coordinates(content, 'Point' not in geometry['type'])}"


def as_geojson(geometry: dict) -> str:
    return json.dumps(geometry)


def convert_wkb_batch(values: pa.Array, formatter: Callable[[dict], str]) -> pa.Array:
    """Convert each WKB value to text with ``formatter``, or null if it cannot be fully parsed."""

    def convert(wkb: bytes) -> str | None:
        stream = io.BytesIO(wkb)
        try:
            geometry = _read(stream)
            return None if stream.read(1) else formatter(geometry)
        except (KeyError, ValueError, RecursionError, struct.error):
            return None

    texts = pa.array(
        [convert(wkb) for wkb in values.drop_null().to_pylist()], pa.string()
    )
    return pc.replace_with_mask(
        pa.nulls(len(values), pa.string()), values.is_valid(), texts
    )


def write_shapes(kinds: pa.Array, polygons: pa.ListArray) -> pa.Array:
    """Encode each shape as little-endian WKB, copying vertices one ring at a time."""
    shapes = Polygons.from_arrow(polygons)

    def pack_groups(
        items: list[bytes] | np.ndarray, group: np.ndarray, n_groups: int
    ) -> list[bytes]:
        join = np.ndarray.tobytes if isinstance(items, np.ndarray) else b"".join
        spans = pairwise(group_offsets(group, n_groups).tolist())
        return [
            struct.pack("<I", stop - start) + join(items[start:stop])
            for start, stop in spans
        ]

    rings = pack_groups(shapes.points, shapes.ring, len(shapes.part))
    parts = [
        _POLYGON + body for body in pack_groups(rings, shapes.part, len(shapes.row))
    ]
    encoded = []
    for kind, body in zip(
        kinds.to_pylist(), pack_groups(parts, shapes.row, shapes.n_rows)
    ):
        polygon_wkb = body[4:] or _POLYGON + body
        is_single = kind == "POLYGON" and struct.unpack_from("<I", body)[0] <= 1
        encoded.append(kind and (polygon_wkb if is_single else _MULTIPOLYGON + body))
    return pa.array(encoded, pa.binary())


def read_shapes(values: pa.Array, srids: pa.Array) -> pa.Array:
    """Decode WKB polygons and multipolygons as shapes, raising ``ValueError`` for other types."""

    def read_shape(wkb: bytes, srid: int) -> tuple:
        kind, content = _read(io.BytesIO(wkb)).values()
        if kind not in ("Polygon", "MultiPolygon"):
            raise ValueError(f"Expected a polygon, not a {kind}")
        parts = [content] if kind == "Polygon" and content else content
        return srid, kind.upper(), [(rings,) for rings in parts]

    rows = zip(values.to_pylist(), srids.to_pylist())
    return pa.array([wkb and read_shape(wkb, srid) for wkb, srid in rows], _SHAPE_TYPE)
