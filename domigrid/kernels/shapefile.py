"""Parse shapefiles according to the ESRI Shapefile Technical Description (1998).

Files are read in chunks of records using the index offsets, and decoded one column at a time.
"""

import codecs
import re
import struct
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from domigrid.kernels.edges import cross, expand_ranges, to_list_array, group_offsets

DEFAULT_ENCODING = "iso-8859-1"
FILE_CODE = 9994
HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
DELETED_FLAG = ord("*")

# Shape types. The Z and M variants (type code + 10 and + 20) start with the same byte layout.
NULL_SHAPE = 0
POINT = 1
POLYLINE = 3
POLYGON = 5
MULTIPOINT = 8
SHAPE_TYPES = [
    NULL_SHAPE,
    *(kind + offset for kind in (1, 3, 5, 8) for offset in (0, 10, 20)),
]
_OGC_TYPES = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
]


class Records(NamedTuple):
    """Each record's shape type, and the record index, byte offset and vertex count of each path."""

    kind: np.ndarray
    record: np.ndarray
    start: np.ndarray
    n_vertices: np.ndarray
    data: bytes
    end: int


def _require(condition: bool | np.ndarray, message: str) -> None:
    if not np.all(condition):
        raise ValueError(message)


def parse_code_page(code_page: bytes) -> str:
    """Return the codec for a .cpg value, e.g. ``UTF-8``, ``ANSI 1252``, ``88591`` or ``65001``."""
    name = re.sub(
        r"(?i)^(ansi|oem)\s*(?=\d)", "", code_page.decode("utf-8-sig").strip()
    )
    name = re.sub(r"^(?:8859|2859)[-_]?(\d+)$", r"iso-8859-\1", name)
    return codecs.lookup(
        f"cp{name}" if name.isdigit() else name or DEFAULT_ENCODING
    ).name


def _read_declared_length(file: pa.NativeFile, extension: str) -> int:
    _require(file.size() >= HEADER_BYTES, f"the {extension} header is cut short")
    code, words = struct.unpack(">i20xI", file.read_at(28, 0))
    _require(
        code == FILE_CODE and 2 * words >= HEADER_BYTES,
        f"the {extension} header is not valid",
    )
    _require(
        2 * words <= file.size(),
        f"the {extension} file is shorter than its header says",
    )
    return 2 * words


def _read_dbf_header(dbf: pa.NativeFile) -> tuple[int, dict]:
    """Return the record count and the layout: header length, record length and fields."""
    data = dbf.read_at(min(2**16, dbf.size()), 0)
    n_records, header_bytes, record_bytes = struct.unpack_from("<4xIHH", data)
    is_complete = header_bytes + n_records * record_bytes <= dbf.size()
    _require(is_complete, "the .dbf file is shorter than its header says")
    fields = []
    for offset in range(32, header_bytes - 31, 32):
        if data[offset] == ord("\r"):
            break
        name, field_type, width = struct.unpack_from("11sc4xB", data, offset)
        name = name.split(b"\0")[0].decode(DEFAULT_ENCODING).strip().lower()
        fields.append(
            {"name": name, "type": field_type.decode(DEFAULT_ENCODING), "width": width}
        )
    _require(
        sum(f["width"] for f in fields) < record_bytes,
        "the .dbf fields overrun its records",
    )
    return n_records, {
        "header_bytes": header_bytes,
        "record_bytes": record_bytes,
        "fields": fields,
    }


def _read_dbf_records(dbf: pa.NativeFile, layout: dict, chunk: range) -> np.ndarray:
    width = layout["record_bytes"]
    data = dbf.read_at(len(chunk) * width, layout["header_bytes"] + chunk.start * width)
    return np.frombuffer(data, np.uint8).reshape(-1, width)


def _unpack_numbers(data: bytes, dtype: str, offsets: np.ndarray) -> np.ndarray:
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )[offsets]


def _read_shape_records(
    shp: pa.NativeFile, shx: pa.NativeFile, chunk: range
) -> Records:
    """Read and validate a chunk's records, treating each point of a multipoint as its own path."""
    offset = HEADER_BYTES + chunk.start * INDEX_ENTRY_BYTES
    index = np.frombuffer(shx.read_at(len(chunk) * INDEX_ENTRY_BYTES, offset), ">u4")
    start, length = 2 * index.astype(np.int64).reshape(-1, 2).T
    stop = start + 8 + length
    in_bounds = (start >= HEADER_BYTES) & (length >= 4) & (stop <= shp.size())
    _require(in_bounds, "the files' record counts differ")
    data = shp.read_at(stop.max() - start.min(), start.min())
    end = stop.max()
    start, stop = start - start.min(), stop - start.min()

    kind = _unpack_numbers(data, "<i4", start + 8)
    _require(np.isin(kind, SHAPE_TYPES), "a record has an unknown shape type")
    kind = kind % 10
    truncated_message = "a shape record is cut short"
    is_multi = kind == MULTIPOINT
    has_parts = np.isin(kind, (POLYLINE, POLYGON))
    vertex_offsets = start + np.select([is_multi, has_parts], [48, 52], 12)
    _require(vertex_offsets <= stop, truncated_message)
    n_paths = (kind == POINT).astype(np.int64)
    n_paths[is_multi | has_parts] = _unpack_numbers(
        data, "<u4", start[is_multi | has_parts] + 44
    )
    n_vertices = n_paths.copy()
    n_vertices[has_parts] = _unpack_numbers(data, "<u4", start[has_parts] + 48)
    vertex_offsets += 4 * n_paths * has_parts
    _require(vertex_offsets + 16 * n_vertices <= stop, truncated_message)

    record, first = expand_ranges(np.zeros_like(n_paths), n_paths)
    is_last = first + 1 == n_paths[record]
    is_part = has_parts[record]
    first[is_part] = _unpack_numbers(
        data, "<u4", (start[record] + 52 + 4 * first)[is_part]
    )
    sizes = np.where(is_last, n_vertices[record], np.roll(first, -1)) - first
    _require(sizes > 0, "a shape has an empty part")
    return Records(kind, record, vertex_offsets[record] + 16 * first, sizes, data, end)


def inspect_shapefile(
    files: dict[str, pa.NativeFile], records_per_chunk: int, points_only: bool
) -> dict:
    """Validate a shapefile and return its counts and layout, given open files by extension."""
    counts = np.zeros(3, np.int64)
    chunks = []
    end = HEADER_BYTES
    try:
        for extension in ("shp", "shx", "dbf"):
            _require(extension in files, f"the .{extension} file is missing")
            _require(files[extension].size() > 0, f"the .{extension} file is empty")
        encoding = parse_code_page(files["cpg"].read(64) if "cpg" in files else b"")
        n_records, layout = _read_dbf_header(files["dbf"])
        n_indexed = (
            _read_declared_length(files["shx"], ".shx") - HEADER_BYTES
        ) / INDEX_ENTRY_BYTES
        declared_end = _read_declared_length(files["shp"], ".shp")
        _require(n_indexed == n_records, "the files' record counts differ")
        for first in range(0, n_records, records_per_chunk):
            chunk = range(first, min(first + records_per_chunk, n_records))
            chunks.append((chunk.start, chunk.stop, counts[0]))
            rows = _read_dbf_records(files["dbf"], layout, chunk)
            rows.tobytes().decode(encoding)
            active, shapes = rows[:, 0] != DELETED_FLAG, _read_shape_records(
                files["shp"], files["shx"], chunk
            )
            n_vertices = np.bincount(shapes.record, shapes.n_vertices, len(chunk))
            _require(
                not points_only or n_vertices[active] <= 1,
                "a shape is not a single point",
            )
            counts += (
                active.sum(),
                (~active).sum(),
                (active & (shapes.kind == NULL_SHAPE)).sum(),
            )
            end = max(end, shapes.end)
        _require(end == declared_end, "the files' record counts differ")
    except (ValueError, LookupError, struct.error) as error:
        return {"error": str(error), "n_rows": 0, "n_deleted": 0, "n_null_shapes": 0}
    totals = dict(zip(("n_rows", "n_deleted", "n_null_shapes"), counts))
    return {**totals, **layout, "encoding": encoding, "chunks": chunks}


def _assign_holes_to_shells(rings: list[np.ndarray]) -> list[int]:
    """Map each counter-clockwise ring to its smallest enclosing clockwise ring, else the first."""
    area = [cross(ring[:-1] - ring[0], ring[1:] - ring[0]).sum() for ring in rings]
    shells = [n for n in range(len(rings)) if area[n] <= 0] or range(len(rings))

    def encloses(shell: int, hole: int) -> bool:
        ring = rings[shell] - rings[hole][:2].mean()
        a, b = ring[:-1], ring[1:]
        return (
            np.sum(((a.imag > 0) != (b.imag > 0)) & ((cross(a, b) > 0) == (b.imag > 0)))
            % 2
            == 1
        )

    shell_of_ring = list(range(len(rings)))
    for hole in set(shell_of_ring) - set(shells):
        enclosing = (
            shell
            for shell in shells
            if -area[shell] > area[hole] and encloses(shell, hole)
        )
        shell_of_ring[hole] = max(enclosing, key=area.__getitem__, default=shells[0])
    return shell_of_ring


def _decode_geometries(shapes: Records) -> pa.StructArray:
    """Decode each record's OGC type and parts. Vectorised except for multi-ring polygons."""
    path, vertex_index = expand_ranges(
        np.zeros_like(shapes.n_vertices), shapes.n_vertices
    )
    points = _unpack_numbers(
        shapes.data, "<c16", shapes.start[path] + 16 * vertex_index
    )
    n_records = len(shapes.kind)
    path_ids = np.arange(len(shapes.record))
    first_path = group_offsets(shapes.record, n_records)
    first_point = group_offsets(path, len(path_ids))
    shell = path_ids.copy()
    for record in np.flatnonzero((shapes.kind == POLYGON) & (np.diff(first_path) > 1)):
        paths = path_ids[first_path[record] : first_path[record + 1]]
        shell[paths] = paths[
            _assign_holes_to_shells(
                [points[first_point[n] : first_point[n + 1]] for n in paths]
            )
        ]

    order = np.lexsort((shell != path_ids, shell))
    is_part_start = shell[order] == order
    vertices = pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])
    rings = to_list_array(
        to_list_array(vertices, path, len(path_ids)).take(order),
        np.cumsum(is_part_start) - 1,
        0,
    )
    dimension = np.select(
        [shapes.kind == POLYLINE, shapes.kind == POLYGON], [1, 2]
    ).astype(np.int32)
    record = shapes.record[order[is_part_start]]
    parts = pa.StructArray.from_arrays([dimension[record], rings], ["dim", "rings"])
    is_multi = (shapes.kind == MULTIPOINT) | (
        np.bincount(record, minlength=n_records) != 1
    )
    columns = [
        pa.array(_OGC_TYPES).take(dimension + 3 * is_multi),
        to_list_array(parts, record, n_records),
    ]
    is_null = pa.array(shapes.kind == NULL_SHAPE)
    return pa.StructArray.from_arrays(columns, ["kind", "parts"], mask=is_null)


def _decode_attributes(rows: np.ndarray, layout: dict) -> pa.MapArray:
    """Return each row's non-blank fields as a map, decoding distinct values once per chunk."""
    spans = pairwise(
        accumulate((field["width"] for field in layout["fields"]), initial=1)
    )
    spans = {
        field["name"]: span
        for field, span in zip(layout["fields"], spans)
        if field["width"]
    }
    texts, codes = [], np.zeros((len(rows), len(spans)), np.int64)
    for column, (start, stop) in enumerate(spans.values()):
        cells = np.ascontiguousarray(rows[:, start:stop])
        raw_values = pa.Array.from_buffers(
            pa.binary(stop - start), len(rows), [None, pa.py_buffer(cells)]
        )
        encoded = raw_values.dictionary_encode()
        codes[:, column] = len(texts) + encoded.indices.to_numpy()
        texts += [value.strip(b" \0") for value in encoded.dictionary.to_pylist()]
    values = pa.array(
        [text.decode(layout["encoding"], "replace") for text in texts], pa.string()
    )
    row, column = np.nonzero(np.array([*map(bool, texts)], bool)[codes])
    names = pa.array(list(spans), pa.string()).take(column)
    offsets = pa.array(group_offsets(row, len(rows)), pa.int32())
    return pa.MapArray.from_arrays(offsets, names, values.take(codes[row, column]))


def decode(files: dict[str, pa.NativeFile], chunk: dict) -> pa.RecordBatch:
    """Decode the non-deleted records of a chunk, using its layout from ``inspect_shapefile``."""
    records = range(chunk["first_record"], chunk["next_record"])
    rows = _read_dbf_records(files["dbf"], chunk, records)
    active = np.flatnonzero(rows[:, 0] != DELETED_FLAG)
    return pa.record_batch(
        {
            "record_no": records.start + active + 1,
            "row_no": chunk["rows_before"] + np.arange(len(active)) + 1,
            "attributes": _decode_attributes(rows[active], chunk),
            "shape": _decode_geometries(
                _read_shape_records(files["shp"], files["shx"], records)
            ).take(active),
        }
    )
