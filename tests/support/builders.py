"""Test data builders for points, shapes, shapefiles, ZIP archives, WKB and table directories."""

import io
import random
import struct
import uuid
import zipfile
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions.shapes import POINT_TYPE, SHAPE_TYPE
from domigrid.sources.tables import SCHEMAS

POINT = 1
POLYLINE = 3
POLYGON = 5
MULTIPOINT = 8
POINT_Z = 11


def ring(*ordinates: float) -> list[tuple]:
    """Build a closed ring from a flat sequence of ordinates: x, y, x, y, ..."""
    vertices = [(float(x), float(y)) for x, y in zip(ordinates[::2], ordinates[1::2])]
    return [*vertices, vertices[0]]


def box(xmin: float, ymin: float, xmax: float, ymax: float) -> list[tuple]:
    """Build a clockwise ring from a bounding box."""
    return ring(xmin, ymin, xmin, ymax, xmax, ymax, xmax, ymin)


def shape(*polygons: list, srid: int = 6362) -> dict:
    parts = [
        {"rings": [[{"x": x, "y": y} for x, y in r] for r in rings]}
        for rings in polygons
    ]
    return {
        "srid": srid,
        "kind": "POLYGON" if len(parts) == 1 else "MULTIPOLYGON",
        "polygons": parts,
    }


def point(x: float, y: float, srid: int = 6362) -> dict:
    return {"srid": srid, "x": float(x), "y": float(y)}


def random_degenerate_polygons(
    rng: random.Random, grid_size: int = 6, step: int = 1, shift: tuple = (0, 0)
) -> list:
    """Generate random polygons on a coarse grid, so edges often cross, touch or overlap."""

    def make_ring() -> list:
        vertex_indices = range(rng.randint(3, 6))
        return ring(
            *(
                rng.randrange(grid_size) * step + offset
                for _ in vertex_indices
                for offset in shift
            )
        )

    return [
        [make_ring() for _ in range(rng.randint(1, 2))]
        for _ in range(rng.randint(1, 2))
    ]


def layer(spark: SparkSession, shapes: list, id_col: str = "gid") -> DataFrame:
    """Create a DataFrame of shapes with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(shapes)), f"{id_col} bigint, geom {SHAPE_TYPE}"
    )


def points(
    spark: SparkSession, positions: list, id_col: str = "gid", srid: int = 6362
) -> DataFrame:
    """Create a DataFrame of nullable points with sequential IDs starting at 0."""
    rows = [
        (row_id, coords and point(*coords, srid))
        for row_id, coords in enumerate(positions)
    ]
    return spark.createDataFrame(rows, f"{id_col} bigint, geom {POINT_TYPE}")


def add_rows(spark: SparkSession, data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to an input table as a single Parquet file; omitted columns are null."""
    df = spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1)
    df.write.mode("append").parquet(str(data_dir / f"{table}.parquet"))


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def embedded_database() -> str:
    """Return the JDBC URL of a new in-memory Derby database in the Spark session's JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def make_zip(files: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in files.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def wkb(type_code: int, content, byte_order: str = "<") -> bytes:
    """Encode a position, or a list of positions, rings or encoded member geometries, as WKB."""

    def encode_body(item) -> bytes:
        if isinstance(item, list):
            return struct.pack(f"{byte_order}I", len(item)) + b"".join(
                map(encode_body, item)
            )
        return (
            item if isinstance(item, bytes) else struct.pack(f"{byte_order}dd", *item)
        )

    return struct.pack(f"{byte_order}BI", byte_order == "<", type_code) + encode_body(
        content
    )


def _shape_record(kind: int, parts: list | None) -> bytes:
    if parts is None:
        return struct.pack("<i", 0)
    vertices = b"".join(
        struct.pack("<2d", *vertex) for part in parts for vertex in part
    )
    if kind in (POINT, POINT_Z):
        return struct.pack("<i", kind) + vertices + bytes(16 * (kind == POINT_Z))
    *part_offsets, n_points = accumulate(map(len, parts), initial=0)
    header_fields = (
        [n_points] if kind == MULTIPOINT else [len(parts), n_points, *part_offsets]
    )
    return struct.pack(f"<i32x{len(header_fields)}i", kind, *header_fields) + vertices


def shapefile(
    stem: str,
    kind: int,
    fields: dict[str, str],
    records: list[tuple[dict, list | None]],
    deleted: tuple[int, ...] = (),
    encoding: str | None = None,
) -> dict[str, bytes]:
    """Build a shapefile's component files from typed fields and (attributes, parts) records.

    Record numbers, including those in `deleted`, start at 1.
    """
    field_width, shp, shx, dbf = 40, b"", b"", b""
    for record_number, (attributes, parts) in enumerate(records, 1):
        record = _shape_record(kind, parts)
        shx += struct.pack(">2i", 50 + len(shp) // 2, len(record) // 2)
        shp += struct.pack(">2i", record_number, len(record) // 2) + record
        values = ((attributes.get(name.lower()) or "") for name in fields)
        dbf += b"*" if record_number in deleted else b" "
        dbf += b"".join(
            value.encode(encoding or "latin-1", "ignore").ljust(field_width)
            for value in values
        )

    def with_header(body: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<2i64x", 1000, kind)
            + body
        )

    dbf_header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    dbf_header += b"".join(
        struct.pack("11sc4xB15x", n.encode(), t.encode(), field_width)
        for n, t in fields.items()
    )
    files = {
        "shp": with_header(shp),
        "shx": with_header(shx),
        "dbf": dbf_header + b"\r" + dbf,
    }
    files |= {"cpg": encoding.encode()} if encoding else {}
    return {f"{stem}.{extension}": content for extension, content in files.items()}
