"""Reference implementations of the archive and shapefile jobs."""

import hashlib
import io
import re
import struct
import zipfile
from functools import cached_property

from tests.brute_force.basics import (
    Tables,
    bounds,
    flat,
    group_by,
    length,
    select_fields,
    signed_area,
)

ADDRESS_FIELDS = "cvegeo tipovial nomvial numext nomasen cp"
LAYERS = {"ne": "direccion", "v": "vial", "m": "manzana", "as": "asentamiento"}


def unzip(content: bytes, path_parts: tuple = ()) -> list[tuple]:
    """Return (path parts, status, bytes) for a ZIP archive and its members, recursively."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (e.filename, archive.read(e)) for e in archive.infolist() if not e.is_dir()
        ]
    except zipfile.BadZipFile:
        return [(path_parts, "unreadable", content)]
    entries = [(path_parts, "opened", content)]
    for name, data in members:
        if name.endswith(".zip") and len(path_parts) < 2:
            entries += unzip(data, (*path_parts, name))
        else:
            entries.append(
                (
                    (*path_parts, name),
                    "too_deep" if name.endswith(".zip") else "file",
                    data,
                )
            )
    return entries


def stage(archives: list[dict]) -> dict[str, dict]:
    members = [
        (a["file_name"], "!".join(p), p, d)
        for a in archives
        for p, _, d in unzip(a["content"])
    ]
    staged_files = {}
    for archive, _, path_parts, data in sorted(members, key=lambda member: member[:2]):
        name = path_parts[-1].split("/")[-1] if path_parts else ""
        if match := re.fullmatch(r"(.*)\.(shp|shx|dbf|prj|cpg|shp\.xml)", name):
            layer = next(
                (LAYERS[suffix] for suffix in LAYERS if match[1].endswith(suffix)), None
            )
            staged_files[name] = {"archive": archive, "layer": layer, "content": data}
    return staged_files


def _shape(shp: bytes, offset: int) -> tuple[int, list] | None:
    def read_points(start: int, count: int) -> list:
        return [struct.unpack_from("<2d", shp, start + 16 * n) for n in range(count)]

    shape_type = struct.unpack_from("<i", shp, offset)[0] % 10
    if shape_type in (0, 1):
        return (shape_type, [read_points(offset + 4, 1)]) if shape_type else None
    if shape_type == 8:
        return shape_type, [
            [p]
            for p in read_points(
                offset + 40, struct.unpack_from("<i", shp, offset + 36)[0]
            )
        ]
    n_parts, count = struct.unpack_from("<2i", shp, offset + 36)
    starts = [*struct.unpack_from(f"<{n_parts}i", shp, offset + 44), count]
    vertices = read_points(offset + 44 + 4 * n_parts, count)
    return shape_type, [vertices[a:b] for a, b in zip(starts, starts[1:])]


def read_shapefile(name: str, files: dict[str, dict]) -> dict | None:
    """Read a shapefile's field types, non-deleted records and deleted count via its .shx index."""
    extensions = ("shp", "shx", "dbf", "cpg")
    shp, shx, dbf, cpg = (
        files.get(name[:-3] + ext, {}).get("content", b"") for ext in extensions
    )
    if min(len(shp), len(shx)) < 100 or len(dbf) < 32:
        return None
    count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    is_truncated = any(
        2 * int.from_bytes(data[24:28], "big") > len(data) for data in (shp, shx)
    )
    if (
        is_truncated
        or header_size + count * record_size > len(dbf)
        or len(shx) != 100 + 8 * count
    ):
        return None
    fields = [dbf[offset : offset + 32] for offset in range(32, header_size - 1, 32)]
    types = {
        field[:11].rstrip(b"\0").decode().lower(): chr(field[11]) for field in fields
    }
    records = []
    for n in range(count):
        row = io.BytesIO(dbf[header_size + n * record_size :][:record_size])
        if row.read(1) != b"*":
            texts = (
                row.read(f[16]).decode(cpg.decode() or "latin-1").strip(" ")
                for f in fields
            )
            shape = _shape(shp, 2 * struct.unpack_from(">i", shx, 100 + 8 * n)[0] + 8)
            values = {field: text or None for field, text in zip(types, texts)}
            records.append(
                {**values, "source_file": name, "record_no": n + 1, "shape": shape}
            )
    return {"types": types, "records": records, "n_deleted": count - len(records)}


def read_all(files: dict[str, dict]) -> dict[str, dict | None]:
    return {
        name: read_shapefile(name, files)
        for name in sorted(files)
        if name.endswith(".shp")
    }


def assign_gids(shapefiles) -> list[dict]:
    records = flat(shapefile["records"] for shapefile in shapefiles if shapefile)
    return [{**record, "gid": gid} for gid, record in enumerate(records, 1)]


def position(record: dict) -> tuple | None:
    return record["shape"][1][0][0] if record["shape"] else None


def ring_counts(rings: list) -> tuple:
    n_holes = sum(signed_area(ring) > 0 for ring in rings)
    return len(rings) - n_holes, n_holes, len(flat(rings))


def _address_row(record: dict) -> tuple:
    return (
        *select_fields(record, f"gid source_file record_no {ADDRESS_FIELDS}"),
        *(position(record) or [None] * 2),
    )


class FileJobs(Tables):
    @cached_property
    def staged(self) -> dict:
        return stage(
            [
                a
                for a in self.table("address_archives")
                if a["file_name"].endswith("_s.zip")
            ]
        )

    @cached_property
    def archived(self) -> dict:
        return read_all(self.staged)

    @cached_property
    def downloaded(self) -> dict:
        return read_all({file["path"]: file for file in self.table("shape_files")})

    @cached_property
    def official(self) -> dict[str, list]:
        shapefiles = read_all(stage(self.table("boundary_archives")))
        return {
            "estado": assign_gids([shapefiles.get("00ent.shp")]),
            "municipio": assign_gids([shapefiles.get("00mun.shp")]),
        }

    @cached_property
    def address_files(self) -> dict:
        names = [
            name for name in self.archived if self.staged[name]["layer"] == "direccion"
        ]
        names.sort(
            key=lambda name: re.sub("[0-9]+", lambda match: match[0].zfill(40), name)
        )
        return {name: self.archived[name] for name in names}

    @cached_property
    def model_types(self) -> dict:
        return next((file["types"] for file in self.address_files.values() if file), {})

    @cached_property
    def delivered_addresses(self) -> list[dict]:
        null_fields = dict.fromkeys(set(ADDRESS_FIELDS.split()) - set(self.model_types))
        return [
            record | null_fields for record in assign_gids(self.address_files.values())
        ]

    def in_folder(self, folder: str) -> list[dict]:
        return assign_gids(
            f for name, f in self.downloaded.items() if name.startswith(f"{folder}/")
        )

    def in_layer(self, layer: str) -> list[dict]:
        return assign_gids(
            f
            for name, f in self.archived.items()
            if self.staged[name]["layer"] == layer
        )

    def list_archive_members(self):
        for archive in self.table("address_archives"):
            for path_parts, status, data in unzip(archive["content"]):
                yield archive["file_name"], "!".join(path_parts), len(path_parts), len(
                    data
                ), status

    def stage_address_archives(self):
        for name, file in self.staged.items():
            digest = hashlib.sha256(file["content"]).hexdigest()
            yield name, file["layer"], file["archive"], len(file["content"]), digest

    def load_postal_shapefiles(self):
        for record in self.in_folder("poligonos"):
            rings = record["shape"] and record["shape"][1]
            metrics = (
                (*ring_counts(rings), *bounds(flat(rings)))
                if record["shape"]
                else [None] * 7
            )
            yield *select_fields(record, "gid source_file record_no cp"), *metrics

    def load_loose_address_shapefiles(self):
        return map(_address_row, self.in_folder("direccion"))

    def load_address_shapefiles(self):
        return map(_address_row, self.delivered_addresses)

    def resume_address_load(self):
        by_file = group_by(self.delivered_addresses, "source_file")
        for load_order, name in enumerate(self.address_files, 1):
            run = "first" if load_order <= len(self.address_files) // 2 else "resumed"
            gids = [record["gid"] for record in by_file[name]]
            yield name, load_order, run, len(gids), min(gids, default=None), max(
                gids, default=None
            )

    def stream_ingest_archives(self):
        for record in self.in_layer("direccion"):
            row = _address_row(record)
            yield *row[1:3], self.staged[record["source_file"]]["archive"], *row[3:]

    def load_thematic_layers(self):
        geometry_types = {
            1: "MULTIPOINT",
            8: "MULTIPOINT",
            3: "MULTILINESTRING",
            5: "MULTIPOLYGON",
        }
        for layer, name_field in (
            ("vial", "nomvial"),
            ("manzana", ""),
            ("asentamiento", "nomasen"),
        ):
            for record in self.in_layer(layer):
                metrics = [None] * 4
                if record["shape"]:
                    shape_type, paths = record["shape"]
                    n_parts = ring_counts(paths)[0] if shape_type == 5 else len(paths)
                    metrics = [
                        geometry_types[shape_type],
                        n_parts,
                        len(flat(paths)),
                        length(paths),
                    ]
                yield (
                    layer,
                    *select_fields(record, "source_file record_no cvegeo"),
                    record.get(name_field),
                    *metrics,
                )

    def load_official_boundaries(self):
        for layer, records in self.official.items():
            for record in records:
                metrics = [None] * 5
                if record["shape"]:
                    rings = record["shape"][1]
                    metrics = [6362, *ring_counts(rings), -sum(map(signed_area, rings))]
                yield layer, *select_fields(record, "record_no cvegeo nomgeo"), *metrics

    def shapefile_load_ledger(self):
        for origin, files in (("folder", self.downloaded), ("archive", self.archived)):
            for name, file in files.items():
                if file is None:
                    yield origin, name, "failed", 0, 0, 0, True
                else:
                    n_null = sum(record["shape"] is None for record in file["records"])
                    yield (
                        origin,
                        name,
                        "loaded",
                        len(file["records"]),
                        file["n_deleted"],
                        n_null,
                        None,
                    )

    def shapefile_schema_drift(self):
        expected = self.model_types
        readable = [item for item in self.address_files.items() if item[1]]
        for load_order, (name, file) in enumerate(readable, 1):
            actual = file["types"]
            type_changes = [
                field
                for field in actual
                if expected.get(field, actual[field]) != actual[field]
            ]
            diffs = (
                expected.keys() - actual.keys(),
                actual.keys() - expected.keys(),
                type_changes,
            )
            yield name, load_order, *(",".join(sorted(names)) for names in diffs), len(
                file["records"]
            )

    def stream_complete_bundles(self):
        required_files = [
            f
            for f in self.table("shape_files")
            if f["path"].endswith((".shp", ".shx", ".dbf"))
        ]
        for stem, files in group_by(
            required_files, lambda file: file["path"][:-4]
        ).items():
            if len(files) == 3:
                first, _, last = sorted(file["received_at"] for file in files)
                size = sum(len(file["content"]) for file in files)
                yield stem, first, last, int((last - first).total_seconds()), size
