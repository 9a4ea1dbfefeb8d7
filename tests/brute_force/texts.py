"""Brute-force reference for the CSV, open address and geometry parsing jobs."""

import io
import json
import math
import re
import struct
from collections import Counter
from functools import cached_property

from tests.brute_force.basics import (
    Tables,
    bounds,
    flat,
    group_by,
    select_fields,
    project,
)

GEOMETRY_KINDS = ["POINT", "LINESTRING", "POLYGON"]
GEOMETRY_KINDS += [*(f"MULTI{kind}" for kind in GEOMETRY_KINDS), "GEOMETRYCOLLECTION"]
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
OPEN_ADDRESS_TEXT_FIELDS = "postcode street number unit"


def split_record(line: str) -> list[str | None] | None:
    fields, in_quotes, prev_char = [None], False, ""
    for char in line:
        if char == "," and not in_quotes:
            fields.append(None)
        elif char == '"':
            in_quotes = not in_quotes
            fields[-1] = (fields[-1] or "") + (
                '"' if in_quotes and prev_char == '"' else ""
            )
        else:
            fields[-1] = (fields[-1] or "") + char
        prev_char = char
    return None if in_quotes else fields


def from_wkb(data: bytes | None) -> tuple | None:
    """Parse WKB into (kind, content), where content lists the members of a multi-part geometry."""
    stream = io.BytesIO(data)

    def read_geometry() -> tuple:
        byte_order = "<" if stream.read(1) == b"\x01" else ">"

        def unpack(fmt: str) -> tuple:
            return struct.unpack(byte_order + fmt, stream.read(struct.calcsize(fmt)))

        def read_list(read_item) -> list:
            return [read_item() for _ in range(unpack("I")[0])]

        type_code = unpack("I")[0]
        if type_code == 1:
            return "POINT", [xy for xy in [unpack("dd")] if not math.isnan(xy[0])]
        item_readers = {
            2: lambda: unpack("dd"),
            3: lambda: read_list(lambda: unpack("dd")),
        }
        return GEOMETRY_KINDS[type_code - 1], read_list(
            item_readers.get(type_code, read_geometry)
        )

    try:
        return read_geometry()
    except (struct.error, IndexError):
        return None


def from_wkt(text: str | None) -> tuple | None:
    tokens = re.findall(rf"{DECIMAL_PATTERN}|[A-Z]+|\S", (text or "").upper())[::-1]

    def consume(token: str) -> bool:
        return tokens[-1] == token and bool(tokens.pop())

    def parse_list(parse_item) -> list:
        if consume("EMPTY"):
            return []
        assert consume("(")
        items = [parse_item()]
        while consume(","):
            items.append(parse_item())
        assert consume(")")
        return items

    def parse_vertex() -> tuple:
        return float(tokens.pop()), float(tokens.pop())

    def parse_geometry(kind: str, is_member: bool = False) -> tuple:
        assert kind in GEOMETRY_KINDS
        if kind == "GEOMETRYCOLLECTION":
            return kind, parse_list(lambda: parse_geometry(tokens.pop()))
        if kind.startswith("MULTI"):
            return kind, parse_list(lambda: parse_geometry(kind[5:], True))
        if kind == "POLYGON":
            rings = parse_list(lambda: parse_list(parse_vertex))
            assert all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
            return kind, rings
        is_bare_point = (
            kind == "POINT" and is_member and tokens[-1] not in ("(", "EMPTY")
        )
        coords = [parse_vertex()] if is_bare_point else parse_list(parse_vertex)
        assert kind == "LINESTRING" or len(coords) <= 1
        return kind, coords

    try:
        parsed = parse_geometry(tokens.pop())
        return None if tokens else parsed
    except (AssertionError, IndexError, ValueError):
        return None


def members(geometry: tuple) -> list[tuple]:
    kind, content = geometry
    return (
        [geometry] * bool(content)
        if kind in GEOMETRY_KINDS[:3]
        else flat(map(members, content))
    )


def vertices(geometry: tuple) -> list[tuple]:
    return flat(
        flat(content) if kind == "POLYGON" else content
        for kind, content in members(geometry)
    )


def _kind_and_start(geometry: tuple | None) -> tuple:
    return (
        (geometry[0], *(vertices(geometry) or [(None, None)])[0])
        if geometry
        else (None,) * 3
    )


def _positions(value: dict | list) -> list[tuple]:
    if isinstance(value, dict):
        return _positions(value.get("geometries", value.get("coordinates")))
    if value and isinstance(value[0], int | float):
        return [(float(value[0]), float(value[1]))]
    return flat(map(_positions, value))


class TextJobs(Tables):
    @cached_property
    def csv_outcome(self) -> tuple[list[dict], list[tuple]]:
        accepted, rejected = {}, []
        records = [
            record for record in self.table("address_csv") if record["line_no"] != 1
        ]
        for record in sorted(records, key=lambda record: record["line_id"]):
            fields = split_record(record["line"]) or []
            coords = [field for field in fields[6:] if field is not None]
            if len(fields) != 8:
                reason = "fields"
            elif (
                not re.fullmatch(" *[+-]?[0-9]+ *", fields[0] or "")
                or not -(2**63) <= int(fields[0]) < 2**63
            ):
                reason = "gid"
            elif not all(
                re.fullmatch(f" *{DECIMAL_PATTERN} *", c) and math.isfinite(float(c))
                for c in coords
            ):
                reason = "coordinate"
            elif int(fields[0]) in accepted:
                reason = "duplicate"
            else:
                values = [
                    int(fields[0]),
                    *fields[1:6],
                    *(c and float(c) for c in fields[6:]),
                ]
                row = dict(
                    zip(
                        "gid estado cidade via hnum nsvia latitude longitude".split(),
                        values,
                    )
                )
                accepted[row["gid"]] = row | {
                    "at": project(row["longitude"], row["latitude"])
                }
                continue
            rejected.append(
                (*select_fields(record, "line_id file_name line_no line"), reason)
            )
        return list(accepted.values()), rejected

    @cached_property
    def home_rows(self) -> list[dict]:
        filter_values = ("addresses", "address", "MX")
        return [
            r
            for r in self.table("open_addresses")
            if select_fields(r, "theme type country") == filter_values
        ]

    @cached_property
    def newest(self) -> list[dict]:
        def version_sort_key(row: dict) -> list:
            return [
                (v is not None, v)
                for v in select_fields(
                    row, f"version geometry {OPEN_ADDRESS_TEXT_FIELDS}"
                )
            ]

        latest_rows = []
        for versions in group_by(self.home_rows, "id").values():
            row = max(versions, key=version_sort_key)
            kind, *first_vertex = _kind_and_start(from_wkb(row["geometry"]))
            lon_lat = first_vertex if kind == "POINT" else [None, None]
            latest_rows.append(
                row | {"degrees": lon_lat, "at": project(*lon_lat), "n": len(versions)}
            )
        return latest_rows

    def _texts(self, notation: str) -> list[tuple]:
        rows = self.table("geometry_texts")
        return [
            (row["text_id"], row["body"]) for row in rows if row["notation"] == notation
        ]

    def csv_rejected_records(self):
        return self.csv_outcome[1]

    def latest_open_addresses(self):
        return [
            (
                *select_fields(row, f"id version {OPEN_ADDRESS_TEXT_FIELDS}"),
                *row["degrees"],
            )
            for row in self.newest
        ]

    def stream_upsert_open_addresses(self):
        return [
            (*row, record["n"])
            for row, record in zip(self.latest_open_addresses(), self.newest)
        ]

    def flatten_open_addresses(self):
        other_fields = f"country {OPEN_ADDRESS_TEXT_FIELDS} address_levels postal_city version sources theme type"
        for row in self.home_rows:
            yield (
                *select_fields(row, "id geometry"),
                *select_fields(row["bbox"], "xmin xmax ymin ymax"),
                *select_fields(row, other_fields),
            )

    def extract_open_addresses(self):
        for row in self.home_rows:
            array_sizes = [
                None if items is None else len(items)
                for items in select_fields(row, "address_levels sources")
            ]
            values = select_fields(
                row, f"id version {OPEN_ADDRESS_TEXT_FIELDS} postal_city"
            )
            yield *values, *array_sizes, *_kind_and_start(
                from_wkb(row["geometry"])
            ), True

    def load_open_addresses(self):
        for row in self.home_rows:
            geometry = from_wkb(row["geometry"])
            values = select_fields(
                row, f"id country {OPEN_ADDRESS_TEXT_FIELDS} postal_city version"
            )
            nested = select_fields(row, "theme type bbox address_levels sources")
            yield *values, True, *nested, geometry, *_kind_and_start(geometry)

    def compare_open_address_loads(self):
        for postcode, rows in group_by(self.home_rows, "postcode").items():
            yield postcode, len(rows), len(rows), len({row["id"] for row in rows}), 0, 0

    def parse_wkt_geometries(self):
        for text_id, body in self._texts("wkt"):
            if geometry := from_wkt(body):
                kind_counts = Counter(kind for kind, _ in members(geometry))
                points = vertices(geometry)
                counts = [
                    *(kind_counts[kind] for kind in GEOMETRY_KINDS[:3]),
                    len(points),
                ]
                yield text_id, True, geometry[0], *counts, *bounds(points), geometry
            else:
                yield text_id, False, *[None] * 10

    def conform_to_multipolygon(self):
        for text_id, body in self._texts("wkt"):
            if geometry := from_wkt(body):
                multipolygon = (
                    "MULTIPOLYGON",
                    [m for m in members(geometry) if m[0] == "POLYGON"],
                )
                n_dropped = len(members(geometry)) - len(multipolygon[1])
                yield text_id, geometry[0], len(multipolygon[1]), n_dropped, len(
                    vertices(multipolygon)
                ), multipolygon

    def read_geojson_features(self):
        for text_id, body in self._texts("geojson"):
            try:
                document = json.loads(body or "")
            except ValueError:
                continue
            features_by_type = {
                "Feature": [document],
                "FeatureCollection": document.get("features"),
            }
            for feature_no, feature in enumerate(
                features_by_type.get(document.get("type"), []), 1
            ):
                properties, geometry = feature.get("properties") or {}, feature.get(
                    "geometry"
                )
                text_values = [
                    v if v is None else str(v)
                    for v in select_fields(properties, "id postcode street number")
                ]
                version = properties.get("version")
                is_integer = type(version) is int or (
                    isinstance(version, str) and version.isdigit()
                )
                state = select_fields(
                    (properties.get("address_levels") or [None])[0], "value"
                )
                geom_summary = [None] * 4
                if geometry:
                    points = _positions(geometry)
                    geom_summary = [
                        geometry["type"].upper(),
                        len(points),
                        *(points or [[None] * 2])[0],
                    ]
                yield text_id, feature_no, *text_values, (
                    int(version) if is_integer else None
                ), *state, *geom_summary

    def check_geometry_types(self):
        expected_types = dict.fromkeys(
            ["postal_polygons", "states", "municipalities"], ("MULTIPOLYGON", 6362)
        )
        expected_types |= {
            "address_points": ("POINT", 6362),
            "jurisdiction_shapes": ("MULTIPOLYGON", 4326),
        }

        def get_type_and_srid(row: dict) -> tuple:
            if row.get("geom"):
                return row["geom"].get("kind", "POINT"), row["geom"]["srid"]
            if row.get("geometry") is None:
                return "MISSING", None
            geometry = from_wkb(row["geometry"])
            return (geometry[0], 4326) if geometry else ("UNREADABLE", None)

        for layer, expected in (
            expected_types | {"open_addresses": ("POINT", 4326)}
        ).items():
            for actual, count in Counter(
                map(get_type_and_srid, self.table(layer))
            ).items():
                yield layer, *actual, count, actual in (expected, ("MISSING", None))
