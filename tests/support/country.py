"""Build a small synthetic country dataset covering every input table and many edge cases.

All names, addresses and corrupt files are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from domigrid.sources.tables import SCHEMAS
from tests.brute_force.basics import unproject
from tests.support import builders
from tests.support.builders import box, point, ring, shape, shapefile, wkb, make_zip

EAST, NORTH, BLOCK = 2_500_000, 1_000_000, 480
START = datetime(2024, 1, 1, tzinfo=UTC)
ADDRESS_FIELDS = dict.fromkeys(
    ["CVEGEO", "TIPOVIAL", "NOMVIAL", "NUMEXT", "NOMASEN", "CP"], "C"
)
STREET_NAMES = (
    "Álamo Bugambilia Ciprés Duraznero Encino Fresno Guayacán Higuera Jacaranda".split()
)

# Blocks whose postal polygon is missing, shifted to create a sliver, or has a null postcode.
MISSING_BLOCK = (2, 1)
SLIVER_BLOCK = (4, 1)
UNCODED_BLOCK = (6, 1)


def translate_polygons(polygons: list, shift: float = 0) -> list:
    return [
        [[(x + EAST + shift, y + NORTH + shift) for x, y in r] for r in p]
        for p in polygons
    ]


def postcode_of(column: int, row: int) -> str:
    return f"0{column:02}{row}5"


def block_ring(column: int, row: int) -> list:
    def get_corner(i: int, j: int) -> tuple:
        return i * BLOCK + 8 * ((i * j) % 3), j * BLOCK + 16 * (i % 2) + 104

    offsets = ((0, 0), (0, 1), (1, 1), (1, 0))
    return ring(
        *(value for i, j in offsets for value in get_corner(column + i, row + j))
    )


def postal_polygons() -> list[dict]:
    blocks = {cell: [[block_ring(*cell)]] for cell in product(range(12), range(3))}
    del blocks[MISSING_BLOCK]
    blocks[SLIVER_BLOCK] = [[[(x + 2, y) for x, y in block_ring(*SLIVER_BLOCK)]]]
    blocks[0, 0][0] += [box(100, 200, 200, 300)[::-1], box(300, 400, 400, 500)[::-1]]
    blocks[1, 0].append([box(3100, 1800, 3200, 1900)])
    rows = [
        (None if cell == UNCODED_BLOCK else postcode_of(*cell), parts)
        for cell, parts in blocks.items()
    ]
    rows += [
        ("90001", [[box(100, 200, 200, 300)]]),
        ("90002", blocks[3, 0]),
        (postcode_of(5, 0), blocks[5, 0]),
        (postcode_of(5, 0), [[box(2800, 200, 3100, 400)]]),
        ("90003", [[box(2900, 600, 3100, 900)]]),
        ("90004", [[ring(100, 1700, 300, 1900, 300, 1700, 100, 1900)]]),
        (
            "90005",
            [
                [
                    ring(
                        400,
                        1700,
                        400,
                        1800,
                        450,
                        1800,
                        450,
                        1750,
                        450,
                        1800,
                        500,
                        1800,
                        500,
                        1700,
                    )
                ]
            ],
        ),
        ("90006", [[box(600, 1700, 700, 1800)], [box(650, 1750, 750, 1850)]]),
        ("90007", [[ring(800, 1700, 850, 1700, 900, 1700)]]),
        ("90008", [[box(900, 1800, 1100, 1900)]]),
        ("90009", [[box(1200, 2000, 1300, 2100)]]),
        ("90010", [[box(100, 3100, 200, 3200)]]),
        ("90011", [[box(1100, 3100, 1200, 3200)]]),
        ("", [[box(1500, 1700, 1600, 1800), box(1700, 1700, 1750, 1750)[::-1]]]),
        ("90012", []),
        ("90013", None),
        (postcode_of(0, 1), None),
    ]
    return [
        {
            "gid": gid,
            "cp": cp,
            "geom": None if parts is None else shape(*translate_polygons(parts)),
        }
        for gid, (cp, parts) in enumerate(rows, 1)
    ]


STATES = [
    ("01", "Tierra Alta", [[box(0, 0, 2000, 2000)]]),
    ("02", "Capital", [[box(2000, 0, 4000, 2000)]]),
]
MUNICIPALITIES = [
    ("01001", "San José", [[box(0, 0, 1000, 2000)]]),
    (
        "01002",
        "Río Seco",
        [[box(1000, 0, 2200, 2000), box(1400, 700, 1500, 800)[::-1]]],
    ),
    ("02001", None, [[box(2200, 0, 3000, 2000)]]),
    ("02002", "San José", [[box(3000, 0, 3800, 2000)], [box(1400, 700, 1500, 800)]]),
    ("01003", "Isla", [[box(0, 3000, 500, 3500)]]),
    ("01004", "Suelto", [[box(1000, 3000, 1500, 3500)]]),
    ("02003", "Nudo", [[ring(3800, 0, 4000, 2000, 4000, 0, 3800, 2000)]]),
]


def make_register() -> tuple[list[dict], list[dict]]:
    geoms = [parts for _, _, parts in STATES + MUNICIPALITIES]
    jurisdictions = [
        (1, None, "MX", "País", [[box(-500, -500, 4500, 4000)]]),
        (2, 1, "MX-TAL", "TIERRA ALTA", geoms[0]),
        (3, 1, "MX-CMX", "Capital", geoms[1]),
        (4, 2, "MX-TAL-SanJose", "San Jose", geoms[2]),
        (5, 2, "MX-TAL-RioSeco", "Río Seco", geoms[3]),
        (6, 3, "MX-CMX-Centro", "Centro", geoms[4]),
        (7, 3, "mx-cmx-oriente", "Oriente", geoms[5]),
        (8, 2, "MX-TAL-Isla", None, geoms[6]),
        (9, 777, "MX-TAL-Suelto", "Suelto", geoms[7]),
        (10, 1, "MX-CMX-Nudo", "Nudo", geoms[8]),
        (11, 4, "MX-TAL-SanJose-Uno", "Uno", [[box(0, 0, 700, 900)]]),
        (12, 13, "MX-TAL-Lazo", "Lazo", []),
        (13, 12, "MX-TAL-Lazo", "Lazo", None),
        (14, 13, None, "Cola", [[box(5000, 0, 6000, 900)]]),
        (15, 15, "XA-NOR", "Norte", [[box(0, 2050, 4000, 2900)]]),
    ]

    def to_wgs84(parts: list | None) -> dict | None:
        reprojected = [
            [[unproject(*v) for v in r] for r in p]
            for p in translate_polygons(parts or [], shift=7)
        ]
        return None if parts is None else shape(*reprojected, srid=4326)

    columns = ("osm_id", "parent_id", "isolabel_ext", "name")
    orphan = (99, None, "MX-TAL-Nadie", None, geoms[0])
    boundaries = [
        {"osm_id": row[0], "isolabel_ext": row[2], "geom": to_wgs84(row[4])}
        for row in (*jurisdictions, orphan)
    ]
    return [dict(zip(columns, row)) for row in jurisdictions], boundaries


def make_houses() -> list[dict]:
    """Generate one well-formed address record per house, with IDs starting at 1."""
    rng, rows = random.Random(1), []
    for column, row, street, number in product(
        range(12), range(3), range(3), range(1, 15)
    ):
        postcode = postcode_of(column, row)
        has_wrong_postcode = (column * 3 + row) % 7 == 6
        reported_codes = [postcode_of(column + has_wrong_postcode, row)] * 12 + [
            "00000"
        ] * 3
        reported_codes += [
            "0",
            None,
            postcode[1:],
            f" {postcode}\n",
            postcode_of(rng.randrange(13), row),
        ]
        x = column * BLOCK + 40 + number * 28
        y = row * BLOCK + 160 + street * 140 + number % 2 * 10
        rows.append(
            {
                "gid": len(rows) + 1,
                "cvegeo": f"0{1 + column // 4}001000100{row:02}",
                "tipovial": ("CALLE", "AVENIDA", "CALLEJÓN")[street],
                "nomvial": STREET_NAMES[3 * row + street].upper(),
                "numext": str(column * 20 + number),
                "nomasen": f"COLONIA {column} {row}",
                "cp": rng.choice(reported_codes),
                "geom": point(EAST + x, NORTH + y),
                "surveyed_at": START + timedelta(minutes=17 * len(rows)),
            }
        )
    return rows


def address_points() -> list[dict]:
    houses = make_houses()
    coords = [
        (0, 104),
        (480, 300),
        (350, 450),
        (300, 450),
        (150, 250),
        (100, 250),
        (450, 1760),
    ]
    coords += [
        (120, 1800),
        (200, 1800),
        (675, 1775),
        (850, 1700),
        (1720, 1720),
        (150, 3150),
    ]
    coords += [
        (1150, 3150),
        (1933, 824),
        (-EAST, -NORTH),
        *((7000 + 25 * n, 0) for n in range(9)),
    ]
    overrides = [{"geom": point(EAST + x, NORTH + y)} for x, y in coords]
    overrides += [{name: None} for name in houses[0] if name != "gid"] + [{}, {}]
    overrides += [
        {"numext": number} for number in ("S/N", "012-A", "0", "9" * 24, " 7 ", "")
    ]
    overrides += [{"nomvial": name} for name in (" álamo\t", 'A, "B"\\', "A\r\nB", "")]
    overrides += [
        {"tipovial": None, "nomvial": None},
        {"cp": ""},
        {"cp": "00000\n"},
        {"cp": "90012"},
    ]
    overrides += [{"numext": "5", "geom": point(EAST + 60, NORTH + 500)}]
    overrides += [{"cp": "90002", "geom": point(EAST + 1600, NORTH + 300)}]
    return houses + [
        houses[0] | override | {"gid": 5000 + n} for n, override in enumerate(overrides)
    ]


def address_csv() -> list[dict]:
    """Generate a second source's CSV lines for every third house, reusing the house IDs."""
    rng, lines = random.Random(2), [
        "gid,estado,cidade,via,hnum,nsvia,latitude,longitude"
    ]
    for house in make_houses()[::3]:
        lon, lat = unproject(
            *(house["geom"][axis] + rng.uniform(-3, 3) for axis in "xy")
        )
        street_type = house["tipovial"].title()
        name = house["nomvial"].title()
        fields = {
            "via": f"{street_type} {name}",
            "hnum": house["numext"],
            "at": f"{lat:.7f},{lon:.7f}",
        }
        corruptions = [
            {"via": f"{street_type[:2]}. {name}"},
            {"via": f"{street_type} {name[:2]}{name[3:]}"},
        ]
        corruptions += [
            {"hnum": "S/N"},
            {"at": f"{lon},{lat}"},
            {"at": f"{lat},{-lon}"},
        ]
        via, hnum, coords = (fields | rng.choice(corruptions + [{}] * 15)).values()
        lines.append(f"{house['gid']},tierra alta,San Jose,{via},{hnum},,{coords}")
    lines += [
        lines[1],
        '9001,"","a,""b""\n c", x\\ ,,"",,',
        ' +9002 ,a,b,c,d,e," 2.1e1",-102. ',
    ]
    lines += [
        "9003,a,b,c,d,e,90,0",
        "9003,z,b,c,d,e,0,0",
        "9004,a,b,c,d,e,1e999,0",
        "9004,,,,,,0,0",
    ]
    lines += [
        '9005,a,b,c,d,e,"",0',
        "9006,a,b,c,d,e,NaN,0",
        "1.0,a,b,c,d,e,0,0",
        ",a,b,c,d,e,x,0",
    ]
    lines += [
        f"{2**63},a,b,c,d,e,0,0",
        "9007,a,b",
        "",
        "9008,a,b,c,d,e,0,0,",
        '9009,a,b,c,d,e,0,0,"',
    ]
    return [
        {"line_id": n, "file_name": "a.csv", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def open_addresses() -> list[dict]:
    rows = []
    for house in make_houses()[::7]:
        x, y = house["geom"]["x"], house["geom"]["y"]
        rows.append(
            {
                "id": f"house-{house['gid']}",
                "geometry": wkb(1, unproject(x + 1, y - 2), "<>"[house["gid"] % 2]),
                "bbox": {"xmin": -102.1, "xmax": -101.9, "ymin": 20.9, "ymax": None},
                "country": "MX",
                "postcode": house["cp"],
                "street": f"{house['tipovial']} {house['nomvial']}".title(),
                "number": house["numext"],
                "unit": None,
                "address_levels": [{"value": "Tierra Alta"}, {"value": None}],
                "postal_city": "San José",
                "version": 2,
                "sources": [
                    {
                        "property": "",
                        "dataset": "d",
                        "record_id": "r",
                        "confidence": 0.1,
                    }
                ],
                "theme": "addresses",
                "type": "address",
            }
        )
    base_row = rows[0] | {"postcode": postcode_of(0, 0)}
    empty_point = wkb(1, (float("nan"),) * 2)
    versions = [
        {},
        {},
        {"version": 1},
        {"version": 3, "street": None},
        {"version": 3, "unit": ""},
    ]
    line = wkb(2, [(0.1, 1e-7), (3.0, 4.0)], ">")
    polygon = wkb(3, [box(0, 0, 1, 1)])
    geoms = [
        None,
        b"",
        base_row["geometry"][:13],
        empty_point,
        line,
        polygon,
        wkb(4, [empty_point, wkb(1, (1, 2))]),
    ]
    geoms += [
        wkb(5, [line]),
        wkb(6, [polygon, polygon]),
        wkb(7, [wkb(7, []), wkb(7, [line]), polygon]),
    ]
    edge_cases = [{"geometry": geometry} for geometry in geoms]
    edge_cases += [
        {"country": "mx"},
        {"country": None},
        {"theme": "places"},
        {"number": "S/N"},
    ]
    edge_cases += [
        {"bbox": None, "sources": None, "address_levels": []},
        {"street": ' "a"\\\n '},
    ]
    edge_cases += [{"street": "Avenida Bugambilia", "number": "4"}]
    rows += [base_row | override for override in versions]
    rows += [
        base_row | override | {"id": f"odd-{n}"}
        for n, override in enumerate(edge_cases)
    ]
    return rows


def geometry_texts() -> list[dict]:
    triangle = "((0 0,1 0,1 1,0 0))"
    wkt_texts = [
        "point( -1.5E+1\t.25 )\n",
        "POINT EMPTY",
        "MultiPoint(1 2,3 4)",
        "MULTIPOINT((1 2),EMPTY)",
    ]
    wkt_texts += [
        "MULTILINESTRING((0 0,1 1),(2 2,3 3.))",
        f"MULTIPOLYGON({triangle},EMPTY,{triangle})",
    ]
    wkt_texts += [
        f"GEOMETRYCOLLECTION(POINT(1 2),GEOMETRYCOLLECTION(POLYGON{triangle},LINESTRING EMPTY))"
    ]
    wkt_texts += [
        "POLYGON((0 0,9 0,9 9,0 0),(5 1,6 1,6 2,5.0 1))",
        "GEOMETRYCOLLECTION EMPTY",
        None,
        "",
    ]
    wkt_texts += [
        "POLYGON((0 0,1 0,1 1,0 1))",
        "POLYGON((0 0,1 0,0 0))",
        "POINT(1 2 3)",
        "POINT(1 2,3 4)",
    ]
    wkt_texts += [
        "POINT(1 2",
        "POINT(1 2) POINT(1 2)",
        "GEOMETRYCOLLECTION(POINT(1 2)",
        "m",
        "CIRCLE(1 2)",
    ]

    def make_feature(geometry: dict | None, **properties) -> dict:
        return {
            "type": "Feature",
            "properties": properties or None,
            "geometry": geometry,
        }

    point_geom = {"type": "Point", "coordinates": [-102.5, 2e-7, 1800]}
    multipolygon = {"type": "MultiPolygon", "coordinates": [[box(0, 0, 1, 1)]]}
    nested = {
        "type": "GeometryCollection",
        "geometries": [
            {"type": "GeometryCollection", "geometries": [multipolygon]},
            point_geom,
        ],
    }
    features = [
        make_feature(
            point_geom,
            id="a",
            postcode="01000",
            number=12,
            version="07",
            address_levels=[{"value": "É"}],
        ),
        make_feature(
            nested,
            id=7,
            postcode=1000,
            street=' "x" ',
            version=-2,
            address_levels=[],
            extra=1,
        ),
        make_feature({"type": "LineString", "coordinates": []}, version=1.5),
        make_feature(None, version="-2"),
        make_feature({"type": "MultiPoint", "coordinates": [[1, 2], [3, 4]]}),
    ]
    collections = [
        {"type": "FeatureCollection", "features": members}
        for members in (features * 2, [])
    ]
    geojson_texts = [
        json.dumps(document, indent=1)
        for document in (*features, *collections, point_geom)
    ]
    geojson_texts += [geojson_texts[0][:-3], geojson_texts[0] + "}", None]
    rows = [
        *(("wkt", text) for text in wkt_texts),
        *(("geojson", body) for body in geojson_texts),
    ]
    return [
        {"text_id": n, "notation": notation, "body": body}
        for n, (notation, body) in enumerate(rows)
    ]


def _address_file(
    stem: str,
    offset: int,
    shape_type: int = builders.POINT,
    fields=ADDRESS_FIELDS,
    **options,
):
    rows = address_points()[offset::23]
    records = [
        (row, row["geom"] and [[(row["geom"]["x"], row["geom"]["y"])]]) for row in rows
    ]
    return shapefile(stem, shape_type, fields, [*records, (rows[0], None)], **options)


def address_archives() -> dict[str, bytes]:
    streets = [
        (
            {"nomvial": name},
            translate_polygons([[[(0, y), (900, y + 9)], [(990, y), (6000, y)]]])[0],
        )
        for name, y in (("álamo", 165), ("Otra", 165), (None, 330))
    ]
    blocks = [({"cvegeo": row["cp"]}, _rings(row)) for row in postal_polygons()]
    drifted_schema = {"cp": "N", "NomVial": "C", "NUMINT": "C"}
    to_truncate = _address_file("3ne", 3)
    nested_zip = make_zip(
        {"d.zip": make_zip(_address_file("99ne", 9))}
        | _address_file("11ne", 4, builders.POINT_Z)
    )
    inner_files = _address_file(
        "x/10ne", 2, builders.MULTIPOINT, drifted_schema, encoding="UTF-8"
    ) | {"c.zip": nested_zip}
    first_archive = {
        "datos/": b"",
        "leeme.txt": b"notas",
        "b.zip": make_zip(inner_files),
        "roto.zip": make_zip(to_truncate)[:90],
    }
    first_archive |= (
        _address_file("datos/1ne", 0, deleted=(2,))
        | _address_file("2ne", 1)
        | _address_file("4ne", 5)
    )
    first_archive |= shapefile(
        "1v", builders.POLYLINE, {"NOMVIAL": "C"}, [*streets, ({}, None)]
    )
    first_archive |= shapefile("1fm", builders.POLYLINE, {"CVEGEO": "C"}, streets)
    first_archive |= shapefile("1m", builders.POLYGON, {"CVEGEO": "C"}, blocks)
    first_archive |= shapefile(
        "1as",
        builders.POLYGON,
        {"NOMASEN": "C"},
        [({"nomasen": "Peñón"}, blocks[0][1])],
    )
    second_archive = (
        _address_file("2ne", 6)
        | to_truncate
        | {"3ne.shp": to_truncate["3ne.shp"][:-9], "4ne.dbf": b""}
    )
    second_archive |= shapefile(
        "5ne", builders.POINT, ADDRESS_FIELDS, []
    ) | _address_file("1sip", 7)
    second_archive |= _address_file("6ne", 10) | {
        "7ne.dbf": to_truncate["3ne.dbf"],
        "6ne.shp.xml": b"<a/>",
    }
    return {
        "2_s.zip": make_zip(second_archive | _address_file("20ne", 11)),
        "1_s.zip": make_zip(first_archive),
        "3_s.zip": make_zip(to_truncate)[:-30],
        "4_t.zip": make_zip(_address_file("8ne", 8)),
    }


def _rings(row: dict) -> list | None:
    parts = (row["geom"] or {}).get("polygons", [])
    return [
        [(v["x"], v["y"]) for v in r] for part in parts for r in part["rings"]
    ] or None


def shape_files() -> dict[str, bytes]:
    records = [(row, _rings(row)) for row in postal_polygons()]
    new_records = [
        ({"cp": "77777"}, translate_polygons([[box(900, 500, 1500, 1100)]])[0])
    ]
    files = shapefile(
        "poligonos/cp_2",
        builders.POLYGON,
        {"OFICINA": "C", "CP": "C"},
        records[:20],
        (4,),
    )
    files |= shapefile(
        "poligonos/cp_10", builders.POLYGON, {"cp": "N"}, new_records + records[35:]
    )
    files |= shapefile("poligonos/cp_3", builders.POLYGON, {"CP": "C"}, records[20:25])
    files |= _address_file("direccion/hoja 1", 0) | _address_file(
        "direccion/hoja2", 1, builders.MULTIPOINT
    )
    files |= _address_file("direccion/hoja3", 2) | {"poligonos/cp_3.shp": b""}
    del files["direccion/hoja3.shx"]
    return files


def boundary_archives() -> dict[str, bytes]:
    def make_layer(stem: str, rows: list) -> dict:
        records = [
            (
                {"cvegeo": code, "cve_ent": code[:2], "nomgeo": name},
                sum(translate_polygons(parts, 40), []) or None,
            )
            for code, name, parts in rows
        ]
        return shapefile(
            stem,
            builders.POLYGON,
            dict.fromkeys(["CVEGEO", "CVE_ENT", "NOMGEO"], "C"),
            records,
        )

    changed_rows = [
        ("01003", "Isla Nueva", MUNICIPALITIES[4][2]),
        ("01009", "Nuevo", []),
    ]
    inner_files = make_layer("datos/00ent", STATES) | make_layer(
        "datos/00mun", MUNICIPALITIES[:4] + changed_rows
    )
    return {
        "marco.zip": make_zip(
            {"integrado.zip": make_zip(inner_files | make_layer("datos/00a", STATES))}
        )
    }


def write_country(output_dir: Path) -> None:
    def make_file_rows(key_col: str, files: dict[str, bytes]) -> list[dict]:
        timestamps = (
            START + timedelta(seconds=(n * 7919) % 100 * 1.5) for n in range(len(files))
        )
        return [
            {key_col: name, "received_at": ts, "content": files[name]}
            for name, ts in zip(files, timestamps)
        ]

    def make_boundary_rows(rows: list) -> list[dict]:
        return [
            {
                "gid": gid,
                "cvegeo": code,
                "cve_ent": code[:2],
                "nomgeo": name,
                "geom": shape(*translate_polygons(parts)),
            }
            for gid, (code, name, parts) in enumerate(rows, 1)
        ]

    tables = {
        "address_points": address_points(),
        "postal_polygons": postal_polygons(),
        "states": make_boundary_rows(STATES),
        "municipalities": [*make_boundary_rows(MUNICIPALITIES), {"gid": 99}],
        **dict(zip(("jurisdictions", "jurisdiction_shapes"), make_register())),
        "address_csv": address_csv(),
        "open_addresses": open_addresses(),
        "geometry_texts": geometry_texts(),
        "address_archives": make_file_rows("file_name", address_archives()),
        "shape_files": make_file_rows("path", shape_files()),
        "boundary_archives": make_file_rows("file_name", boundary_archives()),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
