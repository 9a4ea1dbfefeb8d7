"""Tests for jobs that ingest other CRSs, national GeoJSON, databases and previous releases."""

import json
import random

import pytest
from domigrid.plans.ingest.jurisdictions import copy_layers_between_databases
from domigrid.plans.ingest.national_geojson import (
    look_up_features,
    split_national_geojson,
)
from domigrid.plans.product.export import PRODUCT_SCHEMA
from domigrid.plans.product.releases import (
    product_release_changes,
    standardise_address_text,
)
from domigrid.sources.csv_files import write_ordered_csv
from domigrid.sources.store import Warehouse
from tests.support import builders
from tests.support.builders import (
    add_rows,
    box,
    ring,
    shape,
    shapefile,
    wkb,
    write_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_rows

GRS_80 = "6378137,298.257222101"
CLARKE_1866 = "6378206.4,294.9786982"


def geographic(spheroid: str = GRS_80) -> str:
    return f'GEOGCS["a, [b]",DATUM["d",SPHEROID["s",{spheroid}]],PRIMEM["g",0],UNIT["d",0.01745]]'


def projected_crs_wkt(
    method: str, spheroid: str = GRS_80, unit: float = 1, **parameters: float
) -> str:
    params_wkt = "".join(
        f',\n parameter["{name}", {value}]' for name, value in parameters.items()
    )
    return f'PROJCS["x",{geographic(spheroid)},PROJECTION["{method}"]{params_wkt},UNIT["u",{unit}]]'


def lambert_conic_wkt(parallel_1: float, parallel_2: float, **kwargs) -> str:
    parallels = {"Standard_Parallel_1": parallel_1, "Standard_Parallel_2": parallel_2}
    return projected_crs_wkt("Lambert_Conformal_Conic", **parallels, **kwargs)


NATIONAL_WKT = lambert_conic_wkt(
    29.5, 17.5, False_Easting=2.5e6, Central_Meridian=-102, Latitude_Of_Origin=12
)
# Each case is (.prj WKT, source coordinates, expected status, lon/lat or None if not convertible).
# The two cases on the Clarke ellipsoid are the worked examples from Snyder (1987).
PROJECTION_CASES = {
    "national": (NATIONAL_WKT, (2800163.326, 829057.519), "match", (-99.1332, 19.4326)),
    "bare": (None, (2800163.326, 829057.519), "missing", (-99.1332, 19.4326)),
    "degrees": (geographic(), (-99.1332, 19.4326), "geographic", (-99.1332, 19.4326)),
    "feet": (
        lambert_conic_wkt(
            33,
            45,
            spheroid=CLARKE_1866,
            unit=0.3048,
            Central_Meridian=-96,
            Latitude_Of_Origin=23,
        ),
        (1894410.9 / 0.3048, 1564649.5 / 0.3048),
        "other_parameters",
        (-75, 35),
    ),
    "mercator": (
        projected_crs_wkt(
            "Transverse_Mercator",
            CLARKE_1866,
            Central_Meridian=-75,
            Scale_Factor=0.9996,
        ),
        (127106.5, 4484124.4),
        "other_projection",
        (-73.5, 40.5),
    ),
    "origin": (
        projected_crs_wkt(
            "Transverse_Mercator",
            Central_Meridian=-99,
            Latitude_Of_Origin=20,
            False_Easting=500,
        ),
        (500, 0),
        "other_projection",
        (-99, 20),
    ),
    "albers": (projected_crs_wkt("Albers"), (1e6, 1e6), "other_projection", None),
    "flat": (lambert_conic_wkt(0, 0), (1e6, 1e6), "other_parameters", None),
    "cut": (NATIONAL_WKT[:-1], (1e6, 1e6), "unreadable", None),
    "empty": ("", (1e6, 1e6), "unreadable", None),
    "mislabelled": (NATIONAL_WKT, (-99, 19), "match", None),
    "swapped": (geographic(), (19, -99), "geographic", None),
}


@pytest.fixture(scope="module")
def regional(tmp_path_factory):
    root = tmp_path_factory.mktemp("regional")
    for stem, (crs_wkt, position, _, _) in PROJECTION_CASES.items():
        files = shapefile(
            stem,
            builders.POINT,
            {"CP": "C"},
            [({"cp": stem}, [[position]]), ({}, None)],
        )
        files |= {} if crs_wkt is None else {f"{stem}.prj": crs_wkt.encode()}
        write_files(root / "regional_files", files)
    archives = {
        "address_archives/a_s.zip": make_zip({}),
        "boundary_archives/b.zip": make_zip(files),
    }
    write_files(root, archives | {"shape_files/lone.shp": b""})
    return root


def test_assigns_all_geometry_types_to_intersecting_states(spark, jts, tmp_path):
    states = {1: [[box(2, 2, 8, 8), box(4, 4, 6, 6)]], 2: [[ring(8, 2, 8, 8, 11, 5)]]}
    rows = [(n, f"MX-{n:03}", shape(*parts, srid=4326)) for n, parts in states.items()]
    add_rows(spark, tmp_path, "jurisdiction_shapes", [*rows, (3, "MX", rows[0][2])])
    rng = random.Random(6)
    geometries = [("Polygon", [box(-9, -9, 20, 20)])]
    for _ in range(80):
        x, y, dx, dy = (rng.randrange(limit) for limit in (13, 10, 3, 3))
        geometries += [
            ("Point", (x, y)),
            ("LineString", [(x, y), (x + dx, y - 1 - dy)]),
        ]
        geometries += [("Polygon", [box(x, y, x + dx + 0.5, y + dy + 0.5)])]

    def to_wkt(item) -> str:
        return (
            "{} {}".format(*item)
            if isinstance(item, tuple)
            else f"({','.join(map(to_wkt, item))})"
        )

    features = [{"type": "Feature", "properties": None, "geometry": None}]
    expected = [(None, None)]
    for n, (geom_type, coordinates) in enumerate(geometries):
        geometry = {"type": geom_type, "coordinates": coordinates}
        features.append(
            {"type": "Feature", "properties": {"version": n}, "geometry": geometry}
        )
        jts_geom = jts.read(
            geom_type + to_wkt([coordinates] if geom_type == "Point" else coordinates)
        )
        matches = [
            state
            for state in states
            if jts_geom.intersects(jts.multipolygon(states[state]))
        ]
        expected += [(state, n) for state in matches or [None]]
    (tmp_path / "all.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": features})
    )
    actual = split_national_geojson(
        spark, f"{tmp_path}/all.json", str(tmp_path), f"{tmp_path}/out"
    )
    assert_same_rows(collect_rows(actual.select("osm_id", "version")), expected)
    assert collect_rows(
        look_up_features(spark, f"{tmp_path}/out", -9, -9, -8, -8).select("version")
    ) == [(0,)]


def test_database_copy_preserves_wkb(spark, tmp_path):
    rectangle = box(0, 0, 1 / 3, 1)
    degenerate_ring = [(1.0, 1.0), (1.0, 1.0)]
    cases = [
        (
            "007 ",
            shape([rectangle, degenerate_ring]),
            wkb(3, [rectangle, degenerate_ring]),
        ),
        (
            "",
            shape([rectangle]) | {"kind": "MULTIPOLYGON"},
            wkb(6, [wkb(3, [rectangle])]),
        ),
        ("ñ", shape() | {"kind": "POLYGON"}, wkb(3, [])),
        (None, shape(), wkb(6, [])),
        ("x", None, None),
    ]
    add_rows(
        spark,
        tmp_path,
        "postal_polygons",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    source = builders.embedded_database()
    target = builders.embedded_database()
    copied = copy_layers_between_databases(
        spark, str(tmp_path), source=source, target=target, tables="postal_polygons"
    )
    assert sorted(collect_rows(copied.drop("layer"))) == [
        (n, label, geom and 6362, encoded)
        for n, (label, geom, encoded) in enumerate(cases)
    ]


def test_detects_changes_between_parquet_and_csv_releases(spark, tmp_path):
    def make_release(records: dict):
        rows = [
            (gid, "e", "c", "v", "1", "n", lat, -99.0, cp)
            for gid, (lat, cp) in records.items()
        ]
        return spark.createDataFrame(rows, PRODUCT_SCHEMA)

    earlier = {gid: (20.0, None) for gid in range(1, 6)}
    later = {
        2: (20.000001, None),
        3: (20.001, None),
        4: (90.0, None),
        5: (20.0, ""),
        6: (None, "1"),
    }
    make_release(earlier).write.parquet(f"{tmp_path}/earlier_product.parquet")
    published = write_ordered_csv(
        make_release(later), Warehouse(spark).table("product"), "gid"
    )
    changes = product_release_changes(spark, str(tmp_path), later=published)
    assert sorted(
        collect_rows(
            changes.selectExpr("gid", "change", "moved", "recoded", "int(distance_m)")
        )
    ) == [
        (1, "removed", False, False, None),
        (3, "changed", True, False, 110),
        (4, "changed", True, False, None),
        (5, "changed", False, True, None),
        (6, "added", False, False, None),
    ]


def test_standardises_to_most_frequent_spelling_per_municipality(spark, tmp_path):
    cases = [
        ("01001", " Álamo\n", "012-a", "Álamo", True, 12, "A"),
        ("010012", "Álamo", "S/N", "Álamo", False, None, None),
        ("01001", "ALAMO", "7", "Álamo", True, 7, None),
        ("01002", "ALAMO", None, "ALAMO", False, None, None),
        (None, "el  pino", "1234567", "El Pino", True, None, None),
        (None, "El Pino", "3 bis", "El Pino", False, 3, "BIS"),
        (None, " ", "", None, True, None, None),
        (None, None, "0", None, False, None, None),
    ]
    rows = [
        dict(zip(("gid", "cvegeo", "nomvial", "numext"), (n, *c)))
        for n, c in enumerate(cases)
    ]
    add_rows(spark, tmp_path, "address_points", rows)
    actual = standardise_address_text(spark, str(tmp_path)).orderBy("gid")
    assert collect_rows(actual.drop("gid", "tipovial", "nomasen")) == [
        case[3:] for case in cases
    ]
