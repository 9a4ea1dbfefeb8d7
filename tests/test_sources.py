"""Tests for file formats, stored tables and databases. All corrupt input here is synthetic."""

import csv
import json
import struct
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from domigrid.functions import geometry, shapes
from domigrid.operators.layout import cluster_by_cell, filter_points_in_window
from domigrid.sources import csv_files, geojson
from domigrid.sources.archives import expand_archives
from domigrid.sources.databases import CatalogSchema, JdbcDatabase
from domigrid.sources.files import list_files, open_file
from domigrid.sources.shapefiles import bundle_files, inspect_bundles, read_shapefiles
from domigrid.sources.store import StoredTable, Warehouse
from tests.brute_force.basics import signed_area
from tests.support import builders
from tests.support.builders import (
    box,
    layer,
    shape,
    shapefile,
    wkb,
    write_files,
    make_zip,
)
from tests.support.compare import get_physical_plan, collect_rows
from tests.support.jts import polygons_of

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "ñ",
    "null",
]


def make_bundles(spark, files: dict[str, bytes]):
    return bundle_files(
        spark.createDataFrame(files.items(), "path string, content binary"), "path"
    )


def part_files(folder: str) -> list[Path]:
    return sorted(Path(folder.removeprefix("file:")).glob("part-*"))


def test_list_files_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "a b/ñ%20+.shp": b"x",
        "a b/vacío.dbf": b"",
        "c.shx": b"yz",
        "_d/.e/_b.shp": b"w",
    }
    listed = list_files(spark, write_files(tmp_path / "la carpeta", files)).collect()
    assert {file.path: open_file(file.location).read() for file in listed} == files


@pytest.mark.parametrize(
    "code_page, codec",
    [("ANSI 1252", "cp1252"), ("88591", "latin-1"), ("65001", "utf-8")],
)
def test_reads_common_code_pages_and_underscore_prefixed_files(
    spark, tmp_path, code_page, codec
):
    files = shapefile(
        "_b", builders.POINT_Z, {"CP": "C"}, [({"cp": "ñ"}, [[(1, 2)]])], encoding=codec
    )
    listed = list_files(
        spark, write_files(tmp_path, files | {"_b.cpg": code_page.encode()})
    )
    features = read_shapefiles(inspect_bundles(bundle_files(listed, "path")), 6362)
    assert collect_rows(features.select("source_file", "attributes.cp")) == [
        ("_b.shp", "ñ")
    ]


def test_two_point_multipoint_is_rejected_as_address(spark):
    bundles = make_bundles(
        spark, shapefile("a", builders.MULTIPOINT, {}, [({}, [[(1, 2), (3, 4)]])])
    )
    assert (
        inspect_bundles(bundles, points_only=True).first().error
        == "a shape is not a single point"
    )
    features = read_shapefiles(inspect_bundles(bundles), 6362)
    with pytest.raises(Exception, match="Expected one point"):
        features.selectExpr(geometry.as_point("geom")).collect()


def test_corrupt_zips_are_unreadable_even_when_ending_in_valid_nested_zip(spark):
    inner = make_zip({"a.shp": b"abc"})
    outer = make_zip({"inner.zip": inner, "b.shp": b"def"}, zipfile.ZIP_STORED)
    corrupt = {
        "cut": outer[: outer.index(inner) + len(inner)],
        "flipped": outer.replace(b"def", b"dex"),
        "none": b"",
    }
    archives = spark.createDataFrame(
        [*corrupt.items(), ("empty", make_zip({}))], "file_name string, content binary"
    )
    statuses = sorted(
        collect_rows(expand_archives(archives).select("archive", "status"))
    )
    assert statuses == sorted(
        [("empty", "opened"), *((name, "unreadable") for name in corrupt)]
    )


@pytest.mark.parametrize("records_per_chunk", [1000, 2])
def test_shapefile_read_is_independent_of_chunk_size(spark, records_per_chunk):
    records = [
        ({"cp": f" é{n}€"}, None if n == 5 else [[(n, -n)]]) for n in range(1, 8)
    ]
    files = shapefile(
        "a", builders.POINT_Z, {"Cp": "C"}, records, deleted=(2, 3, 4), encoding="1252"
    )
    features = read_shapefiles(
        inspect_bundles(make_bundles(spark, files), records_per_chunk), 6362
    )
    actual = features.selectExpr(
        "record_no", "row_no", "attributes.cp", f"{geometry.as_point('geom')}.y"
    )
    assert sorted(collect_rows(actual)) == [
        (1, 1, "é1€", -1),
        (5, 2, "é5€", None),
        (6, 3, "é6€", -6),
        (7, 4, "é7€", -7),
    ]


def test_holes_are_assigned_to_smallest_enclosing_shell(spark):
    outer_shell, outer_hole, inner_shell, inner_hole, disjoint_shell = (
        box(n, n, 20 - n, 20 - n) for n in (0, 2, 4, 6, 0)
    )
    disjoint_shell = [(x + 50, y) for x, y in disjoint_shell]
    files = shapefile(
        "a",
        builders.POLYGON,
        {},
        [
            (
                {},
                [
                    inner_hole[::-1],
                    disjoint_shell,
                    outer_shell,
                    inner_shell,
                    outer_hole[::-1],
                ],
            )
        ],
    )
    features = read_shapefiles(inspect_bundles(make_bundles(spark, files)), 6362)
    [(geom,)] = collect_rows(features.selectExpr(geometry.keep_polygon_parts("geom")))
    assert polygons_of(geom) == [
        [disjoint_shell],
        [outer_shell, outer_hole[::-1]],
        [inner_shell, inner_hole[::-1]],
    ]


def test_any_corruption_rejects_entire_shapefile(spark):
    records = [({"cp": "é"}, [[(0, 0), (1, 1)]])] * 3
    valid, shorter = (
        shapefile("", builders.POLYLINE, {"CP": "C"}, r) for r in (records, records[:2])
    )
    shp = valid[".shp"]
    corruptions = [
        {name: content}
        for name in valid
        for content in (b"", valid[name][:20], valid[name][:-1])
    ]
    corruptions += [{name: shorter[name]} for name in valid] + [
        {".cpg": b"UTF-8"},
        {".cpg": b"klingon"},
    ]
    corruptions += [
        {".shp": shp[:offset] + struct.pack("<i", 2**30) + shp[offset + 4 :]}
        for offset in (0, 108, 144, 148)
    ]
    files = {
        f"{n}{extension}": data
        for n, corruption in enumerate([{}, *corruptions])
        for extension, data in (valid | corruption).items()
    }
    inspected = inspect_bundles(make_bundles(spark, files))
    assert inspected.filter("error <> ''").count() == len(corruptions)
    assert (
        collect_rows(read_shapefiles(inspected, 6362).select("source_file"))
        == [("0.shp",)] * 3
    )


def test_wkb_points_decode_without_precision_loss(spark):
    values = [(-99.1332, 19.4326), (5e-324, -1.7976931348623157e308), (0.0, 1 / 3)]
    encoded = [wkb(1, xy, byte_order) for xy in values for byte_order in "<>"]
    encoded += [
        wkb(1, (float("nan"), 1)),
        wkb(1, (1, float("inf"))),
        encoded[0][:-1],
        None,
    ]
    df = spark.createDataFrame(list(enumerate(encoded)), "n int, wkb binary")
    decoded = [
        xy and tuple(xy)
        for _, xy in sorted(
            df.selectExpr("n", geometry.parse_wkb_point("wkb")).collect()
        )
    ]
    assert decoded == [xy for xy in values for _ in "<>"] + [None] * 4


def test_csv_preserves_edge_case_strings_and_row_order_across_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    rows = [(n, t, t) for n, t in enumerate(EDGE_CASE_STRINGS)]
    schema = "gid int, a string, b string"
    table = StoredTable(spark, str(tmp_path))
    folder = csv_files.write_ordered_csv(
        spark.createDataFrame(rows[::-1], schema), table, "gid"
    )
    read_back = csv_files.number_rows(
        csv_files.read_strict_csv(spark, folder, schema), "row_no"
    )
    assert sorted(collect_rows(read_back)) == [(row[0] + 1, *row) for row in rows]

    parts = [list(csv.reader(path.open(newline=""))) for path in part_files(folder)]
    assert [part[0] for part in parts] == [["gid", "a", "b"]] * 3
    assert [record[1] for part in parts for record in part[1:]] == [
        t or "" for t in EDGE_CASE_STRINGS
    ]


def test_multiline_csv_records_are_parsed_across_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 64})
    records = [
        "gid,via",
        *(f'{n},"a""\n\nb,{n}"' if n % 3 else f"{n},c" for n in range(30)),
    ]
    malformed = [
        "gid,via",
        '1,"left open',
        "2,x",
        '3,"a\nb"',
        '"4\n","\n"',
        '5,"\n,"',
        '6,"\n"',
        '7,"',
    ]
    files = {
        "2.csv": "\n".join(malformed).encode(),
        "10.csv": "\r\n".join(records).encode(),
    }
    actual = csv_files.read_records(spark, write_files(tmp_path, files), 2).orderBy(
        "line_id"
    )
    assert collect_rows(actual.drop("line_id")) == [
        (
            name,
            1 + sum(previous.count("\n") + 1 for previous in file_records[:index]),
            record,
        )
        for name, file_records in zip(files, (malformed, records))
        for index, record in enumerate(file_records)
    ]


@pytest.mark.parametrize("n_lines", [1, 3, 8])
def test_long_and_ambiguous_csv_records_are_parsed_across_sections(
    spark, tmp_path, monkeypatch, n_lines
):
    monkeypatch.setattr(csv_files, "_LINES_PER_SECTION", n_lines)
    # Synthetic records. Each line of the ambiguous one could both end a record and start one.
    ambiguous = ',"\n,"'
    long = '1,"a' + "\nb" * 20 + '"'
    records = [
        record
        for n in range(9)
        for record in [*[ambiguous] * n, long if n % 3 else "2,x"]
    ]
    files = dict.fromkeys(["1.csv", "2.csv"], "\n".join([*records, ',"']).encode())
    actual = csv_files.read_records(spark, write_files(tmp_path, files), 2).orderBy(
        "line_id"
    )
    assert [row.line for row in actual.collect()] == 2 * [*records, ',"']


def make_features(count: int) -> list[dict]:
    names = [*EDGE_CASE_STRINGS, '"features":[{', "]}" * 3000]
    return [
        {
            "properties": {
                "gid": n,
                "name": names[n % len(names)],
                "features": [{"a": [n]}],
            },
            "bbox": [n, 0, n, 0],
            "geometry": {"type": "Point", "coordinates": [n, 0.5]},
            "type": "Feature",
        }
        for n in range(count)
    ]


@pytest.mark.parametrize("range_bytes", [37, 2**24])
def test_read_geojson_returns_all_features_for_any_layout(spark, tmp_path, range_bytes):
    features = make_features(20)
    collection = {
        "links": [{"rel": "self"}],
        "features": features,
        "type": "FeatureCollection",
    }
    layouts = {
        "one line": json.dumps(collection),
        "_indented": json.dumps(collection, indent=2, sort_keys=True),
        "a feature per line": json.dumps(collection).replace(
            '{"properties"', '\n{"properties"'
        ),
        "a sequence": "\n".join(
            map(json.dumps, [*features[:9], collection | {"features": features[9:]}])
        ),
    }
    folder = write_files(
        tmp_path, {name: text.encode() for name, text in layouts.items()}
    )
    actual = geojson.read_geojson(
        spark, folder, "struct<gid:int,name:string>", range_bytes
    )
    expected = [
        (n, feature["properties"]["name"], n) for n, feature in enumerate(features)
    ]
    actual = actual.selectExpr("gid", "name", f"{geometry.first_vertex('geom')}.x")
    assert Counter(collect_rows(actual)) == Counter(expected * len(layouts))


@pytest.mark.parametrize(
    "damage",
    [
        lambda t: t[:-2],
        lambda t: t[:-40],
        lambda t: t + "x",
        lambda t: t.replace("0.5", "0..5"),
    ],
)
def test_malformed_geojson_raises(spark, tmp_path, damage):
    text = damage(
        json.dumps({"type": "FeatureCollection", "features": make_features(3)})
    )
    folder = write_files(tmp_path, {"a.json": text.encode()})
    with pytest.raises(Exception, match="a.json"):
        geojson.read_geojson(
            spark, f"{folder}/a.json", "struct<gid:int>", 100
        ).collect()


def test_geojson_round_trips_with_correct_winding_order(spark, tmp_path):
    polygon_with_hole = shape(
        [box(0, 0, 1 / 3, 1e-5), box(0.1, 1e-7, 0.2, 2e-7)[::-1]], srid=4326
    )
    feature_expr = geojson.feature_text(["gid"], shapes.to_geojson("geom"))
    features = layer(spark, [polygon_with_hole, shape(), None]).selectExpr(
        f"{feature_expr} AS feature"
    )
    folder = geojson.write_geojson(features, StoredTable(spark, str(tmp_path)))
    written = [json.loads(line) for path in part_files(folder) for line in path.open()]
    by_gid = {feature["properties"]["gid"]: feature["geometry"] for feature in written}
    assert [signed_area(ring) > 0 for ring in by_gid[0]["coordinates"][0]] == [
        True,
        False,
    ]
    assert (by_gid[1], by_gid[2]) == ({"type": "MultiPolygon", "coordinates": []}, None)

    read_back = geojson.read_geojson(spark, folder, "struct<gid:bigint>")
    actual = dict(
        collect_rows(read_back.selectExpr("gid", geometry.keep_polygon_parts("geom")))
    )
    assert polygons_of(actual[0]) == [
        [ring[::-1] for ring in polygons_of(polygon_with_hole)[0]]
    ]
    assert (polygons_of(actual[1]), actual[2]) == ([], None)


def test_table_supports_self_overwrite_and_append(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.replace(spark.range(2))
    table.replace(first_version.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert sorted(collect_rows(StoredTable(spark, table.path).read())) == [
        (0,),
        (10,),
        (11,),
    ]
    assert sorted(collect_rows(first_version)) == [(0,), (1,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id")
        )
    assert collect_rows(table.read()) == [(0,)]


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_database_table_round_trips_and_cannot_be_created_twice(spark, kind):
    if kind == "jdbc":
        database = JdbcDatabase(spark, builders.embedded_database(), schema="WORKING")
    else:
        database = CatalogSchema.inside(Warehouse(spark))
    df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_STRINGS)), "osm_id bigint, name string"
    )
    database.ensure()
    database.ensure()
    database.create("units", df)
    assert sorted(collect_rows(database.read("units", split_by="osm_id"))) == list(
        enumerate(EDGE_CASE_STRINGS)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        database.create("units", df)


def test_external_table_points_to_latest_location(spark):
    warehouse = Warehouse(spark)
    schema = CatalogSchema.inside(warehouse)
    schema.ensure()
    for n_rows in (2, 5):
        folder = warehouse.table("extract").publish(
            spark.range(n_rows).write.format("parquet")
        )
        assert schema.register_external_table("extract", folder).count() == n_rows


def test_window_lookup_can_skip_most_files(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False})
    point_expr = shapes.point("id % 64 * 100D", "id DIV 64 * 100D", 6362)
    points = spark.range(4096).selectExpr("id AS gid", f"{point_expr} AS geom")
    stored = StoredTable(spark, str(tmp_path)).replace(cluster_by_cell(points))
    filtered = filter_points_in_window(stored, 200, 200, 500, 500)
    assert (
        filtered.count() == 16
        and "GreaterThanOrEqual(geom.x,200.0)" in get_physical_plan(filtered)
    )
    extents = (
        stored.groupBy("_metadata.file_name")
        .agg({"geom.x": "min", "geom.y": "min"})
        .collect()
    )
    assert len(extents) == 16 and sum(max(extent[1:]) <= 500 for extent in extents) <= 3
