"""Tests for build steps linked by stored tables, job load logs and quarantine tables."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from domigrid.plans.ingest import shapefiles
from domigrid.plans.polygons.upkeep import write_postal_geojson
from domigrid.plans.product import steps
from domigrid.plans.product.export import PRODUCT_TABLE
from domigrid.plans.product.releases import read_release
from domigrid.plans.quality.sources import EXPECTED_GEOMETRY_TYPES, check_geometry_types
from domigrid.sources.store import Warehouse
from tests.brute_force import BruteForce
from tests.brute_force.basics import signed_area
from tests.support import builders
from tests.support.builders import shapefile, write_files
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def truth(country, jts):
    return BruteForce(country, jts)


@pytest.fixture(scope="module")
def stepwise(spark, country, delivery) -> tuple[Warehouse, dict]:
    warehouse = Warehouse(spark)
    measures = collect_rows(
        steps.audit_stepwise_build(spark, delivery, country, warehouse.root)
    )
    return warehouse, {(step, measure): n_rows for step, measure, n_rows in measures}


def read_load_log(warehouse: Warehouse, table: str) -> set[tuple]:
    return set(
        collect_rows(
            warehouse.table(table).read().select("source_file", "status", "n_rows")
        )
    )


def test_stepwise_build_matches_end_to_end_build(spark, stepwise, truth):
    (warehouse, measures), expected = stepwise, list(truth.build_product_from_files())
    [release_dir] = warehouse.table(PRODUCT_TABLE).folders()
    assert_same_rows(collect_rows(read_release(spark, release_dir)), expected, 1e-7)
    totals = [
        n for (_, measure), n in measures.items() if measure in steps.ADDRESS_TOTALS
    ]
    assert len(measures) == 25 and totals == [len(expected)] * 4
    polygons = truth.with_figures(truth.in_folder("poligonos"))
    # The brute-force reference parses a hole outside its shell as a counter-clockwise part.
    orphan_hole_flags = [
        any(signed_area(part[0]) > 0 for part in row["polygons"] or ())
        for row in polygons
    ]
    n_invalid = sum(
        row["valid"] is False or has_orphan_hole
        for row, has_orphan_hole in zip(polygons, orphan_hole_flags)
    )
    assert measures["clean", "polygons"] == n_invalid


@pytest.mark.parametrize(
    "step, table",
    [("clean", "postal_areas"), ("stage", "addresses"), ("export", "address_staging")],
)
def test_step_error_names_missing_input_table(spark, tmp_path, step, table):
    with pytest.raises(FileNotFoundError, match=table):
        steps.run_build_step(spark, str(tmp_path), step)


def test_loads_log_every_file_and_unreadable_zip(spark, country, stepwise, truth):
    warehouse = stepwise[0]
    expected_log = [row[1:4] for row in truth.shapefile_load_ledger()]
    shapefiles.load_thematic_layers(spark, country, warehouse.root)
    assert read_load_log(warehouse, "postal_areas_log") == {
        r for r in expected_log if r[0].startswith("poligonos")
    }
    assert read_load_log(warehouse, "addresses_log") == {
        r for r in expected_log if r[0].endswith("ne.shp")
    }
    expected_thematic = {
        r
        for r in expected_log
        if "/" not in r[0] and r[0].endswith(("v.shp", "m.shp", "as.shp"))
    }
    assert read_load_log(warehouse, "thematic_log") == expected_thematic
    expected_unreadable = {
        row[:2] for row in truth.list_archive_members() if row[-1] == "unreadable"
    }
    assert {
        row[:2] for row in collect_rows(warehouse.table("unreadable_zips").read())
    } == expected_unreadable


def test_nonconforming_rows_are_quarantined_with_source_columns(spark, country):
    warehouse, expected = Warehouse(spark), Counter()
    for row in (
        check_geometry_types(spark, country, warehouse.root)
        .filter("NOT conforms")
        .collect()
    ):
        expected[row.layer, row.kind] += row.n_rows
    quarantine_dfs = {
        layer: warehouse.table(f"{layer}_nonconforming").read()
        for layer in EXPECTED_GEOMETRY_TYPES
    }
    assert (
        Counter(
            (layer, row.kind)
            for layer in quarantine_dfs
            for row in quarantine_dfs[layer].collect()
        )
        == expected
    )
    assert expected and quarantine_dfs["postal_polygons"].columns[:3] == [
        "gid",
        "cp",
        "geom",
    ]


def test_published_geojson_features_match_report(spark, country):
    warehouse = Warehouse(spark)
    report_by_gid = {
        row.gid: row
        for row in write_postal_geojson(spark, country, warehouse.root).collect()
    }
    output_dir = Path(
        warehouse.table("postal_geojson").folders()[0].removeprefix("file:")
    )
    features = [
        json.loads(line) for path in output_dir.glob("part-*") for line in path.open()
    ]
    assert sorted(feature["properties"]["gid"] for feature in features) == sorted(
        report_by_gid
    )
    for feature in features:
        row = report_by_gid[feature["properties"]["gid"]]
        parts = feature["geometry"]["coordinates"] if feature["geometry"] else []
        assert feature == json.loads(row.feature) and len(parts) == (row.n_parts or 0)
        assert min((x for part in parts for x, _ in part[0]), default=None) == row.west


def test_incremental_load_appends_new_files_with_stable_ids(spark, tmp_path):
    def write_and_load(load_date: str, **record_counts: int) -> list[tuple]:
        for stem, n_records in record_counts.items():
            records = [({"cp": stem}, [[(n, n)]]) for n in range(n_records)]
            write_files(
                tmp_path / "in", shapefile(stem, builders.POINT, {"CP": "C"}, records)
            )
        addresses_df = shapefiles.extend_address_table(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", load_date
        )
        return sorted(collect_rows(addresses_df.select("gid", "load_month", "cp")))

    write_files(tmp_path / "in", {"bad.shp": b"made-up damage"})
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    initial_rows = write_and_load("2024-01-31", a10=1, a9=2)
    assert initial_rows == [(1, january, "a9"), (2, january, "a9"), (3, january, "a10")]
    assert (
        write_and_load("2024-02-02", a1=1)
        == write_and_load("2024-03-01")
        == [*initial_rows, (4, february, "a1")]
    )
