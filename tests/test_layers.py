"""Test geometry validation, repair, simplification and reprojection against JTS and known cases."""

import math
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from domigrid.functions import crs, shapes
from domigrid.kernels import batches, faces
from domigrid.operators.layers import assign_srid, measure_area, reproject_layer
from domigrid.operators.validity import audit_validity, repair_layer, simplify_layer
from domigrid.plans.polygons import upkeep
from domigrid.plans.polygons.upkeep import store_cleaned
from domigrid.plans.product.build import CLEAN_TABLE, AddressBuild
from domigrid.sources.store import Warehouse
from tests.support.builders import (
    box,
    layer,
    points,
    ring,
    shape,
    random_degenerate_polygons,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import polygons_of
from tests.support.promises import assert_simplified

SQUARE = box(0, 0, 10, 10)

# Each case gives the polygons, their validity, and the area, part count and hole count after repair.
CASES = {
    "bow-tie": ([[ring(0, 0, 10, 10, 10, 0, 0, 10)]], False, 50, 2, 0),
    "spike": (
        [[ring(0, 0, 10, 0, 10, 10, 5, 10, 5, 15, 5, 10, 0, 10)]],
        False,
        100,
        1,
        0,
    ),
    "loop": (
        [[ring(0, 0, 10, 0, 10, 10, 5, 10, 7, 5, 3, 5, 5, 10, 0, 10)]],
        False,
        90,
        1,
        1,
    ),
    "collapsed": ([[ring(0, 0, 5, 0, 10, 0)]], False, 0, 0, 0),
    "one vertex": ([[ring(1, 1, 1, 1, 1, 1)]], False, 0, 0, 0),
    "overlapping parts": ([[SQUARE], [box(5, 5, 15, 15)]], False, 150, 2, 0),
    "parts sharing an edge": ([[SQUARE], [box(10, 0, 20, 10)]], False, 200, 1, 0),
    "nested shells": ([[SQUARE], [box(2, 2, 4, 4)]], False, 96, 1, 1),
    "hole outside": ([[SQUARE, box(20, 0, 22, 2)]], False, 104, 2, 0),
    "hole around its shell": ([[box(2, 2, 4, 4), SQUARE]], False, 96, 1, 1),
    "hole in the other part": (
        [[SQUARE, box(22, 2, 24, 4)], [box(20, 0, 30, 10)]],
        False,
        196,
        2,
        1,
    ),
    "nested holes": ([[SQUARE, box(1, 1, 9, 9), box(2, 2, 4, 4)]], False, 40, 2, 1),
    "hole that cuts through": (
        [[SQUARE, ring(0, 5, 5, 6, 10, 5, 5, 4)]],
        False,
        90,
        2,
        0,
    ),
    "hole touching once": ([[SQUARE, ring(0, 5, 5, 6, 5, 4)]], True, 95, 1, 1),
    "island in a hole": (
        [[SQUARE, box(1, 1, 9, 9)], [box(2, 2, 6, 6), box(3, 3, 4, 4)]],
        True,
        51,
        2,
        2,
    ),
    "parts sharing a corner": ([[SQUARE], [box(10, 10, 12, 12)]], True, 104, 2, 0),
    "doubled vertices": ([[ring(0, 0, 0, 0, 4, 0, 4, 0, 0, 4)]], True, 8, 1, 0),
    "empty": ([], True, 0, 0, 0),
}


def test_detects_and_repairs_known_invalid_geometries(spark):
    geometries = [shape(*case[0]) for case in CASES.values()] + [None]
    repaired = measure_area(repair_layer(layer(spark, geometries), flag="was_valid"))
    actual = repaired.selectExpr(
        "gid", "was_valid", "area", shapes.n_parts("geom"), shapes.n_holes("geom")
    )
    expected = {name: case[1:] for name, case in CASES.items()} | {"null": (None,) * 4}
    assert (
        dict(zip(expected, (row[1:] for row in sorted(collect_rows(actual)))))
        == expected
    )


@pytest.mark.parametrize("shift", [(0, 0), (2_500_000, 1_000_000)])
def test_validity_and_repair_match_jts_on_random_degenerate_polygons(spark, jts, shift):
    rng = random.Random(3)
    cases = [random_degenerate_polygons(rng, shift=shift) for _ in range(120)]
    repaired = repair_layer(
        layer(spark, [shape(*parts) for parts in cases]), flag="was_valid"
    )
    for gid, geom, was_valid in collect_rows(repaired):
        actual = jts.multipolygon(polygons_of(geom))
        expected = jts.repaired(cases[gid])
        assert was_valid == jts.is_valid(cases[gid])
        assert actual.isValid() and actual.symDifference(expected).getArea() < 1e-6
    assert sorted(collect_rows(repair_layer(repaired))) == sorted(
        collect_rows(repaired)
    )


def test_validity_audit_matches_jts_on_known_and_random_cases(spark, jts):
    rng = random.Random(8)
    cases = [case[0] for case in CASES.values()] + [
        random_degenerate_polygons(rng) for _ in range(150)
    ]
    for _ in range(150):
        corners = [(rng.uniform(0, 9), rng.uniform(11, 20)) for _ in range(4)]
        rings = [box(low, low, high, high) for low, high in corners]
        cases.append(
            rng.choice([[rings[:2]], [rings[:1], rings[1:2]], [rings[:2], rings[2:3]]])
        )
    audited = audit_validity(layer(spark, [shape(*parts) for parts in cases])).orderBy(
        "gid"
    )
    assert [row.is_valid for row in audited.collect()] == [
        jts.is_valid(parts) for parts in cases
    ]


def test_valid_geometries_without_touching_rings_skip_python_kernels(
    spark, monkeypatch
):
    def fail_if_called(_):
        raise AssertionError("a shape reached Python")

    monkeypatch.setattr(batches, "fault_batch", fail_if_called)
    monkeypatch.setattr(batches, "repair_batch", fail_if_called)
    names = ("island in a hole", "doubled vertices", "empty")
    valid_df = layer(
        spark, [shape([SQUARE]), *(shape(*CASES[name][0]) for name in names)]
    )
    assert all(row.is_valid for row in audit_validity(valid_df).collect())
    assert sorted(collect_rows(repair_layer(valid_df))) == sorted(
        collect_rows(valid_df)
    )


def test_quarantines_only_geometries_whose_repair_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(faces, "MAX_SPLIT_PASSES", 1)
    warehouse = Warehouse(spark)
    input_df = layer(
        spark, [shape(*CASES[name][0]) for name in ("nested shells", "bow-tie")] * 2
    )
    cleaned = measure_area(
        store_cleaned(input_df.coalesce(1), warehouse, "areas")
    ).orderBy("gid")
    assert [row.area for row in cleaned.collect()] == [96, None, 96, None]
    quarantined = warehouse.table("areas_unrepaired").read().select("gid", "problem")
    assert sorted(collect_rows(quarantined)) == [
        (1, batches.NON_CONVERGENCE_MESSAGE),
        (3, batches.NON_CONVERGENCE_MESSAGE),
    ]


def test_validity_is_exact_for_vertex_one_ulp_from_edge(spark):
    def make_notched(y: float) -> dict:
        return shape([ring(0.1, 0.1, 24.3, 24.3, 20, 30, 12.7, y, 0, 20)])

    y_values = [math.nextafter(12.7, 13), 12.7, math.nextafter(12.7, 12)]
    audited = audit_validity(layer(spark, [make_notched(y) for y in y_values])).orderBy(
        "gid"
    )
    assert [row.reason for row in audited.collect()] == [
        None,
        "a ring touches itself",
        "edges cross",
    ]


def test_simplification_keeps_holes_inside_shell(spark, jts):
    shell = ring(0, 0, 250, 1, 500, 0, 500, 500, 300, 500, 250, 540, 200, 500, 0, 500)
    originals = [
        [[shell]],
        [[shell, box(245, 510, 255, 520)]],
        [[shell, box(245, 490, 255, 520)]],
    ]
    simplified = sorted(
        collect_rows(simplify_layer(layer(spark, [shape(*p) for p in originals]), 50))
    )
    for gid, geom, error in simplified:
        assert jts.is_valid(polygons_of(geom))
        assert_simplified(originals[gid], polygons_of(geom), error, 50)
    assert [len(polygons_of(geom)[0][0]) for _, geom, _ in simplified] == [5, 6, 6]


def test_reprojection_matches_control_points_and_round_trips(spark):
    control_points = {
        (-102, 12): (2500000.000, 0.000),
        (-99.1332, 19.4326): (2800163.326, 829057.519),
        (-117.0382, 32.5149): (1079572.045, 2346591.653),
        (-86.8515, 21.1619): (4063148.877, 1099400.855),
    }
    projected = reproject_layer(
        points(spark, [*control_points, (150, -40)], srid=crs.WGS84_SRID),
        crs.NATIONAL_SRID,
    )
    metres = collect_rows(projected.filter("gid < 4").select("geom.x", "geom.y"))
    assert_same_rows(metres, control_points.values(), tolerance=1e-3)
    degrees = collect_rows(
        reproject_layer(projected, crs.WGS84_SRID).select("geom.x", "geom.y")
    )
    assert_same_rows(
        degrees, [tuple(map(float, p)) for p in (*control_points, (150, -40))], 1e-11
    )


def test_out_of_range_coordinates_become_null(spark):
    invalid_df = points(
        spark, [(0, 90), (0, -90), (180.5, 0), None], srid=crs.WGS84_SRID
    )
    assert (
        reproject_layer(invalid_df, crs.NATIONAL_SRID)
        .filter("geom IS NOT NULL")
        .isEmpty()
    )


def test_reprojection_between_national_systems_changes_only_srid(spark):
    input_df = assign_srid(
        layer(spark, [shape([SQUARE]), None]), crs.NATIONAL_2008_SRID
    )
    assert sorted(collect_rows(reproject_layer(input_df, crs.NATIONAL_SRID))) == [
        (0, shape([SQUARE])),
        (1, None),
    ]


def test_rejects_unknown_srids(spark):
    with pytest.raises(ValueError, match="Unknown SRID 3857"):
        reproject_layer(layer(spark, [shape([SQUARE])]), 3857)
    with pytest.raises(PySparkException, match="Unknown SRID 3857"):
        reproject_layer(
            layer(spark, [shape([SQUARE], srid=3857)]), crs.WGS84_SRID
        ).collect()


def test_cleaning_skips_python_kernels_for_trivially_valid_geometries(
    spark, monkeypatch
):
    def fail_if_called(polygons):
        raise AssertionError(f"{len(polygons)} sound shapes were sent to Python")

    monkeypatch.setattr(batches, "repair_batch", fail_if_called)
    monkeypatch.setattr(batches, "fault_batch", fail_if_called)
    valid_df = layer(spark, [shape([SQUARE]), shape([SQUARE, box(2, 2, 4, 4)])])
    valid_df = valid_df.selectExpr(
        f"{valid_df.columns[0]} AS gid", "'a' AS nomgeo", "geom"
    )
    inputs = SimpleNamespace(read=lambda name: valid_df, spread=lambda name: valid_df)
    assert len(upkeep.clean_postal_polygons(inputs).collect()) == 2
    assert len(upkeep.read_valid_municipalities(inputs).collect()) == 2
    build = AddressBuild(Warehouse(spark), None, valid_df, None, None)
    build.clean()
    assert sorted(collect_rows(build.warehouse.table(CLEAN_TABLE).read())) == sorted(
        collect_rows(valid_df)
    )


def test_keeps_only_valid_non_empty_municipalities(spark):
    input_df = layer(spark, [*(shape(*case[0]) for case in CASES.values()), None])
    input_df = input_df.selectExpr(
        f"{input_df.columns[0]} AS gid", "'a' AS nomgeo", "geom"
    )
    valid_df = upkeep.read_valid_municipalities(
        SimpleNamespace(read=lambda name: input_df)
    )
    areas = [row[0] for row in valid_df.selectExpr(shapes.area("geom")).collect()]
    assert sorted(areas) == sorted(
        case[2] for case in CASES.values() if case[0] and case[1]
    )
