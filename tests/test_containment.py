"""Test point-in-polygon joins against a brute-force check of every point-polygon pair."""

import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from domigrid.operators import containment, tiles
from domigrid.operators.containment import PolygonIndex, count_within, join_within
from domigrid.operators.layout import cluster_by_cell
from domigrid.operators.skew import salted_join
from domigrid.plans.product.validation import store_validated
from domigrid.sources.store import Warehouse
from tests.brute_force import BruteForce
from tests.support.builders import box, layer, points, shape, random_degenerate_polygons
from tests.support.compare import get_physical_plan, collect_rows

_RNG = random.Random(5)
SHAPES = [
    shape(
        *random_degenerate_polygons(
            _RNG, step=2, shift=(n % 5 * 4 - 12, n // 5 * 4 - 9)
        )
    )
    for n in range(20)
]
SHAPES += [SHAPES[3], shape([box(-8, -8, 8, 8)]), shape(), None]
# Half-unit steps put many points exactly on edges, vertices and cell boundaries.
POSITIONS = [(x / 2, y / 2) for x, y in product(range(-26, 30), range(-20, 28))] + [
    None
]


@pytest.fixture(scope="module")
def holders(jts) -> list[list[int]]:
    oracle = BruteForce("", jts)
    rows = oracle.with_figures(
        [{"gid": gid, "geom": geom} for gid, geom in enumerate(SHAPES)]
    )
    return [
        [row["gid"] for row in matches] for matches in oracle.holders(POSITIONS, rows)
    ]


@pytest.mark.parametrize("edges_across_cell", [0.05, 1, 50])
def test_join_finds_all_pairs_at_any_cell_size(
    spark, holders, monkeypatch, edges_across_cell
):
    monkeypatch.setattr(tiles, "EDGES_ACROSS_CELL", edges_across_cell)
    pairs = join_within(points(spark, POSITIONS), layer(spark, SHAPES, "polygon_id"))
    expected = [
        (gid, polygon) for gid, matches in enumerate(holders) for polygon in matches
    ]
    assert sorted(collect_rows(pairs.drop("geom"))) == expected


@pytest.mark.parametrize(
    "settings, join",
    [
        ({}, "BroadcastHashJoin"),
        ({"broadcast_bytes": 0}, "SortMergeJoin"),
        ({"tiles_per_cell": 2}, "SortMergeJoin"),
    ],
    ids=["small index", "large index", "overfull cells"],
)
def test_locate_returns_first_containing_polygon(spark, holders, settings, join):
    located = PolygonIndex(layer(spark, SHAPES), **settings).locate(
        points(spark, POSITIONS)
    )
    expected = [
        (gid, matches[0] if matches else None) for gid, matches in enumerate(holders)
    ]
    assert (
        sorted(collect_rows(located.selectExpr("gid", "polygon.gid AS found")))
        == expected
    )
    assert join in get_physical_plan(located)


@pytest.mark.parametrize("settings", [{}, {"tiles_per_cell": 2}])
def test_locate_filters_by_group(spark, holders, settings):
    grouped = layer(spark, SHAPES).selectExpr("*", "gid % 2 AS side")
    index = PolygonIndex(grouped, group_by="side", **settings)
    located = index.locate(points(spark, POSITIONS), group="gid % 2")
    assert dict(collect_rows(located.selectExpr("gid", "polygon.gid AS found"))) == {
        gid: next((polygon for polygon in matches if polygon % 2 == gid % 2), None)
        for gid, matches in enumerate(holders)
    }


def test_small_index_avoids_shuffle_and_python_udfs(spark):
    plan = get_physical_plan(
        PolygonIndex(layer(spark, SHAPES)).locate(points(spark, POSITIONS))
    )
    assert "hashpartitioning" not in plan and "Arrow" not in plan


def test_only_points_in_skewed_cells_use_salted_join(spark, monkeypatch):
    overlapping = [shape([box(0, 0, 1 + n / 100, 1)]) for n in range(9)]
    index = PolygonIndex(
        layer(spark, [*overlapping, shape([box(900, 0, 901, 1)])]), tiles_per_cell=4
    )
    salted_row_counts = []

    def salted_join_spy(facts, *args, **kwargs):
        salted_row_counts.append(facts.count())
        return salted_join(facts, *args, **kwargs)

    monkeypatch.setattr(containment, "salted_join", salted_join_spy)
    located = index.locate(points(spark, [(1.025, 0.5), *[(900.5, 0.5)] * 99]))
    assert sorted(row.polygon.gid for row in located.collect()) == [3] + [9] * 99
    assert salted_row_counts == [1, 1]


@pytest.mark.parametrize("is_arranged", [False, True])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_staging_files_are_spatially_clustered_for_any_index_size(
    spark, settings, broadcast_bytes, is_arranged
):
    index = PolygonIndex(
        layer(spark, SHAPES).selectExpr("gid", "'1' AS cp", "geom"),
        broadcast_bytes=broadcast_bytes,
    )
    settings({"spark.sql.shuffle.partitions": 4, "spark.sql.adaptive.enabled": False})
    staging = points(spark, [(n * 37 % 400 * 100, 0) for n in range(400)])
    staging = staging.selectExpr("*", "'1' AS postcode_original")
    table = Warehouse(spark).table("staging")
    staging = table.replace(cluster_by_cell(staging)) if is_arranged else staging
    settings({"spark.sql.files.maxPartitionBytes": 2**20})
    stored = store_validated(staging, index, table, is_arranged)
    widths = stored.groupBy("_metadata.file_name").agg(
        F.max("geom.x") - F.min("geom.x")
    )
    assert max(width for _, width in widths.collect()) < 15_000


def test_counts_include_duplicate_points_and_polygons(spark, holders):
    counts = count_within(points(spark, POSITIONS * 2), layer(spark, SHAPES), "n").drop(
        "geom"
    )
    assert dict(collect_rows(counts)) == {
        gid: 2 * sum(gid in matches for matches in holders)
        for gid in range(len(SHAPES))
    }


def test_null_and_empty_geometries_match_no_points(spark):
    located = PolygonIndex(layer(spark, [None, shape()])).locate(
        points(spark, [(0, 0), None])
    )
    assert [row.polygon for row in located.collect()] == [None, None]


def test_rejects_mismatched_srids(spark):
    projected, geographic = (
        shape([box(0, 0, 1, 1)], srid=srid) for srid in (6362, 4326)
    )
    with pytest.raises(PySparkException, match="SRID 4326 cannot join"):
        join_within(
            points(spark, [(50, 50)], srid=4326), layer(spark, [projected], "id")
        ).collect()
    with pytest.raises(ValueError, match="different coordinate systems"):
        PolygonIndex(layer(spark, [projected, geographic]))
