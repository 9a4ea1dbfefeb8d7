"""Tests for polygon joins, unions and differences, using JTS as the reference."""

import math
import random
from itertools import combinations, product

import pyarrow as pa
import pytest

from domigrid.functions import double
from domigrid.functions.shapes import area_within_bbox
from domigrid.kernels import batches
from domigrid.kernels.edges import Polygons
from domigrid.operators import skew, tiles
from domigrid.operators.dissolve import dissolve, erase, union_area
from domigrid.operators.overlay import (
    assign_largest_overlap,
    intersect_layers,
    self_join_intersects,
)
from domigrid.plans.polygons.overlays import postcode_municipality_crosswalk
from tests.support.builders import add_rows, box, layer, point, ring, shape
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.jts import Figure, polygons_of


def random_star_ring(
    rng: random.Random, x: int, y: int, radius: int, n_points: int
) -> list:
    """Build a concave ring with integer coordinates, so shapes often share vertices and edges."""
    polar_coords = [
        (rng.uniform(0.55, 1) * radius, math.tau * n / n_points)
        for n in range(n_points)
    ]
    vertices = [
        (x + round(r * math.cos(a)), y + round(r * math.sin(a)))
        for r, a in polar_coords
    ]
    return ring(*sum(vertices, ()))[:: rng.choice((1, -1))]


@pytest.fixture(scope="module")
def small(jts) -> list:
    rng = random.Random(7)

    def random_polygon() -> list:
        x = rng.randrange(-45, 45)
        y = rng.randrange(-45, 45)
        shell = rng.choice(
            [random_star_ring(rng, x, y, 6, 7), box(x - 4, y - 4, x + 4, y + 4)]
        )
        return [shell, box(x - 1, y - 1, x + 1, y + 1)][: rng.randint(1, 2)]

    generated = [
        [random_polygon() for _ in range(rng.choice((1, 1, 2)))] for _ in range(140)
    ]
    fixed = [
        [[box(-10, -10, 10, 10)]],
        [[box(10, 10, 12, 12)]],
        [[box(12.05, 10, 14, 12)]],
    ]
    return fixed + [parts for parts in generated + generated[:3] if jts.is_valid(parts)]


@pytest.fixture(scope="module")
def large(jts) -> list:
    circle = [
        (round(40 * math.cos(n / 20)), round(40 * math.sin(n / 20))) for n in range(125)
    ]
    zones = [
        [[ring(*sum(circle, ())), box(-10, -10, 10, 10)], [box(-2, -2, 2, 2)]],
        [[random_star_ring(random.Random(8), 5, -5, 50, 40)]],
        [[box(0, -60, 60, 60)]],
        [[box(3, 3, 4, 4)]],
    ]
    assert all(map(jts.is_valid, zones))
    return zones


def frame(spark, shapes: list, key: str = "gid"):
    return layer(spark, [*(shape(*parts) for parts in shapes), shape(), None], key)


def to_figures(jts, shapes: list) -> list[Figure]:
    return [Figure(jts.multipolygon(parts)) for parts in shapes]


def assert_same_region(jts, geom: dict, expected) -> None:
    result = jts.multipolygon(polygons_of(geom))
    assert result.isValid()
    assert result.getArea() == pytest.approx(expected.getArea(), abs=1e-7)
    assert result.difference(expected.buffer(1e-7)).getArea() < 1e-7


def test_intersections_match_jts(spark, jts, small, large):
    pairs = intersect_layers(frame(spark, small), frame(spark, large, "zone"))
    actual = {row[:2]: row[2:] for row in collect_rows(pairs)}
    expected = {
        (gid, zone): (left, right)
        for (gid, left), (zone, right) in product(
            *(enumerate(to_figures(jts, s)) for s in (small, large))
        )
        if left.meets(right)
    }
    assert actual.keys() == expected.keys()
    assert any(area == 0 for area, _, _ in actual.values())
    for pair, (area, covered, geom) in actual.items():
        left, right = expected[pair]
        assert area == pytest.approx(left.common_area(right), abs=1e-7)
        assert covered == right.geometry.covers(left.geometry)
        assert_same_region(jts, geom, left.geometry.intersection(right.geometry))
    assert "NestedLoop" not in get_physical_plan(
        pairs
    ) and "Cartesian" not in get_physical_plan(pairs)


def test_salting_skewed_cells_preserves_pairs(spark, small, large, monkeypatch):
    def collect_pairs() -> list[tuple]:
        intersections = intersect_layers(
            frame(spark, small + small[:1] * 40), frame(spark, large, "zone")
        )
        return collect_rows(intersections.drop("geom"))

    expected = collect_pairs()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "PAIRING_ROWS_PER_SALT", 5)
    assert_same_rows(collect_pairs(), expected)


@pytest.mark.parametrize("reach", [0.0, 0.1, 1.5])
def test_self_join_matches_jts(spark, jts, small, reach):
    pairs = self_join_intersects(frame(spark, small), reach).selectExpr(
        "a.gid a", "b.gid b", "area"
    )
    all_pairs = combinations(enumerate(to_figures(jts, small)), 2)
    expected = [
        (m, n, a.common_area(b)) for (m, a), (n, b) in all_pairs if a.meets(b, reach)
    ]
    assert_same_rows(collect_rows(pairs), expected)


@pytest.mark.parametrize("fan_in", [1000, 3])
def test_dissolve_is_independent_of_fan_in(spark, jts, small, fan_in):
    keyed = frame(spark, small).selectExpr("nullif(least(gid, 2), 1) AS key", "geom")
    dissolved = dict(collect_rows(dissolve(keyed, ["key"], fan_in)))
    groups = {0: small[:1], None: small[1:2], 2: small[2:]}
    assert dissolved.keys() == groups.keys()
    for key, members in groups.items():
        assert_same_region(
            jts, dissolved[key], jts.union(map(jts.multipolygon, members))
        )


def test_union_area_counts_overlaps_once(spark, jts, small, large):
    keyed = frame(spark, small + large).selectExpr("gid % 2 AS key", "geom")
    expected = [
        (k, jts.union(map(jts.multipolygon, (small + large)[k::2])).getArea())
        for k in (0, 1)
    ]
    assert_same_rows(collect_rows(union_area(keyed, ["key"])), expected, 1e-6)


def test_union_area_uses_one_python_worker_per_task(spark, small):
    plan_tree = get_physical_plan(union_area(frame(spark, small), ["gid"])).split(
        "\n\n"
    )[0]
    assert plan_tree.count("Python") == 1


@pytest.mark.parametrize(
    "corners",
    [(-10, -10, 10, 10), (-33.5, 2, 7, 41.25), (3, -70, 4, 70), (-90, -90, -70, 90)],
)
def test_area_within_bbox_matches_jts(spark, jts, small, large, corners):
    bbox = jts.multipolygon([[box(*corners)]])
    areas = [
        jts.multipolygon(parts).intersection(bbox).getArea() for parts in small + large
    ]
    area_expr = f"{area_within_bbox('geom', *map(double, corners))} AS area"
    actual = frame(spark, small + large).selectExpr("gid", area_expr)
    assert_same_rows(collect_rows(actual), enumerate([*areas, 0.0, None]))


def with_vertex_limit(kernel):
    """Wrap a kernel to raise MemoryError if one call receives more than 25,000 vertices."""

    def wrapper(polygons: pa.ListArray, *args, **kwargs):
        if (n_vertices := len(Polygons.from_arrow(polygons).points)) > 25_000:
            raise MemoryError(f"{n_vertices} vertices in one call")
        return kernel(polygons, *args, **kwargs)

    return wrapper


def dense_square(x: int, side: int = 100) -> list:
    """Build a square ring with a vertex at every integer point on its boundary."""
    half_ring = [(n, 0) for n in range(side)] + [(side, n) for n in range(side)]
    vertices = half_ring + [(side - dx, side - dy) for dx, dy in half_ring]
    return ring(*(value for dx, dy in vertices for value in (x + dx, dy)))


def test_union_limits_vertices_per_batch(spark, monkeypatch):
    for name in ("union_batch", "combine_batch"):
        monkeypatch.setattr(batches, name, with_vertex_limit(getattr(batches, name)))
    squares = [[[dense_square(n // 2 * 1000 + n % 2 * 50)]] for n in range(301)]
    keyed = frame(spark, squares).selectExpr("gid DIV 2 AS key", "geom")
    expected = [(key, 15_000.0) for key in range(150)] + [(150, 10_000.0)]
    assert_same_rows(collect_rows(union_area(keyed, ["key"])), expected)


def test_tiling_limits_vertices_per_batch(spark, monkeypatch):
    monkeypatch.setattr(tiles, "tile_batch", with_vertex_limit(tiles.tile_batch))
    zones = frame(spark, [[[dense_square(n * 1000)]] for n in range(150)], "zone")
    parcels = frame(
        spark, [[[box(n * 1000 - 5, 10, n * 1000 + 5, 20)]] for n in range(150)]
    )
    pairs = intersect_layers(parcels, zones).select("gid", "zone", "area")
    assert_same_rows(collect_rows(pairs), [(n, n, 50.0) for n in range(150)])


def test_crosswalk_limits_vertices_per_batch(spark, tmp_path, monkeypatch):
    for name in ("overlay_batch", "union_batch", "combine_batch"):
        monkeypatch.setattr(batches, name, with_vertex_limit(getattr(batches, name)))
    boundaries = {
        "south": box(-10, -10, 200_000, 25),
        "north": box(-10, 25, 200_000, 200),
    }
    tables = {
        "municipalities": [
            {"gid": gid, "nomgeo": name, "geom": shape([shell])}
            for gid, (name, shell) in enumerate(boundaries.items())
        ],
        "postal_polygons": [
            {"gid": n, "cp": f"{n:05}", "geom": shape([dense_square(n * 1000)])}
            for n in range(150)
        ],
        "address_points": [
            {"gid": n, "geom": point(n * 1000 + 50, 50)} for n in range(150)
        ],
    }
    for table, rows in tables.items():
        add_rows(spark, tmp_path, table, rows)
    shares = [(0, "south", 2500.0, 0.25, 0, 0.0), (1, "north", 7500.0, 0.75, 1, 1.0)]
    expected = [(f"{n:05}", *share) for n in range(150) for share in shares]
    assert_same_rows(
        collect_rows(postcode_municipality_crosswalk(spark, str(tmp_path))), expected
    )


def test_erase_matches_jts_difference(spark, jts, small, large):
    mask = jts.union(map(jts.multipolygon, small))
    remaining = dict(
        collect_rows(erase(frame(spark, large), frame(spark, small, "cover")))
    )
    for gid, parts in enumerate(large):
        assert_same_region(
            jts, remaining[gid], jts.multipolygon(parts).difference(mask)
        )


def test_overlap_ties_within_tolerance_resolve_to_lowest_zone_id(spark):
    zones = frame(spark, [[[box(0, 0, 10, 10)]], [[box(10, 0, 20, 10)]]], "zone_id")
    polygons = frame(
        spark, [[[box(8, 0, 12.05, 1)]], [[box(8, 0, 12.2, 1)]], [[box(20, 0, 21, 1)]]]
    )
    assigned = assign_largest_overlap(polygons, zones, "gid", {"best": "true"})
    assert dict(collect_rows(assigned.select("gid", "best.zone_id"))) == {
        0: 0,
        1: 1,
        2: 1,
    }
