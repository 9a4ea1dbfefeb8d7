"""Tests for nearest-neighbour search and clustering against brute force on sparse and dense data."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from domigrid.kernels import nearest as trees
from domigrid.operators import proximity
from domigrid.operators.clustering import cluster_by_distance
from domigrid.operators.proximity import BlockedSiteIndex, SiteIndex
from tests.brute_force.addresses import nearest, segment_distance
from tests.brute_force.polygons import hop_distances
from tests.support.compare import assert_same_rows, collect_rows

RADIUS = 10.0


def random_skewed_points(seed: int, count: int) -> list[tuple]:
    """Generate an equal mix of uniform, densely clustered and duplicate points."""
    rng = random.Random(seed)
    samplers = [
        lambda: (float(rng.randrange(-60, 60)), float(rng.randrange(-60, 60))),
        lambda: (rng.gauss(3, 1), rng.gauss(-1, 1)),
        lambda: rng.choice([(0.0, 0.0), (6.0, 8.0), (-40.0, 20.0)]),
    ]
    return [samplers[n % 3]() for n in range(count)]


SITES = random_skewed_points(1, 450)
PROBES = random_skewed_points(2, 240)


def make_indexed_frame(spark, rows: list, schema: str):
    return spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def probes(spark):
    return make_indexed_frame(
        spark, [*PROBES, (None, None)], "probe int, x double, y double"
    )


@pytest.mark.parametrize("broadcast_bytes", [2**24, 0])
@pytest.mark.parametrize("root_size", [1000, 12])
def test_k_nearest_matches_brute_force(
    spark, probes, monkeypatch, root_size, broadcast_bytes
):
    monkeypatch.setattr(proximity, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(proximity, "PROBES_PER_SALT", 20)
    sites = make_indexed_frame(
        spark, [*SITES, (None, None)], "site int, x1 double, y1 double"
    )
    index = SiteIndex(sites, ["site"], RADIUS, k=3, root_size=root_size)
    expected = []
    for probe, probe_xy in enumerate(PROBES):
        distances = [
            (math.dist(probe_xy, site_xy), site) for site, site_xy in enumerate(SITES)
        ]
        ranked = sorted((round(d, 3), site, d) for d, site in distances if d <= RADIUS)
        expected += [
            (probe, rank, *neighbour[1:])
            for rank, neighbour in enumerate(ranked[:3], 1)
        ]
    actual = index.k_nearest(probes, ["probe"], "place").select(
        "probe", "place", "site", "distance"
    )
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("root_size", [1000, 12])
def test_totals_within_radius_match_brute_force(spark, probes, root_size):
    weighted_sites = [(*site_xy, n) for site_xy, n in Counter(SITES).items()]
    sites = make_indexed_frame(
        spark, weighted_sites, "site int, x1 double, y1 double, n bigint"
    )
    index = SiteIndex(sites, ["site"], RADIUS, weight="n", root_size=root_size)
    matched_probe_ids = (
        n
        for (n, probe_xy), site_xy in product(enumerate(PROBES), SITES)
        if math.dist(probe_xy, site_xy) <= RADIUS
    )
    expected = Counter(matched_probe_ids)
    assert (
        dict(collect_rows(index.total_within(probes, ["probe"], "total"))) == expected
    )
    assert sorted(collect_rows(index.any_within(probes, ["probe"]))) == [
        (n,) for n in sorted(expected)
    ]


@pytest.mark.parametrize(
    "radius, root_size", [(RADIUS, 1000), (RADIUS, 25), (math.inf, 25)]
)
def test_nearest_segment_matches_brute_force(spark, probes, radius, root_size):
    segments = [(*a, *b) for a, b in zip(SITES[:90], SITES[3:])]
    sites = make_indexed_frame(
        spark, segments, "site int, x1 double, y1 double, x2 double, y2 double"
    )
    index = SiteIndex(
        sites, ["site"], radius, gridded=radius < math.inf, root_size=root_size
    )
    expected = []
    for probe, probe_xy in enumerate(PROBES):
        distances = [
            (segment_distance(probe_xy, s[:2], s[2:]), n)
            for n, s in enumerate(segments)
        ]
        if best := nearest(distances, radius):
            expected.append((probe, *best))
    assert_same_rows(collect_rows(index.nearest(probes, ["probe"])), expected)


def test_index_prunes_candidates_in_dense_cluster(spark):
    dense_sites = spark.range(40_000).selectExpr(
        "id AS site", "id % 200 / 50 AS x1", "id DIV 200 / 50 AS y1"
    )
    probes = dense_sites.filter("site % 97 = 0").toDF("probe", "x", "y")
    pairs = SiteIndex(dense_sites, ["site"], RADIUS, k=3).candidates(probes, ["probe"])
    assert pairs.count() / probes.count() < 400


@pytest.mark.parametrize("radius", [0.4, 5.0, 10.0])
def test_clusters_match_connected_components(spark, radius):
    keyed = [(n % 2, *site_xy) for n, site_xy in enumerate(SITES)]
    adjacency = {
        m: [
            n
            for n, b in enumerate(keyed)
            if a[0] == b[0] and math.dist(a[1:], b[1:]) <= radius
        ]
        for m, a in enumerate(keyed)
    }
    points = make_indexed_frame(
        spark, keyed, "gid bigint, side int, x double, y double"
    )
    actual = cluster_by_distance(points, radius, keys=["side"]).select("gid", "cluster")
    assert dict(collect_rows(actual)) == {
        n: min(hop_distances(n, adjacency)) for n in adjacency
    }


@pytest.mark.parametrize("district_size", [10_000, 700, 0])
def test_nearest_per_block_matches_brute_force(spark, district_size):
    # Districts meet at the origin. Some ids span several rows, and some rows have no blocking key.
    sites = [
        (n % 400, n, *xy) for n, xy in enumerate([*SITES, (900.0, 0.0), (2000.0, 0.0)])
    ]
    probes = [(n % 200 or None, n, *xy) for n, xy in enumerate([*PROBES, (910.0, 0.0)])]
    invalid_points = [(1, 1, None, None), (1, 1, math.nan, 0.0), (1, 1, math.inf, 0.0)]

    def get_block_keys(n: int) -> set:
        return {n % 3, 10 + n % 50} - {0, 10}

    def block_keys_expr(column: str) -> str:
        return f"array(nullif({column} % 3L, 0), nullif(10 + {column} % 50, 10))"

    best = {}
    for (probe, n, *probe_xy), (site, m, *site_xy) in product(probes, sites):
        d = math.dist(probe_xy, site_xy)
        for block in get_block_keys(n) & get_block_keys(m) if d <= RADIUS else ():
            best[probe, block] = min(
                best.get((probe, block), (math.inf,)), (round(d, 3), site, d)
            )
    expected = {(probe, site, d) for (probe, _), (_, site, d) in best.items()}

    sites_df = spark.createDataFrame(
        sites * 2 + invalid_points, "site int, m int, x double, y double"
    )
    probes_df = spark.createDataFrame(
        probes + invalid_points, "probe int, n int, x double, y double"
    )
    index = BlockedSiteIndex(
        sites_df, block_keys_expr("m"), ["site"], RADIUS, district_size
    )
    actual = index.nearest_per_block(probes_df, block_keys_expr("n"), ["probe"])
    assert_same_rows(collect_rows(actual), list(expected))


@pytest.mark.parametrize("spread", [0.0, 1e-5, 1.0])
def test_tree_search_prunes_sites_in_dense_block(monkeypatch, spread):
    rng = np.random.default_rng(0)
    batch_sizes = []
    distance = trees.distance
    sites = rng.normal(0, spread, (20_000, 2)) @ [1, 1j]
    probes = rng.normal(0, 2, (300, 2)) @ [1, 1j]
    monkeypatch.setattr(trees, "VISITS_PER_STEP", 100)
    monkeypatch.setattr(
        trees,
        "distance",
        lambda delta: batch_sizes.append(len(delta)) or distance(delta),
    )
    index = trees.BlockTrees(sites, np.arange(len(sites)), np.zeros(len(sites), int))
    _, actual = index.nearest(probes, np.zeros(len(probes), int), RADIUS, 0.001)
    assert actual.tolist() == [
        np.floor(distance(probe - sites) * 1000 + 0.5).argmin() for probe in probes
    ]
    assert max(batch_sizes) <= 100 and sum(batch_sizes) < len(probes) * len(sites) / 20
