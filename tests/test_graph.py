"""Tests for graph operators on long chains, high-degree nodes and cycles."""

import random

import pytest

from domigrid.operators.graph import (
    build_ancestor_chains,
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from tests.brute_force.basics import group_by
from tests.brute_force.polygons import hop_distances
from tests.support.compare import collect_rows


def build_adjacency(edges: list[tuple]) -> dict:
    edges_by_source = group_by(edges + [(b, a) for a, b in edges], 0)
    return {
        node: [b for _, b in out_edges] for node, out_edges in edges_by_source.items()
    }


@pytest.mark.parametrize("batch_rows", [10_000, 20])
@pytest.mark.parametrize("name, kind", [(int, "bigint"), (lambda n: f"é{n}", "string")])
def test_connected_components_of_chain_star_and_random_edges(
    spark, settings, name, kind, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((700, n) for n in range(400, 600))]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(40)]
    edges = [(name(a), name(b)) for a, b in edges]
    labels = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}"))
    graph = build_adjacency(edges)
    assert sorted(collect_rows(labels)) == sorted(
        (node, min(hop_distances(node, graph))) for node in graph
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a bigint, b bigint")
    ).isEmpty()


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    edges = [
        (1, 10),
        (10, 11),
        (11, 12),
        (12, 2),
        (11, 13),
        (13, 14),
        (14, 15),
        (20, 21),
    ]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    sources_df = spark.sql("VALUES (2), (1)")
    actual = find_nearest_sources(symmetrize_edges(edges_df), sources_df)
    assert sorted(collect_rows(actual)) == [
        (10, 1, 1),
        (11, 2, 1),
        (12, 1, 2),
        (13, 3, 1),
        (14, 4, 1),
        (15, 5, 1),
    ]


def test_ancestor_chains_stop_at_root_missing_parent_or_cycle(spark):
    parents = {n: n - 1 for n in range(1, 40)} | {0: None, 50: 999, 51: 50, 60: 60}
    parents |= {70: 71, 71: 72, 72: 73, 73: 74, 74: 70, 75: 72, 76: 75}
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents.keys() - chain:
            chain.append(parents[chain[-1]])
        expected.append((node, chain))
    actual = build_ancestor_chains(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert {row.node for row in actual if row.beyond in row.chain} == {
        60,
        *range(70, 77),
    }
    assert {row.node for row in actual if row.beyond is None} == set(range(40))
