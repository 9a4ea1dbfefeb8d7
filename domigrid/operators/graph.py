"""Graph algorithms with no depth limit: connected components, nearest sources and ancestors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import named
from domigrid.operators.relational import append_layers
from domigrid.runtime import checkpoint, checkpoint_with_count, checkpoint_with_metrics


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``a, b`` in both directions."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def compute_component_labels(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest index in its component, given a 2 x N array of endpoints."""
    root = np.arange(n_nodes)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the lowest-hash node of its component within the batch."""
    for batch in batches:
        a, b, hash_a, hash_b = batch.columns
        encoded = pa.concat_arrays([a, b]).dictionary_encode()
        nodes = encoded.dictionary
        endpoints = encoded.indices.to_numpy().reshape(2, -1)
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoints] = [hash_a.to_numpy(), hash_b.to_numpy()]
        hash_order = np.argsort(hashes)
        root = compute_component_labels(np.argsort(hash_order)[endpoints], len(nodes))
        yield pa.record_batch(
            [nodes.take(hash_order), nodes.take(hash_order[root])], ["a", "b"]
        )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using an (old, new) mapping table, keeping unmapped values."""
    joined = df.join(mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with the lowest node in its ``component``.

    Each iteration rehashes the nodes and merges each into the lowest-hash node among itself and
    its neighbours, removing a constant fraction of nodes (Boegeholz, Brand and Todor 2020). Each
    task contracts its local edges before the shuffle. Iteration stops when no edges remain.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    mappings = []
    while True:
        hash_a, hash_b = (f"xxhash64({endpoint}, {len(mappings)})" for endpoint in "ab")
        stars = edges.selectExpr("a", "b", hash_a, hash_b).mapInArrow(
            _contract_to_stars, edges.schema
        )
        neighbours = symmetrize_edges(stars).groupBy("a")
        node = f"struct({hash_a} AS lot, a AS id)"
        neighbour = f"struct({hash_b} AS lot, b AS id)"
        mappings.append(
            checkpoint(
                neighbours.agg(*named(leader=f"min(least({node}, {neighbour})).id"))
            )
        )
        contracted = _remap_column(
            _remap_column(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a <> b")
        contracted = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, n_edges = checkpoint_with_count(contracted)
        if not n_edges:
            break

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labels = checkpoint(
            _remap_column(mapping.toDF("node", "component"), "component", labels)
        )
    return checkpoint(
        _remap_column(
            labels, "component", labels.groupBy("component").agg(F.min("node"))
        )
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest ``source`` of each non-source ``node`` reachable along edges ``a -> b``.

    ``hops`` is the shortest path length; ties go to the lowest source. The breadth-first search
    advances one hop per iteration and drops edges into visited nodes.
    """
    frontier = sources.toDF("a").selectExpr("a", "0 AS hops", "a AS source")
    visited = []
    while True:
        edges = checkpoint(edges.join(frontier.selectExpr("a AS b"), "b", "left_anti"))
        candidates = edges.join(frontier, "a").groupBy(F.col("b").alias("a"))
        nearest = candidates.agg(*named(hops="min(hops) + 1", source="min(source)"))
        frontier, frontier_size = checkpoint_with_count(nearest)
        visited.append(frontier)
        if not frontier_size:
            return append_layers(visited).withColumnRenamed("a", "node")


def build_ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` to build a ``chain`` of each ``node`` and its distinct ancestors.

    ``beyond`` is the parent of the chain's last node: null at a root, a chain member for a cycle,
    and otherwise a dangling reference. Pointer jumping doubles the chain length each iteration.
    """
    chains = nodes.selectExpr(
        "node",
        "array(node) AS chain",
        "parent AS beyond",
        "coalesce(parent <> node, false) AS open",
    )
    while True:
        ancestor_chains = chains.selectExpr(
            "node AS beyond", "chain AS more", "beyond AS further"
        )
        has_match = "more IS NOT NULL"
        can_extend = (
            "further IS NOT NULL AND NOT array_contains(concat(chain, more), further)"
        )
        extended = (
            chains.filter("open")
            .join(ancestor_chains, "beyond", "left")
            .selectExpr(
                "node",
                f"IF({has_match}, array_distinct(concat(chain, more)), chain) AS chain",
                f"IF({has_match}, further, beyond) AS beyond",
                f"{has_match} AND {can_extend} AS open",
            )
        )
        chains, metrics = checkpoint_with_metrics(
            extended.unionByName(chains.filter("NOT open")).hint("rebalance"),
            n_open="count_if(open)",
        )
        if not metrics["n_open"]:
            return chains.drop("open")
