"""Nearest-neighbour and radius searches with bounded cost per probe, even in dense areas.

Sites are points ``x1, y1`` or segments ending at ``x2, y2``, indexed by key and grid cell. Nodes
over capacity are split recursively into a bounding-box tree. Probes (query points ``x, y``) visit
only the boxes that can affect their result, and are then joined to the sites in those leaves.

Points with many keys are first shuffled by district, then indexed by key within each district.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from domigrid.functions import columns, double, named
from domigrid.kernels import nearest
from domigrid.operators import grid
from domigrid.operators.relational import append_layers, top_n_per_key, min_row_per_key
from domigrid.operators.skew import hint_build_side, checkpoint_with_size, salted_join
from domigrid.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_by_key,
    partition_count,
    write_scratch,
)

# Distances within a millimetre of each other are treated as ties.
DISTANCE_TOLERANCE = 0.001
SITES_PER_ROOT = 512
SITES_PER_LEAF = 256
SPLITS_PER_AXIS = 8
PROBES_PER_SALT = 10_000
BROADCAST_BYTES = 64 * 2**20
RADII_ACROSS_DISTRICT = 32
ROWS_PER_DISTRICT = 250_000
ROWS_PER_TASK = 1_000_000


def euclidean_norm(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean length of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def zero_if_touching(distance: str) -> str:
    """Return SQL that snaps a distance below the tolerance to 0."""
    return f"IF({distance} < {double(DISTANCE_TOLERANCE)}, 0D, {distance})"


def select_nearest(
    candidates: DataFrame, probe_key: list[str], site_key: list[str]
) -> DataFrame:
    """Return each probe's minimum ``distance`` and nearest site, breaking ties by site key."""
    per_site = candidates.groupBy(*probe_key, *site_key).agg(
        F.min("distance").alias("distance")
    )
    closest = min_row_per_key(
        per_site, probe_key, "distance", DISTANCE_TOLERANCE, site_key
    )
    return closest.drop("distance").withColumnRenamed("least", "distance")


_PROJECTION = "(x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)"
_SQUARED_LENGTH = "(x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)"
_SEGMENT_FRACTION = (
    f"least(greatest(try_divide({_PROJECTION}, {_SQUARED_LENGTH}), 0D), 1D)"
)
_DISTANCE_TO_SEGMENT = euclidean_norm(
    *(f"{a} - {a}1 - {_SEGMENT_FRACTION} * ({a}2 - {a}1)" for a in "xy")
)
_DISTANCE_TO_POINT = euclidean_norm("x - x1", "y - y1")
_MIN_DISTANCE_TO_BBOX = euclidean_norm(
    *(f"greatest({a}min - {a}, {a} - {a}max, 0D)" for a in "xy")
)
_MAX_DISTANCE_TO_BBOX = euclidean_norm(
    *(f"greatest({a} - {a}min, {a}max - {a})" for a in "xy")
)
_DISTANCE_MILLIMETRES = f"floor(distance * {round(1 / DISTANCE_TOLERANCE)} + 0.5D)"


def _split_index_sql(midpoint: str, axis: str) -> str:
    """Return SQL for the index of the node split containing a site's midpoint along one axis."""
    fraction = (
        f"coalesce(try_divide({midpoint} - _{axis}min, _{axis}max - _{axis}min), 0D)"
    )
    return (
        f"string(least(floor({SPLITS_PER_AXIS} * {fraction}), {SPLITS_PER_AXIS - 1}))"
    )


class _NodeTable(NamedTuple):
    """Rows keyed by tree node, with a flag for whether their measured size allows a broadcast."""

    frame: DataFrame
    are_few: bool = False


class SiteIndex:
    """Spatial index for finding the ``k`` nearest sites within ``radius`` with matching ``keys``.

    ``tie_break`` orders coincident sites, of which only the first ``k`` can ever be returned.
    If ``gridded`` is false, each key has a single root node; use this when a key's sites are close
    together or the radius is unlimited. Root nodes with more than ``root_size`` sites are split.
    Searches read their probes more than once.
    """

    def __init__(
        self,
        sites: DataFrame,
        tie_break: Sequence[str],
        radius: float = math.inf,
        keys: Sequence[str] = (),
        k: int = 1,
        weight: str = "1",
        gridded: bool = True,
        root_size: int = SITES_PER_ROOT,
    ):
        self._tie_break = list(tie_break)
        self._radius = radius
        self._k = k
        self._weight = weight
        self._limit = "double('inf')" if math.isinf(radius) else double(radius)
        self._are_segments = "x2" in sites.columns
        self._side = 2 * radius if gridded else None
        self._node = [*keys, *(grid.CELL_COLUMNS if gridded else []), "_path"]
        if gridded and self._are_segments:
            sites = grid.explode_segment_cells(sites, self._side)
        elif gridded:
            sites = grid.with_cell(sites, self._side, "x1", "y1")
        sites = sites.dropna(subset=[*keys, "x1"]).withColumn("_path", F.lit(""))
        self._levels: list[_NodeTable] = []
        sites, n_bytes = checkpoint_with_size(sites)
        self._leaves = _NodeTable(
            self._grow(sites, root_size), n_bytes <= BROADCAST_BYTES
        )

    def _grow(self, sites: DataFrame, capacity: int) -> DataFrame:
        """Split oversized nodes level by level, and return all sites with their leaf path.

        Each level stores every child's site count, weight and bounding box, plus the ``x1, y1`` of
        one representative site.
        """
        extent_aggs = {}
        child_aggs = {"_weight": f"sum({self._weight})"}
        split_indices = []
        for axis in "xy":
            start = f"{axis}1"
            end = f"{axis}2" if self._are_segments else f"{axis}1"
            midpoint = f"({start} + {end}) / 2"
            split_indices.append(_split_index_sql(midpoint, axis))
            extent_aggs |= {
                f"_{axis}min": f"min({midpoint})",
                f"_{axis}max": f"max({midpoint})",
            }
            child_aggs[f"{axis}min"] = f"min(least({start}, {end}))"
            child_aggs[f"{axis}max"] = f"max(greatest({start}, {end}))"
            child_aggs[start] = f"min_by({start}, xxhash64(x1, y1))"
        path_cols = columns(
            _parent="_path", _path=f"concat_ws('/', _path, {', '.join(split_indices)})"
        )
        location_key = [
            *self._node,
            *(grid.SEGMENT_COLUMNS if self._are_segments else ["x1", "y1"]),
        ]

        site_cols = sites.columns
        leaves = []
        split_condition = f"_n > {capacity}"
        while True:
            node_stats = sites.groupBy(*self._node).agg(
                *named(_n="count(*)", **extent_aggs)
            )
            oversized, n_bytes = checkpoint_with_size(node_stats.where(split_condition))
            if not n_bytes:
                return append_layers([*leaves, sites.select(*site_cols)])
            oversized = (
                F.broadcast(oversized) if n_bytes <= BROADCAST_BYTES else oversized
            )
            leaves.append(
                sites.join(oversized, self._node, "left_anti").select(*site_cols)
            )
            sites = sites.join(oversized, self._node)
            if not self._levels:
                # Keep only the first k coincident sites, since no split can separate them.
                sites = top_n_per_key(sites, location_key, self._tie_break, self._k)
                is_splittable = "(_xmin < _xmax OR _ymin < _ymax)"
                split_condition = (
                    f"_n > {min(capacity, SITES_PER_LEAF)} AND {is_splittable}"
                )
            sites = checkpoint(
                sites.withColumns(path_cols).select(*site_cols, "_parent")
            )
            children = sites.groupBy(*self._node, "_parent").agg(
                *named(_n="count(*)", **child_aggs)
            )
            by_parent = children.withColumnsRenamed(
                {"_path": "_child", "_parent": "_path"}
            )
            by_parent, n_bytes = checkpoint_with_size(by_parent)
            self._levels.append(_NodeTable(by_parent, n_bytes <= BROADCAST_BYTES))

    def _at_roots(self, probes: DataFrame, probe_key: list[str]) -> DataFrame:
        probes = probes.where("x IS NOT NULL")
        # Broadcast joins keep the probes' partitioning, so the partitions must be balanced.
        if self._levels:
            probes = checkpoint(repartition_by_key(probes, *probe_key))
        elif self._leaves.are_few:
            probes = repartition_by_key(probes, *probe_key)
        probes = probes.selectExpr("*", "'' AS _path", f"{self._limit} AS _bound")
        return (
            grid.explode_radius_cells(probes, self._radius, self._side)
            if self._side
            else probes
        )

    def _meet(
        self, frontier: DataFrame, nodes: _NodeTable, probe_key: list[str]
    ) -> DataFrame:
        if nodes.are_few:
            return frontier.join(F.broadcast(nodes.frame), self._node)
        salt_cols = [*probe_key, "x", "y"]
        return salted_join(
            frontier, nodes.frame, self._node, "inner", salt_cols, PROBES_PER_SALT
        )

    def _pairs(self, frontiers: list[DataFrame], probe_key: list[str]) -> DataFrame:
        pairs = self._meet(append_layers(frontiers), self._leaves, probe_key)
        distance = f"{_DISTANCE_TO_SEGMENT if self._are_segments else _DISTANCE_TO_POINT} AS distance"
        return pairs.selectExpr("*", distance).where("distance <= _bound")

    def _step_down(
        self,
        frontier: DataFrame,
        children: _NodeTable,
        probe_key: list[str],
        unless: str = "false",
    ) -> DataFrame:
        joined = self._meet(frontier, children, probe_key)
        joined = joined.where(f"{_MIN_DISTANCE_TO_BBOX} <= _bound AND NOT {unless}")
        return checkpoint(
            joined.withColumn("_path", F.col("_child")).select(*frontier.columns)
        )

    def candidates(self, probes: DataFrame, probe_key: list[str]) -> DataFrame:
        """Return candidate probe-site pairs with ``distance``, including all nearest and ties."""
        # The distance to a representative site is an upper bound for the nearest site. For the
        # k nearest, use the farthest corner of a box that holds at least k sites.
        upper_bound = (
            _DISTANCE_TO_POINT
            if self._k == 1
            else f"IF(_n >= {self._k}, {_MAX_DISTANCE_TO_BBOX}, NULL)"
        )
        new_bound = (
            f"least(min(_bound), min({upper_bound}) + {double(2 * DISTANCE_TOLERANCE)})"
        )
        frontiers = [self._at_roots(probes, probe_key)]
        for children in self._levels:
            joined = self._meet(frontiers[-1], children, probe_key)
            bounds = joined.groupBy(*probe_key).agg(*named(_bound=new_bound))
            bounded = checkpoint(frontiers[-1].drop("_bound").join(bounds, probe_key))
            frontiers.append(self._step_down(bounded, children, probe_key))
        return self._pairs(frontiers, probe_key).drop("_bound", "_path")

    def nearest(self, probes: DataFrame, probe_key: list[str]) -> DataFrame:
        """Return the nearest site's ``distance`` and ``tie_break`` columns per matched probe."""
        return select_nearest(
            self.candidates(probes, probe_key), probe_key, self._tie_break
        )

    def k_nearest(
        self, probes: DataFrame, probe_key: list[str], rank_col: str
    ) -> DataFrame:
        """Return each probe's ``k`` nearest sites, by whole millimetres and then ``tie_break``."""
        order_by = [_DISTANCE_MILLIMETRES, *self._tie_break]
        return top_n_per_key(
            self.candidates(probes, probe_key), probe_key, order_by, self._k, rank_col
        )

    def any_within(self, probes: DataFrame, group_key: list[str]) -> DataFrame:
        """Return the groups in which at least one probe has a site within the radius.

        A group's search stops early once any of its probes has a representative site in range.
        """
        frontiers = [self._at_roots(probes, [*group_key, "x", "y"])]
        matches = []
        for children in self._levels:
            in_range = self._meet(frontiers[-1], children, group_key).where(
                f"{_DISTANCE_TO_POINT} <= _bound"
            )
            matches.append(checkpoint(in_range.select(*group_key).distinct()))
            unmatched = frontiers[-1].join(matches[-1], group_key, "left_anti")
            frontiers.append(self._step_down(unmatched, children, group_key))
        return append_layers(
            [*matches, self._pairs(frontiers, group_key).select(*group_key)]
        ).distinct()

    def total_within(
        self, probes: DataFrame, probe_key: list[str], output_col: str
    ) -> DataFrame:
        """Sum the ``weight`` of all sites within the radius of each probe that has a match.

        Sites must have distinct locations. A box entirely within the radius contributes its
        precomputed weight without being traversed.
        """
        frontiers = [self._at_roots(probes, probe_key)]
        weights = []
        is_contained = f"{_MAX_DISTANCE_TO_BBOX} <= _bound"
        for children in self._levels:
            boxes = self._meet(frontiers[-1], children, probe_key).where(is_contained)
            weights.append(boxes.select(*probe_key, "_weight"))
            frontiers.append(
                self._step_down(frontiers[-1], children, probe_key, unless=is_contained)
            )
        leaf_pairs = self._pairs(frontiers, probe_key)
        weights.append(leaf_pairs.selectExpr(*probe_key, f"{self._weight} AS _weight"))
        return (
            append_layers(weights)
            .groupBy(*probe_key)
            .agg(F.sum("_weight").alias(output_col))
        )


def _filter_finite_points(points: DataFrame) -> DataFrame:
    return points.where("abs(x) + abs(y) < double('inf')")


def _with_district(cells: DataFrame) -> DataFrame:
    return cells.withColumn("_district", F.xxhash64(*grid.CELL_COLUMNS)).drop(
        *grid.CELL_COLUMNS
    )


def _extract_block_memberships(
    points: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's position as a complex number, and all non-null (row, block) pairs."""
    block_lists = points["_blocks"].combine_chunks()
    row_idx = block_lists.value_parent_indices()
    block_ids = block_lists.flatten()
    coords = points["x"].to_numpy() + 1j * points["y"].to_numpy()
    return (
        coords,
        row_idx.filter(block_ids.is_valid()).to_numpy(),
        block_ids.drop_null().to_numpy(),
    )


class BlockedSiteIndex:
    """Nearest-site search like ``SiteIndex``, for points ``x, y`` with many blocking keys each.

    ``blocks_sql`` is SQL for a point's array of bigint keys; nulls are skipped. Replicating every
    point per key and cell would take many times the input size on disk, so each point is shuffled
    once, to its district (a square spatial partition), whose trees are built within one task. Sites
    near a border are also replicated to the adjacent districts. A district with more than
    ``max_district_rows`` points is too large for one task and uses a distributed ``SiteIndex``.
    """

    def __init__(
        self,
        sites: DataFrame,
        blocks_sql: str,
        tie_break: Sequence[str],
        radius: float,
        max_district_rows: int = ROWS_PER_DISTRICT,
    ):
        self._blocks = blocks_sql
        self._tie_break = list(tie_break)
        self._radius = radius
        self._district_size = max_district_rows
        padded_radius = radius + DISTANCE_TOLERANCE
        self._side = RADII_ACROSS_DISTRICT * padded_radius
        self._sites = _with_district(
            grid.explode_radius_cells(
                _filter_finite_points(sites), padded_radius, self._side
            )
        )

    def _search_in_tasks(
        self, sites: DataFrame, probes: DataFrame, blocks_sql: str, n_tasks: int
    ) -> DataFrame:
        """Find each probe's nearest sites, searching each district within a single task.

        Final pairs are emitted once, with a null ``_block``. Pairs that still need ranking or
        deduplication against other rows are emitted per ``_block``.
        """
        radius = self._radius
        sort_keys = [(name, "ascending") for name in self._tie_break]
        drop_cols = "x", "y", "_district", "_repeats"
        probe_schema = probes.drop(*drop_cols).schema
        site_schema = sites.drop(*drop_cols).schema
        schema = (
            StructType([*probe_schema, *site_schema])
            .add("distance", "double")
            .add("_block", "long")
        )
        arrow_schema = to_arrow_schema(schema)

        def search_district(sites: pa.Table, probes: pa.Table) -> pa.Table:
            if not len(sites) or not len(probes):
                return arrow_schema.empty_table()
            sites = sites.sort_by(sort_keys, null_placement="at_start")
            site_coords, site_idx, site_blocks = _extract_block_memberships(sites)
            if not len(site_idx):
                return arrow_schema.empty_table()
            probe_coords, probe_idx, probe_blocks = _extract_block_memberships(probes)
            trees = nearest.BlockTrees(site_coords, site_idx, site_blocks)
            matched, site_idx = trees.nearest(
                probe_coords[probe_idx], probe_blocks, radius, DISTANCE_TOLERANCE
            )
            probe_idx = probe_idx[matched]
            probe_blocks = probe_blocks[matched]
            distance = nearest.distance(probe_coords[probe_idx] - site_coords[site_idx])

            _, unique_idx = np.unique(
                probe_idx * len(sites) + site_idx, return_index=True
            )
            # Two sites with identical tie-break values may produce duplicate rows for a probe.
            _, site_key_ids = np.unique(
                sites["_name"].to_numpy()[site_idx[unique_idx]], return_inverse=True
            )
            pair_ids, n_sites = np.unique(
                probe_idx[unique_idx] * len(sites) + site_key_ids, return_counts=True
            )
            is_unresolved = np.isin(probe_idx, pair_ids[n_sites > 1] // len(sites))
            is_unresolved |= probes["_repeats"].to_numpy()[probe_idx]
            output_idx = np.union1d(unique_idx, np.flatnonzero(is_unresolved))
            arrays = (
                probes.select(probe_schema.names).take(probe_idx[output_idx]).columns
            )
            arrays += sites.select(site_schema.names).take(site_idx[output_idx]).columns
            arrays += [
                distance[output_idx],
                pa.array(probe_blocks[output_idx], mask=~is_unresolved[output_idx]),
            ]
            return pa.table(arrays, schema=arrow_schema)

        def group_by_district(points: DataFrame, **derived_cols: str) -> GroupedData:
            partitioned = points.repartition(n_tasks, "_district").sortWithinPartitions(
                "_district"
            )
            # Re-alias the columns, which would be ambiguous if both sides came from one table.
            aliased = partitioned.toDF(*partitioned.columns)
            return aliased.withColumns(columns(**derived_cols)).groupBy("_district")

        site_key_hash = f"xxhash64({', '.join(self._tie_break)})"
        grouped_sites = group_by_district(
            sites, _blocks=self._blocks, _name=site_key_hash
        )
        return grouped_sites.cogroup(
            group_by_district(probes, _blocks=blocks_sql)
        ).applyInArrow(search_district, schema)

    def _search_across_tasks(
        self, sites: DataFrame, probes: DataFrame, blocks_sql: str, probe_key: list[str]
    ) -> DataFrame:
        """Find the nearest site per probe key, ``_block`` and district with a distributed index."""

        def explode_blocks(points: DataFrame, blocks_sql: str) -> DataFrame:
            return points.selectExpr("*", f"explode({blocks_sql}) AS _block").dropna(
                subset="_block"
            )

        keys = ["_district", "_block"]
        sites = explode_blocks(sites, self._blocks).withColumnsRenamed(
            {"x": "x1", "y": "y1"}
        )
        index = SiteIndex(sites, self._tie_break, self._radius, keys)
        return index.k_nearest(
            explode_blocks(probes, blocks_sql), [*probe_key, *keys], "_place"
        )

    def nearest_per_block(
        self,
        probes: DataFrame,
        blocks_sql: str,
        probe_key: list[str],
        *extra_exprs: str,
    ) -> DataFrame:
        """Return the distinct pairs of a probe key and its nearest site in each of its blocks.

        Sites are ranked as in ``SiteIndex.k_nearest``; probes with equal keys count as one. The
        output columns are the key, ``tie_break``, ``distance`` and ``extra_exprs``, which can use
        any column of either side except the coordinates. Reads sites and probes more than once.
        """
        probes = _filter_finite_points(probes).withColumn(
            "_probe", F.xxhash64(*probe_key)
        )
        duplicate_keys = hint_build_side(
            probes.groupBy("_probe").agg(*named(_n="count(*)")).where("_n > 1")
        )
        probes = _with_district(grid.with_cell(probes, self._side))
        district_sizes = probes.select("_district").union(
            self._sites.select("_district")
        )
        district_sizes, metrics = checkpoint_with_metrics(
            district_sizes.groupBy("_district").count(),
            n_rows="coalesce(sum(count), 0)",
            largest="coalesce(max(count), 0)",
        )
        probes = probes.join(duplicate_keys, "_probe", "left").withColumn(
            "_repeats", F.isnotnull("_n")
        )
        inputs = [self._sites, probes.drop("_probe", "_n")]

        results = []
        if metrics["largest"] > self._district_size:
            oversized = F.broadcast(
                district_sizes.where(f"count > {self._district_size}")
            )
            oversized_inputs = (
                df.join(oversized, "_district", "left_semi") for df in inputs
            )
            results.append(
                self._search_across_tasks(*oversized_inputs, blocks_sql, probe_key)
            )
            inputs = [df.join(oversized, "_district", "left_anti") for df in inputs]
        n_tasks = max(
            partition_count(probes.sparkSession), metrics["n_rows"] // ROWS_PER_TASK
        )
        results.append(self._search_in_tasks(*inputs, blocks_sql, n_tasks))

        output_exprs = [
            *probe_key,
            *self._tie_break,
            "distance",
            *extra_exprs,
            "_block",
        ]
        pairs = write_scratch(
            append_layers(df.selectExpr(*output_exprs) for df in results)
        )
        unresolved = pairs.where("_block IS NOT NULL")
        resolved = top_n_per_key(
            unresolved,
            [*probe_key, "_block"],
            [_DISTANCE_MILLIMETRES, *self._tie_break],
        )
        return (
            pairs.where("_block IS NULL")
            .drop("_block")
            .union(resolved.drop("_block").distinct())
        )
