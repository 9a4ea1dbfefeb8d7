"""Point-in-polygon joins that process points entirely in the JVM.

Polygons are split into tiles and grouped by cell, so each point joins to one index row and is
tested against at most the few edges in its cell. If the measured index size is small, the index is
broadcast and the points are not shuffled. Otherwise a shuffle join is used, with hot cells salted.
Only points in cells with too many polygons for one row use a slower fallback join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import named, shapes
from domigrid.operators import grid, tiles
from domigrid.operators.relational import top_n_per_key
from domigrid.operators.skew import salted_join
from domigrid.runtime import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 128 * 2**20
TILES_PER_CELL = 256
UNROLLED_TILES = 4

# Sizes in Spark's row format of one edge, and of one tile excluding its edges and attributes.
EDGE_BYTES = 48
TILE_BYTES = 128

_POINT_TEST_COLUMNS = ("_x", "_y", "_bit")


def _with_position(
    points: DataFrame, srid: int | None, side: float, *extra_exprs: str
) -> DataFrame:
    """Add each point's coordinates and grid cell, failing on an SRID mismatch."""
    message = f"concat('Points in SRID ', string(geom.srid), ' cannot join polygons in SRID {srid}')"
    x = (
        "geom.x"
        if srid is None
        else f"IF(geom.srid <> {srid}, raise_error({message}), geom.x)"
    )
    return points.selectExpr(
        "*",
        "geom.x AS _x",
        "geom.y AS _y",
        f"{tiles.subcell_bit('geom.x', 'geom.y', side)} AS _bit",
        f"{grid.cell_index_sql(x, side)} AS cell_x",
        f"{grid.cell_index_sql('geom.y', side)} AS cell_y",
        *extra_exprs,
    )


def _join_cells(
    points: DataFrame, index: DataFrame, how: str, key: str, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return points.join(F.broadcast(index), grid.CELL_COLUMNS, how)
    return salted_join(
        points, index.hint("merge"), grid.CELL_COLUMNS, how, spread_by=[key]
    )


def _tile_size_sql(attributes: list[str]) -> str:
    string_casts = ", ".join(f"string(polygon.{name})" for name in attributes)
    fixed_bytes = TILE_BYTES + 16 * len(attributes)
    return f"{fixed_bytes} + {EDGE_BYTES} * size(tile.edges) + octet_length(concat_ws('', {string_casts}))"


def _mask_lookup_sql() -> str:
    """Build SQL that looks up a point's polygon by bitmask in the first few tiles of its cell.

    The result is null for points near a boundary. This fast path resolves most points and, unlike
    a search with higher-order functions, supports code generation.
    """
    cases = (
        f"WHEN get(_stack, {i}).tile.filled & _bit <> 0 THEN _stack[{i}].polygon"
        for i in range(UNROLLED_TILES)
    )
    return f"CASE WHEN _touched & _bit <> 0 THEN NULL {' '.join(cases)} END"


def join_within(
    points: DataFrame,
    polygons: tiles.Layer,
    key: str = "gid",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join each point to every polygon that contains it, excluding boundaries and holes.

    The result has the point columns and the polygon attributes. Invalid polygons are treated as
    repaired. ``key`` is a high-cardinality point column used to salt hot cells.
    """
    layer = tiles.measure_layer(polygons)
    side = tiles.round_to_power_of_two(layer.tile_side())
    index, metrics = checkpoint_with_metrics(
        tiles.split_into_tiles(layer.frame, side, "polygon"),
        n_bytes=f"coalesce(sum({_tile_size_sql(tiles.get_attribute_columns(layer.frame))}), 0)",
    )
    points_with_cell = _with_position(points, layer.srid, side)
    candidates = _join_cells(
        points_with_cell, index, "inner", key, metrics["n_bytes"] <= broadcast_bytes
    )
    matches = candidates.filter(tiles.is_interior("tile", *_POINT_TEST_COLUMNS))
    return matches.selectExpr(*points.columns, "polygon.*")


def count_within(points: DataFrame, polygons: DataFrame, output_col: str) -> DataFrame:
    """Add the number of points in each polygon's interior. Reads the polygons twice.

    Point locations and polygon geometries are deduplicated before the join.
    """
    locations = (
        points.filter("geom IS NOT NULL")
        .groupBy("geom.srid", "geom.x", "geom.y")
        .count()
    )
    locations = locations.selectExpr("struct(srid, x, y) AS geom", "count")
    fingerprinted = polygons.selectExpr("*", f"{shapes.fingerprint('geom')} AS _shape")
    distinct_shapes = top_n_per_key(
        fingerprinted.select("_shape", "geom"), ["_shape"], ["geom.kind"]
    )
    counts = (
        join_within(locations, distinct_shapes, key="geom")
        .groupBy("_shape")
        .agg(F.sum("count").alias(output_col))
    )
    return (
        fingerprinted.join(counts, "_shape", "left")
        .fillna(0, [output_col])
        .drop("_shape")
    )


class PolygonIndex:
    """Spatial index that matches each point to the lowest-id polygon whose interior contains it.

    The first column of ``polygons`` is the id. Invalid polygons are treated as repaired.
    ``group_by`` names a column that lookups can filter on. The index is built once and can be
    reused across tables or streaming micro-batches.
    """

    def __init__(
        self,
        polygons: DataFrame,
        group_by: str | None = None,
        broadcast_bytes: int = BROADCAST_BYTES,
        tiles_per_cell: int = TILES_PER_CELL,
    ):
        self.attributes = tiles.get_attribute_columns(polygons)
        dedup_keys = [shapes.fingerprint("geom"), *filter(None, [group_by])]
        layer = tiles.measure_layer(
            top_n_per_key(polygons, dedup_keys, self.attributes[:1])
        )
        self._group_by, self._srid = group_by, layer.srid
        self._side = tiles.round_to_power_of_two(layer.tile_side())
        self._tiles = tiles.split_into_tiles(layer.frame, self._side, "polygon")

        # Keep one tile over the per-cell limit to detect overflow without collecting every tile.
        order_by = [f"polygon.{self.attributes[0]}"]
        aggregations = named(
            _stack="sort_array(collect_list(struct(polygon, tile)))",
            _touched="bit_or(tile.touched)",
            _bytes=f"sum({_tile_size_sql(self.attributes)})",
        )
        capped_tiles = top_n_per_key(
            self._tiles, grid.CELL_COLUMNS, order_by, tiles_per_cell + 1
        )
        self._stacks, metrics = checkpoint_with_metrics(
            capped_tiles.groupBy(*grid.CELL_COLUMNS).agg(*aggregations),
            n_bytes="coalesce(sum(_bytes), 0)",
            deepest="coalesce(max(size(_stack)), 0)",
        )
        self._is_small = metrics["n_bytes"] <= broadcast_bytes
        self._is_crowded = f"coalesce(size(_stack) > {tiles_per_cell}, false)"
        self._has_crowds = metrics["deepest"] > tiles_per_cell

    @property
    def leaves_points_in_place(self) -> bool:
        """Whether ``locate`` preserves the partitioning of the input points."""
        return self._is_small and not self._has_crowds

    def locate(
        self,
        points: DataFrame,
        output_col: str = "polygon",
        key: str = "gid",
        group: str | None = None,
    ) -> DataFrame:
        """Left join each point to its polygon's attributes, as a struct that is null if unmatched.

        ``key`` is a high-cardinality point column used to salt hot cells. ``group`` is an optional
        expression on the points that restricts matches to polygons with that ``group_by`` value.
        """
        points_with_cell = _with_position(
            points, self._srid, self._side, f"{group or 0} AS _group"
        )

        def contains_sql(prefix: str) -> str:
            group_filter = (
                f"{prefix}polygon.{self._group_by} = _group AND " if group else ""
            )
            return group_filter + tiles.is_interior(
                f"{prefix}tile", *_POINT_TEST_COLUMNS
            )

        search_sql = (
            f"get(filter(_stack, _layer -> {contains_sql('_layer.')}), 0).polygon"
        )
        polygon_sql = (
            search_sql if group else f"coalesce({_mask_lookup_sql()}, {search_sql})"
        )
        joined = _join_cells(
            points_with_cell, self._stacks, "left", key, self._is_small
        )
        if not self._has_crowds:
            return joined.selectExpr(*points.columns, f"{polygon_sql} AS {output_col}")
        regular_points = joined.filter(f"NOT {self._is_crowded}")
        overflow_points = self._join_piles(
            joined.filter(self._is_crowded).select(*points_with_cell.columns),
            contains_sql(""),
            key,
        )
        return regular_points.selectExpr(
            *points.columns, f"{polygon_sql} AS {output_col}"
        ).union(overflow_points.select(*points.columns, "_first"))

    def _join_piles(self, points: DataFrame, condition: str, key: str) -> DataFrame:
        """Locate points in cells over the tile limit: join the tiles, then take the lowest id."""
        location_cols = ["_x", "_y", "_group"]
        points = checkpoint(points)
        overflow_cells = self._stacks.filter(self._is_crowded).select(
            *grid.CELL_COLUMNS
        )
        overflow_tiles = self._tiles.join(
            overflow_cells, grid.CELL_COLUMNS, "left_semi"
        ).hint("merge")
        locations = points.select(*location_cols, "_bit", *grid.CELL_COLUMNS).distinct()
        candidates = salted_join(
            locations,
            overflow_tiles,
            grid.CELL_COLUMNS,
            "inner",
            spread_by=location_cols,
        )
        first_matches = (
            candidates.filter(condition)
            .groupBy(*location_cols)
            .agg(F.min("polygon").alias("_first"))
        )
        return salted_join(
            points, first_matches, location_cols, "left", spread_by=[key]
        )
