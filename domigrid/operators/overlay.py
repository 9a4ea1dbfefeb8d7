"""Polygon-to-polygon joins that find intersecting pairs and compute their intersections.

The right layer is split into tiles. A join on grid cells gives each left polygon only the nearby
right edges, so a postal area is compared with just a few edges of a state border of any length.
"""

from pyspark.sql import DataFrame

from domigrid.functions import double, named, shapes
from domigrid.kernels import batches
from domigrid.kernels.tiling import TRAVERSAL_MARGIN
from domigrid.operators import grid, tiles
from domigrid.operators.layers import apply_batch_kernel
from domigrid.operators.relational import top_n_per_key
from domigrid.operators.skew import many_to_many_join
from domigrid.operators.tiles import (
    Layer,
    MeasuredLayer,
    get_attribute_columns,
    measure_layer,
)
from domigrid.runtime import repartition_by_key, run_in_parallel

# Tolerance in square metres: overlaps up to this size are ignored, and differences count as ties.
AREA_TOLERANCE = 0.1

_RESULT_TYPE = (
    f"struct<meets:boolean,covered:boolean,area:double,cut:{shapes.POLYGONS_TYPE}>"
)


def measure_layers(*layers: Layer) -> list[MeasuredLayer]:
    """Checkpoint and measure several layers in parallel."""
    first_df = layers[0].frame if isinstance(layers[0], MeasuredLayer) else layers[0]
    return run_in_parallel(
        first_df.sparkSession,
        *(lambda layer=layer: measure_layer(layer) for layer in layers),
    )


def _find_nearby_edges(
    left: DataFrame, right: DataFrame, cell_size: float, max_distance: float, where: str
) -> DataFrame:
    """Per left part and right tile, find nearby edges and whether the first vertex is enclosed."""
    margin = double(max_distance + cell_size * TRAVERSAL_MARGIN)
    bbox_exprs = [
        f"{bound} {'-' if name.endswith('min') else '+'} {margin} AS {name}"
        for name, bound in shapes.bounds("_shell").items()
    ]
    shells = "posexplode(transform(geom.polygons, _each -> get(_each.rings, 0))) AS (_part, _shell)"
    probes = left.selectExpr(*get_attribute_columns(left), shells).selectExpr(
        "* EXCEPT (_shell)",
        "get(_shell, 0).x AS _x",
        "get(_shell, 0).y AS _y",
        *bbox_exprs,
    )
    overlaps_bbox = """_edge.y2 >= ymin AND _edge.y1 <= ymax
        AND (_edge.x1 >= xmin OR _edge.x2 >= xmin) AND (_edge.x1 <= xmax OR _edge.x2 <= xmax)"""
    starts_in_cell = " AND ".join(
        f"cell_{axis} = {grid.cell_index_sql(f'_{axis}', cell_size)}" for axis in "xy"
    )
    right_tiles = tiles.split_into_tiles(right, cell_size, "_owner").selectExpr(
        "*", "_owner.*"
    )
    return (
        many_to_many_join(
            grid.explode_bbox_cells(probes, cell_size),
            right_tiles,
            grid.CELL_COLUMNS,
            left.columns[0],
        )
        .filter(where)
        .selectExpr(
            left.columns[0],
            "_part",
            *get_attribute_columns(right),
            f"filter(tile.edges, _edge -> {overlaps_bbox}) AS _near",
            f"{starts_in_cell} AND {tiles.is_enclosed('tile', '_x', '_y')} AS _inside",
        )
    )


def join_intersects(
    left: Layer,
    right: Layer,
    max_distance: float = 0.0,
    where: str = "true",
    with_shape: bool = False,
) -> DataFrame:
    """Return one row per pair of valid shapes that intersect or lie within ``max_distance``.

    The result has both sides' attributes, the intersection ``area`` (0 if they only touch), whether
    the left shape is ``covered`` by the right and, if ``with_shape``, the intersection as ``geom``.
    The first left column must be a key, and the right attributes must form a composite key.
    ``where`` filters on those columns before any geometry is tested. Put the layer with larger
    shapes on the right.
    """
    left, right = measure_layers(left, right)
    srid = tiles.get_common_srid(left.srid, right.srid) or 0
    cell_size = tiles.round_to_power_of_two(
        max(right.tile_side(), left.part_side(), max_distance)
    )
    key = left.frame.columns[0]
    right_columns = get_attribute_columns(right.frame)

    # One shuffle on the left key is reused to collect edges, join back and sum over parts.
    candidates = (
        repartition_by_key(
            _find_nearby_edges(left.frame, right.frame, cell_size, max_distance, where),
            key,
        )
        .groupBy(key, "_part", *right_columns)
        .agg(*named(_near="flatten(collect_list(_near))", _inside="bool_or(_inside)"))
        .filter("_inside OR size(_near) > 0")
    )
    part = "slice(geom.polygons, _part + 1, 1)"
    intersection = apply_batch_kernel(
        batches.overlay_batch,
        _RESULT_TYPE,
        "_own",
        "_near",
        "_inside",
        reach=max_distance,
        with_shape=with_shape,
    )
    aggregations = {
        "area": "sum(_common.area)",
        "covered": "count_if(_common.covered) = max(_n_parts)",
    }
    if with_shape:
        intersection_parts = (
            "flatten(collect_list(IF(_common.covered, _own, _common.cut)))"
        )
        aggregations["geom"] = shapes.multipolygon(intersection_parts, srid)
    return (
        candidates.join(repartition_by_key(left.frame, key).hint("merge"), key)
        .selectExpr(
            "* EXCEPT (geom)",
            f"{part} AS _own",
            f"{shapes.n_parts('geom')} AS _n_parts",
        )
        .withColumn("_common", intersection)
        .filter("_common.meets")
        .groupBy(*get_attribute_columns(left.frame), *right_columns)
        .agg(*named(**aggregations))
    )


def intersect_layers(left: Layer, right: Layer, where: str = "true") -> DataFrame:
    """Return the pairs from ``join_intersects`` with their intersection geometry."""
    return join_intersects(left, right, where=where, with_shape=True)


def self_join_intersects(layer: DataFrame, max_distance: float = 0.0) -> DataFrame:
    """Return a layer's intersecting row pairs ``a <= b`` with their intersection ``area``.

    ``a`` and ``b`` are structs of the attribute columns. Duplicate shapes are compared only once,
    and repeat in the result only if their attributes differ. Reads the layer twice.
    """
    fingerprinted = layer.filter(shapes.has_polygons("geom")).selectExpr(
        f"{shapes.fingerprint('geom')} AS shape",
        f"struct({', '.join(get_attribute_columns(layer))}) AS member",
        "geom",
    )
    bbox = shapes.bounds(shapes.vertices("geom"))
    span = f"{bbox['xmax']} - {bbox['xmin']} + {bbox['ymax']} - {bbox['ymin']} AS span"
    distinct_shapes = measure_layer(
        top_n_per_key(fingerprinted, ["shape"], ["member"]).selectExpr(
            "shape", span, "geom"
        )
    )
    other_shapes = distinct_shapes.view("shape AS other", "span AS other_span", "geom")
    smaller_first = "span < other_span OR (span = other_span AND shape < other)"
    intersecting_pairs = join_intersects(
        distinct_shapes, other_shapes, max_distance, smaller_first
    ).select("shape", "other", "area")
    shape_pairs = intersecting_pairs.union(
        distinct_shapes.frame.selectExpr("shape", "shape", shapes.area("geom"))
    )

    members = fingerprinted.select("shape", "member").distinct()
    return (
        repartition_by_key(shape_pairs.join(members, "shape"), "member")
        .join(members.toDF("other", "partner"), "other")
        .filter("shape <> other OR member < partner")
        .selectExpr(
            "least(member, partner) AS a", "greatest(member, partner) AS b", "area"
        )
    )


def assign_largest_overlap(
    polygons: Layer, zones: Layer, key: str, zone_filters: dict[str, str]
) -> DataFrame:
    """Assign each ``key`` the zone that has the largest overlap with any one of its polygons.

    ``zone_filters`` maps each output column to a predicate on ``zone`` that selects its candidates.
    The selected zone is returned as a struct of its columns. Touching zones qualify, with area 0.
    Ties go to the lowest zone, compared column by column.
    """
    polygons, zones = measure_layers(polygons, zones)
    pairs = join_intersects(polygons.view(where=f"{key} IS NOT NULL"), zones)
    zone_cols = get_attribute_columns(zones.frame)
    # Pre-aggregate so a key's list holds each zone at most once, however many polygons it has.
    max_overlaps = pairs.groupBy(key, *zone_cols).agg(*named(area="max(area)"))
    zones_by_key = max_overlaps.groupBy(key).agg(
        *named(entries=f"collect_list(struct({', '.join(zone_cols)}, area))")
    )

    def best_zone_sql(candidates_col: str) -> str:
        ties_for_max = (
            f"zone.area >= array_max({candidates_col}.area) - {double(AREA_TOLERANCE)}"
        )
        return f"array_min(filter({candidates_col}, zone -> {ties_for_max})) AS {candidates_col}"

    candidate_exprs = (
        f"filter(entries, zone -> {predicate}) AS {name}"
        for name, predicate in zone_filters.items()
    )
    return zones_by_key.selectExpr(key, *candidate_exprs).selectExpr(
        key, *map(best_zone_sql, zone_filters)
    )
