"""Join geometries of any type to the zones they intersect, boundaries included."""

from pyspark.sql import DataFrame

from domigrid.functions import double, geometry, shapes
from domigrid.operators import grid, tiles
from domigrid.operators.containment import join_within
from domigrid.operators.relational import append_layers
from domigrid.operators.skew import lookup_join
from domigrid.runtime import run_in_parallel


def _cross_product_sql(edge: str, segment: str, endpoint: int) -> str:
    return f"""(({edge}.x2 - {edge}.x1) * ({segment}.y{endpoint} - {edge}.y1)
        - ({edge}.y2 - {edge}.y1) * ({segment}.x{endpoint} - {edge}.x1))"""


def _straddles(edge: str, segment: str) -> str:
    """Build SQL testing if a segment touches or crosses an edge's line, allowing for rounding."""
    scale = f"(abs({edge}.x1) + abs({edge}.y1)) * hypot({edge}.x2 - {edge}.x1, {edge}.y2 - {edge}.y1)"
    tolerance = f"{double(2 * tiles.ON_EDGE_RELATIVE_TOLERANCE)} * {scale}"
    cross_products = ", ".join(
        _cross_product_sql(edge, segment, endpoint) for endpoint in (1, 2)
    )
    return f"least({cross_products}) <= {tolerance} AND greatest({cross_products}) >= -{tolerance}"


def _find_boundary_intersections(
    features: DataFrame, zones: tiles.MeasuredLayer, key: str
) -> DataFrame:
    """Return the pairs in which a feature's vertex or edge intersects a zone's edge."""
    cell_size = tiles.round_to_power_of_two(zones.tile_side())
    paths = f"transform({geometry.extract_paths('geom')}, _path -> IF(size(_path) = 1, _path || _path, _path))"
    feature_edges, zone_edges = (
        grid.explode_segment_cells(segments, cell_size).selectExpr(
            "* EXCEPT (x1, y1, x2, y2)", f"struct(x1, y1, x2, y2) AS {name}"
        )
        for name, segments in (
            ("a", grid.explode_segments(features, paths)),
            ("b", grid.explode_segments(zones.frame)),
        )
    )
    bbox_conditions = (
        f"greatest({left}.{axis}1, {left}.{axis}2) >= least({right}.{axis}1, {right}.{axis}2)"
        for left, right in ("ab", "ba")
        for axis in "xy"
    )
    candidates = lookup_join(
        feature_edges, zone_edges, grid.CELL_COLUMNS, "inner", [key]
    )
    return candidates.filter(
        " AND ".join([*bbox_conditions, _straddles("a", "b"), _straddles("b", "a")])
    )


def join_intersecting_ids(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Return intersecting feature and zone id pairs; both inputs have only an id and ``geom``.

    If two geometries intersect but their boundaries do not, a part of one lies inside the other,
    so testing the first vertex of each part is sufficient.
    """
    key = features.columns[0]
    zone_key = zones.columns[0]
    zone_layer = tiles.measure_layer(zones)

    def extract_first_vertices(df: DataFrame, paths: str) -> DataFrame:
        exploded = df.selectExpr(
            df.columns[0], "geom.srid", f"explode({paths}) AS path"
        )
        first_vertex = shapes.point("get(path, 0).x", "get(path, 0).y", "srid")
        return exploded.selectExpr(df.columns[0], f"{first_vertex} AS geom")

    polygons = features.selectExpr(
        key, f"{geometry.keep_polygon_parts('geom')} AS geom"
    )
    polygons = polygons.filter(shapes.has_polygons("geom"))
    matches = run_in_parallel(
        features.sparkSession,
        lambda: join_within(
            extract_first_vertices(features, geometry.extract_paths("geom")),
            zone_layer,
            key,
        ),
        lambda: join_within(
            extract_first_vertices(zone_layer.frame, shapes.rings("geom")),
            polygons,
            zone_key,
        ),
        lambda: _find_boundary_intersections(features, zone_layer, key),
    )
    return append_layers(pairs.select(key, zone_key) for pairs in matches).distinct()
