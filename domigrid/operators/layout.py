"""Cluster points by location so that Parquet statistics act as a spatial index."""

from pyspark.sql import DataFrame

from domigrid.functions import columns, double, geometry, named, shapes
from domigrid.operators import grid
from domigrid.operators.skew import lookup_join

CURVE_CELL_METRES = 16.0
CURVE_BITS = 22
METRES_PER_DEGREE = 111_320


def with_z_order(df: DataFrame, x: str = "geom.x", y: str = "geom.y") -> DataFrame:
    """Add the Z-order index ``_z``, computed from coordinates in metres."""
    half_range = 2 ** (CURVE_BITS - 1)
    cell_exprs = {
        name: f"({grid.cell_index_sql(coordinate, CURVE_CELL_METRES)} % {half_range} + {half_range})"
        for name, coordinate in (("_column", x), ("_row", y))
    }
    interleaved = " + ".join(
        f"shiftleft((_column & {1 << bit}) + 2 * (_row & {1 << bit}), {bit})"
        for bit in range(CURVE_BITS)
    )
    df_with_cell = df.withColumns(columns(**cell_exprs))
    return df_with_cell.selectExpr("* EXCEPT (_column, _row)", f"{interleaved} AS _z")


def cluster_by_cell(
    points: DataFrame, key: str = "gid", x: str = "geom.x", y: str = "geom.y"
) -> DataFrame:
    """Sort points in Z-order; ``key`` breaks ties so co-located points can span multiple files."""
    return with_z_order(points, x, y).orderBy("_z", key).drop("_z")


def cluster_in_degrees(features: DataFrame, key: str) -> DataFrame:
    """Z-order SRID 4326 geometries and add the bounds ``filter_intersecting_window`` prunes on."""
    with_bbox = features.select("*", *named(**shapes.bounds(geometry.vertices("geom"))))
    return cluster_by_cell(
        with_bbox, key, *(f"{axis}min * {METRES_PER_DEGREE}" for axis in "xy")
    )


def range_partition_by_cell(points: DataFrame, key: str = "gid") -> DataFrame:
    """Range-partition points by Z-order without sorting within partitions."""
    return with_z_order(points).repartitionByRange("_z", key).drop("_z")


def cluster_within_partitions(points: DataFrame) -> DataFrame:
    """Sort points in Z-order within each partition, without a shuffle."""
    return with_z_order(points).sortWithinPartitions("_z").drop("_z")


def filter_points_in_window(
    points: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Return the points in a window, boundary included. The filter is pushed down to Parquet."""
    x_filter = f"geom.x >= {double(xmin)} AND geom.x <= {double(xmax)}"
    return points.filter(
        f"{x_filter} AND geom.y >= {double(ymin)} AND geom.y <= {double(ymax)}"
    )


def filter_intersecting_window(
    boxes: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Return rows whose bounding box intersects a window. The filter is pushed down to Parquet."""
    x_filter = f"xmax >= {double(xmin)} AND xmin <= {double(xmax)}"
    return boxes.filter(
        f"{x_filter} AND ymax >= {double(ymin)} AND ymin <= {double(ymax)}"
    )


def join_windows(points: DataFrame, windows: DataFrame, key: str = "gid") -> DataFrame:
    """Join each point to every window ``xmin, ymin, xmax, ymax`` that contains it."""
    cell_size = "sqrt(avg(pow(greatest(xmax - xmin, ymax - ymin), 2))) / 2"
    extent = {name: f"{name[1:]}({name})" for name in ("xmin", "ymin", "xmax", "ymax")}
    cell_size, *extent = windows.agg(*named(side=cell_size, **extent)).fillna(0).first()
    points_with_cell = grid.with_cell(
        filter_points_in_window(points, *extent), cell_size or 1, "geom.x", "geom.y"
    )
    pairs = lookup_join(
        points_with_cell,
        grid.explode_bbox_cells(windows, cell_size or 1),
        grid.CELL_COLUMNS,
        "inner",
        [key],
    )
    in_window = "geom.x BETWEEN xmin AND xmax AND geom.y BETWEEN ymin AND ymax"
    return pairs.filter(in_window).drop(*grid.CELL_COLUMNS)
