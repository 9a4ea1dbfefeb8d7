"""Square grid cells, used as the join key that turns spatial predicates into equi-joins."""

from pyspark.sql import DataFrame

from domigrid.functions import columns, double, shapes
from domigrid.kernels.tiling import TRAVERSAL_MARGIN

CELL_COLUMNS = ["cell_x", "cell_y"]
SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]


def _as_sql(cell_size: float | str) -> str:
    return cell_size if isinstance(cell_size, str) else double(cell_size)


def cell_index_sql(coordinate: str, cell_size: float | str) -> str:
    """Build SQL for a coordinate's cell index; ``cell_size`` may be a number or a column."""
    return f"floor(({coordinate}) / {_as_sql(cell_size)})"


def with_cell(
    points: DataFrame, cell_size: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add each point's grid cell as ``cell_x`` and ``cell_y``."""
    return points.withColumns(
        columns(
            cell_x=cell_index_sql(x, cell_size), cell_y=cell_index_sql(y, cell_size)
        )
    )


def _explode_cell_range(low: str, high: str, cell_size: float | str) -> str:
    return f"explode(sequence({cell_index_sql(low, cell_size)}, {cell_index_sql(high, cell_size)}))"


def explode_bbox_cells(boxes: DataFrame, cell_size: float) -> DataFrame:
    """Explode each bounding box ``xmin, ymin, xmax, ymax`` into one row per intersecting cell."""
    with_cell_y = boxes.selectExpr(
        "*", f"{_explode_cell_range('ymin', 'ymax', cell_size)} AS cell_y"
    )
    return with_cell_y.selectExpr(
        "*", f"{_explode_cell_range('xmin', 'xmax', cell_size)} AS cell_x"
    )


def explode_radius_cells(
    points: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Explode each ``x, y`` into one row per cell intersecting its square buffer of ``radius``."""
    for axis in "yx":
        cells = _explode_cell_range(
            f"{axis} - {double(radius)}", f"{axis} + {double(radius)}", cell_size
        )
        points = points.selectExpr("*", f"{cells} AS cell_{axis}")
    return points


def explode_segments(layer: DataFrame, paths: str = shapes.rings("geom")) -> DataFrame:
    """Explode each ring or line into one row per segment, replacing ``geom``.

    Segments are normalized to run from the lower endpoint ``x1, y1`` (the western one if
    horizontal) to ``x2, y2``, so a boundary shared by two shapes yields identical segments.
    """
    attribute_cols = [name for name in layer.columns if name != "geom"]
    endpoints = "arrays_zip(slice(path, 1, size(path) - 1), slice(path, 2, size(path)))"
    is_ascending = "(a.y < b.y OR (a.y = b.y AND a.x < b.x))"
    return (
        layer.selectExpr(*attribute_cols, f"explode_outer({paths}) AS path")
        .filter("size(path) > 1")
        .selectExpr(*attribute_cols, f"inline({endpoints}) AS (a, b)")
        .selectExpr(
            *attribute_cols,
            *(f"IF({is_ascending}, a.{axis}, b.{axis}) AS {axis}1" for axis in "xy"),
            *(f"IF({is_ascending}, b.{axis}, a.{axis}) AS {axis}2" for axis in "xy"),
        )
    )


def explode_segment_cells(
    segments: DataFrame, cell_size: float | str, margin: float = 0.0
) -> DataFrame:
    """Return one row per cell within ``margin`` of each segment, not its whole bounding box."""
    cell_size = _as_sql(cell_size)
    padding = f"({double(margin)} + {cell_size} * {double(TRAVERSAL_MARGIN)})"

    def interpolate_x(y: str, if_horizontal: str) -> str:
        fraction = f"least(greatest(({y} - y1) / (y2 - y1), 0D), 1D)"
        return f"IF(y1 = y2, {if_horizontal}, x1 + (x2 - x1) * {fraction})"

    entry_x = interpolate_x(f"cell_y * {cell_size} - {padding}", "x1")
    exit_x = interpolate_x(f"(cell_y + 1) * {cell_size} + {padding}", "x2")
    xmin = f"least({entry_x}, {exit_x}) - {padding}"
    xmax = f"greatest({entry_x}, {exit_x}) + {padding}"
    cell_y_sql = _explode_cell_range(
        f"least(y1, y2) - {padding}", f"greatest(y1, y2) + {padding}", cell_size
    )
    with_cell_y = segments.selectExpr("*", f"{cell_y_sql} AS cell_y")
    return with_cell_y.selectExpr(
        "*", f"{_explode_cell_range(xmin, xmax, cell_size)} AS cell_x"
    )
