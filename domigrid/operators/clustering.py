"""Single-linkage clustering of points without enumerating all pairs in dense regions.

Grid cells are small enough that all points in a cell are linked, so only links between cells need
to be found. Most cell pairs are resolved from their bounding boxes and extreme points, and the rest
fall back to a radius search.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from domigrid.functions import double, named
from domigrid.operators import grid
from domigrid.operators.graph import connected_components
from domigrid.operators.proximity import SiteIndex, euclidean_norm
from domigrid.operators.skew import lookup_join
from domigrid.runtime import checkpoint, checkpoint_with_metrics, run_in_parallel

# Keeps the cell diagonal shorter than the radius, while a link spans at most two cells per axis.
CELLS_PER_RADIUS = 1.5
LINK_SPAN = 2
CELLS_PER_BLOCK = 16

# Minimizing each expression gives a cell's extreme point in the direction of one corner.
CORNERS = ("x + y", "x - y", "y - x", "-x - y")


def _summarize_cells(
    cell_points: DataFrame, keys: Sequence[str], point_id: str
) -> DataFrame:
    """Compute each non-empty cell's minimum id (``first``), size, bounds and extreme points."""
    aggs = {"first": f"min({point_id})", "size": "count(*)"}
    for axis in "xy":
        aggs |= {f"{axis}{bound}": f"{bound}({axis})" for bound in ("min", "max")}
        aggs |= {
            f"{axis}{n}": f"min_by({axis}, {corner})"
            for n, corner in enumerate(CORNERS)
        }
    return cell_points.groupBy(*keys, *grid.CELL_COLUMNS).agg(*named(**aggs))


def _find_candidate_cell_pairs(
    cells: DataFrame, radius: float, keys: Sequence[str]
) -> DataFrame:
    """Find candidate cell pairs ``a, b``, setting ``linked`` if extreme points confirm the link."""

    def explode_blocks(axis: str, before: int, after: int) -> str:
        bounds = (
            grid.cell_index_sql(f"cell_{axis} + {offset}", CELLS_PER_BLOCK)
            for offset in (-before, after)
        )
        return f"explode(sequence({', '.join(bounds)})) AS block_{axis}"

    cell_struct = (
        f"struct({', '.join(name for name in cells.columns if name not in keys)})"
    )
    cell_blocks = [
        f"{grid.cell_index_sql(f'cell_{axis}', CELLS_PER_BLOCK)} AS block_{axis}"
        for axis in "xy"
    ]
    search_blocks = [
        explode_blocks("x", 0, LINK_SPAN),
        explode_blocks("y", LINK_SPAN, LINK_SPAN),
    ]
    right_cells = cells.selectExpr(*keys, f"{cell_struct} AS b", *cell_blocks)
    left_cells = cells.selectExpr(*keys, f"{cell_struct} AS a", *search_blocks)

    is_ordered = "b.cell_x > a.cell_x OR (b.cell_x = a.cell_x AND b.cell_y > a.cell_y)"
    bbox_distance = euclidean_norm(
        *(f"greatest(a.{v}min - b.{v}max, b.{v}min - a.{v}max, 0D)" for v in "xy")
    )
    corner_pairs = product(range(len(CORNERS)), repeat=2)
    distances = ", ".join(
        euclidean_norm(f"a.x{m} - b.x{n}", f"a.y{m} - b.y{n}") for m, n in corner_pairs
    )
    return (
        left_cells.join(right_cells.hint("merge"), [*keys, "block_x", "block_y"])
        .filter(f"({is_ordered}) AND {bbox_distance} <= {double(radius)}")
        .selectExpr(
            *keys, "a", "b", f"least({distances}) <= {double(radius)} AS linked"
        )
    )


def _verify_cell_links(
    candidates: DataFrame, points: DataFrame, radius: float, keys: Sequence[str]
) -> DataFrame:
    """Return the candidate pairs where a point in ``a`` is within ``radius`` of one in ``b``."""

    def get_cell_points(side: str, *labels: str) -> DataFrame:
        cell_cols = (f"{side}.{name}" for name in grid.CELL_COLUMNS)
        cells = candidates.selectExpr(
            *keys, *cell_cols, *(f"{label}.first AS {label}" for label in labels)
        )
        cell_points = points.join(cells.distinct(), [*keys, *grid.CELL_COLUMNS])
        return cell_points.select(*labels, "x", "y").distinct()

    sites = get_cell_points("b", "b").toDF("b", "x1", "y1")
    index, probes = run_in_parallel(
        points.sparkSession,
        lambda: SiteIndex(sites, ["x1"], radius, keys=["b"], gridded=False),
        lambda: checkpoint(get_cell_points("a", "a", "b")),
    )
    return index.any_within(probes, ["a", "b"])


def cluster_by_distance(
    points: DataFrame, radius: float, keys: Sequence[str] = (), point_id: str = "gid"
) -> DataFrame:
    """Add a ``cluster`` column to points ``x, y``: the minimum id in their connected component.

    Two points are linked if they have equal, non-null ``keys`` and are at most ``radius`` apart.
    """
    cell_points = checkpoint(grid.with_cell(points, radius / CELLS_PER_RADIUS))
    cells = checkpoint(_summarize_cells(cell_points, keys, point_id))

    # In cells with at most two points, every point is an extreme point, so ``linked`` is exact.
    is_unresolved = "NOT linked AND greatest(a.size, b.size) > 2"
    pairs = _find_candidate_cell_pairs(cells, radius, keys)
    pairs, metrics = checkpoint_with_metrics(
        pairs, n_unsure=f"count_if({is_unresolved})"
    )
    edges = pairs.filter("linked").selectExpr("a.first AS a", "b.first AS b")
    if metrics["n_unsure"]:
        edges = edges.union(
            _verify_cell_links(pairs.filter(is_unresolved), cell_points, radius, keys)
        )

    cell_clusters = (
        cells.join(
            connected_components(edges).toDF("first", "component"), "first", "left"
        )
        .filter("size > 1 OR component < first")
        .selectExpr(*keys, *grid.CELL_COLUMNS, "coalesce(component, first) AS cluster")
    )
    labelled = lookup_join(
        cell_points, cell_clusters, [*keys, *grid.CELL_COLUMNS], "left", [point_id]
    )
    return labelled.selectExpr(
        *points.columns, f"coalesce(cluster, {point_id}) AS cluster"
    )
