"""Polygon unions and differences, computed in groups of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import columns, double, named, shapes
from domigrid.kernels import batches
from domigrid.operators import grid, tiles
from domigrid.operators.layers import apply_batch_kernel, subtract_polygons
from domigrid.operators.layout import with_z_order
from domigrid.operators.ordering import with_exclusive_prefix_sum
from domigrid.operators.overlay import intersect_layers
from domigrid.runtime import checkpoint_with_metrics, repartition_by_key

SHAPES_PER_UNION = 64
PARTS_ACROSS_CELL = 4


def _union_by(layer: DataFrame, keys: list[str]) -> DataFrame:
    grouped = (
        repartition_by_key(layer, *keys)
        .groupBy(*keys)
        .agg(*named(members="collect_list(geom)"))
    )
    to_merge = "IF(size(members) > 1, flatten(members.polygons), NULL)"
    merged = apply_batch_kernel(batches.union_batch, shapes.POLYGONS_TYPE, to_merge)
    geom = shapes.multipolygon(
        "IF(size(members) > 1, merged, members[0].polygons)", "members[0].srid"
    )
    return grouped.withColumn("merged", merged).selectExpr(*keys, f"{geom} AS geom")


def dissolve(
    layer: DataFrame, keys: list[str], fan_in: int = SHAPES_PER_UNION
) -> DataFrame:
    """Union each key's valid, non-empty shapes into one multipolygon. Reads the layer twice.

    Keys with more than ``fan_in`` shapes use a tree reduction over Z-order neighbours, so internal
    boundaries and duplicates are removed in parallel before the final merge in a single task.
    """
    polygons = layer.filter(shapes.has_polygons("geom")).selectExpr(
        f"struct({', '.join(keys)}) AS _group", "geom", "xxhash64(*) AS _tie"
    )
    group_sizes = polygons.groupBy("_group").count().filter(f"count > {fan_in}")
    large_groups, metrics = checkpoint_with_metrics(
        group_sizes, largest="coalesce(max(count), 0)"
    )
    if remaining := metrics["largest"]:
        vertex = "geom.polygons[0].rings[0][0]"
        tree = with_z_order(
            polygons.join(large_groups, "_group", "left_semi"),
            f"{vertex}.x",
            f"{vertex}.y",
        )
        tree = with_exclusive_prefix_sum(tree, ["_group", "_z", "_tie"], "1", "_branch")
        while remaining > fan_in:
            siblings = tree.withColumn("_branch", F.expr(f"_branch DIV {fan_in}"))
            tree = _union_by(siblings, ["_group", "_branch"])
            remaining = remaining / fan_in
        small_group_polygons = polygons.join(large_groups, "_group", "left_anti")
        polygons = small_group_polygons.unionByName(tree, allowMissingColumns=True)
    return _union_by(polygons, ["_group"]).select("_group.*", "geom")


def union_area(layer: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``area`` of the union of each key's valid shapes, counting overlaps once.

    Unions are computed per cell and their areas summed, so the full union is never materialized.
    Only shapes that share a key and a cell are sent to Python, where a task needs a single worker.
    """
    part_geom_sql = f"{shapes.multipolygon('array(_polygon)', 'geom.srid')} AS geom"
    parts = layer.selectExpr("*", "explode(geom.polygons) AS _polygon")
    parts = tiles.measure_layer(
        parts.selectExpr(*tiles.get_attribute_columns(layer), part_geom_sql)
    )
    cell_size = tiles.round_to_power_of_two(PARTS_ACROSS_CELL * parts.part_side())
    boxes = parts.frame.withColumns(columns(**shapes.bounds(shapes.vertices("geom"))))
    cell_unions = dissolve(
        grid.explode_bbox_cells(boxes, cell_size), [*keys, *grid.CELL_COLUMNS]
    )
    cell_bounds = {
        f"{axis}{bound}": f"(cell_{axis} + {offset}) * {double(cell_size)}"
        for offset, bound in enumerate(("min", "max"))
        for axis in "xy"
    }
    areas = cell_unions.withColumns(columns(**cell_bounds)).select(
        *keys, *named(_area=shapes.area_within_bbox("geom", *cell_bounds))
    )
    return areas.groupBy(*keys).agg(*named(area="sum(_area)"))


def erase(layer: DataFrame, erase_layer: DataFrame, where: str = "true") -> DataFrame:
    """Subtract from each valid shape the ``erase_layer`` shapes that satisfy ``where``.

    See ``join_intersects`` for the column requirements and ``where``. Reads ``layer`` twice.
    """
    key = layer.columns[0]
    overlaps = tiles.measure_layer(intersect_layers(layer, erase_layer, where)).frame
    erase_masks = dissolve(overlaps, [key]).selectExpr(key, "geom.polygons AS _hidden")
    return subtract_polygons(layer.join(erase_masks, key, "left"), "_hidden").drop(
        "_hidden"
    )
