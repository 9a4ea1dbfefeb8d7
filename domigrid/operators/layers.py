"""Row-by-row geometry work over whole layers; none of it shuffles."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domigrid.functions import columns, crs, shapes
from domigrid.kernels import batches, faces
from domigrid.kernels.slices import iter_slices
from domigrid.operators.relational import update_where


def apply_batch_kernel(
    kernel: Callable, result_type: str, *inputs: str, **settings
) -> Column:
    """Run a batch kernel on SQL expressions, as an Arrow UDF.

    Spark fills a batch with thousands of rows of any size, so the kernel gets it slice by slice.
    The call is flagged as nondeterministic only so that Spark does not copy it into later filters.
    """

    def call(*arrays: pa.Array) -> pa.Array:
        results = [kernel(*some, **settings) for some in iter_slices(*arrays)]
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    call.__name__ = kernel.__name__
    return F.arrow_udf(call, result_type).asNondeterministic()(*map(F.expr, inputs))


def repair_shapes(
    layer: DataFrame, flag: str | None = None, problem: str | None = None
) -> DataFrame:
    """Link the rings of invalid shapes anew, as ``validity.repair_layer`` does for its suspects.

    ``flag`` names a column to add that tells if the shape was valid. A shape whose edges do not
    settle is left as it is, and ``problem`` names a column to add that says so.
    """
    result_type = (
        f"struct<was_valid:boolean,polygons:{shapes.POLYGONS_TYPE},problem:string>"
    )
    checked = layer.withColumn(
        "_fix", apply_batch_kernel(batches.repair_batch, result_type, "geom.polygons")
    )
    repaired = {"geom": shapes.multipolygon("_fix.polygons", "geom.srid")}
    extra = [f"IF(geom IS NULL, NULL, _fix.was_valid) AS {flag}"] if flag else []
    extra += [f"_fix.problem AS {problem}"] if problem else []
    return (
        update_where(checked, repaired, "NOT _fix.was_valid")
        .selectExpr("*", *extra)
        .drop("_fix")
    )


def _apply_overlay(layer: DataFrame, polygons: str, rule: faces.FillRule) -> DataFrame:
    own = f"IF({polygons} IS NULL, NULL, geom.polygons)"
    result = apply_batch_kernel(
        batches.combine_batch, shapes.POLYGONS_TYPE, own, polygons, rule=rule
    )
    geom = shapes.multipolygon(
        f"IF({polygons} IS NULL, geom.polygons, _result)", "geom.srid"
    )
    return (
        layer.withColumn("_result", result)
        .withColumn("geom", F.expr(geom))
        .drop("_result")
    )


def clip_to(layer: DataFrame, polygons: str) -> DataFrame:
    """Keep of each shape what lies in the polygons that an expression gives, unless it is null."""
    return _apply_overlay(layer, polygons, faces.in_both)


def subtract_polygons(layer: DataFrame, polygons: str) -> DataFrame:
    """Remove from each shape the polygons that an expression gives, unless it is null."""
    return _apply_overlay(layer, polygons, faces.in_first_only)


def assign_srid(layer: DataFrame, srid: int) -> DataFrame:
    """Tag geometries with a coordinate system without moving them."""
    tagged = F.col("geom").withField("srid", F.lit(srid))
    return layer.withColumn("geom", tagged.cast(layer.schema["geom"].dataType))


def reproject_layer(layer: DataFrame, srid: int) -> DataFrame:
    """Move a layer of points or shapes to another coordinate system, vertex by vertex."""
    is_points = "x" in layer.schema["geom"].dataType.names
    transform = crs.transform_point if is_points else crs.transform_shape
    return layer.withColumn("geom", F.expr(transform("geom", srid)))


def extract_coordinates(points: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of projected points."""
    refusal = (
        "raise_error(concat('Expected projected points, not SRID ', string(geom.srid)))"
    )
    x = f"IF(geom.srid NOT IN {crs.PROJECTED_SRIDS}, {refusal}, geom.x)"
    y = "geom.y"
    moved = columns(
        latitude=crs.unproject_latitude("_x", y),
        longitude=crs.unproject_longitude("_x", y),
    )
    return points.withColumn("_x", F.expr(x)).withColumns(moved).drop("_x")


def measure_area(layer: DataFrame, into: str = "area") -> DataFrame:
    """Add each shape's planar area."""
    return layer.withColumn(into, F.expr(shapes.area("geom")))
