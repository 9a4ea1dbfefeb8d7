"""Audit, repair, measure, reproject, simplify and publish the polygon layers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import crs, named, shapes
from domigrid.operators.layers import reproject_layer
from domigrid.operators.relational import append_labelled, update_where
from domigrid.operators.validity import (
    audit_validity,
    filter_valid_shapes,
    repair_layer,
    simplify_layer,
)
from domigrid.runtime import checkpoint, repartition_by_key, run_in_parallel
from domigrid.sources.geojson import feature_text, write_geojson
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

PROJECTED_LAYERS = ["postal_polygons", "states", "municipalities"]
REPAIRED_LAYERS = ["postal_polygons", "jurisdiction_shapes"]
TARGET_SRID_BY_LAYER = {
    "jurisdiction_shapes": crs.NATIONAL_SRID,
    "postal_polygons": crs.WGS84_SRID,
}
SIMPLIFY_METRES = 50.0


def clean_postal_polygons(inputs: Inputs) -> DataFrame:
    """Return the postal polygons with invalid geometries repaired, without writing them."""
    return repair_layer(inputs.spread("postal_polygons"))


def read_valid_municipalities(inputs: Inputs) -> DataFrame:
    """Read the municipalities with valid geometries. Official boundaries are never repaired."""
    municipalities = inputs.read("municipalities")
    return filter_valid_shapes(
        municipalities.selectExpr("gid AS municipality_gid", "nomgeo", "geom")
    )


def _features(
    layers: dict[str, DataFrame], id_col: str, *extra_exprs: str
) -> DataFrame:
    """Union the layers, labelling rows by layer name and using each first column as the ID."""
    return append_labelled(
        "layer",
        {
            name: layer.selectExpr(
                f"{layer.columns[0]} AS {id_col}", *extra_exprs, "geom"
            )
            for name, layer in layers.items()
        },
    )


def _read_input_features(inputs: Inputs, names: list[str], id_col: str) -> DataFrame:
    return repartition_by_key(
        _features({name: inputs.read(name) for name in names}, id_col), id_col
    )


def store_cleaned(layer: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Repair and write a layer. Unrepairable geometries are quarantined and set to null."""
    repaired = checkpoint(repair_layer(layer, flag="was_valid", problem="problem"))
    cleaned = update_where(repaired, {"geom": "NULL"}, "problem IS NOT NULL").drop(
        "problem"
    )
    warehouse.table(f"{name}_unrepaired").replace(
        repaired.filter("problem IS NOT NULL")
    )
    return warehouse.table(f"{name}_clean").replace(cleaned)


def _store_reprojected(layer: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Reproject and write a layer. Unprojectable geometries are quarantined and set to null."""
    warehouse.table(f"{name}_off_the_map").replace(
        layer.filter(crs.has_unprojectable_vertex("geom"))
    )
    return warehouse.table(f"{name}_moved").replace(
        reproject_layer(layer, TARGET_SRID_BY_LAYER[name])
    )


def _store_layers(
    inputs: Inputs, warehouse: Warehouse, names: list[str], store_fn: Callable
) -> dict[str, DataFrame]:
    actions = (
        partial(store_fn, inputs.spread(name), warehouse, name) for name in names
    )
    return dict(zip(names, run_in_parallel(inputs.spark, *actions)))


def clean_geometries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the postal and jurisdiction layers with invalid geometries repaired.

    Returns each row's original validity and its area, part count and hole count after repair.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    stored = _store_layers(inputs, warehouse, REPAIRED_LAYERS, store_cleaned)
    metrics = named(
        area=shapes.area("geom"),
        n_parts=shapes.n_parts("geom"),
        n_holes=shapes.n_holes("geom"),
    )
    return (
        _features(stored, "feature_id", "was_valid").select("*", *metrics).drop("geom")
    )


def audit_geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid geometries in every layer, including official ones that joins silently skip."""
    names = [*PROJECTED_LAYERS, "jurisdiction_shapes"]
    audited = audit_validity(
        _read_input_features(Inputs(spark, data_dir), names, "feature_id")
    )
    return audited.select("layer", "feature_id", "is_valid", "reason")


def measure_polygon_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter and complexity of the raw postal and official polygons."""
    metrics = named(
        area_m2=shapes.area("geom"),
        perimeter_m=shapes.length(shapes.rings("geom")),
        n_parts=shapes.n_parts("geom"),
        n_holes=shapes.n_holes("geom"),
        n_vertices=shapes.n_vertices("geom"),
    )
    features = _read_input_features(Inputs(spark, data_dir), PROJECTED_LAYERS, "gid")
    return features.select("layer", "gid", *metrics)


def reproject_polygon_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the jurisdiction geometries in the national CRS and the postal polygons in WGS 84.

    Only existing vertices are transformed. Returns each geometry's new SRID and the bounds and
    mean of its vertices.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    stored = _store_layers(
        inputs, warehouse, list(TARGET_SRID_BY_LAYER), _store_reprojected
    )
    means = {
        f"mean_{a}": f"try_divide({shapes.total(f'points.{a}')}, size(points))"
        for a in "xy"
    }
    summary = named(n_vertices="array_size(points)", **shapes.bounds("points"), **means)
    features = _features(stored, "feature_id", f"{shapes.vertices('geom')} AS points")
    return features.select("layer", "feature_id", "geom.srid", *summary)


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = SIMPLIFY_METRES
) -> DataFrame:
    """Simplify valid geometries to within ``tolerance`` metres to reduce map size.

    Validity, parts and holes are preserved, but shared boundaries may no longer align.
    """
    audited = audit_validity(
        _read_input_features(Inputs(spark, data_dir), PROJECTED_LAYERS, "gid")
    )
    valid = audited.filter(f"is_valid AND {shapes.has_polygons('geom')}")
    with_counts = valid.selectExpr("*", f"{shapes.n_vertices('geom')} AS n_before")
    output_columns = named(
        n_after=shapes.n_vertices("geom"),
        max_error_m="max_error",
        wkt=shapes.to_wkt("geom"),
    )
    return simplify_layer(with_counts, tolerance).select(
        "layer", "gid", "n_before", *output_columns
    )


def write_postal_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the repaired postal polygons as GeoJSON features in longitude and latitude."""
    reprojected = reproject_layer(
        clean_postal_polygons(Inputs(spark, data_dir)), crs.WGS84_SRID
    )
    bbox = zip(
        ("west", "south", "east", "north"),
        shapes.bounds(shapes.vertices("geom")).values(),
    )
    output_columns = named(
        feature=feature_text(["gid", "cp"], shapes.to_geojson("geom")),
        n_parts=shapes.n_parts("geom"),
        n_holes=shapes.n_holes("geom"),
        **dict(bbox),
    )
    features = checkpoint(reprojected.select("gid", "cp", *output_columns))
    write_geojson(features, Warehouse(spark, out_dir).table("postal_geojson"))
    return features
