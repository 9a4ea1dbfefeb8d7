"""Spatial overlays of postal polygons with each other and with administrative boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs, double, named, shapes
from domigrid.operators.containment import PolygonIndex, join_within
from domigrid.operators.dissolve import dissolve, union_area
from domigrid.operators.layers import measure_area
from domigrid.operators.overlay import (
    AREA_TOLERANCE,
    intersect_layers,
    join_intersects,
    self_join_intersects,
)
from domigrid.plans.polygons.naming import (
    STATE_LABEL_LENGTH,
    lookup_parent,
    repair_and_project_boundaries,
)
from domigrid.plans.polygons.upkeep import (
    clean_postal_polygons,
    read_valid_municipalities,
)
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

HAS_SIGNIFICANT_OVERLAP = f"area > {double(AREA_TOLERANCE)}"


def intersect_postal_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect postal polygons with municipalities. Pairs that only touch have area 0."""
    inputs = Inputs(spark, data_dir)
    polygons = measure_area(clean_postal_polygons(inputs), "polygon_area")
    return intersect_layers(polygons, read_valid_municipalities(inputs)).selectExpr(
        "gid AS polygon_gid",
        "municipality_gid",
        "cp",
        "nomgeo",
        "area AS area_m2",
        "least(try_divide(area, polygon_area), 1D) AS polygon_share",
        f"{shapes.to_wkt('geom')} AS wkt",
    )


def postal_jurisdiction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the register jurisdictions, of any level or country, each postal polygon intersects."""
    inputs = Inputs(spark, data_dir)
    boundaries = repair_and_project_boundaries(
        inputs.read("jurisdiction_shapes").select("osm_id", "geom")
    )
    pairs = join_intersects(clean_postal_polygons(inputs), boundaries)
    level_expr = f"""CASE sign(length(isolabel_ext) - {STATE_LABEL_LENGTH})
        WHEN -1 THEN 'country' WHEN 0 THEN 'state' WHEN 1 THEN 'municipality' END AS level"""
    return pairs.join(lookup_parent(inputs.read("jurisdictions")), "osm_id").selectExpr(
        "gid",
        "osm_id",
        "cp",
        "isolabel_ext",
        "name",
        level_expr,
        "parent.name AS parent_name",
        "covered",
    )


def overlapping_postal_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping postal polygons, which make postcode assignment ambiguous."""
    polygons = checkpoint(measure_area(clean_postal_polygons(Inputs(spark, data_dir))))
    overlaps = self_join_intersects(polygons).filter(HAS_SIGNIFICANT_OVERLAP)
    return overlaps.selectExpr(
        "a.gid AS gid_a",
        "b.gid AS gid_b",
        "a.cp AS cp_a",
        "b.cp AS cp_b",
        "a.cp = b.cp AS same_postcode",
        "area AS area_m2",
        "least(area / least(a.area, b.area), 1D) AS share_of_smaller",
    )


def postal_coverage_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each municipality is covered by postal polygons.

    Addresses in uncovered areas cannot be validated. Overlaps and duplicates are counted once.
    """
    inputs = Inputs(spark, data_dir)
    municipalities = checkpoint(read_valid_municipalities(inputs))
    intersections = intersect_layers(
        clean_postal_polygons(inputs).drop("cp"), municipalities.drop("nomgeo")
    )
    intersections = checkpoint(
        intersections.filter(HAS_SIGNIFICANT_OVERLAP).select(
            "municipality_gid", "gid", "geom"
        )
    )
    counts = intersections.groupBy("municipality_gid").agg(
        F.count("*").alias("n_polygons")
    )
    return (
        measure_area(municipalities, "area_m2")
        .join(counts, "municipality_gid", "left")
        .join(
            union_area(intersections, ["municipality_gid"]), "municipality_gid", "left"
        )
        .fillna(0, ["n_polygons", "area"])
        .selectExpr(
            "municipality_gid",
            "nomgeo",
            "area_m2",
            "n_polygons",
            "area AS covered_m2",
            "least(area / area_m2, 1D) AS covered_share",
        )
    )


def _compute_crosswalk_areas(
    polygons: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute each postcode's area per municipality and its share of the postcode's total area."""
    intersections = intersect_layers(polygons, municipalities).drop("area", "covered")
    # Include the full polygons with a null municipality so the same union yields the total areas.
    areas = union_area(
        intersections.unionByName(polygons, True), ["cp", "municipality_gid", "nomgeo"]
    )
    total_area = "max(IF(municipality_gid IS NULL, area, NULL)) OVER (PARTITION BY cp)"
    shares = areas.selectExpr(
        "*", f"least(try_divide(area, {total_area}), 1D) AS area_share"
    )
    return shares.filter(f"municipality_gid IS NOT NULL AND {HAS_SIGNIFICANT_OVERLAP}")


def _count_crosswalk_addresses(
    inputs: Inputs, municipalities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return address counts per postcode and municipality, and totals per postcode."""
    points = inputs.spread("address_points").select("gid", "geom")
    located = PolygonIndex(inputs.read("postal_polygons")).locate(points)
    located = checkpoint(located.select("gid", "geom", "polygon.cp")).filter(
        "cp IS NOT NULL"
    )
    matched = join_within(located, municipalities.drop("nomgeo"))
    counts = matched.groupBy("cp", "municipality_gid").agg(
        F.count("*").alias("n_addresses")
    )
    return counts, located.groupBy("cp").agg(F.count("*").alias("n_in_postcode"))


def postcode_municipality_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a postcode-to-municipality crosswalk with area and address shares.

    Shares sum to less than 1 where municipalities do not fully cover the postcode.
    """
    inputs = Inputs(spark, data_dir)
    polygons = clean_postal_polygons(inputs).filter("cp IS NOT NULL")
    municipalities = checkpoint(read_valid_municipalities(inputs))
    areas, (counts, totals) = run_in_parallel(
        spark,
        lambda: _compute_crosswalk_areas(checkpoint(polygons), municipalities),
        lambda: _count_crosswalk_addresses(inputs, municipalities),
    )
    joined = areas.join(counts, ["cp", "municipality_gid"], "left").join(
        totals, "cp", "left"
    )
    return joined.fillna(0, ["n_addresses"]).selectExpr(
        "cp",
        "municipality_gid",
        "nomgeo",
        "area AS area_m2",
        "area_share",
        "n_addresses",
        "n_addresses / n_in_postcode AS address_share",
    )


def dissolve_postcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve the postal polygons into a layer with one geometry per postcode."""
    polygons = checkpoint(clean_postal_polygons(Inputs(spark, data_dir))).filter(
        "cp IS NOT NULL"
    )
    counts = polygons.groupBy("cp").agg(F.count("*").alias("n_polygons"))
    geom_or_empty = f"coalesce(geom, {shapes.multipolygon(shapes.EMPTY_POLYGONS, crs.NATIONAL_SRID)})"
    dissolved = counts.join(dissolve(polygons, ["cp"]), "cp", "left").withColumn(
        "geom", F.expr(geom_or_empty)
    )
    centroid_exprs = {
        f"centroid_{axis}": sql for axis, sql in shapes.centroid("geom").items()
    }
    metrics = named(
        area_m2=shapes.area("geom"), **centroid_exprs, wkt=shapes.to_wkt("geom")
    )
    stored = Warehouse(spark, out_dir).table("postcode_regions").replace(dissolved)
    return stored.select("cp", "n_polygons", *metrics)
