"""Stage addresses and validate each postcode against the containing postal polygon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named, shapes, text
from domigrid.operators.containment import PolygonIndex, join_within
from domigrid.operators.keys import check_primary_key
from domigrid.operators.layout import (
    cluster_by_cell,
    cluster_within_partitions,
    range_partition_by_cell,
    filter_points_in_window,
    join_windows,
)
from domigrid.operators.relational import evolve_columns, update_where
from domigrid.plans.polygons.naming import NAMES, build_named_postal_polygons
from domigrid.runtime import run_in_parallel
from domigrid.sources.store import StoredTable, Warehouse
from domigrid.sources.tables import Inputs

STAGING_TABLE = "address_staging"
LOCATION_TABLE = "addresses_by_location"
VALIDATION_COLUMNS = {
    "postcode_validado": "string",
    "estado_name": "string",
    "municipio_name": "string",
    "flag_postcode_match": "boolean",
}
OBSOLETE_COLUMNS = ("cidade", "estado_abbrev")


def project_addresses(addresses: DataFrame) -> DataFrame:
    """Select the columns needed for validation and export, without normalising their text."""
    renamed = ["numext AS hnum", "nomasen AS nsvia", "cp AS postcode_original"]
    return addresses.selectExpr(
        "gid", f"{text.compose_street()} AS via", *renamed, "geom"
    )


def build_staging(addresses: DataFrame, table: StoredTable) -> DataFrame:
    """Overwrite the staging table, clustered by grid cell. Fail on a null or duplicate gid."""
    return table.replace(
        cluster_by_cell(check_primary_key(project_addresses(addresses), "gid"))
    )


def validate_postcodes(
    staging: DataFrame, index: PolygonIndex, flag: str | None = None
) -> DataFrame:
    """Enrich addresses with their polygon's postcode and any names, and flag postcode matches.

    Unmatched addresses keep their previous validation result. If given, ``flag`` is the name of a
    boolean output column indicating whether a containing polygon was found.
    """
    located = index.locate(
        evolve_columns(staging, VALIDATION_COLUMNS, OBSOLETE_COLUMNS)
    )
    assignments = {
        "postcode_validado": "polygon.cp",
        "flag_postcode_match": "postcode_original = polygon.cp",
        **{name: f"polygon.{name}" for name in NAMES if name in index.attributes},
    }
    flag_columns = {flag: F.expr("polygon IS NOT NULL")} if flag else {}
    return (
        update_where(located, assignments, "polygon IS NOT NULL")
        .withColumns(flag_columns)
        .drop("polygon")
    )


def store_validated(
    staging: DataFrame,
    index: PolygonIndex,
    table: StoredTable,
    is_arranged: bool = False,
) -> DataFrame:
    """Validate addresses and store them clustered by grid cell, in a single write.

    If the join shuffles the addresses, it runs first so that it does not undo the clustering.
    """
    if not index.leaves_points_in_place:
        return table.replace(cluster_by_cell(validate_postcodes(staging, index)))
    partitioned = staging if is_arranged else range_partition_by_cell(staging)
    return table.replace(
        cluster_within_partitions(validate_postcodes(partitioned, index))
    )


def stored_validation(warehouse: Warehouse) -> DataFrame | None:
    """Read the staging table, or return None if it is missing or has not been validated."""
    table = warehouse.table(STAGING_TABLE)
    return (
        table.read()
        if table.exists() and "postcode_validado" in table.read().columns
        else None
    )


def named_index(inputs: Inputs) -> PolygonIndex:
    """Build a spatial index of postal polygons with their final state and municipality names."""
    return PolygonIndex(build_named_postal_polygons(inputs))


def validated_addresses(inputs: Inputs) -> DataFrame:
    """Compute the validated staging rows without writing them."""
    return validate_postcodes(
        project_addresses(inputs.spread("address_points")), named_index(inputs)
    )


def located_addresses(inputs: Inputs) -> DataFrame:
    """Join address points to their containing ``polygon`` (``gid`` and ``cp``, without names)."""
    return PolygonIndex(inputs.read("postal_polygons")).locate(
        inputs.spread("address_points")
    )


def postcode_pair_counts(inputs: Inputs) -> DataFrame:
    """Count addresses by original and validated postcode, including nulls."""
    keys = named(postcode_original="cp", postcode_validado="polygon.cp")
    return (
        located_addresses(inputs).groupBy(*keys).agg(F.count("*").alias("n_addresses"))
    )


def build_address_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the narrow address staging table, keyed by gid, used for validation and export."""
    table = Warehouse(spark, out_dir).table(STAGING_TABLE)
    staging = build_staging(Inputs(spark, data_dir).read("address_points"), table)
    return staging.select("*", "geom.x", "geom.y").drop("geom")


def validate_address_postcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each staged address's postcode against the postal polygon that contains it.

    Overlaps resolve to the lowest gid; points on a boundary or in a hole count as outside. The
    match flag uses exact string equality and is null if either postcode is null. The staging table
    is built if it does not exist.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(STAGING_TABLE)
    is_stored = table.exists()
    staging = (
        table.read() if is_stored else project_addresses(inputs.read("address_points"))
    )
    index, _ = run_in_parallel(
        spark,
        lambda: named_index(inputs),
        lambda: is_stored or check_primary_key(staging, "gid"),
    )
    validated = store_validated(staging, index, table, is_arranged=is_stored)
    return validated.select("gid", "postcode_original", *VALIDATION_COLUMNS)


def points_within_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each address to all containing postal polygons and count the matches per address."""
    inputs = Inputs(spark, data_dir)
    points = inputs.spread("address_points").selectExpr("gid AS address_gid", "geom")
    polygons = inputs.spread("postal_polygons").withColumnRenamed("gid", "polygon_gid")
    pairs = join_within(points, polygons, key="address_gid").drop("geom")
    return pairs.selectExpr(
        "*", "count(*) OVER (PARTITION BY address_gid) AS n_polygons"
    )


def store_addresses_by_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write addresses clustered for spatial queries; count them per municipality bounding box."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(LOCATION_TABLE)
    stored = table.replace(cluster_by_cell(inputs.read("address_points")))
    bbox = named(municipality_gid="gid", **shapes.bounds(shapes.vertices("geom")))
    windows = (
        inputs.read("municipalities").filter(shapes.has_polygons("geom")).select(*bbox)
    )
    stats = join_windows(stored.select("gid", "geom"), windows).groupBy(
        "municipality_gid"
    )
    stats = stats.agg(
        *named(n_addresses="count(*)", min_gid="min(gid)", max_gid="max(gid)")
    )
    summary = windows.select("municipality_gid").join(stats, "municipality_gid", "left")
    return summary.fillna(0, ["n_addresses"])


def look_up_window(
    spark: SparkSession,
    out_dir: str,
    xmin: float,
    ymin: float,
    xmax: float,
    ymax: float,
) -> DataFrame:
    """Read the stored addresses within a bounding box, pruning distant files and row groups."""
    return filter_points_in_window(
        Warehouse(spark, out_dir).table(LOCATION_TABLE).read(), xmin, ymin, xmax, ymax
    )
