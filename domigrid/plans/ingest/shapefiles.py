"""Load postal areas, addresses, thematic layers and official boundaries from shapefiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs, geometry, named, shapes, text
from domigrid.operators.layers import reproject_layer
from domigrid.operators.ordering import with_row_number
from domigrid.operators.relational import append_labelled, evolve_columns
from domigrid.plans.ingest.appending import ShapefileLoader
from domigrid.plans.ingest.archives import (
    extract_latest_members,
    stage_archives,
    staged_files,
)
from domigrid.runtime import checkpoint, run_in_parallel, scratch_folder
from domigrid.sources.archives import SHAPEFILE_EXTENSIONS, expand_archives, layer_of
from domigrid.sources.files import list_files
from domigrid.sources.shapefiles import (
    bundle_files,
    field,
    inspect_bundles,
    build_load_report,
    read_shapefiles,
    read_with_feature_ids,
)
from domigrid.sources.store import StoredTable, Warehouse
from domigrid.sources.tables import Inputs

POSTAL_FOLDER = "poligonos"
ADDRESS_LAYER = "direccion"
ADDRESS_FIELDS = ("cvegeo", "tipovial", "nomvial", "numext", "nomasen", "cp")

# The feature name field of each thematic layer, and the official layer for each file name.
THEMATIC_NAME_FIELDS = {"vial": "nomvial", "manzana": None, "asentamiento": "nomasen"}
OFFICIAL_LAYERS = {"00ent.shp": "estado", "00mun.shp": "municipio"}

NAME_ORDER = ["source_file"]
NATURAL_ORDER = [text.natural_sort_key("source_file"), "source_file"]
RECORD_KEY = ["source_file", "record_no"]
_RESERVED_COLUMNS = ("gid", *RECORD_KEY, "row_no", "attributes", "geom")


def get_folder_bundles(files: DataFrame, folder: str) -> DataFrame:
    """Return the shapefile bundles in one folder of a download."""
    return bundle_files(files.filter(F.col("path").startswith(f"{folder}/")), "path")


def get_layer_bundles(staged: DataFrame, *layers: str) -> DataFrame:
    """Return the staged shapefile bundles for the given layers."""
    return bundle_files(staged.filter(F.col("layer").isin(*layers)), "file_name")


def _ring_count_exprs() -> dict[str, str]:
    """Build shell, hole and vertex count expressions; shapefile holes wind counter-clockwise."""
    rings = shapes.rings("geom")
    n_holes = f"array_size(filter({rings}, _ring -> {shapes.signed_area('_ring')} > 0))"
    n_parts = f"array_size({rings}) - {n_holes}"
    return {
        "n_parts": n_parts,
        "n_holes": n_holes,
        "n_vertices": shapes.n_vertices("geom"),
    }


def _select_postal_rows(features: DataFrame, _: DataFrame) -> DataFrame:
    geom_expr = f"{geometry.keep_polygon_parts('geom')} AS geom"
    return features.selectExpr("gid", *RECORD_KEY, field("cp"), "attributes", geom_expr)


def create_postal_loader(warehouse: Warehouse) -> ShapefileLoader:
    """Create the postal area loader, which keeps all attributes and does not repair geometries."""
    table = warehouse.table("postal_areas")
    log = warehouse.table("postal_areas_log")
    return ShapefileLoader(table, log, NAME_ORDER, _select_postal_rows)


def read_postal_edition(inputs: Inputs) -> DataFrame:
    """Read the postal area rows from the table of downloaded files, without writing them."""
    bundles = get_folder_bundles(inputs.files("shape_files"), POSTAL_FOLDER)
    inspected = checkpoint(inspect_bundles(bundles))
    return _select_postal_rows(
        read_with_feature_ids(inspected, crs.NATIONAL_SRID, NAME_ORDER), inspected
    )


def load_postal_shapefiles(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load the postal-area shapefiles of a download folder into one table, skipping bad files.

    Returns each stored polygon's source record, postcode, ring counts and bounds.
    """
    bundles = get_folder_bundles(
        list_files(spark, folder, POSTAL_FOLDER), POSTAL_FOLDER
    )
    stored = create_postal_loader(Warehouse(spark, out_dir)).run(bundles)
    metrics = named(**_ring_count_exprs(), **shapes.bounds(shapes.vertices("geom")))
    return stored.select("gid", *RECORD_KEY, "cp", *metrics)


def _select_point_rows(features: DataFrame, _: DataFrame) -> DataFrame:
    geom_expr = f"{geometry.as_point('geom')} AS geom"
    return features.selectExpr(
        "gid", *RECORD_KEY, *map(field, ADDRESS_FIELDS), "attributes", geom_expr
    )


def load_loose_address_shapefiles(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Append a download folder's unarchived address shapefiles to one table, skipping bad files."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("loose_addresses")
    log = warehouse.table("loose_addresses_log")
    bundles = get_folder_bundles(
        list_files(spark, folder, ADDRESS_LAYER), ADDRESS_LAYER
    )
    stored = ShapefileLoader(
        table, log, NAME_ORDER, _select_point_rows, points_only=True
    ).run(bundles)
    return stored.select("gid", *RECORD_KEY, *ADDRESS_FIELDS, "geom.x", "geom.y")


def get_first_file_schema(inspected: DataFrame) -> dict[str, str]:
    """Map field names to type codes for the first readable file in natural sort order."""
    readable = inspected.filter("error IS NULL").select("source_file", "fields")
    first = readable.orderBy(*map(F.expr, NATURAL_ORDER)).first()
    return {entry["name"]: entry["type"] for entry in first["fields"]} if first else {}


def flexible_rows(
    features: DataFrame, inspected: DataFrame, table: StoredTable | None = None
) -> DataFrame:
    """Conform features to the table's schema and promote their points to multipoints.

    If the table does not exist yet, the first readable file's schema is used.
    """
    fields = (
        table.read().columns
        if table and table.exists()
        else get_first_file_schema(inspected)
    )
    field_exprs = [field(name) for name in fields if name not in _RESERVED_COLUMNS]
    multi_geom = F.expr(geometry.promote_to_multi("geom"))
    return (
        features.selectExpr("*", *field_exprs)
        .withColumn("geom", multi_geom)
        .drop("row_no", "attributes")
    )


def create_address_loader(warehouse: Warehouse) -> ShapefileLoader:
    """Create the loader for the main address table, whose schema comes from its first file."""
    table = warehouse.table("addresses")
    log = warehouse.table("addresses_log")
    to_rows = partial(flexible_rows, table=table)
    return ShapefileLoader(table, log, NATURAL_ORDER, to_rows, points_only=True)


def as_address_points(addresses: DataFrame) -> DataFrame:
    """Add any missing standard address fields and convert multipoint geometries to points."""
    conformed = evolve_columns(addresses, dict.fromkeys(ADDRESS_FIELDS, "string"))
    return conformed.withColumn("geom", F.expr(geometry.as_point("geom")))


def load_address_shapefiles(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Stage a folder of archives and load their address shapefiles into the main table.

    Files load in natural sort order. The first readable file defines the schema; in later files,
    missing fields become null and extra fields are dropped. Bad files are logged and skipped.
    """
    warehouse = Warehouse(spark, out_dir)
    staged = stage_archives(list_files(spark, folder), warehouse)
    stored = create_address_loader(warehouse).run(
        get_layer_bundles(staged, ADDRESS_LAYER)
    )
    return as_address_points(stored).select(
        "gid", *RECORD_KEY, *ADDRESS_FIELDS, "geom.x", "geom.y"
    )


def resume_load(
    bundles: DataFrame, warehouse: Warehouse, start_at: str | None
) -> DataFrame:
    """Resume the address load and report each file's id range and the run that completed it."""
    loader = create_address_loader(warehouse)
    aggregates = named(n_rows="count(*)", first_gid="min(gid)", last_gid="max(gid)")
    file_stats = loader.run(bundles, start_at).groupBy("source_file").agg(*aggregates)
    files = with_row_number(
        loader.log.read().select("source_file", "run"), NATURAL_ORDER
    )
    report = files.join(file_stats, "source_file", "left").fillna(0, ["n_rows"])
    return report.select(
        "source_file", "position", "run", "n_rows", "first_gid", "last_gid"
    )


def resume_address_load(
    spark: SparkSession, folder: str, out_dir: str, start_at: str
) -> DataFrame:
    """Resume an interrupted address load from a named file, without losing or duplicating rows.

    The result matches an uninterrupted load of the archives in ``folder``. An unknown name warns
    and loads nothing; one that would skip a pending file raises ``SkippedFile``.
    """
    warehouse = Warehouse(spark, out_dir)
    staged = warehouse.table("staged_files")
    files = (
        staged.read()
        if staged.exists()
        else stage_archives(list_files(spark, folder), warehouse)
    )
    return resume_load(
        checkpoint(get_layer_bundles(files, ADDRESS_LAYER)), warehouse, start_at
    )


def extend_address_table(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    load_month: str | None = None,
    table: str = "address_register",
) -> DataFrame:
    """Incrementally append a folder's new address shapefiles to a stored table.

    New ids continue from the table's maximum, and existing rows never change. New rows are tagged
    with the month of the date ``load_month`` (default today). Safe to retry after any failure.
    """
    warehouse = Warehouse(spark, out_dir)
    month = F.trunc(
        F.lit(load_month).cast("date") if load_month else F.current_date(), "month"
    )

    def to_rows(features: DataFrame, inspected: DataFrame) -> DataFrame:
        points = _select_point_rows(features, inspected)
        return points.select(
            "gid", month.alias("load_month"), *RECORD_KEY, *ADDRESS_FIELDS, "geom"
        )

    target = warehouse.table(table)
    log = warehouse.table(f"{table}_log")
    loader = ShapefileLoader(target, log, NATURAL_ORDER, to_rows, points_only=True)
    stored = loader.run(bundle_files(list_files(spark, folder), "path"))
    return stored.select("*", "geom.x", "geom.y").drop("geom")


def read_thematic_features(inspected: DataFrame) -> DataFrame:
    """Read street, block and settlement features from staged bundles as multi-part geometries."""
    cases = (
        f"WHEN '{layer}' THEN attributes['{name_field}']"
        for layer, name_field in THEMATIC_NAME_FIELDS.items()
        if name_field
    )
    features = read_shapefiles(inspected, crs.NATIONAL_SRID)
    return features.withColumn("layer", F.expr(layer_of("source_file"))).selectExpr(
        "layer",
        *RECORD_KEY,
        field("cvegeo"),
        f"CASE layer {' '.join(cases)} END AS name",
        "attributes",
        f"{geometry.promote_to_multi('geom')} AS geom",
    )


def _store_by_layer(
    features: DataFrame, layers: list[str], warehouse: Warehouse
) -> DataFrame:
    def write_layer(layer: str) -> DataFrame:
        return warehouse.table(layer).replace(
            features.filter(f"layer = '{layer}'").drop("layer")
        )

    stored = run_in_parallel(
        warehouse.spark, *(partial(write_layer, layer) for layer in layers)
    )
    return append_labelled("layer", dict(zip(layers, stored)))


def load_thematic_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered street, block and settlement shapefiles into one table per layer.

    Returns each feature's name, geometry type, part and vertex counts, and length. Bad files are
    logged.
    """
    warehouse = Warehouse(spark, out_dir)
    bundles = get_layer_bundles(
        staged_files(Inputs(spark, data_dir)), *THEMATIC_NAME_FIELDS
    )
    inspected = checkpoint(inspect_bundles(bundles))
    features, _ = run_in_parallel(
        spark,
        lambda: checkpoint(read_thematic_features(inspected)),
        lambda: warehouse.table("thematic_log").replace(build_load_report(inspected)),
    )
    paths = geometry.extract_paths("geom")
    is_part = f"geom.kind <> 'MULTIPOLYGON' OR {shapes.signed_area('_ring')} <= 0"
    metrics = named(
        n_parts=f"array_size(filter({paths}, _ring -> {is_part}))",
        n_vertices=geometry.n_vertices("geom"),
        length_m=shapes.length(paths),
    )
    stored = _store_by_layer(features, list(THEMATIC_NAME_FIELDS), warehouse)
    return stored.select("layer", *RECORD_KEY, "cvegeo", "name", "geom.kind", *metrics)


def get_archived_bundles(archives: DataFrame) -> DataFrame:
    """Return all shapefile bundles inside nested archives, keyed by base file name."""
    members = expand_archives(archives, SHAPEFILE_EXTENSIONS)
    folder = scratch_folder(archives.sparkSession)
    return bundle_files(extract_latest_members(archives, members, folder), "file_name")


def inspect_official_files(archives: DataFrame) -> DataFrame:
    """Inspect the state and municipality shapefiles inside nested official archives."""
    bundles = get_archived_bundles(archives)
    return inspect_bundles(bundles.filter(F.col("source_file").isin(*OFFICIAL_LAYERS)))


def read_official_boundaries(inspected: DataFrame) -> DataFrame:
    """Read the state and municipality boundaries, reprojected to the working SRID."""
    cases = (f"WHEN '{name}' THEN '{layer}'" for name, layer in OFFICIAL_LAYERS.items())
    boundaries = read_shapefiles(inspected, crs.NATIONAL_2008_SRID).selectExpr(
        f"CASE source_file {' '.join(cases)} END AS layer",
        "record_no",
        *map(field, ("cvegeo", "cve_ent", "nomgeo")),
        f"{geometry.keep_polygon_parts('geom')} AS geom",
    )
    return reproject_layer(boundaries, crs.NATIONAL_SRID)


def store_official_boundaries(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write state and municipality tables plus a load log; return both, labelled by ``layer``."""
    inspected = checkpoint(inspect_official_files(archives))
    boundaries, _ = run_in_parallel(
        warehouse.spark,
        lambda: checkpoint(read_official_boundaries(inspected)),
        lambda: warehouse.table("boundaries_log").replace(build_load_report(inspected)),
    )
    return _store_by_layer(boundaries, list(OFFICIAL_LAYERS.values()), warehouse)


def load_official_boundaries(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load the state and municipality layers from official archives, without geometry repair."""
    stored = store_official_boundaries(
        list_files(spark, folder), Warehouse(spark, out_dir)
    )
    ring_areas = (
        f"transform({shapes.rings('geom')}, _ring -> -{shapes.signed_area('_ring')})"
    )
    metrics = named(**_ring_count_exprs(), area_m2=shapes.total(ring_areas))
    return stored.select(
        "layer", "record_no", "cvegeo", "nomgeo", "geom.srid", *metrics
    )


def shapefile_load_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the load status and row count or error of each archived or unarchived shapefile."""
    inputs = Inputs(spark, data_dir)
    origins = {
        "folder": bundle_files(inputs.files("shape_files"), "path"),
        "archive": bundle_files(staged_files(inputs), "file_name"),
    }
    reports = {
        name: build_load_report(inspect_bundles(bundles))
        for name, bundles in origins.items()
    }
    return (
        Warehouse(spark, out_dir)
        .table("load_ledger")
        .replace(append_labelled("origin", reports))
    )


def shapefile_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address file's missing, extra and retyped fields relative to the first file.

    The address load sets missing fields to null, drops extra ones and converts retyped ones.
    """
    bundles = get_layer_bundles(staged_files(Inputs(spark, data_dir)), ADDRESS_LAYER)
    files = inspect_bundles(bundles).filter("error IS NULL")
    files = checkpoint(files.select("source_file", "error", "fields", "n_rows"))
    expected_schema = get_first_file_schema(files)
    expected_names = F.lit(list(expected_schema)).cast("array<string>")
    expected_typed_names = F.lit(
        [dtype + name for name, dtype in expected_schema.items()]
    ).cast("array<string>")
    actual_names = F.col("fields.name")
    mismatched_fields = F.filter(
        "fields",
        lambda f: ~F.array_contains(expected_typed_names, F.concat(f.type, f["name"])),
    )
    differences = {
        "missing_fields": F.array_except(expected_names, actual_names),
        "extra_fields": F.array_except(actual_names, expected_names),
        "retyped_fields": F.array_intersect(mismatched_fields["name"], expected_names),
    }
    drift_columns = [
        F.array_join(F.sort_array(fields), ",").alias(name)
        for name, fields in differences.items()
    ]
    return with_row_number(files, NATURAL_ORDER).select(
        "source_file", "position", *drift_columns, "n_rows"
    )
