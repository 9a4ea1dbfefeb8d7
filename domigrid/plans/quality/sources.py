"""Data quality checks for source keys, geometry types, locations and postcodes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs, named, text
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.keys import find_foreign_key_violations, find_key_violations
from domigrid.operators.notation import geometry_to_wkt
from domigrid.operators.relational import append_labelled, top_n_per_key
from domigrid.plans.ingest.csv_addresses import (
    csv_addresses,
    explode_coordinate_interpretations,
)
from domigrid.plans.ingest.open_addresses import read_open_address_points
from domigrid.plans.polygons import naming
from domigrid.plans.polygons.neighbours import get_known_postcodes
from domigrid.plans.quality.outcomes import IS_ZERO, OUTCOME
from domigrid.runtime import checkpoint, repartition_by_key, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

KEYS = (
    ("address_points", "gid"),
    ("postal_polygons", "gid"),
    ("postal_polygons", "cp"),
    ("jurisdictions", "osm_id"),
    ("jurisdictions", "isolabel_ext"),
    ("open_addresses", "id"),
)
JURISDICTION_FOREIGN_KEYS = (
    ("jurisdictions", "parent_id"),
    ("jurisdiction_shapes", "osm_id"),
)

# The geometry type and SRID required by each layer's geometry column.
EXPECTED_GEOMETRY_TYPES = {
    "address_points": ("POINT", crs.NATIONAL_SRID),
    "postal_polygons": ("MULTIPOLYGON", crs.NATIONAL_SRID),
    "states": ("MULTIPOLYGON", crs.NATIONAL_SRID),
    "municipalities": ("MULTIPOLYGON", crs.NATIONAL_SRID),
    "jurisdiction_shapes": ("MULTIPOLYGON", crs.WGS84_SRID),
    "open_addresses": ("POINT", crs.WGS84_SRID),
}


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and orphaned key values before keys are declared or used in joins."""
    inputs = Inputs(spark, data_dir)
    jurisdiction_ids = inputs.read("jurisdictions").select("osm_id")
    violations = {
        f"{table}.{key}": find_key_violations(inputs.read(table), key)
        for table, key in KEYS
    }
    for table, foreign_key in JURISDICTION_FOREIGN_KEYS:
        violations[f"{table}.{foreign_key}"] = find_foreign_key_violations(
            inputs.read(table), foreign_key, jurisdiction_ids
        )
    return append_labelled("checked_column", violations)


def check_geometry_type(layer: DataFrame, expected_type: str, srid: int) -> DataFrame:
    """Add each geometry's ``kind``, ``srid`` and ``conforms`` flag. Null geometries conform."""
    if "geometry" in layer.columns:
        df = geometry_to_wkt(layer, "geometry", "wkt")
        wkt_type = "coalesce(substring_index(wkt, ' ', 1), 'UNREADABLE')"
        actual_type = f"IF(geometry IS NULL, 'MISSING', {wkt_type})"
        actual_srid = f"IF(wkt IS NULL, NULL, {crs.WGS84_SRID})"
    else:
        geom_type = (
            "geom.kind" if "kind" in layer.schema["geom"].dataType.names else "'POINT'"
        )
        df = layer
        actual_type = f"IF(geom IS NULL, 'MISSING', {geom_type})"
        actual_srid = "geom.srid"
    conforms = f"kind = 'MISSING' OR (kind = '{expected_type}' AND srid <=> {srid})"
    with_types = df.select(*layer.columns, *named(kind=actual_type, srid=actual_srid))
    return with_types.withColumn("conforms", F.expr(conforms))


def check_geometry_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each layer's rows by geometry type and SRID, and quarantine nonconforming rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def check_layer(name: str) -> DataFrame:
        checked = check_geometry_type(inputs.read(name), *EXPECTED_GEOMETRY_TYPES[name])
        nonconforming_row = "IF(conforms, NULL, struct(*)) AS odd"
        checked = checkpoint(
            checked.selectExpr("kind", "srid", "conforms", nonconforming_row)
        )
        warehouse.table(f"{name}_nonconforming").replace(
            checked.filter("NOT conforms").select("odd.*")
        )
        return checked.drop("odd")

    layers = run_in_parallel(
        spark, *(partial(check_layer, name) for name in EXPECTED_GEOMETRY_TYPES)
    )
    geometry_types = append_labelled(
        "layer", dict(zip(EXPECTED_GEOMETRY_TYPES, layers))
    )
    totals = geometry_types.groupBy(*geometry_types.columns).agg(
        F.count("*").alias("n_rows")
    )
    return totals.select("layer", "kind", "srid", "n_rows", "conforms")


def check_csv_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the CSV addresses' coordinates, state and municipality against official boundaries.

    A point outside every municipality is retried with its coordinates swapped, and then with its
    longitude negated.
    """
    inputs = Inputs(spark, data_dir)
    index, addresses = run_in_parallel(
        spark,
        lambda: naming.build_official_index(inputs),
        lambda: checkpoint(csv_addresses(inputs).drop("via", "hnum", "nsvia")),
    )
    located = naming.with_official_zones(
        explode_coordinate_interpretations(repartition_by_key(addresses, "gid")), index
    )
    result_columns = named(
        position_status="""CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN municipality IS NULL THEN 'outside' ELSE reading END""",
        state_found="state.name",
        municipality_found="municipality.name",
        state_agrees=f"{text.normalise_text('estado')} = {text.normalise_text('state.name')}",
        municipality_agrees=f"{text.normalise_text('cidade')} = {text.normalise_text('municipality.name')}",
    )
    return top_n_per_key(located, ["gid"], ["municipality IS NULL", "doubt"]).select(
        "gid", *result_columns
    )


def validate_open_address_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each current open address's postcode against its containing postal polygon."""
    inputs = Inputs(spark, data_dir)
    addresses = read_open_address_points(inputs).selectExpr(
        "id", "postcode AS postcode_original", "geom"
    )
    index, addresses = run_in_parallel(
        spark,
        lambda: PolygonIndex(inputs.read("postal_polygons")),
        lambda: checkpoint(addresses),
    )
    located = index.locate(addresses, key="id").selectExpr(
        "*", "polygon.cp AS postcode_validado"
    )
    outcome = f"""CASE WHEN geom IS NULL THEN 'no_position'
        WHEN {OUTCOME} <> 'conflict' THEN {OUTCOME}
        WHEN {IS_ZERO} THEN 'zero_conflict' ELSE 'real_conflict' END"""
    result_columns = named(
        outcome=outcome, postcode="coalesce(postcode_validado, postcode_original)"
    )
    return located.select(
        "id", "postcode_original", "postcode_validado", *result_columns
    )


def source_coverage_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses per source and postal area, with unmatched ones under a null postcode."""
    inputs = Inputs(spark, data_dir)
    index, csv_points, open_points = run_in_parallel(
        spark,
        lambda: PolygonIndex(inputs.read("postal_polygons")),
        lambda: checkpoint(csv_addresses(inputs).select("gid", "geom")),
        lambda: checkpoint(
            read_open_address_points(inputs).selectExpr("xxhash64(id) AS gid", "geom")
        ),
    )
    survey_points = inputs.spread("address_points").select("gid", "geom")
    sources = {"survey": survey_points, "csv": csv_points, "open": open_points}
    located = index.locate(append_labelled("source", sources)).select(
        "polygon.cp", "source"
    )
    all_postcodes = get_known_postcodes(inputs).union(
        spark.range(0, 1, 1, 1).selectExpr("string(NULL)")
    )
    counts = {f"n_{name}": f"count_if(source = '{name}')" for name in sources}
    return (
        located.unionByName(all_postcodes, allowMissingColumns=True)
        .groupBy("cp")
        .agg(*named(**counts))
    )
