"""Data quality checks for postcode names assigned by largest overlap."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import named, text
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.relational import filter_without_pushdown
from domigrid.plans.polygons import naming
from domigrid.plans.polygons.upkeep import clean_postal_polygons
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.tables import Inputs


def _get_postcodes_with_zones(
    inputs: Inputs, zones: DataFrame, *levels: str
) -> DataFrame:
    postcodes = inputs.read("postal_polygons").filter("cp IS NOT NULL").groupBy("cp")
    matches = naming.assign_postcode_zones(clean_postal_polygons(inputs), zones, levels)
    return postcodes.agg(*named(n_polygons="count(*)")).join(matches, "cp", "left")


def _name_comparison_sql(level: str) -> str:
    hierarchy = f"hierarchy_{level}"
    official = f"official_{level}"
    return f"""CASE WHEN {hierarchy} IS NULL AND {official} IS NULL THEN 'neither'
        WHEN {official} IS NULL THEN 'hierarchy_only' WHEN {hierarchy} IS NULL THEN 'official_only'
        WHEN {hierarchy} = {official} THEN 'same'
        WHEN {text.normalise_text(hierarchy)} = {text.normalise_text(official)} THEN 'spelling'
        ELSE 'different' END AS {level}_result"""


def compare_naming_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each postcode's unpatched names from the register and the official boundaries."""
    inputs = Inputs(spark, data_dir)
    zones = naming.read_official_zones(inputs).union(naming.read_register_zones(inputs))
    hierarchy_exprs = naming.hierarchy_name_exprs()
    official_exprs = naming.boundary_name_exprs()
    name_columns = named(
        hierarchy_state=hierarchy_exprs["estado_name"],
        hierarchy_municipality=hierarchy_exprs["municipio_name"],
        official_state=official_exprs["estado_name"],
        official_municipality=official_exprs["municipio_name"],
    )
    postcodes = _get_postcodes_with_zones(
        inputs, zones, *naming.OFFICIAL_LEVELS, *naming.REGISTER_LEVELS
    )
    names = postcodes.select("cp", "n_polygons", *name_columns)
    return names.selectExpr(
        "*", _name_comparison_sql("state"), _name_comparison_sql("municipality")
    )


def state_municipality_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes with a missing official state or municipality, or mismatched state codes."""
    inputs = Inputs(spark, data_dir)
    report_columns = named(
        problem="""CASE WHEN state IS NULL AND municipality IS NULL THEN 'neither'
            WHEN state IS NULL THEN 'no_state' WHEN municipality IS NULL THEN 'no_municipality'
            WHEN state.code <> municipality.code THEN 'other_state' END""",
        state_gid="state.zone_id",
        estado_name="state.name",
        municipality_gid="municipality.zone_id",
        municipio_name="municipality.name",
    )
    zones = naming.read_official_zones(inputs)
    postcodes = _get_postcodes_with_zones(inputs, zones, *naming.OFFICIAL_LEVELS)
    return postcodes.select("cp", *report_columns).filter("problem IS NOT NULL")


def addresses_in_other_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses assigned the wrong municipality because their postcode crosses a boundary."""
    inputs = Inputs(spark, data_dir)
    zones = checkpoint(
        naming.official_zones(municipality=inputs.read("municipalities"))
    )

    def build_postal_index() -> PolygonIndex:
        matches = naming.assign_postcode_zones(
            clean_postal_polygons(inputs), zones, [naming.MUNICIPALITY]
        )
        assigned = inputs.read("postal_polygons").join(matches, "cp", "left")
        return PolygonIndex(
            assigned.select(
                "gid", "cp", "municipality.zone_id", "municipality.name", "geom"
            )
        )

    postal_index, municipality_index = run_in_parallel(
        spark,
        build_postal_index,
        lambda: PolygonIndex(zones.select("zone_id", "name", "geom")),
    )
    points = inputs.spread("address_points").select("gid", "geom")
    located = municipality_index.locate(
        postal_index.locate(points, "assigned"), "actual"
    )
    return filter_without_pushdown(
        located, "assigned.zone_id <> actual.zone_id"
    ).selectExpr(
        "gid",
        "assigned.cp AS postcode_validado",
        "assigned.zone_id AS assigned_gid",
        "assigned.name AS assigned_name",
        "actual.zone_id AS actual_gid",
        "actual.name AS actual_name",
    )
