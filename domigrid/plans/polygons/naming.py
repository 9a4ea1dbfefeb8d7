"""Assign each postcode the state and municipality with the largest overlap.

Zones from all sources share one schema: ``level`` (the group within which they are ranked),
``zone_id``, ``code``, ``name``, the register ``parent`` and ``geom``, so one overlay handles all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import crs, named
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.layers import reproject_layer
from domigrid.operators.overlay import assign_largest_overlap, measure_layers
from domigrid.operators.relational import (
    append_labelled,
    evolve_columns,
    update_from,
    update_where,
)
from domigrid.operators.skew import lookup_join
from domigrid.operators.tiles import Layer, measure_layer
from domigrid.operators.validity import filter_valid_shapes, repair_layer
from domigrid.plans.ingest.jurisdictions import has_label_prefix
from domigrid.plans.polygons.upkeep import clean_postal_polygons
from domigrid.runtime import repartition_by_key, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

STATE, MUNICIPALITY = "state", "municipality"
REGISTER_STATE = "register_state"
REGISTER_MUNICIPALITY = "register_municipality"
OFFICIAL_LEVELS = (STATE, MUNICIPALITY)
REGISTER_LEVELS = (REGISTER_STATE, REGISTER_MUNICIPALITY)

# Length of a state label in the register, e.g. MX-CMX. Longer labels denote subdivisions.
STATE_LABEL_LENGTH = 6
# The capital's subdivisions are not municipalities.
CAPITAL_LABEL = "MX-CMX"

NAMES = ["estado_name", "municipio_name"]
NAMED_TABLE = "postal_polygons_named"

_POLYGON_COLUMNS = ("gid", "cp", "geom")
_HAS_PARENT = f"{REGISTER_MUNICIPALITY}.parent IS NOT NULL"
_PATCH_ASSIGNMENTS = {
    "estado_name": f"{REGISTER_MUNICIPALITY}.parent.name",
    "municipio_name": f"{REGISTER_MUNICIPALITY}.name",
}


def official_zones(**layers: DataFrame) -> DataFrame:
    """Convert valid official boundaries, keyed by level, to zones. ``code`` is the state code."""
    columns = ["gid AS zone_id", "cve_ent AS code", "nomgeo AS name"]
    null_parent = "CAST(NULL AS struct<name:string>) AS parent"
    zones = {
        level: df.selectExpr(*columns, null_parent, "geom")
        for level, df in layers.items()
    }
    return filter_valid_shapes(
        repartition_by_key(append_labelled("level", zones), "zone_id")
    )


def lookup_parent(jurisdictions: DataFrame) -> DataFrame:
    """Add a ``parent`` struct with the parent's name, or null if the parent is not in the input."""
    parents = jurisdictions.selectExpr("osm_id AS parent_id", "struct(name) AS parent")
    return jurisdictions.join(parents, "parent_id", "left")


def repair_and_project_boundaries(boundaries: DataFrame) -> DataFrame:
    """Repair the register geometries, then reproject them to the national CRS."""
    return reproject_layer(
        repair_layer(repartition_by_key(boundaries, "osm_id")), crs.NATIONAL_SRID
    )


def register_zones(
    jurisdictions: DataFrame, boundaries: DataFrame, with_states: bool = True
) -> DataFrame:
    """Convert domestic subnational jurisdictions to zones. ``code`` is the register label."""
    min_label_length = STATE_LABEL_LENGTH if with_states else STATE_LABEL_LENGTH + 1
    domestic = lookup_parent(jurisdictions.filter(has_label_prefix())).filter(
        f"length(isolabel_ext) >= {min_label_length}"
    )
    joined = (
        boundaries.filter(has_label_prefix())
        .select("osm_id", "geom")
        .join(domestic, "osm_id")
    )
    is_state = f"length(isolabel_ext) = {STATE_LABEL_LENGTH}"
    return repair_and_project_boundaries(joined).selectExpr(
        f"IF({is_state}, '{REGISTER_STATE}', '{REGISTER_MUNICIPALITY}') AS level",
        "osm_id AS zone_id",
        "isolabel_ext AS code",
        "name",
        "parent",
        "geom",
    )


def read_official_zones(inputs: Inputs) -> DataFrame:
    return official_zones(
        state=inputs.read("states"), municipality=inputs.read("municipalities")
    )


def read_register_zones(inputs: Inputs, with_states: bool = True) -> DataFrame:
    jurisdictions = inputs.read("jurisdictions")
    boundaries = inputs.read("jurisdiction_shapes")
    return register_zones(jurisdictions, boundaries, with_states)


def build_official_index(inputs: Inputs) -> PolygonIndex:
    """Build a point-in-polygon index of the valid official state and municipality boundaries."""
    zones = read_official_zones(inputs).select("zone_id", "level", "name", "geom")
    return PolygonIndex(zones, group_by="level")


def with_official_zones(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add the ``state`` and ``municipality`` that contain each point."""
    for level in OFFICIAL_LEVELS:
        points = index.locate(points, level, group=f"'{level}'")
    return points


def assign_postcode_zones(
    polygons: Layer, zones: Layer, levels: Sequence[str]
) -> DataFrame:
    """Return one row per postcode with the largest-overlap zone at each level.

    Expects repaired polygons. Postcodes that intersect no zone are omitted.
    """
    level_filters = {level: f"zone.level = '{level}'" for level in levels}
    return assign_largest_overlap(polygons, zones, "cp", level_filters)


def boundary_name_exprs() -> dict[str, str]:
    """Return name expressions for official zones. The municipality may be in a different state."""
    return {"estado_name": f"{STATE}.name", "municipio_name": f"{MUNICIPALITY}.name"}


def hierarchy_name_exprs() -> dict[str, str]:
    """Return name expressions for register zones.

    The municipality is null if the state is the capital or is missing.
    """
    is_outside_capital = f"{REGISTER_STATE}.code <> '{CAPITAL_LABEL}'"
    return {
        "estado_isolabel": f"{REGISTER_STATE}.code",
        "estado_name": f"{REGISTER_STATE}.name",
        "municipio_name": f"IF({is_outside_capital}, {REGISTER_MUNICIPALITY}.name, NULL)",
    }


def _replace_zone_names(
    polygons: Layer,
    zones: Layer,
    levels: Sequence[str],
    name_exprs: dict[str, str],
    stale_col: str,
) -> DataFrame:
    polygons, zones = measure_layers(polygons, zones)
    unnamed = polygons.frame.drop(*name_exprs, stale_col, "parent_abbrev", "patched")
    names = assign_postcode_zones(
        polygons.view(*_POLYGON_COLUMNS), zones, levels
    ).select("cp", *named(**name_exprs))
    return lookup_join(unnamed, names, ["cp"], "left", ["gid"]).select(
        *unnamed.columns, *name_exprs
    )


def enrich_by_boundaries(polygons: Layer, zones: Layer) -> DataFrame:
    """Add official zone names to repaired polygons, replacing any existing names."""
    return _replace_zone_names(
        polygons, zones, OFFICIAL_LEVELS, boundary_name_exprs(), "estado_isolabel"
    )


def enrich_by_hierarchy(polygons: Layer, zones: Layer) -> DataFrame:
    """Add register zone names to repaired polygons, replacing any existing names."""
    return _replace_zone_names(
        polygons, zones, REGISTER_LEVELS, hierarchy_name_exprs(), "name"
    )


def patch_orphans(polygons: Layer, zones: Layer) -> DataFrame:
    """Fill in postcodes with no state from the best-matching register municipality and its parent.

    Both names are updated or neither: if that municipality has no known parent, there is no
    fallback to the next largest overlap. Accepts polygons enriched by either method. ``patched``
    flags the updated rows.
    """
    polygons, zones = measure_layers(polygons, zones)
    orphans = polygons.view(*_POLYGON_COLUMNS, where="estado_name IS NULL")
    municipalities = zones.view(where=f"level = '{REGISTER_MUNICIPALITY}'")
    matches = assign_postcode_zones(orphans, municipalities, [REGISTER_MUNICIPALITY])
    updates = matches.filter(_HAS_PARENT).select("cp", *named(**_PATCH_ASSIGNMENTS))
    target = evolve_columns(polygons.frame, {"patched": "boolean"}).fillna(
        False, ["patched"]
    )
    assignments = {name: f"source.{name}" for name in NAMES} | {"patched": "true"}
    return update_from(target, updates, ["cp"], assignments)


def resolve_postcode_names(inputs: Inputs, polygons: Layer) -> DataFrame:
    """Resolve postcode names from official boundaries, with a register fallback, in one overlay."""
    zones = read_official_zones(inputs).union(
        read_register_zones(inputs, with_states=False)
    )
    matches = assign_postcode_zones(
        polygons, zones, [*OFFICIAL_LEVELS, REGISTER_MUNICIPALITY]
    )
    official_names = matches.select("*", *named(**boundary_name_exprs()))
    return update_where(
        official_names, _PATCH_ASSIGNMENTS, f"estado_name IS NULL AND {_HAS_PARENT}"
    ).select("cp", *NAMES)


def build_named_postal_polygons(inputs: Inputs) -> DataFrame:
    """Join the resolved state and municipality names to the raw postal polygons."""
    names = resolve_postcode_names(inputs, clean_postal_polygons(inputs))
    polygons = lookup_join(
        inputs.read("postal_polygons"), names, ["cp"], "left", ["gid"]
    )
    return polygons.select("gid", "cp", *NAMES, "geom")


def name_postcodes_by_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the postal polygons with the official state and municipality they overlap most.

    This is the recommended method. The largest single overlap among a postcode's polygons
    determines the names for all rows of that postcode.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(NAMED_TABLE)
    enriched = enrich_by_boundaries(
        clean_postal_polygons(inputs), read_official_zones(inputs)
    )
    return table.replace(enriched).drop("geom")


def name_postcodes_by_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the postal polygons with the register state and municipality they overlap most."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(NAMED_TABLE)
    enriched = enrich_by_hierarchy(
        clean_postal_polygons(inputs), read_register_zones(inputs)
    )
    return table.replace(enriched).drop("geom")


def patch_orphan_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill in stored postcodes with no state from register municipalities and their parents.

    If the named table does not exist yet, it is first built from the official boundaries.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(NAMED_TABLE)

    def get_or_create_named_polygons() -> DataFrame:
        if table.exists():
            return table.read()
        polygons = clean_postal_polygons(inputs)
        return table.replace(
            enrich_by_boundaries(polygons, read_official_zones(inputs))
        )

    polygons, zones = run_in_parallel(
        spark,
        get_or_create_named_polygons,
        lambda: measure_layer(read_register_zones(inputs, with_states=False)),
    )
    return table.replace(patch_orphans(polygons, zones)).select(
        "gid", "cp", *NAMES, "patched"
    )


def name_and_patch_by_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign names to postcodes, then patch those with no state, using only the register."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(NAMED_TABLE)
    polygons, zones = measure_layers(
        clean_postal_polygons(inputs), read_register_zones(inputs)
    )
    stored = table.replace(enrich_by_hierarchy(polygons, zones))
    return table.replace(patch_orphans(stored, zones)).drop("geom")
