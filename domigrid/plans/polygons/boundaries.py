"""Compare administrative boundaries across sources and editions, and validate their hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named, shapes, text
from domigrid.operators.containment import join_within
from domigrid.operators.graph import build_ancestor_chains
from domigrid.operators.layers import clip_to, measure_area, repair_shapes
from domigrid.operators.overlay import join_intersects
from domigrid.operators.relational import (
    append_labelled,
    top_n_per_key,
    min_row_per_key,
)
from domigrid.plans.ingest.shapefiles import (
    inspect_official_files,
    read_official_boundaries,
)
from domigrid.plans.polygons.naming import STATE_LABEL_LENGTH, read_register_zones
from domigrid.plans.polygons.overlays import HAS_SIGNIFICANT_OVERLAP
from domigrid.plans.polygons.upkeep import read_valid_municipalities
from domigrid.runtime import checkpoint, repartition_by_key
from domigrid.sources.tables import Inputs

AGREEMENT_TOLERANCE = 1e-9


def _agreement(left_area: str, right_area: str) -> str:
    """Return SQL for intersection over union (IoU), where ``area`` is the intersection area."""
    return f"try_divide(area, greatest({left_area} + {right_area} - area, area))"


def boundary_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each official municipality to the highest-IoU register zone and compare their names."""
    inputs = Inputs(spark, data_dir)
    official = checkpoint(
        measure_area(read_valid_municipalities(inputs), "official_area")
    )
    register = read_register_zones(inputs, with_states=False)
    register = measure_area(
        register.selectExpr("zone_id AS osm_id", "name", "geom"), "zone_area"
    )
    pairs = join_intersects(official.drop("nomgeo"), register).filter(
        HAS_SIGNIFICANT_OVERLAP
    )
    pairs = pairs.withColumn(
        "agreement", F.expr(_agreement("official_area", "zone_area"))
    )
    best_matches = min_row_per_key(
        pairs, ["municipality_gid"], "-agreement", AGREEMENT_TOLERANCE, ["osm_id"]
    )
    same_name = (
        f"{text.normalise_text('nomgeo')} = {text.normalise_text('name')} AS same_name"
    )
    return official.join(best_matches, "municipality_gid", "left").selectExpr(
        "municipality_gid", "nomgeo", "osm_id", "name", "agreement", same_name
    )


def _detect_shape_changes(editions: DataFrame) -> DataFrame:
    """Return the old and new names, change type and IoU for each municipality code."""
    repaired = measure_area(repair_shapes(repartition_by_key(editions, "cvegeo")))
    edition_template = "first(struct(nomgeo, area, geom)) FILTER (WHERE edition = '{}')"
    paired = repaired.groupBy("cvegeo").agg(
        *named(old=edition_template.format("old"), new=edition_template.format("new"))
    )
    new_polygons = f"coalesce(new.geom.polygons, {shapes.EMPTY_POLYGONS})"
    intersections = measure_area(
        clip_to(paired.select("*", "old.geom"), new_polygons)
    ).fillna(0, ["area"])
    return intersections.selectExpr(
        "cvegeo",
        "old.nomgeo AS old_name",
        "new.nomgeo AS new_name",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old.nomgeo <=> new.nomgeo THEN 'kept' ELSE 'renamed' END AS change""",
        f"{_agreement('coalesce(old.area, 0)', 'coalesce(new.area, 0)')} AS agreement",
    )


def boundary_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which municipalities a new official edition adds, removes, renames or reshapes.

    ``n_gained`` and ``n_lost`` count the addresses that would move into and out of each one.
    """
    inputs = Inputs(spark, data_dir)
    files = inspect_official_files(inputs.read("boundary_archives"))
    new_boundaries = read_official_boundaries(files).filter("layer = 'municipio'")
    editions = {
        "old": inputs.read("municipalities").select("gid", "cvegeo", "nomgeo", "geom"),
        "new": new_boundaries.selectExpr(
            "record_no AS gid", "cvegeo", "nomgeo", "geom"
        ),
    }
    combined = append_labelled("edition", editions).filter("cvegeo IS NOT NULL")
    deduplicated = checkpoint(top_n_per_key(combined, ["cvegeo", "edition"], ["gid"]))

    points = inputs.spread("address_points").select("gid", "geom")
    address_changes = (
        join_within(points, deduplicated.select("cvegeo", "edition", "geom"))
        .groupBy("gid", "cvegeo")
        .agg(*named(balance="sum(IF(edition = 'new', 1, -1))"))
        .groupBy("cvegeo")
        .agg(*named(n_gained="count_if(balance > 0)", n_lost="count_if(balance < 0)"))
    )
    return (
        _detect_shape_changes(deduplicated)
        .join(address_changes, "cvegeo", "left")
        .fillna(0, ["n_gained", "n_lost"])
    )


def jurisdiction_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each jurisdiction's root and state from its parent links, and flag broken chains.

    The ``status`` is ``rooted``, ``dangling`` (unknown parent) or ``circular``.
    """
    jurisdictions = Inputs(spark, data_dir).read("jurisdictions")
    chains = build_ancestor_chains(
        jurisdictions.selectExpr("osm_id AS node", "parent_id AS parent")
    )
    ancestors = chains.selectExpr("node", "posexplode(chain) AS (height, osm_id)")
    states = ancestors.join(
        jurisdictions.filter(f"length(isolabel_ext) = {STATE_LABEL_LENGTH}"), "osm_id"
    )
    descendant_counts = (
        ancestors.groupBy("osm_id")
        .agg(F.expr("count(*) - 1"))
        .toDF("node", "n_descendants")
    )
    return (
        chains.join(top_n_per_key(states, ["node"], ["height"]), "node", "left")
        .join(descendant_counts, "node")
        .selectExpr(
            "node",
            """CASE WHEN beyond IS NULL THEN 'rooted'
                WHEN array_contains(chain, beyond) THEN 'circular' ELSE 'dangling' END AS status""",
            "size(chain) - 1L AS n_ancestors",
            "IF(beyond IS NULL, element_at(chain, -1), NULL) AS root_id",
            "osm_id AS state_id",
            "name AS state_name",
            "n_descendants",
        )
        .withColumnRenamed("node", "osm_id")
    )
