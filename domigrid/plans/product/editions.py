"""Merge a new edition of the postal polygons into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import named, shapes
from domigrid.operators.containment import PolygonIndex
from domigrid.plans.ingest.shapefiles import read_postal_edition
from domigrid.plans.product.validation import (
    STAGING_TABLE,
    located_addresses,
    project_addresses,
    validate_postcodes,
)
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs


def merge_edition(target: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert the edition by postcode, replacing all target rows for each postcode it contains.

    Postcodes added by a previous merge keep the ``added`` action, so the merge is idempotent.
    """
    existing = (
        target.filter("action <> 'added'")
        .selectExpr("cp", "'replaced' AS action")
        .distinct()
    )
    upserts = edition.selectExpr(
        "'edition' AS origin", "gid AS source_gid", "cp", "geom"
    )
    upserts = upserts.join(existing, "cp", "left").fillna("added", ["action"])
    unchanged = target.join(edition.select("cp").distinct(), "cp", "left_anti")
    return unchanged.unionByName(upserts).select(*target.columns)


def _read_base_polygons(inputs: Inputs) -> DataFrame:
    base_columns = [
        "'base' AS origin",
        "gid AS source_gid",
        "cp",
        "'kept' AS action",
        "geom",
    ]
    return inputs.read("postal_polygons").selectExpr(*base_columns)


def merged_index(merged: DataFrame) -> PolygonIndex:
    """Index a merged table, resolving overlaps by preferring edition rows, then the lowest id."""
    precedence = "struct(origin = 'base' AS is_old, source_gid) AS precedence"
    return PolygonIndex(merged.selectExpr(precedence, "cp", "geom"))


def merge_postal_edition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the new edition into the stored polygon table, keyed by postcode.

    The table is initialised from the base postal polygons if it does not exist. Edition rows with
    a null postcode are quarantined in ``edition_without_postcode``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("postal_polygons_current")
    edition, _ = run_in_parallel(
        spark,
        lambda: checkpoint(read_postal_edition(inputs)),
        lambda: table.exists() or table.replace(_read_base_polygons(inputs)),
    )
    merged, _ = run_in_parallel(
        spark,
        lambda: table.replace(
            merge_edition(table.read(), edition.filter("cp IS NOT NULL"))
        ),
        lambda: warehouse.table("edition_without_postcode").replace(
            edition.filter("cp IS NULL")
        ),
    )
    return merged.selectExpr("*", f"{shapes.n_vertices('geom')} AS n_vertices").drop(
        "geom"
    )


def _edition_index(inputs: Inputs) -> PolygonIndex:
    return PolygonIndex(read_postal_edition(inputs).select("gid", "cp", "geom"))


def postcode_edition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses that a new edition would reassign, by old and new postcode.

    This is a dry run: addresses are joined to the table that ``merge_postal_edition`` would write,
    with edition rows taking precedence in overlaps. ``share`` is relative to all addresses with the
    old postcode, so the result also serves as a crosswalk for postcode-level statistics.
    """
    inputs = Inputs(spark, data_dir)

    def build_new_index() -> PolygonIndex:
        edition = checkpoint(read_postal_edition(inputs).filter("cp IS NOT NULL"))
        return merged_index(merge_edition(_read_base_polygons(inputs), edition))

    located, new_index = run_in_parallel(
        spark, lambda: located_addresses(inputs), build_new_index
    )
    keys = named(postcode_before="polygon.cp", postcode_after="newer.cp")
    counts = (
        new_index.locate(located, "newer")
        .groupBy(*keys)
        .agg(*named(n_addresses="count(*)"))
    )
    share = (
        "n_addresses / sum(n_addresses) OVER (PARTITION BY postcode_before) AS share"
    )
    return counts.selectExpr("*", share).filter(
        "postcode_before IS DISTINCT FROM postcode_after"
    )


def revalidate_with_new_edition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revalidate the staged addresses that fall within the new edition's polygons.

    Other addresses keep their previous result. ``postcode_before`` preserves the result of the
    initial validation, which is run and written first if the staging table does not exist.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(STAGING_TABLE)

    def get_or_create_staging() -> DataFrame:
        if table.exists():
            return table.read()
        staging = project_addresses(inputs.spread("address_points"))
        return table.replace(
            validate_postcodes(staging, PolygonIndex(inputs.read("postal_polygons")))
        )

    staging, index = run_in_parallel(
        spark, get_or_create_staging, lambda: _edition_index(inputs)
    )
    if "postcode_before" not in staging.columns:
        staging = staging.selectExpr("*", "postcode_validado AS postcode_before")
    stored = table.replace(validate_postcodes(staging, index, flag="rewritten"))
    return stored.select(
        "gid",
        "postcode_before",
        "postcode_validado",
        "flag_postcode_match",
        "rewritten",
    )
