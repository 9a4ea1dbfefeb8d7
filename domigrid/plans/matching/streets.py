"""Spatially join newly delivered addresses to the streets and blocks delivered with them."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import crs, geometry, named, text
from domigrid.operators import grid
from domigrid.operators.containment import count_within
from domigrid.operators.layers import measure_area, repair_shapes
from domigrid.operators.proximity import SiteIndex, zero_if_touching
from domigrid.plans.ingest import shapefiles
from domigrid.plans.ingest.archives import staged_files
from domigrid.plans.ingest.shapefiles import ADDRESS_LAYER, RECORD_KEY
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.archives import layer_of
from domigrid.sources.shapefiles import inspect_bundles, read_shapefiles
from domigrid.sources.tables import Inputs

SNAP_METRES = 50.0


def _read_delivered_layers(inputs: Inputs, layer: str) -> tuple[DataFrame, DataFrame]:
    """Read the address points and one thematic layer's features from the staged shapefiles."""
    bundles = shapefiles.get_layer_bundles(staged_files(inputs), ADDRESS_LAYER, layer)
    inspected = checkpoint(inspect_bundles(bundles))
    address_bundles, layer_bundles = (
        inspected.filter(f"{layer_of('source_file')} = '{name}'")
        for name in (ADDRESS_LAYER, layer)
    )
    address_rows = shapefiles.flexible_rows(
        read_shapefiles(address_bundles, crs.NATIONAL_SRID), address_bundles
    )
    return shapefiles.as_address_points(
        address_rows
    ), shapefiles.read_thematic_features(layer_bundles)


def snap_addresses_to_streets(
    spark: SparkSession, data_dir: str, radius: float = SNAP_METRES
) -> DataFrame:
    """Match each delivered address to the nearest street line within ``radius`` metres.

    ``same_name`` is true if the address's street name matches, ignoring case and accents.
    """
    addresses, streets = _read_delivered_layers(Inputs(spark, data_dir), "vial")
    street_cols = ["street_file", "street_record", "street_name"]
    lines = streets.filter("geom.kind = 'MULTILINESTRING'").select(
        *RECORD_KEY, "name", "geom"
    )
    segments = grid.explode_segments(
        lines.toDF(*street_cols, "geom"), geometry.extract_paths("geom")
    )
    index, probes = run_in_parallel(
        spark,
        lambda: SiteIndex(segments, street_cols, radius),
        lambda: checkpoint(
            addresses.select(*RECORD_KEY, "nomvial", "geom.x", "geom.y")
        ),
    )
    match_cols = named(
        distance_m=zero_if_touching("distance"),
        same_name=f"{text.normalise_text('street_name')} = {text.normalise_text('nomvial')}",
    )
    return probes.join(index.nearest(probes, RECORD_KEY), RECORD_KEY, "left").select(
        *RECORD_KEY, *street_cols, *match_cols
    )


def addresses_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered addresses inside each city block to find empty and high-density blocks."""
    addresses, features = _read_delivered_layers(Inputs(spark, data_dir), "manzana")
    geom_expr = f"{geometry.keep_polygon_parts('geom')} AS geom"
    blocks = features.filter("geom.kind = 'MULTIPOLYGON'").selectExpr(
        *RECORD_KEY, "cvegeo", geom_expr
    )
    points, blocks = run_in_parallel(
        spark,
        lambda: checkpoint(addresses.select("geom")),
        lambda: checkpoint(measure_area(repair_shapes(blocks), "area_m2")),
    )
    density = "try_divide(10000 * n_addresses, area_m2) AS per_hectare"
    block_counts = count_within(points, blocks, "n_addresses")
    return block_counts.selectExpr(
        *RECORD_KEY, "cvegeo", "area_m2", "n_addresses", density
    )
