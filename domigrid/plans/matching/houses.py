"""Match and deduplicate addresses within and across sources by street, number and distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named, text
from domigrid.operators.clustering import cluster_by_distance
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.proximity import SiteIndex
from domigrid.operators.relational import append_labelled
from domigrid.operators.skew import lookup_join
from domigrid.plans.ingest.csv_addresses import csv_addresses
from domigrid.plans.ingest.open_addresses import read_open_address_points
from domigrid.plans.product.validation import project_addresses
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

DUPLICATE_METRES = 25.0
SAME_HOUSE_METRES = 100.0

# Address sources in priority order, most trusted first.
SOURCES = ("survey", "csv", "open")
SOURCE_KEY = ["source", "source_id"]
HIGHER_PRIORITY_SOURCES = (
    f"slice(array{SOURCES}, 1, int(array_position(array{SOURCES}, source)) - 1)"
)


def with_match_key(addresses: DataFrame) -> DataFrame:
    """Add a ``match_key`` built from ``via`` and ``hnum``, ignoring case, accents and spacing."""
    normalised = addresses.select(
        "*",
        *named(_street=text.normalise_text("via"), _number=text.normalise_text("hnum")),
    )
    return normalised.select(
        *addresses.columns, *named(match_key=text.match_key("_street", "_number"))
    )


def _select_match_key_positions(addresses: DataFrame) -> DataFrame:
    return with_match_key(addresses).select("gid", "match_key", "geom.x", "geom.y")


def _read_survey_addresses(inputs: Inputs) -> DataFrame:
    return project_addresses(inputs.spread("address_points"))


def duplicate_addresses(
    spark: SparkSession, data_dir: str, radius: float = DUPLICATE_METRES
) -> DataFrame:
    """Group duplicate and resurveyed addresses, marking each group's lowest gid as ``keep_gid``.

    Records with the same match key at most ``radius`` metres apart are linked, and each connected
    component forms a group. Addresses without a duplicate are omitted.
    """
    points = _select_match_key_positions(
        _read_survey_addresses(Inputs(spark, data_dir))
    ).dropna()
    clustered = cluster_by_distance(points, radius, keys=["match_key"])
    duplicates = checkpoint(
        clustered.filter("gid <> cluster").selectExpr("gid", "cluster AS keep_gid")
    )
    groups = duplicates.groupBy("keep_gid").agg(*named(group_size="count(*) + 1"))
    canonical = groups.selectExpr("keep_gid AS gid", "*")
    return canonical.unionByName(
        lookup_join(duplicates, groups, ["keep_gid"], "inner", ["gid"])
    )


def match_addresses_across_sources(
    spark: SparkSession, data_dir: str, radius: float = SAME_HOUSE_METRES
) -> DataFrame:
    """Link each CSV address to the nearest surveyed one with the same match key within ``radius``.

    ``n_candidates`` counts all such surveyed addresses. Unmatched rows have a null ``point_gid``.
    """
    inputs = Inputs(spark, data_dir)
    sites = (
        _select_match_key_positions(_read_survey_addresses(inputs))
        .toDF("gid", "match_key", "x1", "y1")
        .dropna()
    )
    sites = sites.groupBy("match_key", "x1", "y1").agg(
        *named(point_gid="min(gid)", n="count(*)")
    )
    index, csv_points = run_in_parallel(
        spark,
        lambda: SiteIndex(sites, ["point_gid"], radius, keys=["match_key"], weight="n"),
        lambda: checkpoint(_select_match_key_positions(csv_addresses(inputs))),
    )
    probes = csv_points.dropna()
    matches = index.nearest(probes, ["gid"]).join(
        index.total_within(probes, ["gid"], "n"), "gid"
    )
    return csv_points.join(matches, "gid", "left").selectExpr(
        "gid AS csv_gid",
        "point_gid",
        "distance AS distance_m",
        "coalesce(n, 0) AS n_candidates",
    )


def union_address_sources(inputs: Inputs, csv_points: DataFrame) -> DataFrame:
    """Union the surveyed, given CSV and open addresses in one schema, keeping original postcodes."""
    layers = (
        _read_survey_addresses(inputs).selectExpr(
            "string(gid)", "via", "hnum", "postcode_original", "geom"
        ),
        csv_points.selectExpr("string(gid)", "via", "hnum", "string(NULL)", "geom"),
        read_open_address_points(inputs).select(
            "id", "street", "number", "postcode", "geom"
        ),
    )
    aligned = (
        layer.toDF("source_id", "via", "hnum", "postcode", "geom") for layer in layers
    )
    return append_labelled("source", dict(zip(SOURCES, aligned)))


def drop_superseded(addresses: DataFrame, radius: float) -> DataFrame:
    """Drop addresses that have a match in a higher-priority source within ``radius``."""
    keyed = checkpoint(with_match_key(addresses))
    points = keyed.select(*SOURCE_KEY, "match_key", "geom.x", "geom.y").dropna()
    sites = points.filter(F.col("source") != SOURCES[-1]).toDF(
        "rival", "rival_id", "match_key", "x1", "y1"
    )
    index = SiteIndex(
        sites.drop("rival_id"), ["x1"], radius, keys=["rival", "match_key"]
    )
    probes = points.selectExpr("*", f"explode({HIGHER_PRIORITY_SOURCES}) AS rival")
    superseded = index.any_within(probes, SOURCE_KEY)
    return keyed.join(checkpoint(superseded), SOURCE_KEY, "left_anti").drop("match_key")


def consolidate_address_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius: float = SAME_HOUSE_METRES,
) -> DataFrame:
    """Write all three sources to one table, deduplicating across sources by priority.

    Each address gets the postcode of its containing polygon, falling back to its original postcode.
    """
    inputs = Inputs(spark, data_dir)
    deduplicated, index = run_in_parallel(
        spark,
        lambda: drop_superseded(
            union_address_sources(inputs, csv_addresses(inputs)), radius
        ),
        lambda: PolygonIndex(inputs.read("postal_polygons")),
    )
    postcode = "coalesce(polygon.cp, postcode) AS postcode"
    consolidated = index.locate(deduplicated, key="source_id").selectExpr(
        "source", "source_id", "via", "hnum", "geom.x", "geom.y", postcode
    )
    return (
        Warehouse(spark, out_dir).table("consolidated_addresses").replace(consolidated)
    )
