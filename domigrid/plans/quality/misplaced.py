"""Analyse addresses whose location is inconsistent with their postcode or house number."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import double, named, text
from domigrid.operators import grid
from domigrid.operators.clustering import cluster_by_distance
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.proximity import (
    SiteIndex,
    select_nearest,
    euclidean_norm,
    zero_if_touching,
)
from domigrid.operators.relational import filter_without_pushdown, mode_per_key
from domigrid.operators.skew import lookup_join
from domigrid.plans.polygons import naming
from domigrid.plans.polygons.upkeep import clean_postal_polygons
from domigrid.plans.product.directories import normalized_addresses
from domigrid.plans.product.validation import located_addresses
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.tables import Inputs

SUGGESTION_METRES = 1000.0
CLUSTER_METRES = 50.0
OUTLIER_METRES = 100.0
# Few addresses need a boundary distance, so a tree index is only worth building for many edges.
EDGES_PER_ROOT = 2048


def _boundary_segments(inputs: Inputs) -> DataFrame:
    polygons = clean_postal_polygons(inputs).filter("cp IS NOT NULL")
    return grid.explode_segments(polygons.withColumnRenamed("gid", "polygon_gid"))


def nearest_polygon_for_orphans(
    spark: SparkSession, data_dir: str, radius: float = SUGGESTION_METRES
) -> DataFrame:
    """Suggest a postcode for each orphan address from the nearest polygon within ``radius`` metres.

    Addresses whose matched polygon has a null postcode also count as orphans.
    """
    inputs = Inputs(spark, data_dir)

    def find_orphans() -> DataFrame:
        polygons = inputs.read("postal_polygons").selectExpr(
            "*", "cp IS NOT NULL AS has_postcode"
        )
        index = PolygonIndex(polygons, group_by="has_postcode")
        points = inputs.spread("address_points").filter("geom IS NOT NULL")
        located = index.locate(
            points.selectExpr("gid", "cp AS postcode_original", "geom")
        )
        orphans = index.locate(
            filter_without_pushdown(located, "polygon.cp IS NULL"),
            "beneath",
            group="true",
        )
        return checkpoint(
            orphans.select("gid", "postcode_original", "geom.x", "geom.y", "beneath")
        )

    site_cols = ["polygon_gid", "cp"]
    orphans, boundary_index = run_in_parallel(
        spark,
        find_orphans,
        lambda: SiteIndex(
            _boundary_segments(inputs), site_cols, radius, root_size=EDGES_PER_ROOT
        ),
    )
    candidates = boundary_index.candidates(orphans.select("gid", "x", "y"), ["gid"])
    contained = orphans.filter("beneath IS NOT NULL").selectExpr(
        "gid", "beneath.gid", "beneath.cp", "0D"
    )
    nearest = select_nearest(
        candidates.select("gid", *site_cols, "distance").union(contained),
        ["gid"],
        site_cols,
    )
    suggestion = named(suggested_postcode="cp", distance_m=zero_if_touching("distance"))
    return orphans.join(nearest, "gid", "left").select(
        "gid", "postcode_original", "polygon_gid", *suggestion
    )


def conflict_distances(inputs: Inputs) -> DataFrame:
    """Return conflicting addresses with their district and distance to their original postcode.

    Addresses with an all-zero original postcode are excluded.
    """

    def find_conflicts() -> DataFrame:
        index = PolygonIndex(inputs.read("postal_polygons"), group_by="cp")
        points = inputs.spread("address_points").filter(
            f"NOT {text.is_zero_postcode('cp')}"
        )
        located = index.locate(points.select("gid", "cvegeo", "cp", "geom"))
        conflicts = index.locate(
            filter_without_pushdown(located, "cp <> polygon.cp"), "claimed", group="cp"
        )
        exprs = ["polygon.cp AS postcode_validado", "claimed IS NOT NULL AS in_claimed"]
        return checkpoint(
            conflicts.selectExpr("gid", "cvegeo", "cp", "geom.x", "geom.y", *exprs)
        )

    def build_boundary_index() -> SiteIndex:
        segments = _boundary_segments(inputs)
        return SiteIndex(
            segments,
            ["polygon_gid"],
            keys=["cp"],
            gridded=False,
            root_size=EDGES_PER_ROOT,
        )

    conflicts, boundary_index = run_in_parallel(
        inputs.spark, find_conflicts, build_boundary_index
    )
    candidates = boundary_index.candidates(
        conflicts.select("gid", "cp", "x", "y"), ["gid"]
    )
    min_distances = candidates.groupBy("gid").agg(*named(distance="min(distance)"))
    distance = f"IF(in_claimed, 0D, {zero_if_touching('distance')}) AS distance_m"
    return conflicts.join(min_distances, "gid", "left").selectExpr(
        "gid", "cvegeo", "cp AS postcode_original", "postcode_validado", distance
    )


def distance_to_claimed_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each conflicting address to its original postcode's polygons.

    A few metres suggest a boundary effect, while kilometres suggest a data error. The distance is
    null if no polygon has that postcode. All-zero original postcodes are excluded.
    """
    return conflict_distances(Inputs(spark, data_dir)).drop("cvegeo")


def orphan_point_clusters(
    spark: SparkSession, data_dir: str, radius: float = CLUSTER_METRES
) -> DataFrame:
    """Cluster addresses that fall outside all polygons to identify coverage gaps.

    Addresses at most ``radius`` metres apart are linked. Returns each cluster's size, bounding box
    and most frequent original postcode, ignoring placeholders.
    """
    located = located_addresses(Inputs(spark, data_dir))
    postcode = f"IF({text.is_known_postcode('cp')}, cp, NULL) AS claimed_postcode"
    orphans = filter_without_pushdown(located, "geom IS NOT NULL AND polygon IS NULL")
    members = cluster_by_distance(
        orphans.selectExpr("gid", "geom.x", "geom.y", postcode), radius
    )
    members = checkpoint(members.withColumnRenamed("cluster", "cluster_gid"))
    aggs = named(
        n_addresses="count(*)",
        xmin="min(x)",
        ymin="min(y)",
        xmax="max(x)",
        ymax="max(y)",
    )
    top_postcodes = mode_per_key(members, ["cluster_gid"], "claimed_postcode")
    return (
        members.groupBy("cluster_gid")
        .agg(*aggs)
        .join(top_postcodes, "cluster_gid", "left")
    )


def name_orphan_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each orphan address with the official state and municipality containing its point.

    The product gets these names from postal polygons, so it publishes orphans without them.
    """
    inputs = Inputs(spark, data_dir)

    def find_orphans() -> DataFrame:
        orphans = filter_without_pushdown(
            located_addresses(inputs), "geom IS NOT NULL AND polygon.cp IS NULL"
        )
        return orphans.select("gid", "cp", "geom")

    orphans, boundaries = run_in_parallel(
        spark, find_orphans, lambda: naming.build_official_index(inputs)
    )
    return naming.with_official_zones(orphans, boundaries).selectExpr(
        "gid",
        "cp AS postcode_original",
        "state.name AS estado_name",
        "municipality.zone_id AS municipality_gid",
        "municipality.name AS municipio_name",
    )


def stray_house_numbers(
    spark: SparkSession, data_dir: str, metres: float = OUTLIER_METRES
) -> DataFrame:
    """Find outlier addresses far from the previous and next house numbers on their street.

    If those two neighbours are within ``metres`` of each other but the address is farther than that
    from both, its coordinates or house number are likely wrong.
    """
    house_key = ["postcode", "street", "value"]
    threshold = double(metres)
    addresses = normalized_addresses(Inputs(spark, data_dir))
    addresses = checkpoint(
        addresses.select("gid", *house_key, "geom.x", "geom.y").dropna()
    )
    window_suffix = "(struct(x, y)) OVER (PARTITION BY postcode, street ORDER BY value)"
    neighbours = (
        addresses.groupBy(*house_key)
        .agg(*named(x="avg(x)", y="avg(y)"))
        .select(
            *house_key,
            *named(below=f"lag{window_suffix}", above=f"lead{window_suffix}"),
        )
        .filter(
            f"{euclidean_norm('above.x - below.x', 'above.y - below.y')} <= {threshold}"
        )
    )
    distances = ", ".join(
        euclidean_norm(f"x - {side}.x", f"y - {side}.y") for side in ("below", "above")
    )
    output_columns = named(house_number="value", distance_m=f"least({distances})")
    joined = lookup_join(addresses, neighbours, house_key, "inner", ["gid"])
    candidates = joined.select("gid", "postcode", "street", *output_columns)
    return candidates.filter(f"distance_m > {threshold}")
