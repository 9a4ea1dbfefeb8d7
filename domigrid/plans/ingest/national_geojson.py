"""Load a national open-address GeoJSON collection, cluster it spatially and split it by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import geometry, named
from domigrid.operators.layers import repair_shapes
from domigrid.operators.layout import cluster_in_degrees, filter_intersecting_window
from domigrid.operators.meeting import join_intersecting_ids
from domigrid.operators.skew import lookup_join
from domigrid.plans.ingest.jurisdictions import HOME_PREFIX, has_label_prefix
from domigrid.runtime import checkpoint
from domigrid.sources.geojson import read_geojson
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

FEATURE_TABLE = "national_features"
PROPERTIES = "struct<id:string,version:int,postcode:string,street:string,number:string,unit:string>"
STATE_LABEL_LENGTH = 6


def split_national_geojson(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = HOME_PREFIX,
) -> DataFrame:
    """Load a GeoJSON file or folder of any size, spatially clustered, and write per-state extracts.

    ``data_dir`` holds the jurisdiction shapes. Each feature is written, unclipped, to every state
    it intersects, or to the null-state partition if it intersects none.
    """
    warehouse = Warehouse(spark, out_dir)
    features = read_geojson(spark, folder, PROPERTIES)
    numbered = checkpoint(
        features.withColumn("feature_id", F.monotonically_increasing_id())
    )
    stored = warehouse.table(FEATURE_TABLE).replace(
        cluster_in_degrees(numbered, "feature_id")
    )

    is_state = has_label_prefix(prefix) & (
        F.length("isolabel_ext") == STATE_LABEL_LENGTH
    )
    states = Inputs(spark, data_dir).spread("jurisdiction_shapes").filter(is_state)
    pairs = join_intersecting_ids(
        stored.select("feature_id", "geom"), repair_shapes(states.drop("isolabel_ext"))
    )
    pairs = lookup_join(pairs, states.drop("geom"), ["osm_id"], "inner", ["feature_id"])
    state_features = stored.join(pairs, "feature_id", "left").select(
        "osm_id", "isolabel_ext", *features.columns
    )
    extracts = warehouse.table("state_extracts").replace(
        state_features, partition_by=["osm_id"]
    )
    summary = named(geometry_kind="geom.kind", n_vertices=geometry.n_vertices("geom"))
    return extracts.select(*state_features.columns, *summary).drop("geom")


def look_up_features(
    spark: SparkSession,
    out_dir: str,
    west: float,
    south: float,
    east: float,
    north: float,
) -> DataFrame:
    """Return the stored features whose bounding box intersects a window given in degrees.

    Data skipping avoids scanning features far from the window.
    """
    stored = Warehouse(spark, out_dir).table(FEATURE_TABLE).read()
    return filter_intersecting_window(stored, west, south, east, north)
