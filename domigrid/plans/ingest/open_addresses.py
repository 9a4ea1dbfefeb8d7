"""Extract one country's addresses from a multi-country open data release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs, geometry, named
from domigrid.operators.layout import cluster_in_degrees
from domigrid.operators.notation import (
    geometry_from_wkt,
    geometry_to_geojson,
    geometry_to_wkt,
    nested_to_json,
)
from domigrid.operators.relational import append_labelled, top_n_per_key, flatten_nested
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.databases import CatalogSchema, Database, open_database
from domigrid.sources.geojson import feature_text, read_geojson, write_geojson
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import SCHEMAS, Inputs

HOME_COUNTRY = "MX"
FLAT_TABLE = "open_addresses"
EXTERNAL_TABLE = "open_addresses_extract"
READ_PARTITIONS = 4096

TEXT_COLUMNS = ["postcode", "street", "number", "unit"]
NESTED_COLUMNS = ["bbox", "address_levels", "sources"]
FLAT_COLUMNS = [
    "id",
    "country",
    *TEXT_COLUMNS,
    "postal_city",
    "version",
    "filename",
    "theme",
    "type",
]

# Sort keys for deduplication: among rows with the same id, the greatest is the latest.
RECENCY_COLUMNS = ["version", "geometry", *TEXT_COLUMNS]


def read_release(spark: SparkSession, root: str) -> DataFrame:
    """Read a release partitioned as ``theme=.../type=...``, adding each row's ``filename``."""
    df = (
        spark.read.schema(SCHEMAS["open_addresses"])
        .option("basePath", root)
        .parquet(root)
    )
    return df.withColumn("filename", F.col("_metadata.file_path"))


def filter_country_addresses(
    release: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Filter a release to one country's address rows, keeping all versions."""
    return release.filter("theme = 'addresses' AND type = 'address'").filter(
        F.col("country") == country
    )


def with_position(addresses: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the output address columns; coordinates are decoded only from WKB points."""
    decoded = addresses.withColumn("xy", F.expr(geometry.parse_wkb_point("geometry")))
    coordinates = ["xy[0] AS longitude", "xy[1] AS latitude"]
    return decoded.selectExpr(
        "id", "version", *TEXT_COLUMNS, *coordinates, *extra_columns
    )


def latest_open_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the country's open addresses, keeping the latest version of each id.

    All values come from that one row. Version ties are broken by row content, so the result does
    not depend on input order.
    """
    versions = filter_country_addresses(Inputs(spark, data_dir).read("open_addresses"))
    return with_position(
        top_n_per_key(versions, ["id"], [f"{name} DESC" for name in RECENCY_COLUMNS])
    )


def read_open_address_points(inputs: Inputs) -> DataFrame:
    """Read the latest open addresses with their projected point as ``geom``."""
    latest = latest_open_addresses(inputs.spark, inputs.data_dir)
    return latest.withColumn("geom", F.expr(crs.project("longitude", "latitude")))


def flatten_open_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country's open addresses with structs flattened, for tools without nested types."""
    addresses = filter_country_addresses(Inputs(spark, data_dir).read("open_addresses"))
    return (
        Warehouse(spark, out_dir)
        .table("open_addresses_flat")
        .replace(flatten_nested(addresses))
    )


def _geometry_summary() -> list[str]:
    vertex = geometry.first_vertex("geom")
    return [
        "geom.kind AS geometry_kind",
        f"{vertex}.x AS longitude",
        f"{vertex}.y AS latitude",
    ]


def extract_through_geojson(
    addresses: DataFrame, warehouse: Warehouse, schema: CatalogSchema
) -> DataFrame:
    """Round-trip rows from Parquet through GeoJSON and register the result as an external table."""
    extract = warehouse.table("open_extract").replace(addresses)
    properties = extract.drop("geometry").schema
    feature_expr = f"{feature_text(properties.names, 'geojson')} AS feature"
    features = geometry_to_geojson(extract, "geometry", "geojson").selectExpr(
        feature_expr
    )
    folder = write_geojson(features, warehouse.table("open_extract_geojson"))
    normalised = read_geojson(warehouse.spark, folder, properties.simpleString())
    folder = warehouse.table("open_extract_normalised").publish(
        normalised.write.format("parquet")
    )
    schema.ensure()
    return schema.register_external_table(EXTERNAL_TABLE, folder)


def extract_open_addresses(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    schema: str | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Extract a country's addresses from a release folder into an external table via GeoJSON."""
    warehouse = Warehouse(spark, out_dir)
    addresses = filter_country_addresses(read_release(spark, folder), country)
    table = extract_through_geojson(
        addresses, warehouse, CatalogSchema.inside(warehouse, schema)
    )
    sizes = [
        "array_size(address_levels) AS n_levels",
        "array_size(sources) AS n_sources",
    ]
    return table.selectExpr(
        "id",
        "version",
        *TEXT_COLUMNS,
        "postal_city",
        *sizes,
        *_geometry_summary(),
        "filename",
    )


def load_into_database(
    addresses: DataFrame, warehouse: Warehouse, database: Database
) -> DataFrame:
    """Create the flat database table, then write a spatially clustered copy with parsed geometry.

    No release column is evenly distributed, so a hash bucket column is added for partitioned reads.
    """
    flat = nested_to_json(
        geometry_to_wkt(addresses, "geometry", "geometry_wkt"), NESTED_COLUMNS
    )
    bucket = named(
        read_part=f"int(pmod(xxhash64(id, version, geometry), {READ_PARTITIONS}))"
    )
    database.ensure()
    database.create(
        FLAT_TABLE, flat.select(*FLAT_COLUMNS, *NESTED_COLUMNS, "geometry_wkt", *bucket)
    )
    loaded = (
        database.read(FLAT_TABLE, split_by="read_part")
        .drop("read_part")
        .hint("rebalance")
    )
    parsed = checkpoint(
        geometry_from_wkt(loaded, "geometry_wkt", crs.WGS84_SRID).drop("wkt")
    )
    stored = warehouse.table("open_addresses_spatial").replace(
        cluster_in_degrees(parsed, "id")
    )
    return stored.select(*parsed.columns)


def load_open_addresses(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    database: str | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Load a country's addresses from a release folder into a flat table with JSON and WKT columns.

    ``database`` is a JDBC URL or the name of a catalog schema; the table must not exist there yet.
    """
    warehouse = Warehouse(spark, out_dir)
    addresses = filter_country_addresses(read_release(spark, folder), country)
    loaded = load_into_database(
        addresses, warehouse, open_database(warehouse, database)
    )
    return loaded.selectExpr("*", *_geometry_summary()).drop("geom")


def reconcile_loads(extracted: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count each load's total and unmatched rows per postcode, matching equal rows one to one."""
    compare_columns = ["id", "version", *TEXT_COLUMNS, "postal_city"]
    sides = {"extracted": extracted, "loaded": loaded}
    combined = append_labelled(
        "side",
        {
            name: df.selectExpr(*compare_columns, *_geometry_summary())
            for name, df in sides.items()
        },
    )
    coordinates = [F.round(name, 7) for name in ("longitude", "latitude")]
    counts = combined.groupBy(*compare_columns, "geometry_kind", *coordinates).agg(
        *named(**{name: f"count_if(side = '{name}')" for name in sides})
    )
    return counts.groupBy("postcode").agg(
        *named(
            n_extracted="sum(extracted)",
            n_loaded="sum(loaded)",
            n_ids="count(DISTINCT id)",
            n_only_extracted="sum(greatest(extracted - loaded, 0))",
            n_only_loaded="sum(greatest(loaded - extracted, 0))",
        )
    )


def compare_open_address_loads(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the GeoJSON and database loads and reconcile them to detect lost or altered rows."""
    warehouse = Warehouse(spark, out_dir)
    addresses = filter_country_addresses(read_release(spark, folder))
    extracted, loaded = run_in_parallel(
        spark,
        lambda: extract_through_geojson(
            addresses, warehouse, CatalogSchema.inside(warehouse)
        ),
        lambda: load_into_database(
            addresses, warehouse, open_database(warehouse, database)
        ),
    )
    return reconcile_loads(extracted, loaded)
