"""Load a second publisher's address CSV with an explicit schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import columns, crs, named, shapes
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.layout import cluster_by_cell
from domigrid.operators.relational import filter_without_pushdown, top_n_per_key
from domigrid.operators.skew import lookup_join
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.csv_files import parse_records, read_records
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs, spread

CSV_SCHEMA = {
    "gid": "bigint",
    "estado": "string",
    "cidade": "string",
    "via": "string",
    "hnum": "string",
    "nsvia": "string",
    "latitude": "double",
    "longitude": "double",
}

# Candidate interpretations of the CSV coordinates as (longitude, latitude), most likely first.
COORDINATE_INTERPRETATIONS = {
    "inside": ("longitude", "latitude"),
    "swapped": ("latitude", "longitude"),
    "unsigned": ("-longitude", "latitude"),
}


class RejectedRecords(ValueError):
    """Raised when a strict load finds schema violations or duplicate keys."""


def validate_records(records: DataFrame) -> DataFrame:
    """Skip header lines, parse the records and add a rejection ``reason`` (null if valid)."""
    reason = """CASE WHEN NOT well_formed THEN 'fields' WHEN gid IS NULL THEN 'gid'
        WHEN size(mistyped) > 0 THEN 'coordinate' END"""
    parsed = parse_records(records.filter("line_no <> 1"), CSV_SCHEMA)
    return parsed.withColumn("reason", F.expr(reason)).drop("well_formed", "mistyped")


def _with_point(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *CSV_SCHEMA, f"{crs.project('longitude', 'latitude')} AS geom"
    )


def get_accepted_addresses(validated: DataFrame) -> DataFrame:
    """Return the first valid record for each gid, with its projected point as ``geom``."""
    return _with_point(
        top_n_per_key(
            filter_without_pushdown(validated, "reason IS NULL"), ["gid"], ["line_id"]
        )
    )


def flag_duplicates(validated: DataFrame) -> DataFrame:
    """Flag valid records after the first per gid as ``duplicate``, so accepted gids are unique."""
    validated = checkpoint(validated)
    gid_stats = (
        validated.filter("reason IS NULL")
        .groupBy("gid")
        .agg(*named(first="min(line_id)", n="count(*)"))
    )
    joined = lookup_join(
        validated, gid_stats.filter("n > 1"), ["gid"], "left", ["line_id"]
    )
    reason = columns(reason="coalesce(reason, IF(line_id > first, 'duplicate', NULL))")
    return joined.withColumns(reason).drop("first", "n")


def get_rejected_records(flagged: DataFrame) -> DataFrame:
    """Return the raw lines of the rejected records with their rejection reason."""
    rejected = flagged.filter("reason IS NOT NULL")
    return rejected.select("line_id", "file_name", "line_no", "line", "reason")


def csv_addresses(inputs: Inputs) -> DataFrame:
    """Return the accepted addresses from the CSV records table, without writing them."""
    return get_accepted_addresses(validate_records(inputs.spread("address_csv")))


def explode_coordinate_interpretations(addresses: DataFrame) -> DataFrame:
    """Explode each address into one row per coordinate interpretation, projected as ``geom``.

    ``reading`` names the interpretation and ``doubt`` is its rank, with 0 the most likely.
    """
    structs = ", ".join(
        f"struct({rank} AS doubt, '{name}' AS reading, {lon_expr} AS east, {lat_expr} AS north)"
        for rank, (name, (lon_expr, lat_expr)) in enumerate(
            COORDINATE_INTERPRETATIONS.items()
        )
    )
    candidates = addresses.selectExpr("*", f"inline(array({structs}))")
    return candidates.withColumn("geom", F.expr(crs.project("east", "north"))).drop(
        "east", "north"
    )


def load_records(
    read_fn: Callable[[], DataFrame],
    postal_polygons: DataFrame,
    warehouse: Warehouse,
    strict: bool,
) -> DataFrame:
    """Quarantine invalid and duplicate records and write the rest, keyed by gid.

    Each address gets a projected point, a WGS84 point and a postcode.
    """
    flagged, index = run_in_parallel(
        warehouse.spark,
        lambda: flag_duplicates(validate_records(spread(read_fn()))),
        lambda: PolygonIndex(postal_polygons),
    )
    rejected = warehouse.table("csv_quarantine").replace(get_rejected_records(flagged))
    if strict and (examples := rejected.orderBy("line_id").take(3)):
        raise RejectedRecords(
            f"Records were rejected, such as {[r.asDict() for r in examples]}"
        )
    extra_columns = columns(
        geom_wgs=shapes.point("longitude", "latitude", crs.WGS84_SRID),
        postcode="polygon.cp",
    )
    addresses = index.locate(_with_point(flagged.filter("reason IS NULL")))
    addresses = checkpoint(addresses.withColumns(extra_columns).drop("polygon"))
    return warehouse.table("csv_addresses").replace(cluster_by_cell(addresses))


def load_csv_addresses(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a folder of address CSVs and assign each address its containing polygon's postcode.

    ``data_dir`` holds the postal polygons. Bad records are quarantined; with ``strict``, any bad
    record fails the load.
    """
    read_fn = partial(read_records, spark, folder, len(CSV_SCHEMA))
    polygons = Inputs(spark, data_dir).read("postal_polygons")
    stored = load_records(read_fn, polygons, Warehouse(spark, out_dir), strict)
    return stored.select(*CSV_SCHEMA, "geom.x", "geom.y", "postcode")


def csv_rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the CSV records that violate the schema or primary key, with a rejection reason.

    The reason is the first failed check among ``fields``, ``gid``, ``coordinate``, ``duplicate``.
    """
    validated = validate_records(Inputs(spark, data_dir).spread("address_csv"))
    flagged = flag_duplicates(
        validated.select("line_id", "file_name", "line_no", "line", "gid", "reason")
    )
    return (
        Warehouse(spark, out_dir)
        .table("csv_quarantine")
        .replace(get_rejected_records(flagged))
    )
