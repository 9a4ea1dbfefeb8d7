"""Forward and reverse geocoding, using the surveyed addresses as reference data."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import named, text
from domigrid.operators.proximity import SiteIndex
from domigrid.operators.skew import lookup_join
from domigrid.plans.ingest.csv_addresses import csv_addresses
from domigrid.plans.ingest.open_addresses import latest_open_addresses
from domigrid.plans.product.directories import normalized_addresses
from domigrid.plans.product.validation import project_addresses
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.tables import Inputs

NEIGHBOUR_METRES = 100.0
N_NEIGHBOURS = 3

_HOUSE_KEY = ["postcode", "street", "value"]
_MISSING_HOUSE_NUMBER = 0


def _interpolate_house_positions(
    reference: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each requested house's ``method`` and coordinates, or nulls if its street is unknown.

    Both inputs are aggregated to one row per house number to bound each street's window partition.
    """
    aggregates = named(
        n="count(x)", x="avg(x)", y="avg(y)", is_wanted="bool_or(x IS NULL)"
    )
    houses = (
        reference.unionByName(requests, allowMissingColumns=True)
        .groupBy(*_HOUSE_KEY)
        .agg(*aggregates)
    )
    by_street = "PARTITION BY postcode, street"
    last_known = f"last(IF(n > 0 AND value <> {_MISSING_HOUSE_NUMBER}, struct(value, x, y), NULL), true)"
    window_cols = named(
        below=f"{last_known} OVER ({by_street} ORDER BY value)",
        above=f"{last_known} OVER ({by_street} ORDER BY value DESC)",
        **{
            f"mean_{axis}": f"try_divide(sum(n * {axis}) OVER ({by_street}), sum(n) OVER ({by_street}))"
            for axis in "xy"
        },
    )
    method = """CASE WHEN below.value = value THEN 'exact'
        WHEN below.value < above.value THEN 'interpolated'
        WHEN mean_x IS NOT NULL THEN 'street' END"""
    fraction = "(value - below.value) / greatest(above.value - below.value, 1)"
    position = {
        axis: f"coalesce(below.{axis} + {fraction} * (above.{axis} - below.{axis}), mean_{axis})"
        for axis in "xy"
    }
    requested_houses = houses.select("*", *window_cols).filter("is_wanted")
    return requested_houses.select(*_HOUSE_KEY, *named(method=method, **position))


def geocode_open_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the open addresses using only their postcode, street and house number.

    The ``method`` is ``exact`` for a surveyed number, ``interpolated`` between the nearest lower
    and higher numbers, ``street`` for the street's centroid, or ``none`` if unmatched.
    """
    surveyed = normalized_addresses(Inputs(spark, data_dir)).filter("geom IS NOT NULL")
    reference = surveyed.select(*_HOUSE_KEY, "geom.x", "geom.y").fillna(
        _MISSING_HOUSE_NUMBER, ["value"]
    )
    normalised_cols = named(
        street=text.normalise_text("street"), number=text.normalise_text("number")
    )
    house_number = f"coalesce({text.parse_house_number('number')}, {_MISSING_HOUSE_NUMBER}) AS value"
    requests = latest_open_addresses(spark, data_dir).select(
        "id", "postcode", *normalised_cols
    )
    requests = checkpoint(requests.selectExpr("id", "postcode", "street", house_number))
    positions = _interpolate_house_positions(reference, requests.select(*_HOUSE_KEY))
    geocoded = lookup_join(requests, positions, _HOUSE_KEY, "left", ["id"]).fillna(
        "none", ["method"]
    )
    return geocoded.select("id", "method", "x", "y")


def reverse_geocode_csv_points(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBOURS,
    radius: float = NEIGHBOUR_METRES,
) -> DataFrame:
    """Find the ``k`` nearest surveyed addresses within ``radius`` metres of each CSV position."""
    inputs = Inputs(spark, data_dir)
    surveyed = project_addresses(inputs.read("address_points")).withColumnRenamed(
        "gid", "point_gid"
    )
    sites = surveyed.selectExpr("point_gid", "geom.x AS x1", "geom.y AS y1")
    index, probes = run_in_parallel(
        spark,
        lambda: SiteIndex(sites, ["point_gid"], radius, k=k),
        lambda: checkpoint(
            csv_addresses(inputs).selectExpr("gid AS csv_gid", "geom.x", "geom.y")
        ),
    )
    nearest = index.k_nearest(probes, ["csv_gid"], "neighbour_rank")
    return nearest.join(surveyed, "point_gid").selectExpr(
        "csv_gid",
        "neighbour_rank",
        "point_gid",
        "via",
        "hnum",
        "distance AS distance_m",
    )
