"""Postcode and street lookup tables derived from the validated addresses."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import crs, named, text
from domigrid.operators.relational import filter_without_pushdown, top_n_per_key
from domigrid.plans.polygons.naming import NAMES, resolve_postcode_names
from domigrid.plans.polygons.neighbours import get_known_postcodes
from domigrid.plans.polygons.upkeep import clean_postal_polygons
from domigrid.plans.product.validation import located_addresses
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.tables import Inputs


def normalized_addresses(inputs: Inputs) -> DataFrame:
    """Return addresses with a known ``postcode``, normalised ``street`` and house number ``value``.

    The containing polygon's postcode takes precedence over the declared one.
    """
    with_postcode = located_addresses(inputs).selectExpr(
        "*", "coalesce(polygon.cp, cp) AS postcode"
    )
    normalised = filter_without_pushdown(
        with_postcode, text.is_known_postcode("postcode")
    ).selectExpr(
        "gid",
        "postcode",
        f"{text.normalise_text(text.compose_street())} AS street",
        f"{text.normalise_text('numext')} AS number",
        "geom",
    )
    with_street = normalised.filter("street <> ''")
    return with_street.selectExpr(
        "* EXCEPT (number)", f"{text.parse_house_number('number')} AS value"
    )


def street_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streets of each postcode with their ranges of odd and even house numbers."""
    ranges = {
        f"{parity}_{bound}": f"{agg_fn}(IF(value % 2 = {remainder}, value, NULL))"
        for parity, remainder in (("odd", 1), ("even", 0))
        for bound, agg_fn in (("from", "min"), ("to", "max"))
    }
    streets = normalized_addresses(Inputs(spark, data_dir)).groupBy(
        "postcode", "street"
    )
    return streets.agg(
        *named(n_addresses="count(*)", n_unnumbered="count_if(value IS NULL)", **ranges)
    )


def _street_aggregates(inputs: Inputs) -> DataFrame:
    """Count addresses and sum coordinates per validated postcode, street and neighbourhood."""
    grouped = located_addresses(inputs).groupBy(
        "polygon.cp", "tipovial", "nomvial", "nomasen"
    )
    sums = grouped.agg(*named(n="count(*)", sum_x="sum(geom.x)", sum_y="sum(geom.y)"))
    normalised_names = named(
        street=text.normalise_text(text.compose_street()),
        neighbourhood=text.normalise_text("nomasen"),
    )
    return sums.select("cp", "n", "sum_x", "sum_y", *normalised_names)


def postcode_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every postcode with its state, municipality, main neighbourhood, counts and centroid."""
    inputs = Inputs(spark, data_dir)
    names, street_stats = run_in_parallel(
        spark,
        lambda: checkpoint(
            resolve_postcode_names(inputs, clean_postal_polygons(inputs))
        ),
        lambda: checkpoint(_street_aggregates(inputs)),
    )
    postcode_stats = street_stats.groupBy("cp").agg(
        *named(
            n_addresses="sum(n)",
            n_streets="count(DISTINCT nullif(street, ''))",
            x="sum(sum_x) / sum(n)",
            y="sum(sum_y) / sum(n)",
        )
    )
    neighbourhood_counts = (
        street_stats.filter("neighbourhood <> ''")
        .groupBy("cp", "neighbourhood")
        .agg(*named(n="sum(n)"))
    )
    main_neighbourhoods = top_n_per_key(
        neighbourhood_counts, ["cp"], ["n DESC", "neighbourhood"]
    )
    entries = (
        get_known_postcodes(inputs)
        .join(names, "cp", "left")
        .join(postcode_stats, "cp", "left")
    )
    detail_columns = named(
        main_neighbourhood="neighbourhood",
        latitude=crs.unproject_latitude("x", "y"),
        longitude=crs.unproject_longitude("x", "y"),
    )
    count_columns = ["n_addresses", "n_streets"]
    return (
        entries.join(main_neighbourhoods, "cp", "left")
        .fillna(0, count_columns)
        .select("cp", *NAMES, *count_columns, *detail_columns)
    )
