"""Build and analyse the postcode adjacency graph."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import named, shapes
from domigrid.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from domigrid.operators.overlay import self_join_intersects
from domigrid.operators.skew import lookup_join
from domigrid.plans.polygons.naming import resolve_postcode_names
from domigrid.plans.polygons.upkeep import clean_postal_polygons
from domigrid.plans.product.validation import postcode_pair_counts
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.tables import Inputs

NEIGHBOUR_METRES = 0.1


def get_known_postcodes(inputs: Inputs) -> DataFrame:
    """Return the distinct non-null postcodes in the postal polygon layer."""
    return inputs.read("postal_polygons").select("cp").dropna().distinct()


def find_adjacent_postcodes(polygons: DataFrame) -> DataFrame:
    """Return postcode pairs ``a < b`` whose repaired polygons overlap, touch or nearly touch."""
    pairs = self_join_intersects(
        polygons.filter("cp IS NOT NULL").select("cp", "geom"), NEIGHBOUR_METRES
    )
    return checkpoint(
        pairs.selectExpr("a.cp AS a", "b.cp AS b").filter("a <> b").distinct()
    )


def group_postcodes_by_geometry(polygons: DataFrame, *extra_keys: str) -> DataFrame:
    """Group postcodes with identical geometries and equal postcode-level ``extra_keys`` columns.

    Returns each ``cp`` that has a geometry, with its group's lowest postcode (``head``) and size
    (``n_twins``). Group members are adjacent and share all other neighbours, so ``head`` can
    represent them in the graph and no edges within the group are needed.
    """
    non_empty = polygons.filter(f"cp IS NOT NULL AND {shapes.has_polygons('geom')}")
    fingerprints = non_empty.selectExpr(
        "cp", *extra_keys, f"{shapes.fingerprint('geom')} AS shape"
    ).distinct()
    digest_expr = "array(bit_xor(xxhash64(1, shape)), bit_xor(xxhash64(2, shape)))"
    digests = checkpoint(
        fingerprints.groupBy("cp", *extra_keys).agg(*named(digest=digest_expr))
    )
    groups = digests.groupBy("digest", *extra_keys).agg(
        *named(head="min(cp)", n_twins="count(*)")
    )
    members = lookup_join(
        digests, groups.filter("n_twins > 1"), ["digest", *extra_keys], "left", ["cp"]
    )
    return members.select(
        "cp", *named(head="coalesce(head, cp)", n_twins="coalesce(n_twins, 1)")
    )


def find_adjacent_representatives(polygons: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the adjacency edges between the representative postcodes of the geometry groups."""
    representatives = groups.filter("cp = head").select("cp")
    return find_adjacent_postcodes(
        lookup_join(polygons, representatives, ["cp"], "inner", ["gid"])
    )


def postcode_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each postcode's neighbours, counting addresses that declare it but lie in each one."""
    inputs = Inputs(spark, data_dir)
    edges, counts = run_in_parallel(
        spark,
        lambda: find_adjacent_postcodes(checkpoint(clean_postal_polygons(inputs))),
        lambda: checkpoint(
            postcode_pair_counts(inputs).toDF("cp", "neighbour_cp", "n_crossing")
        ),
    )
    neighbours = symmetrize_edges(edges).toDF("cp", "neighbour_cp")
    return neighbours.join(counts, neighbours.columns, "left").fillna(0, ["n_crossing"])


def contiguous_postal_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postcodes into connected components, each labelled with its lowest postcode.

    This reveals isolated postcodes and those whose distant polygons connect two towns.
    """
    inputs = Inputs(spark, data_dir)
    polygons = checkpoint(clean_postal_polygons(inputs))
    groups = group_postcodes_by_geometry(polygons)
    nodes = groups.filter("cp = head").drop("cp")
    edges = find_adjacent_representatives(polygons, groups)
    neighbours = lookup_join(
        symmetrize_edges(edges), nodes.toDF("b", "n_twins"), ["b"], "inner", ["a"]
    )
    components = checkpoint(
        nodes.join(
            connected_components(edges).toDF("head", "region_cp"), "head", "left"
        )
        .join(
            neighbours.groupBy("a").sum("n_twins").toDF("head", "n_beside"),
            "head",
            "left",
        )
        .selectExpr(
            *nodes.columns,
            "coalesce(region_cp, head) AS region_cp",
            "coalesce(n_beside, 0) + n_twins - 1 AS n_neighbours",
        )
    )
    sizes = components.groupBy("region_cp").agg(*named(region_size="sum(n_twins)"))
    group_regions = lookup_join(
        components.drop("n_twins"), sizes, ["region_cp"], "inner", ["head"]
    )
    postcode_regions = lookup_join(groups, group_regions, ["head"], "inner", ["cp"])
    return (
        get_known_postcodes(inputs)
        .join(postcode_regions, "cp", "left")
        .fillna({"region_size": 1, "n_neighbours": 0})
        .selectExpr(
            "cp", "coalesce(region_cp, cp) AS region_cp", "region_size", "n_neighbours"
        )
    )


def spread_states_to_orphan_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute states still missing after patching from the nearest postcode that has one.

    Distance is measured in ``hops`` in the adjacency graph. Ties go to the lowest donor postcode.
    """
    inputs = Inputs(spark, data_dir)
    polygons = checkpoint(clean_postal_polygons(inputs))
    donors = checkpoint(
        resolve_postcode_names(inputs, polygons).select("cp", "estado_name").dropna()
    )
    with_state = lookup_join(polygons, donors, ["cp"], "left", ["gid"])
    groups = group_postcodes_by_geometry(
        with_state.selectExpr("*", "estado_name IS NULL AS is_orphan"), "is_orphan"
    )
    nearest = find_nearest_sources(
        symmetrize_edges(find_adjacent_representatives(polygons, groups)),
        donors.select("cp"),
    )
    nearest = nearest.toDF("head", "hops", "donor_cp")
    donor_states = donors.withColumnRenamed("cp", "donor_cp")
    nearest = lookup_join(nearest, donor_states, ["donor_cp"], "inner", ["head"])
    imputed = lookup_join(groups, nearest, ["head"], "inner", ["cp"])
    orphans = get_known_postcodes(inputs).join(donors, "cp", "left_anti")
    return orphans.join(imputed, "cp", "left").select(
        "cp", "hops", "donor_cp", "estado_name"
    )
