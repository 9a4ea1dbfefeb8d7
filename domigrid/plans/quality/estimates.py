"""Approximate statistics from mergeable sketches and samples, independent of the full build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import double, named, text
from domigrid.operators.containment import PolygonIndex
from domigrid.plans.quality.misplaced import conflict_distances
from domigrid.runtime import run_in_parallel
from domigrid.sources.tables import Inputs

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2000

PROFILED_COLUMNS = ("cvegeo", "tipovial", "nomvial", "numext", "nomasen", "cp")
# Sketch error is under 0.1% of the row count, so this threshold includes values with a frequency
# above 1% and excludes those below 0.5%.
FREQUENT_SHARE_THRESHOLD = 0.0075
MAX_TRACKED_VALUES = 3000
SKETCH_MERGE_GROUPS = 256

SAMPLE_FRACTION = 0.05
OUTCOMES = ("orphan", "no_original", "match", "conflict")

_STATE_OR_ALL = "IF(grouping(state) = 1, 'all', state)"


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct street and house counts per state and overall (``all``) in one pass."""

    def build_hll_expr(*names: str) -> str:
        # xxhash64 skips nulls, so also hash a null indicator for each optional column.
        key_hash = f"xxhash64(cvegeo IS NULL, cvegeo, tipovial IS NULL, tipovial, {', '.join(names)})"
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
        return f"hll_sketch_agg(IF({all_not_null}, {key_hash}, NULL), {DISTINCT_SKETCH_BITS})"

    states = (
        Inputs(spark, data_dir)
        .read("address_points")
        .groupBy(*named(state=text.state_code()))
    )
    sketches = states.agg(
        *named(
            n="count(*)",
            streets=build_hll_expr("nomvial"),
            houses=build_hll_expr("nomvial", "numext"),
        )
    )
    estimates = named(
        state_code=_STATE_OR_ALL,
        n_addresses="sum(n)",
        n_streets="hll_sketch_estimate(hll_union_agg(streets))",
        n_houses="hll_sketch_estimate(hll_union_agg(houses))",
    )
    return sketches.rollup("state").agg(*estimates).drop("state")


def approx_conflict_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the distance from conflicting addresses to their original postcode.

    Results are reported per state and overall (``all``).
    """
    distances = conflict_distances(Inputs(spark, data_dir)).filter(
        "distance_m IS NOT NULL"
    )
    probabilities = ", ".join(double(percentile / 100) for percentile in PERCENTILES)
    aggs = named(
        state_code=_STATE_OR_ALL,
        n_conflicts="count(*)",
        distances=f"percentile_approx(distance_m, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    by_state = (
        distances.withColumn("state", F.expr(text.state_code()))
        .rollup("state")
        .agg(*aggs)
    )
    explode_expr = (
        f"inline(arrays_zip(array{PERCENTILES}, distances)) AS (percentile, distance_m)"
    )
    return by_state.selectExpr("*", explode_expr).select(
        "state_code", "percentile", "n_conflicts", "distance_m"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column values in about 1% or more of addresses, to detect placeholders and hot keys."""
    addresses = Inputs(spark, data_dir).read("address_points")
    partial_sketches = addresses.groupBy(
        F.spark_partition_id() % SKETCH_MERGE_GROUPS
    ).agg(
        F.count("*").alias("n"),
        *named(
            **{
                c: f"approx_top_k_accumulate({c}, {MAX_TRACKED_VALUES})"
                for c in PROFILED_COLUMNS
            }
        ),
    )
    k = int(2 / FREQUENT_SHARE_THRESHOLD)
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {MAX_TRACKED_VALUES}), {k})"
        for name in PROFILED_COLUMNS
    )
    return (
        # Group by a constant so that empty input, which has no sketch, yields no rows.
        # A global aggregate would still return one.
        partial_sketches.groupBy(F.lit("all"))
        .agg(*named(n_total="sum(n)", tops=f"map({top_k_entries})"))
        .selectExpr("explode(tops) AS (column_name, top)", "n_total")
        .selectExpr(
            "column_name", "inline(top) AS (field_value, n_estimated)", "n_total"
        )
        .filter(
            f"field_value IS NOT NULL AND n_estimated >= {double(FREQUENT_SHARE_THRESHOLD)} * n_total"
        )
    )


def estimate_outcomes_from_sample(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = 1
) -> DataFrame:
    """Estimate validation outcomes from a random sample, avoiding the cost of the full join.

    Rows are sampled by a hash of the gid, so the sample is independent of partitioning.
    """
    inputs = Inputs(spark, data_dir)
    addresses = inputs.read("address_points").select("gid", "cp", "geom")
    n_total, index = run_in_parallel(
        spark, addresses.count, lambda: PolygonIndex(inputs.read("postal_polygons"))
    )
    sample = addresses.filter(
        f"pmod(xxhash64(gid, {seed}), {2**32}) < {double(fraction * 2**32)}"
    )
    outcomes = index.locate(sample).select(
        *named(found=text.outcome("cp", "polygon.cp"))
    )
    count_exprs = {name: f"count_if(found = '{name}')" for name in OUTCOMES}
    counts = outcomes.agg(*named(n_sampled="count(*)", **count_exprs))
    return counts.unpivot("n_sampled", list(OUTCOMES), "outcome", "n_hits").selectExpr(
        "outcome",
        f"{n_total}L AS n_total",
        "n_sampled",
        "n_hits",
        "try_divide(n_hits, n_sampled) AS share",
    )
