"""Compute quality metrics for source postcodes and validation outcomes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named, text
from domigrid.plans.product.validation import (
    postcode_pair_counts,
    stored_validation,
    validated_addresses,
)
from domigrid.runtime import checkpoint_with_metrics
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

LOG = logging.getLogger(__name__)

OUTCOME = text.outcome("postcode_original", "postcode_validado")
IS_ZERO = text.is_zero_postcode("postcode_original")
IS_REAL_CONFLICT = f"postcode_original <> postcode_validado AND NOT {IS_ZERO}"

COUNT_CONDITIONS = {
    "n_total": "true",
    "n_null": "postcode_original IS NULL",
    "n_zero": IS_ZERO,
    "n_orphans": f"{OUTCOME} = 'orphan'",
    "n_no_original": f"{OUTCOME} = 'no_original'",
    "n_matches": f"{OUTCOME} = 'match'",
    "n_conflicts": f"{OUTCOME} = 'conflict'",
    "n_zero_orphans": f"{OUTCOME} = 'orphan' AND {IS_ZERO}",
    "n_zero_conflicts": f"{OUTCOME} = 'conflict' AND {IS_ZERO}",
    "n_real_conflicts": IS_REAL_CONFLICT,
}
SHARES = {
    "zero_share": ("n_zero", "n_total"),
    "orphan_share": ("n_orphans", "n_total"),
    "match_share": ("n_matches", "n_total"),
    "conflict_share": ("n_conflicts", "n_total"),
    "zero_conflict_share": ("n_zero_conflicts", "n_conflicts"),
    "real_conflict_share": ("n_real_conflicts", "n_conflicts"),
}


def outcome_counts(*names: str, weight: str = "1") -> list:
    """Build aggregates for the given counts over the original and validated postcode columns."""
    return named(
        **{
            name: f"coalesce(sum(IF({COUNT_CONDITIONS[name]}, {weight}, 0)), 0)"
            for name in names
        }
    )


def postcode_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report counts and shares for null and all-zero source postcodes and validation outcomes.

    Every all-zero postcode should be an orphan or a conflict. Otherwise, a polygon has an all-zero
    postcode, and the difference is logged as a warning. If ``out_dir`` contains a validated staging
    table, no other input is read.
    """
    if (validated := stored_validation(Warehouse(spark, out_dir))) is None:
        pairs = postcode_pair_counts(Inputs(spark, data_dir))
    else:
        pairs = validated.selectExpr("*", "1 AS n_addresses")
    counts, metrics = checkpoint_with_metrics(
        pairs.agg(*outcome_counts(*COUNT_CONDITIONS, weight="n_addresses")),
        difference="sum(n_zero - n_zero_orphans - n_zero_conflicts)",
    )
    if metrics["difference"]:
        LOG.warning(
            "%d zero postcodes are neither orphans nor conflicts", metrics["difference"]
        )
    shares = {
        name: f"try_divide({count}, {total})" for name, (count, total) in SHARES.items()
    }
    return counts.select("*", *named(**shares))


def quality_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up validation outcomes by municipality and state, with a national total."""
    keys = ["estado_name", "municipio_name"]
    metrics = [
        "n_total",
        "n_orphans",
        "n_matches",
        "n_conflicts",
        "n_no_original",
        "n_zero_conflicts",
    ]
    by_municipality = (
        validated_addresses(Inputs(spark, data_dir))
        .groupBy(*keys)
        .agg(*outcome_counts(*metrics))
    )
    level = "CASE grouping_id() WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'country' END"
    rolled_up = by_municipality.rollup(*keys).agg(
        *named(level=level, **{name: f"sum({name})" for name in metrics})
    )
    return rolled_up.selectExpr(
        "level", *keys, *metrics, "n_matches / n_total AS match_share"
    )


def postcode_correction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corrections for each non-zero original postcode and flag format-only differences.

    ``share`` is relative to all addresses with the original postcode, conflicting or not.
    """
    partition = "PARTITION BY postcode_original"
    order_by = "n_addresses DESC, postcode_validado"
    pairs = postcode_pair_counts(Inputs(spark, data_dir)).filter(f"NOT {IS_ZERO}")
    shares = pairs.selectExpr(
        "*", f"n_addresses / sum(n_addresses) OVER ({partition}) AS share"
    )
    normalised = [
        text.normalise_postcode(c) for c in ("postcode_original", "postcode_validado")
    ]
    return shares.filter(IS_REAL_CONFLICT).selectExpr(
        "*",
        f"row_number() OVER ({partition} ORDER BY {order_by}) AS pair_rank",
        f"{' = '.join(normalised)} AS format_only",
    )


def unknown_and_unused_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile address postcodes against the postcodes in the polygon layer."""
    inputs = Inputs(spark, data_dir)
    address_counts, polygon_counts = (
        inputs.read(table)
        .filter("cp IS NOT NULL")
        .groupBy("cp")
        .agg(F.count("*").alias(count_col))
        for table, count_col in (
            ("address_points", "n_claims"),
            ("postal_polygons", "n_polygons"),
        )
    )
    status = f"""CASE WHEN {text.is_zero_postcode("cp")} THEN 'zero'
        WHEN n_polygons = 0 THEN 'unknown' WHEN n_claims = 0 THEN 'unused' ELSE 'used' END"""
    joined = address_counts.join(polygon_counts, "cp", "full").fillna(0)
    return joined.select(
        "*", *named(status=status, well_formed=text.is_valid_postcode("cp"))
    )
