"""Validate, count, deduplicate and upsert addresses as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions import named
from domigrid.operators.containment import PolygonIndex
from domigrid.plans.ingest.open_addresses import (
    RECENCY_COLUMNS,
    filter_country_addresses,
    with_position,
)
from domigrid.plans.ingest.shapefiles import ADDRESS_FIELDS
from domigrid.plans.product.export import select_product_columns
from domigrid.plans.product.validation import (
    named_index,
    project_addresses,
    validate_postcodes,
)
from domigrid.plans.quality.outcomes import outcome_counts
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs, spread
from domigrid.streaming.sinks import (
    add_batch,
    append_to_files,
    apply_batches,
    upsert_batches,
)

DAILY_COUNTS = ("n_total", "n_orphans", "n_no_original", "n_matches", "n_conflicts")
UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(surveyed_at) / 86400)))"


def stream_validate_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate new addresses against the named postal polygons and append to the product table.

    The polygons are named and indexed once per call, not once per micro-batch.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table("product_feed")
    index = named_index(inputs)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_postcodes(spread(batch), index)
        add_batch(
            table, select_product_columns(validated, "flag_postcode_match"), batch_id
        )

    apply_batches(
        project_addresses(inputs.stream("address_points")), table, process_batch
    )
    return table.read()


def stream_quality_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain validation outcome counts per UTC day; late addresses count on their survey day."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table("quality_by_day")
    index = PolygonIndex(inputs.read("postal_polygons"))

    def count_outcomes(batch: DataFrame) -> DataFrame:
        located = index.locate(spread(batch)).selectExpr(
            "*", "polygon.cp AS postcode_validado"
        )
        return located.groupBy("survey_day").agg(*outcome_counts(*DAILY_COUNTS))

    def merge_daily_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("survey_day").agg(
            *named(**{c: f"sum({c})" for c in DAILY_COUNTS})
        )

    stream = inputs.stream("address_points").selectExpr(
        "gid", "cp AS postcode_original", "geom", f"{UTC_DAY} AS survey_day"
    )
    return upsert_batches(stream, table, count_outcomes, merge_daily_counts)


def stream_distinct_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store records deduplicated by content, since a resumed load resends them with new IDs.

    The state store keeps only a SHA-256 digest of each record.
    """
    dedup_keys = [
        *ADDRESS_FIELDS,
        "geom.x + 0D",
        "geom.y + 0D",
        "unix_micros(surveyed_at)",
    ]
    digest = f"unhex(sha2(to_json(struct({', '.join(dedup_keys)})), 256)) AS digest"
    stream = Inputs(spark, data_dir).stream("address_points")
    records = stream.selectExpr(
        "gid", *ADDRESS_FIELDS, "geom.x", "geom.y", "surveyed_at", digest
    )
    deduplicated = records.dropDuplicates(["digest"]).drop("digest")
    return append_to_files(
        deduplicated, Warehouse(spark, out_dir).path("distinct_addresses")
    )


def _get_latest_per_id(versions: DataFrame) -> DataFrame:
    aggs = named(
        newest=f"max(struct({', '.join(RECENCY_COLUMNS)}))",
        n_received="sum(n_received)",
    )
    return versions.groupBy("id").agg(*aggs).select("id", "newest.*", "n_received")


def stream_upsert_open_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each open address's latest version, tolerating duplicate and out-of-order records."""
    stream = filter_country_addresses(
        Inputs(spark, data_dir).stream("open_addresses")
    ).select("id", *RECENCY_COLUMNS)
    table = Warehouse(spark, out_dir).table("current_open_addresses")
    latest = upsert_batches(
        stream,
        table,
        lambda batch: batch.selectExpr("*", "1L AS n_received"),
        _get_latest_per_id,
    )
    return with_position(latest, "n_received")
