"""Incrementally ingest file deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs, geometry, named
from domigrid.plans.ingest.archives import list_delivery_members, unreadable_zips
from domigrid.plans.ingest.shapefiles import ADDRESS_FIELDS, ADDRESS_LAYER, RECORD_KEY
from domigrid.runtime import checkpoint, run_in_parallel
from domigrid.sources.archives import catalog_layers, layer_of, stem
from domigrid.sources.shapefiles import (
    MAIN_FILES,
    bundle_files,
    field,
    inspect_bundles,
    build_load_report,
    read_shapefiles,
)
from domigrid.sources.store import StoredTable, Warehouse
from domigrid.sources.tables import Inputs, spread
from domigrid.streaming.sinks import add_batch, apply_batches


def _append_idempotent(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    if batch_id > table.last_number():
        add_batch(
            table, df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )


class ArchiveIngest:
    """An address table in which each shapefile's rows come from its highest-precedence delivery.

    A delivery may replace only some files of a shapefile, so all delivered files are retained. Each
    batch re-decodes the affected shapefiles under its own batch ID, and the log records which
    batch holds each shapefile's current rows. Other shapefiles are not reprocessed.
    """

    def __init__(self, warehouse: Warehouse):
        self.files = warehouse.table("delivered_files")
        self.rows = warehouse.table("delivered_addresses")
        self.bad_zips = warehouse.table("delivered_bad_zips")
        self.log = warehouse.table("delivered_log")

    def apply(self, archives: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of archives. The log is written last and commits the batch."""
        is_address_file = (
            f"content IS NOT NULL AND {layer_of('file_name')} = '{ADDRESS_LAYER}'"
        )
        members = list_delivery_members(spread(archives)).withColumn(
            "stem", F.expr(stem("file_name"))
        )
        members = checkpoint(
            members.filter(f"status = 'unreadable' OR {is_address_file}")
        )
        incoming = members.filter(is_address_file)
        candidates = incoming
        if self.files.exists():
            existing = self.files.read().join(
                incoming.select("stem").distinct(), "stem", "left_semi"
            )
            candidates = incoming.unionByName(existing.drop("batch"))

        selected_files = catalog_layers(candidates)
        bundles = bundle_files(selected_files, "file_name", "archive")
        inspected = checkpoint(inspect_bundles(bundles, points_only=True))
        features = read_shapefiles(inspected, crs.NATIONAL_SRID, "archive")
        point = f"{geometry.as_point('geom')} AS geom"
        addresses = features.selectExpr(
            *RECORD_KEY, "archive", *map(field, ADDRESS_FIELDS), point
        )
        run_in_parallel(
            archives.sparkSession,
            lambda: _append_idempotent(
                self.files, incoming.sortWithinPartitions("stem"), batch_id
            ),
            lambda: _append_idempotent(
                self.bad_zips, unreadable_zips(members), batch_id
            ),
            lambda: _append_idempotent(self.rows, addresses, batch_id),
        )
        _append_idempotent(self.log, build_load_report(inspected), batch_id)

    def current_rows(self) -> DataFrame:
        """Return each shapefile's rows from its latest load, or none if that load failed."""
        latest = (
            self.log.read().groupBy("source_file").agg(F.max("batch").alias("batch"))
        )
        return (
            self.rows.read()
            .join(latest, ["source_file", "batch"], "left_semi")
            .drop("batch")
        )


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and load incoming address archives; a redelivered file replaces its earlier rows.

    The archive whose name sorts last takes precedence, regardless of arrival order. Unreadable
    files are logged.
    """
    ingest = ArchiveIngest(Warehouse(spark, out_dir))
    apply_batches(
        Inputs(spark, data_dir).stream("address_archives"), ingest.log, ingest.apply
    )
    return ingest.current_rows().select(
        *RECORD_KEY, "archive", *ADDRESS_FIELDS, "geom.x", "geom.y"
    )


def complete_bundles(files: DataFrame) -> DataFrame:
    """Return one row per stem that has its .shp, .shx and .dbf files, deduplicating by path."""
    main_files = files.filter(
        F.expr("right(path, 4)").isin([f".{ext}" for ext in MAIN_FILES])
    )
    file_sizes = main_files.selectExpr(
        "path", "received_at", "length(content) AS size_bytes"
    )
    deduplicated = file_sizes.dropDuplicates(["path"])
    bundle_stats = deduplicated.groupBy(
        *named(stem="left(path, length(path) - 4)")
    ).agg(
        *named(
            n_files="count(*)",
            first_received_at="min(received_at)",
            completed_at="max(received_at)",
            size_bytes="sum(size_bytes)",
        )
    )
    wait_expr = (
        "(unix_micros(completed_at) - unix_micros(first_received_at)) DIV 1000000"
    )
    return bundle_stats.filter(f"n_files = {len(MAIN_FILES)}").selectExpr(
        "stem",
        "first_received_at",
        "completed_at",
        f"{wait_expr} AS wait_seconds",
        "size_bytes",
    )


def stream_complete_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each shapefile for loading in the micro-batch where its last required file arrives.

    Incomplete bundles are kept in the state store, so they survive a restart.
    """
    table = Warehouse(spark, out_dir).table("complete_bundles")
    completed = complete_bundles(Inputs(spark, data_dir).stream("shape_files"))
    apply_batches(completed, table, partial(add_batch, table), mode="update")
    return table.read()
