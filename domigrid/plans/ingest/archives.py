"""Catalog zipped address deliveries and stage their shapefiles."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from domigrid.runtime import checkpoint, run_in_parallel, scratch_folder
from domigrid.sources.archives import (
    SHAPEFILE_EXTENSIONS,
    catalog_layers,
    expand_archives,
    extract_members,
)
from domigrid.sources.files import list_files
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

DELIVERY_SUFFIX = "_s.zip"


def list_delivery_members(archives: DataFrame) -> DataFrame:
    """List the members of the archives whose names end with ``DELIVERY_SUFFIX``."""
    deliveries = archives.filter(f"endswith(file_name, '{DELIVERY_SUFFIX}')")
    return expand_archives(deliveries, SHAPEFILE_EXTENSIONS)


def unreadable_zips(members: DataFrame) -> DataFrame:
    """Return the top-level and nested zips that were skipped as unreadable."""
    return members.filter("status = 'unreadable'").select(
        "archive", "member_path", "size_bytes"
    )


def extract_latest_members(
    archives: DataFrame, members: DataFrame, folder: str
) -> DataFrame:
    """Return the latest member per file name, extracted to ``folder`` unless read from a table."""
    catalog = catalog_layers(members)
    return (
        extract_members(catalog, folder) if "location" in archives.columns else catalog
    )


def staged_files(inputs: Inputs) -> DataFrame:
    """Return the files staged from the delivered archives, without writing a table."""
    archives = inputs.files("address_archives")
    return extract_latest_members(
        archives, list_delivery_members(archives), scratch_folder(inputs.spark)
    )


def stage_archives(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Extract archives by layer, write and return the file listing, and log unreadable zips."""
    members = checkpoint(list_delivery_members(archives))
    files = extract_latest_members(
        archives, members, warehouse.path(f"layers/{uuid.uuid4().hex}")
    )
    staged, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table("staged_files").replace(files),
        lambda: warehouse.table("unreadable_zips").replace(unreadable_zips(members)),
    )
    return staged


def stage_address_archives(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Extract a folder of nested zip deliveries and organise their shapefile members by layer.

    Members are deduplicated by name, keeping the one whose archive name sorts last. Returns one row
    per staged file, with a checksum for comparing staging runs.
    """
    staged = stage_archives(list_files(spark, folder), Warehouse(spark, out_dir))
    return staged.select("file_name", "layer", "archive", "size_bytes", "sha256")


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list every archive and its members, including unreadable zips."""
    members = expand_archives(Inputs(spark, data_dir).files("address_archives"))
    return members.select("archive", "member_path", "depth", "size_bytes", "status")
