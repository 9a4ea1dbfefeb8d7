"""Publish the validated addresses as CSV."""

from pyspark.sql import DataFrame, SparkSession

from domigrid.operators.layers import extract_coordinates
from domigrid.plans.product.validation import (
    named_index,
    project_addresses,
    stored_validation,
    validate_postcodes,
    validated_addresses,
)
from domigrid.runtime import checkpoint
from domigrid.sources.csv_files import number_rows, read_strict_csv, write_ordered_csv
from domigrid.sources.store import StoredTable, Warehouse
from domigrid.sources.tables import Inputs

PRODUCT_TABLE = "product_csv"
PRODUCT_SCHEMA = """gid bigint, estado string, cidade string, via string, hnum string,
    nsvia string, latitude double, longitude double, postcode string"""
SAMPLE_SIZE = 1000


def select_product_columns(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the product columns. Orphans keep their original postcode, even if it is all zeros."""
    return extract_coordinates(validated).selectExpr(
        "gid",
        "estado_name AS estado",
        "municipio_name AS cidade",
        "via",
        "hnum",
        "nsvia",
        "latitude",
        "longitude",
        "coalesce(postcode_validado, postcode_original) AS postcode",
        *extra_columns,
    )


def publish_product(validated: DataFrame, target: StoredTable) -> DataFrame:
    """Overwrite ``target`` with the product as CSV sorted by gid, and read the files back."""
    output_dir = write_ordered_csv(select_product_columns(validated), target, "gid")
    return read_strict_csv(target.spark, output_dir, PRODUCT_SCHEMA)


def export_address_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all addresses as ordered CSV with latitude, longitude and the best known postcode.

    Returns the records as parsed back from the files, each with its position there. If ``out_dir``
    holds a validated staging table, that is all that is read.
    """
    warehouse = Warehouse(spark, out_dir)
    if (validated := stored_validation(warehouse)) is None:
        validated = checkpoint(validated_addresses(Inputs(spark, data_dir)))
    return number_rows(
        publish_product(validated, warehouse.table(PRODUCT_TABLE)), "row_no"
    )


def sample_address_product(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Publish the first ``size`` rows by gid, using the same CSV dialect as the full product."""
    inputs = Inputs(spark, data_dir)
    sample = checkpoint(
        project_addresses(inputs.read("address_points").orderBy("gid").limit(size))
    )
    validated = validate_postcodes(sample, named_index(inputs))
    return publish_product(
        validated, Warehouse(spark, out_dir).table("product_sample_csv")
    )
