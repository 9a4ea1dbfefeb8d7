"""Run the build as separate steps that share intermediate tables in one output directory."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named, text
from domigrid.operators.containment import PolygonIndex
from domigrid.operators.relational import append_layers
from domigrid.plans.ingest.shapefiles import as_address_points
from domigrid.plans.polygons import naming
from domigrid.plans.polygons.upkeep import store_cleaned
from domigrid.plans.product.build import load_delivery
from domigrid.plans.product.export import PRODUCT_TABLE, publish_product
from domigrid.plans.product.validation import (
    STAGING_TABLE,
    build_staging,
    store_validated,
    stored_validation,
)
from domigrid.plans.quality.outcomes import COUNT_CONDITIONS, outcome_counts
from domigrid.runtime import run_in_parallel
from domigrid.sources.store import Warehouse

LOG = logging.getLogger(__name__)

STEPS = ("clean", "name", "patch", "stage", "validate", "report", "export")

# The table counted by each load measure, followed by the measures that count all addresses.
LOADED_TABLES = {
    "addresses": "addresses",
    "polygons": "postal_areas",
    "states": "estado",
    "municipalities": "municipio",
    "jurisdictions": "jurisdictions",
    "jurisdiction_shapes": "jurisdiction_shapes",
}
ADDRESS_TOTALS = ("addresses", "n_total")


def _as_measures(totals: DataFrame) -> DataFrame:
    return totals.unpivot([], totals.columns, "measure", "n_rows")


def _counts(df: DataFrame, **conditions: str) -> DataFrame:
    counts = {
        measure: f"count_if({condition})" for measure, condition in conditions.items()
    }
    return _as_measures(df.agg(*named(**counts)))


@dataclass(frozen=True)
class BuildSteps:
    """Build steps that run on the loaded tables. Each returns ``measure, n_rows`` counts."""

    warehouse: Warehouse

    def _read(self, table: str) -> DataFrame:
        return self.warehouse.table(table).read()

    def _validated(self) -> DataFrame:
        if (validated := stored_validation(self.warehouse)) is None:
            raise FileNotFoundError(
                f"No validated table is at {self.warehouse.path(STAGING_TABLE)}"
            )
        return validated

    def _store_names(self, polygons: DataFrame) -> DataFrame:
        stored = self.warehouse.table(naming.NAMED_TABLE).replace(polygons)
        return _counts(
            stored,
            no_state="isnull(estado_name)",
            no_municipality="isnull(municipio_name)",
        )

    def clean(self) -> DataFrame:
        def repair_layer(measure: str) -> DataFrame:
            table = LOADED_TABLES[measure]
            cleaned = store_cleaned(self._read(table), self.warehouse, table)
            return _counts(cleaned, **{measure: "NOT was_valid"})

        tasks = (
            partial(repair_layer, measure)
            for measure in ("polygons", "jurisdiction_shapes")
        )
        return append_layers(run_in_parallel(self.warehouse.spark, *tasks))

    def name(self) -> DataFrame:
        polygons = self._read("postal_areas_clean")
        state, municipality = (
            self._read(table).withColumnRenamed("record_no", "gid")
            for table in ("estado", "municipio")
        )
        zones = naming.official_zones(state=state, municipality=municipality)
        return self._store_names(naming.enrich_by_boundaries(polygons, zones))

    def patch(self) -> DataFrame:
        polygons = self._read(naming.NAMED_TABLE)
        register = map(self._read, ("jurisdictions", "jurisdiction_shapes_clean"))
        return self._store_names(
            naming.patch_orphans(polygons, naming.register_zones(*register))
        )

    def stage(self) -> DataFrame:
        addresses = as_address_points(self._read("addresses"))
        return _counts(
            build_staging(addresses, self.warehouse.table(STAGING_TABLE)),
            addresses="true",
        )

    def validate(self) -> DataFrame:
        staging = self._read(STAGING_TABLE)
        table = self.warehouse.table(STAGING_TABLE)
        index = PolygonIndex(
            self._read(naming.NAMED_TABLE).select("gid", "cp", *naming.NAMES, "geom")
        )
        store_validated(staging, index, table, is_arranged=True)
        return self.report()

    def report(self) -> DataFrame:
        return _as_measures(self._validated().agg(*outcome_counts(*COUNT_CONDITIONS)))

    def export(self) -> DataFrame:
        published = publish_product(
            self._validated(), self.warehouse.table(PRODUCT_TABLE)
        )
        is_missing_postcode = f"postcode IS NULL OR {text.is_zero_postcode('postcode')}"
        return _counts(published, addresses="true", no_postcode=is_missing_postcode)


def _store_step_measures(
    warehouse: Warehouse, step: str, measures: DataFrame
) -> DataFrame:
    return warehouse.table(f"measures_{step}").replace(
        measures.select(F.lit(step).alias("step"), "*")
    )


def _warn_on_total_mismatch(warehouse: Warehouse) -> None:
    tables = (
        warehouse.table(f"measures_{step}")
        for step in ("load", "stage", "validate", "export")
    )
    measures = append_layers(table.read() for table in tables if table.exists())
    totals = dict(
        measures.filter(F.col("measure").isin(*ADDRESS_TOTALS))
        .drop("measure")
        .collect()
    )
    if len(set(totals.values())) > 1:
        LOG.warning("The steps disagree on the number of addresses: %s", totals)


def load_build_tables(
    spark: SparkSession, folder: str, register_dir: str, out_dir: str
) -> DataFrame:
    """Load source files in the ``build_product_from_files`` layout and count rows per table."""
    warehouse = Warehouse(spark, out_dir)
    load_delivery(warehouse, folder, register_dir)
    counts = (
        _counts(warehouse.table(table).read(), **{measure: "true"})
        for measure, table in LOADED_TABLES.items()
    )
    return _store_step_measures(warehouse, "load", append_layers(counts))


def run_build_step(spark: SparkSession, out_dir: str, step: str) -> DataFrame:
    """Run one step on stored tables: clean, name, patch, stage, validate, report or export.

    A missing input table raises an error that identifies it. Report and export read only the
    validated table. Export logs a warning if address counts differ between steps.
    """
    if step not in STEPS:
        raise ValueError(f"Unknown step {step!r}; choose from {STEPS}")
    warehouse = Warehouse(spark, out_dir)
    measures = _store_step_measures(
        warehouse, step, getattr(BuildSteps(warehouse), step)()
    )
    if step == "export":
        _warn_on_total_mismatch(warehouse)
    return measures


def audit_stepwise_build(
    spark: SparkSession, folder: str, register_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each step from load to export separately and return the row counts per step."""
    out_dir = Warehouse(spark, out_dir).root
    measures = [load_build_tables(spark, folder, register_dir, out_dir)]
    measures += [run_build_step(spark, out_dir, step) for step in STEPS]
    return append_layers(measures).filter("step <> 'report'")
