"""The whole build, from loaded tables or from raw deliveries to the published CSV."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from domigrid.operators.containment import PolygonIndex
from domigrid.operators.keys import check_primary_key
from domigrid.operators.tiles import MeasuredLayer, measure_layer
from domigrid.operators.validity import repair_layer
from domigrid.plans.ingest import shapefiles
from domigrid.plans.ingest.archives import stage_archives
from domigrid.plans.ingest.jurisdictions import REGISTER_TABLES, has_label_prefix
from domigrid.plans.polygons import naming
from domigrid.plans.product.export import PRODUCT_TABLE, publish_product
from domigrid.plans.product.validation import (
    STAGING_TABLE,
    project_addresses,
    store_validated,
)
from domigrid.runtime import repartition_by_key, run_in_parallel
from domigrid.sources.files import list_files
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

STAGES = ("clean", "name", "patch", "stage", "validate", "export")
METHODS = ("boundaries", "hierarchy")
CLEAN_TABLE = "postal_polygons_clean"

# The subfolders of a delivery.
ARCHIVE_FOLDER = "address_archives"
DOWNLOAD_FOLDER = "shape_files"
BOUNDARY_FOLDER = "boundary_archives"


@dataclass(frozen=True)
class AddressBuild:
    """The stages of the build. Each reads only the inputs and what earlier stages stored."""

    warehouse: Warehouse
    addresses: DataFrame
    postal_polygons: DataFrame
    official_zones: DataFrame | None
    register_zones: DataFrame

    @cached_property
    def _prepared_register(self) -> MeasuredLayer:
        return measure_layer(self.register_zones)

    def clean(self) -> None:
        repaired = repair_layer(repartition_by_key(self.postal_polygons, "gid"))
        self.warehouse.table(CLEAN_TABLE).replace(repaired)

    def name(self) -> None:
        """Name by the official boundaries or, without any, by the register."""
        polygons = self.warehouse.table(CLEAN_TABLE).read()
        if self.official_zones is None:
            named = naming.enrich_by_hierarchy(polygons, self._prepared_register)
        else:
            named = naming.enrich_by_boundaries(polygons, self.official_zones)
        self.warehouse.table(naming.NAMED_TABLE).replace(named)

    def patch(self) -> None:
        table = self.warehouse.table(naming.NAMED_TABLE)
        table.replace(naming.patch_orphans(table.read(), self._prepared_register))

    def _index(self) -> PolygonIndex:
        polygons = self.warehouse.table(naming.NAMED_TABLE).read()
        return PolygonIndex(polygons.select("gid", "cp", *naming.NAMES, "geom"))

    def validate(self) -> None:
        table = self.warehouse.table(STAGING_TABLE)
        store_validated(table.read(), self._index(), table, is_arranged=True)

    def export(self) -> DataFrame:
        validated = self.warehouse.table(STAGING_TABLE).read()
        return publish_product(validated, self.warehouse.table(PRODUCT_TABLE))

    def run(self, start_at: str = STAGES[0]) -> DataFrame:
        """Run the stages from ``start_at`` on, and return the published rows.

        Where staging and validation are both due, the addresses are written once for the two.
        """
        if start_at not in STAGES:
            raise ValueError(f"Unknown stage {start_at!r}; choose from {STAGES}")
        due = STAGES[STAGES.index(start_at) :]

        def run_due(*stages) -> None:
            for stage in stages:
                if stage.__name__ in due:
                    stage()

        table = self.warehouse.table(STAGING_TABLE)
        staging = project_addresses(self.addresses)
        is_fresh = "stage" in due or ("validate" in due and not table.exists())
        run_in_parallel(
            self.warehouse.spark,
            lambda: run_due(self.clean, self.name),
            lambda: is_fresh and check_primary_key(staging, "gid"),
            lambda: "patch" in due and self._prepared_register,
        )
        run_due(self.patch)
        if is_fresh:
            store_validated(staging, self._index(), table)
        else:
            run_due(self.validate)
        return self.export()


def run_address_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: str = METHODS[0],
    start_at: str = STAGES[0],
) -> DataFrame:
    """Run the build from loaded tables: clean, name, patch, stage, validate and export.

    ``method`` names postcodes by official ``boundaries`` or by the register's ``hierarchy``. To
    restart a stopped run, pass its ``out_dir`` and the stage to ``start_at``.
    """
    if method not in METHODS:
        raise ValueError(f"Unknown naming method {method!r}; choose from {METHODS}")
    inputs = Inputs(spark, data_dir)
    return AddressBuild(
        Warehouse(spark, out_dir),
        inputs.read("address_points"),
        inputs.read("postal_polygons"),
        naming.read_official_zones(inputs) if method == "boundaries" else None,
        naming.read_register_zones(inputs),
    ).run(start_at)


def load_delivery(
    warehouse: Warehouse, folder: str, register_dir: str
) -> list[DataFrame]:
    """Store a delivery's tables; return its addresses, polygons, official and register zones."""
    spark = warehouse.spark

    def load_addresses() -> DataFrame:
        staged = stage_archives(
            list_files(spark, f"{folder}/{ARCHIVE_FOLDER}"), warehouse
        )
        bundles = shapefiles.get_layer_bundles(staged, shapefiles.ADDRESS_LAYER)
        return shapefiles.as_address_points(
            shapefiles.create_address_loader(warehouse).run(bundles)
        )

    def load_polygons() -> DataFrame:
        files = list_files(
            spark, f"{folder}/{DOWNLOAD_FOLDER}", shapefiles.POSTAL_FOLDER
        )
        bundles = shapefiles.get_folder_bundles(files, shapefiles.POSTAL_FOLDER)
        return shapefiles.create_postal_loader(warehouse).run(bundles)

    def load_boundaries() -> DataFrame:
        archives = list_files(spark, f"{folder}/{BOUNDARY_FOLDER}")
        layers = shapefiles.store_official_boundaries(archives, warehouse)
        layers = layers.withColumnRenamed("record_no", "gid")
        return naming.official_zones(
            state=layers.filter("layer = 'estado'"),
            municipality=layers.filter("layer = 'municipio'"),
        )

    def load_register() -> DataFrame:
        source, copies = Inputs(spark, register_dir), []
        for name in REGISTER_TABLES:
            copy = warehouse.table(name).replace(
                source.read(name).filter(has_label_prefix())
            )
            copies.append(check_primary_key(copy, "osm_id"))
        return naming.register_zones(*copies)

    return run_in_parallel(
        spark, load_addresses, load_polygons, load_boundaries, load_register
    )


def build_product_from_files(
    spark: SparkSession, folder: str, register_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Go from raw zip and shapefile deliveries to the published address CSV in one run.

    ``folder`` has the subfolders ``address_archives``, ``shape_files`` and ``boundary_archives``,
    and ``register_dir`` the two register tables. Unreadable files are logged and add nothing. A
    restart with the same ``out_dir`` does not load finished files again.
    """
    warehouse = Warehouse(spark, out_dir)
    return AddressBuild(
        warehouse, *load_delivery(warehouse, folder, register_dir)
    ).run()
