"""Copy the jurisdiction register and the polygon layers between databases."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import shapes
from domigrid.operators.keys import check_primary_key
from domigrid.operators.notation import shape_to_wkb
from domigrid.operators.relational import append_conforming, append_labelled
from domigrid.sources.databases import Database, open_database
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

HOME_PREFIX = "MX"
REGISTER_TABLES = ("jurisdictions", "jurisdiction_shapes")
# The primary key and label column of each polygon layer.
LAYER_COLUMNS = {
    "jurisdiction_shapes": ("osm_id", "isolabel_ext"),
    "postal_polygons": ("gid", "cp"),
    "states": ("gid", "nomgeo"),
    "municipalities": ("gid", "nomgeo"),
}


def has_label_prefix(prefix: str = HOME_PREFIX) -> Column:
    """Return whether a row's own path label starts with ``prefix`` (literal, case-sensitive)."""
    return F.col("isolabel_ext").startswith(prefix)


def copy_filtered_tables(
    source: Database | Inputs,
    target: Database,
    primary_keys: Mapping[str, str],
    predicate: Column,
) -> list[DataFrame]:
    """Copy matching rows to new target tables, declare their primary keys and return the copies."""

    def copy_table(table: str, key: str) -> DataFrame:
        df = (
            source.read(table)
            if isinstance(source, Inputs)
            else source.read(table, key)
        )
        target.create(table, df.filter(predicate))
        copied = check_primary_key(target.read(table, split_by=key), key)
        target.declare_key(table, key)
        return copied

    target.ensure()
    return [copy_table(table, key) for table, key in primary_keys.items()]


def migrate_jurisdictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    target: str | None = None,
    prefix: str = HOME_PREFIX,
    schema: str | None = None,
) -> DataFrame:
    """Copy jurisdictions and shapes whose label starts with ``prefix``; return the target's rows.

    ``source`` and ``target`` are JDBC URLs or catalog schema names; the default source is the input
    folder. ``schema`` is the database schema to use with a JDBC URL. Each table is filtered by its
    own labels, so a jurisdiction may be copied without its shape.
    """
    warehouse = Warehouse(spark, out_dir)
    reader = (
        open_database(warehouse, source, schema) if source else Inputs(spark, data_dir)
    )
    jurisdictions, boundaries = copy_filtered_tables(
        reader,
        open_database(warehouse, target, schema),
        dict.fromkeys(REGISTER_TABLES, "osm_id"),
        has_label_prefix(prefix),
    )
    jurisdictions = jurisdictions.selectExpr(
        "osm_id", "isolabel_ext", "parent_id", "name", "int(NULL) AS n_vertices"
    )
    boundaries = boundaries.selectExpr(
        "*", f"{shapes.n_vertices('geom')} AS n_vertices"
    )
    tables = zip(REGISTER_TABLES, (jurisdictions, boundaries))
    return append_conforming(
        [df.selectExpr(f"'{name}' AS source_table", "*") for name, df in tables]
    )


def copy_layers_between_databases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    target: str | None = None,
    schema: str | None = None,
    tables: str = ",".join(LAYER_COLUMNS),
) -> DataFrame:
    """Load the polygon layers into ``source``, copy them to ``target`` and read them back.

    ``source``, ``target`` and ``schema`` are as for ``migrate_jurisdictions``, and ``tables`` is a
    comma-separated list. Vertices are preserved, with no geometry repair or multi-part promotion.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    names = tables.split(",")
    source_db, target_db = (
        open_database(warehouse, location, schema) for location in (source, target)
    )
    source_db.ensure()
    for name in names:
        source_db.create(name, inputs.read(name))
    primary_keys = {name: LAYER_COLUMNS[name][0] for name in names}
    copies = dict(
        zip(
            names, copy_filtered_tables(source_db, target_db, primary_keys, F.lit(True))
        )
    )
    for name, df in copies.items():
        selected = df.select(*LAYER_COLUMNS[name], "geom.srid", shape_to_wkb("geom"))
        copies[name] = selected.toDF("feature_id", "label", "srid", "wkb")
    return append_labelled("layer", copies)
