"""Relational sources and sinks backed by a Spark catalog schema or a JDBC database."""

import uuid
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from domigrid.functions.shapes import SHAPE_TYPE
from domigrid.operators.notation import shape_from_wkb, shape_to_wkb
from domigrid.sources.store import Warehouse

JDBC_SETTINGS = "spark.domigrid.jdbc."


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in the session catalog, with managed tables stored under ``location``."""

    spark: SparkSession
    name: str
    location: str | None = None

    @staticmethod
    def inside(warehouse: Warehouse, name: str | None = None) -> "CatalogSchema":
        """Return a schema located in the warehouse, generating a unique name if none is given."""
        name = name or f"domigrid_{uuid.uuid4().hex[:12]}"
        return CatalogSchema(warehouse.spark, name, warehouse.path(f"{name}.db"))

    def ensure(self) -> None:
        """Create the schema if it does not exist."""
        location_clause = f"LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name} {location_clause}")

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table. ``split_by`` is ignored because file scans are already partitioned."""
        return self.spark.table(f"{self.name}.{table}")

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from a DataFrame, failing if the table already exists."""
        df.write.mode("errorifexists").saveAsTable(f"{self.name}.{table}")

    def declare_key(self, table: str, column: str) -> None:
        """Record a table's primary key; the catalog does not enforce it."""
        self.spark.sql(
            f"ALTER TABLE {self.name}.{table} SET TBLPROPERTIES (primary_key = '{column}')"
        )

    def register_external_table(self, table: str, folder: str) -> DataFrame:
        """Register a Parquet folder as an external table, or update the table's location."""
        name = f"{self.name}.{table}"
        if not self.spark.catalog.tableExists(name):
            return self.spark.catalog.createTable(name, folder, "parquet")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        return self.spark.table(name)


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database reachable from every executor, with a limit on concurrent connections."""

    spark: SparkSession
    url: str
    schema: str | None = None
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def ensure(self) -> None:
        """Create the configured schema, if any, unless it already exists."""
        if self.schema:
            catalog = f"jdbc_{uuid.uuid4().hex[:12]}"
            catalog_key = f"spark.sql.catalog.{catalog}"
            plugin = (
                "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
            )
            self.spark.conf.set(catalog_key, plugin)
            for key, value in {"url": self.url, **self.properties}.items():
                self.spark.conf.set(f"{catalog_key}.{key}", value)
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalog}.{self.schema}")

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the numeric column ``split_by``."""
        name = self._qualified(table)
        read_jdbc = partial(self.spark.read.jdbc, self.url)
        partition_args = ()
        if split_by is not None:
            bounds_query = f'(SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {name}) span'
            low, high = (
                read_jdbc(bounds_query, properties=self.properties).fillna(0).first()
            )
            partition_args = (split_by, low, high + 1, self.connections)
        df = read_jdbc(name, *partition_args, properties=self.properties)
        for column, dtype in df.dtypes:
            if dtype == "binary" and (srid_col := f"{column}_srid") in df.columns:
                df = df.withColumn(column, shape_from_wkb(column, srid_col)).drop(
                    srid_col
                )
        return df

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from a DataFrame, failing if the table already exists.

        Shape columns are stored as WKB, with the SRID in a column named ``<column>_srid``.
        """
        for column, dtype in df.dtypes:
            if dtype == SHAPE_TYPE:
                encoded_columns = {
                    column: shape_to_wkb(column),
                    f"{column}_srid": df[column]["srid"],
                }
                df = df.withColumns(encoded_columns)
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, self._qualified(table), "errorifexists", self.properties)

    def declare_key(self, table: str, column: str) -> None:
        """Add a primary key constraint on a column, enforced by the database."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            for alter_clause in (
                f'ALTER COLUMN "{column}" SET NOT NULL',
                f'ADD PRIMARY KEY ("{column}")',
            ):
                connection.createStatement().execute(
                    f"ALTER TABLE {self._qualified(table)} {alter_clause}"
                )
        finally:
            connection.close()


Database = CatalogSchema | JdbcDatabase


def open_database(
    warehouse: Warehouse, url_or_name: str | None, schema: str | None = None
) -> Database:
    """Return a database for a JDBC URL and optional ``schema``, or a catalog schema for a name.

    Session settings that start with ``spark.domigrid.jdbc.`` become connection properties.
    """
    if not url_or_name or not url_or_name.startswith("jdbc:"):
        return CatalogSchema.inside(warehouse, url_or_name)
    settings = warehouse.spark.conf.getAll.items()
    properties = {
        k.removeprefix(JDBC_SETTINGS): v
        for k, v in settings
        if k.startswith(JDBC_SETTINGS)
    }
    return JdbcDatabase(warehouse.spark, url_or_name, schema, properties)
