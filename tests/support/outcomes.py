"""Check a job's output against its brute-force reference or its SQL query run in DuckDB."""

import json
from configparser import ConfigParser
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

from domigrid.sources.tables import SCHEMAS
from domigrid.statements import render_job_sql
from tests.support.compare import assert_same_rows
from tests.support.jts import Jts

# Area tolerance in square metres, to allow for rounding differences at intersection points.
AREA_NOISE = 1e-4


def _area_if_valid(jts: Jts, wkt: str) -> float | str:
    geometry = jts.read(wkt)
    return (
        geometry.getArea()
        if wkt.startswith("MULTIPOLYGON") and geometry.isValid()
        else wkt
    )


def assert_columns(job: str, result: pa.Table) -> None:
    """Check column names and types, since the row comparisons are only positional."""
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    expected = DataType.fromDDL(config["columns"][job])
    assert from_arrow_schema(result.schema).simpleString() == expected.simpleString()


def assert_like_statement(job: str, result: pa.Table, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(render_job_sql(job)))
    assert result.column_names == expected.column_names
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (result, expected))
    )
