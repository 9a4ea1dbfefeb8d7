"""Read shapefiles as tables: bundle their files, validate each bundle, then decode it in chunks.

Validation runs first because an invalid file must produce no rows, and because its row counts let
every feature be numbered without sorting the features themselves.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from domigrid.functions import geometry, named
from domigrid.kernels import shapefile
from domigrid.operators.layers import apply_batch_kernel
from domigrid.operators.ordering import with_exclusive_prefix_sum
from domigrid.runtime import repartition_by_key
from domigrid.sources.files import open_file, with_file_handle

RECORDS_PER_CHUNK = 20_000
MAIN_FILES = ("shp", "shx", "dbf")
BUNDLED_FILES = (*MAIN_FILES, "cpg", "prj")

_REPORT_TYPE = """struct<error:string, n_rows:bigint, n_deleted:bigint, n_null_shapes:bigint,
    encoding:string, fields:array<struct<name:string,type:string,width:int>>, header_bytes:int,
    record_bytes:int, projection:string,
    chunks:array<struct<first_record:bigint, next_record:bigint, rows_before:bigint>>>"""
_DBF_LAYOUT_FIELDS = ["encoding", "fields", "header_bytes", "record_bytes"]
_RECORD_SCHEMA = f"""record_no bigint, row_no bigint, attributes map<string,string>,
    shape struct<kind:string,parts:{geometry.PARTS_TYPE}>"""


def bundle_files(files: DataFrame, path_col: str, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``.shp`` file (``source_file``), with handles to it and its sidecars.

    ``files`` is either a file listing, in which case only locations are shuffled, or a table with
    a ``content`` column. ``passthrough_cols`` are taken from the row of the ``.shp`` file.
    """
    members = (
        with_file_handle(files)
        .selectExpr(
            f"concat(left({path_col}, length({path_col}) - 3), 'shp') AS source_file",
            f"right({path_col}, 4) AS ending",
            "file",
            *passthrough_cols,
        )
        .where(F.col("ending").isin([f".{ext}" for ext in BUNDLED_FILES]))
    )
    aggs = {
        ext: f"first(file) FILTER (WHERE ending = '.{ext}')" for ext in BUNDLED_FILES
    }
    aggs |= {
        name: f"first({name}) FILTER (WHERE ending = '.shp')"
        for name in passthrough_cols
    }
    bundles = (
        repartition_by_key(members, "source_file")
        .groupBy("source_file")
        .agg(*named(**aggs))
    )
    return bundles.where("shp IS NOT NULL")


@contextmanager
def _open_bundle(bundle: dict) -> Iterator[dict[str, pa.NativeFile]]:
    with ExitStack() as stack:
        extensions = (ext for ext in BUNDLED_FILES if bundle.get(ext))
        yield {ext: stack.enter_context(open_file(**bundle[ext])) for ext in extensions}


def inspect_bundles(
    bundles: DataFrame,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    points_only: bool = False,
) -> DataFrame:
    """Add each bundle's counts, fields and chunks, or the ``error`` that makes it unreadable.

    ``projection`` is the text of the .prj file, if any. With ``points_only``, a shape with multiple
    vertices is also an error.
    """
    report_type = to_arrow_type(DataType.fromDDL(_REPORT_TYPE))

    def inspect_bundle(bundle: dict) -> dict:
        with _open_bundle(bundle) as files:
            projection = (
                files["prj"].read().decode("latin-1") if "prj" in files else None
            )
            report = shapefile.inspect_shapefile(files, records_per_chunk, points_only)
        return report | {"projection": projection}

    def inspect_batch(handles: pa.Array) -> pa.Array:
        return pa.array(
            [inspect_bundle(bundle.as_py()) for bundle in handles], report_type
        )

    report = apply_batch_kernel(
        inspect_batch, _REPORT_TYPE, f"struct({', '.join(BUNDLED_FILES)})"
    )
    return bundles.withColumn("report", report).select(*bundles.columns, "report.*")


def build_load_report(inspected: DataFrame) -> DataFrame:
    """Return each bundle's load status, record counts and error message, if any."""
    status = "IF(error IS NULL, 'loaded', 'failed') AS status"
    return inspected.selectExpr(
        "source_file", status, "n_rows", "n_deleted", "n_null_shapes", "error"
    )


def read_shapefiles(
    inspected: DataFrame, srid: int, *passthrough_cols: str
) -> DataFrame:
    """Read the non-deleted records of readable bundles, tagging each geometry with ``srid``.

    ``record_no`` numbers all of a file's records from 1; ``row_no`` only the non-deleted ones.
    ``attributes`` maps lowercase field names to unpadded text, and ``passthrough_cols`` come from
    the bundle. Each task reads only its chunks' byte ranges, so large files are read in parallel.
    """
    metadata = inspected.select("source_file", *passthrough_cols).schema
    schema = StructType([*metadata, *DataType.fromDDL(_RECORD_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                [split] = batch.slice(i, 1).to_pylist()
                with _open_bundle(split) as files:
                    for chunk in split["chunks"]:
                        records = shapefile.decode(files, split | chunk)
                        meta_cols = [
                            pa.repeat(batch[name][i], len(records))
                            for name in metadata.names
                        ]
                        yield pa.record_batch(
                            [*meta_cols, *records.columns], schema=arrow_schema
                        )

    # Inline file content is shuffled with every split, so keep such a file's chunks in one split.
    split_expr = "IF(shp.location IS NULL, array(chunks), transform(chunks, _one -> array(_one)))"
    splits = inspected.where("size(chunks) > 0").selectExpr(
        *metadata.names,
        *MAIN_FILES,
        *_DBF_LAYOUT_FIELDS,
        f"posexplode({split_expr}) AS (share, chunks)",
    )
    features = repartition_by_key(splits, "source_file", "share").mapInArrow(
        decode_batches, schema
    )
    shape_with_srid = (
        f"named_struct('srid', {srid}, 'kind', shape.kind, 'parts', shape.parts)"
    )
    geom = f"IF(shape IS NULL, {geometry.NULL_GEOMETRY}, {shape_with_srid}) AS geom"
    return features.selectExpr("* EXCEPT (shape)", geom)


def read_with_feature_ids(
    inspected: DataFrame, srid: int, file_order: list[str], start: int = 1
) -> DataFrame:
    """Read shapefile records with a leading ``gid`` column, numbered consecutively across files.

    Only the list of files is sorted; the decoded records are never shuffled.
    """
    counts = inspected.where("n_rows > 0").select("source_file", "n_rows")
    offsets = with_exclusive_prefix_sum(
        counts, file_order, "n_rows", "in_earlier_files"
    ).drop("n_rows")
    features = read_shapefiles(
        inspected.join(offsets, "source_file"), srid, "in_earlier_files"
    )
    gid = f"in_earlier_files + row_no + {start - 1} AS gid"
    return features.selectExpr(gid, "* EXCEPT (in_earlier_files)")


def field(name: str) -> str:
    """Return SQL selecting a feature attribute as column ``name``; null if blank or missing."""
    return f"attributes[decode(X'{name.encode().hex()}', 'UTF-8')] AS `{name.replace('`', '``')}`"
