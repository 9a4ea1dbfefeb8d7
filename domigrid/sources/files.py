"""File listing and I/O helpers for any file system that Spark can read."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named
from domigrid.runtime import repartition_by_key

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def _hadoop_path(spark: SparkSession, path: str):
    location = getattr(spark._jvm, _PATH_CLASS)(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path as Spark would, so it resolves the same way in every task."""
    return _hadoop_path(spark, path)[1].toString()


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use inside tasks."""
    root, path = re.fullmatch(
        r"([^/:]+:(?://[^/]*)?)(.*)", location, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root) + quote(path))


def open_file(
    location: str | None, content: bytes | pa.Buffer | None = None
) -> pa.NativeFile:
    """Open a qualified path, or in-memory ``content``, for random-access reads."""
    if location is None:
        return pa.BufferReader(content or b"")
    file_system, path = resolve_file_system(location)
    return file_system.open_input_file(path)


def with_file_handle(files: DataFrame) -> DataFrame:
    """Replace the ``location`` or ``content`` column with a ``file`` struct of both fields."""
    location = "location" if "location" in files.columns else "string(NULL)"
    content = "content" if "content" in files.columns else "binary(NULL)"
    handle = f"named_struct('location', {location}, 'content', {content})"
    is_missing = f"{location} IS NULL AND {content} IS NULL"
    with_handle = files.selectExpr("*", f"IF({is_missing}, NULL, {handle}) AS file")
    return with_handle.drop("location", "content")


def write_file(location: str, blocks: Iterable[bytes]) -> None:
    """Write a file from a task, using a temporary file and a rename so retries are safe."""
    file_system, path = resolve_file_system(location)
    file_system.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as file:
        for block in blocks:
            file.write(block)
    file_system.move(temp_path, path)


def list_files(spark: SparkSession, folder: str, subpath: str = "") -> DataFrame:
    """List a single file or all files under a folder on the executors, regardless of name or size.

    The columns are ``path`` (relative to ``folder``), ``file_name``, ``size`` in bytes and the
    ``location`` to pass to ``open_file``. ``subpath`` restricts the listing to a subfolder.
    """
    root = qualify_path(spark, folder)
    file_system, base = resolve_file_system(root)
    start_info = file_system.get_file_info(f"{base}/{subpath}".rstrip("/"))
    if start_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"There is no {root}/{subpath}")
    if start_info.is_file and not subpath:
        root, subpath = root.rsplit("/", 1)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace folder entries, identified by a null size, with their contents."""

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_null().cast(_LISTING_SCHEMA)
                for path in batch["path"].filter(batch["size"].is_null()).to_pylist():
                    selector = fs.FileSelector(
                        f"{base}/{path}".rstrip("/"), recursive=recursive
                    )
                    file_infos = file_system.get_file_info(selector)
                    paths = [entry.path[len(base) + 1 :] for entry in file_infos]
                    yield pa.record_batch(
                        [paths, [entry.size for entry in file_infos]],
                        schema=_LISTING_SCHEMA,
                    )

        return entries.mapInArrow(expand_batches, "path string, size bigint")

    # An RDD has no size statistics, so Spark never assumes the data read from the files is small.
    seed_rdd = spark.sparkContext.parallelize([(subpath, start_info.size)], 1)
    seed_df = spark.createDataFrame(seed_rdd, "path string, size bigint")
    files = expand_folders(
        repartition_by_key(expand_folders(seed_df, False), "path"), True
    ).filter("size IS NOT NULL")
    return files.select(
        "path",
        *named(file_name="substring_index(path, '/', -1)"),
        "size",
        F.concat(F.lit(f"{root}/"), "path").alias("location"),
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, location = _hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(location) or []
    )


def iter_completed_folders(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield matching folders that have a ``_SUCCESS`` marker, in reverse order."""
    file_system, location = _hadoop_path(spark, pattern)
    for status in reversed(file_system.globStatus(location) or []):
        if file_system.exists(status.getPath().suffix("/_SUCCESS")):
            yield status.getPath().toString()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, location = _hadoop_path(spark, folder)
    return file_system.getContentSummary(location).getLength()
