"""Extract nested zip archives on the executors and classify their members by layer."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from domigrid.operators.relational import top_n_per_key
from domigrid.runtime import repartition_by_key
from domigrid.sources.files import open_file, qualify_path, with_file_handle, write_file

MAX_DEPTH = 3
BYTES_PER_BATCH = 32 * 2**20
MEMBERS_PER_TASK = 64

# Shapefile component extensions, and the mapping from file stem suffix to layer.
SHAPEFILE_EXTENSIONS = (".shp", ".shx", ".dbf", ".prj", ".cpg", ".shp.xml")
LAYERS = {"ne": "direccion", "v": "vial", "m": "manzana", "as": "asentamiento"}

MEMBER_SCHEMA = """archive string, member_no bigint, member_path string, file_name string,
    depth int, size_bytes bigint, status string, origin string, entries array<int>,
    content binary"""
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError)
_READ_ERRORS = (*_ZIP_ERRORS, EOFError, OSError, RuntimeError, ValueError)


def _open_if_complete(file: io.IOBase) -> zipfile.ZipFile | None:
    try:
        has_zip_signature = file.read(2) == b"PK"
        archive = zipfile.ZipFile(file)
        # A truncated zip may end with a complete nested zip, which opens at a nonzero offset.
        start_offset = min(
            (entry.header_offset for entry in archive.infolist()),
            default=archive.start_dir,
        )
        return (
            None
            if (start_offset != 0 and has_zip_signature) or archive.testzip()
            else archive
        )
    except _READ_ERRORS:
        return None


def _walk_archive(
    file: io.IOBase, size: int, entry_path: tuple[tuple[int, str], ...], max_depth: int
) -> Iterator[tuple[tuple, int, str, Callable[[], bytes] | None]]:
    """Recursively yield (entry path, size, status, reader) for a zip and its members.

    An entry path is a tuple of (index, name) pairs, outermost first.
    """
    archive = _open_if_complete(file)
    yield entry_path, size, "opened" if archive else "unreadable", None
    for index, entry in enumerate(archive.infolist() if archive else ()):
        child_path = (*entry_path, (index, entry.filename))
        if entry.filename.endswith(".zip") and len(child_path) < max_depth:
            yield from _walk_archive(
                io.BytesIO(archive.read(entry)), entry.file_size, child_path, max_depth
            )
        elif not entry.is_dir():
            status = "too_deep" if entry.filename.endswith(".zip") else "file"
            yield child_path, entry.file_size, status, partial(archive.read, entry)


def expand_archives(
    archives: DataFrame, extensions: tuple[str, ...] = (), max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Recursively expand a file listing or table of zips into one row per archive and member.

    ``status`` is ``opened``, ``unreadable`` or ``too_deep`` for a zip and ``file`` otherwise. For
    members matching ``extensions``, ``entries`` holds the entry index at each nesting level,
    starting from the archive at ``origin``. Their ``content`` is populated only if the archive
    came from a table.
    """
    row_type = to_arrow_type(DataType.fromDDL(MEMBER_SCHEMA))

    def iter_members(
        name: str, location: str | None, content: bytes | None
    ) -> Iterator[tuple]:
        with open_file(location, content) as file:
            for member_no, (entry_path, size, status, read) in enumerate(
                _walk_archive(file, file.size(), (), max_depth)
            ):
                entries, names = zip(*entry_path) if entry_path else ((), ())
                file_name = names[-1].rsplit("/", 1)[-1] if entry_path else name
                is_selected = read is not None and file_name.endswith(extensions)
                payload = (
                    (entries, None if location else read())
                    if is_selected
                    else (None, None)
                )
                path_fields = ("!".join(names), file_name, len(entry_path))
                yield name, member_no, *path_fields, size, status, location, *payload

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for name, handle in zip(batch["file_name"].to_pylist(), batch["file"]):
                for row in iter_members(
                    name, **handle.as_py() or {"location": None, "content": b""}
                ):
                    rows.append(row)
                    if (
                        buffered_bytes := buffered_bytes + 256 + len(row[-1] or b"")
                    ) >= BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    archives = (
        repartition_by_key(archives, "location")
        if "location" in archives.columns
        else archives
    )
    return (
        with_file_handle(archives)
        .select("file_name", "file")
        .mapInArrow(unpack, MEMBER_SCHEMA)
    )


def _extract_archive_members(
    origin: str, members: Iterator[dict], folder: str
) -> Iterator[dict]:
    """Stream members of one archive to files, opening each nested zip only once."""
    with open_file(origin) as file:
        open_zips = {(): zipfile.ZipFile(file)}
        for member in members:
            *parent_indices, entry_index = member["entries"]
            ancestors = [
                tuple(parent_indices[:depth])
                for depth in range(len(parent_indices) + 1)
            ]
            open_zips = {key: open_zips[key] for key in ancestors if key in open_zips}
            for key in ancestors[len(open_zips) :]:
                parent = open_zips[key[:-1]]
                open_zips[key] = zipfile.ZipFile(
                    io.BytesIO(parent.read(parent.infolist()[key[-1]]))
                )
            archive, digest = open_zips[ancestors[-1]], hashlib.sha256()
            location = f"{folder}/{member['layer'] or 'other'}/{quote(member['file_name'], '')}"
            with archive.open(archive.infolist()[entry_index]) as source:
                blocks = iter(partial(source.read, BYTES_PER_BATCH), b"")
                write_file(
                    location, (digest.update(block) or block for block in blocks)
                )
            yield member | {"location": location, "sha256": digest.hexdigest()}


def extract_members(catalog: DataFrame, folder: str) -> DataFrame:
    """Lazily extract catalogued members of listed archives into one subfolder per layer.

    Return the members with their ``location`` and ``sha256``. Large archives span multiple tasks.
    """
    folder = qualify_path(catalog.sparkSession, folder)
    base_schema = catalog.select("file_name", "archive", "size_bytes", "layer").schema
    schema = base_schema.add("location", "string").add("sha256", "string")
    row_type = to_arrow_type(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_archive = groupby(batch.to_pylist(), lambda member: member["origin"])
            rows = [
                row
                for origin, members in by_archive
                for row in _extract_archive_members(origin, members, folder)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    chunked = catalog.selectExpr("*", f"member_no DIV {MEMBERS_PER_TASK} AS share")
    ordered = repartition_by_key(chunked, "origin", "share").sortWithinPartitions(
        "origin", "member_no"
    )
    return ordered.mapInArrow(extract, schema)


def stem(name: str) -> str:
    """Return SQL that strips the shapefile extension from a file name or path."""
    pattern = "|".join(
        extension.replace(".", r"\.") for extension in SHAPEFILE_EXTENSIONS
    )
    return rf"regexp_replace({name}, r'({pattern})\z', '')"


def layer_of(name: str, layers: Mapping[str, str] = LAYERS) -> str:
    """Return SQL for a shapefile member's layer by longest stem suffix, or null if none matches."""
    suffixes = sorted(layers, key=len, reverse=True)
    cases = (
        f"WHEN endswith({stem(name)}, '{suffix}') THEN '{layers[suffix]}'"
        for suffix in suffixes
    )
    return f"CASE {' '.join(cases)} END"


def catalog_layers(members: DataFrame, layers: Mapping[str, str] = LAYERS) -> DataFrame:
    """Deduplicate members by file name, keeping the latest delivery, and add their ``layer``."""
    latest_first = ["archive DESC", "member_path DESC", "member_no DESC"]
    latest_members = top_n_per_key(
        members.where("entries IS NOT NULL"), ["file_name"], latest_first
    )
    layer = f"{layer_of('file_name', layers)} AS layer"
    return latest_members.drop("member_path", "depth", "status").selectExpr("*", layer)
