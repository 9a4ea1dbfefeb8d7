"""Write web pages as WARC archives (ISO 28500) and read archives with corruption recovery.

The reader validates each gzip member's checksum, and each record's header, length, terminator and
block digest. After a failure it resynchronizes at the next valid gzip member or version line, and
reports the skipped bytes as one quarantined gap. Every byte of a file therefore belongs to either a
record or a gap. Large files are split across tasks into byte ranges aligned to valid records, and
each task reads one record at a time.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from domigrid.functions import named
from domigrid.llm.arrays import split_batches
from domigrid.llm.tables import KEY_COLUMNS, with_row_key
from domigrid.operators.skew import salted_join
from domigrid.runtime import checkpoint, repartition_by_key
from domigrid.sources.files import (
    resolve_file_system,
    list_files,
    open_file,
    qualify_path,
)

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**28
MAX_RECORD_BYTES = 2**29
RANGE_BYTES = 2**30

_READ_BUFFER_BYTES = 2**22
_DECOMPRESS_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/0.17\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


class CorruptRecordError(ValueError):
    """Raised when no valid record starts at an offset. The message gives the reason."""


class _ArchiveReader:
    """Buffered random-access reader for an archive file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        length = max(0, min(length, self.size - offset))
        if (
            length
            and not self._start <= offset <= self._start + len(self._buffer) - length
        ):
            self._buffer = self._file.read_at(
                min(length + _READ_BUFFER_BYTES, self.size - offset), offset
            )
            self._start = offset
        return self._buffer[offset - self._start : offset - self._start + length]

    def next_start(self, offset: int, stop: int) -> int:
        """Return the offset of the next gzip member or version line, capped at ``stop``."""
        for start in range(offset, stop, _DECOMPRESS_CHUNK_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self.read(start, _DECOMPRESS_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return min(start + match.start(), stop)
        return stop


def _compute_labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check a block against a base16, base32 or base64 digest. Unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return True
    digest, expected = (
        hashlib.new(algorithm, block).digest(),
        expected.rstrip("=").upper().encode(),
    )
    encoders = (base64.b32encode, base64.b16encode, base64.b64encode)
    return any(encode(digest).rstrip(b"=").upper() == expected for encode in encoders)


def _read_header(archive: _ArchiveReader, offset: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``offset``. Return its fields by lowercase name and the block offset."""
    if not _VERSION_LINE.match(archive.read(offset, _MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    for limit in (2**11, _MAX_HEADER_BYTES):
        header, terminator, _ = archive.read(offset, limit).partition(_BLANK_LINE)
        if terminator:
            break
    else:
        raise CorruptRecordError("unfinished header")
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        if not colon or (name := name.lower()) in fields and name in _MANDATORY_FIELDS:
            raise CorruptRecordError("malformed header")
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    if not _MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("missing field")
    return fields, offset + len(header) + len(_BLANK_LINE)


def _read_record(
    archive: _ArchiveReader, offset: int, max_bytes: int
) -> tuple[dict, int]:
    """Parse and validate the uncompressed record at ``offset``. Return it and its end offset."""
    fields, start = _read_header(archive, offset)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    length = int(fields["content-length"])
    if archive.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong length")
    if length > max_bytes:
        raise CorruptRecordError("oversized record")
    http_head = None
    payload = archive.read(start, length)
    if not _matches_digest(payload, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong block digest")
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    record = {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"]}
    record |= {"headers": fields, "http_head": http_head, "payload": payload}
    return record, start + length + len(_BLANK_LINE)


def _decompress_member(
    archive: _ArchiveReader, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset``. Return its content and end offset."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    chunks = []
    n_bytes = 0
    while not decompressor.eof:
        if not (compressed := archive.read(offset, _DECOMPRESS_CHUNK_BYTES)):
            raise CorruptRecordError("truncated gzip member")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        offset = offset + len(compressed)
        n_bytes = n_bytes + len(chunks[-1])
        if n_bytes > max_bytes + _MAX_HEADER_BYTES:
            raise CorruptRecordError("oversized gzip member")
    return b"".join(chunks), offset - len(decompressor.unused_data)


def _read_entries_at(
    archive: _ArchiveReader, offset: int, max_bytes: int, inflates: bool = True
) -> tuple[Iterable[dict], int]:
    """Return the entries and end offset of the gzip member or uncompressed record at ``offset``."""
    if inflates and archive.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        content, end = _decompress_member(archive, offset, max_bytes)
        return scan_entries(pa.BufferReader(content), max_bytes, inflates=False), end
    record, end = _read_record(archive, offset, max_bytes)
    return [record], end


def scan_entries(
    file: pa.NativeFile,
    max_bytes: int,
    start: int = 0,
    stop: int | None = None,
    inflates: bool = True,
) -> Iterator[dict]:
    """Yield the records and gaps that start in a byte range, with ``offset`` and ``length``."""
    archive, offset, gap = _ArchiveReader(file), start, None
    stop = archive.size if stop is None else stop
    while offset < stop:
        try:
            entries, end = _read_entries_at(archive, offset, max_bytes, inflates)
        except CorruptRecordError as error:
            gap = gap or {"offset": offset, "problem": str(error)}
            offset = archive.next_start(offset + 1, stop)
            continue
        if gap:
            yield gap | {"length": offset - gap["offset"]}
        yield from (
            entry | {"offset": offset, "length": end - offset} for entry in entries
        )
        offset, gap = end, None
    if gap:
        yield gap | {"length": offset - gap["offset"]}


def _find_split_boundary(
    file: pa.NativeFile, max_bytes: int, start: int, stop: int
) -> int:
    """Scan from ``start`` and return the first valid record offset at or after ``stop``.

    The scan advances by whole records, so it skips any records embedded in a payload. Returns 0 if
    no valid record starts in the range, since an earlier split already covers it.
    """
    archive = _ArchiveReader(file)
    offset = start
    found_record = False
    while offset < (limit := archive.size if found_record else stop):
        try:
            _, end = _read_entries_at(archive, offset, max_bytes)
        except CorruptRecordError:
            offset = archive.next_start(offset + 1, limit)
            continue
        if offset >= stop:
            break
        offset, found_record = end, True
    return offset if found_record else 0


def _split_into_ranges(files: DataFrame, max_bytes: int, range_bytes: int) -> DataFrame:
    """Split files into ``start``/``stop`` byte ranges that never divide a record or gap.

    Finding the boundaries takes an extra read of every range except the last in each file.
    """

    def align_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch.to_pylist()
            for split in splits:
                if split["stop"] < split["size"]:
                    with open_file(split["location"]) as file:
                        split["stop"] = _find_split_boundary(
                            file, max_bytes, split["start"], split["stop"]
                        )
            yield pa.RecordBatch.from_pylist(splits, batch.schema)

    starts_sql = f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    ranges = files.where("size > 0").selectExpr("path", "location", "size", starts_sql)
    ranges = ranges.selectExpr("*", f"least(start + {range_bytes}L, size) AS stop")
    aligned = repartition_by_key(ranges, "location", "start").mapInArrow(
        align_splits, ranges.schema
    )
    window_sql = "PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    aligned_start_sql = f"coalesce(max(stop) OVER ({window_sql}), 0) AS start"
    return aligned.selectExpr("path", "location", aligned_start_sql, "stop").where(
        "start < stop"
    )


def read_warc(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read all records and quarantined gaps from a directory's ``.warc`` and ``.warc.gz`` files.

    Each row has the file ``path``, byte ``offset`` and ``length``; entries within a gzip member
    share that member's offset and length. For a gap, ``problem`` is the first validation error and
    the remaining columns are null. A record has a null ``problem``, plus ``record_type``,
    ``record_id``, ``headers`` keyed by lowercase name, an optional ``http_head`` and ``payload``.

    Records or members larger than ``max_record_bytes`` are reported as gaps. An empty file or
    directory produces no rows. Files are read in splits of about ``range_bytes``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, n_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["location"]) as file:
                for entry in scan_entries(
                    file, max_record_bytes, split["start"], split["stop"]
                ):
                    entries.append(entry | {"path": split["path"]})
                    n_bytes += len(entry.get("payload", b"")) + 2**10
                    if n_bytes >= _READ_BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    files = list_files(spark, input_dir).where(
        F.col("path").rlike(r"(?i)\.warc(\.gz)?$")
    )
    splits = repartition_by_key(
        _split_into_ranges(files, max_record_bytes, range_bytes), "location", "start"
    )
    return splits.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def _make_record_id(*parts: object) -> str:
    digest = hashlib.md5(repr(parts).encode()).digest()
    return f"<{uuid.UUID(bytes=digest, version=3).urn}>"


def _build_gzip_member(page: dict, date: str, row_id: tuple[int, int]) -> bytes:
    """Serialize a page as a gzip member containing its response or revisit record."""
    payload = page["text"]
    digest = _compute_labelled_digest(page["text"])
    uri = page["url"] or f"urn:page:{page['page_id']}"
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _make_record_id(
            page["content"] if page["is_original"] else row_id, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), uri
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if page["is_revisit"]:
        original_id = _make_record_id(page["content"], date)
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id}
    else:
        block += payload
    fields |= {
        "WARC-Block-Digest": _compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = ["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""]
    return zlib.compress(_BLANK_LINE.join(record), level=1, wbits=16 + zlib.MAX_WBITS)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag one page per duplicated ``content`` hash as the original and the rest as revisits."""
    keyed_pages = with_row_key(pages, "page_id", "html").selectExpr(
        *KEY_COLUMNS, "row.page_id", "string(row.url) AS url", "binary(text) AS text"
    )
    eligible = keyed_pages.where(f"length(text) >= {min_revisit_bytes}")
    eligible = checkpoint(
        eligible.selectExpr(
            *KEY_COLUMNS, "page_id", "unhex(sha2(text, 256)) AS content"
        )
    )
    duplicates = (
        eligible.groupBy("content")
        .agg(*named(last="max(page_id)", n="count(*)"))
        .where("n > 1")
    )
    flags = salted_join(
        eligible, duplicates, ["content"], "inner", spread_by=KEY_COLUMNS
    )
    flags = flags.selectExpr(
        *KEY_COLUMNS, "content", "page_id <=> last AS is_last"
    ).distinct()
    is_first = "row_number() OVER (PARTITION BY id, tag ORDER BY url) = 1"
    marked = keyed_pages.join(
        flags.hint("shuffle_hash"), KEY_COLUMNS, "left"
    ).selectExpr(
        "page_id", "url", "text", "content", f"is_last AND {is_first} AS is_original"
    )
    return marked.selectExpr(
        "*", "content IS NOT NULL AND NOT is_original AS is_revisit"
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new or empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits that refer to it. Returns each archive's ``path``
    and ``n_records``. Archives are written to a temporary path and renamed on completion, and a
    retried task overwrites the same archive.

    A null ``html`` becomes an empty payload, a null ``url`` becomes a URN, and null ids rank lowest.
    Duplicate rows each get a record. Other columns are ignored. Empty input produces an empty
    directory.
    """
    file_system, root = resolve_file_system(
        qualify_path(pages.sparkSession, output_dir)
    )
    file_system.create_dir(root)
    if file_system.get_file_info(pa.fs.FileSelector(root)):
        raise FileExistsError(f"{output_dir} is not empty")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches)
        )
        members = (
            _build_gzip_member(page, date, (task.partitionId(), n))
            for n, page in enumerate(rows)
        )
        for file_index, first_member in zip(count(), members):
            name = f"pages-{task.partitionId():06d}-{file_index:04d}.warc.gz"
            temp_path = f"{root}/{name}.{task.taskAttemptId()}.open"
            n_records = 0
            with file_system.open_output_stream(
                temp_path, None, _READ_BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    n_records += 1
                    if file.tell() >= archive_bytes:
                        break
            file_system.move(temp_path, f"{root}/{name}")
            yield pa.record_batch([[name], [n_records]], ["path", "n_records"])

    marked = _mark_revisits(pages, min_revisit_bytes)
    return checkpoint(
        marked.mapInArrow(write_partition, "path string, n_records bigint")
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Build a page index from ``read_warc`` output, resolving revisits to their original payloads.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``
    and, for revisits, ``refers_to`` (the original page id). If a revisit's response is missing, the
    columns derived from that response are null.
    """
    records = checkpoint(
        entries.where("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "IF(record_type = 'revisit', headers['warc-refers-to'], record_id) AS response_id",
        )
    )
    responses = records.where("record_type = 'response'")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = salted_join(
        revisits, originals, ["response_id"], "left", spread_by=["page_id"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")
