"""Tests for WARC round trips and error recovery. All pages and corrupt data are synthetic."""

import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from domigrid.llm import warc
from tests.llm.corpus import frame, prose
from tests.support.builders import write_files
from tests.support.compare import collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: int, block: bytes | None = None) -> bytes:
    block = prose(200, record_id).encode() if block is None else block
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nNote: folded\r\n  line\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def flipped(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


def recover_entries(data: bytes, max_bytes: int = warc.MAX_RECORD_BYTES) -> list[tuple]:
    entries = warc.scan_entries(pa.BufferReader(data), max_bytes)
    return [
        (e["offset"], e["length"], e.get("problem") or e["record_id"]) for e in entries
    ]


def test_round_trip_stores_large_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = prose(300_000, 1)
    rows = [(n, f"http://a/{n}", large_html) for n in (1, 5, 3, 5, None)]
    rows += [
        (6, None, small_html),
        (7, "a b\r\n\r\nWARC/1.1\r\n", small_html),
        (8, "", None),
        (9, "u", ""),
    ]
    rows += [(10, "u", huge_html), (10, "u", record(0).decode())]
    files_df = warc.write_warc(
        frame(spark, rows, PAGE_SCHEMA), str(tmp_path), archive_bytes=1000
    )
    assert (
        sum(n for _, n in collect_rows(files_df)) == len(rows) and files_df.count() > 3
    )

    def make_index_row(page_id, html, refers_to=None):
        record_type = "revisit" if refers_to else "response"
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    expected = [
        make_index_row(5, large_html),
        *(make_index_row(n, large_html, 5) for n in (1, 3, 5, None)),
    ]
    expected += [make_index_row(page_id, html) for page_id, _, html in rows[5:]]
    entries_df = warc.read_warc(spark, str(tmp_path))
    assert Counter(collect_rows(warc.build_page_index(entries_df))) == Counter(expected)
    assert entries_df.select("record_id").distinct().count() == len(rows)
    assert all(
        gzip.decompress(p.read_bytes()).startswith(b"WARC/1.1")
        for p in tmp_path.iterdir()
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(frame(spark, rows, PAGE_SCHEMA), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_warc(frame(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.build_page_index(warc.read_warc(spark, str(tmp_path))).isEmpty()


@pytest.mark.parametrize(
    "pack, damaged, problem",
    [
        (bytes, b"noise WARC/1.0\r\n\r\n\x1f\x8b\x08 more", "no version line"),
        (bytes, flipped(record(2), 400), "wrong block digest"),
        (bytes, record(2)[:500], "wrong length"),
        (bytes, record(2)[:31], "malformed header"),
        (bytes, record(2).replace(b"Length: ", b"Length: 9999999"), "wrong length"),
        (bytes, record(2).replace(b"Length: ", b"Length: -"), "malformed length"),
        (bytes, record(2).replace(b"WARC-Date", b"WARC-Data"), "missing field"),
        (gzip.compress, flipped(gzip.compress(record(2)), 200), "corrupt gzip member"),
        (gzip.compress, flipped(gzip.compress(record(2)), -6), "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_one_corrupt_range_and_recovers_later_records(pack, damaged, problem):
    first, last = pack(record(1)), pack(record(3))
    assert recover_entries(first + damaged + last) == [
        (0, len(first), "<urn:x:1>"),
        (len(first), len(damaged), problem),
        (len(first) + len(damaged), len(last), "<urn:x:3>"),
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncation_at_any_offset_loses_only_the_truncated_record(pack):
    first, middle, last = (pack(record(n, b"block")) for n in (1, 2, 3))
    for truncated_length in range(1, len(middle)):
        entries = recover_entries(first + middle[:truncated_length] + last)
        assert [entry[1] for entry in entries] == [
            len(first),
            truncated_length,
            len(last),
        ]
        assert entries[-1][2] == "<urn:x:3>"


def test_record_nested_in_valid_record_is_treated_as_payload():
    assert [entry[2] for entry in recover_entries(record(1, record(2)))] == [
        "<urn:x:1>"
    ]


def test_reads_multi_record_gzip_member_and_reports_oversized_records():
    member = gzip.compress(record(1, b"") + b"noise" + record(2, b""))
    entries = recover_entries(member + record(3) + record(4, b""), max_bytes=100)
    expected = [
        "<urn:x:1>",
        "no version line",
        "<urn:x:2>",
        "oversized record",
        "<urn:x:4>",
    ]
    assert [entry[2] for entry in entries] == expected


def test_reports_corrupt_ranges_per_file(spark, tmp_path):
    files = {
        "a/_b.warc": b"xyz" + record(1),
        "c.warc.gz": b"",
        "notes.txt": b"no archive",
    }
    entries_df = warc.read_warc(spark, write_files(tmp_path, files))
    result_df = entries_df.orderBy("offset").selectExpr(
        "path", "offset", "problem", "headers['note']"
    )
    assert collect_rows(result_df) == [
        ("a/_b.warc", 0, "no version line", None),
        ("a/_b.warc", 3, None, "folded line"),
    ]


@pytest.mark.parametrize("range_bytes", [61, 700, 5000])
def test_byte_range_reads_match_sequential_scan(spark, tmp_path, range_bytes):
    nested = record(4, record(5) + gzip.compress(record(6)) + record(7) + b"rest")
    records = [
        record(1),
        flipped(record(2), 400),
        record(3),
        nested,
        record(8)[:500],
        record(9),
    ]
    members = [gzip.compress(record_bytes) for record_bytes in records]
    files = {
        "plain.warc": b"".join(
            [bytes(900), *records, bytes(3000), nested, b"WARC/1.0\r\n"]
        ),
        "members.warc.gz": b"".join([*members, flipped(members[0], 200), *members]),
        "one_member.warc.gz": gzip.compress(b"".join(records)),
        "noise.warc": bytes(2000),
    }
    entries_df = warc.read_warc(
        spark, write_files(tmp_path, files), range_bytes=range_bytes
    )
    result_df = entries_df.selectExpr(
        "path", "offset", "length", "coalesce(problem, record_id)"
    )
    expected = [
        (path, *entry)
        for path, data in files.items()
        for entry in recover_entries(data)
    ]
    assert Counter(collect_rows(result_df)) == Counter(expected)
