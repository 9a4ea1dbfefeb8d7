"""Read GeoJSON features by byte range, regardless of file size or line layout.

Each range is read in two passes. The first summarizes its quotes and brackets for both possible
start states: inside and outside a string. Prefix sums then give the nesting depth at the first byte
of each range, and the second pass extracts the JSON texts that start in it.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from domigrid.runtime import repartition_by_key
from domigrid.sources.files import open_file

RANGE_BYTES = 16 * 2**20

_CONTEXT_BYTES = 2**12
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
# Whitespace, commas, the record separator and a byte order mark are allowed between features.
_SEPARATOR_BYTES = b" \t\r\n,\x1e\xef\xbb\xbf"
_RANGE_SCHEMA = "location string, size bigint, start bigint, stop bigint"
_RANGE_SUMMARY_TYPE = "struct<depth:bigint, opens_features:map<bigint,boolean>>"


class Brackets(NamedTuple):
    """Offsets of the brackets outside JSON strings, and the nesting depth after each."""

    at: np.ndarray
    opens: np.ndarray
    depth: np.ndarray
    n_quotes: int

    @classmethod
    def find(cls, data: bytes, in_string: int, start_depth: int) -> "Brackets":
        codes = np.frombuffer(_ESCAPE.sub(b"__", data), np.uint8)
        offsets = np.flatnonzero(np.isin(codes, list(b'"[]{}'), kind="table"))
        is_quote = codes[offsets] == ord('"')
        offsets = offsets[((np.cumsum(is_quote) + in_string) % 2 == 0) & ~is_quote]
        is_open = np.isin(codes[offsets], list(b"[{"))
        return cls(
            offsets,
            is_open,
            start_depth + np.cumsum(2 * is_open - 1),
            int(is_quote.sum()),
        )


def _skip_escapes(file: pa.NativeFile, offset: int) -> int:
    """Return the first offset at or after ``offset`` that does not follow a backslash."""
    while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
        offset += 1
    return offset


def _opens_features(file: pa.NativeFile, start: int, data: bytes, pos: int) -> bool:
    """Check whether ``data[pos]`` opens a ``features`` array; ``data`` was read from ``start``."""
    length, offset = min(pos, 64), start + pos
    prefix = data[pos - length : pos + 1]
    while len(prefix := prefix.translate(None, b" \t\r\n")) <= 16 and length < offset:
        length = min(2 * length + 64, offset)
        prefix = file.read_at(length + 1, offset - length)
    return prefix.endswith(b'"features":[')


def _summarize_range(file: pa.NativeFile, piece: dict) -> list[dict]:
    """Summarize a range's net change in nesting depth and its outermost unclosed brackets."""
    start, stop = (_skip_escapes(file, piece[bound]) for bound in ("start", "stop"))
    data = file.read_at(stop - start, start)
    cases = []
    for in_string in (0, 1):
        offsets, is_open, depth, n_quotes = Brackets.find(data, in_string, 0)
        is_unclosed = is_open & (depth == np.minimum.accumulate(depth[::-1])[::-1])
        outermost = zip(depth[is_unclosed][:2], offsets[is_unclosed][:2])
        unclosed = [
            (level, _opens_features(file, start, data, pos)) for level, pos in outermost
        ]
        cases.append(
            {"depth": depth[-1] if len(offsets) else 0, "opens_features": unclosed}
        )
    return [
        piece | {"start": start, "stop": stop, "n_quotes": n_quotes, "cases": cases}
    ]


def _extract_range_documents(file: pa.NativeFile, piece: dict) -> Iterator[dict]:
    """Extract the FeatureCollection members and standalone documents that start in a range."""
    start = piece["start"]
    length = piece["stop"] - piece["start"]
    lookahead = _CONTEXT_BYTES
    while True:
        data = file.read_at(min(length + lookahead, file.size() - start), start)
        offsets, is_open, depth, _ = Brackets.find(
            data, piece["in_string"], piece["depth"]
        )
        is_outer = depth + ~is_open <= 3
        events = zip(
            offsets[is_outer].tolist(),
            is_open[is_outer].tolist(),
            depth[is_outer].tolist(),
        )
        if (texts := _split_json_texts(file, data, length, events, piece)) is not None:
            return ({"location": piece["location"], "text": text} for text in texts)
        if start + len(data) == file.size():
            raise ValueError(f"{piece['location']} ends inside a GeoJSON text")
        lookahead *= 8


def _split_json_texts(
    file: pa.NativeFile, data: bytes, length: int, events: Iterator[tuple], piece: dict
) -> list[bytes] | None:
    """Split on outer brackets; return None if a text starting before ``length`` is incomplete."""
    texts, text_start, cursor = [], None, 0
    level, in_features = piece["depth"], piece["in_features"] and piece["depth"] >= 2

    def validate_gap(stop: int) -> None:
        is_gap = level == 0 or (level == 2 and in_features)
        if level < 0 or (
            is_gap and data[cursor : min(stop, length)].strip(_SEPARATOR_BYTES)
        ):
            raise ValueError(
                f"{piece['location']} is not GeoJSON at byte {piece['start'] + cursor}"
            )

    for pos, is_open, depth in events:
        if pos >= length and text_start is None:
            break
        validate_gap(pos)
        if is_open and depth == 2 and data[pos] == ord("["):
            in_features = _opens_features(file, piece["start"], data, pos)
            text_start = None if in_features else text_start
        elif depth + (not is_open) == (3 if in_features else 1):
            if not is_open and text_start is not None:
                texts.append(data[text_start : pos + 1])
            text_start = pos if is_open else None
        level, cursor, in_features = depth, pos + 1, in_features and depth >= 2
    validate_gap(length)
    is_truncated = piece["start"] + length == file.size() and level != 0
    return None if text_start is not None or is_truncated else texts


def _map_ranges(ranges: DataFrame, range_fn: Callable, schema: str) -> DataFrame:
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in batch.to_pylist()):
            with open_file(piece["location"]) as file:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(range_fn(file, piece), row_type)
                )

    return repartition_by_key(ranges, "location", "start").mapInArrow(
        map_batches, schema
    )


def read_feature_texts(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``location`` and ``text`` for each FeatureCollection member and standalone document.

    Unbalanced brackets or unexpected text between documents or members raise an error.
    """
    start_expr = f"explode(sequence(0, size - 1, {range_bytes})) AS start"
    ranges = files.where("size > 0").selectExpr("location", "size", start_expr)
    ranges = ranges.selectExpr("*", f"least(start + {range_bytes}, size) AS stop")
    summaries = _map_ranges(
        ranges,
        _summarize_range,
        f"{_RANGE_SCHEMA}, n_quotes bigint, cases array<{_RANGE_SUMMARY_TYPE}>",
    )
    window = """OVER (PARTITION BY location ORDER BY start, stop
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    features_flag = "try_element_at(own.opens_features, 2 - depth)"
    ranges_with_state = (
        summaries.selectExpr(
            "*", f"coalesce(sum(n_quotes) {window}, 0) % 2 AS in_string"
        )
        .selectExpr("* EXCEPT (cases)", "cases[in_string] AS own")
        .selectExpr("*", f"coalesce(sum(own.depth) {window}, 0) AS depth")
        .selectExpr(
            "*", f"coalesce(last({features_flag}, true) {window}, false) AS in_features"
        )
    )
    return _map_ranges(
        ranges_with_state, _extract_range_documents, "location string, text string"
    )
