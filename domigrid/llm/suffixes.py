"""Remove all duplicated substrings using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is the position of its minimizer, the
eight bytes with the lowest hash, so equal windows have their anchors at the same offset (Roberts
et al. 2004). Only suffixes that start at anchors are kept, about one in 150. Each stores the bytes
``before`` and ``after`` the anchor that its windows cover, and a window is identified by its
*anchor offset*: the number of its bytes that precede the anchor. Windows are ordered by the leading
bytes of their suffix, then by the bytes before it, then by corpus position, which makes equal
windows adjacent.

1. Suffixes with a unique prefix are filtered out before any text is shuffled.
2. Sampled splitters range-partition the windows into buckets, splitting hot passages if needed.
3. Each bucket is sorted by multikey quicksort (Bentley and Sedgewick 1997), which compares the
   raw bytes. A splitter is the first window of its bucket and is replicated to the previous
   bucket, so adjacent windows are compared across every boundary.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import named
from domigrid.llm.arrays import GOLDEN_GAMMA, split_batches, is_first
from domigrid.llm.tables import KEY_COLUMNS, with_row_key, unwrap_rows
from domigrid.operators.ordering import with_row_number
from domigrid.runtime import checkpoint_with_count, partition_count, write_scratch

MIN_BYTES = 400
SUFFIXES_PER_BUCKET = 25_000
SAMPLES_PER_BUCKET = 32
# Limits the size of the splitter broadcast; a corpus that needs more gets larger buckets.
MAX_BUCKETS = 200_000

_WINDOWS_PER_BATCH = 2**16
_SUFFIXES_PER_BATCH = 4096
_HASH_MASK = np.uint64(0xFFFFFFFF00000000)
_POSITION_SCHEMA = "id bigint, tag bigint, anchor bigint"
_SUFFIX_SCHEMA = pa.schema(
    {"id": pa.int64(), "tag": pa.int64(), "anchor": pa.int64()}
    | {"before": pa.binary(), "after": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class Windows(NamedTuple):
    """Window ranges, each covering anchor offsets ``least`` to ``most`` of one ``suffix``."""

    suffix: np.ndarray
    least: np.ndarray
    most: np.ndarray
    partition: np.ndarray

    def take(self, selector: np.ndarray) -> "Windows":
        return Windows(*(column[selector] for column in self))

    def within(self, lower: np.ndarray | int, upper: np.ndarray | int) -> "Windows":
        """Return the windows whose anchor offset lies in the given inclusive range."""
        clipped = self._replace(
            least=np.maximum(self.least, lower), most=np.minimum(self.most, upper)
        )
        return clipped.take(clipped.least <= clipped.most)


class ExtentBounds:
    """Tracks the minimum and maximum anchor offset of the windows added for each suffix."""

    def __init__(self, n_suffixes: int, size: int):
        self.least = np.full(n_suffixes, size)
        self.most = np.full(n_suffixes, -1)

    def add(self, windows: Windows) -> None:
        np.minimum.at(self.least, windows.suffix, windows.least)
        np.maximum.at(self.most, windows.suffix, windows.most)


def _anchor_prefix_length(size: int) -> int:
    """Return the number of bytes every window is guaranteed to contain from its anchor onward."""
    return max(1, size // 4)


def _find_anchors(data: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor in a text with the start positions of its first and last window."""
    prefix_len = _anchor_prefix_length(size)
    n_candidates = size - prefix_len + 1
    for base in range(0, len(data) - size + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + size - 1]
        ngrams = np.ndarray(
            len(chunk) - prefix_len + 1, "<u8", chunk + bytes(7), strides=(1,)
        )
        minimizers = (
            ngrams & np.uint64(2 ** (8 * min(prefix_len, 8)) - 1)
        ) * GOLDEN_GAMMA & _HASH_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers, covered = (
                np.minimum(minimizers[:-step], minimizers[step:]),
                covered + step,
            )
        starts = np.flatnonzero(is_first(minimizers))
        anchors, first = ((minimizers[starts] & ~_HASH_MASK) + base).tolist(), (
            starts + base
        ).tolist()
        yield from zip(
            anchors, first, [n - 1 for n in [*first[1:], base + len(minimizers)]]
        )


def _find_unique_anchors(texts: DataFrame, size: int) -> DataFrame:
    """Return, per document, the anchors whose prefix is unique among all anchors in the corpus."""
    prefix_len = _anchor_prefix_length(size)

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            records = [
                (
                    row,
                    anchor,
                    xxhash.xxh3_64_intdigest(data[anchor : anchor + prefix_len]),
                )
                for row, data in enumerate(batch["text"].to_pylist())
                for anchor, _, _ in _find_anchors(data, size)
            ]
            rows, anchors, hashes = (
                np.array(records, np.uint64).reshape(-1, 3).view(np.int64).T
            )
            doc_keys = batch.select(KEY_COLUMNS).take(rows)
            yield pa.record_batch(
                [*doc_keys.columns, anchors, hashes], [*KEY_COLUMNS, "anchor", "lead"]
            )

    by_prefix = texts.mapInArrow(
        hash_prefixes, f"{_POSITION_SCHEMA}, lead bigint"
    ).groupBy("lead")
    prefix_counts = by_prefix.agg(
        *named(n="count(*)", id="min(id)", tag="min(tag)", anchor="min(anchor)")
    )
    return (
        prefix_counts.filter("n = 1")
        .groupBy(*KEY_COLUMNS)
        .agg(*named(lone="collect_list(anchor)"))
    )


def _agreement(
    rows: np.ndarray, indices: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's longest common prefix (LCP) length with its pivot, and partition rank."""
    lcp = np.empty(len(indices), np.int64)
    width = rows.shape[1]
    for start in range(0, len(indices), _SUFFIXES_PER_BATCH):
        batch = slice(start, start + _SUFFIXES_PER_BATCH)
        mismatches = rows[indices[batch]] != rows[pivots[batch]]
        mismatches[:, -1] = True
        lcp[batch] = mismatches.argmax(axis=1)
    byte = rows[indices, lcp]
    return lcp, np.where(byte < rows[pivots, lcp], lcp, 2 * width - lcp) * 256 + byte


def _record_duplicate_windows(
    matches: Windows, size: int, duplicates: ExtentBounds, retained: ExtentBounds
) -> None:
    """Record duplicates among windows that match their partition's pivot.

    Two such windows are equal if they have the same partition and anchor offset.
    """
    matches = matches.take(np.lexsort((matches.least, matches.partition)))
    base = matches.partition * (size + 1)
    running_max = np.maximum.accumulate(base + matches.most)
    running_argmax = np.maximum.accumulate(
        np.arange(len(base)) * (base + matches.most == running_max)
    )
    covered = np.concatenate([[-1], running_max[:-1]]) - base
    duplicates.add(matches.within(0, covered))
    duplicates.add(
        matches._replace(suffix=matches.suffix[np.roll(running_argmax, 1)]).within(
            0, covered
        )
    )
    retained.add(matches.within(covered + 1, size))


def multikey_quicksort(
    before: list[bytes], after: list[bytes], size: int
) -> tuple[ExtentBounds, ...]:
    """Sort the windows of the given suffixes until equal windows share a partition.

    Returns anchor offset bounds for the duplicate windows, and for the windows to retain so that
    every distinct value is represented. All partitions are processed in each pass. A suffix is
    compared with a random pivot once for all its windows, which are then partitioned by the first
    mismatching byte.
    """
    backward, forward = (
        np.array(side, f"S{size + 1}").view(np.uint8).reshape(-1, size + 1)
        for side in ([data[::-1] for data in before], after)
    )
    n_before, n_after = (
        np.fromiter(map(len, side), np.int64) for side in (before, after)
    )
    unsorted = Windows(
        np.arange(len(after)), size - n_after, n_before, np.zeros_like(n_after)
    )
    duplicates = ExtentBounds(len(after), size)
    retained = ExtentBounds(len(after), size)
    rng = np.random.default_rng(0)
    n_ranks = 512 * (size + 2)
    while len(unsorted.suffix):
        is_start = is_first(unsorted.partition)
        unsorted = unsorted._replace(partition=np.cumsum(is_start) - 1)
        pivot_indices = np.flatnonzero(is_start) + rng.integers(
            np.bincount(unsorted.partition)
        )
        pivots = unsorted.suffix[pivot_indices][unsorted.partition]
        lcp_forward, rank_forward = _agreement(forward, unsorted.suffix, pivots)
        lcp_backward, rank_backward = _agreement(backward, unsorted.suffix, pivots)
        _record_duplicate_windows(
            unsorted.within(size - lcp_forward, lcp_backward),
            size,
            duplicates,
            retained,
        )

        base = unsorted.partition * 2 * n_ranks
        split_forward = unsorted._replace(partition=base + rank_forward).within(
            0, size - lcp_forward - 1
        )
        split_backward = unsorted._replace(partition=base + n_ranks + rank_backward)
        split_backward = split_backward.within(
            np.maximum(size - lcp_forward, lcp_backward + 1), size
        )
        unsorted = Windows(*map(np.concatenate, zip(split_forward, split_backward)))
        unsorted = unsorted.take(np.argsort(unsorted.partition, kind="stable"))
    return duplicates, retained


def _compute_covered_spans(
    anchors: np.ndarray, duplicates: ExtentBounds, size: int
) -> list[pa.Array]:
    """Return the start and end of the span covered by each suffix's duplicate windows.

    The span is contiguous because every window contains the anchor.
    """
    bounds = (anchors - duplicates.most, anchors - duplicates.least + size)
    return [pa.array(bound, mask=duplicates.most < 0) for bound in bounds]


def _combine_local_suffixes(suffixes: list[tuple], size: int) -> pa.RecordBatch:
    """Find duplicates map-side and trim each suffix to the bytes the bucket sort still needs."""
    *position, before, after = zip(*suffixes)
    duplicates, retained = multikey_quicksort(before, after, size)
    before = [
        data[len(data) - n :] if n >= 0 else None
        for data, n in zip(before, retained.most)
    ]
    after = [data[: size - n] or None for data, n in zip(after, retained.least)]
    trimmed = pa.record_batch([*position, before, after], schema=_SUFFIX_SCHEMA)
    spans = _compute_covered_spans(trimmed["anchor"].to_numpy(), duplicates, size)
    return pa.record_batch(
        [*trimmed.columns, *spans], [*_SUFFIX_SCHEMA.names, "start", "end"]
    )


def _find_candidate_suffixes(texts: DataFrame, size: int) -> DataFrame:
    """Return suffixes that may contain duplicates, each with any duplicate span found map-side."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches):
            for *key, data, unique_anchors in zip(*batch.to_pydict().values()):
                unique_anchors = set(unique_anchors or ())
                for anchor, first, last in _find_anchors(data, size):
                    if anchor not in unique_anchors:
                        context = data[first:anchor], data[anchor : last + size]
                        pending.append((*key, anchor, *context))
                    if len(pending) == _SUFFIXES_PER_BATCH:
                        yield _combine_local_suffixes(pending, size)
                        pending = []
        if pending:
            yield _combine_local_suffixes(pending, size)

    joined = texts.join(
        _find_unique_anchors(texts, size).hint("shuffle_hash"), KEY_COLUMNS, "left"
    )
    return joined.mapInArrow(
        extract_suffixes,
        f"{_POSITION_SCHEMA}, before binary, after binary, start long, end long",
    )


def _sample_splitters(
    suffixes: DataFrame, size: int, suffixes_per_bucket: int
) -> list[tuple]:
    """Return evenly spaced windows from a sorted sample, as sort keys for ``_route_to_buckets``.

    A suffix is normally one row in its bucket. When more suffixes share a prefix than fit in a
    bucket, splitters divide them into single windows, so each of those windows is sampled as a row.
    """
    n_suffixes = suffixes.count()
    n_buckets = max(
        partition_count(suffixes.sparkSession), n_suffixes // suffixes_per_bucket
    )
    stride = max(1, n_suffixes // (n_buckets * SAMPLES_PER_BUCKET))
    sample = suffixes.filter(
        f"pmod(xxhash64(id, tag, anchor), {stride}) = 0"
    ).selectExpr(
        "*", f"xxhash64(substring(after, 1, {_anchor_prefix_length(size)})) AS lead"
    )
    hot_prefixes = (
        sample.groupBy("lead")
        .count()
        .filter(f"count * {stride} > {suffixes_per_bucket}")
    )
    min_offset = f"IF(count IS NULL, length(before), {size} - length(after))"
    windows = sample.join(hot_prefixes, "lead", "left").selectExpr(
        "*", f"explode(sequence({min_offset}, length(before))) AS reach"
    )
    sort_columns = named(
        head=f"substring(after, 1, {size} - reach)",
        tail="substring(before, length(before) - reach + 1)",
    )
    windows, n_windows = checkpoint_with_count(
        windows.select(*sort_columns, *KEY_COLUMNS, "anchor")
    )
    step = max(1, n_suffixes // (n_buckets * stride), -(-n_windows // MAX_BUCKETS))
    splitters = with_row_number(windows, windows.columns).filter(
        f"position % {step} = 0"
    )
    return sorted(set(zip(*splitters.drop("position").toArrow().to_pydict().values())))


def _route_to_buckets(
    suffix: tuple, splitters: list[tuple], size: int
) -> Iterator[tuple]:
    """Split a suffix's windows at bucket boundaries and yield each part, bucket id first."""
    *position, before, after = suffix
    offsets = range(len(before), size - len(after) - 1, -1)

    def sort_key(offset: int) -> tuple:
        return after[: size - offset], before[len(before) - offset :], *position

    while offsets:
        min_key = sort_key(offsets[0])
        bucket = bisect_right(splitters, min_key)
        n_windows = len(offsets)
        if bucket and splitters[bucket - 1] == min_key:
            yield bucket - 1, *position, min_key[1], min_key[0]
        if bucket < len(splitters) and sort_key(offsets[-1]) >= splitters[bucket]:
            n_windows = bisect_left(offsets, splitters[bucket], key=sort_key)
        yield bucket, *position, min_key[1], after[: size - offsets[n_windows - 1]]
        offsets = offsets[n_windows:]


def _find_repeated_spans(
    texts: DataFrame, size: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return possibly overlapping byte spans that together cover all duplicate windows."""
    spark = texts.sparkSession
    candidates = write_scratch(_find_candidate_suffixes(texts, size))
    suffixes = candidates.filter("after IS NOT NULL").select(*_SUFFIX_SCHEMA.names)
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(suffixes, size, suffixes_per_bucket)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _SUFFIX_SCHEMA.insert(0, pa.field("bucket", pa.int32()))
        for batch in batches:
            rows = zip(*batch.to_pydict().values())
            if parts := [
                part
                for row in rows
                for part in _route_to_buckets(row, splitters.value, size)
            ]:
                yield pa.record_batch(list(zip(*parts)), schema=schema)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        before, after = (bucket[side].to_pylist() for side in ("before", "after"))
        duplicates, _ = multikey_quicksort(before, after, size)
        spans = _compute_covered_spans(bucket["anchor"].to_numpy(), duplicates, size)
        return pa.table(
            [*bucket.select(KEY_COLUMNS).columns, *spans],
            [*KEY_COLUMNS, "start", "end"],
        ).drop_null()

    routed = suffixes.mapInArrow(
        assign_buckets, f"bucket int, {_POSITION_SCHEMA}, before binary, after binary"
    )
    buckets = routed.repartitionById(partition_count(spark), "bucket").groupBy("bucket")
    spans = buckets.applyInArrow(
        find_bucket_duplicates, "id bigint, tag bigint, start bigint, end bigint"
    )
    return spans.union(candidates.select(*spans.columns).dropna())


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or touch, and remove them from the text."""
    kept, removed = [], []
    for text, text_spans in zip(texts, spans):
        merged = []
        for span in text_spans.as_py() or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        data, bounds = text.as_py(), [
            0,
            *(bound for interval in merged for bound in interval.values()),
            None,
        ]
        kept.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        removed.append(merged)
    columns = [pa.array(removed, _SPANS_TYPE), pa.array(kept, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never
    cross document boundaries, and all occurrences are removed. The input needs ``doc_id`` and
    ``text``. Two columns are added: ``removed``, the merged spans as byte ``start`` and exclusive
    ``end``, and ``kept``, the remaining bytes. Removal may split a multi-byte character; use
    ``make_valid_utf8`` to convert the remainder to text.

    Nothing is removed from null, empty or short texts. Duplicate rows match each other, and rows
    with null or equal ids are still separate documents. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    keyed_docs = with_row_key(docs).withColumn("text", F.col("text").cast("binary"))
    spans = _find_repeated_spans(
        keyed_docs.select(*KEY_COLUMNS, "text"), min_bytes, suffixes_per_bucket
    )
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        *named(spans="sort_array(collect_set(struct(start, end)))")
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
    joined = keyed_docs.join(spans_by_doc.hint("shuffle_hash"), KEY_COLUMNS, "left")
    text = F.expr("binary(coalesce(row.text, ''))")
    result = joined.select("row", remove_spans_udf(text, "spans").alias("result"))
    return unwrap_rows(result, removed="result.removed", kept="result.kept")
