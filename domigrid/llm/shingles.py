"""Word shingle sets, encoded as integers that sort the corpus's rare shingles first.

Prefix filtering is exact under any fixed ordering, but a good ordering yields fewer candidates.
Shingles are sorted by corpus frequency, then by descending length (long words tend to be rare),
then by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from domigrid.llm import arrays

SKETCH_CELLS = 2**21
_SKETCH_SLICES = 256

# Shingle layout: 4 bits of frequency level, 6 bits of inverted length and 53 bits of hash.
_LEVEL_SHIFT, _SHORTNESS_SHIFT = 59, 53
_MAX_LEVEL, _MAX_LENGTH = 15, 63


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the hash and length of each ASCII-lowercased word, and each text's word count."""
    data, offsets = arrays.get_byte_buffers(texts)
    data = np.insert(data, offsets, ord(" "))
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return arrays.hash_slices(data, starts, lengths), lengths, n_words


def compute_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the count per text.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    hashes, lengths, n_words = _words(texts)
    slot_offsets = arrays.lengths_to_offsets(n_words + width)
    n_slots = slot_offsets[-1]
    slots = arrays.concat_ranges(slot_offsets[:-1], n_words)
    word_hashes = np.zeros(n_slots + width, np.uint64)
    word_lengths = np.zeros(n_slots + width, np.int64)
    word_hashes[slots], word_lengths[slots] = hashes, lengths
    shingle_hashes = word_hashes[:n_slots].copy()
    shingle_lengths = word_lengths[:n_slots].copy()
    for shift in range(1, width):
        shingle_hashes *= arrays.GOLDEN_GAMMA
        shingle_hashes += word_hashes[shift : shift + n_slots]
        shingle_lengths += word_lengths[shift : shift + n_slots]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.concat_ranges(slot_offsets[:-1], counts)
    shingles = (
        arrays.mix64(shingle_hashes[starts]) >> np.uint64(64 - _SHORTNESS_SHIFT)
    ).view(np.int64)
    if levels is not None:
        shingles |= levels[shingles % len(levels)].astype(np.int64) << _LEVEL_SHIFT
    shingles |= np.maximum(_MAX_LENGTH - shingle_lengths[starts], 0) << _SHORTNESS_SHIFT

    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct = arrays.is_first(shingles)
    distinct[offsets[:-1][counts > 0]] = True
    return shingles[distinct], np.diff(arrays.lengths_to_offsets(distinct)[offsets])


def compute_minhash_signatures(
    texts: pa.Array, width: int, n_hashes: int
) -> np.ndarray:
    """Return one MinHash signature per text; their match rate estimates Jaccard similarity."""
    shingles, sizes = compute_shingle_sets(texts, width)
    hashes = shingles.astype(np.uint32)
    starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
    factors = arrays.mix64(np.arange(n_hashes, dtype=np.uint64)).astype(np.uint32) | 1
    signatures = np.zeros((len(texts), n_hashes), np.uint32)
    for column, factor in enumerate(factors):
        signatures[sizes > 0, column] = np.minimum.reduceat(hashes * factor, starts)
    return signatures.view(np.int32)


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts, "zstd", asbytes=True)


def _decompress_counts(data: bytes, n_cells: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * n_cells, "zstd"), np.int64)


def estimate_frequency_levels(
    texts: DataFrame, width: int, n_cells: int = SKETCH_CELLS
) -> np.ndarray:
    """Estimate shingle frequency levels in ``text`` with a sketch of ``n_cells`` (a power of two).

    A cell has level 0 unless its count is significantly above the median, and gains one level for
    each factor of four in the excess. The sketch never undercounts, so level 0 guarantees that a
    shingle is not a hot key.
    """
    cells_per_slice = n_cells // _SKETCH_SLICES

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(n_cells, np.int64)
        for batch in arrays.split_batches(batches):
            np.add.at(cells, compute_shingle_sets(batch["text"], width)[0] % n_cells, 1)
        if cells.any():
            slices = [
                _compress_counts(part) for part in cells.reshape(-1, cells_per_slice)
            ]
            yield pa.record_batch([np.arange(len(slices)), slices], ["slice", "counts"])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, data in zip(*batch.to_pydict().values()):
                totals[slice_id] = totals.get(slice_id, 0) + _decompress_counts(
                    data, cells_per_slice
                )
        for slice_id, total in totals.items():
            yield pa.record_batch(
                [[slice_id], [_compress_counts(total)]], ["slice", "counts"]
            )

    schema = "slice bigint, counts binary"
    sketch = (
        texts.select("text").mapInArrow(count_shingles, schema).repartition("slice")
    )
    counts = np.zeros((_SKETCH_SLICES, cells_per_slice))
    for slice_id, data in sketch.mapInArrow(merge_counts, schema).collect():
        counts[slice_id] = _decompress_counts(data, cells_per_slice)
    median = np.median(counts)
    excess = (counts.ravel() - median) / (16 + 6 * np.sqrt(median))
    return np.searchsorted(4.0 ** np.arange(_MAX_LEVEL), excess).astype(np.uint8)


def is_frequent(shingle: str) -> str:
    """Return a SQL predicate that checks whether a shingle's frequency level is above 0."""
    return f"{shingle} >= {1 << _LEVEL_SHIFT}L"
