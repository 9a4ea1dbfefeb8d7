"""Approximate maximum inner product search (MIPS) with cross-polytope LSH (Andoni et al. 2015).

Each hash rotates a unit vector with three rounds of random sign flips and fast Hadamard transforms,
then takes the nearest signed axis. A bucket key concatenates one or more such hashes. A query
probes its highest-scoring buckets in each table, and every candidate in them is scored exactly.

Candidates are first augmented with one coordinate that equalises their norms without changing any
inner product with a query (Neyshabur and Srebro 2015), which reduces MIPS to angular search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import named
from domigrid.llm import vectors
from domigrid.llm.arrays import to_list_array
from domigrid.llm.vectors import Matches, Points
from domigrid.operators.skew import lookup_join
from domigrid.runtime import checkpoint, checkpoint_with_count, checkpoint_with_metrics

N_TABLES = 16
TARGET_RECALL = 0.96
# Maximum number of queries sampled to calibrate the probe count against all candidates.
CALIBRATION_QUERIES = 200
# Each table uses as many hashes as possible while keeping at least this average bucket size.
BUCKET_ROWS = 64
# Fall back to fewer, larger buckets if the target recall needs more probes per table than this.
MAX_PROBES = 512

_N_ROUNDS = 3
_CELLS_PER_BATCH = 2**19


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (power-of-two lengths only)."""
    length, stride = len(values), 1
    while stride < length:
        pairs = values.reshape(-1, 2, stride, *values.shape[1:])
        low, high = pairs[:, 0], pairs[:, 1]
        values = np.stack([low + high, low - high], axis=1).reshape(values.shape)
        stride = 2 * stride
    return values / math.sqrt(length)


@dataclass(frozen=True)
class Tables:
    """LSH hash functions. ``signs`` has shape (rounds, coordinates, tables, hashes per table)."""

    signs: np.ndarray
    dimension: int
    radius: float

    @classmethod
    def draw(
        cls, dimension: int, radius: float, n_tables: int, n_hashes: int
    ) -> "Tables":
        shape = (_N_ROUNDS, 1 << dimension.bit_length(), n_tables, n_hashes)
        return cls(
            np.random.default_rng(0).choice(np.float32([-1, 1]), shape),
            dimension,
            radius,
        )

    def _leanings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate each vector and project it onto every signed axis, per table and hash."""
        rotated = np.zeros((self.signs.shape[1], 1, 1, len(unit_vectors)), np.float32)
        rotated[: unit_vectors.shape[1], 0, 0] = unit_vectors.T
        for signs in self.signs:
            rotated = hadamard_transform(rotated * signs[..., None])
        return np.concatenate([rotated, -rotated]).transpose(3, 1, 2, 0)

    def _likeliest(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        projections = self._leanings(unit_vectors)
        n_vectors, n_tables, n_hashes, n_axes = projections.shape
        buckets = np.broadcast_to(
            np.arange(n_tables)[:, None], (n_vectors, n_tables, 1)
        )
        scores = np.zeros(buckets.shape, np.float32)
        for hash_idx in range(n_hashes):
            scores = (scores[..., None] + projections[:, :, None, hash_idx]).reshape(
                n_vectors, n_tables, -1
            )
            if n_probes == 1:
                top_idx = scores.argmax(axis=2, keepdims=True)
            else:
                top_idx = np.argsort(-scores, axis=2, kind="stable")[..., :n_probes]
            buckets = (
                np.take_along_axis(buckets, top_idx // n_axes, 2) * n_axes
                + top_idx % n_axes
            )
            scores = np.take_along_axis(scores, top_idx, 2)
        return buckets

    def _buckets(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` buckets per table, by descending score."""
        beam_width = n_probes if self.signs.shape[3] > 1 else 1
        chunk_size = max(1, _CELLS_PER_BATCH // (self.signs[0].size * beam_width))
        chunks = (
            self._likeliest(unit_vectors[i : i + chunk_size], n_probes)
            for i in range(0, len(unit_vectors), chunk_size)
        )
        return np.concatenate(list(chunks))

    def place(self, points: Points) -> np.ndarray:
        """Assign each candidate to one bucket per table."""
        extra_coordinate = np.sqrt(
            np.maximum(1 - (points.norms() / self.radius) ** 2, 0)
        )
        return self._buckets(
            np.column_stack([points.matrix / self.radius, extra_coordinate]), 1
        )

    def probe(self, queries: Points, n_probes: int) -> np.ndarray:
        """Return the buckets to probe for each query in each table."""
        return self._buckets(queries.matrix / queries.norms()[:, None], n_probes)


class Calibration(NamedTuple):
    """The selected hash tables and probe count, with their recall on the sampled queries."""

    tables: Tables
    n_probes: int
    recall: float


def _find_exact_neighbours(
    candidates: DataFrame, query_sample: Points, k: int
) -> pa.Table:
    """Return the exact top ``k`` for a small query sample as ``query_id``, ``id``, ``vector``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = Matches(*np.zeros((2, 0), np.int64), np.zeros(0))
        for batch in filter(len, batches):
            points = Points.of(batch, query_sample.matrix.shape[1])
            matches = matches.merged(
                vectors.find_top_k_matches(query_sample, points, k), k
            )
        columns = [query_sample.ids[matches.query], matches.ids, matches.scores]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    top_matches = vectors.rank_matches(
        candidates.mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        ),
        k,
    )
    return candidates.join(
        F.broadcast(top_matches.selectExpr("query_id", "vec_id AS id")), "id"
    ).toArrow()


def _calibrate(
    candidates: DataFrame,
    queries: DataFrame,
    stats: dict,
    k: int,
    n_tables: int,
    target_recall: float,
) -> Calibration:
    """Find the most hashes per table, then the fewest probes, that reach ``target_recall``.

    Recall is measured against brute-force search on a sample of the queries.
    """
    dimension = stats["dimension"]
    n_axes = 2 << stats["dimension"].bit_length()
    query_sample = (
        queries.orderBy(F.xxhash64("id"))
        .limit(CALIBRATION_QUERIES)
        .toArrow()
        .sort_by("id")
    )
    query_sample = Points.of(query_sample, dimension)
    ground_truth = _find_exact_neighbours(candidates, query_sample, k)
    if not len(ground_truth):
        return Calibration(Tables.draw(dimension, stats["radius"], 1, 1), 1, 1.0)
    query_idx = np.searchsorted(query_sample.ids, ground_truth["query_id"])
    for n_hashes in range(max(1, int(math.log(stats["n_buckets"], n_axes))), 0, -1):
        tables = Tables.draw(dimension, stats["radius"], n_tables, n_hashes)
        probe_buckets = tables.probe(
            query_sample, MAX_PROBES if n_hashes > 1 else n_axes
        )
        neighbour_buckets = tables.place(Points.of(ground_truth, dimension))[..., 0]
        is_found = np.zeros(len(ground_truth), bool)
        for probe_idx in range(probe_buckets.shape[2]):
            is_found |= (
                probe_buckets[query_idx, :, probe_idx] == neighbour_buckets
            ).any(axis=1)
            if is_found.mean() >= target_recall:
                return Calibration(tables, probe_idx + 1, float(is_found.mean()))
    raise ValueError("target_recall may be at most 1")


def _assign_buckets(
    df: DataFrame, tables: Tables, n_probes: int | None = None
) -> DataFrame:
    """Hash candidates, or queries if ``n_probes`` is set, and explode to one row per ``bucket``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(
            1, _CELLS_PER_BATCH // (tables.signs.shape[2] * (n_probes or 1))
        )
        for batch in batches:
            for chunk in (
                batch.slice(i, chunk_size) for i in range(0, len(batch), chunk_size)
            ):
                points = Points.of(chunk, tables.dimension)
                buckets = (
                    tables.probe(points, n_probes) if n_probes else tables.place(points)
                )
                lengths = np.full(len(chunk), buckets[0].size)
                yield chunk.append_column(
                    "buckets", to_list_array(buckets.ravel(), lengths)
                )

    hashed = df.mapInArrow(
        hash_partition, f"{df.schema.toDDL()}, buckets array<bigint>"
    )
    return checkpoint(hashed).selectExpr("id", "vector", "explode(buckets) AS bucket")


def _rerank(
    index: DataFrame, probes: DataFrame, dimension: int, k: int, shard_rows: int
) -> DataFrame:
    """Rank the candidates in probed buckets by exact score, sharding skewed buckets."""
    n_shards = named(n_shards=f"int(ceil(count(*) / {shard_rows}))")
    skewed_buckets = checkpoint(
        index.groupBy("bucket").agg(*n_shards).filter("n_shards > 1")
    )

    def assign_shards(df: DataFrame, salt_expr: str) -> DataFrame:
        with_shard_counts = lookup_join(
            df, skewed_buckets, ["bucket"], "left", ["id"]
        ).fillna(1, ["n_shards"])
        salted = with_shard_counts.selectExpr("*", f"{salt_expr} AS nth")
        return salted.selectExpr("id", "vector", "xxhash64(bucket, nth) AS shard")

    def make_shard_searcher(shard: pa.Table):
        candidates = Points.of(shard, dimension)
        return lambda queries: vectors.find_top_k_matches(
            Points.of(queries, dimension), candidates, k
        )

    index = assign_shards(index, "int(pmod(xxhash64(id), n_shards))")
    probes = assign_shards(probes, "explode(sequence(0, n_shards - 1))")
    return vectors.rank_matches(
        vectors.search_shards(index, probes, make_shard_searcher, "double"), k
    )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    has_valid_norm = f"{vectors.SQUARED_NORM} NOT IN (0, double('Infinity'))"
    return vectors.select_valid_vectors(df).filter(has_valid_norm)


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    n_tables: int = N_TABLES,
    bucket_rows: float = BUCKET_ROWS,
    shard_rows: int = vectors.SHARD_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by inner product, or all if fewer exist.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id``, the exact ``score``, and ``sample_recall``, measured against brute force on at most
    ``CALIBRATION_QUERIES`` queries. Ties go to the smaller id, and a query never matches its own
    id. Queries with too few candidates in their buckets fall back to brute-force search.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows
    are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_candidates, stats = checkpoint_with_metrics(
        _filter_nonzero_vectors(candidates),
        n_buckets=f"greatest(count(*) / double({bucket_rows}), 1)",
        dimension="coalesce(max(size(vector)), 1)",
        radius=f"coalesce(sqrt(max({vectors.SQUARED_NORM})), 1)",
    )
    valid_queries = checkpoint(_filter_nonzero_vectors(queries))
    dimension = stats["dimension"]
    tables, n_probes, recall = _calibrate(
        valid_candidates, valid_queries, stats, k, n_tables, target_recall
    )
    index = _assign_buckets(valid_candidates, tables)
    probes = _assign_buckets(valid_queries, tables, n_probes)
    matches = checkpoint(_rerank(index, probes, dimension, k, shard_rows))

    complete_ids = matches.filter(f"rank = {k}").select("query_id")
    fallback_queries, n_fallback = checkpoint_with_count(
        valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if n_fallback:
        fallback_inputs = (
            df.withColumn("bucket", F.lit(0))
            for df in (valid_candidates, fallback_queries)
        )
        matches = matches.join(complete_ids, "query_id").union(
            _rerank(*fallback_inputs, dimension, k, shard_rows)
        )
    return matches.withColumn("sample_recall", F.lit(recall))
