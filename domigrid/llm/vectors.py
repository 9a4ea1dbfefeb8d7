"""Shared vector search utilities: input validation, exact scoring and sharded search."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.llm import arrays
from domigrid.runtime import repartition_by_key

SHARD_ROWS = 8192
SQUARED_NORM = "aggregate(vector, 0D, (total, x) -> total + x * x)"
# Integer scores that would overflow 64 bits are clamped to plus or minus this value.
SCORE_LIMIT = 2**63 - 1

_PROBE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 8192


class Points(NamedTuple):
    """Vector ids and a matrix with one vector per row."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, dimension: int) -> "Points":
        """Build from ``id`` and ``vector`` columns, zero-padding or truncating to ``dimension``."""
        values, lengths = arrays.flat(rows["vector"])
        matrix = np.zeros((len(rows), max(dimension, lengths.max(initial=0))))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return cls(np.asarray(rows["id"]), matrix[:, :dimension])

    def take(self, indices: np.ndarray | slice) -> "Points":
        return Points(self.ids[indices], self.matrix[indices])

    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.matrix, axis=1)


class Matches(NamedTuple):
    """Scored candidates, where ``query`` is the index of the query within its batch."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> "Matches":
        """Return the top ``k`` matches per query by descending score, with ties by ascending id."""
        order = np.lexsort((self.ids, -self.scores, self.query))
        query_idx = self.query[order]
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return Matches(*(column[top_k_idx] for column in self))

    def merged(self, other: "Matches", k: int) -> "Matches":
        return Matches(*map(np.concatenate, zip(self, other))).best(k)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select rows with a non-null ``vec_id`` and a finite ``embedding``, as ``id`` and ``vector``.

    Vectors are cast to double and deduplicated by id, keeping the lexicographically greatest.
    """
    vectors = df.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    valid_vectors = vectors.filter(f"id IS NOT NULL AND {is_finite}")
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _compute_integer_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products of integer vectors, clamped to +/- ``SCORE_LIMIT``."""
    with np.errstate(invalid="ignore"):
        scores = (left.astype(np.int64) * right.astype(np.int64)).sum(axis=1)
    for pair_idx in np.flatnonzero(np.abs(left * right).sum(axis=1) >= SCORE_LIMIT / 2):
        score = sum(int(x) * int(y) for x, y in zip(left[pair_idx], right[pair_idx]))
        scores[pair_idx] = max(-SCORE_LIMIT, min(score, SCORE_LIMIT))
    return scores


def find_top_k_matches(
    queries: Points, points: Points, k: int, dtype: type = np.float64
) -> Matches:
    """Return each query's top ``k`` points by inner product, excluding points with the same id.

    A matrix product selects all candidates within rounding error of the top ``k``. These are then
    rescored by sequential summation in ``dtype``, so scores do not depend on how inputs are batched.
    """
    approx_scores = queries.matrix @ points.matrix.T
    is_self_match = queries.ids[:, None] == points.ids
    approx_scores[is_self_match] = -np.inf
    kth = max(len(points.ids) - k, 0)
    tolerance = 1e-12 * queries.norms() * points.norms().max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, point_idx = np.nonzero(
        (approx_scores >= threshold[:, None]) & ~is_self_match
    )
    scores = np.zeros(len(query_idx), dtype)
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        left = queries.matrix[query_idx[chunk]]
        right = points.matrix[point_idx[chunk]]
        if dtype is np.int64:
            scores[chunk] = _compute_integer_scores(left, right)
        else:
            scores[chunk] += np.cumsum(left * right, axis=1, dtype=dtype)[:, -1]
    return Matches(query_idx, points.ids[point_idx], scores).best(k)


def search_shards(
    index: DataFrame,
    probes: DataFrame,
    load_shard: Callable[[pa.Table], Callable[[pa.RecordBatch], Matches]],
    score_type: str,
) -> DataFrame:
    """Search each index ``shard`` with its probes and return ``query_id, vec_id, score``.

    Each task keeps one shard in memory at a time and streams its probes in batches, so memory use
    does not grow with the number of probes.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        index_batches = []
        search_fn = None
        for batch in batches:
            shard_run_ids = np.cumsum(arrays.is_first(np.asarray(batch["shard"])))
            for run in arrays.find_runs(
                2 * shard_run_ids + np.asarray(batch["is_probe"])
            ):
                chunk = batch[run]
                if chunk["shard"][0] != current_shard:
                    current_shard = chunk["shard"][0]
                    index_batches = []
                    search_fn = None
                if not chunk["is_probe"][0].as_py():
                    index_batches.append(chunk)
                elif index_batches:
                    search_fn = search_fn or load_shard(
                        pa.Table.from_batches(index_batches)
                    )
                    for start in range(0, len(chunk), _PROBE_BATCH_SIZE):
                        probe_batch = chunk.slice(start, _PROBE_BATCH_SIZE)
                        query_idx, *match_columns = search_fn(probe_batch)
                        columns = [probe_batch["id"].take(query_idx), *match_columns]
                        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    combined = index.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    ordered = repartition_by_key(combined, "shard").sortWithinPartitions(
        "shard", "is_probe"
    )
    return ordered.mapInArrow(
        search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Each task first applies the limit locally."""
    rank = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        matches.selectExpr("query_id", rank, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )
