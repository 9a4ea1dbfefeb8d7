"""Exact maximum inner product search with a pivot-distance index (Jagadish et al. 2005).

Vectors are keyed by their nearest pivot and their distance to it, and sorted by that key, so any
contiguous range of one pivot's vectors forms an annulus around it. By the triangle inequality, a
query is at least ``gap`` away from every vector x in an annulus, so the score is bounded above by
``(|q|^2 + max |x|^2 - gap^2) / 2``.

Each query first searches its home shard, the one containing its own key, and uses the k-th best
score as a pruning threshold. It is then routed only to shards whose upper bound meets that
threshold. Within a shard, annuli are scanned in descending order of upper bound until the rest can
be pruned. Unclustered data allows little pruning, and the search then degrades to a blocked scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import double, named
from domigrid.llm import arrays, vectors
from domigrid.llm.vectors import Matches, Points
from domigrid.operators.ordering import with_row_number
from domigrid.runtime import checkpoint, checkpoint_with_metrics

QUANTISATION_SCALE = 256
MAX_PIVOTS = 256
# Pivots are fitted on at most this many vectors; every vector is indexed.
PIVOT_SAMPLE_SIZE = 10_000
ANNULUS_ROWS = 256
# Queries are routed by bands of consecutive shards to cap the size of each task's routing table.
MAX_BANDS = 4096

_LLOYD_STEPS = 5
_ROUTING_BATCH_SIZE = 2**16
# Beyond this, squared distances would overflow a double.
_MAX_SQUARED_NORM = 1e300


class Annuli(NamedTuple):
    """Distance ranges around pivots, with the maximum vector norm in each."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray


@dataclass(frozen=True)
class Pivots:
    """Reference points from which the index measures distances."""

    matrix: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_pivots: int) -> "Pivots":
        """Fit pivots with k-means, initialised from the first rows of a shuffled sample."""
        pivots = cls(sample[:n_pivots])
        for _ in range(_LLOYD_STEPS):
            nearest = pivots.distances(sample).argmin(axis=1)
            pivots = cls(
                np.array(
                    [sample[nearest == n].mean(axis=0) for n in np.unique(nearest)]
                )
            )
        return pivots

    def points(self, rows: pa.RecordBatch | pa.Table) -> Points:
        return Points.of(rows, self.matrix.shape[1])

    def distances(self, matrix: np.ndarray) -> np.ndarray:
        squared_norms = (matrix**2).sum(axis=1)[:, None] + (self.matrix**2).sum(axis=1)
        return np.sqrt(np.maximum(squared_norms - 2 * matrix @ self.matrix.T, 0))

    def key(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's nearest ``pivot``, its ``distance`` to that pivot and its ``norm``."""
        for batch in batches:
            points = self.points(batch)
            distances = self.distances(points.matrix)
            new_columns = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                points.norms(),
            ]
            names = [*batch.column_names, "pivot", "distance", "norm"]
            yield pa.record_batch([*batch.columns, *new_columns], names)

    def bounds(self, queries: Points, annuli: Annuli) -> np.ndarray:
        """Return a score upper bound per query and annulus, with a margin for rounding error."""
        to_pivot = self.distances(queries.matrix)[:, annuli.pivot]
        norms = queries.norms()[:, None]
        gap = np.maximum(
            np.maximum(annuli.inner - to_pivot, to_pivot - annuli.outer), 0
        )
        bounds = np.minimum(
            (norms**2 + annuli.norm**2 - gap**2) / 2, norms * annuli.norm
        )
        return bounds + 1e-6 * (norms + annuli.norm + annuli.outer) ** 2

    def homes(self, queries: Points, annuli: Annuli) -> np.ndarray:
        """Return the annulus of each query's nearest pivot that contains it or is closest to it."""
        to_pivot = self.distances(queries.matrix)[:, annuli.pivot]
        gap = np.maximum(annuli.inner - to_pivot, to_pivot - annuli.outer)
        return np.where(to_pivot == to_pivot.min(axis=1)[:, None], gap, np.inf).argmin(
            axis=1
        )


class Shard:
    """A contiguous range of the sorted index, split into annuli."""

    def __init__(self, rows: pa.Table, pivots: Pivots, k: int):
        rows = rows.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        self._points = pivots.points(rows)
        self._pivots = pivots
        self._k = k
        pivot = rows["pivot"].to_numpy()
        distance = rows["distance"].to_numpy()
        starts = np.flatnonzero(
            arrays.is_first(pivot) | (np.arange(len(rows)) % ANNULUS_ROWS == 0)
        )
        self._edges = np.append(starts, len(rows))
        norms = np.maximum.reduceat(self._points.norms(), starts)
        self._annuli = Annuli(
            pivot[starts], distance[starts], distance[self._edges[1:] - 1], norms
        )
        self.n_scored = 0

    def search(self, probes: pa.RecordBatch) -> Matches:
        """Return each probe's top-k matches that meet its score threshold (``bar``).

        In each round, every query scans the remaining annulus with the highest upper bound, unless
        that bound is below its threshold. Thresholds rise as better matches are found.
        """
        queries = self._pivots.points(probes)
        thresholds = np.array(probes["bar"])
        k = self._k
        bounds = self._pivots.bounds(queries, self._annuli)
        matches = Matches(*np.zeros((3, 0), np.int64))
        for annulus_ids in np.argsort(-bounds, axis=1).T:
            active = np.flatnonzero(
                bounds[np.arange(len(thresholds)), annulus_ids] >= thresholds
            )
            if not len(active):
                break
            parts = [matches]
            for annulus_id in np.unique(annulus_ids[active]):
                group = active[annulus_ids[active] == annulus_id]
                candidates = self._points.take(
                    slice(*self._edges[annulus_id : annulus_id + 2])
                )
                query_idx, ids, scores = vectors.find_top_k_matches(
                    queries.take(group), candidates, k, np.int64
                )
                mask = scores >= thresholds[group[query_idx]]
                parts.append(Matches(group[query_idx][mask], ids[mask], scores[mask]))
                self.n_scored += len(group) * len(candidates.ids)
            matches = Matches(*map(np.concatenate, zip(*parts))).best(k)
            is_kth = (
                np.arange(len(matches.query))
                - np.searchsorted(matches.query, matches.query)
                == k - 1
            )
            thresholds[matches.query[is_kth]] = matches.scores[is_kth]
        return matches


@dataclass(frozen=True)
class RoutingTable:
    """The annuli covered by each band of shards, used to route queries."""

    pivots: Pivots
    annuli: Annuli
    band: np.ndarray
    shards_per_band: int
    n_shards: int

    def send_home(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``home`` column with the shard that each query searches first."""
        for batch in self._few_at_a_time(batches):
            queries = self.pivots.points(batch)
            first_shard = (
                self.band[self.pivots.homes(queries, self.annuli)]
                * self.shards_per_band
            )
            salt = arrays.mix64(queries.ids.astype(np.uint64)) % np.uint64(
                self.shards_per_band
            )
            home_shard = np.minimum(
                first_shard + salt.astype(np.int64), self.n_shards - 1
            )
            yield batch.append_column("home", pa.array(home_shard))

    def send_onward(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every non-home ``shard`` that may meet its ``bar`` threshold."""
        starts = np.flatnonzero(arrays.is_first(self.band))
        for batch in self._few_at_a_time(batches):
            bounds = self.pivots.bounds(self.pivots.points(batch), self.annuli)
            band_mask = (
                np.maximum.reduceat(bounds, starts, axis=1)
                >= np.array(batch["bar"])[:, None]
            )
            shard_mask = np.repeat(band_mask, self.shards_per_band, axis=1)[
                :, : self.n_shards
            ]
            shard_mask[np.arange(len(batch)), batch["home"]] = False
            query_idx, shard_ids = np.nonzero(shard_mask)
            yield batch.take(query_idx).append_column("shard", pa.array(shard_ids))

    def _few_at_a_time(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        step = max(1, _ROUTING_BATCH_SIZE // max(self.n_shards, len(self.band)))
        return (
            batch.slice(n, step)
            for batch in batches
            for n in range(0, len(batch), step)
        )


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Scale valid vectors and floor their components to integers, stored as doubles."""
    scaled = f"transform(vector, x -> x * {double(scale)}) AS vector"
    # ``floor`` returns a 64-bit integer, and doubles too large for that are already integral.
    floored = (
        f"transform(vector, x -> IF(abs(x) < {double(2**53)}, double(floor(x)), x))"
    )
    error_expr = (
        "raise_error('Vector ' || id || ' is too long for its scores to fit 64 bits')"
    )
    checked = f"IF({vectors.SQUARED_NORM} < {double(_MAX_SQUARED_NORM)}, {floored}, {error_expr})"
    points = vectors.select_valid_vectors(df).selectExpr("id", scaled)
    return points.selectExpr("id", f"{checked} AS vector")


def _build_index(
    points: DataFrame, size: dict, shard_rows: int
) -> tuple[DataFrame, RoutingTable]:
    sample = points.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE_SIZE).toArrow()
    n_pivots = min(MAX_PIVOTS, int(size["n_rows"] ** 0.5 / 4) + 1)
    pivots = Pivots.fit(Points.of(sample, size["dimension"]).matrix, n_pivots)
    schema = f"{points.schema.toDDL()}, pivot bigint, distance double, norm double"
    index = with_row_number(
        points.mapInArrow(pivots.key, schema), ["pivot", "distance", "id"]
    )
    index = checkpoint(
        index.selectExpr("*", f"(position - 1) DIV {shard_rows} AS shard")
    )

    n_shards = -(-size["n_rows"] // shard_rows)
    shards_per_band = -(-n_shards // MAX_BANDS)
    extents = named(inner="min(distance)", outer="max(distance)", norm="max(norm)")
    band_stats = index.groupBy(
        *named(band=f"shard DIV {shards_per_band}"), "pivot"
    ).agg(*extents)
    band_stats = band_stats.toArrow().sort_by(
        [("band", "ascending"), ("pivot", "ascending")]
    )
    band, *annuli = (column.to_numpy() for column in band_stats.columns)
    routing_table = RoutingTable(
        pivots, Annuli(*annuli), band, shards_per_band, n_shards
    )
    return index.drop("position", "norm"), routing_table


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = QUANTISATION_SCALE,
    shard_rows: int = vectors.SHARD_ROWS,
) -> DataFrame:
    """Return up to ``k`` candidates per query with the highest quantised inner products.

    Both inputs have ``vec_id`` and ``embedding``; a component x is quantised to
    ``floor(scale * x)``. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Vectors with
    large norms are kept, but an error is raised if a result score overflows 64 bits. Duplicate ids
    are resolved by keeping the greatest vector. Shorter vectors are zero-padded. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points, size = checkpoint_with_metrics(
        _quantise_vectors(candidates, scale),
        n_rows="count(*)",
        dimension="greatest(max(size(vector)), 1)",
    )
    if not size["n_rows"]:
        return vectors.rank_matches(
            points.selectExpr("id AS query_id", "id AS vec_id", "id AS score"), k
        )
    index, routing_table = _build_index(points, size, shard_rows)
    pivots = routing_table.pivots

    def search(probes: DataFrame) -> DataFrame:
        return vectors.search_shards(
            index,
            probes.drop("home"),
            lambda rows: Shard(rows, pivots, k).search,
            "bigint",
        )

    query_df = _quantise_vectors(queries, scale)
    query_df = checkpoint(
        query_df.mapInArrow(
            routing_table.send_home, f"{query_df.schema.toDDL()}, home long"
        )
    )
    neg_inf = "double('-Infinity')"
    home_matches = checkpoint(
        search(query_df.selectExpr("*", "home AS shard", f"{neg_inf} AS bar"))
    )
    thresholds = home_matches.groupBy(*named(id="query_id")).agg(
        *named(n="count(*)", low="min(score)")
    )
    query_df = query_df.join(thresholds, "id", "left").selectExpr(
        *query_df.columns, f"IF(n = {k}, double(low), {neg_inf}) AS bar"
    )
    fanout_probes = query_df.mapInArrow(
        routing_table.send_onward, f"{query_df.schema.toDDL()}, shard bigint"
    )
    error_msg = (
        "'The score of ' || query_id || ' with ' || vec_id || ' does not fit 64 bits'"
    )
    overflow_check = f"assert_true(rank > {k} OR abs(score) < {vectors.SCORE_LIMIT}, {error_msg}) IS NULL"
    return vectors.rank_matches(home_matches.union(search(fanout_probes)), k).filter(
        overflow_check
    )
