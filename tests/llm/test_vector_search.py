"""Tests for exact and approximate vector search against brute-force all-pairs scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from domigrid.llm import cross_polytope, pivot_search
from tests.llm.corpus import clustered_vectors, embeddings, nearest, invalid_vectors
from tests.support.compare import collect_rows

RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


def quantise_vectors(rows: list[tuple]) -> list[tuple]:
    return [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows]


@pytest.mark.parametrize(
    "spread, shard_rows, max_bands", [(0.1, 40, 4096), (3.0, 25, 4)]
)
def test_pivot_search_matches_brute_force(
    spark, monkeypatch, spread, shard_rows, max_bands
):
    monkeypatch.setattr(pivot_search, "MAX_BANDS", max_bands)
    rows = clustered_vectors(400, 6, spread, seed=1)
    rows += [(400 + n, rows[0][1]) for n in range(200)]
    rows += [
        (700, [0.0] * 6),
        (707, []),
        (714, [-2.5]),
        (721, [4e6, 3.0]),
        (722, [4e6, 2.0]),
    ]
    edge_cases = [*invalid_vectors(), rows[7], (14, [-99.0])]
    df = embeddings(spark, rows + edge_cases)
    result_df = pivot_search.exact_top_k(
        df, df.filter("vec_id % 7 = 0"), 5, shard_rows=shard_rows
    )
    assert sorted(collect_rows(result_df)) == nearest(
        quantise_vectors(rows), [n for n, _ in rows if n % 7 == 0], 5
    )


def test_supports_large_norm_vectors_as_candidates_and_queries(spark):
    rows = clustered_vectors(120, 4, 1.0, seed=5)
    rows += [
        (700, [2.0**23]),
        (701, [0.0, -(2.0**40), 3.0]),
        (707, [1.0, 2.0**41, 0.0, 0.25]),
    ]
    df = embeddings(spark, rows)
    result_df = pivot_search.exact_top_k(
        df, df.filter("vec_id % 7 = 0"), 5, shard_rows=25
    )
    assert sorted(collect_rows(result_df)) == nearest(
        quantise_vectors(rows), [n for n, _ in rows if n % 7 == 0], 5
    )


@pytest.mark.parametrize("component", [1e30, -1e30, 1e200])
def test_raises_on_int64_overflow(spark, component):
    rows = [(0, [1.0]), (1, [2.0]), (9100, [component])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    with pytest.raises(PySparkException, match="9100 .* fit 64 bits"):
        pivot_search.exact_top_k(df, df.filter("vec_id = 0"), 2).collect()


def test_bounds_prune_most_candidates_in_clustered_shard():
    ids, vectors = zip(*quantise_vectors(clustered_vectors(4000, 8, 0.05, seed=2)))
    matrix = np.array(vectors, float)
    batch = pa.record_batch(
        {"id": ids, "vector": list(matrix), "bar": np.full(len(ids), -np.inf)}
    )
    pivots = pivot_search.Pivots.fit(matrix, 32)
    shard = pivot_search.Shard(pa.Table.from_batches(pivots.key([batch])), pivots, k=5)
    assert len(shard.search(batch[:100]).ids) == 500
    assert shard.n_scored < 0.25 * 100 * len(ids)


def test_hadamard_transform_matches_sylvester_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert cross_polytope.hadamard_transform(np.eye(16)) == pytest.approx(
        np.array(signs) / 4
    )


@pytest.mark.parametrize(
    "spread, bucket_rows, shard_rows", [(0.3, 0.1, 8192), (20.0, 64, 30)]
)
def test_lsh_reaches_90_percent_recall_with_exact_scores(
    spark, spread, bucket_rows, shard_rows
):
    rows = clustered_vectors(900, 12, spread, seed=3)
    rows += [(900 + n, rows[1][1]) for n in range(300)]
    df = embeddings(spark, [*rows, *invalid_vectors(), (9100, [0.0] * 12), rows[20]])
    actual = cross_polytope.nearest_neighbours(
        df,
        df.filter("vec_id % 4 = 0"),
        10,
        bucket_rows=bucket_rows,
        shard_rows=shard_rows,
    )
    actual, expected = collect_rows(actual.select(*RESULT_COLUMNS)), nearest(
        rows, range(0, 1200, 4), 10
    )
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    scored_pairs = [
        {(query_id, vec_id, score) for query_id, _, vec_id, score in result}
        for result in (actual, expected)
    ]
    assert len(scored_pairs[0] & scored_pairs[1]) >= 0.9 * len(expected)


@pytest.mark.parametrize("n_rows", [0, 1, 9])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    rows = clustered_vectors(n_rows, 5, 1.0, seed=4)
    df = embeddings(spark, rows + invalid_vectors()[:n_rows])
    result_df = cross_polytope.nearest_neighbours(df, df, 20).select(*RESULT_COLUMNS)
    assert sorted(collect_rows(result_df)) == nearest(rows, range(n_rows), 20)
    result_df = pivot_search.exact_top_k(df, df, 20)
    assert sorted(collect_rows(result_df)) == nearest(
        quantise_vectors(rows), range(n_rows), 20
    )


@pytest.mark.parametrize(
    "search", [cross_polytope.nearest_neighbours, pivot_search.exact_top_k]
)
def test_empty_query_set_returns_no_rows(spark, search):
    df = embeddings(spark, clustered_vectors(9, 5, 1.0, seed=4))
    assert search(df, df.filter("vec_id < 0"), 3).isEmpty()
