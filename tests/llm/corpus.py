"""Synthetic test documents and vectors, including edge cases."""

import random

import numpy as np

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that the operators use for their intermediate columns.
COLLIDING_COLUMN_NAMES = [
    "row",
    "id",
    "tag",
    "size",
    "key",
    "spans",
    "score",
    "rank",
    "position",
    "a.b",
]


def prose(n_words: int, seed: int, n_spellings: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = (rng.randrange(n_spellings) for _ in range(n_words))
    return " ".join(
        "".join("aeioubklmn"[int(digit)] for digit in str(n)) for n in word_ids
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows/ids."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n", "b"),
        (None, prose(150, 901), "a"),
        (None, None, None),
        (903, prose(120, 902), "b"),
        (903, prose(120, 902), "b"),
        (903, prose(130, 903), "é"),
        (904, prose(30_000, 904), "a"),
        (-905, "ñ€😀\0 " * 40, None),
    ]


def frame(spark, rows: list[tuple], schema: str = DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    colliding_cols = (f"'extra' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    return (
        spark.createDataFrame(rows, schema)
        .repartition(3)
        .selectExpr("*", *colliding_cols)
    )


def embeddings(spark, rows: list[tuple]):
    return frame(spark, rows, "vec_id bigint, embedding array<float>")


def clustered_vectors(
    n_vectors: int, dimension: int, cluster_std: float, seed: int
) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, dimension))
    matrix = centroids[rng.integers(8, size=n_vectors)]
    matrix = matrix + cluster_std * rng.normal(size=matrix.shape)
    return list(enumerate(matrix.astype(np.float32).tolist()))


def invalid_vectors() -> list[tuple]:
    vectors = ([1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], None)
    return [(None, [9.0, 9.0]), *enumerate(vectors, 9000)]


def nearest(rows: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    """Return each query's exact top ``k`` neighbours by inner product, summed term by term."""
    vectors, results = dict(rows), []
    for query_id in query_ids:
        scores = {}
        for vec_id in vectors.keys() - {query_id}:
            scores[vec_id] = 0
            for x, y in zip(vectors[query_id], vectors[vec_id]):
                scores[vec_id] += x * y
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results
