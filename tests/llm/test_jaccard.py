"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from domigrid.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import frame, edge_case_documents, prose
from tests.support.compare import collect_rows


def brute_force_jaccard(
    rows: list[tuple], shingle_size: int, threshold: float
) -> Counter:
    words = [(text or "").encode().lower().split() for _, text, *_ in rows]
    shingles = [
        {
            tuple(w[n : n + shingle_size])
            for n in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    components = [{n} for n in range(len(rows))]
    n_links = Counter()
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (rows[n][0], len(shingles[n]), component_ids[n], n_links[n])
        for n in range(len(rows))
    )


def near_duplicate_documents() -> list[tuple]:
    """Generate documents for deduplication tests.

    Includes exact duplicates, near duplicates around the similarity thresholds, chains of
    cumulative edits, and many documents that share a passage.
    """
    rng, texts = random.Random(1), []
    for cluster_id, cluster_size in enumerate([90, 12, 5, 5, 3, 2, 2, 2]):
        words = prose(rng.randrange(60, 200), cluster_id).split()
        for _ in range(cluster_size):
            edited = words if cluster_id == 1 else list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = rng.choice(
                    ["x", "y", prose(1, len(texts))]
                )
            texts.append(" ".join(edited))
    texts += [
        f"{prose(60, 50)} {prose(rng.randrange(1, 30), 60 + n)}" for n in range(40)
    ]
    texts += [prose(rng.randrange(1, 9), n, n_spellings=2) for n in range(40)]
    texts += ["One\ttwo", "one  TWO\r", "É", "é", "a b", "a b"]
    texts += [" ".join(prose(12, 99).split()[:n]) for n in (12, 11)]
    return [
        (doc_id, text, "a") for doc_id, text in zip(rng.sample(range(800), 800), texts)
    ]


@pytest.mark.parametrize(
    "width, threshold, per_block", [(3, 0.9, 400_000), (5, 0.8, 2000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, per_block
):
    rows = near_duplicate_documents() + edge_case_documents()
    result_df = jaccard_join(frame(spark, rows), width, threshold, per_block)
    assert Counter(collect_rows(result_df)) == brute_force_jaccard(
        rows, width, threshold
    )


def test_keeps_one_document_per_component(spark):
    rows = near_duplicate_documents() + edge_case_documents()
    deduplicated_df = drop_near_duplicates(frame(spark, rows))
    expected = Counter(
        entry[0] for entry in brute_force_jaccard(rows, 5, 0.8) if entry[0] == entry[2]
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected
    assert deduplicated_df.columns == frame(spark, []).columns


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(frame(spark, [])).isEmpty()
