"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from domigrid.llm.suffixes import remove_repeats
from tests.llm.corpus import frame, edge_case_documents, prose


def brute_force_span_removal(rows: list[tuple], window_size: int) -> Counter:
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        t[n : n + window_size] for t in texts for n in range(len(t) - window_size + 1)
    )
    expected = Counter()
    for (doc_id, _, _), text in zip(rows, texts):
        spans = []
        for n in range(len(text) - window_size + 1):
            if counts[text[n : n + window_size]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and n <= spans[-1][1] else n,
                        n + window_size,
                    )
                )
        removed = {n for span in spans for n in range(*span)}
        expected[
            doc_id,
            tuple(spans),
            bytes(b for n, b in enumerate(text) if n not in removed),
        ] += 1
    return expected


def collect_span_removals(df) -> Counter:
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), r.kept) for r in df.collect()
    )


@pytest.mark.parametrize(
    "size, alphabet, per_bucket", [(12, "ab", 50), (21, "aaab\0", 25_000), (1, "", 9)]
)
def test_removes_dense_overlapping_repeats_across_buckets(
    spark, size, alphabet, per_bucket
):
    rng = random.Random(size)
    letters = alphabet or [chr(code) for code in range(600)]
    lengths = [rng.randrange(300 if alphabet else 3) for _ in range(40)]
    rows = [
        (n, "".join(rng.choices(letters, k=k)), None) for n, k in enumerate(lengths)
    ]
    assert collect_span_removals(
        remove_repeats(frame(spark, rows), size, per_bucket)
    ) == brute_force_span_removal(rows, size)


@pytest.mark.parametrize("per_bucket", [25_000, 3])
def test_handles_shared_passages_duplicates_and_edge_cases(spark, per_bucket):
    passage = prose(200, 0)
    rows = [
        (n, f"{prose(n, n)}<{passage[n : 700 + n]}>{prose(90, -n)}", "a")
        for n in range(1, 60)
    ]
    rows += [(100 + n, f"{n}{prose(99, 100)[:399]}{n}", "short") for n in range(2)]
    rows += [(102 + n, f"{n}{prose(99, 101)[:400]}{n}", "enough") for n in range(2)]
    rows += [(104, "q" * 400, "a"), (105, "z" * 401, "a"), (106, "xy" * 40_000, "a")]
    rows += [(107, prose(99, 102)[:200], "half"), (108, prose(99, 102)[200:], "half")]
    rows += [(109, prose(99, 102), "whole"), *edge_case_documents()]
    result_df = remove_repeats(frame(spark, rows), suffixes_per_bucket=per_bucket)
    assert collect_span_removals(result_df) == brute_force_span_removal(rows, 400)
    assert result_df.columns == [*frame(spark, []).columns, "removed", "kept"]


@pytest.mark.parametrize(
    "rows", [[], [(1, prose(300, 1), "a")]], ids=["no rows", "no repeats"]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert collect_span_removals(
        remove_repeats(frame(spark, rows))
    ) == brute_force_span_removal(rows, 400)
