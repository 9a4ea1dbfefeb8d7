"""Tests for the targets, quotas and training order of a data mixture."""

from collections import Counter

import numpy as np
import pytest

from domigrid.llm.curriculum import plan_curriculum, build_rotating_schedules
from tests.llm.corpus import frame, edge_case_documents, prose
from tests.support.compare import collect_rows


def make_schedules(spark, weights: dict):
    return spark.createDataFrame(weights.items(), "source string, weights array<int>")


def test_weights_rotate_over_sources_in_code_point_order_nulls_last(spark):
    docs_df = frame(
        spark, [(0, "", source) for source in (None, "b", "😀", "a", "Z", "～", "b")]
    )
    means = {
        source: np.mean(weights)
        for source, weights in collect_rows(build_rotating_schedules(docs_df))
    }
    assert means == {"Z": 1, "a": 2, "b": 3, "～": 1, "😀": 2, None: 3}


@pytest.mark.parametrize("whole", [True, False])
def test_redistributes_excess_until_no_target_exceeds_cap(spark, whole):
    sizes_by_source = {"big": [7] * 120, "mid": [10] * 13, None: [10, 20], "void": [0]}
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(n, prose(size, n), source) for n, (source, size) in enumerate(doc_specs)]
    schedules_df = make_schedules(
        spark, {"big": [1], "mid": [1, 3], None: [3], "void": [1]}
    )
    plan = plan_curriculum(
        frame(spark, rows), schedules_df, whole_documents=whole
    ).collect()
    targets = {"big": 520, "mid": 390, None: 90, "void": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    words_by_source = Counter()
    words_by_doc = Counter()
    for row in plan:
        words_by_source[row.source] += row.words or 0
        words_by_doc[row.doc_id] += row.words or 0
    assert words_by_source == targets | {"big": 518 if whole else 520}
    assert all(row.taken == words_by_doc[row.doc_id] <= 3 * row.size for row in plan)
    assert len(words_by_doc) == len(rows)


def test_cumulative_word_count_matches_schedule_integral(spark):
    weights = {"rising": [0, 4], "falling": [2, 0], "dipping": [3, 0, 0, 3]}
    rows = [(n, prose(5, n), source) for n, source in enumerate(list(weights) * 200)]
    plan = plan_curriculum(frame(spark, rows), make_schedules(spark, weights))
    plan = plan.filter("position IS NOT NULL").collect()
    assert [row.position for row in plan] == sorted(row.position for row in plan)
    for source, knots in weights.items():
        for time in (0.1, 0.3, 0.5, 0.8, 1.0):
            times = np.linspace(0, time, 2000)
            integral = np.trapezoid(
                np.interp(times, np.linspace(0, 1, len(knots)), knots), times
            )
            n_words = sum(
                row.words
                for row in plan
                if row.source == source and row.position <= time
            )
            assert n_words == pytest.approx(3000 * integral / 4, abs=3)


def test_plan_includes_edge_cases_and_is_independent_of_partitioning(spark, settings):
    rows = edge_case_documents() + [(n, prose(n, n), "c") for n in range(50)]

    def collect_plan(docs_df) -> Counter:
        plan_df = plan_curriculum(docs_df, build_rotating_schedules(docs_df))
        return Counter(
            collect_rows(plan_df.select("doc_id", "size", "epoch", "position", "`a.b`"))
        )

    baseline = collect_plan(frame(spark, rows))
    settings({"spark.sql.shuffle.partitions": 5})
    assert collect_plan(frame(spark, rows[::-1]).repartition(4)) == baseline
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert (
        Counter(row[:2] for row in baseline.elements() if not row[2]) == expected_sizes
    )


def test_empty_input_returns_empty_plan_and_negative_weights_raise(spark):
    assert plan_curriculum(
        frame(spark, []), build_rotating_schedules(frame(spark, []))
    ).isEmpty()
    with pytest.raises(Exception, match="not negative"):
        plan_curriculum(
            frame(spark, [(1, "x", "a")]), make_schedules(spark, {"a": [1, -1]})
        )
