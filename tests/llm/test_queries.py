"""Tests for the report queries and corpus pipeline on sample and synthetic edge-case tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from domigrid.llm import personal_data, queries
from domigrid.llm.tables import SCHEMAS, read_table
from domigrid.runtime import write_scratch
from tests.llm.corpus import frame, edge_case_documents
from tests.llm.test_jaccard import brute_force_jaccard
from tests.support.compare import collect_rows


def write_documents(spark, tmp_path, records: list[tuple]) -> str:
    documents = [(doc_id, text, None, source, None) for doc_id, text, source in records]
    for name, rows in (("documents", documents), ("labels", [])):
        frame(spark, rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archive_pages, queries.PAGE_INDEX_SQL),
        (queries.exact_neighbours, queries.EXACT_NEIGHBOURS_SQL),
    ],
    ids=["pages", "neighbours"],
)
def test_reports_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert sorted(actual.to_pylist(), key=str) == sorted(expected.to_pylist(), key=str)


def test_span_reports_return_counts_digest_and_sorted_spans(spark, tmp_path):
    # The addresses and the token are synthetic.
    text = f"1.2.3.4 or a@b.cd and x@y.zz {'0f' * 12} token={'ab' * 12}"
    data_dir = write_documents(spark, tmp_path, [(1, text, "a"), (2, None, "a")])
    for query, counts, spans in (
        (queries.personal_data_spans, (2, 1, 0, 0), "email:11:17,email:22:28,ip:0:7"),
        (queries.secret_spans, (1, 0, 2), "hex:29:53,assign:54:84,hex:60:84"),
    ):
        assert sorted(collect_rows(query(spark, data_dir))) == [
            (1, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans),
            (2, *[0] * len(counts), hashlib.sha256().hexdigest(), ""),
        ]


def test_toxicity_precision_and_recall_on_held_out_labels(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.001", "sf0.1")
    scored_df = queries.toxicity_scores(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 19 * max(confusion_matrix[0, 1], 1)
    # About 1 in 15 toxic sample documents is junk with no toxic words left, which limits recall.
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]


def test_source_mixture_meets_per_source_targets(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    rows = queries.source_mixture(spark, sample_dir).join(docs_df, "doc_id").collect()
    tokens_by_source = Counter()
    for row in rows:
        tokens_by_source[row.source] += row.taken
    assert len(rows) == docs_df.count()
    assert all(abs(tokens_by_source[row.source] - row.target) <= 0.5 for row in rows)
    assert all(
        row.taken <= 3 * row.size == 3 * len(row.text.encode().split()) for row in rows
    )


def test_each_pipeline_stage_applies_its_transformation(spark, sample_dir):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(write_scratch(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, redacted, mixed, packed = (df.collect() for df in stage_dfs)

    labels = dict(
        collect_rows(read_table(spark, sample_dir, "labels").select("doc_id", "toxic"))
    )
    assert {labels.get(row.doc_id, 1) for row in set(raw) - set(filtered)} == {1}
    assert {row.doc_id for row in deduped} == {
        entry[2] for entry in brute_force_jaccard(filtered, 5, 0.8)
    }
    assert any(personal_data.match_patterns(row.text) for row in deduped)
    assert not any(personal_data.match_patterns(row.text) for row in redacted)
    assert {row for row in deduped if not personal_data.match_patterns(row.text)} < set(
        redacted
    )
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(p.doc_id for p in packed if p.start == 0) == Counter(
        r.doc_id for r in mixed
    )


@pytest.mark.parametrize(
    "rows", [[], edge_case_documents()], ids=["no rows", "odd rows"]
)
def test_pipeline_stages_handle_empty_and_edge_case_input(spark, tmp_path, rows):
    data_dir = write_documents(spark, tmp_path, rows)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        assert docs_df.filter("size <> 'extra' OR position <> 'extra'").isEmpty()
        docs_df = write_scratch(stage(spark, docs_df, data_dir))
    assert docs_df.isEmpty() == (not rows)
