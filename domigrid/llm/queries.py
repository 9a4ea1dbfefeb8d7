"""Queries that run each operator on a full table in a data directory and return a compact report."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from domigrid.llm import (
    cross_polytope,
    curriculum,
    jaccard,
    packing,
    personal_data,
    pivot_search,
    secret_scan,
    suffixes,
    toxicity,
    warc,
)
from domigrid.llm.tables import read_table
from domigrid.runtime import checkpoint, scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"

# DuckDB equivalents of ``archive_pages`` and ``exact_neighbours``. Both assume unique ids.
PAGE_INDEX_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
ranked AS (SELECT *, max(page_id) OVER (PARTITION BY html) AS last_id FROM payloads),
marked AS (SELECT *, strlen(html) >= 1000 AND page_id <> last_id AS is_revisit FROM ranked)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN last_id END AS refers_to
FROM marked
"""
EXACT_NEIGHBOURS_SQL = """
WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, p.vec_id, list_dot_product(q.vector, p.vector)::BIGINT AS score
    FROM points q JOIN points p ON q.vec_id <> p.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels; 20% of ids are held out."""
    return read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], sort_template: str
) -> DataFrame:
    """Count each document's pattern matches by kind, hash them, and list all spans in order."""
    kinds_array = f"array({', '.join(map(repr, kinds))})"
    rank = (
        f"coalesce(nullif(array_position({kinds_array}, s.kind), 0), {len(kinds) + 1})"
    )
    sort_keys = sort_template.format(
        kind=f"{rank} AS rank, s.kind AS kind", start="s.start AS start"
    )
    entry = f"struct({sort_keys}, concat_ws(':', s.kind, s.start, s.end) AS label)"

    def format_spans(spans: str) -> str:
        return f"array_join(sort_array(transform({spans}, s -> {entry})).label, ',')"

    pattern_spans = "filter(spans, s -> NOT s.tagged)"
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({pattern_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def build_piece_report(pieces: DataFrame, *extra_exprs: str) -> DataFrame:
    """Report each packed piece's origin and placement, with a checksum of its token ids."""
    metadata_cols = ["doc_tokens", "sequence_id", "offset", "source"]
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *metadata_cols,
        *extra_exprs,
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with revisit records for large duplicates, then read and index them."""
    warc_dir = scratch_folder(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.build_page_index(warc.read_warc(spark, warc_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400 bytes or more and report per-document statistics."""
    return suffixes.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, sorted by kind and then start offset."""
    spans_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(spans_df, personal_data.PATTERN_KINDS, "{kind}, {start}")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus's source mixture."""
    docs = read_table(spark, data_dir, "documents")
    return build_piece_report(packing.pack_documents(docs, get_tokenizer_path()))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 quantised inner products for each vector whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return pivot_search.exact_top_k(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources at mean weights 1, 2 and 3; report each document's usage and first position."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.selectExpr(
        "doc_id", "source", f"{curriculum.word_count('text')} AS size"
    )
    sizes = checkpoint(sizes)
    schedules = curriculum.build_rotating_schedules(sizes)
    plan = curriculum.plan_curriculum(
        sizes, schedules, size="size", whole_documents=False
    )
    first_epoch = checkpoint(plan).filter("coalesce(epoch, 0) = 0")
    return first_epoch.select(
        "doc_id", "size", "source_size", "target", "taken", "position"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, sorted by start offset and then kind."""
    spans_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, secret_scan.PATTERN_KINDS, "{start}, {kind}")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return cross_polytope.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )
