"""Five-stage pipeline from raw documents to packed training windows, materialising each stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.llm import curriculum, jaccard, packing, personal_data, queries, toxicity
from domigrid.llm.tables import read_table
from domigrid.runtime import write_scratch
from domigrid.sources.tables import spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a lexicon trained on the labelled documents in ``sf_dir``."""
    labelled_docs = read_table(spark, sf_dir, "documents")
    lexicon = toxicity.learn_lexicon(
        labelled_docs, queries.read_training_labels(spark, sf_dir)
    )
    return spread(docs).filter(toxicity.toxicity("text", lexicon) < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard.drop_near_duplicates(spread(docs), width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    return personal_data.redact_personal_data(spread(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to source weights of 1, 2 and 3, returned in training order."""
    input_df = docs.selectExpr(
        "doc_id", "source", "text", "struct(* EXCEPT (text)) AS rest"
    )
    plan_df = curriculum.plan_curriculum(
        input_df, curriculum.build_rotating_schedules(docs)
    )
    return (
        plan_df.filter("position IS NOT NULL").select("text", "rest.*").to(docs.schema)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into windows, preserving their stored order and mixing schedule."""
    stored_order = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    pieces = packing.pack_documents(
        docs, queries.get_tokenizer_path(), order_by=stored_order
    )
    return queries.build_piece_report(pieces, "row_no", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return docs
