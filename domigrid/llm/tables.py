"""Corpus table schemas and helpers for deterministic row keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import named
from domigrid.sources.tables import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

KEY_COLUMNS = ["id", "tag"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with at least one partition per cluster core."""
    return spread(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def wrap_rows(frame: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return frame.select(F.struct("*").alias("row"))


def unwrap_rows(frame: DataFrame, **expressions: str) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing columns with named SQL expressions."""
    names = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in expressions
    ]
    return frame.select(
        *(F.col("row")[name].alias(name) for name in names), *named(**expressions)
    )


def with_row_key(
    frame: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Wrap each row in a ``row`` struct and add ``KEY_COLUMNS`` and a non-null ``text`` column.

    The key is never null and depends only on the row's content, so it is deterministic across
    scans and task retries. Rows with the same id and text share a key.
    """
    row_id = f"row.`{id_column}`"
    text = f"coalesce(row.`{text_column}`, '')"
    tag = f"xxhash64({row_id} IS NULL, {text})"
    return wrap_rows(frame).select(
        "row", *named(id=f"coalesce({row_id}, 0L)", tag=tag, text=text)
    )
