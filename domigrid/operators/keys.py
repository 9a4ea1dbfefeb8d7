"""Primary and foreign key checks that substitute for database constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """Raised when a key column contains null or duplicate values."""


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_rows"))


def find_key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return ``problem``, ``key_value`` and ``n_rows`` for a column's null and duplicate values."""
    violations = _value_counts(df, column).filter("value IS NULL OR n_rows > 1")
    problem_sql = "IF(value IS NULL, 'null', 'repeated') AS problem"
    return violations.selectExpr(
        problem_sql, "coalesce(string(value), '') AS key_value", "n_rows"
    )


def find_foreign_key_violations(
    df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return a violation for each non-null value missing from the one-column ``parent_keys``."""
    key_counts = _value_counts(df.filter(f"{column} IS NOT NULL"), column)
    missing = key_counts.join(parent_keys.toDF("value"), "value", "left_anti")
    return missing.selectExpr(
        "'dangling' AS problem", "string(value) AS key_value", "n_rows"
    )


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` if the column is unique and non-null; otherwise raise ``KeyViolationError``."""
    examples = find_key_violations(df, column).take(5)
    if examples:
        raise KeyViolationError(
            f"{column} is not a key: {[row.asDict() for row in examples]}"
        )
    return df
