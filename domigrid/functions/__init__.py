"""Spark SQL expression builders.

Each takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. Strings can be nested inside SQL lambdas and are sent to the JVM in a single
call, regardless of expression size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Format a double literal; Spark would parse a bare ``0.1`` as a decimal."""
    return f"{float(value)!r}D"


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def named(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
