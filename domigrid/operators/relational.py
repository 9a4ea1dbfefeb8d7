"""DataFrame transformations for unions, updates, schema changes and per-key row selection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domigrid.functions import columns, double


def append_layers(layers: Iterable[DataFrame]) -> DataFrame:
    """Union layers with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, layers)


def append_conforming(
    layers: Sequence[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Cast layers to ``schema``, which defaults to the first layer's, and union them.

    Column names match case-insensitively; missing columns become null and extra ones are dropped.
    Casting comes first, since a plain union would coerce the postcode ``01000`` to a number.
    """

    def conform_to_schema(layer: DataFrame) -> DataFrame:
        cols_by_name = {name.lower(): F.col(f"`{name}`") for name in layer.columns}
        return layer.select(
            *(
                cols_by_name.get(field.name.lower(), F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema or layers[0].schema
            )
        )

    return append_layers(map(conform_to_schema, layers))


def append_labelled(label_col: str, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union layers, prepending a ``label_col`` column that names each row's source layer."""
    return append_layers(
        layer.select(F.lit(name).alias(label_col), "*")
        for name, layer in layers.items()
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, which would recompute expensive derived columns."""
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")


def evolve_columns(
    df: DataFrame, add: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Drop columns if present, and add null columns of the given types if absent."""
    pruned = df.drop(*drop)
    missing_cols = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in add.items()
        if name not in pruned.columns
    }
    return pruned.withColumns(columns(**missing_cols))


def update_where(
    df: DataFrame, assignments: Mapping[str, str], condition: str = "true"
) -> DataFrame:
    """Update columns on rows matching a condition; every expression sees the original values."""
    update_exprs = {
        name: f"IF({condition}, {sql}, {name})" for name, sql in assignments.items()
    }
    return df.withColumns(columns(**update_exprs))


def update_from(
    target: DataFrame, source: DataFrame, on: list[str], assignments: Mapping[str, str]
) -> DataFrame:
    """Update target rows from their matching source row, which expressions refer to as ``source``.

    The source must have one row per join key. Source nulls overwrite target values; unmatched rows
    are unchanged.
    """
    joined = target.join(source.selectExpr(*on, "struct(*) AS source"), on, "left")
    return update_where(joined, assignments, "source IS NOT NULL").select(
        *target.columns
    )


def top_n_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``rank_col`` if given.

    Spark applies the limit before the shuffle too, so a hot key sends ``n`` rows per task.
    """
    rank_alias = rank_col or "_rank"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_alias}")
    return ranked.filter(f"{rank_alias} <= {n}").drop("_rank")


def min_row_per_key(
    df: DataFrame, keys: list[str], value: str, tolerance: float, tie_break: list[str]
) -> DataFrame:
    """Return the row with the minimum value per key, adding that minimum as ``least``.

    Values within ``tolerance`` of the minimum are ties, so rounding error never decides the result.
    All rows of a key are shuffled to one task, so pre-aggregate to one row per candidate.
    """
    min_expr = f"min({value}) OVER (PARTITION BY {', '.join(keys)}) AS least"
    tied = df.selectExpr("*", min_expr).filter(
        f"{value} <= least + {double(tolerance)}"
    )
    return top_n_per_key(tied, keys, tie_break)


def mode_per_key(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return a column's most frequent non-null value per key, choosing the lowest on a tie."""
    counts = df.filter(f"{column} IS NOT NULL").groupBy(*keys, column).count()
    return top_n_per_key(counts, keys, ["count DESC", column]).drop("count")


def flatten_nested(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs into leaf columns named ``parent_child``, leaving arrays unchanged."""

    def iter_leaf_columns(
        struct: StructType, parent_path: tuple[str, ...]
    ) -> Iterable[Column]:
        for field in struct:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
            else:
                yield F.col(".".join(f"`{name}`" for name in path)).alias(
                    separator.join(path)
                )

    return df.select(*iter_leaf_columns(df.schema, ()))
