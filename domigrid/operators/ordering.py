"""Global row numbers and running totals that avoid a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.runtime import checkpoint_with_metrics


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[str], amount: str, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``amount`` over all preceding rows in a total order.

    Rows are range-partitioned and summed locally; only one subtotal per partition is collected.
    """
    partitioned = df.repartitionByRange(*map(F.expr, order_by))
    partitioned, metrics = checkpoint_with_metrics(
        partitioned.withColumn("_range", F.spark_partition_id()),
        last="coalesce(max(_range), 0)",
    )
    partition_sums = partitioned.groupBy("_range").agg(F.expr(f"sum({amount})"))
    subtotals = dict(partition_sums.collect()) if metrics["last"] else {}
    offsets = accumulate(
        (subtotals.get(i, 0) for i in range(metrics["last"])), initial=0
    )
    window = (
        f"PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    prefix_sum_sql = (
        f"{offset} + sum({amount}) OVER ({window}) - {amount} AS {output_col}"
    )
    return partitioned.selectExpr("*", prefix_sum_sql).drop("_range")


def with_row_number(
    df: DataFrame, order_by: list[str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in a total order."""
    return with_exclusive_prefix_sum(df, order_by, "1", output_col).withColumn(
        output_col, F.expr(f"{output_col} + 1")
    )
