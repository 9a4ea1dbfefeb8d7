"""Broadcast and salted joins that handle key skew on the larger side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from domigrid.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    repartition_by_key,
)

ROWS_PER_SALT = 100_000
# For high fan-out joins, where both sides are skewed on the same keys.
PAIRING_ROWS_PER_SALT = 1000
SAMPLED_PER_SALT = 100
BROADCAST_BYTES = 32 * 2**20
BROADCAST_KEYS = 1_000_000

# Fixed size of each value in Spark's row format, excluding variable-length content.
SLOT_BYTES = 8


def _estimate_value_bytes(value: str, kind: DataType) -> int | str:
    """Estimate a value's size in Spark's row format: an int for fixed-width types, else SQL."""
    if isinstance(kind, StringType | BinaryType):
        return f"{2 * SLOT_BYTES}L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        item = f"_item{len(value)}"
        item_size = _estimate_value_bytes(item, kind.elementType)
        if isinstance(item_size, int):
            return f"{2 * SLOT_BYTES}L + {item_size}L * greatest(size({value}), 0)"
        total_size = f"aggregate({value}, 0L, (_sum, {item}) -> _sum + {item_size})"
        return f"{2 * SLOT_BYTES}L + coalesce({total_size}, 0)"
    if isinstance(kind, StructType):
        field_sizes = [
            _estimate_value_bytes(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        ]
        fixed_size = 2 * SLOT_BYTES + sum(
            size for size in field_sizes if isinstance(size, int)
        )
        variable_sizes = [size for size in field_sizes if isinstance(size, str)]
        return (
            " + ".join([f"{fixed_size}L", *variable_sizes])
            if variable_sizes
            else fixed_size
        )
    return SLOT_BYTES


def checkpoint_with_size(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and estimate its broadcast size in bytes in the same job."""
    row_size = " + ".join(
        str(_estimate_value_bytes(f"`{field.name}`", field.dataType))
        for field in frame.schema
    )
    checkpointed, metrics = checkpoint_with_metrics(
        frame, n_bytes=f"coalesce(sum({SLOT_BYTES}L + {row_size}), 0)"
    )
    return checkpointed, metrics["n_bytes"]


def hint_build_side(
    frame: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint an unskewed join's build side and hint broadcast if small, else shuffle hash."""
    frame, n_bytes = checkpoint_with_size(frame)
    return (
        F.broadcast(frame) if n_bytes <= broadcast_bytes else frame.hint("shuffle_hash")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to distribute their rows across tasks.

    The facts are checkpointed and sampled to detect hot keys, and only the lookup rows for those
    keys are replicated. The salt is a deterministic hash of the ``spread_by`` columns, so a retried
    task sends each row to the same partition as before.
    """
    facts = checkpoint(facts)
    fraction = min(1.0, SAMPLED_PER_SALT / rows_per_salt)
    sampled = facts.select(F.xxhash64(*keys).alias("hot_key")).sample(fraction, seed=0)
    n_salts = F.expr(f"int(ceil(count(*) / {fraction * rows_per_salt})) AS n_salts")
    hot_keys, n_hot_keys = checkpoint_with_count(
        sampled.groupBy("hot_key").agg(n_salts).filter("n_salts > 1")
    )
    if not n_hot_keys:
        return facts.join(lookup, keys, how)
    hot_keys = F.broadcast(hot_keys) if n_hot_keys <= BROADCAST_KEYS else hot_keys

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.join(hot_keys, F.xxhash64(*keys) == F.col("hot_key"), "left")
        return joined.selectExpr("* EXCEPT (hot_key, n_salts)", f"{salt_sql} AS salt")

    salted_facts = add_salt(
        facts, f"int(pmod(xxhash64({', '.join(spread_by)}), coalesce(n_salts, 1)))"
    )
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(n_salts, 1) - 1))")
    return (
        repartition_by_key(salted_facts, *keys, "salt")
        .join(salted_lookup, [*keys, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: list[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join: broadcast if the lookup is small enough, otherwise salted."""
    lookup, n_bytes = checkpoint_with_size(lookup)
    if n_bytes <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, spread_by, rows_per_salt)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join without shuffling all rows of a hot key into one task."""
    thresholds = BROADCAST_BYTES, PAIRING_ROWS_PER_SALT
    return lookup_join(left, right, keys, "inner", [spread_by], *thresholds)
