"""Write streams to stored tables with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from domigrid.sources.files import total_bytes
from domigrid.sources.store import StoredTable

ADDITIONS_PER_COMPACTION = 16

Merge = Callable[[DataFrame], DataFrame]


def _run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    writer = writer.option("checkpointLocation", f"{table_path}_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_files(stream: DataFrame, path: str) -> DataFrame:
    """Append a stream to a Parquet folder through Spark's exactly-once file sink, and read it."""
    _run_available_now(stream.writeStream.format("parquet").option("path", path), path)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def apply_batches(
    stream: DataFrame,
    table: StoredTable,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run ``batch_fn`` on each micro-batch, skipping committed batches replayed after a restart.

    ``batch_fn`` must finish by writing to ``table`` with the batch ID as the commit number.
    """

    def process_batch(batch: DataFrame, number: int) -> None:
        if number > table.last_number():
            batch_fn(batch, number)
        else:
            # A replayed batch must still be consumed so that the state store is updated.
            batch.write.format("noop").mode("append").save()

    _run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), table.path
    )


def _identity_merge(rows: DataFrame) -> DataFrame:
    return rows


def _should_compact(table: StoredTable) -> bool:
    if len(commits := table.writes()) < ADDITIONS_PER_COMPACTION:
        return False
    base_size, *delta_sizes = (
        total_bytes(table.spark, commit.folder) for commit in commits
    )
    return sum(delta_sizes) >= base_size


def add_batch(
    table: StoredTable, rows: DataFrame, number: int, merge: Merge = _identity_merge
) -> None:
    """Append a batch as a delta, or compact it with the existing table into a new snapshot.

    Compaction is deferred until the deltas are as large as the last snapshot, which keeps the total
    data rewritten proportional to the data ingested.
    """
    if _should_compact(table):
        table.replace(merge(rows.unionByName(table.read())), number=number)
    else:
        table.append(merge(rows), number)


def upsert_batches(
    stream: DataFrame,
    table: StoredTable,
    prepare: Callable[[DataFrame], DataFrame],
    merge: Merge,
) -> DataFrame:
    """Upsert a stream into a keyed table and return its current rows.

    ``merge`` reduces rows to one per key and must be associative and commutative. Each batch can
    then be appended as a delta and merged on read, so its write cost depends only on its own size.
    """
    apply_batches(
        stream,
        table,
        lambda df, batch_id: add_batch(table, prepare(df), batch_id, merge),
    )
    return merge(table.read())
