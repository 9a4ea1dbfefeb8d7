"""Spark session setup, shared cluster storage and reliable checkpointing."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start_session(
    name: str = "domigrid", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs do not require them."""
    config = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to every executor.

    It may be left unset only in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="domigrid-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/domigrid-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and evaluate named SQL aggregates over its rows in the same job."""
    observation = Observation()
    metrics = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    return checkpoint(df.observe(observation, *metrics)), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same job."""
    checkpointed, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    return checkpointed, metrics["n_rows"]


def write_scratch(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as compressed Parquet in the shared folder and read it back.

    Use this for large DataFrames, or when downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before compute-intensive work.

    The partition count is fixed because AQE would coalesce partitions based on size alone.
    """
    return df.repartition(partition_count(df.sparkSession), *keys)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
