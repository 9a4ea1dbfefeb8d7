"""Versioned table storage for job output.

A table is a folder, and each commit is a new numbered subfolder that becomes visible only once
Spark writes its success marker. An interrupted job therefore leaves either the old table or the new
one, and a job can read the table it overwrites. Nothing is deleted: superseded folders are left to
retention policies.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from domigrid.runtime import scratch_folder
from domigrid.sources.files import iter_completed_folders

WHOLE, ADDITION = "whole", "addition"


class TableCommit(NamedTuple):
    """A completed write: either a full snapshot or an appended delta."""

    number: int
    kind: str
    folder: str


class StoredTable:
    """A table with atomic overwrite and append. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        # Cached on write so that later reads skip the schema inference job.
        self._schema: StructType | None = None

    def _newest_first(self) -> Iterator[TableCommit]:
        """Yield commits, newest first, through the latest snapshot; older ones are never opened."""
        for folder in iter_completed_folders(self.spark, f"{self.path}/*-*-*"):
            number, kind, _ = folder.rsplit("/", 1)[1].split("-")
            yield TableCommit(int(number), kind, folder)
            if kind != ADDITION:
                return

    def writes(self) -> list[TableCommit]:
        """Return the commits that make up the current table version, oldest first."""
        return list(self._newest_first())[::-1]

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return next((commit.number for commit in self._newest_first()), -1)

    def exists(self) -> bool:
        return self.last_number() >= 0

    def folders(self) -> list[str]:
        """Return the data folders of the current table version."""
        if not (commits := self.writes()):
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return [commit.folder for commit in commits]

    def read(self) -> DataFrame:
        """Read the current version of the Parquet table; later commits do not affect the result."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*self.folders())

    def publish(
        self, writer: DataFrameWriter, kind: str = WHOLE, number: int | None = None
    ) -> str:
        """Save a writer's output, in any format, as the next commit and return its folder."""
        number = self.last_number() + 1 if number is None else number
        folder = f"{self.path}/{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            folder
        )
        return folder

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), number: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.publish(
            df.write.format("parquet").partitionBy(list(partition_by)), WHOLE, number
        )
        self._schema = df.schema
        return self.read()

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append rows that match the table's schema, creating the table if needed."""
        self.publish(df.write.format("parquet"), ADDITION, number)
        self._schema = df.schema


class Warehouse:
    """A folder of stored tables; by default a new one under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark)
        self._tables: dict[str, StoredTable] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> StoredTable:
        return self._tables.setdefault(name, StoredTable(self.spark, self.path(name)))
