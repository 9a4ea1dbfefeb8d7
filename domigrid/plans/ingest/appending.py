"""Resumable, incremental loading of many shapefiles into one table."""

import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domigrid.functions import crs
from domigrid.operators.ordering import with_exclusive_prefix_sum
from domigrid.runtime import checkpoint_with_metrics
from domigrid.sources.shapefiles import (
    inspect_bundles,
    build_load_report,
    read_shapefiles,
)
from domigrid.sources.store import StoredTable

ROWS_PER_COMMIT = 5_000_000


class SkippedFile(ValueError):
    """Raised when the requested start file would skip a file that is not yet completed."""


@dataclass(frozen=True)
class ShapefileLoader:
    """Appends shapefiles to ``table`` with sequential ids and logs each file's outcome in ``log``.

    Files are committed in batches of about ``rows_per_commit`` rows, so an interrupted run keeps
    its progress. A file is completed once it is in the log, which is written after the rows.
    Completed files are not reopened, and rows written by an interrupted run are not duplicated.
    ``to_rows`` maps the features and the inspected bundles to the table's columns.
    """

    table: StoredTable
    log: StoredTable
    file_order: list[str]
    to_rows: Callable[[DataFrame, DataFrame], DataFrame]
    points_only: bool = False
    rows_per_commit: int = ROWS_PER_COMMIT

    def plan(self, bundles: DataFrame) -> tuple[DataFrame, dict]:
        """Inspect the pending files and assign each an id offset and a ``commit`` batch.

        Files partially loaded by an interrupted run sort first, so they get the same ids again.
        """
        if self.log.exists():
            bundles = bundles.join(self.log.read(), "source_file", "left_anti")
        inspected = inspect_bundles(bundles, points_only=self.points_only)
        if self.table.exists():
            existing = self.table.read()
            started_files = existing.groupBy("source_file").agg(
                F.min("gid").alias("first_gid")
            )
            inspected = inspected.join(started_files, "source_file", "left")
            max_gid = existing.agg(F.max("gid")).first()[0] or 0
        else:
            inspected = inspected.selectExpr("*", "bigint(NULL) AS first_gid")
            max_gid = 0
        inspected, metrics = checkpoint_with_metrics(
            inspected, last=f"nvl(min(first_gid) - 1, {max_gid})"
        )
        planned = with_exclusive_prefix_sum(
            inspected, ["first_gid IS NULL", *self.file_order], "n_rows", "before"
        )
        planned = planned.selectExpr(
            "*",
            f"before + {metrics['last']} AS gid_before",
            f"before DIV {self.rows_per_commit} AS commit",
        )
        return checkpoint_with_metrics(
            planned,
            commits="sort_array(collect_set(commit))",
            readable="collect_set(IF(error IS NULL, commit, NULL))",
            n_begun="count(first_gid)",
        )

    def numbered_rows(self, planned: DataFrame) -> DataFrame:
        """Read the planned files as table rows with sequential ids."""
        features = read_shapefiles(planned, crs.NATIONAL_SRID, "gid_before")
        numbered = features.selectExpr(
            "gid_before + row_no AS gid", "* EXCEPT (gid_before)"
        )
        return self.to_rows(numbered, planned)

    def run(self, bundles: DataFrame, start_at: str | None = None) -> DataFrame:
        """Load the pending files, starting at ``start_at`` if given, and return the full table."""
        if start_at is not None:
            bundles = self._from_file(bundles, start_at)
        planned, metrics = self.plan(bundles)
        run_type = F.lit("first" if start_at is None else "resumed")
        for commit in metrics["commits"] or ([] if self.log.exists() else [0]):
            files = planned.filter(F.col("commit") == commit)
            if commit in metrics["readable"]:
                rows = self.numbered_rows(files)
                if metrics["n_begun"]:
                    join_keys = ["source_file", "record_no"]
                    rows = rows.join(self.table.read(), join_keys, "left_anti").to(
                        rows.schema
                    )
                self.table.append(rows)
            self.log.append(build_load_report(files).withColumn("run", run_type))
        return self.table.read() if self.table.exists() else self.numbered_rows(planned)

    def _from_file(self, bundles: DataFrame, start_at: str) -> DataFrame:
        start_key = (
            bundles.filter(F.col("source_file") == start_at)
            .selectExpr(*self.file_order)
            .first()
        )
        if start_key is None:
            warnings.warn(
                f"Start file {start_at!r} was not found; nothing is loaded",
                stacklevel=3,
            )
            return bundles.limit(0)
        is_earlier = F.array(*map(F.expr, self.file_order)) < F.lit(list(start_key))
        skipped = bundles.filter(is_earlier).select("source_file")
        if self.log.exists():
            skipped = skipped.join(self.log.read(), "source_file", "left_anti")
        if first := skipped.orderBy(*map(F.expr, self.file_order)).first():
            raise SkippedFile(
                f"{first.source_file!r} is not finished; start there or earlier"
            )
        return bundles.filter(~is_earlier)
