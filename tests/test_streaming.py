"""Streaming tests covering multiple batches, out-of-order input, restarts and batch replay."""

import random

import pyarrow.parquet as pq
import pytest

from domigrid.sources.store import StoredTable
from domigrid.streaming import addresses, deliveries, sinks
from tests.support.builders import add_rows
from tests.support.country import START

STREAM_INPUT_TABLES = {
    addresses.stream_validate_addresses: "address_points",
    addresses.stream_quality_by_day: "address_points",
    addresses.stream_distinct_addresses: "address_points",
    addresses.stream_upsert_open_addresses: "open_addresses",
    deliveries.stream_ingest_archives: "address_archives",
    deliveries.stream_complete_bundles: "shape_files",
}


def inject_failure_after_write(monkeypatch) -> None:
    """Make a batch fail after it has been written, so that Spark will replay it."""
    original_append = StoredTable.append

    def append_then_fail(*args) -> None:
        original_append(*args)
        raise InterruptedError

    monkeypatch.setattr(StoredTable, "append", append_then_fail)


def test_bundle_is_emitted_once_when_last_required_file_arrives(spark, tmp_path):
    bundle_counts = []
    for paths in (
        ["a.shp", "a.prj"],
        ["a.dbf", "a.SHX", "a.shp.xml", "a.shp"],
        ["a.shx"],
        ["a.cpg", "a.dbf"],
    ):
        add_rows(spark, tmp_path, "shape_files", [(path, START, b"") for path in paths])
        bundle_counts.append(
            deliveries.stream_complete_bundles(
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
        )
    assert bundle_counts == [0, 0, 1, 1]


def test_appended_batches_are_compacted_and_incomplete_writes_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "ADDITIONS_PER_COMPACTION", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(5):
        sinks.add_batch(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    (tmp_path / "0000000005-whole-stopped").mkdir()
    assert [write[:2] for write in table.writes()] == [(3, "whole"), (4, "addition")]
    assert table.last_number() == 4
    assert sorted(row.id for row in table.read().collect()) == list(range(5))
