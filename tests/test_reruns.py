"""Tests for job failure recovery, idempotency and non-default options."""

import logging
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest

from domigrid.plans.ingest import shapefiles
from domigrid.plans.ingest.appending import SkippedFile
from domigrid.plans.ingest.archives import stage_archives
from domigrid.plans.ingest.csv_addresses import RejectedRecords, load_csv_addresses
from domigrid.plans.ingest.jurisdictions import REGISTER_TABLES, migrate_jurisdictions
from domigrid.plans.product.editions import (
    merge_postal_edition,
    postcode_edition_moves,
    revalidate_with_new_edition,
)
from domigrid.plans.product.validation import (
    look_up_window,
    store_addresses_by_location,
)
from domigrid.plans.quality.outcomes import postcode_quality_report
from domigrid.runtime import checkpoint
from domigrid.sources.databases import CatalogSchema, JdbcDatabase
from domigrid.sources.files import list_files
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs
from tests.brute_force import BruteForce
from tests.support.builders import (
    add_rows,
    box,
    embedded_database,
    point,
    shape,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.country import EAST, NORTH


@pytest.fixture(scope="module")
def truth(country, jts):
    return BruteForce(country, jts)


def loaded_points(loader) -> list[tuple]:
    points = shapefiles.as_address_points(loader.table.read())
    fields = [*shapefiles.RECORD_KEY, *shapefiles.ADDRESS_FIELDS]
    return collect_rows(points.select("gid", *fields, "geom.x", "geom.y"))


def staged_bundles(spark, delivery: str, warehouse: Warehouse):
    staged = stage_archives(
        list_files(spark, f"{delivery}/address_archives"), warehouse
    )
    return checkpoint(shapefiles.get_layer_bundles(staged, "direccion"))


def test_load_resumed_mid_file_matches_full_load(spark, delivery, truth):
    warehouse = Warehouse(spark)
    loader = shapefiles.create_address_loader(warehouse)
    bundles = staged_bundles(spark, delivery, warehouse)
    loader.run(bundles.filter("length(source_file) = 7"))
    interrupted_file, _ = loader.plan(bundles.filter("source_file = '10ne.shp'"))
    loader.table.append(
        loader.numbered_rows(interrupted_file).filter("record_no <= 30")
    )
    resume = partial(
        shapefiles.resume_address_load,
        spark,
        f"{delivery}/address_archives",
        warehouse.root,
    )

    before = loaded_points(loader)
    with pytest.warns(UserWarning, match="not found"):
        resume("0ne.shp")
    with pytest.raises(SkippedFile, match="10ne.shp"):
        resume("11ne.shp")
    assert_same_rows(loaded_points(loader), before)
    for _ in range(2):
        resumed = resume("10ne.shp").filter("run = 'resumed'").select("source_file")
        assert_same_rows(loaded_points(loader), truth.load_address_shapefiles())
        assert sorted(collect_rows(resumed)) == [
            ("10ne.shp",),
            ("11ne.shp",),
            ("20ne.shp",),
        ]


def test_failed_load_preserves_committed_files(spark, delivery, truth, monkeypatch):
    warehouse = Warehouse(spark)
    loader = replace(shapefiles.create_address_loader(warehouse), rows_per_commit=1)
    bundles = staged_bundles(spark, delivery, warehouse)
    original_append = loader.log.append

    def fail_after_first_append(entries):
        if loader.log.exists():
            raise InterruptedError
        original_append(entries)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loader.log, "append", fail_after_first_append)
        loader.run(bundles)
    committed = loader.table.folders()
    expected = list(truth.load_address_shapefiles())
    assert (
        0 < sum(entry.n_rows for entry in loader.log.read().collect()) < len(expected)
    )
    shapefiles.create_address_loader(warehouse).run(bundles)
    assert loader.table.folders()[: len(committed)] == committed
    assert_same_rows(loaded_points(loader), expected)


@pytest.mark.parametrize(
    "job",
    [
        merge_postal_edition,
        revalidate_with_new_edition,
        shapefiles.load_address_shapefiles,
    ],
)
def test_job_is_idempotent(spark, country, delivery, truth, tmp_path, job):
    folder = (
        f"{delivery}/address_archives"
        if job is shapefiles.load_address_shapefiles
        else country
    )
    job(spark, folder, str(tmp_path))
    assert_same_rows(
        collect_rows(job(spark, folder, str(tmp_path))), getattr(truth, job.__name__)()
    )


def test_unclosed_quote_quarantines_one_record_and_fails_strict_load(
    spark, country, tmp_path
):
    records = [f'{n},a,b,"c{"\n" * (n % 7 == 0)}",1,e,20,-100' for n in range(1, 1001)]
    records[9] = '10,a,b,"left open,1,e,20,-100'
    folder = write_files(
        tmp_path / "in", {"a.csv": "\n".join(["header", *records]).encode()}
    )
    warehouse = Warehouse(spark)
    loaded = load_csv_addresses(spark, folder, country, warehouse.root).select(
        "gid", "via"
    )
    assert dict(collect_rows(loaded)) == {
        n: "c" + "\n" * (n % 7 == 0) for n in range(1, 1001) if n != 10
    }
    quarantine = warehouse.table("csv_quarantine").read().select("line", "reason")
    assert collect_rows(quarantine) == [(records[9], "fields")]
    with pytest.raises(RejectedRecords, match="left open"):
        load_csv_addresses(spark, folder, country, strict=True)


def test_edition_preview_matches_counts_from_merged_table(spark, country, truth):
    warehouse = Warehouse(spark)
    merge_postal_edition(spark, country, warehouse.root)
    merged = warehouse.table("postal_polygons_current").read().toArrow().to_pylist()
    merged.sort(key=lambda row: (row["origin"] == "base", row["source_gid"]))
    polygons = truth.with_figures(
        [row | {"gid": gid} for gid, row in enumerate(merged)]
    )
    after = truth.located(truth.surveyed, polygons)
    transitions = Counter(
        (old["validated"], new["validated"]) for old, new in zip(truth.surveyed, after)
    )
    preview = collect_rows(postcode_edition_moves(spark, country).drop("share"))
    assert_same_rows(
        preview, [(old, new, n) for (old, new), n in transitions.items() if old != new]
    )
    quarantined = warehouse.table("edition_without_postcode").read().select("gid")
    missing_postcode = [
        (row[0],) for row in truth.load_postal_shapefiles() if row[3] is None
    ]
    assert missing_postcode and sorted(collect_rows(quarantined)) == missing_postcode


def test_jdbc_migration_preserves_geometries(spark, country):
    inputs = Inputs(spark, country)
    urls = [embedded_database(), embedded_database()]
    source, target = (JdbcDatabase(spark, url, "REGISTER") for url in urls)
    source.ensure()
    for table in REGISTER_TABLES:
        source.create(table, inputs.read(table))
    migrate_jurisdictions(spark, "", source=urls[0], target=urls[1], schema="REGISTER")
    for table in REGISTER_TABLES:
        expected = (
            inputs.read(table)
            .filter("startswith(isolabel_ext, 'MX')")
            .orderBy("osm_id")
        )
        assert collect_rows(target.read(table).orderBy("osm_id")) == collect_rows(
            expected
        )
    with pytest.raises(Exception, match="duplicate key"):
        target.read("jurisdictions").limit(1).write.jdbc(
            urls[1], "REGISTER.jurisdictions", "append"
        )


def test_migration_accepts_source_target_and_prefix(spark, country):
    source = CatalogSchema.inside(Warehouse(spark))
    source.ensure()
    for table in REGISTER_TABLES:
        source.create(table, Inputs(spark, country).read(table))
    copied = migrate_jurisdictions(
        spark, "", source=source.name, target="abroad", prefix="XA"
    )
    assert sorted(collect_rows(copied.select("source_table", "osm_id"))) == [
        (t, 15) for t in sorted(REGISTER_TABLES)
    ]
    assert (
        spark.table("abroad.jurisdiction_shapes").dtypes
        == source.read("jurisdiction_shapes").dtypes
    )


def test_window_lookup_returns_stored_addresses_in_bbox(
    spark, country, truth, tmp_path
):
    store_addresses_by_location(spark, country, str(tmp_path))
    actual = look_up_window(
        spark, str(tmp_path), EAST, NORTH + 104, EAST + 480, NORTH + 300
    )
    offsets = (
        (a["gid"], a["at"][0] - EAST, a["at"][1] - NORTH)
        for a in truth.surveyed
        if a["at"]
    )
    expected = [gid for gid, x, y in offsets if 0 <= x <= 480 and 104 <= y <= 300]
    assert sorted(row.gid for row in actual.collect()) == expected


def test_report_warns_when_zero_postcode_counts_do_not_reconcile(
    spark, tmp_path, caplog
):
    add_rows(
        spark, tmp_path, "postal_polygons", [(1, "00000", shape([box(0, 0, 9, 9)]))]
    )
    add_rows(
        spark,
        tmp_path,
        "address_points",
        [{"gid": 1, "cp": "00000", "geom": point(1, 1)}],
    )
    with caplog.at_level(logging.WARNING):
        report = postcode_quality_report(spark, str(tmp_path)).first()
    assert "1 zero postcodes" in caplog.text
    assert (report.n_matches, report.zero_conflict_share) == (1, None)
