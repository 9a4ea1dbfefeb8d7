"""Test the ML models on held-out data."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from domigrid.plans.learning.linkage import learn_address_linkage, link_records
from domigrid.plans.learning.postcodes import (
    build_conflict_features,
    learn_postcode_from_location,
)
from domigrid.sources.store import Warehouse
from tests.support.compare import collect_rows
from tests.support.country import make_houses


def test_linkage_finds_true_matches_in_noisy_data(spark, country):
    links = learn_address_linkage(spark, country).filter(
        "source = 'csv' AND linked_source = 'survey'"
    )
    actual = {(row.source_id, row.linked_id) for row in links.collect()}
    expected = {(str(house["gid"]),) * 2 for house in make_houses()[::3]}
    assert len(actual & expected) >= 0.98 * len(expected) and len(
        actual - expected
    ) <= 0.01 * len(expected)


def test_linkage_does_not_shuffle_records_once_per_agreement_pattern(spark, settings):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    n_houses = 5000
    records = spark.range(n_houses).selectExpr(
        "explode(array('survey', 'csv', 'open')) AS source",
        "string(id) AS source_id",
        *(
            f"xxhash64(id DIV 50, '{field}') AS {field}"
            for field in ("name", "head", "tail")
        ),
        "int(id % 50) AS value",
        "id % 50 * 20D AS x",
        "id DIV 50 * 100D AS y",
    )
    bytes_before = get_shuffle_write_bytes()
    links = link_records(records).collect()
    assert get_shuffle_write_bytes() - bytes_before < 150 * 3 * n_houses
    assert len(links) == 3 * n_houses and all(
        row.source_id == row.linked_id for row in links
    )


def test_predictions_do_not_depend_on_test_labels_or_row_order(
    spark, country, tmp_path
):
    shutil.copytree(country, tmp_path / "data")
    table = pq.read_table(f"{country}/address_points.parquet")
    rows = [
        row | {"cp": "55555"} if row["gid"] % 5 == 0 else row
        for row in table.to_pylist()[::-1]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema),
        tmp_path / "data/address_points.parquet",
    )

    warehouse = Warehouse(spark)
    baseline, altered = (
        sorted(
            collect_rows(
                learn_postcode_from_location(spark, folder, warehouse.root).drop(
                    "split"
                )
            )
        )
        for folder in (country, str(tmp_path / "data"))
    )
    assert baseline == altered
    accuracies = sorted(
        row.value for row in warehouse.table("model_metrics").read().collect()
    )
    assert accuracies[0] == 0 and accuracies[1] >= 0.85


def test_features_do_not_leak_test_labels_or_own_label(spark):
    def compute_features(flipped_ids: set[int]) -> dict:
        rows = [
            (n, "01000", "train" if n < 3 else "test", n in flipped_ids, [1, 2])
            for n in range(6)
        ]
        schema = "gid int, cp string, split string, is_conflict boolean, contexts array<bigint>"
        return dict(
            collect_rows(
                build_conflict_features(spark.createDataFrame(rows, schema)).select(
                    "gid", "features"
                )
            )
        )

    baseline = compute_features(set())
    with_train_flipped = compute_features({0})
    assert compute_features({3, 4, 5}) == baseline
    assert with_train_flipped[0] == baseline[0] and with_train_flipped[1] != baseline[1]
