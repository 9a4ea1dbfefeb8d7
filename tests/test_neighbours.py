"""Tests for the postcode adjacency graph when many postcodes share the same geometry."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from domigrid.plans.polygons import neighbours
from tests.support.builders import box, layer, shape
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def twinned_country(country, tmp_path_factory) -> str:
    """The synthetic country with each postcode's polygons copied to a lower and a higher code."""
    folder = tmp_path_factory.mktemp("twins")
    file_name = "postal_polygons.parquet"
    for table in Path(country).glob("*.parquet"):
        if table.name != file_name:
            (folder / table.name).symlink_to(table)
    polygons = pq.read_table(f"{country}/{file_name}")
    rows = polygons.to_pylist()
    rows += [
        row | {"gid": row["gid"] + gid_offset, "cp": prefix + row["cp"]}
        for gid_offset, prefix in ((10_000, "!"), (20_000, "z"))
        for row in rows
        if row["cp"] is not None
    ]
    pq.write_table(pa.Table.from_pylist(rows, polygons.schema), folder / file_name)
    return str(folder)


def test_adjacent_groups_of_duplicate_geometries_produce_one_edge(spark):
    layer_df = layer(spark, [shape([box(0, 0, 1, 1)]), shape([box(1, 0, 2, 1)])] * 500)
    polygons = layer_df.selectExpr("*", "string(10000 + gid) AS cp")
    edges = neighbours.find_adjacent_representatives(
        polygons, neighbours.group_postcodes_by_geometry(polygons)
    )
    assert collect_rows(edges) == [("10000", "10001")]
