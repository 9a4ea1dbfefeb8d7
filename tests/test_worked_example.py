"""Test the build rules against hand-computed results for twelve polygons and ten addresses."""

import pytest

from domigrid.operators.keys import KeyViolationError
from domigrid.plans.polygons.naming import NAMED_TABLE
from domigrid.plans.product.build import AddressBuild, run_address_build
from domigrid.plans.product.export import export_address_product
from domigrid.plans.product.validation import STAGING_TABLE, build_address_staging
from domigrid.plans.quality.outcomes import postcode_quality_report
from domigrid.sources.store import Warehouse
from tests.brute_force.basics import unproject
from tests.support.builders import add_rows, box, point, ring, shape
from tests.support.compare import collect_rows
from tests.support.country import EAST, NORTH, translate_polygons

# Synthetic administrative units: id, parent id, label, name and bounding box.
UNITS = [
    (0, None, "MX", "República", box(0, 0, 400, 400)),
    (1, 0, "MX-JAL", "Jalisco", box(0, 0, 100, 100)),
    (2, 0, "MX-CMX", "CDMX", box(100, 0, 200, 100)),
    (11, 1, "MX-JAL-Guadalajara", "Guadalajara", box(0, 0, 50, 100)),
    (12, 1, "MX-JAL-Zapopan", "Zapopan", box(50, 0, 100, 100)),
    (13, 1, "MX-JAL-Isla", "Isla", box(0, 150, 50, 200)),
    (21, 2, "MX-CMX-Coyoacan", "Coyoacán", box(100, 0, 200, 100)),
    (99, 777, "MX-ZZZ-Suelto", "Suelto", box(100, 150, 150, 200)),
]

# Postcode, rings, expected state and expected municipality.
POLYGONS = [
    ("44100", [box(0, 0, 40, 40), box(10, 10, 20, 20)], "Jalisco", "Guadalajara"),
    ("45010", [box(40, 0, 90, 40)], "Jalisco", "Zapopan"),
    ("04000", [box(90, 0, 150, 40)], "CDMX", "Coyoacán"),
    # Overlap areas are ranked individually, not summed: one of 400 outranks two of 300.
    ("45020", [box(30, 50, 45, 70)], "Jalisco", "Zapopan"),
    ("45020", [box(30, 75, 45, 95)], "Jalisco", "Zapopan"),
    ("45020", [box(60, 50, 80, 70)], "Jalisco", "Zapopan"),
    # The patch stage backfills the first island's state; the second has an unknown parent id.
    ("48000", [box(10, 160, 30, 180)], "Jalisco", "Isla"),
    ("49000", [box(110, 160, 130, 180)], None, "Suelto"),
    ("44200", [ring(5, 50, 15, 60, 15, 50, 5, 60)], "Jalisco", "Guadalajara"),
    # A polygon that only touches a unit's boundary still matches it.
    ("04100", [box(200, 0, 220, 20)], "CDMX", "Coyoacán"),
    ("45030", [box(80, 30, 88, 45)], "Jalisco", "Zapopan"),
    ("99000", None, None, None),
]

# Coordinates, source postcode, validated postcode, match flag and published postcode.
ADDRESSES = [
    ((5, 5), "44100", "44100", True, "44100"),
    ((60, 10), "00000", "45010", False, "45010"),
    ((120, 10), "4000", "04000", False, "04000"),
    ((15, 15), "44100", None, None, "44100"),
    ((40, 20), "0", None, None, "0"),
    ((35, 60), None, "45020", None, "45020"),
    ((85, 35), "45010", "45010", True, "45010"),
    ((20, 170), "48000", "48000", True, "48000"),
    ((7, 55), "44999", "44200", False, "44200"),
    ((300, 300), None, None, None, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    def build_boundary_rows(units: list) -> list[dict]:
        return [
            {"gid": u[0], "nomgeo": u[3], "geom": shape(*translate_polygons([[u[4]]]))}
            for u in units
        ]

    def to_wgs84_shape(boundary: list) -> dict:
        return shape(
            [[unproject(*vertex) for vertex in translate_polygons([[boundary]])[0][0]]],
            srid=4326,
        )

    tables = {
        "states": build_boundary_rows(UNITS[1:3]),
        "municipalities": build_boundary_rows(UNITS[3:]),
        "jurisdictions": [unit[:4] for unit in UNITS],
        "jurisdiction_shapes": [
            (unit[0], unit[2], to_wgs84_shape(unit[4])) for unit in UNITS
        ],
        "postal_polygons": [
            (gid, cp, rings and shape(*translate_polygons([rings])))
            for gid, (cp, rings, *_) in enumerate(POLYGONS)
        ],
        "address_points": [
            {"gid": gid, "cp": cp, "geom": point(EAST + x, NORTH + y)}
            for gid, ((x, y), cp, *_) in enumerate(ADDRESSES)
        ],
    }
    input_dir = tmp_path_factory.mktemp("example")
    for name, rows in tables.items():
        add_rows(spark, input_dir, name, rows)
    return str(input_dir)


@pytest.fixture(scope="module")
def built(spark, data_dir) -> tuple[Warehouse, list[tuple]]:
    warehouse = Warehouse(spark)
    return warehouse, sorted(
        collect_rows(run_address_build(spark, data_dir, warehouse.root))
    )


def read_stored_rows(warehouse: Warehouse, table: str, *columns: str) -> list[tuple]:
    return collect_rows(warehouse.table(table).read().orderBy("gid").select(*columns))


def test_polygons_are_assigned_state_and_municipality_names(built):
    assert read_stored_rows(built[0], NAMED_TABLE, "estado_name", "municipio_name") == [
        p[2:] for p in POLYGONS
    ]


def test_addresses_are_validated_and_published(built):
    validated_rows = read_stored_rows(
        built[0], STAGING_TABLE, "postcode_validado", "flag_postcode_match"
    )
    assert validated_rows == [address[2:4] for address in ADDRESSES]
    assert [row[-1] for row in built[1]] == [address[4] for address in ADDRESSES]


def test_fresh_build_writes_staging_table_once(built):
    assert built[0].table(STAGING_TABLE).last_number() == 0


def test_report_and_export_require_only_stored_staging_table(spark, built):
    warehouse, published_rows = built
    assert postcode_quality_report(
        spark, "/nowhere", warehouse.root
    ).first().n_total == len(ADDRESSES)
    exported_df = export_address_product(spark, "/nowhere", warehouse.root).drop(
        "row_no"
    )
    assert sorted(collect_rows(exported_df)) == published_rows


def test_hierarchy_method_leaves_cdmx_municipality_null(spark, data_dir):
    warehouse = Warehouse(spark)
    run_address_build(spark, data_dir, warehouse.root, method="hierarchy")
    admin_names = read_stored_rows(
        warehouse, NAMED_TABLE, "estado_isolabel", "estado_name", "municipio_name"
    )
    assert admin_names[2] == ("MX-CMX", "CDMX", None)
    assert admin_names[6:8] == [(None, "Jalisco", "Isla"), (None, None, None)]


def test_interrupted_build_resumes_from_stored_tables(
    spark, data_dir, built, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    warehouse = Warehouse(spark)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(AddressBuild, "patch", raise_interrupted)
        run_address_build(spark, data_dir, warehouse.root)
    for stage in ("patch", "validate", "export"):
        assert (
            sorted(
                collect_rows(
                    run_address_build(spark, data_dir, warehouse.root, start_at=stage)
                )
            )
            == built[1]
        )
    assert warehouse.table("postal_polygons_clean").last_number() == 0


def test_staging_rejects_duplicate_gid(spark, tmp_path):
    add_rows(spark, tmp_path, "address_points", [{"gid": 1}, {"gid": 1}])
    with pytest.raises(KeyViolationError):
        build_address_staging(spark, str(tmp_path))
