"""Test each job on the synthetic country against SQL, a brute-force reference or error bounds."""

import pytest

from domigrid.jobs import find_jobs
from domigrid.sources.tables import Inputs
from domigrid.statements import list_sql_jobs
from tests.brute_force import BruteForce
from tests.support import promises
from tests.support.builders import embedded_database
from tests.support.outcomes import assert_like_statement

JOBS = find_jobs()
# These jobs need a previous run, ground-truth links or other inputs, and have their own tests.
TESTED_ELSEWHERE = (
    """resume_address_load look_up_window learn_address_linkage extend_address_table
    load_build_tables run_build_step audit_stepwise_build split_national_geojson look_up_features
    copy_layers_between_databases check_shapefile_projections unify_shapefile_projections
    product_release_changes standardise_address_text""".split()
)


@pytest.fixture(scope="module")
def arguments(spark, country, delivery, tmp_path_factory) -> dict[str, dict]:
    """Return arguments for the jobs that read file directories instead of the input tables."""
    archives_dir, shapefiles_dir, boundaries_dir = (
        f"{delivery}/{name}"
        for name in ("address_archives", "shape_files", "boundary_archives")
    )
    release_dir = str(tmp_path_factory.mktemp("open") / "release")
    open_addresses = Inputs(spark, country).read("open_addresses")
    open_addresses.write.partitionBy("theme", "type").parquet(release_dir)
    return {
        "stage_address_archives": {"folder": archives_dir},
        "load_address_shapefiles": {"folder": archives_dir},
        "load_csv_addresses": {
            "folder": f"{delivery}/address_csv",
            "data_dir": country,
        },
        "load_thematic_layers": {"data_dir": delivery},
        "shapefile_load_ledger": {"data_dir": delivery},
        "load_postal_shapefiles": {"folder": shapefiles_dir},
        "load_loose_address_shapefiles": {"folder": shapefiles_dir},
        "load_official_boundaries": {"folder": boundaries_dir},
        "build_product_from_files": {"folder": delivery, "register_dir": country},
        "extract_open_addresses": {"folder": release_dir},
        "load_open_addresses": {"folder": release_dir, "database": embedded_database()},
        "compare_open_address_loads": {"folder": release_dir},
    }


@pytest.fixture(scope="module")
def truth(country, jts):
    return BruteForce(country, jts)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_sql_job_matches_duckdb_on_sample_tables(spark, sample_dir, job):
    assert_like_statement(job, JOBS[job](spark, sample_dir).toArrow(), sample_dir)
