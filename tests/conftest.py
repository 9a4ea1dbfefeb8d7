"""Shared pytest fixtures for the Spark session and test data."""

import os

import pytest

from domigrid.runtime import start_session
from tests.support import country as made_up
from tests.support.builders import write_files
from tests.support.jts import Jts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # On inputs this small, the JVM's optimising compiler costs far more than it saves.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("domigrid-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session")
def country(spark, tmp_path_factory) -> str:
    """Return a directory containing all input tables for a small synthetic country."""
    data_dir = tmp_path_factory.mktemp("country")
    made_up.write_country(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def delivery(tmp_path_factory) -> str:
    """Return a directory with the synthetic country's raw archives, downloads and CSV file."""
    root = tmp_path_factory.mktemp("delivery")
    for build_files in (
        made_up.address_archives,
        made_up.shape_files,
        made_up.boundary_archives,
    ):
        write_files(root / build_files.__name__, build_files())
    csv_text = "\n".join(record["line"] for record in made_up.address_csv())
    write_files(root / "address_csv", {"a.csv": csv_text.encode()})
    return str(root)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
