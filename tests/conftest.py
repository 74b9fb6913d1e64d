"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from linesift.session import build_session
from linesift.storage.paths import SharedPath
from tests.builders import make_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone enters DST in the test data; results must be unaffected."""
    settings = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options for the duration of one test."""
    original = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in reversed(original.items()):
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to two weeks of realistic traffic for a hundred or so subscribers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory containing the tables from `builders.make_dirty_tables`."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), psx_attrs=[])


@pytest.fixture
def output(spark, tmp_path) -> SharedPath:
    """Return an output path that does not exist yet."""
    return SharedPath(spark, str(tmp_path / "output"))
