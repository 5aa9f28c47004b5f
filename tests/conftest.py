"""Shared fixtures for the Spark session and sample data."""

import os

import pytest

from tests.building import table
from tests.odd_tables import write_edge_case_tables
from threadtone.operators import joins
from threadtone.session import build_session
from threadtone.warehouse.store import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with a half-hour offset and DST exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory with a few thousand realistic, dirty comments and responses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a data directory with a few hundred edge-case rows that still conform to the schemas."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small inputs: disable auto-broadcast joins and salt every duplicate join key."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_PROBE_RATIO", 1)
    monkeypatch.setattr(joins, "_ROWS_PER_SLICE", 1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
