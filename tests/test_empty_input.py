"""Check that jobs which trigger actions, iterate or train models handle empty input tables."""

import shutil

import pytest

from tests.building import append_table_file
from threadtone.catalog import QUERIES
from threadtone.sources.tables import SCHEMAS, table_path

EAGER_PACKAGES = ("plans", "warehouse", "streaming", "graphs", "learning")
EAGER_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in EAGER_PACKAGES
]


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    """Create a data directory with empty tables and the sample sentiment model."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS.keys() - {"sentiment_model"}:
        append_table_file(data_dir, name, [])
    shutil.copy(table_path(sample_dir, "sentiment_model"), data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", EAGER_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
