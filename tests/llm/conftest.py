"""Shared vocabulary and corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS
from threadtone.llm.vocabularies import (
    BYTE_LEVEL_JSON,
    BYTE_LEVEL_RANKS,
    PIECE_MODEL,
    load_vocabulary,
)
from threadtone.sources.tables import table_path


@pytest.fixture(scope="session")
def byte_level():
    return load_vocabulary(BYTE_LEVEL_RANKS)


@pytest.fixture(scope="session")
def byte_level_with_specials():
    return load_vocabulary(BYTE_LEVEL_JSON)


@pytest.fixture(scope="session")
def pieces():
    return load_vocabulary(PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return ``(doc_id, text)`` pairs from the sample data."""
    table = pq.read_table(table_path(sample_dir, "documents"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(params=["sample and odd", "empty"])
def rows(request, sample_rows):
    """Return either the sample and edge-case documents, with large-table code paths forced, or an empty corpus."""
    if request.param == "empty":
        return []
    request.getfixturevalue("as_if_large")
    return sample_rows + EDGE_CASE_ROWS
