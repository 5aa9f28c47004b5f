"""Compare each query that has a SQL equivalent against its reference statement in DuckDB."""

import pytest

from tests.comparing import assert_same_rows, run_reference_query
from threadtone.catalog import QUERIES
from threadtone.operators import word_list
from threadtone.sql_statements import statement_names

QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_reference_query(data_dir, name)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["label_sentiment", "context_label_flips", "aspect_sentiment"]
)
def test_query_matches_reference_sql_when_word_list_is_too_large_to_inline(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(word_list, "MAX_INLINE_VALUES", 0)
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_query(odd_dir, name))
