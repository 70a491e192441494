"""Test every deterministic query against plain SQL or a brute-force implementation."""

import pytest

from tests.support import plain_files
from tests.support.compare import assert_matches_sql, assert_same_rows
from tickerlake.registry import discover_queries
from tickerlake.statements import plain_sql

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if plain_sql(query)]
)
def test_query_matches_plain_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(plain_files, name)]
)
def test_file_job_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(plain_files, name)(data_dir))
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
