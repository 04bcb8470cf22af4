"""Check that each query with an SQL definition returns the same result as that SQL."""

import pytest

from daypart.catalog import discover_queries
from daypart.definitions import read_query_sql
from tests.support import assert_matches_sql

QUERIES_WITH_DEFINITIONS = {
    name: query for name, query in discover_queries().items() if read_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    query = QUERIES_WITH_DEFINITIONS[name]
    assert_matches_sql(query(spark, data_dir), read_query_sql(query), data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition_on_large_table_code_paths(spark, odd_dir, name):
    query = QUERIES_WITH_DEFINITIONS[name]
    assert_matches_sql(query(spark, odd_dir), read_query_sql(query), odd_dir)
