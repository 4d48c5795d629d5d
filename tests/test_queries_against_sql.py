"""Tests that each query with a reference SQL implementation returns the same results as that SQL."""

import pytest

from tests.comparing import assert_matches_sql
from wheelsdown.plans import all_queries, reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if reference_sql(query)
}


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), reference_sql(query), data_dir)
