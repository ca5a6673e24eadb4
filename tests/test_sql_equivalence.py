"""Check that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

import inspect

import pytest

from postlens.queries import all_queries
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
@pytest.mark.parametrize("inputs", ["odd", "small", "empty"])
def test_query_matches_reference_sql(spark, request, inputs, name):
    tables = request.getfixturevalue(inputs)
    assert_matches_sql(
        all_queries()[name](spark, tables.dir), SQL_BY_QUERY[name], tables
    )
