"""Test that every analysis is documented and returns its documented schema, even on empty input."""

import re
from pathlib import Path

from postlens.queries import Query, all_queries
from postlens.session import map_concurrently

CATALOGUE = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text()
DOCUMENTED_COLUMNS = {
    name: " ".join(columns.split())
    for name, columns in re.findall(
        r"### (\w+)\n\n(?:.+\n)+\n((?: {4}.+\n)+)", CATALOGUE
    )
}


def test_catalogue_lists_all_analyses_in_order():
    assert list(DOCUMENTED_COLUMNS) == list(all_queries())


def test_output_schemas_match_catalogue(spark, empty):
    def get_output_schema(query: Query) -> str:
        result = query(spark, empty.dir)
        result.collect()
        return ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)

    queries = all_queries()
    schemas = map_concurrently(
        spark, get_output_schema, queries.values(), max_workers=4
    )
    assert dict(zip(queries, schemas, strict=True)) == DOCUMENTED_COLUMNS
