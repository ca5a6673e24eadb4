"""Predefined queries that use the default settings.

Every public function in these modules takes a SparkSession and the input data directory, and
returns a DataFrame. Where a result can be expressed exactly in SQL, a `<NAME>_SQL` constant next to
the function holds the equivalent DuckDB query, and the tests check that their results match.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.queries import (
    audience,
    clustering,
    inputs,
    prediction,
    streams,
    text,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in (inputs, audience, prediction, text, clustering, topics, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
