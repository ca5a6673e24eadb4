"""Array expressions that treat null and empty arrays alike, with or without ANSI mode."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_length(values: Column | str) -> Column:
    """Return the array length, including nulls and duplicates, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def first_element(values: Column | str) -> Column:
    """Return the first element, or null for a null or empty array."""
    return F.get(values, 0)


def distinct_elements(values: Column | str) -> Column:
    """Return the distinct non-null elements."""
    return F.array_compact(F.array_distinct(values))


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def argmin(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the minimum."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def shannon_entropy(probabilities: Column | str) -> Column:
    """Compute the entropy of a probability array in nats, ignoring zeros."""
    positive_probs = F.filter(probabilities, lambda p: p > 0)
    return F.aggregate(
        positive_probs, F.lit(0.0), lambda acc, p: acc + p * F.log(1 / p)
    )


def select_and_filter(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Select an expensive expression and filter rows on its value, evaluating it only once.

    A plain filter would be pushed below the projection and evaluate the expression twice.
    """
    return F.explode(F.filter(F.array(value), condition))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
