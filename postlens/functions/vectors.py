"""SQL expressions for accessing sparse ML vectors without converting them to dense."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_indices(vector: Column | str) -> Column:
    """Return the stored indices of a sparse vector in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def sparse_values(vector: Column | str) -> Column:
    """Return the stored values of a sparse vector in index order."""
    return F.unwrap_udt(vector)["values"]


def is_nonzero(vector: Column | str) -> Column:
    """Return whether a non-negative vector contains any positive value."""
    return F.coalesce(F.array_max(sparse_values(vector)) > 0, F.lit(False))
