"""Cluster assignment and statistics for sparse `features`, given a matrix of centres (one per row)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.vectors import sparse_indices, sparse_values
from postlens.models.batches import SparseBatch, sum_over_vectors


class ClusterStats(NamedTuple):
    """The count, mean and variance of the vectors assigned to each cluster."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def cost(self, centres: np.ndarray) -> float:
        """Return the sum of squared distances from each cluster's vectors to its given centre."""
        return float(
            self.sizes @ (self.spreads + ((self.means - centres) ** 2).sum(axis=1))
        )


def distance_matrix(batch: SparseBatch, centres: np.ndarray) -> np.ndarray:
    """Compute squared distances (vectors x centres). Runtime scales with the non-zero entries."""
    squared_norms = batch.row_sums(batch.values**2)
    distances = np.empty((batch.size, len(centres)))
    for cluster, centre in enumerate(centres):
        dot_products = batch.row_sums(batch.values * centre.take(batch.indices))
        # Round so that unit-norm centres tie exactly for a vector that shares no terms with them.
        distances[:, cluster] = (
            squared_norms - 2 * dot_products + (centre**2).sum().round(14)
        )
    return distances.clip(min=0)


def with_nearest_centre(
    vectors: DataFrame, centres: np.ndarray, updated_centres: np.ndarray | None = None
) -> DataFrame:
    """Add the nearest `cluster` (lowest index on ties) and the `squared_distance` to its centre.

    The UDF returns only these two values rather than a distance per centre. Both are null if there
    are no centres. If `updated_centres` is given, assignment still uses `centres`, but the distance
    is measured to the updated centre.
    """
    result_type = "struct<cluster: int, squared_distance: double>"

    @F.arrow_udf(result_type)
    def assign_cluster(indices: pa.Array, values: pa.Array) -> pa.Array:
        batch = SparseBatch.of(indices, values)
        distances = distance_matrix(batch, centres)
        clusters = distances.argmin(axis=1).astype(np.int32)
        if updated_centres is not None:
            distances = distance_matrix(batch, updated_centres)
        columns = [clusters, distances[np.arange(batch.size), clusters]]
        return pa.StructArray.from_arrays(columns, ["cluster", "squared_distance"])

    assignment = F.lit(None).cast(result_type)
    if len(centres):
        assignment = assign_cluster(
            sparse_indices("features"), sparse_values("features")
        )
    fields = {name: F.col("_nearest")[name] for name in ("cluster", "squared_distance")}
    return (
        vectors.withColumn("_nearest", assignment).withColumns(fields).drop("_nearest")
    )


def _sum_by_cluster(batch: SparseBatch, centres: np.ndarray) -> np.ndarray:
    """Return one row per cluster: the vector count, sum of squared norms and vector sum."""
    k, n_features = centres.shape
    clusters = distance_matrix(batch, centres).argmin(axis=1)
    entry_clusters = batch.per_entry(clusters)
    sum_squares = np.bincount(entry_clusters, batch.values**2, k)
    sums = np.bincount(
        entry_clusters * n_features + batch.indices, batch.values, k * n_features
    )
    return np.column_stack(
        [np.bincount(clusters, minlength=k), sum_squares, sums.reshape(k, n_features)]
    )


def _stats_from_totals(totals: np.ndarray, centres: np.ndarray) -> ClusterStats:
    sizes = totals[:, 0]
    averages = totals / totals[:, :1].clip(min=1)
    means = np.where(sizes[:, None] > 0, averages[:, 2:], centres)
    variances = (averages[:, 1] - (means**2).sum(axis=1)).clip(min=0)
    return ClusterStats(sizes.astype(np.int64), means, variances)


def compute_cluster_stats(
    vectors: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Assign vectors and compute cluster statistics for every set of centres in a single pass.

    An empty cluster uses its centre as its mean.
    """
    end_offsets = np.cumsum([len(centres) for centres in centre_sets])

    def compute_batch_totals(batch: SparseBatch) -> np.ndarray:
        return np.concatenate(
            [_sum_by_cluster(batch, centres) for centres in centre_sets]
        )

    totals = sum_over_vectors(
        vectors, compute_batch_totals, (end_offsets[-1], 2 + centre_sets[0].shape[1])
    )
    return list(
        map(_stats_from_totals, np.split(totals, end_offsets[:-1]), centre_sets)
    )
