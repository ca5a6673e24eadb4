"""NumPy batches of sparse vectors, used on executors for operations with no Spark built-in."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.vectors import sparse_indices, sparse_values


class SparseBatch(NamedTuple):
    """Sparse vectors stored as concatenated indices and values, with an entry count per vector."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.ListArray, values: pa.ListArray) -> "SparseBatch":
        """Create a batch from Arrow list columns of sparse vector indices and values."""
        flat_indices = indices.flatten().to_numpy().astype(np.intp)
        return cls(
            indices.value_lengths().to_numpy(),
            flat_indices,
            values.flatten().to_numpy(),
        )

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.lengths)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-vector value for all of that vector's entries, along the last axis."""
        return row_values.repeat(self.lengths, axis=-1)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the per-entry values within each vector, along the last axis."""
        non_empty = self.lengths > 0
        offsets = self.lengths.cumsum() - self.lengths
        sums = np.zeros((*entry_values.shape[:-1], self.size))
        sums[..., non_empty] = np.add.reduceat(
            entry_values, offsets[non_empty], axis=-1
        )
        return sums


def sum_over_vectors(
    vectors: DataFrame,
    batch_fn: Callable[[SparseBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the model-sized matrices that `batch_fn` returns for all batches of sparse `features`.

    Each task emits one partial sum, and these are aggregated in a shuffle keyed by matrix cell, so
    the data collected to the driver does not grow with the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(SparseBatch.of(*batch.columns))
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    entries = vectors.select(sparse_indices("features"), sparse_values("features"))
    partial_sums = entries.toDF("indices", "values").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
