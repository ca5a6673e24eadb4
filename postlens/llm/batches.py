"""Utilities for processing columns with NumPy in bounded-size slices."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Tool = TypeVar("Tool")

SLICE_SIZE = 4 * 2**20
SLICE_ROWS = 2048


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal keys, then `len(keys)`. `keys` must be non-empty."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and string offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices_by_offsets(
    offsets: np.ndarray, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices spanning about `SLICE_SIZE`, capped at `max_rows`. No value is split."""
    start, n_values = 0, len(offsets) - 1
    while start < n_values:
        end_by_size = int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE))
        end = min(end_by_size, start + max_rows, n_values)
        yield slice(start, end)
        start = end


def iter_slices(values: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Yield row slices sized by byte length for strings, or by element count for lists."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slices_by_offsets(
        lengths_to_offsets(length_func(values).fill_null(0).to_numpy()), max_rows
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Memoize `factory` so successive tasks on the same Python worker reuse its result.

    The cache is the worker's local copy of a broadcast variable, which Spark releases with the job.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    column: Column | str,
    result_type: str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply `function` to slices of a string or array column using an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, max_rows):
                yield function(values[row_slice])
                # Workers are reused across tasks and would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each filter or field.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `function` to batches of complete groups, sorted by the integer column `key`.

    Intended for many groups of bounded size, where one call per group would be too expensive.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield function(batch[:last_group_start])
        yield from map(function, pending)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
