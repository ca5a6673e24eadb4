"""A persistent table of per-key aggregates that merges each batch ID exactly once.

Parquet tables do not support MERGE, so upserts are implemented by unioning and aggregating batches.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from postlens.sources.paths import find_committed_folders
from postlens.sources.schemas import Schema, to_ddl
from postlens.sources.workspace import create_local_dataframe

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Part(NamedTuple):
    batch: int
    kind: str
    path: str


@dataclass(frozen=True)
class SummaryTable:
    """Per-key sums, minima and maxima stored as Parquet under `path`. Single writer only.

    `measures` maps each value column to the aggregate function that merges its partial results;
    the remaining columns of `schema` form the key. Each batch writes a folder with only the changed
    keys, so its cost scales with the batch rather than the table. Every `snapshot_every`-th batch
    writes a full snapshot instead, which bounds read amplification. Earlier folders become obsolete
    once that batch can no longer be rewritten by `redo_last`.

    A folder is committed once Spark writes its `_SUCCESS` marker. Files are immutable, so an
    interruption always leaves the table as of the last committed batch.
    """

    spark: SparkSession
    path: str
    schema: Schema
    measures: Mapping[str, Callable[[str], Column]]
    snapshot_every: int = 8

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((part.batch for part in self._live_parts()), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Return one row per key, using only batches with IDs below `before` if it is set."""
        parts = self._live_parts(before)
        df = self._scan(parts)
        return self._combine(df) if len(parts) > 1 else df

    def merge(self, batch_id: int, changes: DataFrame) -> bool:
        """Upsert `changes`, which must have one row per key.

        Batch IDs must increase. An ID at or below the latest committed one is treated as a replay:
        nothing is written, and the method returns False.
        """
        parts = self._live_parts()
        if parts and batch_id <= parts[-1].batch:
            return False
        kind = _CHANGES
        df = changes.to(self._scan([]).schema)
        if 1 + sum(part.kind == _CHANGES for part in parts) >= self.snapshot_every:
            kind = _SNAPSHOT
            df = self._combine(self._scan(parts).unionByName(df))
        self._write(batch_id, kind, df)
        return True

    def redo_last(self, changes: DataFrame) -> None:
        """Replace the latest batch's changes with `changes`."""
        batch_id = self.last_batch()
        previous = self._scan(self._live_parts(before=batch_id))
        self._write(
            batch_id,
            _SNAPSHOT,
            self._combine(previous.union(changes.to(previous.schema))),
        )

    def _write(self, batch_id: int, kind: str, df: DataFrame) -> None:
        # The version number makes a rewritten batch sort after its earlier versions.
        version = len(
            find_committed_folders(self.spark, f"{self.path}/{batch_id:012d}-*-*")
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{batch_id:012d}-{kind}-v{version:06d}.{uuid.uuid4().hex}"
        )

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the latest snapshot, if any, and the batches committed after it."""
        parts: dict[int, _Part] = {}
        for folder in find_committed_folders(self.spark, f"{self.path}/*-*-*"):
            batch_id, kind, _ = folder.rpartition("/")[2].split("-")
            if before is not None and int(batch_id) >= before:
                break
            if kind == _SNAPSHOT:
                parts.clear()
            parts[int(batch_id)] = _Part(int(batch_id), kind, folder)
        return list(parts.values())

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_local_dataframe(self.spark, [], to_ddl(self.schema))
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(part.path for part in parts)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        key_columns = [column for column in self.schema if column not in self.measures]
        aggregations = [
            agg_func(column).cast(self.schema[column]).alias(column)
            for column, agg_func in self.measures.items()
        ]
        return df.groupBy(*key_columns).agg(*aggregations).select(*self.schema)
