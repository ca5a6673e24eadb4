"""A Parquet feed of active days, deduplicated by account and date."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.features import (
    build_monthly_bitmaps,
    day_bitmask,
    explode_monthly_bitmaps,
)
from postlens.sources.paths import find_paths, find_committed_folders
from postlens.sources.schemas import DATED_POSTS, to_ddl
from postlens.sources.workspace import create_local_dataframe

_KEY_COLUMNS = ["influencer_id", "month"]
_FEED_SCHEMA = f"{to_ddl(DATED_POSTS)}, arrival string, month date"
_SNAPSHOT_SCHEMA = "influencer_id bigint, days int, month date"


@dataclass(frozen=True)
class DayFeed:
    """Distinct (influencer_id, post_date) rows stored as Parquet under `path`. Single writer only.

    Each batch appends a folder containing only the days missing from the feed, so replays and
    partial writes are safe, and any Parquet reader can consume the feed.

    Deduplication does not require a full scan. Every `snapshot_every` batches, the feed is
    compacted under `snapshot_path` into one row per account and month. A batch reads the latest
    snapshot and the folders appended since, pruning both to the month partitions it touches.
    Older snapshots are obsolete. If no snapshot exists, the feed itself is read.
    """

    spark: SparkSession
    path: str
    snapshot_path: str
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Return all rows in the feed."""
        return self._scan(find_paths(self.spark, self.path)).select(*DATED_POSTS)

    def append(self, batch_id: int, posts: DataFrame) -> None:
        """Append unseen days from `posts`. Batch IDs must increase; the latest may be replayed."""
        if batch_id - self._newest_snapshot()[0] >= self.snapshot_every:
            _write(
                _combine(self.known_days()), f"{self.snapshot_path}/before", batch_id
            )
        bitmaps = build_monthly_bitmaps(posts)
        if find_paths(self.spark, self.path):
            months = posts.select(F.trunc("post_date", "month")).distinct().collect()
            existing = self.known_days().filter(
                F.col("month").isin([row[0] for row in months])
            )
            existing = _combine(existing.join(bitmaps, _KEY_COLUMNS, "left_semi")).toDF(
                *_KEY_COLUMNS, "known"
            )
            new_days = F.col("days").bitwiseAND(
                F.bitwise_not(F.coalesce("known", F.lit(0)))
            )
            bitmaps = bitmaps.join(existing, _KEY_COLUMNS, "left").withColumn(
                "days", new_days
            )
        _write(explode_monthly_bitmaps(bitmaps), f"{self.path}/arrival", batch_id)

    def known_days(self) -> DataFrame:
        """Return the feed as (influencer_id, month, days) bitmaps, possibly several per key."""
        snapshot_batch_id, snapshot_folder = self._newest_snapshot()
        batch_folders = find_paths(self.spark, f"{self.path}/arrival=*")
        recent = self._scan(
            [
                folder
                for folder in batch_folders
                if _parse_batch_id(folder) >= snapshot_batch_id
            ]
        )
        bitmaps = recent.select(*_KEY_COLUMNS, day_bitmask("post_date").alias("days"))
        if snapshot_folder:
            bitmaps = bitmaps.unionByName(
                self.spark.read.schema(_SNAPSHOT_SCHEMA).parquet(snapshot_folder)
            )
        return bitmaps

    def _newest_snapshot(self) -> tuple[int, str | None]:
        """Return the latest committed snapshot's end batch ID (exclusive) and folder."""
        for folder in reversed(
            find_paths(self.spark, f"{self.snapshot_path}/before=*")
        ):
            if find_committed_folders(self.spark, folder):
                return _parse_batch_id(folder), folder
        return 0, None

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], _FEED_SCHEMA)
        return (
            self.spark.read.schema(_FEED_SCHEMA)
            .option("basePath", self.path)
            .parquet(*folders)
        )


def _combine(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_KEY_COLUMNS).agg(F.bit_or("days").alias("days"))


def _write(df: DataFrame, prefix: str, batch_id: int) -> None:
    # Use a unique folder: reusing one would also commit pending files left by a killed write.
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy("month").parquet(f"{prefix}={batch_id:012d}-{uuid.uuid4().hex}")


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])
