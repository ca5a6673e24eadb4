"""Exact deduplication against a persistent index of previously seen texts."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.rows import deduplicate_by_id, exclude_ids
from postlens.operators.joins import lookup_join
from postlens.sources.paths import find_paths, qualify_path
from postlens.sources.workspace import materialize

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of `text` after collapsing ASCII whitespace. Null is treated as empty."""
    normalised = F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_SPACE, " ")
    return F.unhex(F.sha2(normalised, 256))


class DigestIndex:
    """An index with one (digest, keep_id) row per distinct text, bucketed and sorted by digest.

    Lookups use sort-merge joins that shuffle only the incoming digests, regardless of index size.
    The index is stored in `folder` and needs no persistent catalog: any later session can open it
    by path. Concurrent writers are not supported.

    A new index has `n_buckets` buckets, defaulting to the session's shuffle partition count. An
    existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        existing_paths = find_paths(spark, f"{folder}/buckets-*")
        if existing_paths:
            n_buckets = int(existing_paths[0].rpartition("-")[2])
        self.spark = spark
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        location = qualify_path(spark, f"{folder}/buckets-{self.n_buckets}")
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS
            LOCATION {{location}}""",
            location=unquote(location),
        )
        spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        return self.spark.table(self.table).hint("merge")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return self._by_bucket(df).join(self.entries(), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in `docs` (doc_id, text) and report whether each document is kept.

        Returns doc_id, keep_id, group_size (the number of documents in this batch with that text),
        kept and text_sha256. Among duplicates, the previously indexed document is kept; within a
        batch, the smallest doc_id is kept. Null and empty texts are treated as equal. Rows with a
        null doc_id are ignored, rows sharing a doc_id count as one document, and other columns are
        ignored. The operation is idempotent: retrying a batch, e.g. after a failure, returns the
        same result and leaves the index unchanged.
        """
        return self._add(deduplicate_by_id(docs.select("doc_id", "text")))

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Like `add`, but return the deduplicated documents with their original columns."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(docs, self._add(docs).filter(~F.col("kept")))

    def absorb(self, other: "DigestIndex") -> None:
        """Merge missing entries from `other` into this index, leaving `other` unchanged.

        Every batch adds a file to each bucket. Merging into a new index compacts these to one file
        per bucket and allows a higher bucket count. The operation is idempotent.
        """
        self.unseen(self.spark.table(other.table)).write.insertInto(self.table)

    def _add(self, docs: DataFrame) -> DataFrame:
        digests = docs.select(
            F.col("doc_id").cast("bigint"), text_digest("text").alias("digest")
        )
        digests = materialize(digests, "digests")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
        )
        groups = materialize(groups, "digest_groups")
        self.unseen(groups.select("digest", "first_id")).write.insertInto(self.table)

        # Most texts are new and unique, so only duplicates need a per-document lookup.
        duplicates = (
            self._by_bucket(groups)
            .join(self.entries(), "digest")
            .filter((F.col("group_size") > 1) | (F.col("keep_id") != F.col("first_id")))
        )
        duplicates = materialize(duplicates.drop("first_id"), "copied_digests")
        keep_id = F.coalesce("keep_id", "doc_id")
        return lookup_join(digests, duplicates, "digest", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")
