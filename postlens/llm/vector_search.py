"""Exact top-k search by inner product, over M-trees that are built and searched in parallel."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.m_tree import ENTRY_COLUMNS, MTree, as_matrix, build_pages
from postlens.llm.rows import deduplicate_by_id
from postlens.operators.ranking import get_top_n_per_group
from postlens.sources.workspace import deliver, materialize

_PAGES = "m_tree_pages"
_RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))

# Number of queries that traverse a tree together. Each needs a queue with one slot per page.
_QUERY_BATCH_SIZE = 512

# Size of a row excluding its vector, measured in vector components.
_ROW_OVERHEAD = 8


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Returns null if any is null or non-finite."""

    def is_finite(x: Column) -> Column:
        return F.abs(x.cast("double")) < math.inf

    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(embedding, is_finite), scaled)


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_id(df, "vec_id", among=F.forall("vector", F.isnotnull))


def _hash_partition_id(n_partitions: int) -> Column:
    """Assign a partition by hashing the id, which also avoids skew from duplicate vectors."""
    return F.pmod(F.xxhash64("vec_id"), n_partitions)


def _partition_count(
    df: DataFrame, components_per_partition: int, row_overhead: int = _ROW_OVERHEAD
) -> int:
    (n_components,) = df.agg(F.sum(F.size("vector") + row_overhead)).first()
    return math.ceil((n_components or 1) / components_per_partition)


def _replicate_rows(df: DataFrame, partition_col: str, n_partitions: int) -> DataFrame:
    partition_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(n_partitions - 1))
    return df.withColumn(partition_col, F.explode(partition_ids))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index, stored as the pages of one M-tree per shard.

    Indexed rows and queries both have `vec_id` and an integer `vector`. Rows with a null id, vector
    or component are dropped, and the rest are deduplicated by id. Shorter vectors are treated as
    zero-padded. Other columns are ignored.
    """

    pages: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        rows_per_shard: int = 16_384,
        page_size: int = 32,
        folder: str | None = None,
    ) -> "VectorIndex":
        """Index all valid rows. An index built in a new `folder` can be reopened with `open`."""
        if page_size < 2:
            raise ValueError("A page must hold at least two entries.")

        def build_shard_pages(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            pages = build_pages(
                shard["vec_id"].to_numpy(), as_matrix(shard["vector"]), page_size
            )
            return pages.append_column(
                "shard", pa.repeat(shard["shard"][0], len(pages))
            )

        # Counting invalid rows too avoids reading the vectors and can only make shards smaller.
        n_shards = max(math.ceil(df.count() / rows_per_shard), 1)
        shards = (
            _clean_vectors(df)
            .withColumn("shard", _hash_partition_id(n_shards))
            .groupBy("shard")
        )
        pages = shards.applyInArrow(build_shard_pages, f"{ENTRY_COLUMNS}, shard bigint")
        return cls(deliver(pages, _PAGES, folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Open an index previously built in `folder`."""
        return cls(spark.read.parquet(f"{folder}/{_PAGES}"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_size: int = 2**23,
    ) -> DataFrame:
        """Return up to `k` top matches per query by inner product: query_id, rank, vec_id, score.

        Ties go to the smaller vec_id. Each task searches one group of shards (the `grove` column)
        for one block of queries and returns at most `k` rows per query. Groups and blocks are each
        limited to about `block_size` vector components, so neither side has to fit in memory. Each
        side is shuffled once per partition of the other, so partitions are as large as the limit
        allows while still keeping all cores busy.
        """

        def search_shard_group(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_trees(entries, query_block, k, skip_own_id), _RESULT_SCHEMA
            )

        queries = materialize(_clean_vectors(queries), "queries")
        n_blocks = _partition_count(
            queries, block_size, _ROW_OVERHEAD + k * len(_RESULT_SCHEMA)
        )
        n_cores = self.pages.sparkSession.sparkContext.defaultParallelism
        n_shards = 1 + (self.pages.agg(F.max("shard")).first()[0] or 0)
        n_groups = min(
            max(_partition_count(self.pages, block_size), n_cores // n_blocks), n_shards
        )

        shard_groups = self.pages.withColumn("grove", F.col("shard") % n_groups)
        shard_groups = _replicate_rows(shard_groups, "block", n_blocks)
        query_blocks = _replicate_rows(
            queries.withColumn("block", _hash_partition_id(n_blocks)), "grove", n_groups
        )
        cogrouped = shard_groups.groupBy("grove", "block").cogroup(
            query_blocks.groupBy("grove", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard_group, "query_id bigint, vec_id bigint, score bigint"
        )
        top_k = get_top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_k.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def _search_trees(
    entries: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Search the trees sequentially for each query batch, carrying the top-k results forward."""
    shards = pc.unique(entries["shard"])
    trees = [
        MTree(entries.filter(pc.equal(entries["shard"], shard))) for shard in shards
    ]
    for start in range(0, len(query_block) if trees else 0, _QUERY_BATCH_SIZE):
        queries = query_block.slice(start, _QUERY_BATCH_SIZE)
        top_k = None
        query_ids = queries["vec_id"].to_numpy()
        for tree in trees:
            vectors = as_matrix(queries["vector"], tree.vectors.shape[1])
            top_k = tree.search(vectors, k, query_ids if skip_own_id else None, top_k)
        result_query_ids = query_ids.repeat(top_k.filled.sum(axis=1))
        yield pa.record_batch(
            [result_query_ids, top_k.ids[top_k.filled], top_k.scores[top_k.filled]],
            _RESULT_SCHEMA,
        )
