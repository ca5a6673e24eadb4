"""Generate near-duplicate candidate groups with a forest of chosen-path trees.

Each tree node selects MinHash positions by hashing its own ID, then partitions its documents into
child nodes by their MinHash tokens at those positions. Two documents match on a token with
probability equal to their Jaccard similarity. Documents in small nodes are compared pairwise;
large nodes are split again.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.draws import seeded_hash, uniform_hash
from postlens.llm.batches import map_groups
from postlens.llm.components import min_component_ids
from postlens.llm.shingles import (
    N_MINHASHES,
    SKETCH_COLLISION_PROBABILITY,
    count_sketch_matches,
    sketch_words,
)
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize

_MAX_TREES = 10_000

# Sample fraction for skew detection. A first-level node that exceeds the leaf size in the sample
# alone is not shuffled to a single task.
_PROBE_SHARE = 0.1


def _match_count_probabilities(match_prob: float) -> list[float]:
    """Return the binomial probabilities of 0, 1, ..., N_MINHASHES matching MinHashes."""
    n = N_MINHASHES
    return [
        math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
        for k in range(n + 1)
    ]


@dataclass(frozen=True)
class ChosenPathConfig:
    """Tree parameters and the target recall that determines the number of trees.

    `recall` is guaranteed for the worst case: a pair exactly at the threshold that traverses all
    `levels`. Recall is much higher for more similar pairs and for the vast majority that reach a
    leaf earlier.
    """

    recall: float = 0.9999
    levels: int = 3
    tokens_per_level: int = 2
    leaf_size: int = 256
    seed: int = 0

    def n_trees(self, similarity: float) -> int:
        """Return the minimum tree count that uses at most half of the false-negative budget."""
        depth = self.levels * self.tokens_per_level
        match_probs = _match_count_probabilities(similarity)
        split_probs = [
            1 - (n_matches / N_MINHASHES) ** depth
            for n_matches in range(len(match_probs))
        ]
        for n in range(1, _MAX_TREES):
            miss_prob = sum(
                p_match * p_split**n
                for p_match, p_split in zip(match_probs, split_probs, strict=True)
            )
            if miss_prob <= (1 - self.recall) / 2:
                return n
        raise ValueError(
            f"A similarity of {similarity} needs shallower trees or a lower recall."
        )

    def min_agreement(self, similarity: float) -> int:
        """Return the highest sketch match threshold within half of the false-negative budget."""
        match_probs = _match_count_probabilities(
            similarity + (1 - similarity) * SKETCH_COLLISION_PROBABILITY
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(match_probs))


def candidate_groups(
    signatures: DataFrame, similarity: float, forest: ChosenPathConfig
) -> DataFrame:
    """Return (pivot, doc_id, n_shingles) rows in which similar documents share a pivot.

    The `clump` column identifies a cluster: either a connected component of sketch matches in a
    leaf, or an entire node that is still large at the last level. Different trees produce largely
    the same clusters, so clusters are merged first by minimum ID and then by their most central
    member, the pivot. A document's centrality is the sum of its cluster sizes across all trees.
    """
    paths = _compute_paths(signatures, forest.n_trees(similarity), forest)
    clusters = _find_candidate_groups(paths, signatures, similarity, forest)
    by_document = clusters.groupBy("doc_id", "n_shingles").agg(
        F.collect_set("clump").alias("clumps"), F.sum("company").alias("centrality")
    )
    members = materialize(by_document, "clumps").withColumn(
        "clump", F.explode("clumps")
    )
    most_central = F.max_by("doc_id", F.struct("centrality", "doc_id"))
    pivots = materialize(
        members.groupBy("clump").agg(most_central.alias("pivot")), "pivots"
    )
    groups = lookup_join(members, pivots, "clump").select(
        "pivot", "doc_id", "n_shingles"
    )
    return materialize(groups.distinct(), "candidate_groups")


def _compute_paths(
    signatures: DataFrame, n_trees: int, forest: ChosenPathConfig
) -> DataFrame:
    """Return one row per document and tree, with the document's node ID at each level.

    A path depends only on its own document, so signatures do not need to be shuffled.
    """
    rows = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(n_trees)))
    )
    parent = seeded_hash("tree", forest.seed, "chosen path")
    for level in range(forest.levels):
        positions = (
            F.xxhash64(parent, F.lit(i)) for i in range(forest.tokens_per_level)
        )
        tokens = (
            F.get("minhashes", F.pmod(pos, N_MINHASHES).cast("int"))
            for pos in positions
        )
        rows = rows.withColumn(f"node_{level}", F.xxhash64(parent, *tokens))
        parent = F.col(f"node_{level}")
    return rows.drop("minhashes", "sketch", "digest", "tree")


def _find_candidate_groups(
    rows: DataFrame, signatures: DataFrame, similarity: float, forest: ChosenPathConfig
) -> DataFrame:
    """Return (clump, doc_id, n_shingles, company) rows; `clump` is the cluster's minimum doc_id."""
    leaves = []
    for level in range(forest.levels):
        rows = rows.drop("node").withColumnRenamed(f"node_{level}", "node")
        leaf_rows, large_nodes = (
            _split_level(rows, forest) if level else _split_first_level(rows, forest)
        )
        leaves.append(leaf_rows)
        if large_nodes.isEmpty():
            return _group_leaf_candidates(leaves, signatures, similarity, forest)
        rows = materialize(
            lookup_join(rows, large_nodes, "node", "left_semi"), "branching"
        )

    sizes = rows.groupBy("node").agg(
        F.min("doc_id").alias("clump"), F.count("*").alias("company")
    )
    node_clusters = lookup_join(rows, materialize(sizes, "last_nodes"), "node")
    leaf_clusters = _group_leaf_candidates(leaves, signatures, similarity, forest)
    return leaf_clusters.union(node_clusters.select(leaf_clusters.columns))


def _split_level(
    rows: DataFrame, forest: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents in non-singleton leaves and the IDs of the large nodes."""
    large_nodes = _find_large_nodes(rows, forest)
    return (
        _with_company(lookup_join(rows, large_nodes, "node", "left_anti")),
        large_nodes,
    )


def _split_first_level(
    rows: DataFrame, forest: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Split like `_split_level`, but shuffle the full input once instead of twice.

    Sampling filters out skewed nodes that could overload a task, leaving none much larger than ten
    times the leaf size. The remaining nodes are counted exactly after the shuffle, so the sample
    only affects where a large node is detected, never whether it is.
    """
    is_sampled = uniform_hash("doc_id", forest.seed, "large nodes") < _PROBE_SHARE
    skewed_nodes = _find_large_nodes(rows.filter(is_sampled), forest)
    members = materialize(
        _with_company(lookup_join(rows, skewed_nodes, "node", "left_anti")), "nodes"
    )
    is_small = F.col("company") <= forest.leaf_size
    return members.filter(is_small), skewed_nodes.union(
        _find_large_nodes(members.filter(~is_small), forest)
    )


def _find_large_nodes(rows: DataFrame, forest: ChosenPathConfig) -> DataFrame:
    large_nodes = rows.groupBy("node").count().filter(F.col("count") > forest.leaf_size)
    return materialize(large_nodes.select("node"), "large_nodes")


def _with_company(rows: DataFrame) -> DataFrame:
    """Drop singleton nodes and add `company` (node size) and `leaf` (hash of its document IDs)."""
    node_window = Window.partitionBy("node")
    members = rows.select(
        "node", "doc_id", F.count("*").over(node_window).alias("company")
    )
    non_singletons = members.filter(F.col("company") > 1)
    return non_singletons.withColumn(
        "leaf", F.bit_xor(F.xxhash64("doc_id")).over(node_window)
    )


def _group_leaf_candidates(
    leaves: list[DataFrame],
    signatures: DataFrame,
    similarity: float,
    forest: ChosenPathConfig,
) -> DataFrame:
    """Cluster leaf members by their sketches. A leaf shared by several trees is compared once."""
    members = reduce(DataFrame.union, leaves).groupBy("leaf", "doc_id")
    members = members.agg(F.count("*").alias("n_trees"))
    min_agreement = forest.min_agreement(similarity)
    return map_groups(
        members.join(signatures.select("doc_id", "n_shingles", "sketch"), "doc_id"),
        "leaf",
        lambda batch: _compare_leaves(batch, similarity, min_agreement),
        "clump bigint, doc_id bigint, n_shingles bigint, company bigint",
    )


def _compare_leaves(
    batch: pa.RecordBatch, similarity: float, min_agreement: int
) -> pa.RecordBatch:
    """Cluster the documents in each leaf by comparing shingle counts and sketches pairwise."""
    leaf_ids, ids, sizes = (
        batch[name].to_numpy() for name in ("leaf", "doc_id", "n_shingles")
    )
    sketches = sketch_words(batch["sketch"])
    rows = np.arange(len(ids))
    leaf_ends = leaf_ids.searchsorted(leaf_ids, side="right")
    pairs = []
    for offset in count(1):
        rows = rows[rows + offset < leaf_ends[rows]]
        matches = rows[
            count_sketch_matches(sketches[rows], sketches[rows + offset])
            >= min_agreement
        ]
        pairs.append((matches, matches + offset))
        if not len(rows):
            break
    pairs = np.hstack(pairs)
    smaller, larger = np.sort(sizes[pairs], axis=0)
    roots = min_component_ids(
        np.arange(len(ids)), *pairs[:, smaller + 1 > similarity * larger]
    )
    cluster_sizes = np.bincount(roots)[roots]
    cluster_ids = ids.copy()
    np.minimum.at(cluster_ids, roots, ids)
    weighted_sizes = cluster_sizes * batch["n_trees"].to_numpy()
    columns = {
        "clump": cluster_ids[roots],
        "doc_id": ids,
        "n_shingles": sizes,
        "company": weighted_sizes,
    }
    return pa.record_batch(columns).filter(cluster_sizes > 1)
