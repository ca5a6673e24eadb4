"""Verify matches in candidate groups of any size using exact Jaccard similarity.

Documents are compared pairwise in *tiles* of bounded size, and each tile emits only a spanning
forest of its matches. Most groups fit in one tile. Larger groups go through four exact steps:

1. Prune by slack. Shingles unique to a document lower its similarity to every other member. Its
   *slack* is the difference budget left after subtracting them, and two documents can only match
   if their slacks sum to at least zero. This rules out pages that only share a template.
2. Split the group into blocks and compare each with the pivot and the member with the most slack.
   Members connected to the pivot are *resolved* (the `settled` column). This handles large
   clusters of near-duplicates.
3. Regroup the *unresolved* members (`open` in column names). Resolved documents consist mostly of
   the pivot's shingles, so an unresolved one with too few of those cannot match any of them. If
   both sets are large, the unresolved members form a new group. This separates similar clusters.
4. Compare the remaining candidates, pairing each block with every other block that could contain
   a match. This is the only superlinear step.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.draws import seeded_hash
from postlens.llm.batches import map_groups, run_offsets
from postlens.llm.components import min_component_ids
from postlens.llm.shingles import ShingleSets, count_exclusive_shingles
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize

# A document uses one slot in a block, plus one for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 2000

# Unresolved members get a new pivot if both they and the resolved members fill this many blocks and
# the previous pivot resolved at least this fraction. Otherwise, comparing their blocks is cheaper.
_BLOCKS_TO_REGROUP = 4
_REGROUP_FRACTION = 1 / 32


@dataclass(frozen=True)
class JaccardVerifier:
    """Checks `width`-word shingle sets against a Jaccard `threshold` in blocks of `block_size`."""

    threshold: Fraction
    width: int
    block_size: int

    def links(self, groups: DataFrame, docs: DataFrame) -> DataFrame:
        """Return verified (doc_id, root) edges spanning the connected components of each group.

        `groups` has pivot, doc_id and n_shingles; `docs` has doc_id and text.
        """
        texts = materialize(_lookup_member_texts(groups, docs), "candidate_texts")
        results = []
        while groups is not None:
            large_groups = groups.groupBy("pivot").agg(
                self._n_blocks(F.lit(True)).alias("n_blocks")
            )
            large_groups = materialize(
                large_groups.filter(F.col("n_blocks") > 1), "large_groups"
            )
            small_groups = lookup_join(groups, large_groups, "pivot", "left_anti")
            results.append(
                self._compare(small_groups.withColumn("tile", F.lit(0)), texts)
            )
            if large_groups.isEmpty():
                break
            members = self._with_slack(
                lookup_join(groups, large_groups, "pivot"), texts
            )
            first_pass = materialize(
                self._compare(self._first_tiles(members), texts), "compared"
            )
            members = self._with_states(members, first_pass)
            unfinished = self._unfinished_groups(members)
            members = lookup_join(members, unfinished, "pivot")
            results += [
                first_pass,
                self._compare(self._remaining_tiles(members), texts),
            ]
            groups = (
                None
                if unfinished.dropna(subset="heir").isEmpty()
                else _regroup_unresolved(members)
            )
        return reduce(DataFrame.union, results).select("doc_id", "root")

    def _with_slack(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Add `slack`, the difference budget left after subtracting a member's exclusive shingles.

        At threshold t, matching sets differ in at most (1 - t) / (1 + t) of their combined size.
        """
        exclusive_counts = count_exclusive_shingles(
            _lookup_member_texts(members, texts), self.width
        )
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        used_budget = (denominator + numerator) * F.coalesce("n_private", F.lit(0))
        members = members.join(exclusive_counts, "doc_id", "left")
        slack = (denominator - numerator) * F.col("n_shingles") - used_budget
        return materialize(
            members.withColumn("slack", slack).drop("n_private"), "members"
        )

    def _first_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each viable member to one tile, and the pivot and max-slack member to all."""
        max_slack = members.groupBy("pivot").agg(
            F.max(F.struct("slack", "doc_id")).alias("loosest")
        )
        is_replicated = F.col("doc_id").isin(F.col("pivot"), F.col("loosest.doc_id"))
        tiles = F.when(is_replicated, _index_sequence(F.col("n_blocks")))
        tiles = tiles.otherwise(F.array(_hash_block_id(F.col("n_blocks"))))
        is_viable = is_replicated | (F.col("slack") + F.col("loosest.slack") >= 0)
        candidates = lookup_join(members, max_slack, "pivot").filter(is_viable)
        return candidates.withColumn("tile", F.explode(tiles))

    def _with_states(self, members: DataFrame, first_pass: DataFrame) -> DataFrame:
        """Add the `settled` flag and the pruning bounds `supply` and `demand`.

        A member can only match another if its `supply` is at least the other's `demand`. Their
        intersection is bounded by one member's overlap with the pivot plus the other's shingles
        that are neither exclusive nor in the pivot.
        """
        states = first_pass.groupBy("pivot", "doc_id").agg(
            F.bool_or("settled").alias("settled"), F.max("n_common").alias("n_common")
        )
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        required_overlap = numerator * F.col("n_shingles")
        overlap_margin = (denominator + numerator) * F.col(
            "n_common"
        ) - required_overlap
        bounds = {
            "supply": overlap_margin,
            "demand": F.least(overlap_margin - F.col("slack"), required_overlap),
        }
        members = members.join(states, ["pivot", "doc_id"]).withColumns(bounds)
        return materialize(members.drop("n_common"), "member_states")

    def _unfinished_groups(self, members: DataFrame) -> DataFrame:
        """Return min/max bounds and the next pivot (`heir`), if any, for each unresolved group."""
        resolved = F.col("settled")
        pivot_hash = seeded_hash("doc_id", 0, "next pivot")
        n_blocks = F.least(self._n_blocks(resolved), self._n_blocks(~resolved))
        resolved_fraction = F.count_if(resolved) / F.count("*")
        should_regroup = (n_blocks >= _BLOCKS_TO_REGROUP) & (
            resolved_fraction >= _REGROUP_FRACTION
        )
        groups = members.groupBy("pivot").agg(
            F.max(F.when(~resolved, F.col("slack"))).alias("open_slack"),
            F.max(F.when(~resolved, F.col("supply"))).alias("open_supply"),
            F.min(F.when(resolved, F.col("demand"))).alias("settled_demand"),
            F.when(
                should_regroup, F.max_by("doc_id", F.when(~resolved, pivot_hash))
            ).alias("heir"),
        )
        return materialize(groups.dropna(subset="open_slack"), "unfinished_groups")

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Create one tile for each pairing of an unresolved block with another block.

        If the group has a next pivot, unresolved blocks are only paired with resolved blocks.
        """
        resolved = F.col("settled")
        n_unresolved = F.col("n_open")
        n_resolved = F.col("n_settled")
        is_last_pass = F.col("heir").isNull()
        has_slack = F.col("slack") + F.col("open_slack") >= 0
        is_viable = F.when(
            resolved, has_slack & (F.col("demand") <= F.col("open_supply"))
        )
        is_viable = is_viable.otherwise(
            is_last_pass | (F.col("supply") >= F.col("settled_demand"))
        )
        members = members.filter(is_viable)
        block_counts = members.groupBy("pivot").agg(
            self._n_blocks(~resolved).alias("n_open"),
            F.greatest(self._n_blocks(resolved), F.lit(1)).alias("n_settled"),
        )
        members = lookup_join(members, materialize(block_counts, "blocks"), "pivot")
        block_id = F.when(
            resolved, n_unresolved + _hash_block_id(n_resolved)
        ).otherwise(_hash_block_id(n_unresolved))
        other_blocks = _index_sequence(
            F.when(resolved, n_unresolved).otherwise(n_unresolved + n_resolved)
        )
        should_compare = F.when(
            resolved | is_last_pass, F.col("other") != block_id
        ).otherwise(F.col("other") >= n_unresolved)
        assignments = members.withColumn("other", F.explode(other_blocks)).filter(
            should_compare
        )
        return assignments.withColumn(
            "tile",
            F.greatest(block_id, "other") * n_unresolved + F.least(block_id, "other"),
        )

    def _n_blocks(self, condition: Column) -> Column:
        slots = F.when(condition, 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT))
        return F.least(F.ceil(F.sum(slots) / self.block_size), F.count(slots))

    def _compare(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute the component `root` of each (pivot, tile, doc_id) row within its tile.

        In tiles that contain the pivot, `settled` marks documents connected to it and `n_common`
        counts the shingles shared with it.
        """
        tile = F.xxhash64("pivot", "tile").alias("tile")
        tile_texts = lookup_join(
            texts, assignments.select(tile, "pivot", "doc_id"), "doc_id"
        )
        schema = (
            "pivot bigint, doc_id bigint, root bigint, settled boolean, n_common bigint"
        )
        return map_groups(tile_texts, "tile", self._compare_tiles, schema)

    def _compare_tiles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["doc_id"].to_numpy()
        pivots = batch["pivot"].to_numpy()
        roots = ids.copy()
        resolved = np.zeros(len(ids), bool)
        n_common = np.zeros_like(ids)
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            tile = slice(start, end)
            sets = ShingleSets.of(batch["text"][tile], self.width)
            intersection = sets.intersections()
            union = np.add.outer(sets.sizes, sets.sizes) - intersection
            is_match = (
                self.threshold.denominator * intersection
                >= self.threshold.numerator * union
            )
            roots[tile] = min_component_ids(ids[tile], *np.nonzero(is_match))
            is_pivot = ids[tile] == pivots[tile]
            resolved[tile] = np.isin(roots[tile], roots[tile][is_pivot])
            n_common[tile] = intersection[is_pivot].max(axis=0, initial=0)
        states = {"root": roots, "settled": resolved, "n_common": n_common}
        return pa.record_batch({"pivot": pivots, "doc_id": ids, **states})


def _regroup_unresolved(members: DataFrame) -> DataFrame:
    """Assign unresolved members to their next pivot.

    Overlapping groups tend to select the same pivot, which merges them.
    """
    unresolved = members.filter(~F.col("settled") & F.col("heir").isNotNull())
    groups = unresolved.select(F.col("heir").alias("pivot"), "doc_id", "n_shingles")
    return materialize(groups.distinct(), "candidate_groups")


def _lookup_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    return lookup_join(docs, members.select("doc_id"), "doc_id", "left_semi")


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _index_sequence(limit: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), limit - 1)
