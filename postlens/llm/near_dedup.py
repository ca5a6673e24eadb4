"""Near-duplicate detection using connected components of a word-shingle similarity graph."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.chosen_path import ChosenPathConfig, candidate_groups
from postlens.llm.components import connected_components
from postlens.llm.confirmation import JaccardVerifier
from postlens.llm.rows import deduplicate_by_id, exclude_ids
from postlens.llm.shingles import compute_signatures
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose `width`-word shingle sets meet the Jaccard `similarity` threshold.

    Documents with identical sets are deduplicated first. `forest` configures candidate generation,
    and every edge is verified against the full sets, so there are no false positives. Candidate
    groups are compared in blocks of about `block_size` documents, and each task emits only a
    spanning forest of its edges.

    A text with fewer than `width` words has one shingle. A text that is null or has no words has
    no shingles and is never matched. Rows with a null doc_id are dropped, the rest are
    deduplicated by doc_id, and other columns are ignored.
    """

    similarity: float = 0.8
    width: int = 5
    forest: ChosenPathConfig = ChosenPathConfig()
    block_size: int = 512

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id (lowest connected id) and kept per document."""
        return self._components(deduplicate_by_id(docs.select("doc_id", "text")))

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the lowest id in each component, preserving its columns."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(docs, self._components(docs).filter(~F.col("kept")))

    def _components(self, docs: DataFrame) -> DataFrame:
        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        signatures = materialize(
            compute_signatures(docs, self.width, self.forest.seed), "signatures"
        )
        has_words = F.col("n_shingles") > 0
        duplicate_sets = (
            signatures.filter(has_words)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_docs"))
            .filter(F.col("n_docs") > 1)
        )
        duplicate_sets = materialize(duplicate_sets.drop("n_docs"), "equal_sets")
        signatures = lookup_join(signatures, duplicate_sets, "digest", "left")
        signatures = signatures.withColumn("node", F.coalesce("node", "doc_id"))

        distinct = signatures.filter(
            has_words & (F.col("node") == F.col("doc_id"))
        ).drop("node")
        groups = candidate_groups(distinct, self.similarity, self.forest)
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        edges = JaccardVerifier(threshold, self.width, self.block_size).links(
            groups, docs
        )
        parents = connected_components(edges)
        component_id = F.coalesce("parent", "node")
        return lookup_join(signatures, parents, "node", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
