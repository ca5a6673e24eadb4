"""Unsupervised evaluation metrics for clusters and topics."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.models.batches import SparseBatch, sum_over_vectors
from postlens.models.centres import ClusterStats, compute_cluster_stats, distance_matrix
from postlens.models.topics import TopicModel
from postlens.models.vectorizer import Corpus
from postlens.sources.workspace import create_local_dataframe


def _silhouette_totals(
    batch: SparseBatch, centres: np.ndarray, members: ClusterStats
) -> np.ndarray:
    """Return each cluster's silhouette sum, negative score count and nearest-cluster counts."""
    k = len(centres)
    post_indices = np.arange(batch.size)
    labels = distance_matrix(batch, centres).argmin(axis=1)
    mean_distances = distance_matrix(batch, members.means) + members.spreads
    n_peers = members.sizes[labels] - 1
    intra_dist = (
        mean_distances[post_indices, labels] * (n_peers + 1) / n_peers.clip(min=1)
    )
    mean_distances[:, members.sizes == 0] = mean_distances[post_indices, labels] = (
        np.inf
    )
    inter_dist = mean_distances.min(axis=1)
    # Clusters that share no term with a post are equidistant; round so ties go to the lowest index.
    nearest = mean_distances.round(9).argmin(axis=1)
    has_neighbour = np.isfinite(inter_dist)
    max_dist = np.maximum(inter_dist, intra_dist)
    scores = np.zeros(batch.size)
    np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=scores,
        where=has_neighbour & (n_peers > 0) & (max_dist > 0),
    )
    neighbour_counts = np.bincount(labels * k + nearest, has_neighbour, k * k).reshape(
        k, k
    )
    is_misplaced = scores.round(12) < 0
    return np.column_stack(
        [
            np.bincount(labels, scores, k),
            np.bincount(labels, is_misplaced, k),
            neighbour_counts,
        ]
    )


def compute_silhouette_scores(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Compute the mean `silhouette` of each non-empty cluster using squared Euclidean distance.

    A post's silhouette, from -1 to 1, compares its mean intra-cluster distance with its mean
    distance to the nearest other cluster; it is 0 if either cluster has no other posts.
    `n_misplaced` counts negative scores, and `neighbour` is the most frequent nearest cluster.

    The mean squared distance to a cluster's posts equals the squared distance to their mean plus
    their variance, so two passes give exact values without a self-join. Tasks return only totals.
    """
    rows, k = [], len(centres)
    if k:
        (stats,) = compute_cluster_stats(vectors, [centres])
        score_batch = partial(_silhouette_totals, centres=centres, members=stats)
        totals = sum_over_vectors(vectors, score_batch, (k, 2 + k))
        for cluster in np.flatnonzero(stats.sizes):
            size, (score_sum, n_misplaced, *neighbour_counts) = (
                stats.sizes[cluster],
                totals[cluster],
            )
            neighbour = np.argmax(neighbour_counts) if any(neighbour_counts) else None
            rows.append((cluster, size, score_sum / size, int(n_misplaced), neighbour))
    schema = "cluster int, n_posts bigint, silhouette double, n_misplaced bigint, neighbour int"
    return create_local_dataframe(vectors.sparkSession, rows, schema)


def _count_cooccurrences(corpus: Corpus, term_groups: np.ndarray) -> np.ndarray:
    """Count the posts containing each pair of terms, as a matrix per row of vocabulary indices."""
    n_groups, n_terms = term_groups.shape
    unique_terms, group_rows = np.unique(term_groups, return_inverse=True)
    # All other terms map to an extra last row, which no group reads.
    term_to_row = np.full(corpus.vectorizer.size, len(unique_terms))
    term_to_row[unique_terms] = np.arange(len(unique_terms))

    def count_batch(batch: SparseBatch) -> np.ndarray:
        incidence = np.zeros((len(unique_terms) + 1, batch.size))
        incidence[
            term_to_row.take(batch.indices), batch.per_entry(np.arange(batch.size))
        ] = 1
        return np.concatenate(
            [incidence[rows] @ incidence[rows].T for rows in group_rows]
        )

    counts_df = corpus.counted.select(F.col("counts").alias("features"))
    joint_counts = sum_over_vectors(
        counts_df, count_batch, (n_groups * n_terms, n_terms)
    )
    return joint_counts.reshape(n_groups, n_terms, n_terms)


def _mean_npmi(joint_counts: np.ndarray, n_posts: int) -> float | None:
    if len(joint_counts) < 2:
        return None
    probabilities = joint_counts / n_posts
    i, j = np.triu_indices(len(probabilities), k=1)
    p_joint = probabilities[i, j]
    p_independent = probabilities[i, i] * probabilities[j, j]
    with np.errstate(divide="ignore", invalid="ignore"):
        npmi = np.log(p_independent) / np.log(p_joint) - 1
    return float(np.where(p_joint == 1, 1.0, npmi).mean())


def compute_topic_coherence(
    corpus: Corpus, models: Sequence[TopicModel], n_terms: int = defaults.TOP_TERMS
) -> DataFrame:
    """Compute the `coherence` of every topic in one pass over the models' training corpus.

    Coherence is the mean normalized pointwise mutual information between the topic's top terms
    (Lau et al., 2014): -1 if they never co-occur, 0 if independent, 1 if they always co-occur.
    """
    topics = [
        (model.n_topics, topic, entries)
        for model in models
        for topic, entries in enumerate(model.heaviest_terms(n_terms))
    ]
    term_groups = np.array(
        [[entry.term_index for entry in entries] for *_, entries in topics], int
    )
    rows = [
        (
            *key,
            [entry.term for entry in entries],
            _mean_npmi(joint_counts, corpus.n_posts),
        )
        for (*key, entries), joint_counts in zip(
            topics, _count_cooccurrences(corpus, term_groups), strict=True
        )
    ]
    schema = "num_topics int, topic int, top_terms array<string>, coherence double"
    return create_local_dataframe(corpus.counted.sparkSession, rows, schema)
