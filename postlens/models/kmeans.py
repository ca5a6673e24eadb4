"""K-means for short texts. Every iteration is one aggregation over all stored vectors.

Two posts share few terms, so a post is closer to a broad mean than to nearly any other post.
MLlib's initialization mixes means with single posts, which often become singleton clusters while
whole languages stay merged, and its DataFrame API does not accept initial centres. Here the first
iteration forms many small clusters around random posts, and these are merged down to `k`. A few
more iterations suffice, the vectors are neither shuffled nor cached, and row order does not matter.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from postlens import defaults
from postlens.functions.draws import seeded_hash, uniform_hash
from postlens.functions.vectors import is_nonzero
from postlens.models.centres import ClusterStats, compute_cluster_stats
from postlens.models.vectorizer import Corpus

# Number of initial clusters per requested cluster, and the minimum total.
_SEEDS_PER_CLUSTER = 4
_MIN_SEEDS = 32

# Oversample this many posts per initial centre, and grow the sample by this factor if needed.
_DRAW_FACTOR = 100

# A fit has converged once its centres move by less than this fraction of their minimum separation.
_TOLERANCE = 0.02


def _prepare_vectors(corpus: Corpus, counts_df: DataFrame, cosine: bool) -> DataFrame:
    vectors = corpus.vectorizer.weigh(counts_df).select("features")
    return vectors.filter(is_nonzero("features")) if cosine else vectors


def _sample_initial_centres(
    corpus: Corpus, n_centres: int, cosine: bool, seed: int
) -> np.ndarray:
    """Sample distinct vectors by content hash, returning all of them if there are too few."""
    fraction = _DRAW_FACTOR * n_centres / max(corpus.n_posts, 1)
    while True:
        sample_df = corpus.counted.filter(
            uniform_hash("counts", seed, "centres") < fraction
        )
        distinct_df = _prepare_vectors(corpus, sample_df, cosine).distinct()
        rows = distinct_df.orderBy(seeded_hash("features", seed, "centres")).take(
            n_centres
        )
        if len(rows) == n_centres or fraction >= 1:
            break
        fraction *= _DRAW_FACTOR
    return np.array([row.features.toArray() for row in rows]).reshape(
        -1, corpus.vectorizer.size
    )


def _pairwise_squared_distances(centres: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between centres, with infinity on the diagonal."""
    gram = centres @ centres.T
    distances = np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram
    np.fill_diagonal(distances, np.inf)
    return distances


def _merge_clusters(stats: ClusterStats, k: int) -> np.ndarray:
    """Merge down to `k` clusters by Ward linkage and return their means, largest cluster first."""
    sizes = np.maximum(stats.sizes, 1.0)
    means = stats.means.copy()
    while len(means) > k:
        costs = (
            _pairwise_squared_distances(means)
            * np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
        )
        target, source = pair = sorted(np.unravel_index(costs.argmin(), costs.shape))
        means[target], sizes[target] = (
            np.average(means[pair], 0, sizes[pair]),
            sizes[pair].sum(),
        )
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
    return means[np.argsort(-sizes, kind="stable")]


def _has_converged(
    old_centres: np.ndarray, new_centres: np.ndarray, sizes: np.ndarray
) -> bool:
    """Check centre shift, which unlike cost reduction detects reassignment among close clusters."""
    squared_shift = np.average(
        ((new_centres - old_centres) ** 2).sum(axis=1), weights=sizes
    )
    return (
        squared_shift <= _TOLERANCE**2 * _pairwise_squared_distances(new_centres).min()
    )


def fit_centres(
    corpus: Corpus,
    k_values: Sequence[int],
    cosine: bool = False,
    seed: int = defaults.CLUSTER_SEED,
    max_iterations: int = defaults.CLUSTER_ITERATIONS,
) -> list[np.ndarray]:
    """Fit centres for each cluster count in `k_values`, sharing each pass over the data.

    There are fewer than `k` centres only if there are fewer distinct vectors. With `cosine`, zero
    vectors are excluded and centres are L2-normalized; otherwise distances are Euclidean.
    """

    def to_centres(means: np.ndarray) -> np.ndarray:
        return means / np.linalg.norm(means, axis=1, keepdims=True) if cosine else means

    initial_centres = _sample_initial_centres(
        corpus, max(_SEEDS_PER_CLUSTER * max(k_values), _MIN_SEEDS), cosine, seed
    )
    if len(initial_centres) == 0:
        return [initial_centres for _ in k_values]
    vectors = _prepare_vectors(corpus, corpus.counted, cosine)
    (initial_stats,) = compute_cluster_stats(vectors, [initial_centres])
    centres_by_k = {k: to_centres(_merge_clusters(initial_stats, k)) for k in k_values}

    unconverged = list(centres_by_k)
    for _ in range(max_iterations - 1):
        all_stats = compute_cluster_stats(
            vectors, [centres_by_k[k] for k in unconverged]
        )
        for k, stats in zip(unconverged.copy(), all_stats, strict=True):
            old_centres, centres_by_k[k] = centres_by_k[k], to_centres(stats.means)
            if _has_converged(old_centres, centres_by_k[k], stats.sizes):
                unconverged.remove(k)
        if not unconverged:
            break
    return [centres_by_k[k] for k in k_values]
