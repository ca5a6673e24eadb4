"""K-means clustering of posts by message content."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import array_literal
from postlens.functions.text import TermFilter
from postlens.functions.vectors import is_nonzero
from postlens.models.centres import compute_cluster_stats, with_nearest_centre
from postlens.models.kmeans import fit_centres
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import create_local_dataframe

# All centres are shipped to every task, so their count is limited when it depends on the data.
MAX_CENTRES = 1000

# Upper bound on the floating-point difference between means of the same posts summed in any order.
_SUM_TOLERANCE = 1e-13

_CENTRES_SCHEMA = "centres array<array<double>>"


@dataclass(frozen=True, eq=False)
class PostClusterer:
    """A fitted vectorizer and cluster centres for assigning raw messages to clusters.

    A cosine fit has unit-norm centres, so the nearest one also has the highest cosine similarity.
    """

    vectorizer: Vectorizer
    centres: np.ndarray

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add `cluster` and `squared_distance` to posts the vectorizer keeps. Supports streaming."""
        return with_nearest_centre(self.vectorizer.transform(posts), self.centres).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        create_local_dataframe(
            spark, [[list(self.centres)]], _CENTRES_SCHEMA
        ).write.parquet(f"{path}/centres")
        self.vectorizer.save(spark, f"{path}/vectorizer")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PostClusterer":
        """Load a model written by `save`."""
        vectorizer = Vectorizer.load(spark, f"{path}/vectorizer")
        (centres,) = (
            spark.read.schema(_CENTRES_SCHEMA).parquet(f"{path}/centres").first()
        )
        return cls(vectorizer, np.array(centres).reshape(len(centres), vectorizer.size))


def cluster_posts(
    posts: DataFrame,
    rule: TermFilter,
    columns: Sequence[str] = ("post_id", "page_id"),
    k: int = defaults.CLUSTERS,
    n_buckets: int = defaults.HASH_BUCKETS,
    cosine: bool = False,
) -> tuple[PostClusterer, DataFrame]:
    """Fit k-means on hashed TF-IDF vectors using Euclidean or `cosine` distance.

    Returns the model and the retained posts, with `columns`, `cluster` and `squared_distance`.
    """
    corpus = Corpus.of(posts, Vectorizer(rule, n_buckets), columns)
    (centres,) = fit_centres(corpus, [k], cosine)
    assigned = with_nearest_centre(corpus.vectors, centres).drop("features")
    return PostClusterer(corpus.vectorizer, centres), assigned


def cluster_by_cosine(
    posts: DataFrame,
    rule: TermFilter,
    k: int = defaults.CLUSTERS,
    vocabulary_size: int = defaults.VOCABULARY_SIZE,
    n_terms: int = defaults.TOP_TERMS,
) -> tuple[PostClusterer, DataFrame]:
    """Cluster by cosine distance over a vocabulary and label clusters with their top-weighted terms.

    Returns the model and the retained posts. Cosine distance is undefined for a zero vector, so
    such posts have `has_vector` set to false and a null cluster.
    """
    vectorizer = Vectorizer.over_commonest(posts, rule, vocabulary_size)
    corpus = Corpus.of(posts, vectorizer, ["post_id"])
    (centres,) = fit_centres(corpus, [k], cosine=True)
    top_indices = np.argsort(-centres, axis=1, kind="stable")[:, :n_terms]
    top_terms = [
        [vectorizer.vocabulary[index] for index in indices] for indices in top_indices
    ]
    return PostClusterer(corpus.vectorizer, centres), (
        with_nearest_centre(corpus.vectors, centres)
        .withColumn("has_vector", is_nonzero("features"))
        .select(
            "post_id", "has_vector", F.expr("if(has_vector, cluster, null) AS cluster")
        )
        .withColumn(
            "cluster_terms", F.get(array_literal(top_terms, "array<string>"), "cluster")
        )
    )


def _language_means(vectors: DataFrame, pages: DataFrame) -> dict[str, np.ndarray]:
    """Return the mean vector for each declared page language, in code point order."""
    page_languages = pages.filter(F.isnotnull("page_language")).select(
        "page_id", "page_language"
    )
    by_language = lookup_join(vectors, page_languages, "page_id").groupBy(
        "page_language"
    )
    mean_vectors = by_language.agg(Summarizer.mean(F.col("features")))
    means = mean_vectors.orderBy("page_language").take(MAX_CENTRES + 1)
    if len(means) > MAX_CENTRES:
        raise ValueError(
            f"Pages declare over {MAX_CENTRES} languages: too many clusters."
        )
    return {language: mean.toArray() for language, mean in means}


def cluster_from_languages(
    corpus: Corpus, pages: DataFrame, max_iterations: int = defaults.CLUSTER_ITERATIONS
) -> DataFrame:
    """Run k-means initialised with one centre per declared page language, which labels the cluster.

    MLlib's DataFrame API does not accept initial centres, so each iteration runs as a separate
    aggregation. Adds `cluster_language`, from the last assignment step, and `squared_distance` to
    that cluster's final centre. Both are null if no post belongs to a page with a language.
    """
    vectors = corpus.vectors
    initial_centres = _language_means(vectors, pages)
    centres = updated_centres = np.array(list(initial_centres.values()))
    for _ in range(max_iterations if initial_centres else 0):
        (stats,) = compute_cluster_stats(vectors, [updated_centres])
        centres = updated_centres
        updated_centres = stats.means
        if np.abs(updated_centres - centres).max() < _SUM_TOLERANCE:
            break
    return (
        with_nearest_centre(vectors, centres, updated_centres)
        .withColumn(
            "cluster_language",
            F.get(array_literal(initial_centres, "string"), "cluster"),
        )
        .drop("features", "cluster")
    )


def sweep_cluster_counts(corpus: Corpus, k_values: Sequence[int]) -> DataFrame:
    """Fit k-means for each `k` in shared passes and return its `cost`, `sizes` and `centres`."""
    centre_sets = fit_centres(corpus, k_values)
    cluster_stats = compute_cluster_stats(corpus.vectors, centre_sets)
    return create_local_dataframe(
        corpus.counted.sparkSession,
        [
            (k, corpus.n_posts, stats.cost(centres), stats.sizes, list(centres))
            for k, centres, stats in zip(
                k_values, centre_sets, cluster_stats, strict=True
            )
        ],
        "k int, total_posts bigint, cost double, sizes array<bigint>, centres array<array<double>>",
    )
