"""Online topic modelling over a stream of posts, without reprocessing earlier batches.

Implements streaming variational Bayes (Broderick et al., 2013) with exponential decay. The model is
a table of expected topic-term counts. Each batch decays the previous counts and adds its own. MLlib
cannot do this because its LDA does not support warm starts. The vocabulary is rebuilt for every
batch because emerging topics introduce new terms.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.text import TermFilter
from postlens.models.batches import SparseBatch, sum_over_vectors
from postlens.models.vectorizer import Vectorizer
from postlens.operators.ranking import get_top_n_per_group
from postlens.operators.vocabulary import term_counts
from postlens.sources.files import spread
from postlens.sources.schemas import to_ddl
from postlens.sources.summary_table import SummaryTable
from postlens.sources.workspace import create_local_dataframe
from postlens.streaming.runner import merge_into_table, result_path

_MODEL_SCHEMA = {
    "version": "int",
    "topic": "int",
    "term": "string",
    "expected_count": "double",
}

# Number of fixed-point iterations used to infer each post's topic distribution.
_INFERENCE_ITERATIONS = 15


@dataclass(frozen=True)
class RefreshSettings:
    """Training hyperparameters. `retention` is the fraction of previous counts kept per batch."""

    n_topics: int = defaults.TOPICS
    vocabulary_size: int = defaults.VOCABULARY_SIZE
    retention: float = 0.8
    first_passes: int = defaults.TOPIC_ITERATIONS
    later_passes: int = 2
    seed: int = defaults.TOPIC_SEED


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at x + 4 and the recurrence relation."""
    z = x + 4
    series = np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4)
    return series - sum(1 / (x + step) for step in range(4))


def _allocate_term_counts(posts: SparseBatch, affinity: np.ndarray) -> np.ndarray:
    """Allocate the posts' term counts to topics, returning an (n_topics, n_terms) matrix."""
    n_topics, n_terms = affinity.shape
    entry_weights = affinity.take(posts.indices, axis=1)
    topic_weights = np.ones((n_topics, posts.size))
    for _ in range(_INFERENCE_ITERATIONS):
        allocations = entry_weights * posts.per_entry(np.exp(_digamma(topic_weights)))
        allocations *= posts.values / allocations.sum(axis=0)
        topic_weights = 1 / n_topics + posts.row_sums(allocations)
    return np.array(
        [np.bincount(posts.indices, counts, n_terms) for counts in allocations]
    )


def _compute_expected_counts(
    vectors: DataFrame, topic_term_counts: np.ndarray
) -> np.ndarray:
    """Compute a batch's expected topic-term counts under the given model in a single pass."""
    smoothed = topic_term_counts + 1 / len(topic_term_counts)
    affinity = np.exp(
        _digamma(smoothed) - _digamma(smoothed.sum(axis=1, keepdims=True))
    )
    return sum_over_vectors(
        vectors,
        partial(_allocate_term_counts, affinity=affinity),
        topic_term_counts.shape,
    )


def _update_vocabulary(
    batch_counts: DataFrame, decayed_counts: DataFrame, size: int
) -> list[str]:
    """Return the most frequent terms by batch count plus decayed historical count."""
    new_counts = batch_counts.withColumnRenamed("occurrences", "expected_count")
    totals = (
        new_counts.unionByName(decayed_counts.drop("topic"))
        .groupBy("term")
        .agg(F.sum("expected_count").alias("total"))
    )
    return [row.term for row in totals.orderBy(F.desc("total"), "term").take(size)]


def _update_model(
    posts: DataFrame,
    rule: TermFilter,
    previous_model: DataFrame,
    version: int,
    settings: RefreshSettings,
) -> DataFrame:
    """Update the model with a batch of posts and return the rows of the new version."""
    decayed_count_expr = (F.col("expected_count") * settings.retention).alias(
        "expected_count"
    )
    decayed_counts = previous_model.filter(rule.is_term(F.col("term"))).select(
        "topic", "term", decayed_count_expr
    )
    vocabulary = _update_vocabulary(
        term_counts(posts, rule), decayed_counts, settings.vocabulary_size
    )
    term_to_index = {term: index for index, term in enumerate(vocabulary)}
    prior_counts = np.zeros((settings.n_topics, len(vocabulary)))
    for topic, term, count in decayed_counts.collect():
        if term in term_to_index:
            prior_counts[topic, term_to_index[term]] = count

    # Random initialization breaks the symmetry between topics on unseen terms.
    topic_term_counts = prior_counts + np.random.default_rng(
        [settings.seed, version]
    ).gamma(100, 0.01, prior_counts.shape)
    n_passes = settings.later_passes if prior_counts.any() else settings.first_passes
    # Cache instead of materializing so a long-running stream does not leave a table per batch.
    vectors = (
        Vectorizer.over(vocabulary, rule).transform(posts).select("features").persist()
    )
    try:
        for _ in range(n_passes if vocabulary else 0):
            topic_term_counts = prior_counts + _compute_expected_counts(
                vectors, topic_term_counts
            )
    finally:
        vectors.unpersist()
    rows = [
        (version, topic, vocabulary[index], n)
        for (topic, index), n in np.ndenumerate(topic_term_counts)
    ]
    return create_local_dataframe(posts.sparkSession, rows, to_ddl(_MODEL_SCHEMA))


def refresh_topics(
    posts: DataFrame,
    rule: TermFilter,
    folder: str,
    settings: RefreshSettings = RefreshSettings(),
    interval: str | None = None,
    period: Column | None = None,
) -> DataFrame:
    """Save a new model version for each micro-batch of posts, and return all versions.

    Topic IDs are stable across versions. `weight` is a term's probability within its topic.
    If `period` is set, for example to the arrival month, a batch spanning several periods produces
    one version per period, in order, so a backlog is not treated as a single update.
    """
    model_table = SummaryTable(
        posts.sparkSession,
        result_path(folder),
        _MODEL_SCHEMA,
        {"expected_count": F.sum},
    )

    def train_on_batch(batch_df: DataFrame) -> DataFrame:
        (latest_version,) = (
            model_table.read().agg(F.coalesce(F.max("version"), F.lit(-1))).first()
        )
        models = [model_table.read().filter(F.col("version") == latest_version)]
        periods = batch_df.select("period").distinct().orderBy("period").collect()
        for version, (period_value,) in enumerate(periods, start=latest_version + 1):
            period_posts = spread(
                batch_df.filter(F.col("period").eqNullSafe(period_value))
            )
            models.append(
                _update_model(period_posts, rule, models[-1], version, settings)
            )
        return reduce(DataFrame.union, models[1:], models[0].limit(0))

    posts = posts.select(
        "message", (F.lit(0) if period is None else period).alias("period")
    )
    models = merge_into_table(posts, train_on_batch, model_table, folder, interval)
    smoothed = F.col("expected_count") + 1 / settings.n_topics
    topic_total = F.sum(smoothed).over(Window.partitionBy("version", "topic"))
    return models.withColumn("weight", smoothed / topic_total)


def build_topic_timeline(
    models: DataFrame, n_terms: int = defaults.TOP_TERMS
) -> DataFrame:
    """Return the top terms by weight for each topic and model version, to track topic drift."""
    top_terms = get_top_n_per_group(
        models, ["version", "topic"], [F.desc("weight"), "term"], n_terms
    )
    return top_terms.select("version", "topic", "position", "term", "weight")
