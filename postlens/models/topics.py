"""Latent Dirichlet allocation over a human-readable vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import argmax, array_literal
from postlens.functions.text import TermFilter
from postlens.functions.vectors import is_nonzero
from postlens.models.layout import expand_and_repartition, task_count
from postlens.models.lda import fit_lda, init_random_model, with_dominant_topic
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.operators.vocabulary import collect_top_terms
from postlens.session import map_concurrently
from postlens.sources.workspace import create_local_dataframe

# The learning rate is (offset + iteration) ** -decay. MLlib's defaults suit thousands of
# mini-batches, and leave the random initialization dominant after ten iterations.
# A full-batch iteration has no sampling noise to average out, so it uses a learning rate of 1.
_LEARNING_OFFSET = 1.0
_SAMPLED_DECAY, _WHOLE_STEP_DECAY = 0.51, 1e-9

# The document-topic prior (summed over topics) and the topic-term prior. The first is held fixed:
# if it is optimized too, an initially larger topic absorbs most posts of a small corpus.
_MIX_PRIOR, _TERM_PRIOR = 2.0, 0.01

# Each task has a startup cost and returns a full topic-term matrix. This overhead, expressed as an
# equivalent number of posts, determines the task count for a corpus.
_POSTS_PER_TASK_START = 100
_CELLS_PER_POST = 25

# With fewer posts, transferring them to Python in every iteration costs more than batching saves.
_MIN_BATCHED_POSTS = 10_000


class WeightedTerm(NamedTuple):
    """A vocabulary term and its probability in a topic."""

    term_index: int
    term: str
    weight: float


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A fitted LDA model and the vectorizer that defines its vocabulary."""

    vectorizer: Vectorizer
    lda: LocalLDAModel

    @property
    def n_topics(self) -> int:
        """The number of topics. Topic indices start at 0."""
        return self.lda.getK()

    def infer(self, vectors: DataFrame, whole_mix: bool = True) -> DataFrame:
        """Replace `features` with `has_vector`, `topic_distribution` and `dominant_topic`.

        A zero vector gets all zeros and topic 0. Equal vectors get equal results. If `whole_mix`
        is False, the distribution is replaced by its maximum, `topic_probability`; this requires
        sparse vectors and is several times faster.
        """
        if not whole_mix:
            flagged_df = vectors.withColumn("has_vector", is_nonzero("features"))
            return with_dominant_topic(flagged_df, self.lda).drop("features")
        return (
            self.lda.transform(vectors)
            .withColumn("has_vector", is_nonzero("features"))
            .withColumn("topic_distribution", vector_to_array("topicDistribution"))
            .withColumn("dominant_topic", argmax("topic_distribution"))
            .drop("features", "topicDistribution")
        )

    def assign(self, posts: DataFrame, whole_mix: bool = True) -> DataFrame:
        """Vectorize raw posts and run `infer`. Supports unseen posts and streaming DataFrames."""
        return self.infer(self.vectorizer.transform(posts), whole_mix)

    def heaviest_terms(self, limit: int | None) -> list[list[WeightedTerm]]:
        """Return each topic's top `limit` terms (all if None), with ties in code point order."""
        vocabulary = self.vectorizer.vocabulary
        term_order = np.array(
            sorted(range(len(vocabulary)), key=vocabulary.__getitem__), int
        )
        topics = []
        for counts in self.lda.topicsMatrix().toArray().T:
            weights = (counts / counts.sum())[: len(vocabulary)]
            indices = term_order[
                np.argsort(-weights[term_order], kind="stable")[:limit]
            ].tolist()
            topics.append(
                [WeightedTerm(i, vocabulary[i], float(weights[i])) for i in indices]
            )
        return topics

    def term_table(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        """Return `heaviest_terms` as a DataFrame with one row per topic and 1-based `position`."""
        rows = [
            (topic, position, *entry)
            for topic, entries in enumerate(self.heaviest_terms(limit))
            for position, entry in enumerate(entries, start=1)
        ]
        schema = "topic int, position int, term_index int, term string, weight double"
        return create_local_dataframe(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.lda.save(f"{path}/topics")
        self.vectorizer.save(spark, f"{path}/vectorizer")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by `save`."""
        vectorizer = Vectorizer.load(spark, f"{path}/vectorizer")
        return cls(vectorizer, LocalLDAModel.load(f"{path}/topics"))


def fit_topics(
    corpus: Corpus,
    n_topics: int = defaults.TOPICS,
    iterations: int = defaults.TOPIC_ITERATIONS,
    seed: int = defaults.TOPIC_SEED,
    batch_share: float = 1.0,
) -> TopicModel:
    """Fit a topic model on the vectors of a corpus that has a vocabulary.

    `batch_share` is the sampling fraction per iteration, regardless of corpus size. The result
    depends on the posts and the seed, but not on row order, file layout or the cluster.
    """
    vectorizer = corpus.vectorizer
    spark = corpus.counted.sparkSession
    lda = LDA(
        k=n_topics,
        maxIter=iterations,
        seed=seed,
        learningOffset=_LEARNING_OFFSET,
        learningDecay=_WHOLE_STEP_DECAY if batch_share == 1 else _SAMPLED_DECAY,
        subsamplingRate=batch_share,
        docConcentration=[_MIX_PRIOR / n_topics],
        optimizeDocConcentration=False,
        topicConcentration=_TERM_PRIOR,
    )
    if not corpus.n_posts:
        return TopicModel(vectorizer, init_random_model(spark, lda, vectorizer.size))
    weighted_df = corpus.counted.groupBy("counts").agg(F.count("*").alias("weight"))
    overhead = _POSTS_PER_TASK_START + n_topics * vectorizer.size / _CELLS_PER_POST
    posts = expand_and_repartition(weighted_df, task_count(corpus.n_posts, overhead))
    if corpus.n_posts < _MIN_BATCHED_POSTS:
        return TopicModel(vectorizer, lda.fit(vectorizer.weigh(posts)))
    return TopicModel(
        vectorizer, fit_lda(lda, Corpus(vectorizer, posts, corpus.n_posts))
    )


def model_topics(
    posts: DataFrame,
    rule: TermFilter,
    columns: Sequence[str] = ("entry_id", "page_id"),
    n_topics: int = defaults.TOPICS,
    vocabulary_size: int = defaults.VOCABULARY_SIZE,
    whole_mix: bool = True,
) -> tuple[TopicModel, DataFrame]:
    """Fit a topic model on L2-normalized TF-IDF vectors.

    Returns the model, and `columns` of every retained post with the results of `TopicModel.infer`.
    Inference is lazy and expensive, so materialize the result before reusing it.
    """
    corpus = Corpus.of(
        posts, Vectorizer.over_commonest(posts, rule, vocabulary_size), columns
    )
    model = fit_topics(corpus, n_topics)
    return model, model.infer(corpus.vectors, whole_mix)


def sweep_topic_models(
    posts: DataFrame,
    rule: TermFilter,
    topic_counts: Sequence[int],
    vocabulary_limits: Sequence[int],
) -> DataFrame:
    """Fit a model per topic count and vocabulary limit, returning one row per model and topic.

    Terms are counted once, as smaller vocabularies are prefixes of the largest. Models with the
    same vocabulary share their vectors, and the fits run concurrently.
    """
    spark = posts.sparkSession
    full_vocabulary = list(collect_top_terms(posts, rule, max(vocabulary_limits)))

    def vectorize(limit: int) -> tuple[int, Corpus]:
        return limit, Corpus.of(posts, Vectorizer.over(full_vocabulary[:limit], rule))

    def fit_and_summarize(params: tuple[int, tuple[int, Corpus]]) -> list[tuple]:
        n_topics, (limit, corpus) = params
        model = fit_topics(corpus, n_topics)
        inferred_df = model.infer(corpus.vectors, whole_mix=False)
        topic_sizes = dict(inferred_df.groupBy("dominant_topic").count().collect())
        return [
            (
                n_topics,
                limit,
                topic,
                len(corpus.vectorizer.vocabulary),
                [entry.term for entry in entries],
                [entry.weight for entry in entries],
                topic_sizes.get(topic, 0),
            )
            for topic, entries in enumerate(model.heaviest_terms(defaults.TOP_TERMS))
        ]

    param_grid = product(
        topic_counts, map_concurrently(spark, vectorize, vocabulary_limits)
    )
    return create_local_dataframe(
        spark,
        [
            row
            for rows in map_concurrently(spark, fit_and_summarize, param_grid)
            for row in rows
        ],
        "num_topics int, vocab_limit int, topic int, vocab_size int, "
        "top_terms array<string>, top_weights array<double>, n_posts bigint",
    )


def fit_topics_on_counts(
    posts: DataFrame,
    rule: TermFilter,
    n_topics: int = defaults.TOPICS,
    vocabulary_size: int = defaults.VOCABULARY_SIZE,
    iterations: int = 2 * defaults.TOPIC_ITERATIONS,
) -> DataFrame:
    """Fit topics on raw counts, as LDA assumes; return each term's weight and rank per topic."""
    term_counts = collect_top_terms(posts, rule, vocabulary_size)
    corpus = Corpus.of(posts, Vectorizer.over(term_counts, rule), weighted=False)
    weights_df = fit_topics(corpus, n_topics, iterations).term_table(posts.sparkSession)
    occurrences = F.get(array_literal(term_counts.values(), "bigint"), "term_index")
    return weights_df.select(
        "topic", "term", occurrences.alias("occurrences"), "weight", "position"
    )
