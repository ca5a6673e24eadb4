"""Test that batched LDA matches MLlib's results while avoiding its slow per-post passes."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import functions as F

from postlens.functions.text import TermFilter
from postlens.models.batches import SparseBatch
from postlens.models.lda import _coalesce_batches, fit_lda
from postlens.models.mixes import (
    TopicInferencer,
    _exp_digamma,
    _pull_of,
    compute_term_affinity,
)
from postlens.models.topics import fit_topics
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.queries import topics
from postlens.sources.workspace import (
    create_local_dataframe,
    checkpoint_preserving_order,
)
from tests.compare import assert_same_rows


@pytest.fixture
def batches_only(monkeypatch):
    """Force the batched path for any corpus size, and fail if MLlib runs per-post inference."""
    monkeypatch.setattr("postlens.models.topics._MIN_BATCHED_POSTS", 0)
    original_fit = LDA._fit

    def fit_init_only(lda, posts):
        assert lda.getMaxIter() == 0, "MLlib iterates over the posts."
        return original_fit(lda, posts)

    def fail_on_transform(model, posts):
        raise AssertionError("MLlib infers the topics of the posts.")

    monkeypatch.setattr(LDA, "_fit", fit_init_only)
    monkeypatch.setattr(LocalLDAModel, "_transform", fail_on_transform)


def make_checkpointed_corpus(spark, weighted: bool) -> Corpus:
    # Synthetic messages of varying length, including empty messages and duplicates.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(6000)]
    texts = [" ".join(rng.choices(words[i % 3 :: 150], k=i % 40)) for i in range(200)]
    rows = [(text,) for text in [*texts, *texts[:20], " ".join(words)]]
    posts = create_local_dataframe(spark, rows, "message string")
    corpus = Corpus.of(
        posts, Vectorizer.over(words, TermFilter()), ["message"], weighted
    )
    checkpointed = checkpoint_preserving_order(corpus.counted.repartition(3, "message"))
    return Corpus(corpus.vectorizer, checkpointed, corpus.n_posts)


@pytest.mark.parametrize(
    ("weighted", "share"), [(True, 1.0), (False, 1.0), (True, 0.5)]
)
def test_fit_matches_mllib(spark, weighted, share):
    corpus = make_checkpointed_corpus(spark, weighted)
    lda = LDA(k=3, maxIter=3, seed=7, learningOffset=1.0, subsamplingRate=share)
    lda.setParams(
        docConcentration=[0.4], optimizeDocConcentration=False, topicConcentration=0.01
    )
    actual = fit_lda(lda, corpus).topicsMatrix()
    expected = lda.fit(corpus.vectors).topicsMatrix()
    np.testing.assert_allclose(actual.toArray(), expected.toArray(), rtol=1e-7)


def test_small_corpus_falls_back_to_mllib(spark, monkeypatch):
    original_fit, fitted_models = LDA._fit, []

    def record_fit(lda, posts):
        fitted_models.append(original_fit(lda, posts))
        return fitted_models[-1]

    monkeypatch.setattr(LDA, "_fit", record_fit)
    model = fit_topics(
        make_checkpointed_corpus(spark, weighted=False), n_topics=3, iterations=2
    )
    assert fitted_models == [model.lda] and model.lda.getMaxIter() == 2


def test_dominant_topic_matches_full_distribution(spark):
    corpus = make_checkpointed_corpus(spark, weighted=True)
    model = fit_topics(corpus, n_topics=3, iterations=2)
    actual = model.infer(corpus.vectors, whole_mix=False)
    distributions = model.infer(corpus.vectors)
    expected = distributions.withColumn(
        "topic_probability", F.array_max("topic_distribution")
    )
    assert_same_rows(actual, expected.select(*actual.columns))


def test_topic_distribution_is_independent_of_other_posts_in_batch():
    rng = np.random.default_rng(2)
    inferencer = TopicInferencer(
        compute_term_affinity(rng.gamma(1, 5, (10, 50)) + 0.01),
        0.2,
        rng.gamma(100, 0.01, 10),
    )
    lengths = rng.integers(0, 40, 60)
    posts = [
        SparseBatch(np.array([n]), rng.permutation(50)[:n], rng.random(n))
        for n in lengths
    ]
    batched = inferencer.mixes(
        SparseBatch(*map(np.concatenate, zip(*posts, strict=True)))
    )
    assert np.array_equal(
        batched, np.hstack([inferencer.mixes(post) for post in posts])
    )


def test_exp_digamma_lookup_table_matches_series():
    boundaries = np.array([0.125, 1, 2, 32])
    gammas = np.concatenate(
        [np.geomspace(0.01, 1e7, 200_000), boundaries, np.nextafter(boundaries, 0)]
    )
    np.testing.assert_allclose(
        _pull_of(gammas), _exp_digamma(gammas), rtol=1e-10, atol=1e-12
    )


def test_inference_on_typical_posts_skips_series_evaluation(monkeypatch):
    rng = np.random.default_rng(4)
    inferencer = TopicInferencer(
        compute_term_affinity(rng.gamma(1, 5, (10, 50)) + 0.01),
        0.2,
        rng.gamma(100, 0.01, 10),
    )
    posts = SparseBatch(np.full(100, 20), rng.integers(0, 50, 2000), rng.random(2000))
    with monkeypatch.context() as series_only:
        series_only.setattr("postlens.models.mixes._pull_of", _exp_digamma)
        expected = inferencer.share_out(posts, np.ones(100))
    _pull_of(inferencer.start)
    monkeypatch.delattr("postlens.models.mixes._exp_digamma")
    np.testing.assert_allclose(
        inferencer.share_out(posts, np.ones(100)), expected, rtol=1e-8
    )


def test_small_batches_are_coalesced_up_to_size_limit(monkeypatch):
    monkeypatch.setattr("postlens.models.lda._BATCH_BYTES", 8 * 30)
    posts = pa.table({"post": range(100)})
    coalesced = list(_coalesce_batches(iter(posts.to_batches(10))))
    assert [len(batch) for batch in coalesced] == [30, 30, 30, 10]
    assert pa.Table.from_batches(coalesced).equals(posts) and not list(
        _coalesce_batches(iter([]))
    )


def test_sweep_uses_batched_inference(spark, odd, batches_only):
    assert topics.topic_model_sweep(spark, odd.dir).count() == 2 * (5 + 7 + 10)


def test_coherence_uses_batched_inference(spark, odd, batches_only):
    rows = topics.topic_coherence(spark, odd.dir).collect()
    assert len(rows) == 5 + 7 + 10 and all(-1 <= row.coherence <= 1 for row in rows)


def test_unweighted_topic_model_uses_batched_inference(spark, odd, batches_only):
    totals = topics.topic_terms_cleaned(spark, odd.dir).groupBy("topic").sum("weight")
    assert_same_rows(totals, [(topic, 1.0) for topic in range(7)])


def test_labelling_uses_batched_inference(spark, small, batches_only):
    labelled = topics.label_new_posts_job(spark, small.dir).filter(
        "topic BETWEEN 0 AND 6"
    )
    assert {row.source for row in labelled.collect()} == {"page_posts", "topic_corpus"}


def test_posts_to_topics_job_uses_batched_inference(spark, small, batches_only):
    rows = (
        topics.posts_to_topics_job(spark, small.dir)
        .filter("topic_probability > 0")
        .collect()
    )
    assert rows and all(1 / 7 <= row.topic_probability <= 1 for row in rows)
