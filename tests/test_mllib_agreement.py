"""Check that the library's custom implementations match MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer

from postlens.models.centres import with_nearest_centre
from postlens.models.evaluation import compute_silhouette_scores
from postlens.models.kmeans import fit_centres
from postlens.models.topics import model_topics
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.operators.categories import CodeTable
from postlens.operators.posts import with_terms
from postlens.operators.roc import compute_roc_auc
from postlens.operators.vocabulary import collect_top_terms
from postlens.queries import prediction
from postlens.sources.files import read_table
from postlens.sources.stop_words import build_clustering_rule


@pytest.fixture(scope="module")
def posts(spark, small):
    return read_table(spark, small.dir, "page_posts")


@pytest.fixture(scope="module")
def rule(spark, small):
    return build_clustering_rule(read_table(spark, small.dir, "stop_words"))


@pytest.fixture(scope="module")
def corpus(posts, rule):
    return Corpus.of(posts, Vectorizer(rule))


def test_idf_matches_mllib(corpus):
    idf_model = IDF(inputCol="counts").fit(corpus.counted)
    assert corpus.n_posts == idf_model.numDocs
    assert corpus.vectorizer.idf == pytest.approx(idf_model.idf.toArray())


def test_vocabulary_matches_mllib_ignoring_tie_order(posts, rule):
    counts = collect_top_terms(posts, rule, size=100_000)
    vectorizer_model = CountVectorizer(inputCol="terms").fit(with_terms(posts, rule))
    assert [counts[term] for term in vectorizer_model.vocabulary] == list(
        counts.values()
    )


def test_mean_silhouette_matches_mllib(corpus):
    (centres,) = fit_centres(corpus, [4])
    clusters = compute_silhouette_scores(corpus.vectors, centres).collect()
    mean = sum(row.silhouette * row.n_posts for row in clusters) / corpus.n_posts
    evaluator = ClusteringEvaluator(predictionCol="cluster")
    assert mean == pytest.approx(
        evaluator.evaluate(with_nearest_centre(corpus.vectors, centres))
    )


def test_top_topic_terms_match_mllib(posts, rule):
    model, _ = model_topics(posts, rule, columns=(), n_topics=3)
    mllib_topics = sorted(model.lda.describeTopics(10).collect())
    for top_terms, expected in zip(model.heaviest_terms(10), mllib_topics, strict=True):
        assert [term.term_index for term in top_terms] == expected.termIndices
        assert [term.weight for term in top_terms] == pytest.approx(
            expected.termWeights
        )


def test_category_codes_match_string_indexer(spark, small):
    profiles = prediction.profile_features(spark, small.dir)
    indexer = StringIndexer(
        inputCol="interest", outputCol="expected", handleInvalid="keep"
    )
    encoded = CodeTable.fit(profiles, "interest").apply(
        indexer.fit(profiles).transform(profiles)
    )
    assert (
        encoded.count()
        == encoded.filter("interest_index = expected").count()
        == profiles.count()
    )


def test_roc_auc_matches_mllib(spark, small):
    examples = prediction.feature_table(spark, small.dir)
    scored = examples.selectExpr("double(number_of_posts) AS score", "label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert compute_roc_auc(scored).first().auc == pytest.approx(
        evaluator.evaluate(scored)
    )
