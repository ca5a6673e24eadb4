"""Topic modelling queries over the post corpus.

Queries with the same `model_dir` share one fitted model: the first saves it, the others load it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.text import strip_punctuation
from postlens.models.evaluation import compute_topic_coherence
from postlens.models.saved import save_if_absent
from postlens.models.topics import (
    TopicModel,
    fit_topics,
    model_topics,
    sweep_topic_models,
    fit_topics_on_counts,
)
from postlens.models.vectorizer import Corpus, Vectorizer
from postlens.operators import topic_reports
from postlens.plans.post_labelling import fit_post_labeller, label_posts
from postlens.plans.posts_to_topics import run_posts_to_topics
from postlens.plans.topic_modelling import run_topic_model
from postlens.queries._shared import topic_corpus
from postlens.session import map_concurrently
from postlens.sources.catalog import register_tables
from postlens.sources.files import read_table
from postlens.sources.stop_words import content_rule
from postlens.sources.workspace import deliver, make_unique_path

SWEPT_TOPIC_COUNTS = (5, 7, 10)
SWEPT_VOCABULARY_LIMITS = (1000, 262_144)


def _get_model_and_assignments(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[TopicModel, DataFrame]:
    posts, rule = topic_corpus(spark, data_dir)
    if model_dir is None:
        return model_topics(posts, rule)
    model_path = save_if_absent(
        spark, model_dir, lambda path: model_topics(posts, rule)[0].save(spark, path)
    )
    model = TopicModel.load(spark, model_path)
    return model, model.assign(posts.select("entry_id", "page_id", "message")).drop(
        "message"
    )


def _export_topic_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_dir: str | None
) -> DataFrame:
    _, assignments = _get_model_and_assignments(spark, data_dir, model_dir)
    return deliver(assignments, "topic_probabilities", output_dir)


def topic_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the model's full topic-term distribution and return each topic's top ten terms."""
    model, _ = _get_model_and_assignments(spark, data_dir, model_dir)
    all_terms = deliver(model.term_table(spark), "topic_model", output_dir)
    return all_terms.filter(F.col("position") <= defaults.TOP_TERMS)


def post_topic_distributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each post's topic distribution and dominant topic."""
    _, assignments = _get_model_and_assignments(spark, data_dir, model_dir)
    return assignments


def dominant_topic_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Count posts and pages by dominant topic, and export per-post topic probabilities."""
    assignments = _export_topic_probabilities(spark, data_dir, output_dir, model_dir)
    return topic_reports.compute_topic_sizes(assignments, defaults.TOPICS)


def posts_ranked_by_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    topic: int = 0,
) -> DataFrame:
    """Rank all posts by their probability for the given topic."""
    assignments = _export_topic_probabilities(spark, data_dir, output_dir, model_dir)
    ranked = topic_reports.rank_by_topic(
        assignments.select("entry_id", "topic_distribution"), topic
    )
    cleaned_message = strip_punctuation("message").alias("message")
    corpus = read_table(spark, data_dir, "topic_corpus").select(
        "entry_id", "page_id", cleaned_message
    )
    return corpus.join(ranked, "entry_id")


def page_topic_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each page's mean topic distribution, and export per-post topic probabilities."""
    assignments = _export_topic_probabilities(spark, data_dir, output_dir, model_dir)
    return topic_reports.compute_page_topic_mix(assignments, defaults.TOPICS)


def topic_terms_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit more interpretable topics on raw term counts, using both stop lists and no empty tokens."""
    return fit_topics_on_counts(*topic_corpus(spark, data_dir, content_rule))


def topic_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topics across models with different topic counts and vocabulary sizes."""
    corpus, rule = topic_corpus(spark, data_dir)
    return sweep_topic_models(corpus, rule, SWEPT_TOPIC_COUNTS, SWEPT_VOCABULARY_LIMITS)


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coherence of each topic's top terms for several topic counts."""
    posts, rule = topic_corpus(spark, data_dir)
    corpus = Corpus.of(posts, Vectorizer.over_commonest(posts, rule))
    models = map_concurrently(spark, partial(fit_topics, corpus), SWEPT_TOPIC_COUNTS)
    return compute_topic_coherence(corpus, models)


def topic_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the topic pipeline on a catalog table, and export topic probabilities and ranked posts."""
    db = register_tables(spark, data_dir, "topic_corpus", "stop_words")
    tables = f"{db}.topic_corpus", f"{db}.stop_words"
    return run_topic_model(spark, *tables, output_dir=output_dir).summary


def posts_to_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both text jobs in sequence: extract English posts to a table, then fit topics on it."""
    table_names = ("page_posts", "fan_pages", "stop_words")
    db = register_tables(spark, data_dir, *table_names)
    input_tables = (f"{db}.{name}" for name in table_names)
    return run_posts_to_topics(spark, *input_tables, f"{db}.english_posts", run_id=db)


def label_new_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save cluster and topic models on one crawl, then label it and a second crawl."""
    table_names = ("page_posts", "fan_pages", "stop_words")
    db = register_tables(spark, data_dir, *table_names, "topic_corpus")
    model_dir = make_unique_path(spark, "post_labeller")
    fit_post_labeller(spark, *(f"{db}.{name}" for name in table_names), model_dir)
    id_column_by_table = {
        f"{db}.page_posts": "post_id",
        f"{db}.topic_corpus": "entry_id",
    }
    return label_posts(spark, id_column_by_table, model_dir, f"{db}.labelled_posts")
