"""Topic modelling job for a catalog table of posts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import array_literal
from postlens.functions.text import strip_punctuation
from postlens.models.topics import TopicModel, model_topics
from postlens.operators.posts import MessageCounts
from postlens.operators.topic_reports import (
    get_top_post_per_topic,
    topic_probability_order,
    with_topic_probability,
)
from postlens.operators.words import count_words
from postlens.sources import schemas
from postlens.sources.catalog import read_catalog_table
from postlens.sources.files import spread
from postlens.sources.stop_words import read_stop_words, topic_rule
from postlens.sources.workspace import deliver, materialize, require_no_existing_output


@dataclass(frozen=True)
class TopicStudy:
    """Results of the topic modelling job. `summary` has one row per topic."""

    messages: MessageCounts
    model: TopicModel
    summary: DataFrame
    probabilities: DataFrame
    ordered_posts: DataFrame


def run_topic_model(
    spark: SparkSession,
    posts_table: str,
    stop_words_table: str | None,
    order_by_topic: int = 0,
    n_topics: int = defaults.TOPICS,
    vocabulary_size: int = defaults.VOCABULARY_SIZE,
    output_dir: str | None = None,
) -> TopicStudy:
    """Clean the posts in a catalog table, count their words, and fit and summarise a topic model.

    Writes two datasets to `output_dir`: the per-post topic probabilities, and the cleaned posts
    sorted by the probability of `order_by_topic`. Rows are keyed by a unique `entry_id`, which is
    generated if the column is missing, as it is in the clustering job's output. If
    `stop_words_table` is None, MLlib's English stop words are used.
    """
    if not 0 <= order_by_topic < n_topics:
        raise ValueError(f"There is no topic {order_by_topic} among {n_topics} topics.")
    require_no_existing_output(spark, output_dir)
    posts = read_catalog_table(spark, posts_table, schemas.PAGE_MESSAGES)
    term_filter = topic_rule(read_stop_words(spark, stop_words_table))
    n_rows = posts.count()
    if "entry_id" not in posts.columns:
        posts = materialize(
            posts.withColumn("entry_id", F.monotonically_increasing_id()), "posts"
        )

    posts = spread(posts.select("entry_id", "page_id", "message"))
    model, predictions = model_topics(
        posts, term_filter, n_topics=n_topics, vocabulary_size=vocabulary_size
    )
    # Run inference on rows that still include the message, so only the sort has to shuffle it.
    scored_posts = with_topic_probability(model.assign(posts), order_by_topic).select(
        *predictions.columns,
        "topic_probability",
        strip_punctuation("message").alias("message"),
    )
    ordered_posts = deliver(
        scored_posts.orderBy(topic_probability_order()), "posts_by_topic", output_dir
    )
    probabilities = deliver(
        ordered_posts.select(*predictions.columns), "topic_probabilities", output_dir
    )
    message_counts = MessageCounts(n_rows, n_null=n_rows - probabilities.count())
    message_counts.report(posts_table)

    top_terms = [
        [entry.term for entry in terms]
        for terms in model.heaviest_terms(defaults.TOP_TERMS)
    ]
    top_posts = get_top_post_per_topic(probabilities, n_topics)
    summary = top_posts.select(
        "topic",
        F.get(array_literal(top_terms, "array<string>"), "topic").alias("top_terms"),
        *top_posts.columns[1:],
        count_words(spread(posts))
        .select("distinct_words")
        .scalar()
        .alias("distinct_words"),
    )
    return TopicStudy(
        message_counts,
        model,
        summary,
        probabilities,
        ordered_posts.orderBy(topic_probability_order()),
    )
