"""Streaming jobs over crawled posts. See `runner` for `folder` and `interval`."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import day_literal
from postlens.functions.text import TermFilter
from postlens.models.clusters import PostClusterer, cluster_posts
from postlens.models.topics import TopicModel
from postlens.operators.posts import drop_null_messages
from postlens.operators.vocabulary import term_statistics
from postlens.sources.summary_table import SummaryTable
from postlens.streaming.runner import (
    append_to_folder,
    deduplicate_stream,
    merge_into_table,
    result_path,
)


def track_term_counts(
    posts: DataFrame, rule: TermFilter, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain per-term `occurrences` and `doc_freq` for deduplicated posts in a summary table.

    The streaming state stores only post IDs, not messages.
    """
    schema = {"term": "string", "occurrences": "bigint", "doc_freq": "bigint"}
    measures = {"occurrences": F.sum, "doc_freq": F.sum}
    table = SummaryTable(posts.sparkSession, result_path(folder), schema, measures)
    unique_posts = deduplicate_stream(
        drop_null_messages(posts).select("post_id", "message"), "post_id"
    )
    return merge_into_table(
        unique_posts, partial(term_statistics, rule=rule), table, folder, interval
    )


class NoTrainingDataError(LookupError):
    """Raised when no post before the training cutoff is long enough to fit the cluster model."""


def save_cluster_model(
    posts: DataFrame, rule: TermFilter, cutoff: date, path: str
) -> None:
    """Fit weights and centroids on posts before `cutoff`; save them with the training post IDs."""
    training_posts = posts.filter(
        F.col("created_at").cast("date") < day_literal(cutoff)
    )
    model, assignments = cluster_posts(training_posts, rule, ["post_id"])
    if not len(model.centres):
        raise NoTrainingDataError(
            f"No post created before {cutoff} is long enough to cluster."
        )
    assignments.select("post_id").distinct().write.parquet(f"{path}/fitted_posts")
    model.save(posts.sparkSession, path)


def assign_clusters(
    posts: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Append each incoming post's cluster using a saved model, without state or retraining.

    `is_new` flags posts that were not in the training set, regardless of their age. The join that
    computes it shuffles IDs, not messages.
    """
    spark = posts.sparkSession
    training_ids = spark.read.parquet(f"{model_path}/fitted_posts").withColumn(
        "fitted", F.lit(True)
    )
    assignments = (
        PostClusterer.load(spark, model_path)
        .assign(posts)
        .join(training_ids, "post_id", "left")
    )
    columns = "post_id", "page_id", F.isnull("fitted").alias("is_new"), "cluster"
    return append_to_folder(assignments.select(*columns), folder, interval)


def assign_topics(
    posts: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Append per-post topic distributions from a saved model, with no state, shuffle or refit."""
    assignments = TopicModel.load(posts.sparkSession, model_path).assign(posts)
    columns = "post_id", "page_id", "has_vector", "topic_distribution", "dominant_topic"
    return append_to_folder(assignments.select(*columns), folder, interval)
