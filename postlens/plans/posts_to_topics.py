"""Pipeline that clusters raw multilingual posts, then assigns topics with a topic model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.models.topics import model_topics
from postlens.plans.post_clustering import run_post_clustering
from postlens.sources.catalog import is_finished, mark_finished, replace_table
from postlens.sources.stop_words import read_stop_words, topic_rule

log = logging.getLogger(__name__)

_POST_COLUMNS = ("post_id", "page_id", "cluster")


def run_posts_to_topics(
    spark: SparkSession,
    posts_table: str,
    pages_table: str,
    stop_words_table: str | None,
    handoff_table: str,
    run_id: str,
    partitions: int = defaults.OUTPUT_PARTITIONS,
    clusters: Sequence[int] | None = None,
    language: str = defaults.LANGUAGE,
    k: int = defaults.CLUSTERS,
    cosine: bool = False,
    buckets: int = defaults.HASH_BUCKETS,
    n_topics: int = defaults.TOPICS,
    vocabulary_size: int = defaults.VOCABULARY_SIZE,
) -> DataFrame:
    """Assign each retained post a `cluster` and, in English clusters, its dominant `topic`.

    The clustering stage overwrites `handoff_table` with the English posts and
    `<handoff_table>_others` with the remaining cluster assignments, then marks both tables as
    complete for `run_id`. The topic modelling stage reads posts only from those tables.

    Rerunning with the same `run_id` skips clustering if both completion markers exist; a new
    `run_id` runs both stages. See `run_post_clustering` and `model_topics` for the other options.
    """
    others_table = f"{handoff_table}_others"
    staging_tables = (handoff_table, others_table)
    if all(is_finished(spark, table, run_id) for table in staging_tables):
        log.info("Run %s has clustered its posts already; going on to topics", run_id)
    else:
        clustering = run_post_clustering(
            spark,
            posts_table,
            pages_table,
            stop_words_table,
            handoff_table,
            clusters,
            language,
            k,
            partitions,
            columns=(*_POST_COLUMNS, "message"),
            cosine=cosine,
            buckets=buckets,
        )
        other_posts = clustering.assignments.filter(~F.col("handed_off")).select(
            *_POST_COLUMNS
        )
        replace_table(other_posts, others_table)
        for table in staging_tables:
            mark_finished(spark, table, run_id)

    term_filter = topic_rule(read_stop_words(spark, stop_words_table))
    handoff_posts = spark.table(handoff_table)
    _, predictions = model_topics(
        handoff_posts,
        term_filter,
        _POST_COLUMNS,
        n_topics,
        vocabulary_size,
        whole_mix=False,
    )
    topic_col = F.col("dominant_topic").alias("topic")
    post_topics = predictions.select(*_POST_COLUMNS, topic_col, "topic_probability")
    return post_topics.unionByName(spark.table(others_table), allowMissingColumns=True)
