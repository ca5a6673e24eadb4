"""Streaming jobs that process the files currently available in the source tables.

Reuse the same `folder` to process only files added since the last run, or pass a trigger
`interval` such as "5 minutes" to keep running.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.saved import save_if_absent
from postlens.models.topics import model_topics
from postlens.queries._shared import WITH_KEPT_POSTS, load_crawled_posts, topic_corpus
from postlens.sources.files import read_table, stream_table
from postlens.sources.stop_words import build_clustering_rule, content_rule
from postlens.sources.workspace import create_local_dataframe, make_unique_path
from postlens.streaming import activity, posts, topics

log = logging.getLogger(__name__)

MODEL_FITTED_BEFORE = date(2018, 7, 1)


def stream_recency_frequency(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each account's recency, frequency and next-day label."""
    history = stream_table(spark, data_dir, "posting_history")
    folder = folder or make_unique_path(spark, "recency")
    return activity.track_recency_frequency(history, folder, interval=interval)


STREAM_RECENCY_FREQUENCY_SQL = """
    SELECT influencer_id, count(*) AS number_of_posts, max(post_date) AS last_post,
           (DATE '2018-07-31' - max(post_date))::INT AS time_from_last_post,
           (influencer_id IN (SELECT influencer_id FROM posting_history
                              WHERE post_date = '2018-08-01'))::INT AS label
    FROM posting_history WHERE post_date <= '2018-07-31' GROUP BY influencer_id
"""


def stream_active_days(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the posting history stream to one row per account and active day."""
    history = stream_table(spark, data_dir, "posting_history")
    return activity.feed_active_days(
        history, folder or make_unique_path(spark, "active_days"), interval
    )


STREAM_ACTIVE_DAYS_SQL = """
    SELECT DISTINCT influencer_id, post_date FROM posting_history WHERE post_date IS NOT NULL
"""


def stream_daily_interest_activity(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count posts per day and interest, updating the counts for late-arriving posts."""
    return activity.track_daily_interest_activity(
        stream_table(spark, data_dir, "posting_history"),
        read_table(spark, data_dir, "influencers"),
        folder or make_unique_path(spark, "daily_activity"),
        interval,
    )


STREAM_DAILY_INTEREST_ACTIVITY_SQL = """
    SELECT post_date, interest, count(*) AS n_posts,
           count(*) FILTER (loaded_at::DATE - post_date >= 2) AS n_late
    FROM posting_history
    JOIN (SELECT DISTINCT influencer_id, unnest(interests) AS interest FROM influencers)
        USING (influencer_id)
    WHERE post_date IS NOT NULL AND interest IS NOT NULL GROUP BY ALL
"""


def stream_term_counts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update term counts and document frequencies over deduplicated posts."""
    rule = build_clustering_rule(read_table(spark, data_dir, "stop_words"))
    post_stream = stream_table(spark, data_dir, "page_posts")
    folder = folder or make_unique_path(spark, "term_counts")
    return posts.track_term_counts(post_stream, rule, folder, interval)


STREAM_TERM_COUNTS_SQL = f"""{WITH_KEPT_POSTS}
    SELECT term, count(*) AS occurrences, count(DISTINCT post_id) AS doc_freq
    FROM (SELECT post_id, unnest(terms) AS term FROM (SELECT DISTINCT * FROM kept_posts))
    GROUP BY term
"""


def stream_cluster_assignment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
    fit_dir: str | None = None,
) -> DataFrame:
    """Assign each incoming post to a cluster, using a model fitted once on posts before July.

    Training data is read from `fit_dir`, which defaults to `data_dir`. If there is no training
    data, no model is saved and no input is consumed, so a later run can process the pending posts.
    """
    folder = folder or make_unique_path(spark, "cluster_assignment")

    def fit_and_save(path: str) -> None:
        crawled_posts, rule = load_crawled_posts(spark, fit_dir or data_dir)
        posts.save_cluster_model(crawled_posts, rule, MODEL_FITTED_BEFORE, path)

    try:
        model_path = save_if_absent(spark, folder, fit_and_save)
    except posts.NoTrainingDataError as error:
        log.warning("%s Arriving posts are left for a later run.", error)
        return create_local_dataframe(
            spark, [], "post_id bigint, page_id bigint, is_new boolean, cluster int"
        )
    post_stream = stream_table(spark, data_dir, "page_posts")
    return posts.assign_clusters(post_stream, model_path, folder, interval)


def stream_topic_assignment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Infer each incoming post's topic distribution with a model fitted once on the topic corpus."""
    folder = folder or make_unique_path(spark, "topic_assignment")

    def fit_and_save(path: str) -> None:
        model, _ = model_topics(
            *topic_corpus(spark, data_dir, content_rule), columns=()
        )
        model.save(spark, path)

    model_path = save_if_absent(spark, folder, fit_and_save)
    post_stream = stream_table(spark, data_dir, "page_posts")
    return posts.assign_topics(post_stream, model_path, folder, interval)


def stream_topic_model_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each topic's top terms after every micro-batch that updates the model."""
    rule = content_rule(read_table(spark, data_dir, "stop_words"))
    post_stream = stream_table(spark, data_dir, "topic_corpus")
    folder = folder or make_unique_path(spark, "topic_refresh")
    return topics.build_topic_timeline(
        topics.refresh_topics(post_stream, rule, folder, interval=interval)
    )


def stream_topic_drift(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each topic's top terms after every month of the feed, to track topic drift."""
    rule = content_rule(read_table(spark, data_dir, "stop_words"))
    post_stream = stream_table(spark, data_dir, "topic_feed")
    folder = folder or make_unique_path(spark, "topic_drift")
    month = F.trunc("loaded_at", "month")
    models = topics.refresh_topics(
        post_stream, rule, folder, interval=interval, period=month
    )
    return topics.build_topic_timeline(models)
