"""Topic model reports. The input is posts with the columns added by `TopicModel.infer`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.arrays import argmax
from postlens.operators.ranking import number_rows


def _include_missing_topics(per_topic: DataFrame, n_topics: int) -> DataFrame:
    topics = per_topic.sparkSession.range(0, n_topics, numPartitions=1)
    return topics.select(F.col("id").cast("int").alias("topic")).join(
        per_topic, "topic", "left"
    )


def compute_topic_sizes(inferred: DataFrame, n_topics: int) -> DataFrame:
    """Count posts and distinct pages per dominant topic, and add the overall `total_posts`."""
    sizes = inferred.groupBy(F.col("dominant_topic").alias("topic")).agg(
        F.count("*").alias("n_posts"), F.count_distinct("page_id").alias("n_pages")
    )
    return (
        _include_missing_topics(sizes, n_topics)
        .fillna(0, ["n_posts", "n_pages"])
        .withColumn("total_posts", inferred.agg(F.count("*")).scalar())
    )


def get_top_post_per_topic(inferred: DataFrame, n_topics: int) -> DataFrame:
    """Return each topic's highest-probability post and dominant-topic post count in one pass."""

    def build_topic_summary(topic: int) -> Column:
        probability = F.col("topic_distribution")[topic]
        return F.struct(
            F.lit(topic).alias("topic"),
            F.count_if(F.col("dominant_topic") == topic).alias("n_posts"),
            F.min_by("entry_id", F.struct(-probability, "entry_id")).alias(
                "best_entry_id"
            ),
            F.max(probability).alias("best_probability"),
            F.count("*").alias("total_posts"),
        )

    summaries = inferred.agg(
        F.array(*map(build_topic_summary, range(n_topics))).alias("topics")
    )
    return summaries.select(F.inline_outer("topics"))


def with_topic_probability(inferred: DataFrame, topic: int) -> DataFrame:
    """Add `topic_probability` for the given topic."""
    return inferred.withColumn("topic_probability", F.col("topic_distribution")[topic])


def topic_probability_order() -> list[Column]:
    """Return the sort order: `topic_probability` descending, then `entry_id` ascending."""
    return [F.desc("topic_probability"), F.asc("entry_id")]


def rank_by_topic(inferred: DataFrame, topic: int) -> DataFrame:
    """Add `topic_probability` and each post's global rank by that probability as `position`."""
    return number_rows(
        with_topic_probability(inferred, topic), topic_probability_order()
    )


def compute_page_topic_mix(inferred: DataFrame, n_topics: int) -> DataFrame:
    """Compute each page's `topic_mix`, averaged over posts with a vector, and its `main_topic`."""
    distribution = F.when(F.col("has_vector"), F.col("topic_distribution"))
    n_modelled = F.count_if("has_vector")
    means = F.array(*(F.avg(distribution[topic]) for topic in range(n_topics)))
    pages = inferred.groupBy("page_id").agg(
        F.count("*").alias("n_posts"),
        n_modelled.alias("n_modelled"),
        F.when(n_modelled > 0, means).alias("topic_mix"),
    )
    return pages.withColumn("main_topic", argmax("topic_mix"))
