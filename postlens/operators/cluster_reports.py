"""Reports on clustering results. Inputs are posts with a zero-based `cluster` assignment.

Cluster sizes can be highly skewed, so data is always reduced before being partitioned by cluster.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import argmax, array_literal
from postlens.functions.text import TermFilter
from postlens.operators.joins import with_global_aggregate
from postlens.operators.ranking import get_top_n_per_group
from postlens.operators.vocabulary import explode_term_occurrences
from postlens.sources.workspace import create_local_dataframe, materialize


def _join_centroids(cluster_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Join per-cluster results to their centroids, keeping a row for each empty cluster."""
    schema = "cluster int, centre array<double>"
    centroids_df = create_local_dataframe(
        cluster_df.sparkSession, enumerate(centres), schema
    )
    return centroids_df.join(cluster_df, "cluster", "left")


def cluster_sizes(assignments: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return the post count, page count and centroid of each cluster, largest first."""
    sizes = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_posts"), F.count_distinct("page_id").alias("n_pages")
    )
    return (
        _join_centroids(sizes, centres)
        .fillna(0, ["n_posts", "n_pages"])
        .withColumn("total_posts", assignments.agg(F.count("*")).scalar())
        .select("cluster", "n_posts", "n_pages", "total_posts", "centre")
        .orderBy(F.desc("n_posts"), "cluster")
    )


def get_representative_posts(
    assignments: DataFrame, posts: DataFrame, centres: np.ndarray, limit: int = 20
) -> DataFrame:
    """Return the `limit` distinct posts nearest each centroid, shuffling only their messages."""
    distinct_posts = assignments.select(
        "cluster", "post_id", "squared_distance"
    ).distinct()
    nearest_posts = get_top_n_per_group(
        distinct_posts, ["cluster"], ["squared_distance", "post_id"], limit
    )
    examples = (
        posts.join(F.broadcast(nearest_posts), "post_id")
        .select("cluster", "position", "post_id", "message")
        .distinct()
        .groupBy("cluster")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "post_id", "message"))
            ).alias("top")
        )
    )
    return _join_centroids(examples, centres).select(
        "cluster",
        F.coalesce("top.post_id", F.array()).alias("post_ids"),
        F.coalesce("top.message", F.array()).alias("messages"),
        assignments.agg(F.count("*")).scalar().alias("total_posts"),
        "centre",
    )


def get_distinctive_terms(
    assignments: DataFrame, rule: TermFilter, k: int, limit: int = defaults.TOP_TERMS
) -> DataFrame:
    """Return each cluster's most distinctive terms, for labeling clusters of hashed vectors.

    Let p be a term's relative frequency in the cluster (`share`) and q that across all clusters.
    `lift` is p / q. Ranking by p ln(p / q) favors terms that are both frequent and specific.
    """
    count_exprs = [F.count_if(F.col("cluster") == cluster) for cluster in range(k)]
    occurrences = explode_term_occurrences(assignments, rule, "cluster")
    term_counts = materialize(
        occurrences.groupBy("term").agg(F.array(*count_exprs).alias("counts")), "terms"
    )
    totals = (
        term_counts.agg(*(F.sum(F.col("counts")[cluster]) for cluster in range(k)))
        .fillna(0)
        .first()
    )
    global_share = sum(F.col("counts")[cluster] for cluster in range(k)) / sum(totals)
    cluster_total = F.get(array_literal(totals, "bigint"), "cluster")
    term_stats = (
        term_counts.select("*", F.posexplode("counts").alias("cluster", "occurrences"))
        .filter(F.col("occurrences") > 0)
        .withColumn("share", F.col("occurrences") / cluster_total)
        .withColumn("lift", F.col("share") / global_share)
    )
    order_by = [F.desc(F.col("share") * F.log("lift")), F.desc("share"), "term"]
    top_terms = get_top_n_per_group(term_stats, ["cluster"], order_by, limit)
    return top_terms.select(
        "cluster", "position", "term", "occurrences", "share", "lift"
    )


def _count_posts_by_page(assignments: DataFrame, k: int) -> DataFrame:
    count_exprs = [F.count_if(F.col("cluster") == cluster) for cluster in range(k)]
    return assignments.groupBy("page_id").agg(
        F.count("*").alias("n_posts"), F.array(*count_exprs).alias("cluster_posts")
    )


def _sum_cluster_counts(k: int) -> Column:
    return F.array(*(F.sum(F.col("cluster_posts")[cluster]) for cluster in range(k)))


def _with_main_cluster(counts_df: DataFrame) -> DataFrame:
    main_share = F.array_max("cluster_posts") / F.col("n_posts")
    return counts_df.withColumns(
        {"main_cluster": argmax("cluster_posts"), "main_share": main_share}
    )


def summarize_page_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Return each page's post counts by cluster, its main cluster, and how many pages share it."""
    page_stats = _with_main_cluster(_count_posts_by_page(assignments, k))
    pages_per_cluster = F.array(
        *(F.count_if(F.col("main_cluster") == cluster) for cluster in range(k))
    )
    return with_global_aggregate(
        page_stats, "cluster_pages", pages_per_cluster
    ).withColumn("cluster_pages", F.get("cluster_pages", "main_cluster"))


def summarize_language_clusters(
    assignments: DataFrame, pages: DataFrame, k: int
) -> DataFrame:
    """Return each page language's post counts by cluster and the purity of its main cluster.

    Unknown pages and pages without a language are grouped under null.
    """
    language_counts = (
        _count_posts_by_page(assignments, k)
        .join(pages.select("page_id", "page_language"), "page_id", "left")
        .groupBy("page_language")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            _sum_cluster_counts(k).alias("cluster_posts"),
        )
    )
    cluster_size = F.get(
        language_counts.agg(_sum_cluster_counts(k)).scalar(), "main_cluster"
    )
    purity = F.array_max("cluster_posts") / cluster_size
    return _with_main_cluster(language_counts).withColumn("purity", purity)


def compute_language_majority(
    assignments: DataFrame, pages: DataFrame, language: str
) -> DataFrame:
    """Return each cluster's `n_posts` and a `majority` flag for `language`.

    A majority is more than half of the cluster's posts that have a non-null page language.
    """
    n_posts = F.col("count")
    page_language = F.col("page_language")
    votes = (
        F.when(page_language == language, n_posts)
        .when(page_language != language, -n_posts)
        .otherwise(0)
    )
    return (
        assignments.groupBy("page_id", "cluster")
        .count()
        .join(pages.select("page_id", "page_language"), "page_id", "left")
        .groupBy("cluster")
        .agg(F.sum(n_posts).alias("n_posts"), (F.sum(votes) > 0).alias("majority"))
    )
