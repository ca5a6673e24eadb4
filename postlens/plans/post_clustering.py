"""Cluster raw posts by content and write one language's posts for downstream topic modelling."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.models.clusters import PostClusterer, cluster_posts
from postlens.operators.cluster_reports import compute_language_majority
from postlens.operators.posts import MessageCounts, report_null_messages
from postlens.sources import schemas
from postlens.sources.catalog import (
    InputSummary,
    read_catalog_table,
    replace_table,
    report_input,
)
from postlens.sources.files import spread
from postlens.sources.stop_words import build_clustering_rule, read_stop_words
from postlens.sources.workspace import materialize

log = logging.getLogger(__name__)

HANDOFF_COLUMNS = ("page_id", "message")


@dataclass(frozen=True)
class PostClustering:
    """Job results. `assignments` has each clustered post's `cluster` and `handed_off` flag."""

    inputs: list[InputSummary]
    messages: MessageCounts
    cluster_sizes: dict[int, int]
    saved_clusters: list[int]
    model: PostClusterer
    assignments: DataFrame


def save_handoff(
    posts: DataFrame,
    table: str,
    partitions: int = defaults.OUTPUT_PARTITIONS,
    columns: Sequence[str] = HANDOFF_COLUMNS,
) -> DataFrame:
    """Repartition the posts evenly into `partitions`, overwrite `table` and read it back."""
    return replace_table(posts.select(*columns).repartition(partitions), table)


def validate_cluster_ids(clusters: Sequence[int] | None, k: int) -> None:
    """Fail fast on out-of-range cluster ids, before the expensive model fit."""
    if not set(clusters or ()) <= set(range(k)):
        raise ValueError(
            f"Clusters are numbered from 0 to {k - 1}; got {list(clusters)}."
        )


def choose_clusters(
    clustered: DataFrame,
    pages: DataFrame,
    language: str,
    clusters: Sequence[int] | None,
) -> tuple[dict[int, int], list[int]]:
    """Return cluster sizes, largest first, and `clusters` (default: those mostly in `language`)."""
    cluster_stats = compute_language_majority(clustered, pages, language).collect()
    cluster_stats.sort(key=lambda row: (-row.n_posts, row.cluster))
    sizes = {row.cluster: row.n_posts for row in cluster_stats}
    if clusters is None:
        clusters = [row.cluster for row in cluster_stats if row.majority]
    log.info(
        "Posts per cluster, largest first: %s; keeping clusters %s", sizes, clusters
    )
    return sizes, sorted(clusters)


def run_post_clustering(
    spark: SparkSession,
    posts_table: str,
    pages_table: str,
    stop_words_table: str | None,
    output_table: str,
    clusters: Sequence[int] | None = None,
    language: str = defaults.LANGUAGE,
    k: int = defaults.CLUSTERS,
    partitions: int = defaults.OUTPUT_PARTITIONS,
    columns: Sequence[str] = HANDOFF_COLUMNS,
    cosine: bool = False,
    buckets: int = defaults.HASH_BUCKETS,
) -> PostClustering:
    """Cluster the posts and overwrite `output_table` with those in the selected clusters.

    Posts cluster mostly by language. If `clusters` is not given, a cluster is selected when most of
    its posts with a declared page language match `language`. Messages are written unchanged.
    Without a `stop_words_table`, MLlib's English stop words are used. `k`, `cosine` and `buckets`
    are passed to `cluster_posts`.
    """
    validate_cluster_ids(clusters, k)
    posts = read_catalog_table(spark, posts_table, schemas.POST_MESSAGES)
    pages = read_catalog_table(spark, pages_table, schemas.PAGE_LANGUAGES)
    rule = build_clustering_rule(read_stop_words(spark, stop_words_table))
    inputs = [report_input(spark, table) for table in (posts_table, pages_table)]
    message_counts = report_null_messages(posts, posts_table)

    passthrough_columns = list(schemas.POST_MESSAGES)
    model, clustered = cluster_posts(
        spread(posts), rule, passthrough_columns, k, buckets, cosine
    )
    # Reassigning the stored vectors when writing the output is cheaper than storing messages twice.
    assignments = materialize(
        clustered.select("post_id", "page_id", "cluster"), "assignments"
    )
    sizes, clusters = choose_clusters(assignments, pages, language, clusters)

    is_selected = F.col("cluster").isin(clusters)
    save_handoff(clustered.filter(is_selected), output_table, partitions, columns)
    assignments = assignments.withColumn("handed_off", is_selected)
    return PostClustering(inputs, message_counts, sizes, clusters, model, assignments)
