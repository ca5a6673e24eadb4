"""Queries that cluster the crawled posts by content using k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.models import clusters
from postlens.models.evaluation import compute_silhouette_scores
from postlens.models.kmeans import fit_centres
from postlens.operators import cluster_reports
from postlens.operators.posts import sample_per_page
from postlens.plans.post_clustering import run_post_clustering
from postlens.queries._shared import load_crawled_posts, build_hashed_corpus
from postlens.sources.catalog import register_tables
from postlens.sources.files import read_table
from postlens.sources.workspace import deliver

SWEPT_CLUSTER_COUNTS = range(4, 9)


def kmeans_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each retained post to one of five clusters, with its squared centroid distance."""
    _, assignments = clusters.cluster_posts(*load_crawled_posts(spark, data_dir))
    return assignments


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, page count and centroid of each cluster, largest first."""
    model, assignments = clusters.cluster_posts(
        *load_crawled_posts(spark, data_dir), ["page_id"]
    )
    return cluster_reports.cluster_sizes(assignments, model.centres)


def kmeans_cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 20 most representative posts. Use `kmeans_cluster_posts` to get all."""
    model, assignments = clusters.cluster_posts(
        *load_crawled_posts(spark, data_dir), ["post_id"]
    )
    posts = read_table(spark, data_dir, "page_posts")
    return cluster_reports.get_representative_posts(assignments, posts, model.centres)


def kmeans_cluster_posts(
    spark: SparkSession, data_dir: str, cluster: int = 0
) -> DataFrame:
    """Return all posts in the given cluster, for inspection or export."""
    columns = ["post_id", "page_id", "message"]
    _, assignments = clusters.cluster_posts(
        *load_crawled_posts(spark, data_dir), columns
    )
    return assignments.filter(F.col("cluster") == cluster).select(*columns)


def kmeans_cluster_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's ten most distinctive terms, as hashed centroids are not interpretable."""
    posts, term_filter = load_crawled_posts(spark, data_dir)
    _, assignments = clusters.cluster_posts(posts, term_filter, ["message"])
    return cluster_reports.get_distinctive_terms(
        assignments, term_filter, defaults.CLUSTERS
    )


def kmeans_cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's silhouette score and nearest neighbouring cluster."""
    corpus = build_hashed_corpus(spark, data_dir)
    (centroids,) = fit_centres(corpus, [defaults.CLUSTERS])
    return compute_silhouette_scores(corpus.vectors, centroids)


def kmeans_page_balanced_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on up to 100 posts per page so no page dominates; assign all retained posts."""
    posts, term_filter = load_crawled_posts(spark, data_dir)
    model, _ = clusters.cluster_posts(sample_per_page(posts), term_filter, columns=())
    return model.assign(posts).select(
        "post_id", "page_id", "cluster", "squared_distance"
    )


def kmeans_cosine_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster by cosine distance over an explicit vocabulary; label clusters by their top terms."""
    _, assignments = clusters.cluster_by_cosine(*load_crawled_posts(spark, data_dir))
    return assignments


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster sizes and compactness for k from 4 to 8, to help choose k."""
    return clusters.sweep_cluster_counts(
        build_hashed_corpus(spark, data_dir), SWEPT_CLUSTER_COUNTS
    )


def kmeans_language_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts by language, initialising k-means from the pages' declared languages."""
    corpus = build_hashed_corpus(spark, data_dir, "post_id", "page_id")
    assignments = clusters.cluster_from_languages(
        corpus, read_table(spark, data_dir, "fan_pages")
    )
    return assignments.select("post_id", "cluster_language", "squared_distance")


def cluster_language_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cluster assignments and summarise how closely they match the page languages."""
    assignments = deliver(
        kmeans_post_clusters(spark, data_dir), "post_clusters", output_dir
    )
    pages = read_table(spark, data_dir, "fan_pages")
    return cluster_reports.summarize_language_clusters(
        assignments, pages, defaults.CLUSTERS
    )


def page_main_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cluster assignments and return the most frequent cluster for each page."""
    assignments = deliver(
        kmeans_post_clusters(spark, data_dir), "post_clusters", output_dir
    )
    return cluster_reports.summarize_page_clusters(assignments, defaults.CLUSTERS)


def post_clustering_job(
    spark: SparkSession, data_dir: str, output_table: str | None = None
) -> DataFrame:
    """Cluster the posts and save the English clusters as the input table for topic modelling."""
    table_names = ("page_posts", "fan_pages", "stop_words")
    db = register_tables(spark, data_dir, *table_names)
    input_tables = (f"{db}.{name}" for name in table_names)
    return run_post_clustering(
        spark, *input_tables, output_table or f"{db}.english_posts"
    ).assignments
