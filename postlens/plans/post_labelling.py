"""Fit and save the cluster and topic models, then use them to label other crawls in later runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import defaults
from postlens.models.clusters import PostClusterer, cluster_posts
from postlens.models.saved import save_if_absent, find_saved_model
from postlens.models.topics import TopicModel, model_topics
from postlens.plans.post_clustering import choose_clusters, validate_cluster_ids
from postlens.sources import schemas
from postlens.sources.catalog import read_catalog_table, replace_table
from postlens.sources.files import spread
from postlens.sources.stop_words import (
    build_clustering_rule,
    read_stop_words,
    topic_rule,
)
from postlens.sources.workspace import create_local_dataframe


@dataclass(frozen=True)
class PostLabeller:
    """A cluster model, the clusters selected for topic inference, and the topic model."""

    clusterer: PostClusterer
    kept_clusters: list[int]
    topics: TopicModel

    def label(self, posts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return `columns`, `cluster` and `topic` for posts long enough to cluster, in one pass.

        Posts outside `kept_clusters` skip topic inference and get a null topic.
        """
        is_selected = F.col("cluster").isin(self.kept_clusters)
        clustered = self.clusterer.assign(posts)
        masked = clustered.withColumn(
            "message", F.when(is_selected, F.col("message")).otherwise(" ")
        )
        topic = F.when(is_selected, F.col("dominant_topic")).alias("topic")
        return self.topics.assign(masked, whole_mix=False).select(
            *columns, "cluster", topic
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both models and the selected cluster ids to a new directory."""
        self.clusterer.save(spark, f"{path}/cluster_model")
        self.topics.save(spark, f"{path}/topic_model")
        clusters_df = create_local_dataframe(
            spark, [[self.kept_clusters]], "clusters array<int>"
        )
        clusters_df.write.parquet(f"{path}/kept_clusters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PostLabeller":
        """Load a labeller written by `save`."""
        return cls(
            PostClusterer.load(spark, f"{path}/cluster_model"),
            spark.read.parquet(f"{path}/kept_clusters").first().clusters,
            TopicModel.load(spark, f"{path}/topic_model"),
        )


def fit_post_labeller(
    spark: SparkSession,
    posts_table: str,
    pages_table: str,
    stop_words_table: str | None,
    model_dir: str,
    clusters: Sequence[int] | None = None,
    language: str = defaults.LANGUAGE,
    k: int = defaults.CLUSTERS,
    cosine: bool = True,
    buckets: int = defaults.HASH_BUCKETS,
    n_topics: int = defaults.TOPICS,
    vocabulary_size: int = defaults.VOCABULARY_SIZE,
) -> PostLabeller:
    """Cluster the posts, fit topics on the selected clusters, and save both models in `model_dir`.

    If `clusters` is not given, a cluster is selected when most of its posts with a declared page
    language match `language`. Raises FileExistsError if `model_dir` already contains a model.
    """
    validate_cluster_ids(clusters, k)
    if find_saved_model(spark, model_dir):
        raise FileExistsError(
            f"{model_dir} holds a model; give each fit its own folder."
        )
    posts = spread(read_catalog_table(spark, posts_table, schemas.PAGE_MESSAGES))
    pages = read_catalog_table(spark, pages_table, schemas.PAGE_LANGUAGES)
    stop_words = read_stop_words(spark, stop_words_table)

    rule = build_clustering_rule(stop_words)
    clusterer, clustered = cluster_posts(
        posts, rule, ["page_id", "message"], k, buckets, cosine
    )
    _, selected_clusters = choose_clusters(clustered, pages, language, clusters)
    selected_posts = clustered.filter(F.col("cluster").isin(selected_clusters)).select(
        "message"
    )
    topic_model, _ = model_topics(
        selected_posts,
        topic_rule(stop_words),
        (),
        n_topics,
        vocabulary_size,
        whole_mix=False,
    )
    labeller = PostLabeller(clusterer, selected_clusters, topic_model)
    save_if_absent(spark, model_dir, lambda path: labeller.save(spark, path))
    return labeller


def label_posts(
    spark: SparkSession,
    id_columns: Mapping[str, str],
    model_dir: str,
    output_table: str,
) -> DataFrame:
    """Label posts from the given tables with the saved models and overwrite `output_table`.

    `id_columns` maps each table to the column used as `id`; `source` is the unqualified table name.
    The models are not refitted, so identical messages get the same labels across tables and runs.
    """
    path = find_saved_model(spark, model_dir)
    if path is None:
        raise FileNotFoundError(f"{model_dir} holds no finished model.")
    source_dfs = [
        read_catalog_table(
            spark, table, {id_column: "bigint", **schemas.PAGE_MESSAGES}
        ).select(
            F.lit(table.rpartition(".")[2]).alias("source"),
            F.col(id_column).alias("id"),
            *schemas.PAGE_MESSAGES,
        )
        for table, id_column in id_columns.items()
    ]
    posts = spread(reduce(DataFrame.union, source_dfs))
    labelled = PostLabeller.load(spark, path).label(posts, ["source", "id", "page_id"])
    return replace_table(labelled, output_table)
