"""Tabular views of fitted tree models. Table size depends only on depth and number of trees."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.classifiers import Classifier
from postlens.operators.joins import with_global_aggregate
from postlens.sources.workspace import create_local_dataframe, make_unique_path


def read_nodes(spark: SparkSession, model: Classifier) -> pd.DataFrame:
    """Return the nodes of a tree or forest, with parents ordered before their children.

    `left` and `right` are node ids within the tree, or -1 for a leaf. PySpark does not expose
    tree nodes, so this saves the model and reads them from its Parquet data.
    """
    model_path = make_unique_path(spark, "trees")
    model.predictor.save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data")
    if "treeID" in model_df.columns:
        model_df = model_df.select(F.col("treeID").alias("tree"), "nodeData.*")
    else:
        model_df = model_df.withColumn("tree", F.lit(0))
    nodes = model_df.select(
        "tree",
        "id",
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("slot"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("prediction").alias("score"),
        F.col("impurityStats")[0].cast("bigint").alias("n_rows"),
        F.col("impurityStats")[1].cast("bigint").alias("n_positive"),
    )
    return nodes.toArrow().to_pandas().sort_values(["tree", "id"], ignore_index=True)


def extract_tree_rules(spark: SparkSession, model: Classifier) -> DataFrame:
    """Return one human-readable decision rule per node.

    `path` encodes the branches from the root as L and R, and `conditions` lists their predicates.
    An internal node sends rows with `feature` <= `threshold` left; both are null for a leaf.
    `score` is the node's prediction, based on the training counts `n_rows` and `n_positive`.
    """
    feature_names = model.feature_names
    pending_paths: dict[tuple[int, int], tuple[str, list[str]]] = {}
    rows = []
    for node in read_nodes(spark, model).itertuples():
        path, conditions = pending_paths.pop((node.tree, node.id), ("", []))
        split = (None, None)
        if node.left >= 0:
            feature, threshold = split = (feature_names[node.slot], node.threshold)
            pending_paths[node.tree, node.left] = (
                path + "L",
                [*conditions, f"{feature} <= {threshold}"],
            )
            pending_paths[node.tree, node.right] = (
                path + "R",
                [*conditions, f"{feature} > {threshold}"],
            )
        node_stats = (node.n_rows, node.n_positive, node.score)
        rows.append((node.tree, path, *split, *node_stats, " and ".join(conditions)))
    return create_local_dataframe(
        spark,
        rows,
        "tree int, path string, feature string, threshold double, "
        "n_rows bigint, n_positive bigint, score double, conditions string",
    )


def summarise_trees(rules: DataFrame) -> DataFrame:
    """Return the size, depth and root split of each tree in `rules`. Trees have equal weight."""
    tree_stats = rules.groupBy("tree").agg(
        F.count("*").cast("int").alias("nodes"),
        F.count_if(F.isnull("feature")).cast("int").alias("leaves"),
        F.max(F.length("path")).alias("depth"),
        F.max(F.when(F.col("path") == "", F.col("feature"))).alias("root_feature"),
        F.lit(1.0).alias("weight"),
    )
    return with_global_aggregate(tree_stats, "total_nodes", F.sum("nodes").cast("int"))


def feature_importances(spark: SparkSession, model: Classifier) -> DataFrame:
    """Return normalized impurity-based feature importances in descending order."""
    importances = zip(
        model.feature_names, model.predictor.featureImportances.toArray(), strict=True
    )
    ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
    rows = [(position, *entry) for position, entry in enumerate(ranked, start=1)]
    return create_local_dataframe(
        spark, rows, "position int, feature string, importance double"
    )
