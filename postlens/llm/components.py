"""Connected components, computed in memory for bounded graphs or on Spark for any graph size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize


def min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum ID in each node's component. Edges are pairs of indices into `ids`."""
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, parent) rows mapping each non-root node to its component's minimum ID.

    `input_edges` has two ID columns. Each iteration repoints a node from its smallest neighbour to
    that neighbour's smallest neighbour, and reassigns its other edges to the former. Path lengths
    halve until every component is a star. Each iteration is materialized, and skewed join keys
    from large stars are salted or broadcast.
    """

    def materialize_edges(pairs: DataFrame) -> DataFrame:
        grouped = pairs.filter(F.col("a") != F.col("b")).groupBy(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        )
        return materialize(grouped.agg(F.bool_or("moved").alias("moved")), "links")

    edges = materialize_edges(
        input_edges.toDF("a", "b").withColumn("moved", F.lit(True))
    )
    while not edges.filter("moved").isEmpty():
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), "parents"
        )
        joined = lookup_join(edges, min_parents, "node")
        joined = lookup_join(
            joined, min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        edges = materialize_edges(
            joined.select(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("lowest"))
                .alias("a"),
                F.coalesce("above", "parent").alias("b"),
                (~is_min_parent | F.col("above").isNotNull()).alias("moved"),
            )
        )
    return edges.select("node", "parent")
