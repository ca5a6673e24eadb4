"""Cross-validated grid search over random forest depth and number of trees.

Trees grow greedily from the root, so truncating a deep forest to depth 3 gives exactly the forest
trained at that depth. Each fold therefore fits one forest per size at the maximum depth and
truncates it for the others. Nine grid points and three folds take 9 fits, versus 27 with
`CrossValidator`.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.draws import uniform_hash
from postlens.models.classifiers import Classifier, fit_forest, fit_forests
from postlens.models.training import FeatureSet, TrainingSet, count_examples
from postlens.models.trees import read_nodes
from postlens.operators.roc import compute_roc_auc
from postlens.session import map_concurrently


class GridPoint(NamedTuple):
    """A hyperparameter combination. Sorts by depth, then by number of trees."""

    max_depth: int
    num_trees: int


@dataclass(frozen=True)
class TuningResult:
    """Mean ROC AUC per grid point, the best grid point, and its model refitted on all folds."""

    mean_auc: Mapping[GridPoint, float | None]
    best: GridPoint
    model: Classifier


def _traverse_forest(
    nodes: pd.DataFrame, feature_matrix: np.ndarray, depths: Sequence[int]
) -> dict[int, np.ndarray]:
    """Traverse every tree for each feature row and sum the node scores at each requested depth."""
    node_idx = np.arange(len(nodes))
    root_idx = node_idx - nodes["id"].to_numpy()
    is_leaf = nodes["left"].to_numpy() < 0
    left, right = (
        np.where(is_leaf, node_idx, root_idx + nodes[side])
        for side in ("left", "right")
    )
    feature_idx, threshold, score = (
        nodes[name].to_numpy() for name in ("slot", "threshold", "score")
    )

    row_idx = np.arange(len(feature_matrix))
    score_sums = {depth: np.zeros(len(feature_matrix)) for depth in depths}
    for root in np.unique(root_idx):
        current = np.full(len(feature_matrix), root)
        for depth in range(max(depths) + 1):
            if depth in score_sums:
                score_sums[depth] += score[current]
            current = np.where(
                feature_matrix[row_idx, feature_idx[current]] <= threshold[current],
                left[current],
                right[current],
            )
    return score_sums


def score_by_depth(
    forest: Classifier, counts_df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Score aggregated examples with the forest truncated to each `max_depth`."""
    spark = counts_df.sparkSession
    num_trees = forest.predictor.getNumTrees
    broadcast_nodes = spark.sparkContext.broadcast(read_nodes(spark, forest))

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            feature_matrix = np.stack(batch.pop("values"))
            for depth, score_sum in _traverse_forest(
                broadcast_nodes.value, feature_matrix, depths
            ).items():
                yield batch.assign(
                    max_depth=depth, num_trees=num_trees, score=score_sum / num_trees
                )

    values_col = vector_to_array("features").alias("values")
    schema = "label int, weight bigint, max_depth int, num_trees int, score double"
    return (
        forest.encode(counts_df)
        .select("label", "weight", values_col)
        .mapInPandas(score_batches, schema)
    )


def tune_forest(
    examples: DataFrame,
    features: FeatureSet,
    depths: Sequence[int] = defaults.DEPTH_GRID,
    sizes: Sequence[int] = defaults.SIZE_GRID,
    folds: int = defaults.FOLDS,
    seed: int = defaults.SPLIT_SEED,
) -> TuningResult:
    """Cross-validate the parameter grid and refit the best model on all training examples.

    Ties are broken by smaller depth, then fewer trees. AUC is undefined for single-class folds,
    so they are excluded from the mean.
    """
    fold_col = F.floor(uniform_hash("influencer_id", seed, "fold") * folds)
    counts_df = count_examples(examples, features, fold_col.alias("fold"))

    def evaluate_fold(fold: int) -> list[Row]:
        is_validation = F.col("fold") == fold
        training_set = TrainingSet.of_cells(counts_df.where(~is_validation), features)
        forests = fit_forests(training_set, sizes, max(depths))
        scored_dfs = (
            score_by_depth(forest, counts_df.where(is_validation), depths)
            for forest in forests
        )
        predictions = reduce(DataFrame.union, scored_dfs)
        return (
            compute_roc_auc(predictions, GridPoint._fields, "weight").dropna().collect()
        )

    fold_aucs = defaultdict(list)
    for rows in map_concurrently(examples.sparkSession, evaluate_fold, range(folds)):
        for row in rows:
            fold_aucs[GridPoint(row.max_depth, row.num_trees)].append(row.auc)

    param_grid = sorted(GridPoint(depth, size) for depth in depths for size in sizes)
    mean_auc = {
        params: fmean(fold_aucs[params]) if fold_aucs[params] else None
        for params in param_grid
    }
    best_params = max(param_grid, key=lambda params: mean_auc[params] or 0.0)
    model = fit_forest(
        TrainingSet.of_cells(counts_df, features),
        best_params.num_trees,
        best_params.max_depth,
    )
    return TuningResult(mean_auc, best_params, model)
