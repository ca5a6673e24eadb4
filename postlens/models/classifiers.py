"""Binary classifiers that predict the probability of label 1.

Trees are trained as regression trees on the 0/1 label. Variance is then half the Gini impurity, so
the splits match those of a classification tree, and each leaf predicts its positive rate. MLlib's
classification trees merge leaves that predict the same class, which on imbalanced data loses much
of the ranking that ROC AUC measures.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.models.forests import ROWS_PER_REPLY, Forest
from postlens.models.layout import (
    repartition_deterministically,
    expand_and_repartition,
    task_count,
)
from postlens.models.training import TrainingSet
from postlens.session import map_concurrently

# Returning a task's result in each training iteration costs about as much as this many input rows.
_TASK_RESULT_COST_CELLS = 100_000

_TREE_BINS = 256

# Prevents floating-point noise from counting as information gain.
_MIN_GAIN = 1e-12

_NULL_CATEGORY = " is null"


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline of feature encoding stages followed by a predictor."""

    pipeline: PipelineModel

    @property
    def predictor(self) -> Model:
        """The MLlib model at the end of the pipeline."""
        return self.pipeline.stages[-1]

    @property
    def feature_names(self) -> list[str]:
        """The name of each slot in the feature vector, such as `age` or `interest=Cooking`."""
        _, *one_hot, assembler, _ = self.pipeline.stages
        names = [column.removeprefix("_") for column in assembler.getInputCols()]
        if one_hot:
            category = names.pop()
            names += [category + label for label in one_hot[0].vocabulary]
        return names

    def encode(self, examples: DataFrame) -> DataFrame:
        """Add the `features` vector used as input to the predictor."""
        encoded = PipelineModel(self.pipeline.stages[:-1]).transform(examples)
        return encoded.select(*examples.columns, "features")

    def score(self, examples: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1. Rows with null or unseen values are kept."""
        scored = self.pipeline.transform(examples)
        is_logistic = "probability" in scored.columns
        score = (
            vector_to_array("probability")[1] if is_logistic else F.col("prediction")
        )
        return scored.select(*examples.columns, score.alias("score"))

    def save(self, path: str) -> None:
        """Write the model to a new folder in MLlib's native format."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))


def _build_feature_stages(training: TrainingSet, log_scale: bool) -> list[Transformer]:
    """Build the stages that encode raw columns as `features`. None needs a pass over the data."""
    features = training.features
    select_exprs = []
    for name in features.numeric:
        value = training.filled(name)
        select_exprs.append(
            f"log1p(greatest({value}, 0)) _{name}" if log_scale else f"{value} _{name}"
        )
    one_hot = []
    if features.category:
        # CountVectorizer one-hot encodes a single-element list (all zeros for unseen values).
        # Unlike OneHotEncoder, its output is treated as continuous, so every split has a threshold.
        select_exprs.append(
            f"array(coalesce('=' || {features.category}, '{_NULL_CATEGORY}')) _labels"
        )
        labels = [f"={value}" for value in training.categories] + [_NULL_CATEGORY]
        one_hot = [
            CountVectorizerModel.from_vocabulary(
                labels, "_labels", f"_{features.category}"
            )
        ]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        *one_hot,
        VectorAssembler(
            inputCols=[f"_{name}" for name in features.columns], outputCol="features"
        ),
    ]


def _partition_weighted_cells(training: TrainingSet) -> DataFrame:
    return repartition_deterministically(
        training.cells, task_count(training.n_cells, _TASK_RESULT_COST_CELLS)
    )


def fit_tree(
    training: TrainingSet,
    max_depth: int = defaults.MAX_DEPTH,
    seed: int = defaults.FOREST_SEED,
) -> Classifier:
    """Fit one decision tree on all examples and features."""
    tree = DecisionTreeRegressor(
        maxDepth=max_depth,
        seed=seed,
        minInfoGain=_MIN_GAIN,
        maxBins=_TREE_BINS,
        weightCol="weight",
    )
    stages = [*_build_feature_stages(training, log_scale=False), tree]
    return Classifier(Pipeline(stages=stages).fit(_partition_weighted_cells(training)))


def fit_logistic(
    training: TrainingSet,
    penalty: float = 0.01,
    log_scale: bool = True,
    tolerance: float = 1e-6,
) -> Classifier:
    """Fit a logistic regression. The defaults are meant for prediction.

    Numeric features are log-transformed so that outliers (bots, implausible dates or ages) do not
    pull the coefficients towards zero. An L2 penalty regularises rare categories.
    """
    model = LogisticRegression(
        regParam=penalty, tol=tolerance, maxIter=500, weightCol="weight"
    )
    stages = [*_build_feature_stages(training, log_scale), model]
    return Classifier(Pipeline(stages=stages).fit(_partition_weighted_cells(training)))


def fit_forests(
    training: TrainingSet,
    tree_counts: Sequence[int],
    max_depth: int = defaults.MAX_DEPTH,
    seed: int = defaults.FOREST_SEED,
) -> list[Classifier]:
    """Fit one random forest per value in `tree_counts`, concurrently on the same materialized data.

    Each tree bootstraps individual examples with their original values, and each node considers
    sqrt(n_features) candidate features.
    """
    columns = *training.features.columns, "label"
    weighted_rows = training.cells.groupBy(*columns).agg(
        F.sum("weight").alias("weight")
    )
    examples = expand_and_repartition(
        weighted_rows, task_count(training.n_examples, ROWS_PER_REPLY)
    )

    def fit(num_trees: int) -> Classifier:
        forest = Forest(
            numTrees=num_trees,
            maxDepth=max_depth,
            seed=seed,
            minInfoGain=_MIN_GAIN,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
        )
        stages = [*_build_feature_stages(training, log_scale=False), forest]
        return Classifier(Pipeline(stages=stages).fit(examples))

    return map_concurrently(examples.sparkSession, fit, tree_counts)


def fit_forest(
    training: TrainingSet,
    num_trees: int = defaults.NUM_TREES,
    max_depth: int = defaults.MAX_DEPTH,
    seed: int = defaults.FOREST_SEED,
) -> Classifier:
    """Fit one random forest."""
    return fit_forests(training, [num_trees], max_depth, seed)[0]
