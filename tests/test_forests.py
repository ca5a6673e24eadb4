"""Test that forests fit on summed bootstrap weights match MLlib without its per-example passes."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from postlens.models import forests
from postlens.models.classifiers import Classifier, fit_forest
from postlens.models.training import FeatureSet, TrainingSet
from postlens.models.trees import read_nodes


@pytest.mark.parametrize(
    ("num_trees", "max_depth", "tasks_per_sum"),
    [(1, 3, 1000), (7, 8, 2), (150, 4, 1000)],
)
def test_forest_matches_mllib(spark, monkeypatch, num_trees, max_depth, tasks_per_sum):
    monkeypatch.setattr(forests, "_TASKS_PER_SUM", tasks_per_sum)
    # Bins are computed from a sample here, and the last feature has far more values than bins.
    values = F.expr("array(id % 3, id % 7, 1, sqrt(id % 997))")
    label = F.expr("int(pmod(hash(id), 2000) < 300 * (id % 3) + id % 997)").alias(
        "label"
    )
    examples = spark.range(15_000, numPartitions=3)
    examples = examples.select(array_to_vector(values).alias("features"), label)
    params = {
        "numTrees": num_trees,
        "maxDepth": max_depth,
        "featureSubsetStrategy": "sqrt",
    }
    actual, expected = (
        estimator_cls(seed=42, cacheNodeIds=True, **params).fit(examples)
        for estimator_cls in (forests.Forest, RandomForestRegressor)
    )
    nodes = [
        read_nodes(spark, Classifier(PipelineModel([model])))
        for model in (actual, expected)
    ]
    assert len(nodes[0]) > 3 * num_trees and nodes[0].equals(nodes[1])
    assert actual.featureImportances == expected.featureImportances
    assert actual.trees[0]._java_obj.getMaxDepth() == max_depth


def test_task_count_scales_with_distinct_examples(spark):
    examples = spark.range(200_000).selectExpr(
        "id % 8 AS x", "int(id % 11 < id % 8) AS label"
    )
    training = TrainingSet.of(examples, FeatureSet(("x",)))
    sc = spark.sparkContext

    def count_fit_tasks(max_depth: int) -> int:
        group = f"forest of depth {max_depth}"
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", group)
        try:
            forest = fit_forest(training, num_trees=2, max_depth=max_depth)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert forest.predictor.trees[0].depth == max_depth
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
        stages = map(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return sum(stage.numCompletedTasks for stage in stages if stage)

    # Each additional level takes one task to count the 15 distinct examples and one to split.
    assert count_fit_tasks(3) - count_fit_tasks(1) == 4
