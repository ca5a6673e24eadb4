"""Test next-day models for exact counts, held-out performance and consistency with their outputs."""

from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from postlens.functions.draws import uniform_hash
from postlens.models import classifiers, layout, trees, tuning
from postlens.models.classifiers import Classifier
from postlens.models.coefficients import logistic_coefficients
from postlens.models.training import (
    HISTORY_FEATURES,
    RHYTHM_FEATURES,
    FeatureSet,
    TrainingSet,
)
from postlens.operators.features import (
    feature_table,
    compute_posting_cadence,
    with_split,
)
from postlens.operators.roc import compute_roc_auc
from postlens.plans import next_day
from postlens.plans.experiments import backtest_forest, search_forest_grid
from postlens.queries import prediction
from postlens.sources.catalog import register_tables
from postlens.sources.files import read_accounts
from postlens.sources.workspace import create_local_dataframe, materialize
from tests import brute_force
from tests.brute_force import CUTOFF, HISTORY_COLUMNS
from tests.compare import assert_same_rows


def reference_auc(rows, score_col="score"):
    return brute_force.auc(
        (row[score_col] for row in rows), (row.label for row in rows)
    )


def assert_summary_matches_predictions(summary, predictions, examples):
    """Assert that a summary row's counts and AUC match the examples and output predictions."""
    model_predictions = [row for row in predictions if row.model == summary.model]
    assert summary.n_rows == len(examples)
    assert summary.n_positive == sum(example.label for example in examples.values())
    assert (
        summary.test_rows
        == len({row.influencer_id for row in model_predictions})
        == len(model_predictions)
    )
    assert all(
        row.label == examples[row.influencer_id].label for row in model_predictions
    )
    assert summary.auc == pytest.approx(reference_auc(model_predictions))
    return [examples[row.influencer_id] for row in model_predictions]


@pytest.mark.parametrize("inputs", ["odd", "medium"])
@pytest.mark.parametrize(
    ("query", "population", "baseline"),
    [
        (prediction.forest_basic_scores, brute_force.everyone, "num_interests"),
        (prediction.forest_interest_scores, brute_force.everyone, "num_interests"),
        (prediction.forest_history_scores, brute_force.examples, "time_from_last_post"),
    ],
)
def test_forest_scores(spark, request, inputs, query, population, baseline):
    tables = request.getfixturevalue(inputs)
    scored = query(spark, tables.dir)
    rows = scored.collect()
    expected = population(tables)
    assert sorted(row.influencer_id for row in rows) == sorted(expected)

    feature_cols = scored.columns[1 : scored.columns.index("label")]
    score_by_features = {}
    for row in rows:
        example = expected[row.influencer_id]._asdict()
        assert all(row[name] == example[name] for name in [*feature_cols, "label"])
        assert 0 <= row.score <= 1 and row.prediction == (row.score > 0.5)
        assert (
            score_by_features.setdefault(
                tuple(row[name] for name in feature_cols), row.score
            )
            == row.score
        )

    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert abs(fmean(row.score - row.label for row in train)) < 0.05
    assert [*{row.test_auc for row in rows}] == [pytest.approx(reference_auc(test))]
    if inputs == "medium":
        baseline_auc = reference_auc(test, baseline)
        assert reference_auc(test) > max(baseline_auc, 1 - baseline_auc) - 0.01


def test_rhythm_forest_uses_feature_table_and_cadence_features(spark, odd):
    scored = prediction.forest_rhythm_scores(spark, odd.dir)
    influencers, history = read_accounts(spark, odd.dir)
    cadence_df = compute_posting_cadence(history, CUTOFF)
    expected = feature_table(influencers, history, CUTOFF).join(
        cadence_df, "influencer_id"
    )
    columns = ["influencer_id", *RHYTHM_FEATURES.columns, "label"]
    assert_same_rows(scored.select(*columns), expected.select(*columns))


def test_cadence_features_improve_auc_over_recency_and_frequency(spark, medium):
    test = (
        prediction.forest_rhythm_scores(spark, medium.dir)
        .filter("split = 'test'")
        .collect()
    )
    history_auc = prediction.forest_history_scores(spark, medium.dir).first().test_auc
    assert test[0].test_auc == pytest.approx(reference_auc(test))
    assert history_auc < reference_auc(test) < 0.95


def test_forest_auc_exceeds_mllib_classifier_on_unaggregated_rows(spark, medium):
    scored = prediction.forest_history_scores(spark, medium.dir).drop("prediction")
    features_df = scored.withColumn(
        "features", array_to_vector(F.array(*HISTORY_COLUMNS))
    )
    mllib_model = RandomForestClassifier(seed=0).fit(
        features_df.filter("split = 'train'")
    )
    assert (
        scored.first().test_auc
        > mllib_model.evaluate(features_df.filter("split = 'test'")).areaUnderROC
    )


@pytest.mark.parametrize("inputs", ["odd", "medium"])
def test_held_out_score_calibration(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs).dir
    test = (
        prediction.forest_history_scores(spark, input_dir)
        .filter("split = 'test'")
        .collect()
    )
    scores, labels = (
        np.array([row[name] for row in test]) for name in ("score", "label")
    )
    bins = np.minimum(np.floor(scores * 10), 9)
    expected = []
    for bin_index in np.unique(bins):
        bin_labels = labels[bins == bin_index]
        labels_above_threshold = labels[bins >= bin_index]
        means = (
            scores[bins == bin_index].mean(),
            bin_labels.mean(),
            labels_above_threshold.mean(),
        )
        expected.append(
            (
                bin_index / 10,
                len(bin_labels),
                bin_labels.sum(),
                *means,
                labels_above_threshold.sum() / labels.sum(),
            )
        )
    rows = prediction.forest_calibration(spark, input_dir).collect()
    assert_same_rows(rows, expected)
    assert all(
        abs(r.mean_score - r.positive_rate) < 0.05 for r in rows if r.n_rows >= 500
    )


def test_trees_rank_examples_even_if_no_leaf_has_a_positive_majority(spark):
    examples = spark.range(40_000).selectExpr(
        "id % 4 AS x", "int(id % 101 < 10 * (id % 4)) label"
    )
    training_set = TrainingSet.of(examples, FeatureSet(("x",)))
    best_auc = compute_roc_auc(examples.withColumn("score", F.col("x"))).first().auc
    for fit in (classifiers.fit_tree, classifiers.fit_forest):
        assert compute_roc_auc(
            fit(training_set).score(examples)
        ).first().auc == pytest.approx(best_auc)


def test_forest_splits_on_rare_predictive_value(spark):
    features_df = spark.range(9000).selectExpr(
        "if(id = 1, 15, if(id % 50 = 0, 4, id % 4)) AS x"
    )
    examples = features_df.selectExpr("x", "int(x = 4) AS label")
    forest = classifiers.fit_forest(TrainingSet.of(examples, FeatureSet(("x",))))
    assert compute_roc_auc(forest.score(examples)).first().auc == 1
    assert forest.predictor.getFeatureSubsetStrategy() == "sqrt"


def test_forest_bootstraps_individual_examples_on_large_input(spark):
    examples = spark.range(400_000).selectExpr(
        "id % 2 AS x", "int(id % 7 < 1 + id % 2) AS label"
    )
    forest = classifiers.fit_forest(
        TrainingSet.of(examples, FeatureSet(("x",))), max_depth=1
    )
    sample_sizes = [
        row.n_rows
        for row in trees.extract_tree_rules(spark, forest).filter("path = ''").collect()
    ]
    # When examples are bootstrapped individually, the sample size variance equals the example count.
    assert 0.5 < np.sqrt(fmean((n - 400_000) ** 2 for n in sample_sizes) / 400_000) < 2


def test_skewed_examples_are_balanced_across_partitions(spark):
    weighted_df = create_local_dataframe(
        spark, [(1, 200_500), (2, 1)], "x int, weight bigint"
    )
    expanded_df = layout.expand_and_repartition(weighted_df, tasks=4)
    assert_same_rows(expanded_df.groupBy("x").count(), weighted_df)
    assert (
        expanded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 80_000
    )
    assert layout.task_count(10**10, 2500) * layout.MAX_ROWS_PER_TASK >= 10**10


def test_each_training_category_has_a_distinct_encoding(spark, tmp_path):
    examples = spark.range(1500).selectExpr(
        "'i' || id AS interest", "int(id % 2) AS label"
    )
    training_set = TrainingSet.of(
        examples.withColumn("x", F.lit(0)), FeatureSet(("x",), "interest")
    )
    classifiers.fit_forest(training_set, num_trees=2).save(str(tmp_path / "model"))
    model = Classifier.load(str(tmp_path / "model"))
    unseen_df = create_local_dataframe(
        spark, [(None, 0), ("unseen", 0)], "interest string, label int"
    )
    combined_df = examples.union(unseen_df).withColumn("x", F.lit(0))
    assert model.encode(combined_df).select("features").distinct().count() == 1502
    assert model.score(combined_df).filter("score BETWEEN 0 AND 1").count() == 1502


def test_forest_is_independent_of_partitioning(spark, small):
    examples = prediction.feature_table(spark, small.dir)
    first, second = (
        classifiers.fit_forest(TrainingSet.of(df, HISTORY_FEATURES), num_trees=3)
        for df in (examples, examples.repartition(5))
    )
    assert_same_rows(first.score(examples), second.score(examples))


def test_categories_and_imputed_values_come_from_training_rows(spark, tmp_path):
    schema = "age int, interest string, label int"
    train = [(20, "a", 1), (30, "", 0), (None, None, 0), (40, "a", 1)] * 5
    training_set = TrainingSet.of(
        create_local_dataframe(spark, train, schema), FeatureSet(("age",), "interest")
    )
    classifiers.fit_tree(training_set).save(str(tmp_path / "model"))
    model = Classifier.load(str(tmp_path / "model"))
    assert model.feature_names == ["age", "interest=a", "interest=", "interest is null"]
    assert trees.extract_tree_rules(spark, model).first()[2:4] == ("interest=a", 0.5)

    unseen_df = create_local_dataframe(
        spark, [(None, "unseen", 0), (99, None, 0)], schema
    )
    encoded = [
        row.features.toArray().tolist() for row in model.encode(unseen_df).collect()
    ]
    assert encoded == [[30, 0, 0, 0], [99, 0, 0, 1]]


def log_loss(features, labels, coefficients):
    return np.logaddexp(0, features @ coefficients * (1 - 2 * labels)).mean()


def minimize_log_loss(features, labels):
    """Return the minimum log loss found by Newton's method with step halving."""
    features = features / np.abs(features).max(axis=0).clip(min=1)
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -features @ coefficients))
        step = (
            np.linalg.pinv(features.T * (p * (1 - p)) @ features, 1e-20)
            @ features.T
            @ (labels - p)
        )
        candidates = [coefficients + step / 2**halvings for halvings in range(30)]
        coefficients = min(
            [coefficients, *candidates],
            key=lambda candidate: log_loss(features, labels, candidate),
        )
    return log_loss(features, labels, coefficients)


def assert_maximum_likelihood(rows, feature_names, table):
    table = np.array(table, dtype=float)
    features = np.column_stack([table[:, :-1], np.ones(len(table))])
    labels = table[:, -1]
    coefficients = {row.feature: row.coefficient for row in rows}
    loss = log_loss(
        features,
        labels,
        np.array([coefficients[name] for name in (*feature_names, "intercept")]),
    )
    assert all(
        (row.n_rows, row.log_loss) == (len(table), pytest.approx(loss)) for row in rows
    )
    assert loss <= max(1.0001 * minimize_log_loss(features, labels), 0.0001)


@pytest.mark.parametrize("inputs", ["odd", "small", "alike"])
def test_logistic_regression_minimizes_log_loss(spark, request, inputs):
    tables = request.getfixturevalue(inputs)
    rows = prediction.logistic_regression_coefficients(spark, tables.dir).collect()
    table = [
        (*example[:4], example.label)
        for example in brute_force.examples(tables).values()
    ]
    assert_maximum_likelihood(rows, HISTORY_COLUMNS, table)


@pytest.mark.parametrize(
    "table",
    [
        [(x % 60, x % 7, int(x % 53 < x % 60)) for x in range(900)] + [(10**11, 0, 1)],
        [(x % 60, x % 7, int(x % 53 < x % 60)) for x in range(900)] + [(10**11, 0, 0)],
        [(x % 60, x % 7, int(x % 53 < x % 60)) for x in range(900)] + [(50_000, 0, 1)],
        [(x % 60, x % 7, int(x % 53 + x % 7 * 4 < x % 60)) for x in range(900)]
        + [(10**11, 0, 1), (1, 17_743, 1), (1, 17_743, 0)],
        [(x, 1, int(x > 40)) for x in range(100)],
    ],
    ids=["huge_positive", "huge_negative", "large_positive", "mixed", "separable"],
)
def test_logistic_regression_converges_on_outliers_and_separable_data(spark, table):
    examples = create_local_dataframe(spark, table, "x bigint, y int, label int")
    coefficients_df = logistic_coefficients(
        TrainingSet.of(examples, FeatureSet(("x", "y")))
    )
    assert_maximum_likelihood(coefficients_df.collect(), ("x", "y"), table)


def impurity(*groups):
    return sum(sum(labels) * (1 - fmean(labels)) for labels in groups if labels)


def split_impurity(examples, feature, threshold):
    left_labels = [row.label for row in examples if getattr(row, feature) <= threshold]
    return impurity(
        left_labels,
        [row.label for row in examples if getattr(row, feature) > threshold],
    )


def test_decision_tree_node_counts_match_routed_examples(spark, tables):
    nodes = {
        row.path: row
        for row in prediction.decision_tree_nodes(spark, tables.dir).collect()
    }
    examples = list(brute_force.examples(tables).values())
    examples_by_path = {"": examples}
    for path, node in sorted(nodes.items()):
        node_examples = examples_by_path.pop(path)
        labels = [row.label for row in node_examples]
        assert (node.n_rows, node.n_positive) == (
            len(node_examples),
            sum(labels),
        ) and len(path) <= 5
        if node.feature:
            assert split_impurity(
                node_examples, node.feature, node.threshold
            ) < impurity(labels)
            examples_by_path[path + "L"] = [
                r for r in node_examples if getattr(r, node.feature) <= node.threshold
            ]
            examples_by_path[path + "R"] = [
                r for r in node_examples if getattr(r, node.feature) > node.threshold
            ]
    assert not examples_by_path

    splits = {
        (name, getattr(row, name)) for row in examples for name in HISTORY_COLUMNS
    }
    root_impurity = impurity([row.label for row in examples])
    best_gain = root_impurity - min(
        split_impurity(examples, *split) for split in splits
    )
    gain = root_impurity - split_impurity(
        examples, nodes[""].feature, nodes[""].threshold
    )
    assert gain >= 0.95 * best_gain


def test_classifier_comparison(spark, tables, tmp_path):
    rows = prediction.classifier_comparison(spark, tables.dir, str(tmp_path)).collect()
    predictions = spark.read.parquet(str(tmp_path / "held_out_predictions")).collect()
    assert [row.model for row in rows] == [
        "logistic_regression",
        "decision_tree",
        "random_forest",
    ]
    assert len({row.influencer_id for row in predictions}) == rows[0].test_rows
    for row in rows:
        held_out = assert_summary_matches_predictions(
            row, predictions, brute_force.examples(tables)
        )
        if row.test_rows >= 400:
            assert row.auc > brute_force.recency_auc(held_out) - 0.05


def test_saved_and_fitted_models_give_same_next_day_scores(spark, odd, tmp_path):
    next_day_examples = brute_force.examples(odd, CUTOFF + timedelta(days=1))
    assert next_day_examples.keys() > brute_force.examples(odd).keys()
    scored = prediction.score_with_saved_model(spark, odd.dir)
    assert_same_rows(
        scored.drop("score"),
        [(key, *row[:4]) for key, row in next_day_examples.items()],
    )
    fitted_model = next_day.train_and_save(
        *read_accounts(spark, odd.dir), CUTOFF, str(tmp_path / "m")
    )
    assert_same_rows(scored, fitted_model.score(scored.drop("score")))


def score_by_rules(rules, example, max_depth, num_trees):
    scores = []
    for tree in range(num_trees):
        node = rules[tree, ""]
        while node.feature and len(node.path) < max_depth:
            node = rules[
                tree, node.path + "LR"[getattr(example, node.feature) > node.threshold]
            ]
        scores.append(node.score)
    return fmean(scores)


def test_score_by_depth_matches_shallower_forests(spark, odd):
    training_set = TrainingSet.of(
        prediction.feature_table(spark, odd.dir), HISTORY_FEATURES
    )
    forest = classifiers.fit_forest(training_set, num_trees=6, max_depth=4)
    scores_by_depth = tuning.score_by_depth(forest, training_set.cells, (2, 4))

    rules = {
        (row.tree, row.path): row
        for row in trees.extract_tree_rules(spark, forest).collect()
    }
    assert sum(tree.numNodes for tree in forest.predictor.trees) == len(rules)
    expected = [
        (row.label, row.weight, depth, 6, score_by_rules(rules, row, depth, 6))
        for row in training_set.cells.collect()
        for depth in (2, 4)
    ]
    assert_same_rows(scores_by_depth, expected)

    shallow_scores = classifiers.fit_forest(
        training_set, num_trees=6, max_depth=2
    ).score(training_set.cells)
    truncated_scores = scores_by_depth.filter("max_depth = 2 AND num_trees = 6")
    assert_same_rows(
        *(
            df.select("label", "weight", "score")
            for df in (truncated_scores, shallow_scores)
        )
    )


def test_cross_validation_mean_auc_matches_independent_fits(spark, odd):
    examples = materialize(prediction.feature_table(spark, odd.dir), "examples")
    result = tuning.tune_forest(
        examples, HISTORY_FEATURES, (1, 3), (2, 5), folds=2, seed=3
    )
    in_first_fold = uniform_hash("influencer_id", 3, "fold") < 0.5
    folds = examples.filter(in_first_fold), examples.filter(~in_first_fold)
    training_sets = [TrainingSet.of(fold, HISTORY_FEATURES) for fold in reversed(folds)]
    for (depth, num_trees), mean_auc in result.mean_auc.items():
        fold_aucs = [
            reference_auc(
                classifiers.fit_forest(training_set, num_trees, depth)
                .score(fold)
                .collect()
            )
            for training_set, fold in zip(training_sets, folds, strict=True)
        ]
        assert mean_auc == pytest.approx(fmean(fold_aucs))


def test_tuning_on_single_class_selects_smallest_forest(spark, alike):
    examples = prediction.feature_table(spark, alike.dir)
    result = tuning.tune_forest(examples, HISTORY_FEATURES, depths=(3, 2), sizes=(2, 3))
    assert set(result.mean_auc.values()) == {None} and result.best == (2, 2)


def test_grid_search_saves_model_with_best_hyperparameters(spark, small, tmp_path):
    rows = prediction.forest_grid_search(spark, small.dir, str(tmp_path)).collect()
    assert [row[:2] for row in rows] == [
        (d, n) for d in (3, 5, 8) for n in (50, 100, 150)
    ]
    best = max(rows, key=lambda row: row.mean_auc)
    assert (
        [row for row in rows if row.is_best]
        == [r for r in rows if r.test_auc]
        == [best]
    )

    examples = brute_force.examples(small)
    predictions = spark.read.parquet(str(tmp_path / "held_out_predictions")).collect()
    assert best.n_rows == len(examples) and best.test_auc == pytest.approx(
        reference_auc(predictions)
    )
    baseline_auc = brute_force.recency_auc(
        examples[row.influencer_id] for row in predictions
    )
    assert best.test_auc > baseline_auc - 0.05
    forest = Classifier.load(str(tmp_path / "tuned_model")).predictor
    assert (forest.getMaxDepth(), forest.getNumTrees) == best[:2]


def test_held_out_labels_do_not_leak_into_tuning_or_training(spark, odd):
    examples = with_split(prediction.feature_table(spark, odd.dir))
    flipped = examples.withColumn(
        "label", F.expr("if(split = 'test', 1 - label, label)")
    )
    first, second = (search_forest_grid(df.drop("split")) for df in (examples, flipped))
    assert_same_rows(first.summary.drop("test_auc"), second.summary.drop("test_auc"))
    assert_same_rows(first.predictions.drop("label"), second.predictions.drop("label"))
    test_aucs = [
        search.summary.filter("is_best").first().test_auc for search in (first, second)
    ]
    assert sum(test_aucs) == pytest.approx(1)


def test_tree_summary_matches_saved_rules(spark, odd, tmp_path):
    rows = prediction.forest_tree_summary(spark, odd.dir, str(tmp_path)).collect()
    rules = spark.read.parquet(str(tmp_path / "forest_rules")).collect()
    assert sorted(row.tree for row in rows) == list(range(20))
    for row in rows:
        nodes = {rule.path: rule for rule in rules if rule.tree == row.tree}
        assert row.nodes == len(nodes) == 2 * row.leaves - 1
        assert row.depth == max(map(len, nodes)) <= 5
        assert (row.root_feature, row.weight, row.total_nodes) == (
            nodes[""].feature,
            1,
            len(rules),
        )
        if row.root_feature:
            assert (
                nodes["R"].conditions == f"{row.root_feature} > {nodes[''].threshold}"
            )


def test_history_features_have_higher_importance_than_profile_features(spark, small):
    rows = sorted(prediction.forest_feature_importance(spark, small.dir).collect())
    assert {row.feature for row in rows[:2]} == {
        "time_from_last_post",
        "number_of_posts",
    }
    assert sum(row.importance for row in rows) == pytest.approx(1)


@pytest.mark.parametrize(
    ("query", "target_days"),
    [
        (
            prediction.forest_backtest,
            [CUTOFF + timedelta(days=n) for n in range(-5, 2)],
        ),
        (
            prediction.forest_monthly_backtest,
            [date(2018, month, 1) for month in range(3, 9)],
        ),
    ],
)
def test_backtest(spark, tables, query, target_days):
    rows = query(spark, tables.dir).collect()
    assert [row.target_day for row in rows] == target_days
    for row in rows:
        examples = brute_force.examples(
            tables, row.target_day - timedelta(days=1)
        ).values()
        assert (row.n_rows, row.n_positive) == (
            len(examples),
            sum(e.label for e in examples),
        )
        assert row.recency_auc == pytest.approx(brute_force.recency_auc(examples))
        if row.n_rows >= 1000:
            assert row.recency_auc - 0.05 < row.model_auc < 0.95


def test_backtest_rejects_training_on_target_day(spark, odd):
    with pytest.raises(ValueError, match="before its target day"):
        backtest_forest(*read_accounts(spark, odd.dir), {CUTOFF: [CUTOFF]})


def test_next_day_pipeline_rules_reproduce_predictions(spark, odd, tmp_path):
    db = register_tables(spark, odd.dir, "influencers", "posting_history")
    cutoff = CUTOFF - timedelta(days=3)
    result = next_day.run_next_day_prediction(
        spark, f"{db}.influencers", f"{db}.posting_history", cutoff, str(tmp_path)
    )
    all_examples = brute_force.everyone(odd, cutoff)
    examples_with_history = brute_force.examples(odd, cutoff)
    labels = [example.label for example in all_examples.values()]
    assert result.class_balance == {0: labels.count(0), 1: labels.count(1)}
    row_counts = [len(odd.rows(name)) for name in ("influencers", "posting_history")]
    assert [table.n_rows for table in result.inputs] == row_counts

    examples_by_model = {
        "basic": all_examples,
        "interest": all_examples,
        "history": examples_with_history,
        "tuned": examples_with_history,
    }
    summaries = result.summary.collect()
    predictions = result.predictions.collect()
    assert [row.model for row in summaries] == list(examples_by_model)
    for row in summaries:
        assert_summary_matches_predictions(
            row, predictions, examples_by_model[row.model]
        )

    tuned_summary = summaries[-1]
    rules = {(row.tree, row.path): row for row in result.tuned_rules.collect()}
    assert tuned_summary.total_nodes == len(rules)
    for row in predictions:
        if row.model == "tuned":
            expected_score = score_by_rules(
                rules,
                examples_with_history[row.influencer_id],
                8,
                tuned_summary.num_trees,
            )
            assert row.score == pytest.approx(expected_score)


@pytest.mark.parametrize(
    "query", [prediction.forest_interest_scores, prediction.decision_tree_nodes]
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty.dir).collect() == []
