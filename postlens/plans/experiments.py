"""Experiments that train next-day models and evaluate them on held-out data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import ONE_DAY, day_literal
from postlens.models.classifiers import Classifier, fit_forest, fit_logistic, fit_tree
from postlens.models.training import (
    ALL_FEATURES,
    HISTORY_FEATURES,
    FeatureSet,
    TrainingSet,
    count_examples,
)
from postlens.models.tuning import tune_forest
from postlens.operators.features import (
    TEST,
    build_feature_snapshots,
    get_test_split,
    get_train_split,
    with_split,
)
from postlens.operators.roc import compute_roc_auc
from postlens.session import map_concurrently
from postlens.sources.workspace import (
    deliver,
    create_local_dataframe,
    materialize,
    output_path,
)

_FIT_FUNCTIONS = {
    "logistic_regression": fit_logistic,
    "decision_tree": fit_tree,
    "random_forest": fit_forest,
}


@dataclass(frozen=True)
class Experiment:
    """The `summary` of an experiment, its fitted `models` and their held-out `predictions`."""

    summary: DataFrame
    models: Mapping[str, Classifier]
    predictions: DataFrame


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def predict_held_out(
    trials: Mapping[str, tuple[Classifier, DataFrame]], output_dir: str | None
) -> tuple[DataFrame, dict[str, float | None]]:
    """Write each model's predictions on its test split and compute its ROC AUC."""
    scored_dfs = [
        model.score(get_test_split(examples)).select(
            F.lit(name).alias("model"), "influencer_id", "label", "score"
        )
        for name, (model, examples) in trials.items()
    ]
    predictions = _with_prediction(reduce(DataFrame.unionByName, scored_dfs))
    predictions = deliver(predictions, "held_out_predictions", output_dir)
    auc_by_model = dict(
        compute_roc_auc(predictions, ["model"]).select("model", "auc").collect()
    )
    return predictions, {name: auc_by_model.get(name) for name in trials}


def count_split(examples: DataFrame) -> tuple[int, int, int]:
    """Return the total, positive and test example counts."""
    counts = (
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("split") == TEST),
    )
    return tuple(examples.agg(*counts).first())


def fit_and_score_forest(examples: DataFrame, features: FeatureSet) -> DataFrame:
    """Fit a random forest on the training split, score all examples and add `test_auc`."""
    examples = examples.select("influencer_id", *features.columns, "label")
    examples = materialize(with_split(examples), "examples")
    scored = fit_forest(TrainingSet.of(get_train_split(examples), features)).score(
        examples
    )
    test_auc = compute_roc_auc(get_test_split(scored)).select("auc").scalar()
    return _with_prediction(scored).withColumn("test_auc", test_auc)


def compare_classifiers(
    examples: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    output_dir: str | None = None,
) -> Experiment:
    """Fit logistic regression, decision tree and random forest on one split and compare AUC."""
    spark = examples.sparkSession
    examples = materialize(with_split(examples), "examples")
    training_set = TrainingSet.of(get_train_split(examples), features)
    fitted = map_concurrently(
        spark, lambda fit: fit(training_set), _FIT_FUNCTIONS.values()
    )
    models = dict(zip(_FIT_FUNCTIONS, fitted, strict=True))
    trials = {name: (model, examples) for name, model in models.items()}
    predictions, auc_by_model = predict_held_out(trials, output_dir)
    counts = count_split(examples)
    summary = create_local_dataframe(
        spark,
        [(name, *counts, auc) for name, auc in auc_by_model.items()],
        "model string, n_rows bigint, n_positive bigint, test_rows bigint, auc double",
    )
    return Experiment(summary, models, predictions)


def search_forest_grid(
    examples: DataFrame,
    features: FeatureSet = HISTORY_FEATURES,
    output_dir: str | None = None,
) -> Experiment:
    """Tune a random forest on the training split, then evaluate and save the best model."""
    spark = examples.sparkSession
    examples = materialize(with_split(examples), "examples")
    tuning = tune_forest(get_train_split(examples), features)
    tuning.model.save(output_path(spark, "tuned_model", output_dir))
    predictions, auc_by_model = predict_held_out(
        {"tuned": (tuning.model, examples)}, output_dir
    )
    n_rows = examples.count()
    rows = []
    for params, mean_auc in tuning.mean_auc.items():
        is_best = params == tuning.best
        rows.append(
            (
                *params,
                n_rows,
                mean_auc,
                is_best,
                auc_by_model["tuned"] if is_best else None,
            )
        )
    summary = create_local_dataframe(
        spark,
        rows,
        "max_depth int, num_trees int, n_rows bigint, "
        "mean_auc double, is_best boolean, test_auc double",
    )
    return Experiment(summary, {"tuned": tuning.model}, predictions)


def backtest_forest(
    influencers: DataFrame,
    history: DataFrame,
    training_days: Mapping[date, Sequence[date]],
    features: FeatureSet = HISTORY_FEATURES,
) -> DataFrame:
    """Backtest a random forest, retrained for each target day, against a recency-only baseline.

    `training_days` maps each target day to the earlier days whose labels its model is trained on.
    To prevent leakage, neither the model nor its features use posts from the target day onward.
    """
    if any(day >= target for target, days in training_days.items() for day in days):
        raise ValueError("A forest may learn only from days before its target day.")
    spark = influencers.sparkSession
    all_days = sorted(set(training_days).union(*training_days.values()))
    snapshots = build_feature_snapshots(
        influencers, history, [day - ONE_DAY for day in all_days]
    )
    weighted = count_examples(
        snapshots, features, F.date_add("cutoff", 1).alias("target_day")
    )

    def get_examples(*days: date) -> DataFrame:
        return weighted.filter(F.col("target_day").isin(*map(day_literal, days)))

    def backtest_day(day: date) -> DataFrame:
        forest = fit_forest(
            TrainingSet.of_cells(get_examples(*training_days[day]), features)
        )
        scored = forest.score(get_examples(day)).withColumnRenamed("score", "model")
        return scored.withColumn("recency", -F.col("time_from_last_post"))

    scored = reduce(
        DataFrame.unionByName, map_concurrently(spark, backtest_day, training_days)
    )
    id_columns = ["target_day", "label", "weight"]
    rankings = scored.unpivot(id_columns, ["recency", "model"], "ranking", "score")
    auc_rows = compute_roc_auc(rankings, ["target_day", "ranking"], "weight").collect()
    metrics = {(row.target_day, row.ranking): row for row in auc_rows}

    def build_summary_row(day: date) -> tuple:
        if (day, "model") not in metrics:
            return day, 0, 0, None, None
        recency = metrics[day, "recency"]
        model = metrics[day, "model"]
        return (
            day,
            model.n_positive + model.n_negative,
            model.n_positive,
            recency.auc,
            model.auc,
        )

    return create_local_dataframe(
        spark,
        map(build_summary_row, training_days),
        "target_day date, n_rows bigint, n_positive bigint, recency_auc double, model_auc double",
    )
