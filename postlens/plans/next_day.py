"""Next-day posting prediction: the full model comparison and separate training and scoring jobs."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postlens import defaults
from postlens.models.classifiers import Classifier, fit_forest
from postlens.models.training import (
    BASIC_FEATURES,
    HISTORY_FEATURES,
    INTEREST_FEATURES,
    TrainingSet,
)
from postlens.models.trees import extract_tree_rules
from postlens.models.tuning import tune_forest
from postlens.operators.features import (
    feature_table,
    filter_accounts_with_posts,
    get_train_split,
    with_split,
)
from postlens.plans.experiments import count_split, predict_held_out
from postlens.session import map_concurrently
from postlens.sources import schemas
from postlens.sources.catalog import InputSummary, read_catalog_table, report_input
from postlens.sources.workspace import (
    deliver,
    create_local_dataframe,
    materialize,
    output_path,
    require_no_existing_output,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NextDayStudy:
    """Metrics and outputs of the model comparison. `summary` has one row per model."""

    inputs: list[InputSummary]
    class_balance: dict[int, int]
    summary: DataFrame
    predictions: DataFrame
    tuned_model_path: str
    tuned_rules: DataFrame


def run_next_day_prediction(
    spark: SparkSession,
    influencers_table: str,
    history_table: str,
    cutoff: date = defaults.CUTOFF,
    output_dir: str | None = None,
) -> NextDayStudy:
    """Fit and evaluate four random forests that predict posting on the day after `cutoff`.

    `basic` uses the two list lengths and `interest` adds the first interest; both cover all
    influencers. `history` uses the lengths, recency and frequency for influencers with posts, and
    `tuned` is that model with cross-validated depth and tree count. All share one history scan and
    one train/test split. Test predictions, the tuned model and its rules are saved to `output_dir`.
    """
    require_no_existing_output(spark, output_dir)
    influencers = read_catalog_table(spark, influencers_table, schemas.INFLUENCERS)
    history = read_catalog_table(spark, history_table, schemas.DATED_POSTS)
    inputs = [
        report_input(spark, table) for table in (influencers_table, history_table)
    ]

    all_examples = with_split(
        feature_table(influencers, history, cutoff, keep_silent=True)
    )
    all_examples = materialize(all_examples, "examples")
    examples_with_posts = filter_accounts_with_posts(all_examples)
    class_balance = dict(sorted(all_examples.groupBy("label").count().collect()))
    log.info("Influencers per label: %s", class_balance)

    model_specs = {
        "basic": (all_examples, BASIC_FEATURES),
        "interest": (all_examples, INTEREST_FEATURES),
        "history": (examples_with_posts, HISTORY_FEATURES),
        "tuned": (examples_with_posts, HISTORY_FEATURES),
    }

    def fit(name: str) -> tuple[Classifier, DataFrame]:
        examples, features = model_specs[name]
        if name == "tuned":
            return tune_forest(get_train_split(examples), features).model, examples
        return fit_forest(TrainingSet.of(get_train_split(examples), features)), examples

    trials = dict(
        zip(model_specs, map_concurrently(spark, fit, model_specs), strict=True)
    )
    predictions, auc_by_model = predict_held_out(trials, output_dir)
    tuned_model, _ = trials["tuned"]
    model_path = output_path(spark, "tuned_model", output_dir)
    tuned_model.save(model_path)
    rules = deliver(extract_tree_rules(spark, tuned_model), "tuned_rules", output_dir)

    def build_summary_row(name: str) -> tuple:
        model, examples = trials[name]
        forest = model.predictor
        forest_stats = (forest.getNumTrees, forest.getMaxDepth(), forest.totalNumNodes)
        return (name, *count_split(examples), *forest_stats, auc_by_model[name])

    summary = create_local_dataframe(
        spark,
        map_concurrently(spark, build_summary_row, model_specs),
        "model string, n_rows bigint, n_positive bigint, test_rows bigint, "
        "num_trees int, max_depth int, total_nodes int, auc double",
    )
    return NextDayStudy(inputs, class_balance, summary, predictions, model_path, rules)


def train_and_save(
    influencers: DataFrame, history: DataFrame, cutoff: date, path: str
) -> Classifier:
    """Fit and save a random forest on history features, using all examples with a known label."""
    examples = feature_table(influencers, history, cutoff)
    model = fit_forest(TrainingSet.of(examples, HISTORY_FEATURES))
    model.save(path)
    return model


def score_next_day(
    influencers: DataFrame, history: DataFrame, cutoff: date, path: str
) -> DataFrame:
    """Load a saved model and compute next-day scores for influencers who had posted by `cutoff`."""
    examples = feature_table(influencers, history, cutoff)
    return Classifier.load(path).score(examples.drop("label"))
