"""Labels, features and models for predicting who posts on the next day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import CUTOFF, HISTORY_PERIOD
from postlens.functions.dates import ONE_DAY, Period
from postlens.models import classifiers, trees
from postlens.models.coefficients import logistic_coefficients
from postlens.models.training import (
    BASIC_FEATURES,
    HISTORY_FEATURES,
    INTEREST_FEATURES,
    RHYTHM_FEATURES,
    TrainingSet,
)
from postlens.operators import features, roc
from postlens.operators.categories import CodeTable
from postlens.plans import experiments, next_day
from postlens.plans.daily_forecast import run_daily_forecast
from postlens.sources.catalog import register_tables
from postlens.sources.files import read_accounts, read_table
from postlens.sources.workspace import deliver, make_unique_path, output_path

MONTH_ENDS = [month.last for month in Period(HISTORY_PERIOD.first, CUTOFF).months()]
BACKTEST_DAYS = [date(2018, 7, 26) + offset * ONE_DAY for offset in range(7)]

_WITH_EXAMPLES = """
    WITH labelled AS (
        SELECT *, (influencer_id IN (SELECT influencer_id FROM posting_history
                                     WHERE post_date = '2018-08-01'))::INT AS label
        FROM influencers),
    profiles AS (
        SELECT influencer_id, coalesce(len(interests), 0)::INT AS num_interests,
               coalesce(len(languages), 0)::INT AS num_languages, age, interests[1] AS interest
        FROM influencers),
    activity AS (
        SELECT influencer_id, max(post_date) AS last_post,
               (DATE '2018-07-31' - max(post_date))::INT AS time_from_last_post,
               count(*) AS number_of_posts
        FROM posting_history WHERE post_date <= '2018-07-31' GROUP BY influencer_id),
    examples AS (
        SELECT influencer_id, profiles.age, num_interests, num_languages, interest,
               time_from_last_post, number_of_posts, label
        FROM profiles JOIN activity USING (influencer_id) JOIN labelled USING (influencer_id))"""


def _load_labelled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    influencers, history = read_accounts(spark, data_dir)
    return features.with_label(
        features.build_profile_features(influencers), history, CUTOFF
    )


def _fit_history_forest(spark: SparkSession, data_dir: str) -> classifiers.Classifier:
    train_df = features.get_train_split(
        features.with_split(feature_table(spark, data_dir))
    )
    return classifiers.fit_forest(TrainingSet.of(train_df, HISTORY_FEATURES))


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each profile by whether the influencer posts on the day after the cutoff."""
    return features.with_label(*read_accounts(spark, data_dir), CUTOFF)


NEXT_DAY_LABELS_SQL = f"{_WITH_EXAMPLES} SELECT * FROM labelled"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of influencers for each label."""
    return features.class_balance(next_day_labels(spark, data_dir))


CLASS_BALANCE_SQL = f"""{_WITH_EXAMPLES}
    SELECT label, count(*) AS ct, count(*) / sum(count(*)) OVER () AS share
    FROM labelled GROUP BY label
"""


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric and categorical features from profile data only."""
    return features.build_profile_features(read_table(spark, data_dir, "influencers"))


PROFILE_FEATURES_SQL = f"{_WITH_EXAMPLES} SELECT * FROM profiles"


def interest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the profiles' first interests by frequency, for categorical encoding."""
    code_table = CodeTable.fit(profile_features(spark, data_dir), "interest")
    return code_table.codes.withColumnRenamed("frequency", "n_influencers")


INTEREST_INDEX_SQL = f"""{_WITH_EXAMPLES}
    SELECT interest,
           (row_number() OVER (ORDER BY interest IS NULL, count(*) DESC, interest) - 1)::INT
               AS interest_index,
           count(*) AS n_influencers
    FROM profiles GROUP BY interest
"""


def encoded_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each profile's interest and language counts and one-hot first interest as a sparse vector."""
    profiles = profile_features(spark, data_dir)
    encoded = CodeTable.fit(profiles, "interest").encode(
        profiles, BASIC_FEATURES.numeric
    )
    return encoded.select("influencer_id", "vector_size", "slots", "slot_values")


ENCODED_FEATURE_VECTORS_SQL = f"""{_WITH_EXAMPLES},
    codes AS (FROM ({INTEREST_INDEX_SQL}) WHERE interest IS NOT NULL),
    entries AS (
        SELECT influencer_id, 0 AS slot, num_interests::DOUBLE AS value FROM profiles
        UNION ALL SELECT influencer_id, 1, num_languages FROM profiles
        UNION ALL SELECT influencer_id, 2 + interest_index, 1
        FROM profiles JOIN codes USING (interest))
    SELECT influencer_id, (SELECT count(*) + 2 FROM codes)::INT AS vector_size,
           coalesce(list(slot ORDER BY slot) FILTER (value > 0), []) AS slots,
           coalesce(list(value ORDER BY slot) FILTER (value > 0), []) AS slot_values
    FROM entries GROUP BY influencer_id
"""


def recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's posting recency and frequency as of the cutoff."""
    return features.compute_recency_frequency(
        read_table(spark, data_dir, "posting_history"), CUTOFF
    )


RECENCY_FREQUENCY_SQL = f"{_WITH_EXAMPLES} SELECT * FROM activity"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profile features, history features and labels for influencers with posting history."""
    return features.feature_table(*read_accounts(spark, data_dir), CUTOFF)


FEATURE_TABLE_SQL = f"{_WITH_EXAMPLES} SELECT * FROM examples"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled influencers to a reproducible random 70/30 train/test split."""
    return features.with_split(
        next_day_labels(spark, data_dir).select("influencer_id", "label")
    )


def posting_rhythm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's recent post counts, gaps, current streak and active Wednesdays."""
    cadence = features.compute_posting_cadence(
        read_table(spark, data_dir, "posting_history"), CUTOFF
    )
    return cadence.withColumnRenamed("active_target_weekdays", "active_wednesdays")


POSTING_RHYTHM_FEATURES_SQL = """
    WITH days AS (
        SELECT influencer_id, post_date, count(*) AS n,
               lag(post_date) OVER newest_first - post_date AS gap,
               row_number() OVER newest_first AS place
        FROM posting_history WHERE post_date <= '2018-07-31' GROUP BY influencer_id, post_date
        WINDOW newest_first AS (PARTITION BY influencer_id ORDER BY post_date DESC))
    SELECT influencer_id,
           coalesce(sum(n) FILTER (post_date >= '2018-07-25'), 0)::BIGINT AS posts_7d,
           coalesce(sum(n) FILTER (post_date >= '2018-07-02'), 0)::BIGINT AS posts_30d,
           count(*)::INT AS active_days,
           (count(*) FILTER (isodow(post_date) = 3))::INT AS active_wednesdays,
           avg(gap) AS mean_gap, max(gap)::INT AS longest_gap,
           (count(*) FILTER (DATE '2018-08-01' - post_date = place))::INT AS current_streak
    FROM days GROUP BY influencer_id
"""


def rolling_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time history features and next-day labels for each month end."""
    return features.build_feature_snapshots(
        *read_accounts(spark, data_dir), MONTH_ENDS
    ).select(
        "influencer_id", "cutoff", "time_from_last_post", "number_of_posts", "label"
    )


ROLLING_FEATURE_SNAPSHOTS_SQL = """
    WITH cutoffs AS (SELECT last_day(make_date(2018, range, 1)) AS cutoff FROM range(1, 8))
    SELECT influencer_id, cutoff, (cutoff - max(post_date))::INT AS time_from_last_post,
           count(*) AS number_of_posts,
           EXISTS (FROM posting_history later WHERE later.influencer_id = h.influencer_id
                   AND later.post_date = cutoff + 1)::INT AS label
    FROM posting_history h JOIN cutoffs ON post_date <= cutoff
    WHERE influencer_id IN (SELECT influencer_id FROM influencers)
    GROUP BY influencer_id, cutoff
"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature, as a baseline for the models."""
    return roc.compute_feature_aucs(
        feature_table(spark, data_dir), HISTORY_FEATURES.numeric
    )


FEATURE_AUC_SQL = _WITH_EXAMPLES + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT label, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
          FROM examples WINDOW ascending AS (ORDER BY {name}))
    """ for name in HISTORY_FEATURES.numeric)


def recency_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve using posting recency as the score, for threshold selection."""
    scored = feature_table(spark, data_dir).withColumn(
        "score", -F.col("time_from_last_post")
    )
    curve = roc.compute_roc_curve(scored)
    return curve.select((-F.col("threshold")).alias("max_days"), *curve.columns[1:])


RECENCY_ROC_CURVE_SQL = f"""{_WITH_EXAMPLES},
    curve AS (
        SELECT DISTINCT time_from_last_post AS max_days,
               sum(label) OVER (ORDER BY time_from_last_post)::BIGINT AS true_positives,
               sum(1 - label) OVER (ORDER BY time_from_last_post)::BIGINT AS false_positives
        FROM examples)
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
           false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
    FROM curve
"""


def forest_basic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all influencers with a random forest trained only on interest and language counts."""
    return experiments.fit_and_score_forest(
        _load_labelled_profiles(spark, data_dir), BASIC_FEATURES
    )


def forest_interest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all influencers with a random forest trained on basic features and first interest."""
    return experiments.fit_and_score_forest(
        _load_labelled_profiles(spark, data_dir), INTEREST_FEATURES
    )


def forest_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score influencers who have posted, using a random forest with recency and frequency features."""
    return experiments.fit_and_score_forest(
        feature_table(spark, data_dir), HISTORY_FEATURES
    )


def forest_rhythm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a random forest that adds recent volume, gap, streak and weekday features."""
    examples = features.build_cadence_feature_table(
        *read_accounts(spark, data_dir), CUTOFF
    )
    return experiments.fit_and_score_forest(examples, RHYTHM_FEATURES)


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the history-based forest's calibration on the test split, for threshold selection."""
    return roc.calibration(
        features.get_test_split(forest_history_scores(spark, data_dir))
    )


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's effect on the log odds of posting on the next day."""
    return logistic_coefficients(
        TrainingSet.of(feature_table(spark, data_dir), HISTORY_FEATURES)
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable tree for next-day posting and return its nodes with sample counts."""
    training_set = TrainingSet.of(feature_table(spark, data_dir), HISTORY_FEATURES)
    has_examples = F.lit(training_set.n_examples > 0)
    nodes = trees.extract_tree_rules(spark, classifiers.fit_tree(training_set)).filter(
        has_examples
    )
    return nodes.select("path", "feature", "threshold", "n_rows", "n_positive")


def classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression, tree and forest on all features, and export their test scores."""
    examples = feature_table(spark, data_dir)
    return experiments.compare_classifiers(examples, output_dir=output_dir).summary


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then load it to score influencers for the next unlabelled day."""
    accounts = read_accounts(spark, data_dir)
    model_path = output_path(spark, "next_day_model", output_dir)
    next_day.train_and_save(*accounts, CUTOFF, model_path)
    scored = next_day.score_next_day(*accounts, CUTOFF + ONE_DAY, model_path)
    return scored.select("influencer_id", *HISTORY_FEATURES.numeric, "score")


def forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate tree depth and tree count, and export the best model and its test scores."""
    examples = feature_table(spark, data_dir)
    return experiments.search_forest_grid(examples, output_dir=output_dir).summary


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node of the history-based forest with its decision path and prediction."""
    return trees.extract_tree_rules(spark, _fit_history_forest(spark, data_dir))


def forest_tree_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history-based forest's rules and return each tree's size, depth and root split."""
    return trees.summarise_trees(
        deliver(forest_rules(spark, data_dir), "forest_rules", output_dir)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the history-based forest."""
    return trees.feature_importances(spark, _fit_history_forest(spark, data_dir))


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest over one week, retraining daily and testing on the following day."""
    training_days = {day: [day - ONE_DAY] for day in BACKTEST_DAYS}
    return experiments.backtest_forest(*read_accounts(spark, data_dir), training_days)


def forest_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest on each month's first day, training on all earlier month ends."""
    days = [month_end + ONE_DAY for month_end in MONTH_ENDS]
    training_days = {day: days[:index] for index, day in enumerate(days) if index}
    return experiments.backtest_forest(*read_accounts(spark, data_dir), training_days)


def next_day_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the next-day pipeline on two catalog tables, fitting three forests and a tuned one."""
    db = register_tables(spark, data_dir, "influencers", "posting_history")
    tables = f"{db}.influencers", f"{db}.posting_history"
    return next_day.run_next_day_prediction(spark, *tables, CUTOFF, output_dir).summary


def daily_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week of forecasts with one saved forest, using only the posts ingested as of each day."""
    db = register_tables(spark, data_dir, "influencers", "posting_history")
    tables = f"{db}.influencers", f"{db}.posting_history", f"{db}.daily_scores"
    model_dir = make_unique_path(spark, "forecast_model")
    return run_daily_forecast(
        spark, *tables, BACKTEST_DAYS, model_dir, run_id=db
    ).scores
