"""Labels and features for predicting who posts on the day after a cutoff.

Features use only posts dated on or before the cutoff. The label uses only the following day or,
for functions that take `horizon_days`, that many days after the cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import first_element, list_length
from postlens.functions.dates import ONE_DAY, Period, day_literal
from postlens.functions.draws import uniform_hash
from postlens.operators.joins import with_global_aggregate

TRAIN, TEST = "train", "test"


def _is_dated_on_or_before(day: date) -> Column:
    return F.col("post_date") <= day_literal(day)


def _label_period(cutoff: date, horizon_days: int) -> Period:
    return Period(cutoff + ONE_DAY, cutoff + horizon_days * ONE_DAY)


def with_label(
    influencers: DataFrame, history: DataFrame, cutoff: date, horizon_days: int = 1
) -> DataFrame:
    """Add `label` to each profile: 1 if it posted in the horizon after the cutoff, else 0."""
    positive_labels = (
        history.filter(_label_period(cutoff, horizon_days).contains("post_date"))
        .groupBy("influencer_id")
        .agg(F.lit(1).alias("label"))
    )
    return influencers.join(positive_labels, "influencer_id", "left").fillna(
        {"label": 0}
    )


def class_balance(examples: DataFrame) -> DataFrame:
    """Return the row count (`ct`) and `share` of each label present in the data."""
    label_counts = examples.groupBy("label").agg(F.count("*").alias("ct"))
    share = (F.col("ct") / F.col("total")).alias("share")
    return with_global_aggregate(label_counts, "total", F.sum("ct")).select(
        "label", "ct", share
    )


def build_profile_features(influencers: DataFrame) -> DataFrame:
    """Return the interest count, language count, age and first interest of each profile."""
    return influencers.select(
        "influencer_id",
        list_length("interests").alias("num_interests"),
        list_length("languages").alias("num_languages"),
        "age",
        first_element("interests").alias("interest"),
    )


def _activity_aggregates(cutoff: date, horizon_days: int = 1) -> list[Column]:
    """Build per-account activity aggregates. Each can be merged across batches by sum or max."""
    in_feature_period = _is_dated_on_or_before(cutoff)
    in_label_period = _label_period(cutoff, horizon_days).contains("post_date")
    return [
        F.count_if(in_feature_period).alias("number_of_posts"),
        F.max(F.when(in_feature_period, F.col("post_date"))).alias("last_post"),
        F.max(in_label_period.cast("int")).alias("label"),
    ]


def account_activity(
    history: DataFrame, cutoff: date, horizon_days: int = 1
) -> DataFrame:
    """Compute `number_of_posts`, `last_post` and `label` per account seen by the horizon's end."""
    posts = history.filter(
        _is_dated_on_or_before(_label_period(cutoff, horizon_days).last)
    )
    return posts.groupBy("influencer_id").agg(
        *_activity_aggregates(cutoff, horizon_days)
    )


def day_bitmask(day: Column | str) -> Column:
    """Return a bitmask with only the bit for the date's day of the month set."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def build_monthly_bitmaps(history: DataFrame) -> DataFrame:
    """Encode the `days` with a post as an integer bitmap per account and `month`.

    This leaves several times fewer groups to hash and shuffle than grouping by day.
    """
    return (
        history.filter(F.isnotnull("post_date"))
        .groupBy("influencer_id", F.trunc("post_date", "month").alias("month"))
        .agg(F.bit_or(day_bitmask("post_date")).alias("days"))
    )


def explode_monthly_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode monthly bitmaps into one row per account and `post_date`, keeping `month`."""
    return (
        bitmaps.withColumn("day", F.explode(F.lit(list(range(31)))))
        .filter(F.bit_get("days", "day") == 1)
        .select(
            "influencer_id",
            F.date_add("month", F.col("day")).alias("post_date"),
            "month",
        )
    )


def filter_accounts_with_posts(activity: DataFrame) -> DataFrame:
    """Keep accounts with at least one post on or before the cutoff."""
    return activity.filter(F.col("number_of_posts") > 0)


def with_recency(activity: DataFrame, cutoff: Column) -> DataFrame:
    """Add `time_from_last_post`: the number of days from `last_post` to the cutoff."""
    return activity.withColumn("time_from_last_post", F.datediff(cutoff, "last_post"))


def compute_recency_frequency(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute each account's posting recency and frequency as of the cutoff."""
    activity = with_recency(
        filter_accounts_with_posts(account_activity(history, cutoff)),
        day_literal(cutoff),
    )
    return activity.select(
        "influencer_id", "last_post", "time_from_last_post", "number_of_posts"
    )


def build_feature_snapshots(
    influencers: DataFrame, history: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build features and labels for each `cutoff` and each influencer who had posted by then.

    All cutoffs are computed in a single aggregation, so the history is read and shuffled once.
    """
    snapshots = [
        F.struct(day_literal(day).alias("cutoff"), *_activity_aggregates(day))
        for day in cutoffs
    ]
    accounts = (
        history.filter(_is_dated_on_or_before(max(cutoffs) + ONE_DAY))
        .groupBy("influencer_id")
        .agg(F.array(*snapshots).alias("snapshots"))
    )
    profiles = build_profile_features(influencers)
    examples = profiles.join(accounts, "influencer_id").select(
        "*", F.inline_outer("snapshots")
    )
    return with_recency(filter_accounts_with_posts(examples), F.col("cutoff")).select(
        *profiles.columns, "cutoff", "time_from_last_post", "number_of_posts", "label"
    )


def feature_table(
    influencers: DataFrame,
    history: DataFrame,
    cutoff: date,
    keep_silent: bool = False,
    horizon_days: int = 1,
) -> DataFrame:
    """Build profile features, history features and labels for influencers with posts by the cutoff.

    If `keep_silent` is set, also include the rest, with 0 posts and a null `time_from_last_post`.
    """
    profiles = build_profile_features(influencers)
    accounts = account_activity(history, cutoff, horizon_days)
    if keep_silent:
        examples = profiles.join(accounts, "influencer_id", "left")
        examples = examples.fillna({"number_of_posts": 0, "label": 0})
    else:
        examples = profiles.join(filter_accounts_with_posts(accounts), "influencer_id")
    return with_recency(examples, day_literal(cutoff)).select(
        "influencer_id",
        "age",
        "num_interests",
        "num_languages",
        "interest",
        "time_from_last_post",
        "number_of_posts",
        "label",
    )


def is_available_as_of(day: date) -> Column:
    """Return whether a post was both dated and loaded before the start of `day`."""
    start = day_literal(day)
    return (F.col("post_date") < start) & (
        F.col("loaded_at") < start.cast("timestamp_ntz")
    )


def build_point_in_time_features(
    influencers: DataFrame, history: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build features per `target_day` and influencer, using only posts available before that day.

    All days are computed in a single aggregation, so the history is read and shuffled once.
    """
    snapshots = [
        F.struct(
            day_literal(day).alias("target_day"),
            F.count_if(is_available_as_of(day)).alias("number_of_posts"),
            F.max(F.when(is_available_as_of(day), F.col("post_date"))).alias(
                "last_post"
            ),
        )
        for day in days
    ]
    accounts = history.filter(is_available_as_of(max(days))).groupBy("influencer_id")
    accounts = accounts.agg(F.array(*snapshots).alias("snapshots"))
    features = build_profile_features(influencers).join(accounts, "influencer_id")
    features = filter_accounts_with_posts(
        features.select("*", F.inline_outer("snapshots"))
    )
    return with_recency(features, F.date_sub("target_day", 1)).drop(
        "snapshots", "last_post"
    )


def with_target_day_labels(
    examples: DataFrame, history: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Add `label`: 1 if `target_day` is in `days` and the influencer posted on it, else 0."""
    positive_labels = (
        history.filter(F.col("post_date").isin(*map(day_literal, days)))
        .groupBy("influencer_id", F.col("post_date").alias("target_day"))
        .agg(F.lit(1).alias("label"))
    )
    return examples.join(
        positive_labels, ["influencer_id", "target_day"], "left"
    ).fillna({"label": 0})


def _cadence_aggregates(cutoff: date) -> list[Column]:
    """Build per-account aggregates: recent post counts and active `days` as days before the cutoff.

    The collected set is bounded by the date range regardless of post volume, and it avoids the
    second shuffle that a window function would need.
    """
    days_ago = F.when(
        _is_dated_on_or_before(cutoff), F.datediff(day_literal(cutoff), "post_date")
    )
    return [
        F.count_if(days_ago < 7).alias("posts_7d"),
        F.count_if(days_ago < 30).alias("posts_30d"),
        F.sort_array(F.collect_set(days_ago)).alias("days"),
    ]


def _summarize_active_days(accounts: DataFrame) -> DataFrame:
    """Replace `days` with active-day and target-weekday counts, gap stats and current streak."""
    days, n_gaps = F.col("days"), F.size("days") - 1
    gaps = F.transform(days, lambda day, index: day - F.get(days, index - 1))
    # The target day is the day after the cutoff, so its weekday recurs at offsets 6, 13, 20, ...
    on_target_weekday = F.filter(days, lambda day: day % 7 == 6)
    # Offsets are distinct and sorted, so they equal their index only until the first inactive day.
    streak = F.filter(days, lambda day, index: day == index)
    cadence_columns = {
        "active_days": F.size(days),
        "active_target_weekdays": F.size(on_target_weekday),
        "mean_gap": F.try_divide(F.array_max(days) - F.array_min(days), n_gaps),
        "longest_gap": F.array_max(gaps),
        "current_streak": F.size(streak),
    }
    return accounts.withColumns(cadence_columns).drop("days")


def compute_posting_cadence(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute recent post counts, gaps, current streak and target-weekday activity per account."""
    posts = history.filter(_is_dated_on_or_before(cutoff))
    return _summarize_active_days(
        posts.groupBy("influencer_id").agg(*_cadence_aggregates(cutoff))
    )


def build_cadence_feature_table(
    influencers: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the `feature_table` and `compute_posting_cadence` columns in a single scan."""
    accounts = (
        history.filter(_is_dated_on_or_before(cutoff + ONE_DAY))
        .groupBy("influencer_id")
        .agg(*_activity_aggregates(cutoff), *_cadence_aggregates(cutoff))
    )
    features = with_recency(
        _summarize_active_days(filter_accounts_with_posts(accounts)),
        day_literal(cutoff),
    )
    return build_profile_features(influencers).join(
        features.drop("last_post"), "influencer_id"
    )


def with_split(
    examples: DataFrame,
    train_fraction: float = defaults.TRAIN_FRACTION,
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Add `split` (`train` or `test`). An influencer gets the same split in every table and run."""
    is_train = uniform_hash("influencer_id", seed, "split") < train_fraction
    return examples.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def get_train_split(examples: DataFrame) -> DataFrame:
    """Return the training examples."""
    return examples.filter(F.col("split") == TRAIN)


def get_test_split(examples: DataFrame) -> DataFrame:
    """Return the held-out test examples."""
    return examples.filter(F.col("split") == TEST)
