"""Queries on influencer profiles, post counts and activity periods.

Post history is always aggregated to one row per account before joining to profiles. Map-side
aggregation handles skew from high-volume accounts, and the subsequent join is one-to-one on
the key that the history is already partitioned by.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import defaults
from postlens.functions.arrays import distinct_elements
from postlens.functions.dates import Period
from postlens.operators.ranking import get_top_n_per_group, get_top_n


def count_languages(influencers: DataFrame) -> DataFrame:
    """Return one row with the distinct language count `n_languages`. Null counts as a value."""
    languages = influencers.select(F.explode("languages")).distinct()
    return languages.agg(F.count("*").alias("n_languages"))


def count_interests(influencers: DataFrame) -> DataFrame:
    """Count each `interest` as `interest_frequency`, including duplicate and null elements."""
    mentions = influencers.select(F.explode("interests").alias("interest"))
    return mentions.groupBy("interest").agg(F.count("*").alias("interest_frequency"))


def is_in_segment(language: str, interest: str) -> Column:
    """Return a predicate matching profiles that list both the language and the interest."""
    return F.array_contains("languages", language) & F.array_contains(
        "interests", interest
    )


def posted_only_in(active_period: Period, inactive_period: Period) -> Column:
    """Return an aggregate predicate: some post is in `active_period`, none in `inactive_period`."""
    return F.bool_or(active_period.contains("post_date")) & ~F.bool_or(
        inactive_period.contains("post_date")
    )


def filter_newly_active(
    influencers: DataFrame,
    history: DataFrame,
    active_period: Period,
    inactive_period: Period,
) -> DataFrame:
    """Return influencers who posted in `active_period` but not in `inactive_period`.

    A single conditional aggregation replaces an anti join between the two periods.
    """
    account_activity = (
        history.filter(
            active_period.contains("post_date") | inactive_period.contains("post_date")
        )
        .groupBy("influencer_id")
        .agg(posted_only_in(active_period, inactive_period).alias("is_new"))
    )
    return influencers.join(
        account_activity.filter("is_new"), "influencer_id", "left_semi"
    )


def with_post_counts(
    influencers: DataFrame, history: DataFrame, keep_silent: bool = False
) -> DataFrame:
    """Add `n_posts`. Profiles without posts are dropped, or get a count of 0 if `keep_silent`."""
    post_counts = history.groupBy("influencer_id").agg(F.count("*").alias("n_posts"))
    if keep_silent:
        return influencers.join(post_counts, "influencer_id", "left").fillna(
            {"n_posts": 0}
        )
    return influencers.join(post_counts, "influencer_id")


def _post_count_order() -> list[Column]:
    return [F.desc("n_posts"), F.asc("influencer_id")]


def top_posters(post_counts: DataFrame, limit: int = defaults.TOP_POSTERS) -> DataFrame:
    """Return the top profiles by `n_posts` with their `position`, breaking ties by lowest id."""
    return get_top_n(post_counts, _post_count_order(), limit).select(
        "position", *post_counts.columns
    )


def top_posters_per_interest(
    post_counts: DataFrame, limit: int = defaults.TOP_POSTERS
) -> DataFrame:
    """Return the top influencers by `n_posts` for each interest, breaking ties by lowest id."""
    exploded_df = post_counts.select(
        F.explode(distinct_elements("interests")).alias("interest"),
        "influencer_id",
        "n_posts",
    )
    top_posters = get_top_n_per_group(
        exploded_df, ["interest"], _post_count_order(), limit
    )
    return top_posters.select("interest", "position", "influencer_id", "n_posts")
