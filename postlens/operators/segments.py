"""Size and activity of audience segments.

An influencer is counted once per distinct non-null interest or language. Activity is first pivoted
to one row per account, so the history is shuffled once and arrays are exploded per account, never
per post.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.arrays import distinct_elements
from postlens.functions.dates import ONE_DAY, Period, day_literal

# A post is late if it was loaded at least this many days after its date.
LATE_AFTER_DAYS = 2

_WEEKDAYS = range(1, 8)


def _explode_distinct_interests(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("interest", F.explode(distinct_elements("interests")))


def _explode_distinct_languages(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("language", F.explode(distinct_elements("languages")))


def compute_segment_shares(influencers: DataFrame) -> DataFrame:
    """Count influencers per language and interest, with their `share` of the language total."""
    profile_languages = _explode_distinct_languages(influencers)
    language_totals = profile_languages.groupBy("language").agg(
        F.count("*").alias("language_influencers")
    )
    return (
        _explode_distinct_interests(profile_languages)
        .groupBy("language", "interest")
        .agg(F.count("*").alias("n_influencers"))
        .join(language_totals, "language")
        .withColumn("share", F.col("n_influencers") / F.col("language_influencers"))
    )


def compute_monthly_churn(
    influencers: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Count active, gained and lost influencers per segment for each month of `period`."""
    months = period.months()
    scan_period = Period((months[0].first - ONE_DAY).replace(day=1), months[-1].last)
    active_flags = [
        F.bool_or(month.contains("post_date")) for month in scan_period.months()
    ]
    accounts = (
        history.filter(scan_period.contains("post_date"))
        .groupBy("influencer_id")
        .agg(F.array(*active_flags).alias("active"))
    )
    churn_aggregates = []
    for index, month in enumerate(months):
        was_active = F.col("active")[index]
        is_active = F.col("active")[index + 1]
        churn_aggregates.append(
            F.struct(
                day_literal(month.first).alias("month_start"),
                F.count_if(is_active).alias("n_active"),
                F.count_if(is_active & ~was_active).alias("n_gained"),
                F.count_if(was_active & ~is_active).alias("n_lost"),
            )
        )
    return (
        _explode_distinct_interests(
            _explode_distinct_languages(influencers.join(accounts, "influencer_id"))
        )
        .groupBy("language", "interest")
        .agg(F.array(*churn_aggregates).alias("months"))
        .select("language", "interest", F.inline_outer("months"))
        .filter(F.col("n_active") + F.col("n_lost") > 0)
    )


def compute_weekday_activity(influencers: DataFrame, history: DataFrame) -> DataFrame:
    """Compute posts, active influencers and post `share` per interest and weekday (1 is Monday)."""
    counts = [F.count_if(F.col("weekday") == day) for day in _WEEKDAYS]
    accounts = (
        history.withColumn("weekday", F.weekday("post_date") + 1)
        .groupBy("influencer_id")
        .agg(F.array(*counts).alias("posts"))
    )
    weekday_aggregates = [
        F.struct(
            F.lit(day).alias("weekday"),
            F.sum(F.element_at("posts", day)).alias("n_posts"),
            F.count_if(F.element_at("posts", day) > 0).alias("n_influencers"),
        )
        for day in _WEEKDAYS
    ]
    interest_total = F.sum("n_posts").over(Window.partitionBy("interest"))
    return (
        _explode_distinct_interests(influencers.join(accounts, "influencer_id"))
        .groupBy("interest")
        .agg(F.array(*weekday_aggregates).alias("days"))
        .select("interest", F.inline_outer("days"))
        .filter(F.col("n_posts") > 0)
        .withColumn("share", F.col("n_posts") / interest_total)
    )


def compute_monthly_activity(influencers: DataFrame, history: DataFrame) -> DataFrame:
    """Count posts and active influencers per interest and calendar month.

    The history is already aggregated by account and month for the join, so a plain row count gives
    the exact number of influencers and is cheaper than an approximate distinct count.
    """
    account_months = (
        history.filter(F.isnotnull("post_date"))
        .groupBy("influencer_id", F.trunc("post_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_posts"))
    )
    return (
        _explode_distinct_interests(influencers.join(account_months, "influencer_id"))
        .groupBy("interest", "month_start")
        .agg(F.sum("n_posts").alias("n_posts"), F.count("*").alias("n_active"))
    )


def daily_activity(influencers: DataFrame, history: DataFrame) -> DataFrame:
    """Count total and late-arriving posts per day and interest."""
    is_late = (
        F.datediff(F.col("loaded_at").cast("date"), "post_date") >= LATE_AFTER_DAYS
    )
    account_days = (
        history.filter(F.isnotnull("post_date"))
        .groupBy("influencer_id", "post_date")
        .agg(F.count("*").alias("n_posts"), F.count_if(is_late).alias("n_late"))
    )
    interests = influencers.select(
        "influencer_id", distinct_elements("interests").alias("listed")
    )
    return (
        account_days.join(interests, "influencer_id")
        .withColumn("interest", F.explode("listed"))
        .groupBy("post_date", "interest")
        .agg(F.sum("n_posts").alias("n_posts"), F.sum("n_late").alias("n_late"))
    )
